"""Feature engineering reports for specimens, reviews and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.features.decomposition import fit_pca, fit_svd
from tablescope.features.embedding import character_histogram, embed_text
from tablescope.features.encoding import OneHotEncoder
from tablescope.features.scaling import Scaler
from tablescope.features.tfidf import Tfidf
from tablescope.features.vectors import Vectors, assemble
from tablescope.features.word_vectors import WordVectors
from tablescope.functions.numeric import all_finite, l2_normalize
from tablescope.functions.text import join_texts
from tablescope.plans.inputs import load_distinct_reviews
from tablescope.runtime.session import run_concurrently
from tablescope.runtime.storage import materialize, scratch_path
from tablescope.sources.tables import load_table

# Specimen size columns mapped to their z-score column names, followed by the categorical columns.
SIZES = {"length_mm": "length_z", "width_mm": "width_z", "mass_g": "mass_z"}
CATEGORIES = ("material", "finish", "origin")
EMBEDDING_SIZE = 64

_SCALED = """sizes AS (
    SELECT specimen_id, unnest([1, 2, 3]) AS size_no, unnest([length_mm, width_mm, mass_g]) AS measured FROM specimens),
filled AS (
    SELECT *, CASE WHEN isfinite(measured) THEN measured END AS known,
           coalesce(known, median(known) OVER (PARTITION BY size_no)) AS size
    FROM sizes),
scores AS (
    SELECT *, coalesce((size - avg(size) OVER w) / nullif(stddev_pop(size) OVER w, 0), 0) AS z
    FROM filled WINDOW w AS (PARTITION BY size_no)),
scaled AS (SELECT specimen_id, list(z ORDER BY size_no) AS z FROM scores GROUP BY specimen_id)"""

_SLOTS = f"""cells AS (
    SELECT specimen_id, unnest([1, 2, 3]) AS column_no, unnest({list(CATEGORIES)}) AS column_name,
           unnest([material, finish, origin]) AS level
    FROM specimens),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY column_no, level NULLS FIRST) - 1 AS slot FROM cells),
slots AS (SELECT specimen_id, column_name, level, slot, max(slot) OVER () + 1 AS n_slots FROM ranked)"""


def _load_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    return load_distinct_reviews(spark, folder).select(
        "review_id", join_texts(["product", "review"]).alias("text")
    )


def scale_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise specimen sizes to z-scores, imputing missing values with the median."""
    specimens = load_table(spark, folder, "specimens")
    scaler = Scaler.fit(specimens, list(SIZES))
    return specimens.select(
        "specimen_id",
        *(scaler.standardized(name).alias(alias) for name, alias in SIZES.items()),
    )


SCALE_NUMERIC_SQL = f"WITH {_SCALED} SELECT specimen_id, z[1] AS length_z, z[2] AS width_z, z[3] AS mass_z FROM scaled"


def one_hot_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hot index for each specimen and categorical column."""
    specimens = load_table(spark, folder, "specimens")
    encoder = OneHotEncoder.fit(specimens, CATEGORIES)
    return encoder.slots(specimens, "specimen_id").withColumn(
        "n_slots", F.lit(encoder.n_slots)
    )


ONE_HOT_LEVELS_SQL = f"WITH {_SLOTS} SELECT * FROM slots"


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble a feature vector per specimen: scaled sizes followed by one-hot encoded categories."""
    specimens = load_table(spark, folder, "specimens")
    scaler, encoder = run_concurrently(
        spark,
        lambda: Scaler.fit(specimens, list(SIZES)),
        lambda: OneHotEncoder.fit(specimens, CATEGORIES),
    )
    df, sizes = scaler.transform(specimens)
    df, categories = encoder.transform(df)
    df, features = assemble(df, [sizes, categories])
    return df.select("specimen_id", features.name)


ASSEMBLE_FEATURES_SQL = f"""
WITH {_SCALED}, {_SLOTS},
switched AS (SELECT specimen_id, n_slots, list(slot) AS own FROM slots GROUP BY ALL)
SELECT specimen_id, z || list_transform(range(n_slots), lambda slot: list_contains(own, slot)::DOUBLE) AS features
FROM scaled JOIN switched USING (specimen_id)"""


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-review TF-IDF weights for the most frequent unigrams and bigrams."""
    reviews = _load_review_texts(spark, folder)
    return (
        Tfidf.fit(reviews, "text")
        .weights(reviews, "text")
        .select("review_id", "term", "weight")
    )


TFIDF_WEIGHTS_SQL = r"""
WITH docs AS (
    SELECT DISTINCT review_id, regexp_extract_all(lower(concat(product, ' ', review)), '[\p{L}\p{N}_]{2,}') AS tokens
    FROM reviews),
counts AS (
    SELECT review_id, term, count(*) AS n FROM (
        SELECT review_id,
               unnest(tokens || list_transform(tokens[2:], lambda token, i: tokens[i] || ' ' || token)) AS term
        FROM docs)
    GROUP BY ALL),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 20000)
SELECT review_id, term, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
FROM counts JOIN vocabulary USING (term)"""


def embed_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each review as a unit vector using a character histogram, which needs no pretrained model."""
    df, vectors = embed_text(
        _load_review_texts(spark, folder), "text", character_histogram
    )
    return df.select("review_id", vectors.name)


def learned_review_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Train word vectors on all reviews, then use the saved encoder to compute unit-length semantic embeddings."""
    reviews = materialize(
        load_distinct_reviews(spark, folder).select("review_id", "review"), "reviews"
    )
    WordVectors.fit(reviews, "review").save(
        encoder_path := scratch_path(spark, "encoder")
    )
    df, vectors = WordVectors.load(spark, encoder_path).transform(reviews, "review")
    return df.select("review_id", vectors.name)


def truncated_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce each review's TF-IDF vector to 50 components using truncated SVD."""
    reviews = _load_review_texts(spark, folder)
    df, tfidf_vectors = Tfidf.fit(reviews, "text").transform(
        reviews, "text", "coordinates"
    )
    df = materialize(df.drop("text"), "term-weights")
    return fit_svd(df, tfidf_vectors, 50).transform(df, tfidf_vectors)[0]


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalise each complete, non-zero embedding and project it onto the first two principal components."""
    embedding = F.col("embedding")
    is_complete = (F.size(embedding) == EMBEDDING_SIZE) & F.forall(
        embedding, lambda x: all_finite([x])
    )
    valid_df = load_table(spark, folder, "embeddings").filter(
        is_complete & F.exists(embedding, lambda x: x != 0)
    )
    df = valid_df.select("vec_id", l2_normalize(embedding).alias("unit"))
    vectors = Vectors("unit", EMBEDDING_SIZE)
    projected, _ = fit_pca(df, vectors, 2).transform(df, vectors, "place")
    return projected.selectExpr("vec_id", "place[0] AS x", "place[1] AS y")
