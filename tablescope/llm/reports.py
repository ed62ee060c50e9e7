"""Predefined jobs over the standard corpus tables. Each takes a Spark session and the directory containing the tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.alignment import align_tokens, compute_link_statistics
from tablescope.llm.context_mixing import ContextMixingModel, text_digest
from tablescope.llm.jaccard import JaccardJoin
from tablescope.llm.language_id import LanguageModel
from tablescope.llm.mixing import Mixture, TemperedTarget
from tablescope.llm.neighbours import GraphIndex
from tablescope.llm.packing import pack_documents
from tablescope.llm.square_packing import pack_by_sum_of_squares
from tablescope.llm.topics import TopicModel, bag_of_words
from tablescope.operators.skew import lookup_join
from tablescope.runtime.sizing import repartition_small_input
from tablescope.runtime.storage import materialize, replace_materialized
from tablescope.sources.tables import load_table

# Downweight large sources, languages and topics so that none dominates the mixture.
MIXTURE_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.7, within="lang"),
}

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS word
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals GROUP BY ALL"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and connected component, linking pairs with word 5-gram Jaccard >= 0.75."""
    return JaccardJoin(
        load_table(spark, data_dir, "documents")
    ).components_with_link_counts()


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    return _with_checksums(pack_documents(load_table(spark, data_dir, "documents")))


def best_fit_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    return _with_checksums(
        pack_by_sum_of_squares(load_table(spark, data_dir, "documents"))
    )


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common its alignment links are in the corpus."""
    return compute_link_statistics(
        align_tokens(load_table(spark, data_dir, "documents"))
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's inclusion probability in a balanced 50% sample of the corpus, and whether it was sampled."""
    return sample_mixture(load_table(spark, data_dir, "documents"))


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Fit a topic model, rake to `MIXTURE_TARGETS` with a budget of half the corpus's words, and draw the sample.

    Each row also includes the target and expected share of its source, language and topic. Texts are never truncated;
    a null or blank text has no words and a null topic. Duplicate rows count separately, and empty input returns no rows.
    """
    bags = repartition_small_input(docs).select(
        "doc_id", "source", "lang", bag_of_words("text").alias("words")
    )
    bags = materialize(bags.select("doc_id", "source", "lang", "words.*"), "bags")
    topic = TopicModel.fit(bags).topic("bag").alias("topic")
    profiles = replace_materialized(
        bags, bags.select("doc_id", "source", "lang", topic, "n_tokens"), "profiles"
    )
    return Mixture.fit(profiles, MIXTURE_TARGETS).transform(profiles, with_shares=True)


def compression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on a 90% split."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, of=10).alias("held_out"), "text"
    )
    model = ContextMixingModel.fit(docs.filter("NOT held_out"))
    scores = model.text_scores(docs)
    scored = lookup_join(
        materialize(model.words.score(docs.withColumn("digest", text_digest("text")))),
        scores,
        "digest",
    )
    train_tokens = F.lit(model.words.n_tokens).cast("bigint").alias("train_tokens")
    count_columns = ("doc_id", "held_out", "n_tokens", "n_known", train_tokens)
    return scored.select(*count_columns, "base_score", "score", "bits_per_byte")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, excluding self-matches."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(embeddings.filter("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a neural network trained with 25% of the documents held out."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "text", "lang"
    )
    return (
        LanguageModel.fit(docs.filter("NOT held_out"))
        .transform(docs)
        .drop("text", "lang")
    )


def _with_checksums(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.ifnull(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False))
