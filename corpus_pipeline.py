"""From raw documents to training sequences, in four stages whose results are each stored before the next reads them.

A stage takes the session, the documents that are left and the folder of the tables. All but the last give some of
those rows unchanged, with any extra columns, and every stage turns an empty table into an empty one. Texts of any
length are read whole.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tablescope.functions.names import columns
from tablescope.llm.jaccard import JaccardJoin
from tablescope.llm.language_id import LanguageModel
from tablescope.llm.packing import pack_documents
from tablescope.llm.reports import sample_mixture
from tablescope.llm.selection import filter_by_ids
from tablescope.runtime.session import session_settings
from tablescope.runtime.storage import materialize
from tablescope.sources.tables import load_table

# Whole texts make Spark's usual batches for Python so large that their buffers crowd a small executor.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _stored(stage: Stage) -> Stage:
    """Make a stage write its result as Parquet under `BATCH_SETTINGS`, and leave the session as it found it."""

    @wraps(stage)
    def storing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with session_settings(spark, BATCH_SETTINGS):
            return materialize(stage(spark, docs, sf_dir), stage.__name__)

    return storing


@_stored
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn the languages from the documents' own labels, and drop texts that are not mostly in any one of them.

    Texts that are null or have no letter go, and so do all if no document is labelled. Equal texts fare alike.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


@_stored
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of exact and near copies. A repeated row stays once; a null id goes."""
    return JaccardJoin(docs).representatives()


@_stored
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the words, raked to target shares of source, language and learnt topic.

    A document stays or goes whole, rows that share an id do so together, and a null id goes.
    """
    chosen = sample_mixture(docs).filter("selected").select("doc_id")
    return filter_by_ids(docs, chosen).select(columns(docs.columns))


@_stored
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and cut them, in order, into the pieces of sequences of 1,024 tokens.

    A long text spans many sequences, and rows that share an id go in the order of their texts.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, writing each result as Parquet to the shared scratch folder."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
    return docs
