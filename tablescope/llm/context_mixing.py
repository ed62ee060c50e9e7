"""Score texts by how well a context-mixing model of the corpus compresses them.

Spark counts the bytes that follow each context in the training texts, producing a table that grows with the corpus.
Scoring looks up the odds for each text, then codes it bit by bit with a mixer and a probability map that adapt online.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import column, require_columns
from tablescope.llm.bit_mixer import EXAMPLE_SCHEMA, Mixer, examples_of
from tablescope.llm.bit_predictors import Contexts, encode_texts
from tablescope.llm.byte_cases import build_weighted_cases
from tablescope.llm.context_tables import (
    MAX_BROADCAST_KEYS,
    ContextTable,
    Predictions,
    drop_indices,
)
from tablescope.llm.packs import pack
from tablescope.llm.texts import slice_batches
from tablescope.llm.unigrams import UnigramModel
from tablescope.operators.skew import lookup_join
from tablescope.runtime.session import session_settings
from tablescope.runtime.sizing import repartition_small_input
from tablescope.runtime.storage import materialize, release

DEFAULT_LEARNING_RATE = 0.008

_SCORE_COLUMNS = ("score", "bits_per_byte")
# Batches are small because each row is a whole block or shard. Steps are materialized, so shuffle cleanup is safe.
_BLOCK_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "parquet.page.size.row.check.min": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model: the context table, the initial mixer for each text, and the training word counts (`words`)."""

    table: ContextTable
    mixer: Mixer
    words: UnigramModel

    @classmethod
    def fit(
        cls, docs: DataFrame, contexts: Contexts = Contexts(), text_column: str = "text"
    ) -> "ContextMixingModel":
        """Fit the model by counting every byte's contexts. Nulls are treated as empty, and duplicate rows all count.

        The mixer's initial weights and probability map are also fitted to every byte, regardless of text length.
        This uses leave-one-out predictions, since the mixer would otherwise overfit to contexts seen only once.
        With empty input, every bit has probability 1/2.
        """
        require_columns(docs, [text_column])
        texts_df = docs.select(column(text_column).alias("text"))
        with session_settings(docs.sparkSession, _BLOCK_SETTINGS):
            unigram_model = UnigramModel.fit(texts_df)
            cases_df = _materialize_blocks(
                build_weighted_cases(texts_df, unigram_model.counts, contexts)
            )
            table = ContextTable.count(cases_df, contexts)
            examples_df = table.map_blocks(
                cases_df, examples_of, EXAMPLE_SCHEMA, most_broadcast=0, left_out=1
            )
            mixer = Mixer.fit(examples_df, contexts.n_predictors)
        release(cases_df, examples_df)
        return cls(table, mixer, unigram_model)

    def transform(
        self,
        docs: DataFrame,
        learning_rate: float = DEFAULT_LEARNING_RATE,
        text_column: str = "text",
        most_broadcast: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Add or replace the `score` and `bits_per_byte` columns with the values from `text_scores`."""
        scores_df = self.text_scores(docs, learning_rate, text_column, most_broadcast)
        temp_cols = [f"kept_{i}" for i in range(len(docs.columns))]
        keyed_df = docs.toDF(*temp_cols).withColumn(
            "digest", text_digest(temp_cols[docs.columns.index(text_column)])
        )
        outputs = {
            name.lower() if name.lower() in _SCORE_COLUMNS else name: src
            for name, src in zip(docs.columns, temp_cols)
        }
        outputs |= {name: name for name in _SCORE_COLUMNS}
        return lookup_join(keyed_df, scores_df, "digest").select(
            [F.col(src).alias(name) for name, src in outputs.items()]
        )

    def text_scores(
        self,
        docs: DataFrame,
        learning_rate: float = DEFAULT_LEARNING_RATE,
        text_column: str = "text",
        most_broadcast: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Return the `digest`, `score` (log10 probability) and `bits_per_byte` of each distinct text.

        A text is encoded as its lowercased words, each with one space, plus an end marker; a null or blank text is just
        the marker. The mixer adapts to each text separately, so scores do not depend on other rows or on row order. Up
        to `most_broadcast` table keys are broadcast and the rest are joined; this limit does not affect the scores.
        """
        require_columns(docs, [text_column])
        mixer = self.mixer

        def score_block(block: pa.Table, predictions: Predictions) -> pa.Table:
            bits, n_bytes = mixer.code_lengths(predictions, learning_rate)
            digests = drop_indices(
                block["digests"][0].values, block["skipped"][0].values
            )
            return pa.table(
                [digests, -bits * math.log10(2), bits / n_bytes],
                ["digest", *_SCORE_COLUMNS],
            )

        texts_df = repartition_small_input(
            docs.select(column(text_column).alias("text"))
        ).withColumn("digest", text_digest("text"))
        with session_settings(docs.sparkSession, _BLOCK_SETTINGS):
            blocks_df = _materialize_blocks(
                texts_df.mapInArrow(_text_blocks, "data binary, digests array<binary>")
            )
            schema = "digest binary, score double, bits_per_byte double"
            duplicates_df = materialize(_find_duplicate_positions(blocks_df), "copies")
            scores_df = self.table.map_blocks(
                lookup_join(blocks_df, duplicates_df, "block", "inner"),
                score_block,
                schema,
                most_broadcast,
            )
        release(blocks_df, duplicates_df)
        return scores_df


def text_digest(text_column: str) -> Column:
    """Return the text's SHA-256 digest, the join key for `text_scores`."""
    return F.unhex(F.sha2(F.ifnull(column(text_column), F.lit("")), 256))


def _materialize_blocks(blocks_df: DataFrame) -> DataFrame:
    return materialize(
        blocks_df.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )


def _find_duplicate_positions(blocks_df: DataFrame) -> DataFrame:
    """Return each block's duplicate text positions as `skipped`, omitting blocks that contain only duplicates."""
    texts_df = blocks_df.select(
        "block",
        F.size("digests").alias("n"),
        F.posexplode("digests").alias("place", "digest"),
    )
    first_seen_df = (
        texts_df.groupBy("digest")
        .agg(F.min(F.struct("block", "place", "n")).alias("first"))
        .select("first.*")
    )
    return first_seen_df.groupBy("block").agg(
        F.expr("array_except(sequence(0, max(n) - 1), collect_list(place)) AS skipped")
    )


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group texts of similar length into blocks, since a block takes as many steps as its longest text."""
    for rows in slice_batches(
        batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
        for batch in batches
    ):
        digests = pa.ListArray.from_arrays([0, len(rows)], rows["digest"])
        yield pa.record_batch(
            {"data": [pack(encode_texts(rows["text"]))], "digests": digests}
        )
