"""A unigram model with additive smoothing, used as the baseline for other language models."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import column, require_columns
from tablescope.llm.bit_predictors import (
    END,
    encode_texts,
    deduplicate_words,
    find_word_boundaries,
)
from tablescope.llm.texts import (
    to_binary_array,
    map_slices,
    lengths_to_offsets,
    slice_batches,
    text_slices,
)
from tablescope.operators.skew import lookup_join
from tablescope.runtime.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    repartition_small_input,
)
from tablescope.runtime.storage import materialize

MAX_BROADCAST_WORDS = 500_000

_MAX_BROADCAST_WORD_LENGTH = 32
_MAX_BUFFERED_COUNTS = 1_500_000
_STORED_BYTES_PER_HASH_TABLE = 1 << 22
_SLICE_BYTES = 1 << 23
# Each lookup rebuilds the hash table of common words, so batch several slices per lookup.
_BYTES_PER_LOOKUP = 4 * _SLICE_BYTES
_SCORE_FIELDS = ("n_tokens", "n_known", "base_score")


@dataclass(frozen=True)
class UnigramModel:
    """Holds a (`word`, `count`) table, the total and distinct token counts, and the smoothing pseudo-count.

    A text's tokens are its words, with A-Z lower-cased, plus one end-of-text token.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float

    @classmethod
    def fit(
        cls, docs: DataFrame, smoothing: float = 0.1, text_column: str = "text"
    ) -> "UnigramModel":
        """Count tokens across all rows. Null text is treated as empty, and duplicate rows are counted each time."""
        require_columns(docs, [text_column])
        partial_counts = repartition_small_input(
            docs.select(column(text_column).alias("text"))
        ).mapInArrow(_count_words, "word string, n bigint")
        # Tasks already pre-aggregate their counts, so repartition first to skip Spark's map-side aggregation.
        counts = materialize(
            partial_counts.repartition("word")
            .groupBy("word")
            .agg(F.sum("n").alias("count")),
            "words",
        )
        n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, n_tokens or 0, n_distinct, smoothing)

    def score(
        self,
        docs: DataFrame,
        text_column: str = "text",
        most_broadcast: int = MAX_BROADCAST_WORDS,
    ) -> DataFrame:
        """Replace the text column with `n_tokens`, `n_known` and `base_score`, the text's log10 probability.

        Existing columns with those names are overwritten, and null text is treated as empty. Up to `most_broadcast`
        of the most frequent words are broadcast and looked up map-side. Only the remaining words are joined to the
        counts table, which avoids hot keys.
        """
        require_columns(docs, [text_column])
        common_counts = docs.sparkSession.sparkContext.broadcast(
            self._commonest(most_broadcast)
        )
        smoothing = self.smoothing

        @F.arrow_udf(
            "n_tokens bigint, n_common bigint, log_sum double, rare array<string>"
        )
        def score_common_udf(texts: pa.Array) -> pa.Array:
            return map_slices(
                lambda part: _score_common_tokens(part, common_counts.value, smoothing),
                texts,
                _BYTES_PER_LOOKUP,
            )

        passthrough_names = [
            name
            for name in docs.columns
            if name != text_column and name.lower() not in _SCORE_FIELDS
        ]
        passthrough_columns = [
            column(name).alias(f"kept_{i}") for i, name in enumerate(passthrough_names)
        ]
        scored_docs = repartition_small_input(docs).select(
            *passthrough_columns, score_common_udf(column(text_column)).alias("found")
        )
        scored_docs = materialize(
            scored_docs.select(
                "*", "found.*", F.monotonically_increasing_id().alias("row")
            ).drop("found")
        )
        rare_counts = lookup_join(
            scored_docs.select("row", F.explode("rare").alias("word")),
            self._for_join(),
            "word",
            "inner",
        )
        rare_scores = rare_counts.groupBy("row").agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + smoothing)).alias("rare_log_sum"),
        )
        n_known = F.col("n_common") + F.ifnull("n_rare", F.lit(0))
        log_sum = F.col("log_sum") + F.ifnull("rare_log_sum", F.lit(0.0))
        log_sum += (F.col("n_tokens") - n_known) * math.log10(smoothing)
        log_total = math.log10(self.n_tokens + smoothing * (self.n_distinct + 1))
        return scored_docs.join(rare_scores, "row", "left").select(
            *(
                F.col(f"kept_{i}").alias(name)
                for i, name in enumerate(passthrough_names)
            ),
            "n_tokens",
            n_known.alias("n_known"),
            (log_sum - F.col("n_tokens") * log_total).alias("base_score"),
        )

    def _for_join(self) -> DataFrame:
        """Return the counts table, hinted for a shuffle hash join where that avoids sorting both sides.

        The hint applies when the table is too large to broadcast but each partition fits in a hash table.
        """
        partition_bytes = estimate_size_bytes(self.counts) / int(
            self.counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        use_shuffle_hash = (
            partition_bytes <= _STORED_BYTES_PER_HASH_TABLE
            and not fits_broadcast(self.counts)
        )
        return self.counts.hint("shuffle_hash") if use_shuffle_hash else self.counts

    def _commonest(self, max_words: int) -> pa.Table:
        """Collect the short words whose count reaches a power-of-two threshold chosen to keep at most `max_words`."""
        short_words = self.counts.filter(
            F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
        )
        log2_bucket = F.floor(F.log2("count"))
        histogram = sorted(
            short_words.groupBy(log2_bucket).count().collect(), reverse=True
        )
        top_buckets = [
            row[0]
            for row, total in zip(histogram, np.cumsum([row[1] for row in histogram]))
            if total <= max_words
        ]
        return (
            short_words.filter(log2_bucket.isin(top_buckets)).toArrow().combine_chunks()
        )


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens: `codes` index into `spellings`, and `offsets` delimit each text's tokens.

    `spellings` may contain a few duplicates.
    """

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        """Tokenize a text column. The end-of-text token is a newline, which never occurs inside a word."""
        boundaries = find_word_boundaries(data := encode_texts(texts, padding=0))
        word_indices, codes = deduplicate_words(data, boundaries)
        words = (
            to_binary_array(data, boundaries)
            .take(word_indices)
            .cast(pa.binary())
            .view(pa.string())
        )
        return cls(
            pc.ascii_rtrim(words, " "),
            codes,
            np.searchsorted(boundaries, np.r_[0, np.flatnonzero(data == END) + 1]),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words in a partition, flushing partial counts whenever the buffer exceeds its limit."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            totals.select(["word", "n_sum"])
            .rename_columns(["word", "n"])
            .to_batches(1 << 16)
        )

    buffer = []
    for batch in slice_batches(batches, _SLICE_BYTES):
        tokens = _Tokens.of(batch["text"])
        buffer.append(
            pa.table({"word": tokens.spellings, "n": np.bincount(tokens.codes)})
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _score_common_tokens(
    texts: pa.Array, common_counts: pa.Table, smoothing: float
) -> pa.StructArray:
    """Return each text's total and common token counts, sum of smoothed common-token log counts, and rare tokens."""
    slices = [_Tokens.of(texts[rows]) for rows in text_slices(texts, _SLICE_BYTES)]
    dictionaries = [tokens.spellings for tokens in slices]
    counts = (
        common_counts["count"]
        .take(pc.index_in(pa.chunked_array(dictionaries), common_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    counts = np.split(counts, lengths_to_offsets(list(map(len, dictionaries)))[1:-1])
    return pa.concat_arrays(
        [
            _aggregate_text_scores(*pair, smoothing)
            for pair in zip(slices, counts, strict=True)
        ]
    )


def _aggregate_text_scores(
    tokens: _Tokens, counts: np.ndarray, smoothing: float
) -> pa.StructArray:
    codes, offsets = tokens.codes, tokens.offsets
    rare_indices = np.flatnonzero((counts == 0).take(codes))
    rare_offsets = np.searchsorted(rare_indices, offsets)
    fields = {
        "n_tokens": np.diff(offsets),
        "n_common": np.diff(offsets - rare_offsets),
        "log_sum": np.add.reduceat(
            np.where(counts > 0, np.log10(counts + smoothing), 0).take(codes),
            offsets[:-1],
        ),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, tokens.spellings.take(codes[rare_indices])
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
