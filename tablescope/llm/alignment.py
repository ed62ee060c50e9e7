"""Align two tokenizations of a corpus and learn a token ID mapping between their vocabularies.

Shared token boundaries split each text into groups. Within a group, every A token is linked to every B token.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import column, require_columns
from tablescope.llm.tallies import iter_partial_counts, merge_counts, count_keys
from tablescope.llm.texts import (
    lengths_to_offsets,
    release_memory,
    run_starts,
    slice_batches,
    text_slices,
    utf8_bytes,
)
from tablescope.llm.token_spans import ALIGNMENT_FIELDS, SpanAligner
from tablescope.operators.skew import lookup_join
from tablescope.runtime.session import session_settings
from tablescope.runtime.sizing import repartition_small_input
from tablescope.runtime.storage import materialize, release

ALIGNMENT_SCHEMA = "doc_id bigint, " + ", ".join(
    f"{name} binary" for name in ALIGNMENT_FIELDS
)
# At 17 bytes per pair, this caps the broadcast at 34 MB.
MAX_BROADCAST_PAIRS = 2_000_000

_ID_BITS, _ROW_BITS = 21, 20
_SLICE_BYTES = 1 << 19
_LINKS_PER_TOKEN = 8
_SEPARATORS = ",|;"
_SCORE_SCHEMA = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint,
    groups_sha256 string, rare array<struct<pair: bigint, n: bigint>>"""
# Rows of token IDs are wide and compress well.
_WIDE_ROW_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def align_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    piece_model_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one `ALIGNMENT_SCHEMA` row per input row. Binary columns hold packed little-endian 32-bit integers.

    `ids_a` is the byte-level BPE encoding of the text with a prefix space, and `ids_b` is the SentencePiece encoding of
    the text. For each consecutive group, `sizes_a` and `sizes_b` hold its token counts and `widths` its byte length.

    Texts are never truncated. A text has no tokens if it is null or empty, or if either tokenizer cannot encode it
    losslessly. Null IDs and duplicate rows are preserved, other columns are ignored, and empty input produces no
    rows. No shuffle is required.
    """
    require_columns(docs, [id_column, text_column])
    aligner = SpanAligner(docs.sparkSession, tokenizer_path, piece_model_path)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *aligner.align(batch["text"])],
                ["doc_id", *ALIGNMENT_FIELDS],
            )

    texts = docs.select(
        column(id_column).cast("bigint"), F.make_valid_utf8(column(text_column))
    )
    return repartition_small_input(texts.toDF("doc_id", "text")).mapInArrow(
        align_batches, ALIGNMENT_SCHEMA
    )


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Return each linked (`id_a`, `id_b`) pair in the `align_tokens` output with its document frequency, `n_docs`.

    `is_best` flags the most frequent pairs for each `id_a`, including ties. Duplicate rows are counted separately.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, n_docs in iter_partial_counts(
            count_keys(groups.links()[0]) for groups in _Groups.of(batches)
        ):
            yield pa.record_batch({"pair": pairs, "n_docs": n_docs})

    totals = (
        aligned_df.drop("widths")
        .mapInArrow(count_pairs, "pair bigint, n_docs bigint")
        .groupBy("pair")
        .sum("n_docs")
    )
    id_exprs = (
        f"int(pair >> {_ID_BITS}) AS id_a",
        f"int(pair % {1 << _ID_BITS}) AS id_b",
    )
    pair_counts = materialize(
        totals.toDF("pair", "n_docs").selectExpr(*id_exprs, "n_docs"), "links"
    )
    max_counts = materialize(
        pair_counts.groupBy("id_a").agg(F.max("n_docs").alias("highest")), "highest"
    )
    return lookup_join(pair_counts, max_counts, "id_a").selectExpr(
        "id_a", "id_b", "n_docs", "n_docs = highest AS is_best"
    )


def compute_link_statistics(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Score the links in each `align_tokens` row against the corpus-wide `link_counts`.

    Returns `doc_id`, then the token, group and link counts `n_a`, `n_b`, `n_groups` and `n_links`. `n_best` counts
    links whose pair is flagged `is_best`, and `count_sum` sums the document frequencies of all links. `groups_sha256`
    hashes the groups serialized as `a1,a2|b1;a3|b2,b3`. Rows without tokens have zero counts and an empty digest.

    Up to `max_broadcast_pairs` of the most frequent pairs are broadcast for a map-side lookup, and the rest are
    joined. The limit does not affect the result.
    """
    spark = aligned_df.sparkSession
    with session_settings(spark, _WIDE_ROW_SETTINGS):
        materialized_df = materialize(aligned_df.drop("widths"), "aligned")
        pair_expr = f"(bigint(id_a) << {_ID_BITS}) + id_b AS pair"
        pair_counts = materialize(
            link_counts(materialized_df).selectExpr(pair_expr, "n_docs", "is_best"),
            "pairs",
        )
        common_pairs = spark.sparkContext.broadcast(
            _commonest(pair_counts, max_broadcast_pairs)
        )
        scored_df = materialized_df.mapInArrow(
            partial(_score_batches, common_pairs), _SCORE_SCHEMA
        )
        indexed_df = materialize(
            scored_df.withColumn("row", F.monotonically_increasing_id()), "scored"
        )
    common_pairs.destroy()
    release(materialized_df)
    rare_scores = lookup_join(
        indexed_df.select("row", F.inline("rare")), pair_counts, "pair", "inner"
    ).groupBy("row")
    rare_scores = rare_scores.agg(
        F.expr("sum(n * int(is_best)) AS rare_best"),
        F.expr("sum(n * n_docs) AS rare_sum"),
    )
    total_exprs = (
        "n_best + ifnull(rare_best, 0) AS n_best",
        "count_sum + ifnull(rare_sum, 0) AS count_sum",
    )
    return indexed_df.join(rare_scores, "row", "left").selectExpr(
        *indexed_df.columns[:5], *total_exprs, "groups_sha256"
    )


class _Groups:
    """A batch of aligned rows as flat arrays: each tokenizer's IDs, with token counts per group and per row."""

    def __init__(self, rows: pa.RecordBatch):
        def decode_column(name: str) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = utf8_bytes(rows[name])
            return data.view("<u4").astype(np.int64), np.diff(offsets) // 4

        self.doc_ids = rows["doc_id"]
        (self.ids_a, self.n_a), (self.ids_b, self.n_b) = decode_column(
            "ids_a"
        ), decode_column("ids_b")
        (self.sizes_a, self.n_groups), (self.sizes_b, _) = decode_column(
            "sizes_a"
        ), decode_column("sizes_b")
        if max(self.ids_a.max(initial=0), self.ids_b.max(initial=0)) >> _ID_BITS:
            raise ValueError(
                f"Links can be counted only for ids below {1 << _ID_BITS:,}"
            )

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Groups"]:
        """Yield a partition's rows as `_Groups` slices of bounded size."""
        for batch in batches:
            for chunk in pa.table(batch).to_batches(1 << _ROW_BITS):
                yield from (
                    cls(chunk[row_slice])
                    for row_slice in text_slices(chunk["ids_a"], _SLICE_BYTES)
                )
            release_memory()

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of packed ID pairs, row indices and link counts, sorted by pair and row."""
        if self.sizes_a @ self.sizes_b <= _LINKS_PER_TOKEN * len(self.ids_a):
            keys, counts = count_keys(
                self._linked(self.ids_a, self.sizes_a, self.ids_b, self.sizes_b)[0]
            )
        else:
            # A long span with no shared boundary is one large group. Deduplicate its IDs to limit the cross product.
            *distinct_a, counts_a = _distinct_per_group(self.ids_a, self.sizes_a)
            *distinct_b, counts_b = _distinct_per_group(self.ids_b, self.sizes_b)
            keys, indices_a, indices_b = self._linked(*distinct_a, *distinct_b)
            keys, counts = merge_counts(
                [(keys, counts_a[indices_a] * counts_b[indices_b])]
            )
        return keys >> _ROW_BITS, keys & (1 << _ROW_BITS) - 1, counts

    def digests(self) -> list[str]:
        """Return the SHA-256 digest of each row's serialized groups."""
        ends_a = np.cumsum(self.sizes_a)
        ends_b = np.cumsum(self.sizes_b)
        is_b = np.repeat(
            np.tile([False, True], len(ends_a)),
            np.column_stack([self.sizes_a, self.sizes_b]).ravel(),
        )
        entries = np.empty(len(is_b), np.int64)
        entries[np.flatnonzero(~is_b)], entries[np.flatnonzero(is_b)] = (
            self.ids_a,
            self.ids_b,
        )
        entries *= len(_SEPARATORS)
        entries[ends_a + ends_b - self.sizes_b - 1] += _SEPARATORS.index("|")
        entries[ends_a + ends_b - 1] += _SEPARATORS.index(";")
        encoded = pa.array(entries).dictionary_encode()
        ids, separator_indices = np.divmod(
            encoded.dictionary.to_numpy(), len(_SEPARATORS)
        )
        serialized = pc.binary_join_element_wise(
            pc.cast(ids, "string"),
            pa.array(list(_SEPARATORS)).take(separator_indices),
            "",
        )
        texts = pa.ListArray.from_arrays(
            lengths_to_offsets(self.n_a + self.n_b), serialized.take(encoded.indices)
        )
        texts = pc.binary_join(texts, "").cast(pa.binary()).to_pylist()
        return [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in texts]

    def _linked(
        self,
        ids_a: np.ndarray,
        sizes_a: np.ndarray,
        ids_b: np.ndarray,
        sizes_b: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each link's packed (A ID, B ID, row) key and its indices into `ids_a` and `ids_b`."""
        group_indices = np.repeat(np.arange(len(sizes_a)), sizes_a)
        fanout = sizes_b[group_indices]
        indices_a = np.repeat(np.arange(len(ids_a)), fanout)
        indices_b = (
            np.arange(len(indices_a))
            + (
                lengths_to_offsets(sizes_b)[group_indices]
                - lengths_to_offsets(fanout)[:-1]
            )[indices_a]
        )
        row_indices = np.repeat(np.arange(len(self.n_groups)), self.n_groups)[
            group_indices
        ]
        return (
            (ids_a << _ID_BITS + _ROW_BITS | row_indices)[indices_a]
            | (ids_b << _ROW_BITS)[indices_b],
            indices_a,
            indices_b,
        )


def _distinct_per_group(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct IDs, the distinct count per group, and each ID's frequency within its group."""
    keys, counts = count_keys(np.repeat(np.arange(len(sizes)), sizes) << _ID_BITS | ids)
    return keys & (1 << _ID_BITS) - 1, np.bincount(keys >> _ID_BITS), counts


def _commonest(pair_counts: DataFrame, max_pairs: int) -> list[np.ndarray]:
    """Collect up to `max_pairs` of the most frequent pairs as column arrays, sorted by pair.

    Includes every pair whose count meets a power-of-two threshold, followed by a sentinel entry.
    """
    log2_bucket = F.floor(F.log2("n_docs"))
    histogram = sorted(pair_counts.groupBy(log2_bucket).count().collect(), reverse=True)
    selected_buckets = [
        row[0]
        for row, total in zip(
            histogram, np.cumsum([row[1] for row in histogram]), strict=True
        )
        if total <= max_pairs
    ]
    table = (
        pair_counts.filter(log2_bucket.isin(selected_buckets)).toArrow().sort_by("pair")
    )
    sentinels = np.iinfo(np.int64).max, 0, False
    return [
        np.append(values.to_numpy(), sentinel)
        for values, sentinel in zip(table.columns, sentinels, strict=True)
    ]


def _score_batches(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `_SCORE_SCHEMA` batches with each row's totals over the broadcast pairs and its other pairs in `rare`."""
    common_pairs, n_docs, is_best = common.value
    for groups in _Groups.of(batches):
        pairs, row_indices, counts = groups.links()
        starts = run_starts(pairs)
        lookup_indices = np.searchsorted(common_pairs, pairs[starts])
        lookup_indices = np.repeat(
            np.where(common_pairs[lookup_indices] == pairs[starts], lookup_indices, -1),
            np.diff(starts, append=len(pairs)),
        )
        sums = np.zeros((3, len(groups.doc_ids)), np.int64)
        for total, values in zip(
            sums,
            (counts, counts * is_best[lookup_indices], counts * n_docs[lookup_indices]),
            strict=True,
        ):
            np.add.at(total, row_indices, values)
        rare_indices = np.flatnonzero(lookup_indices < 0)
        rare_indices = rare_indices[np.argsort(row_indices[rare_indices])]
        rare_entries = pa.StructArray.from_arrays(
            [pairs[rare_indices], counts[rare_indices]], ["pair", "n"]
        )
        yield pa.record_batch(
            {
                "doc_id": groups.doc_ids,
                "n_a": groups.n_a,
                "n_b": groups.n_b,
                "n_groups": groups.n_groups,
                **dict(zip(("n_links", "n_best", "count_sum"), sums, strict=True)),
                "groups_sha256": groups.digests(),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(
                        row_indices[rare_indices], np.arange(sums.shape[1] + 1)
                    ),
                    rare_entries,
                ),
            }
        )
