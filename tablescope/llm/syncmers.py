"""Document fingerprinting and positional matching with closed syncmers (Edgar 2021).

A window of `k` bytes (k-mer) is an anchor if its smallest substring of `s` bytes (s-mer) is its first or last. Selection
depends only on the window, so a passage has the same anchors wherever it occurs, and every passage of `2k - s` bytes
contains at least one. Anchors that two texts share at a constant shift indicate a common passage.
"""

from base64 import b64decode, b64encode
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.names import ColumnOrName, column, columns, require_columns
from tablescope.llm.texts import (
    map_slices,
    sliding_uint64_view,
    lengths_to_offsets,
    splitmix64,
    text_slices,
    utf8_bytes,
)
from tablescope.operators.skew import lookup_join
from tablescope.runtime.sizing import repartition_small_input
from tablescope.runtime.storage import materialize

_ORDER_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough for a slice to stay in the CPU cache across passes.
_SLICE_BYTES = 1 << 16


class Fingerprint(NamedTuple):
    """The UTF-8 byte offsets and 64-bit hashes of a text's anchors, in position order."""

    positions: np.ndarray
    hashes: np.ndarray

    def digest(self) -> str:
        """Return a 128-bit hex digest that identifies this fingerprint."""
        return xxhash.xxh3_128_hexdigest(
            self.positions.tobytes() + self.hashes.tobytes()
        )

    def encode(self) -> str:
        """Serialize to Base64, storing delta-encoded positions and the low 32 bits of each hash."""
        deltas = np.diff(self.positions, prepend=0)
        width = np.min_scalar_type(deltas.max()).itemsize
        return b64encode(
            b"".join(
                [bytes([width]), deltas.astype(f"<u{width}"), self.hashes.astype("<u4")]
            )
        ).decode()

    @classmethod
    def decode(cls, encoded: str) -> "Fingerprint":
        """Deserialize a fingerprint. Its hashes are 32-bit, so compare it only with other decoded fingerprints."""
        data = b64decode(encoded)
        n_anchors = (len(data) - 1) // (data[0] + 4)
        deltas = np.frombuffer(data, f"<u{data[0]}", n_anchors, offset=1)
        return cls(
            np.cumsum(deltas, dtype=np.int64),
            np.frombuffer(data[-4 * n_anchors :], "<u4"),
        )

    def likeness(self, other: "Fingerprint") -> float:
        """Return the similarity of two texts as the fraction of their anchors that lie in common passages.

        The n-th occurrence of a hash is matched with its n-th occurrence in the other text. A match counts if its
        position shift is zero or equals that of the previous or next match.
        """
        self_order = np.argsort(self.hashes, stable=True)
        other_order = np.argsort(other.hashes, stable=True)
        self_hashes = self.hashes[self_order]
        other_hashes = other.hashes[other_order]
        candidates = (
            other_hashes.searchsorted(self_hashes)
            + np.arange(len(self_hashes))
            - self_hashes.searchsorted(self_hashes)
        )
        is_match = (candidates < len(other_hashes)) & (
            other_hashes.take(candidates, mode="clip") == self_hashes
        )
        match_indices = self_order[is_match]
        shifts = (
            other.positions[other_order[candidates[is_match]]]
            - self.positions[match_indices]
        )[np.argsort(match_indices)]
        same_shift = np.concatenate([[False], shifts[1:] == shifts[:-1], [False]])
        return (
            2
            * np.count_nonzero(same_shift[1:] | same_shift[:-1] | (shifts == 0))
            / (len(self_hashes) + len(other_hashes))
        )


@dataclass(frozen=True)
class Syncmers:
    """Closed-syncmer anchor selection, with a density of about `2 / (k - s + 1)`.

    A text with no syncmers, such as a very short one, is hashed whole as a single anchor, and null is treated as empty.
    Identical texts therefore always have identical fingerprints and a similarity of 1. Texts are never truncated.
    """

    k: int = 24
    s: int = 8

    def __post_init__(self):
        if not 1 <= self.s <= 8 or self.k <= self.s:
            raise ValueError(
                "The inner length must be from 1 to 8, and less than the outer one"
            )

    def anchors(self, text: ColumnOrName) -> Column:
        """Return a text's fingerprint as an array of (`position`, `hash`) structs."""

        def build_anchor_lists(texts: pa.Array) -> pa.ListArray:
            positions, hashes = zip(*self.fingerprints(texts), strict=True)
            fields = [np.concatenate(positions), np.concatenate(hashes).view(np.int64)]
            offsets = lengths_to_offsets(
                [len(text_positions) for text_positions in positions]
            )
            return pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, ["position", "hash"])
            )

        @F.arrow_udf("array<struct<position: bigint, hash: bigint>>")
        def find_anchors(texts: pa.Array) -> pa.Array:
            return map_slices(build_anchor_lists, texts)

        return find_anchors(column(text))

    def compare(
        self, text: ColumnOrName, *others: ColumnOrName, n_encoded: int = 0
    ) -> Column:
        """Fingerprint several text columns and score each one's similarity to the first, using their serialized forms.

        Returns an array with one struct of `digest`, `n_anchors` and `likeness` per text. The first `n_encoded` structs
        also include the serialized fingerprint in `encoded`, which is nearly as long as the text.
        """
        fields = {
            "digest": pa.string(),
            "n_anchors": pa.int64(),
            "likeness": pa.float64(),
            "encoded": pa.string(),
        }

        def compare_row(fingerprints: tuple[Fingerprint, ...]) -> list[tuple]:
            encoded = [fingerprint.encode() for fingerprint in fingerprints]
            first, *rest = map(Fingerprint.decode, encoded)
            return [
                (
                    fingerprint.digest(),
                    len(fingerprint.hashes),
                    similarity,
                    encoded[i] if i < n_encoded else None,
                )
                for i, (fingerprint, similarity) in enumerate(
                    zip(fingerprints, [1.0, *map(first.likeness, rest)], strict=True)
                )
            ]

        @F.arrow_udf(
            "array<struct<digest: string, n_anchors: bigint, likeness: double, encoded: string>>"
        )
        def compare_texts(*texts: pa.Array) -> pa.Array:
            results = []
            for rows in text_slices(texts[0], _SLICE_BYTES):
                fingerprints = zip(
                    *(self.fingerprints(values[rows]) for values in texts), strict=True
                )
                results.append(
                    pa.array(
                        list(map(compare_row, fingerprints)),
                        pa.list_(pa.struct(fields)),
                    )
                )
            return pa.concat_arrays(results)

        return compare_texts(*columns([text, *others]))

    def fingerprints(self, texts: pa.Array) -> list[Fingerprint]:
        """Compute the fingerprint of each text in a batch."""
        return [
            fingerprint
            for rows in text_slices(texts, _SLICE_BYTES)
            for fingerprint in self._fingerprint_slice(texts[rows])
        ]

    def _fingerprint_slice(self, texts: pa.Array) -> list[Fingerprint]:
        data, offsets = utf8_bytes(texts)
        windows = sliding_uint64_view(
            np.concatenate([data, np.zeros(self.k + 8, np.uint8)])
        )
        smer_hashes = (
            _mask_low_bytes(windows, self.s) * _ORDER_MULTIPLIER >> 32
        ).astype(np.uint32)
        minima = _sliding_minimum(smer_hashes, self.k - self.s + 1)[: len(data)]
        starts = np.flatnonzero(
            (minima == smer_hashes[: len(data)])
            | (minima == smer_hashes[self.k - self.s :][: len(data)])
        )
        hashes = np.full(len(starts), self.k, np.uint64)
        for shift in range(0, self.k, 8):
            hashes = splitmix64(
                hashes
                ^ _mask_low_bytes(windows[starts + shift], min(self.k - shift, 8))
            )

        fingerprints = []
        for start, end in pairwise(offsets.tolist()):
            anchor_slice = slice(*starts.searchsorted([start, end - self.k + 1]))
            if anchor_slice.stop > anchor_slice.start:
                fingerprints.append(
                    Fingerprint(starts[anchor_slice] - start, hashes[anchor_slice])
                )
            else:
                text_hash = np.array(
                    [xxhash.xxh3_64_intdigest(data[start:end])], np.uint64
                )
                fingerprints.append(Fingerprint(np.zeros(1, np.int64), text_hash))
        return fingerprints


def repeated_passages(
    docs: DataFrame,
    syncmers: Syncmers = Syncmers(),
    min_bytes: int = 150,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find passages of at least `min_bytes` in which every anchor also occurs in a document with a smaller id.

    Returns the id, the `start` and `end` byte offsets, and the `first_doc_id` and `first_start` of the most common
    anchor alignment. Each anchor is joined only to its first occurrence, so a passage shared by a million documents
    yields about a million rows rather than all pairs. Rows with a null id are skipped, duplicate rows count once, and
    extra columns are ignored.
    """
    require_columns(docs, [id_column, text_column])
    texts = repartition_small_input(
        docs.select(column(id_column).alias("id"), column(text_column).alias("text"))
    )
    anchors = texts.filter("id IS NOT NULL").withColumn(
        "anchors", syncmers.anchors("text")
    )
    anchors = materialize(
        anchors.select("id", F.posexplode_outer("anchors")).select(
            "id", "pos", "col.*"
        ),
        "anchors",
    )
    hash_stats = anchors.groupBy("hash").agg(
        F.min(F.struct("id", "position")).alias("first"), F.max("id").alias("last")
    )
    first_occurrences = materialize(
        hash_stats.filter("first.id < last").drop("last"), "firsts"
    )
    duplicates = lookup_join(anchors, first_occurrences, "hash", "inner").filter(
        "id > first.id"
    )
    runs = duplicates.withColumn(
        "run",
        F.col("pos") - F.dense_rank().over(Window.partitionBy("id").orderBy("pos")),
    )
    passages = runs.groupBy("id", "run").agg(
        F.min("position").alias("start"),
        (F.max("position") + syncmers.k).alias("end"),
        F.mode(
            F.expr("struct(first.id, first.position - position AS shift)"),
            deterministic=True,
        ).alias("origin"),
    )
    return passages.filter(F.col("end") - F.col("start") >= min_bytes).select(
        F.col("id").alias(id_column),
        "start",
        "end",
        F.col("origin.id").alias("first_doc_id"),
        (F.col("start") + F.col("origin.shift")).alias("first_start"),
    )


def _mask_low_bytes(values: np.ndarray, n_bytes: int) -> np.ndarray:
    return values & np.uint64((1 << 8 * n_bytes) - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of `width` values by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
