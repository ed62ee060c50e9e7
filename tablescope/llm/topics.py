"""Unsupervised topic modelling with spherical k-means on hashed TF-IDF vectors (Dhillon and Modha 2001).

Centres are initialized from the full corpus rather than a random sample. Subspace iteration finds the principal
directions, and a varimax rotation aligns each with one group of words (Rohe and Zeng 2023). Every pass is a sum over
materialized bags of words, and only a topic-by-term matrix is collected from the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import ColumnOrName, column, require_columns
from tablescope.llm.tallies import count_keys
from tablescope.llm.texts import (
    Words,
    to_binary_array,
    map_slices,
    lengths_to_offsets,
    text_slices,
    utf8_bytes,
)
from tablescope.runtime.batches import CachedRows

N_TERMS = 1 << 14

_ENTRY_DTYPE = np.dtype([("term", "<u2"), ("weight", "<f2")])
_SLICE_BYTES = 1 << 18
_ROTATION_STEPS = 50
_TINY = np.finfo(float).tiny


def bag_of_words(text: ColumnOrName) -> Column:
    """Return a struct of `n_tokens`, the total word count, and `bag`, the hashed terms with log-scaled frequencies.

    A bag has at most `N_TERMS` entries regardless of text length. Null or blank text produces an empty bag.
    """

    def build_bags(texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        keys, counts = count_keys(
            words.rows() * N_TERMS + (words.hashes() % N_TERMS).view(np.int64)
        )
        entries = np.empty(len(keys), _ENTRY_DTYPE)
        entries["term"], entries["weight"] = keys % N_TERMS, 1 + np.log(counts)
        bags = to_binary_array(
            entries.view(np.uint32),
            lengths_to_offsets(np.bincount(keys // N_TERMS, minlength=len(texts))),
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), bags.cast(pa.binary())], ["n_tokens", "bag"]
        )

    @F.arrow_udf("n_tokens bigint, bag binary")
    def build_bags_udf(texts: pa.Array) -> pa.Array:
        return map_slices(build_bags, texts)

    return build_bags_udf(column(text))


@dataclass(frozen=True)
class TopicModel:
    """Holds each term's inverse document frequency (`rarity`) and one unit or zero vector per topic (`centres`)."""

    rarity: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(
        cls,
        bags: DataFrame,
        n_topics: int = 8,
        direction_passes: int = 4,
        centre_passes: int = 3,
        bag_column: str = "bag",
    ) -> "TopicModel":
        """Fit up to `n_topics` topics on a materialized table of bags, using the given passes plus one for the IDF.

        Null and empty bags are ignored, and duplicate rows are counted each time. A corpus with no words has no topics.
        """
        if not 1 <= n_topics <= N_TERMS or min(direction_passes, centre_passes) < 1:
            raise ValueError(
                f"Ask for 1 to {N_TERMS:,} topics, and at least one pass of each kind"
            )
        require_columns(bags, [bag_column])
        with CachedRows(bags.select(column(bag_column)), keep=False) as rows:
            counts = rows.total(
                partial(_sum_statistic, _document_frequencies, np.ones(N_TERMS)),
                (N_TERMS + 1,),
            )
            idf = np.log((counts[-1] + 1) / np.maximum(counts[:-1], 1))

            def aggregate(
                statistic: Callable[..., np.ndarray], directions: np.ndarray
            ) -> np.ndarray:
                return rows.total(
                    partial(_sum_statistic, partial(statistic, directions), idf),
                    directions.shape,
                )

            directions = np.random.default_rng(0).normal(size=(n_topics, N_TERMS))
            for _ in range(direction_passes):
                directions = np.linalg.qr(
                    aggregate(_power_iteration_step, directions.astype(np.float32)).T
                ).Q.T
            centres = _rotate_components(directions)
            for _ in range(centre_passes):
                sums = aggregate(_topic_sums, centres.astype(np.float32))
                centres = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(
                    min=_TINY
                )
        return cls(idf, centres.astype(np.float32))

    def topic(self, bag: ColumnOrName) -> Column:
        """Return the index of the most similar centre (lowest on ties), or null if the bag shares no term with any."""
        idf, centres = self.rarity, self.centres

        def assign_topics(bags: pa.Array) -> pa.Array:
            similarity = _TfidfVectors(bags, idf).along(centres)
            return pa.array(
                similarity.argmax(axis=0), pa.int32(), mask=similarity.max(axis=0) <= 0
            )

        @F.arrow_udf("int")
        def assign_topics_udf(bags: pa.Array) -> pa.Array:
            return map_slices(assign_topics, bags, _SLICE_BYTES)

        return assign_topics_udf(column(bag))


class _TfidfVectors:
    """A batch of bags as L2-normalized sparse TF-IDF vectors in coordinate format (`rows`, `terms`, `values`)."""

    def __init__(self, bags: pa.Array, rarity: np.ndarray):
        data, offsets = utf8_bytes(bags)
        entries = data.view(_ENTRY_DTYPE)
        self.sizes = np.diff(offsets) // _ENTRY_DTYPE.itemsize
        self.rows = np.repeat(np.arange(len(bags)), self.sizes)
        self.terms = entries["term"].astype(np.intp)
        values = entries["weight"] * rarity.take(self.terms)
        norms = np.sqrt(self._row_sums(values * values)).clip(min=_TINY)
        self.values = (values / norms.take(self.rows)).astype(np.float32)

    def along(self, directions: np.ndarray) -> np.ndarray:
        """Return the dot products as a matrix with one row per direction and one column per bag."""
        return np.stack(
            [
                self._row_sums(self.values * direction.take(self.terms))
                for direction in directions
            ]
        )

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(
            values, lengths_to_offsets(self.sizes)[:-1][is_nonempty]
        )
        return sums


def _sum_statistic(
    statistic: Callable[[_TfidfVectors], np.ndarray],
    rarity: np.ndarray,
    batch: pa.RecordBatch,
) -> np.ndarray:
    bags = batch.column(0)
    return sum(
        statistic(_TfidfVectors(bags[rows], rarity))
        for rows in text_slices(bags, _SLICE_BYTES)
    )


def _document_frequencies(vectors: _TfidfVectors) -> np.ndarray:
    """Return each term's document frequency, followed by the number of non-empty bags."""
    return np.append(
        np.bincount(vectors.terms, minlength=N_TERMS), np.count_nonzero(vectors.sizes)
    )


def _power_iteration_step(directions: np.ndarray, vectors: _TfidfVectors) -> np.ndarray:
    """For each direction, sum the vectors weighted by their projection onto it."""
    weighted_values = (
        vectors.values * projection.repeat(vectors.sizes)
        for projection in vectors.along(directions)
    )
    return np.stack(
        [np.bincount(vectors.terms, values, N_TERMS) for values in weighted_values]
    )


def _topic_sums(centres: np.ndarray, vectors: _TfidfVectors) -> np.ndarray:
    """Assign each vector to its most similar centre and return the sum of the vectors per centre."""
    flat_indices = (
        vectors.along(centres).argmax(axis=0).take(vectors.rows) * N_TERMS
        + vectors.terms
    )
    return np.bincount(flat_indices, vectors.values, centres.size).reshape(
        centres.shape
    )


def _rotate_components(directions: np.ndarray) -> np.ndarray:
    """Apply a varimax rotation to orthonormal directions, flipping signs so the few large loadings are positive."""
    rotated = directions
    for _ in range(_ROTATION_STEPS):
        squares = rotated * rotated
        u, _, vt = np.linalg.svd(
            rotated * (squares - squares.mean(axis=1, keepdims=True)) @ directions.T
        )
        rotated = u @ vt @ directions
    return np.where(
        (rotated * rotated * rotated).sum(axis=1, keepdims=True) < 0, -rotated, rotated
    )
