"""Count near-duplicate links per set without materializing the pairs.

Most links in a large component are counted by comparing sets to the component's core. Only unresolved sets need
further comparison, and they are encoded as differences from the core. These and the sets of small components are
partitioned into tiles. Each tile pair is processed in one task, using only the sets that share a prefix n-gram with an
unresolved candidate in the other tile. One matrix product per fragment of the n-gram ordering gives partial overlaps,
which are summed per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.family_cores import (
    compare_to_cores,
    shared_difference_credit,
    compute_excess,
)
from tablescope.llm.selection import filter_by_ids
from tablescope.operators.skew import salted_join, lookup_join
from tablescope.runtime.storage import materialize

_SETS_PER_TILE, _SHINGLES_PER_TILE = 256, 1 << 19
_SHINGLES_AT_ONCE = 1 << 12


def count_near_duplicate_links(
    set_stats: DataFrame, sets: DataFrame, prefixes: DataFrame, parts: int, whole: int
) -> DataFrame:
    """Return partial link counts (`id`, `count`) at a Jaccard threshold of `parts / whole`.

    Summing `count` per `id` gives the total `copies` of all other sets that meet the threshold. `set_stats` holds each
    set's `id`, `size`, `component` and `copies`, and `sets` holds its `segments`. `prefixes` must contain a shared
    `shingle` for every similar pair.
    """
    members = materialize(_with_component_sizes(set_stats), "families")
    sets = sets.select("id", F.flatten("segments").alias("shingles"))
    # A single-tile component shuffles each set only once anyway, so it uses an empty core.
    excess = compute_excess(F.col("size"), 0, 0, parts, whole).alias("excess")
    tiled = members.filter("n_tiles = 1").select(
        "id", "component", "copies", excess, F.lit(0).alias("tile")
    )
    multi_tile_members = members.filter("n_tiles > 1")
    if multi_tile_members.isEmpty():
        return _count_in_tiles(
            tiled, sets, prefixes, shared_difference_credit(parts, whole)
        )

    core_diffs = compare_to_cores(
        filter_by_ids(sets, multi_tile_members.select("id")).join(
            multi_tile_members, "id"
        ),
        parts,
        whole,
    )
    unresolved = core_diffs.filter("is_open").withColumn("size", F.size("differences"))
    assignments = _with_component_sizes(unresolved.drop("differences")).withColumn(
        "tile", F.expr("pmod(xxhash64(id), n_tiles)")
    )
    shingle_sets = filter_by_ids(sets, tiled.select("id")).union(
        unresolved.select("id", "differences")
    )
    tiled = materialize(tiled.union(assignments.select(tiled.columns)), "tiled")
    return _count_in_tiles(
        tiled, shingle_sets, prefixes, shared_difference_credit(parts, whole)
    ).union(core_diffs.select("id", "n_sure"))


def _with_component_sizes(sets: DataFrame) -> DataFrame:
    """Add each component's `n_sets` and required `n_tiles`, dropping singleton components."""
    n_tiles = F.ceil(
        F.greatest(F.count("*") / _SETS_PER_TILE, F.sum("size") / _SHINGLES_PER_TILE)
    ).alias("n_tiles")
    component_sizes = (
        sets.groupBy("component")
        .agg(n_tiles, F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    return lookup_join(
        sets, materialize(component_sizes, "families"), "component", "inner"
    )


def _visits(tiled: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one row per set and `other_tile` with a candidate link that `excess` values alone cannot confirm."""
    postings = lookup_join(prefixes.select("shingle", "id"), tiled, "id", "inner")
    tile_bounds = postings.groupBy(
        "shingle", "component", F.col("tile").alias("other_tile")
    )
    tile_bounds = materialize(
        tile_bounds.agg(F.max("excess").alias("other_excess")), "held"
    )
    probes = salted_join(postings, tile_bounds, ["shingle", "component"]).filter(
        "excess + other_excess > 0"
    )
    return probes.drop("shingle", "other_excess").distinct()


def _count_in_tiles(
    tiled: DataFrame, shingle_sets: DataFrame, prefixes: DataFrame, overlap_weight: int
) -> DataFrame:
    """Count links that depend on shared differences from the core, given as `shingles` per `id` in `shingle_sets`."""
    probes = _visits(tiled, prefixes).join(shingle_sets, "id")
    probes = probes.withColumns(
        {"low": F.least("tile", "other_tile"), "high": F.greatest("tile", "other_tile")}
    )

    def count_links(tile_pair: pa.Table) -> pa.Table:
        shingles = tile_pair["shingles"].combine_chunks()
        excess = tile_pair["excess"].to_numpy()
        overlaps = _pairwise_overlaps(
            shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy()
        )
        pair_excess = excess[:, None] + excess
        is_linked = (pair_excess > 0) & (pair_excess <= overlap_weight * overlaps)
        is_linked &= (
            tile_pair["other_tile"].to_numpy()[:, None] == tile_pair["tile"].to_numpy()
        )
        np.fill_diagonal(is_linked, False)
        return pa.table(
            {"id": tile_pair["id"], "count": is_linked @ tile_pair["copies"].to_numpy()}
        )

    return probes.groupBy("component", "low", "high").applyInArrow(
        count_links, "id bigint, count bigint"
    )


def _pairwise_overlaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets from their concatenated n-grams."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    n_shared = np.count_nonzero(counts > 1)
    for start in range(0, n_shared, _SHINGLES_AT_ONCE):
        in_chunk = (columns >= start) & (columns < start + _SHINGLES_AT_ONCE)
        incidence = np.zeros(
            (len(sizes), min(n_shared - start, _SHINGLES_AT_ONCE)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
