"""Candidate pair generation for edit-distance name matching, using only equi-joins.

Both inputs have a unique `id` and a `forms` array of alternative representations of the name; only forms at
the same index are compared. Results are (`source_id`, `target_id`) pairs, which may contain duplicates and
still need to be verified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import pushdown_barrier
from tablescope.operators.ordering import head_per_group
from tablescope.operators.skew import salted_join, lookup_join
from tablescope.runtime.sizing import repartition_small_input, task_count
from tablescope.runtime.storage import materialize

_QGRAM_LENGTH = 5
_QGRAMS_PER_SOURCE = 5
_MAX_SPLITS = 3
# A further split must retain at most this fraction of a segment's pairs; otherwise it only inflates the row count.
_SPLIT_SELECTIVITY = 0.25
# Longer texts are allowed two edits even at a similarity of 100, so they always reach the segment search.
_MAX_ONE_EDIT_TEXT_LENGTH = 400
# Grid cell capacity: the number of same-length targets, and the number of sources (of any length) per bucket.
_TARGETS_PER_CELL = 1 << 16
_SOURCES_PER_SHARE = 1 << 17
_NAMES_PER_TASK = 1 << 14

# Lets a join on cell and key skip the shuffle when both sides are already partitioned by cell.
COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Hash each character and its repeat count to one bit.
_FINGERPRINT_SQL = """aggregate(
    transform(chars, (c, i) -> shiftleft(1L, hash(c, c <=> get(chars, i - 1), c <=> get(chars, i - 2)))),
    0L, (bits, bit) -> bits | bit)"""
_FINGERPRINT_FILTER_SQL = """bit_count(source_bits & ~target_bits) <= edits - greatest(-surplus, 0)
    AND bit_count(target_bits & ~source_bits) <= edits - greatest(surplus, 0)"""
# Hash each bigram to one of 128 bits. An edit removes at most two bigrams and adds at most two.
_BIGRAM_HASHES_SQL = (
    "transform(sequence(1, length(text) + 1), start -> hash(substr(padded, start, 2)))"
)
_BIGRAM_BITS_SQL = "aggregate(hashes, 0L, (bits, hash) -> bits | shiftleft(bigint(bit_get(hash, 6) = {half}), hash))"
_BIGRAM_FILTER_SQL = """bit_count(source_low & ~target_low) + bit_count(source_high & ~target_high)
        <= 2 * edits - greatest(-surplus, 0)
    AND bit_count(target_low & ~source_low) + bit_count(target_high & ~source_high)
        <= 2 * edits - greatest(surplus, 0)"""


@dataclass(frozen=True)
class SearchLimits:
    """Target counts above which a q-gram is considered frequent (`common`) or a segment hot (`crowded`)."""

    common: int = 256
    crowded: int = 4_096


def edits_allowed_sql(longer_length: str, score: str) -> str:
    """Return SQL for the maximum edit distance at which two texts still reach a rounded similarity of `score`."""
    return f"int({longer_length} * (201L - 2 * {score}) div 200)"


def most_edits_sql(length: str, score: str) -> str:
    """Like `edits_allowed_sql` when the other text's length is unknown; `score` must be at least 1."""
    return f"int({length} * (201L - 2 * {score}) div (2 * {score} - 1))"


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add `bits`, a character bitmask of `text`. An edit clears at most one bit and sets at most one."""
    chars = df.withColumn("chars", F.sort_array(F.split("text", "")))
    return chars.withColumn("bits", pushdown_barrier(F.expr(_FINGERPRINT_SQL))).drop(
        "chars"
    )


def one_edit_candidates(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return candidates covering all pairs within one edit, by joining on variants with at most one deletion."""

    def generate_deletion_variants(names: DataFrame, id_col: str) -> DataFrame:
        short_forms = _explode_forms(names).filter(
            F.length("text") <= _MAX_ONE_EDIT_TEXT_LENGTH
        )
        deletion_positions = short_forms.selectExpr(
            "*", "explode(sequence(0, length(text))) AS place"
        )
        return deletion_positions.selectExpr(
            f"id AS {id_col}",
            "xxhash64(form, left(text, place - 1) || substr(text, place + 1)) AS key",
        )

    target_index = materialize(
        generate_deletion_variants(targets, "target_id"), "variants"
    )
    # Force a sort-merge join: the planner ignores the explode when estimating size and might broadcast the variants.
    return salted_join(
        generate_deletion_variants(sources, "source_id").hint("merge"),
        target_index,
        "key",
    ).drop("key")


def rare_qgram_candidates(
    sources: DataFrame, targets: DataFrame, threshold: int, limits: SearchLimits
) -> tuple[DataFrame, DataFrame]:
    """Return approximate candidates by joining each source to the targets that contain its rarest q-grams.

    This finds nearly all best matches cheaply, since rare q-grams are distinctive and typos seldom alter them all.
    That does not hold if a source's rarest q-grams include a frequent one, so it is also returned for a full search.
    """

    def extract_qgrams(names: DataFrame, side: str) -> DataFrame:
        padded = (
            _fingerprint_forms(names)
            .filter("form = 0")
            .withColumn("padded", F.expr("' ' || text || ' '"))
        )
        return padded.selectExpr(
            f"id AS {side}_id",
            f"bits AS {side}_bits",
            f"length(text) AS {side}_length",
            f"""explode(array_distinct(transform(sequence(1, greatest(length(padded) - {_QGRAM_LENGTH - 1}, 1)),
                start -> xxhash64(substr(padded, start, {_QGRAM_LENGTH}))))) AS key""",
        )

    target_index = materialize(extract_qgrams(targets, "target"), "name-pieces")
    counts = materialize(target_index.groupBy("key").count(), "piece-counts")
    matched_qgrams = lookup_join(
        extract_qgrams(sources, "source"), counts, "key", "inner"
    )
    rarest = head_per_group(
        matched_qgrams, _QGRAMS_PER_SOURCE, "source_id", ["count", "key"]
    )
    rarest = materialize(rarest, "rare-pieces")
    probes = rarest.filter(F.col("count") <= limits.common)
    frequent = rarest.filter(F.col("count") > limits.common)
    edit_bounds = {
        "surplus": F.expr("source_length - target_length"),
        "edits": F.expr(
            edits_allowed_sql("greatest(source_length, target_length)", str(threshold))
        ),
    }
    pairs = _union_pairs(
        [
            salted_join(probes, target_index, "key")
            .withColumns(edit_bounds)
            .filter(_FINGERPRINT_FILTER_SQL)
        ]
    )
    return pairs, sources.join(frequent.selectExpr("source_id AS id"), "id", "semi")


def segment_candidates(
    sources: DataFrame, targets: DataFrame, threshold: int, limits: SearchLimits
) -> DataFrame:
    """Return all pairs, with texts `a` and `b`, that may meet the source's `to_reach` score (at least `threshold`).

    If a target within k edits is split into more than k segments, one of them appears unchanged in the source
    at nearly the same offset (Li et al. 2011). Targets are therefore indexed by segment, and sources probe with
    the few substrings that could match one. The same property holds for the remainder of both texts once the
    shared segment is removed, so a hot segment such as ` inc` can be split further without losing matches.

    A name expands to hundreds of probes and even more pairs, so names are partitioned into grid cells by target length
    before being segmented and joined. With `COPARTITION_CONF` set, neither probes nor pairs are shuffled.
    Probes are the streamed side of a hash join against the cell's segments, so they are never sorted or spilled either.
    """
    sources = materialize(
        _with_bigram_bits(_fingerprint_forms(sources)), "source-forms"
    )
    targets = materialize(
        _with_bigram_bits(_fingerprint_forms(targets.select("id", "forms"))),
        "target-forms",
    )
    segment_count_sql = f"{most_edits_sql('size', str(threshold))} + 1 AS pieces"
    target_index, probes = _initial_targets(
        targets, segment_count_sql
    ), _initial_probes(sources, segment_count_sql)
    hot_keys_by_level = list(_hot_segments(target_index, limits.crowded))

    n_sources = sources.count()
    n_buckets = max(
        math.ceil(sources.filter("form = 0").count() / _SOURCES_PER_SHARE), 1
    )
    n_tasks = max(
        task_count(targets),
        (n_sources + targets.count()) * n_buckets // _NAMES_PER_TASK,
    )
    target_index, probes = (
        df.repartition(n_tasks, "cell")
        for df in _assign_grid_cells(target_index, probes, n_buckets)
    )
    candidate_dfs = []
    for hot_keys in [*map(F.broadcast, hot_keys_by_level), None]:
        target_index, probes = _extract_segments(target_index), _extract_substrings(
            probes
        )
        build_side = (
            target_index
            if hot_keys is None
            else target_index.join(hot_keys, "key", "anti")
        )
        joined = probes.join(
            build_side.drop("text", "size", "pieces").hint("shuffle_hash"),
            ["key", "cell"],
        )
        candidate_dfs.append(
            joined.filter(f"{_FINGERPRINT_FILTER_SQL} AND {_BIGRAM_FILTER_SQL}").select(
                "source_id", "target_id", "a", "b"
            )
        )
        if hot_keys is not None:
            target_index, probes = target_index.join(
                hot_keys, "key", "semi"
            ), probes.join(hot_keys, "key", "semi")
    return reduce(DataFrame.union, candidate_dfs)


def _assign_grid_cells(
    target_index: DataFrame, probes: DataFrame, n_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Add a `cell` partition key to both sides. Each cell pairs a source bucket with a bucket of same-length targets."""
    # Long names generate many substrings, so only probe lengths that occur among the targets.
    # Safe to broadcast: the number of distinct lengths is bounded by the length of the longest target.
    sizes = target_index.groupBy("key").agg(
        F.ceil(F.count("*") / _TARGETS_PER_CELL).alias("n_columns")
    )
    sizes = F.broadcast(materialize(sizes, "name-sizes"))

    def with_cell(df: DataFrame, row_sql: str, column_sql: str) -> DataFrame:
        grid = (
            df.join(sizes, "key")
            .withColumn("row", F.expr(row_sql))
            .withColumn("column", F.expr(column_sql))
        )
        return grid.select(
            *df.columns, F.xxhash64("key", "row", "column").alias("cell")
        )

    return (
        with_cell(
            target_index,
            f"explode(sequence(0L, {n_buckets - 1}L))",
            "pmod(xxhash64(target_id), n_columns)",
        ),
        with_cell(
            probes,
            f"pmod(xxhash64(source_id), {n_buckets}L)",
            "explode(sequence(0L, n_columns - 1))",
        ),
    )


def _hot_segments(target_index: DataFrame, hot_threshold: int) -> Iterator[DataFrame]:
    """Yield, for each split level, the few hot segment keys whose targets differ enough to justify another split."""
    for _ in range(1, _MAX_SPLITS):
        target_index = _extract_segments(target_index)
        counts = materialize(
            target_index.groupBy("key").count().filter(F.col("count") > hot_threshold),
            "crowded-segments",
        )
        if counts.isEmpty():
            return
        hot_rows = target_index.join(F.broadcast(counts), "key", "semi").withColumn(
            "crowd", F.col("key")
        )
        split_counts = _extract_segments(hot_rows).groupBy("crowd", "key").count()
        remaining_pairs = split_counts.groupBy(F.col("crowd").alias("key")).agg(
            F.expr("sum(pow(count, 2)) AS pairs_left")
        )
        selective_splits = counts.join(remaining_pairs, "key").filter(
            f"pairs_left <= {_SPLIT_SELECTIVITY} * pow(count, 2)"
        )
        hot_keys = materialize(selective_splits.select("key"), "crowded-segments")
        if hot_keys.isEmpty():
            return
        yield hot_keys
        target_index = target_index.join(F.broadcast(hot_keys), "key", "semi")


def _union_pairs(candidate_dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (pairs.select("source_id", "target_id") for pairs in candidate_dfs),
    )


def _with_bigram_bits(df: DataFrame) -> DataFrame:
    padded = df.withColumn("padded", pushdown_barrier(F.expr("' ' || text || ' '")))
    hashed = padded.withColumn("hashes", pushdown_barrier(F.expr(_BIGRAM_HASHES_SQL)))
    bitmask_cols = {
        name: F.expr(_BIGRAM_BITS_SQL.format(half=half))
        for half, name in enumerate(["low", "high"])
    }
    return hashed.withColumns(bitmask_cols).drop("padded", "hashes")


def _prefixed_columns(side: str) -> list[str]:
    return [f"{name} AS {side}_{name}" for name in ("id", "bits", "low", "high")]


def _initial_targets(targets: DataFrame, segment_count_sql: str) -> DataFrame:
    with_size = targets.withColumn("size", F.length("text"))
    return with_size.selectExpr(
        *_prefixed_columns("target"),
        "text AS b",
        "text",
        "size",
        segment_count_sql,
        "xxhash64(form, size) AS key",
    )


def _initial_probes(sources: DataFrame, segment_count_sql: str) -> DataFrame:
    """Generate one probe per source form and target length (`size`) within the allowed edit distance."""
    max_deletions, max_insertions = (
        build_sql("length(text)", "to_reach")
        for build_sql in (edits_allowed_sql, most_edits_sql)
    )
    sizes = F.expr(
        f"sequence(greatest(length(text) - {max_deletions}, 1), length(text) + {max_insertions})"
    )
    return (
        sources.withColumn("size", F.explode(sizes))
        .withColumn("longer", F.greatest(F.length("text"), "size"))
        .selectExpr(
            *_prefixed_columns("source"),
            "text AS a",
            "text",
            "size",
            "length(text) - size AS surplus",
            f"{edits_allowed_sql('longer', 'to_reach')} AS edits",
            segment_count_sql,
            "xxhash64(form, size) AS key",
        )
    )


def _explode_forms(names: DataFrame) -> DataFrame:
    return (
        repartition_small_input(names)
        .select("*", F.posexplode("forms").alias("form", "text"))
        .drop("forms")
    )


def _fingerprint_forms(names: DataFrame) -> DataFrame:
    return with_fingerprint(_explode_forms(names))


def _with_segment(df: DataFrame, last_segment_sql: str) -> DataFrame:
    """Explode to one row per segment of a target of length `size`, adding its index (`piece`), `start` and `width`.

    With more segments than characters, the first segment is empty and matches anything, so only that one is used.
    """
    return (
        df.withColumn(
            "piece",
            F.expr(f"explode(sequence(0, if(pieces > size, 0, {last_segment_sql})))"),
        )
        .withColumn("start", F.expr("int(bigint(size) * piece div pieces)"))
        .withColumn(
            "width", F.expr("int(bigint(size) * (piece + 1) div pieces) - start")
        )
    )


def _move_segment_to_key(df: DataFrame) -> DataFrame:
    """Hash the segment at `start` into `key` and remove it from `text`."""
    return df.withColumns(
        {
            "key": F.expr("xxhash64(key, piece, substr(text, start + 1, width))"),
            "text": F.expr("left(text, start) || substr(text, start + width + 1)"),
            "size": F.expr("size - width"),
        }
    ).drop("piece", "start", "width")


def _extract_segments(target_index: DataFrame) -> DataFrame:
    return _move_segment_to_key(_with_segment(target_index, "pieces - 1"))


def _extract_substrings(probes: DataFrame) -> DataFrame:
    """Extract probe substrings. Some unchanged segment has exactly `piece` edits before it, which bounds its offset."""
    windows = _with_segment(probes, "edits").withColumns(
        {
            "first": F.expr(
                "greatest(start - piece, start + surplus - (edits - piece), 0)"
            ),
            "last": F.expr(
                "least(start + piece, start + surplus + (edits - piece), size + surplus - width)"
            ),
        }
    )
    starts = windows.withColumn(
        "start", F.expr("explode(if(first <= last, sequence(first, last), NULL))")
    )
    return _move_segment_to_key(starts).drop("first", "last")
