"""Resolve most matches in a large near-duplicate cluster without pairwise set comparisons.

A cluster's core is the n-grams present in a majority of its sets. A set's differences are its symmetric difference with
the core. The intersection size of two sets is the core size, minus the core n-grams each is missing, plus their shared
differences. The match condition can therefore be written as

    excess + other excess <= credit * shared differences

where a set's excess depends on that set alone. Pairs whose excesses sum to 0 or less match regardless of their shared
differences, so a cumulative sum ordered by excess counts them all.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.skew import lookup_join
from tablescope.runtime.storage import materialize, release


def shared_difference_credit(numerator: int, denominator: int) -> int:
    """Return how much excess one shared difference offsets at a Jaccard threshold of `numerator / denominator`."""
    return 2 * (numerator + denominator)


def compute_excess(
    size: Column,
    n_core: Column | int,
    n_missing: Column | int,
    numerator: int,
    denominator: int,
) -> Column:
    """Compute the excess of a set of `size` n-grams that lacks `n_missing` of the `n_core` core n-grams."""
    return size * (2 * numerator) + F.lit(numerator + denominator).cast("bigint") * (
        2 * n_missing - n_core
    )


def compare_to_cores(sets_df: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """Materialize each set's `differences`, `excess`, guaranteed match count (`n_sure`) and `is_open` flag.

    `is_open` marks sets that may have further matches. `sets_df` has `id`, `component`, `n_sets` (the component size),
    `copies` and `shingles`. A match counts once per copy of the other set. A core is at most twice the average set size
    in its cluster.
    """
    shingles_df = sets_df.select(
        "component", "n_sets", F.explode("shingles").alias("shingle")
    )
    majority_df = (
        shingles_df.groupBy("component", "n_sets", "shingle")
        .count()
        .filter("2 * count > n_sets")
    )
    cores_df = materialize(
        majority_df.groupBy("component").agg(F.collect_list("shingle").alias("core")),
        "cores",
    )
    joined_df = lookup_join(sets_df, cores_df, "component").withColumn(
        "core", F.expr("ifnull(core, array())")
    )
    joined_df = joined_df.withColumn("lacking", F.array_except("core", "shingles"))
    sizes = (F.size(name).cast("bigint") for name in ("shingles", "core", "lacking"))
    differences = F.concat("lacking", F.array_except("shingles", "core")).alias(
        "differences"
    )
    diffs_df = joined_df.withColumn(
        "excess", compute_excess(*sizes, numerator, denominator)
    )
    diffs_df = materialize(
        diffs_df.select("id", "component", "copies", differences, "excess"),
        "differences",
    )
    release(cores_df)

    # Upper bounds on the other set's excess: `sure` guarantees a match, `possible` assumes all differences are shared.
    excess = F.col("excess")
    max_credit = F.size("differences").cast("bigint") * shared_difference_credit(
        numerator, denominator
    )
    bounds_df = diffs_df.withColumns({"sure": -excess, "possible": max_credit - excess})
    totals_df = _cumulative_copies_by_excess(bounds_df)
    for bound in ("sure", "possible"):
        bounds_df = lookup_join(
            bounds_df,
            totals_df.toDF("component", bound, f"n_{bound}"),
            ["component", bound],
        )
    result_df = bounds_df.withColumn(
        "n_sure", F.expr("n_sure - if(excess <= 0, copies, 0)")
    )
    result_df = result_df.selectExpr(
        *diffs_df.columns, "n_sure", "n_possible - copies > n_sure AS is_open"
    )
    result_df = materialize(result_df, "differences")
    release(diffs_df, totals_df)
    return result_df


def _cumulative_copies_by_excess(bounds_df: DataFrame) -> DataFrame:
    """For each component and bound level, sum the copies of all sets whose excess is at most that level.

    Levels are integers, so a component's level count is bounded by its longest text, regardless of its number of sets.
    """
    unpivoted_df = bounds_df.selectExpr(
        "component",
        "stack(3, excess, copies, sure, 0L, possible, 0L) AS (level, copies)",
    )
    levels_df = unpivoted_df.groupBy("component", "level").agg(
        F.sum("copies").alias("copies")
    )
    running_total = F.sum("copies").over(
        Window.partitionBy("component").orderBy("level")
    )
    return materialize(levels_df.withColumn("copies", running_total), "levels")
