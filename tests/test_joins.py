"""Test that broadcast and salted joins return the same rows and that hot keys are spread across partitions."""

import pytest
from pyspark.sql import functions as F

from tablescope.operators.joins import attach_columns, join_tables, merge, anti_join
from tablescope.operators.skew import salted_join, lookup_join
from tablescope.runtime.session import session_settings
from tests.support import assert_rows, get_physical_plan

MATCHED = [(1, "a", "x"), (1, "b", "x"), (2, "c", "y")]
NULLS_MATCHED = [(None, "d", "z")]
LEFT_ONLY = [(4, "e", None)]
RIGHT_ONLY = [(5, None, "w")]


@pytest.fixture(params=["broadcast", "shuffled"])
def sides(request, table):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
    left_df = table(
        "id int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, "e")]
    )
    return left_df, table(
        "id bigint, name string", [(1, "x"), (2, "y"), (None, "z"), (5, "w")]
    )


@pytest.mark.parametrize(
    "how, extra",
    [("inner", []), ("left", LEFT_ONLY), ("outer", LEFT_ONLY + RIGHT_ONLY)],
)
def test_merge_is_null_safe(sides, how, extra):
    merged_df = merge(*sides, "id", how)
    assert merged_df.columns == ["id", "name", "name_right"]
    assert_rows(merged_df, MATCHED + NULLS_MATCHED + extra)


def test_null_keys_do_not_match_under_sql_null_semantics(sides):
    left_df, right_df = sides
    joined_df = join_tables(
        left_df, right_df.toDF("key", "label"), "outer", "id", "key", null_safe=False
    )
    assert_rows(
        joined_df,
        [*MATCHED, *LEFT_ONLY, *RIGHT_ONLY, (None, "d", None), (None, None, "z")],
    )
    assert_rows(anti_join(left_df, right_df, "id"), [(None, "d"), (4, "e")])


def test_attach_columns_overwrites_existing_columns(sides):
    assert_rows(
        attach_columns(*sides, "id"),
        [(1, "x"), (1, "x"), (2, "y"), (None, None), (4, None)],
    )


def test_merge_rejects_unsupported_join_type(table):
    with pytest.raises(ValueError, match="join type"):
        merge(table("id int", []), table("id int", []), "id", "right")


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_key_is_spread_across_partitions(spark, no_broadcast):
    facts_df = spark.range(30_000).withColumn("key", F.expr("if(id < 15000, 0, id)"))
    lookup_df = spark.range(30_000).selectExpr("id AS key", "string(id) AS name")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert max_partition_fraction(facts_df.join(lookup_df, "key")) > 0.5
        assert max_partition_fraction(lookup_join(facts_df, lookup_df, "key")) < 0.33
        pairs_df = salted_join(
            facts_df.filter("id < 400"),
            facts_df.filter("id < 300").toDF("other", "key"),
            "key",
        )
        assert pairs_df.distinct().count() == pairs_df.count() == 400 * 300
        assert max_partition_fraction(pairs_df) < 0.33


def test_lookup_join_broadcasts_only_within_size_threshold(spark):
    facts_df = spark.range(100)
    small_df = spark.range(10)
    large_df = spark.range(10_000_000)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts_df, small_df, "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup_join(facts_df, large_df.withColumn("v", F.lit(1)), "id")
    )
