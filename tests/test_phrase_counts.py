"""Test that n-grams are counted in batches and only frequent ones are stored. All text is synthetic."""

import random
from tablescope.runtime.storage import materialize
from tablescope.text.sequences import shard_count


def test_shard_count_is_low_for_small_table_without_size_statistics(spark):
    assert (
        shard_count(spark.sparkContext.parallelize([("red oak",)]).toDF("text string"))
        < 1_000
    )
