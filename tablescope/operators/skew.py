"""Skew-aware equi-joins that keep partitions balanced when one key accounts for a large share of the rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tablescope.functions.names import as_name_list, columns, collection_literal
from tablescope.runtime.session import session_settings
from tablescope.runtime.sizing import (
    collect_bounded,
    estimate_size_bytes,
    fits_broadcast,
    task_count,
)
from tablescope.runtime.storage import materialize_bucketed

_BUCKETS_PER_TASK = 16
# The Bloom filter sets one bit per key hash and is stored as 64-bit words.
_KEYS_PER_WORD, _MOST_WORDS = 4, 1 << 20
_STORED_BYTES_PER_HASH_TABLE = 1 << 22
_MOST_FILES_PER_TASK = 256
# Each task sorts its rows by bucket. Keep compressed input splits small enough to sort in memory.
_SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has few rows per key.

    `how` is `left`, `inner`, `semi` or `anti`. If `lookup_df` is within the session's broadcast threshold, it is
    broadcast to avoid a shuffle. Otherwise, hot keys in `df` are salted across multiple tasks.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"Unknown lookup type {how!r}")
    keys = as_name_list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    salts = _salt_counts(df, keys)
    if salts is None:
        return df.join(lookup_df, keys, how)
    joined = _add_salt(df, salts, "_salt").join(
        _replicate(lookup_df, salts, "_salt"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def wide_lookup_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, on: str
) -> DataFrame:
    """Inner-join a large, wide `df` to a materialized lookup table, matching the `key` expression to its `on` column.

    If the lookup table is too large to broadcast, both sides are written with the same bucketing. Compressed columnar
    files are much smaller than shuffle data, and the result can be read repeatedly without another shuffle.
    Each task writes one file per bucket, so this falls back to `lookup_join` if too many buckets are needed.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_key", key)
    buckets = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(lookup_df) // _STORED_BYTES_PER_HASH_TABLE,
    )
    if fits_broadcast(lookup_df) or buckets > _MOST_FILES_PER_TASK:
        return lookup_join(df.withColumn(on, key), lookup_df, on, "inner")
    salts = _salt_counts(keyed, ["_key"])

    def bucket(
        side: DataFrame,
        salt_func: Callable[[DataFrame, Column, str], DataFrame],
        *drop_cols: str,
    ) -> DataFrame:
        salted = (
            side.withColumn("_slot", F.lit(0))
            if salts is None
            else salt_func(side, salts, "_slot")
        )
        hashed = salted.withColumn("_slot", F.hash("_key", "_slot"))
        return materialize_bucketed(hashed.drop(*drop_cols), buckets, "_slot")

    with session_settings(spark, _SMALL_SPLIT_CONF):
        df, lookup_df = bucket(keyed, _add_salt, "_key"), bucket(
            lookup_df.withColumnRenamed(on, "_key"), _replicate
        )
    # A plain equality would become a second join key alongside `_slot`, making Spark shuffle both sides on the pair.
    joined = df.join(lookup_df.hint("shuffle_hash"), "_slot").filter(
        F.array_contains(F.array("_key"), key)
    )
    return joined.drop(on).select(F.col("_key").alias(on), "*").drop("_key", "_slot")


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a `lookup_join` against a materialized lookup table that matches only a few rows of `df`.

    If the lookup table is too large to broadcast, a Bloom filter of bounded size is broadcast instead. It passes every
    matching row and rejects most others, which then skip the shuffle.
    """
    keys = as_name_list(on)
    if (
        fits_broadcast(lookup_df)
        or df.select(columns(keys)).dtypes != lookup_df.select(columns(keys)).dtypes
    ):
        return lookup_join(df, lookup_df, keys, how)
    candidates, unmatched = split_by_possible_match(df, lookup_df, keys)
    joined = lookup_join(candidates, lookup_df, keys, how)
    return (
        joined
        if how in ("inner", "semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_possible_match(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `left` into possible matches and definite non-matches with a Bloom filter, without shuffling it.

    `right` should be materialized, and the join keys must have the same types on both sides.
    """
    keys = as_name_list(on)
    n_words = min(right.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)

    def hash_keys(df: DataFrame) -> DataFrame:
        bit_cols = {
            "_word": F.expr("_place DIV 64"),
            "_bit": F.expr("shiftleft(1L, int(_place % 64))"),
        }
        hashed = df.withColumn(
            "_place", F.pmod(F.xxhash64(*columns(keys)), F.lit(64 * n_words))
        )
        return hashed.withColumns(bit_cols)

    bloom = hash_keys(right).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    probed = hash_keys(left).join(F.broadcast(bloom), "_word", "left")
    may_match = F.expr("ifnull(_bits & _bit, 0) != 0")
    return probed.filter(may_match).select(columns(left.columns)), probed.filter(
        ~may_match
    ).select(columns(left.columns))


def salted_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames whose keys may be skewed on either or both sides.

    Hot keys are salted in two dimensions: each side is salted along one axis and replicated along the other.
    """
    keys = as_name_list(on)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), keys)
    left_salts = _salt_counts(left, keys)
    right_salts = _salt_counts(right, keys)
    salt_cols = []
    if left_salts is not None:
        left = _add_salt(left, left_salts, "_row")
        right = _replicate(right, left_salts, "_row")
        salt_cols.append("_row")
    if right_salts is not None:
        left = _replicate(left, right_salts, "_column")
        right = _add_salt(right, right_salts, "_column")
        salt_cols.append("_column")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def _salt_counts(df: DataFrame, keys: list[str]) -> Column | None:
    """Return an expression for the number of salt values each row's key needs, or None if there are no hot keys.

    Rows are counted per key hash bucket, so the histogram has a fixed size regardless of key cardinality.
    Keys are cast to the types in `df` before hashing, so both join sides agree even if their key types differ.
    """
    n_tasks = task_count(df)
    n_buckets = n_tasks * _BUCKETS_PER_TASK
    types = {field.name: field.dataType for field in df.schema.toNullable()}
    cast_keys = [
        col.try_cast(types[name]) for name, col in zip(keys, columns(keys), strict=True)
    ]
    bucket = F.pmod(F.xxhash64(*cast_keys), F.lit(n_buckets)).cast("int")
    bucket_sizes = dict(
        collect_bounded(df.groupBy(bucket).count(), n_buckets, "key buckets")
    )
    rows_per_task = max(sum(bucket_sizes.values()) / n_tasks, 1)
    salts = [
        max(math.ceil(2 * bucket_sizes.get(bucket_id, 0) / rows_per_task), 1)
        for bucket_id in range(n_buckets)
    ]
    return collection_literal(salts, "array<int>")[bucket] if max(salts) > 1 else None


def _add_salt(df: DataFrame, salts: Column, name: str) -> DataFrame:
    """Add a salt derived from row values and partition ID, not row order, so task retries are deterministic."""
    atomic_cols = columns(
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    return df.withColumn(
        name, F.pmod(F.hash(*atomic_cols, F.spark_partition_id()), salts)
    )


def _replicate(df: DataFrame, salts: Column, name: str) -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), salts - 1)))
