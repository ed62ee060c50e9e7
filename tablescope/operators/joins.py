"""Equi-joins, anti joins and many-to-many joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import as_name_list, column, columns, require_columns
from tablescope.operators.columns import drop_columns
from tablescope.operators.skew import salted_join, lookup_join
from tablescope.runtime.sizing import fits_broadcast

JOIN_TYPES = ("inner", "left", "outer")
COLLISION_SUFFIX = "_right"


def join_tables(
    left: DataFrame,
    right: DataFrame,
    how: str,
    left_on: str,
    right_on: str,
    null_safe: bool = True,
) -> DataFrame:
    """Perform an inner, left or outer join on one column per side; duplicate keys yield every matching pair.

    Null keys match each other unless `null_safe` is false. The result has the left columns followed by the
    right columns, excluding the right join key. For right-only rows, that key populates the left key column.
    Right columns with conflicting names get the suffix `_right`.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"Unknown join type {how!r}; use one of {JOIN_TYPES}")
    require_columns(left, [left_on])
    require_columns(right, [right_on])
    rename_map = _resolve_name_collisions(
        [name for name in right.columns if name != right_on], left.columns
    )

    def build_join_key(name: str):
        # Wrapping the key in a struct makes the join null-safe, because null struct fields compare equal.
        return (
            F.struct(column(name).alias("value")) if null_safe else column(name)
        ).alias("_key")

    left_keyed = left.select("*", build_join_key(left_on))
    right_keyed = right.select(
        build_join_key(right_on),
        *(column(old).alias(new) for old, new in rename_map.items()),
    )
    if how == "inner":
        joined = salted_join(left_keyed, right_keyed, "_key")
    elif fits_broadcast(right_keyed):
        joined = left_keyed.join(right_keyed, "_key", "left")
    else:
        # Compute matched and unmatched rows separately: an outer join cannot split a hot key on its nullable side.
        unmatched = anti_join(left_keyed, right_keyed, "_key")
        joined = salted_join(left_keyed, right_keyed, "_key").unionByName(
            unmatched, allowMissingColumns=True
        )
    if how == "outer":
        key = F.col("_key.value" if null_safe else "_key")
        unmatched = anti_join(right_keyed, left_keyed, "_key").withColumn(left_on, key)
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined.select(columns([*left.columns, *rename_map.values()]))


def merge(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Join on a column that has the same name in both tables. See `join_tables`."""
    return join_tables(left, right, how, on, on, null_safe)


def attach_columns(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Add or replace columns from a lookup table with at most one row per key; unmatched rows get null."""
    keys = as_name_list(on)
    require_columns(df, keys)
    require_columns(lookup_df, keys)
    value_cols = [name for name in lookup_df.columns if name not in keys]
    joined = lookup_join(drop_columns(df, value_cols), lookup_df, keys)
    return joined.select(columns(dict.fromkeys([*df.columns, *value_cols])))


def anti_join(
    df: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    other_on: str | Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows whose key is not in `other`, with SQL `NOT EXISTS` semantics."""
    keys = as_name_list(on)
    other_keys = as_name_list(other_on or on)
    require_columns(df, keys)
    require_columns(other, other_keys)
    distinct_keys = other.select(columns(other_keys)).toDF(*keys).distinct()
    return lookup_join(df, distinct_keys, keys, "anti").select(columns(df.columns))


def bridge_join(
    left: DataFrame,
    bridge: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    count_col: str = "n_links",
) -> DataFrame:
    """Join two keyed tables through a many-to-many bridge table that contains both key columns.

    Returns one row per linked pair whose keys exist in both tables, with its link count. The bridge table is
    aggregated first, so duplicate links are not shuffled through the joins.
    """
    pairs = bridge.groupBy(columns([left_key, right_key])).agg(
        F.count("*").alias(count_col)
    )
    return lookup_join(
        lookup_join(pairs, left, left_key, "inner"), right, right_key, "inner"
    )


def _resolve_name_collisions(
    names: list[str], existing_names: list[str]
) -> dict[str, str]:
    used_names = {name.lower() for name in existing_names}
    rename_map = {}
    for name in names:
        rename_map[name] = name
        while rename_map[name].lower() in used_names:
            rename_map[name] += COLLISION_SUFFIX
        used_names.add(rename_map[name].lower())
    return rename_map
