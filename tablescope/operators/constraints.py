"""Validate declared constraints, which Spark tables do not enforce natively."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.conditions import count_nulls
from tablescope.functions.names import as_name_list, columns, require_columns
from tablescope.operators.sets import concat_labelled
from tablescope.runtime.sizing import collect_bounded


class ConstraintError(ValueError):
    """Raised when rows violate a declared constraint."""


@dataclass(frozen=True)
class Constraint:
    """Base class for constraints on one or more columns of a named table."""

    table: str
    names: str | Sequence[str]

    def measure(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row with the table's row count (`n_rows`) and violation count (`n_violations`)."""
        raise NotImplementedError

    @property
    def _complete(self) -> Column:
        return count_nulls(as_name_list(self.names)) == 0

    def _rows_per_value(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        keys_df = _select(tables, self.table, self.names)
        return keys_df.groupBy(columns(keys_df.columns)).agg(
            F.count("*").alias("_rows")
        )


@dataclass(frozen=True)
class NotNull(Constraint):
    """Requires the columns to contain no nulls."""

    def measure(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        df = _select(tables, self.table, self.names)
        return df.agg(
            F.count("*").alias("n_rows"),
            F.count_if(~self._complete).alias("n_violations"),
        )


@dataclass(frozen=True)
class UniqueKey(Constraint):
    """Requires every fully non-null key to be unique. Each row after the first for a key counts as a violation."""

    def measure(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return _count_violations(
            self._rows_per_value(tables), F.when(self._complete, F.col("_rows") - 1)
        )


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """Requires every fully non-null key to exist in the referenced columns of the target table."""

    target_table: str
    target_names: str | Sequence[str]

    def measure(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        join_keys = as_name_list(self.names)
        target_keys_df = (
            _select(tables, self.target_table, self.target_names)
            .toDF(*join_keys)
            .distinct()
        )
        # Both sides already have one row per join key, so hot keys cannot skew this join.
        joined_df = self._rows_per_value(tables).join(
            target_keys_df.withColumn("_found", F.lit(True)), join_keys, "left"
        )
        return _count_violations(
            joined_df, F.when(self._complete & F.col("_found").isNull(), F.col("_rows"))
        )


def audit_constraints(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Constraint]
) -> DataFrame:
    """Return one row per named rule, with `n_rows`, `n_violations` and a `passed` flag."""
    results_df = concat_labelled(
        "rule", {name: rule.measure(tables) for name, rule in rules.items()}
    )
    return results_df.withColumn("passed", F.col("n_violations") == 0)


def enforce_constraints(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Constraint]
) -> None:
    """Raise `ConstraintError` if any rule is violated."""
    if not rules:
        return
    results_df = (
        audit_constraints(tables, rules).select("rule", "n_violations").coalesce(1)
    )
    violation_counts = {
        rule: count
        for rule, count in collect_bounded(results_df, len(rules), "rules")
        if count
    }
    if violation_counts:
        raise ConstraintError(f"Violations per rule: {violation_counts}")


def _select(
    tables: Mapping[str, DataFrame], table: str, names: str | Sequence[str]
) -> DataFrame:
    if table not in tables:
        raise ValueError(f"Unknown table {table!r}")
    require_columns(tables[table], as_name_list(names))
    return tables[table].select(columns(as_name_list(names)))


def _count_violations(key_counts: DataFrame, violations: Column) -> DataFrame:
    return key_counts.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(violations), F.lit(0)).alias("n_violations"),
    )
