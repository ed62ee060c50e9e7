"""Spark catalog tables with declared schemas and keys, whose constraints are validated before writing."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.names import column, columns, quoted
from tablescope.operators.constraints import (
    Constraint,
    ConstraintError,
    ForeignKey,
    UniqueKey,
    NotNull,
    enforce_constraints,
)


@dataclass(frozen=True)
class TableSpec:
    """A table's column names, SQL types and constraints.

    `foreign_keys` maps a column to the table and column it references. If `buckets` is set, the table is bucketed by
    its primary key into that many buckets, so neither joins on that key nor insert validation need to shuffle it.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: Sequence[str]
    required: Sequence[str] = ()
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    buckets: int = 0

    def constraints(self) -> dict[str, Constraint]:
        """Return the table's constraints, keyed by name."""
        rules = {
            f"{self.name} required columns": NotNull(
                self.name, sorted({*self.primary_key, *self.required})
            ),
            f"{self.name} primary key": UniqueKey(self.name, self.primary_key),
        }
        for name, target in self.foreign_keys.items():
            rules[f"{self.name}.{name} foreign key"] = ForeignKey(
                self.name, name, *target
            )
        return rules


class Database:
    """A set of Parquet tables under one directory, created if missing and queryable in SQL as `<name>.<table>`."""

    def __init__(self, spark: SparkSession, folder: str, specs: Sequence[TableSpec]):
        self.name = f"tablescope_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        self._spark = spark
        self._specs = {spec.name: spec for spec in specs}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :folder",
            args={"folder": folder},
        )
        for spec in specs:
            schema_ddl = ", ".join(
                f"{quoted(name)} {data_type}"
                for name, data_type in spec.columns.items()
            )
            key = ", ".join(map(quoted, spec.primary_key))
            bucketing = (
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {spec.buckets} BUCKETS"
                if spec.buckets
                else ""
            )
            ddl = f"CREATE TABLE IF NOT EXISTS {self._qualified(spec.name)} ({schema_ddl}) USING parquet {bucketing}"
            spark.sql(
                f"{ddl} LOCATION :folder", args={"folder": f"{folder}/{spec.name}"}
            )

    def spec(self, name: str) -> TableSpec:
        """Return a table's specification."""
        return self._specs[name]

    def table(self, name: str) -> DataFrame:
        """Return a table as a DataFrame."""
        return self._spark.table(self._qualified(name))

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by name."""
        return {name: self.table(name) for name in self._specs}

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables, so that repeated loads are idempotent.

        Columns are matched by name, in any order. Nothing is written if a constraint would be violated.
        """
        self._check({name: self.typed(name, df) for name, df in tables.items()})
        for name, df in tables.items():
            self._write("OVERWRITE", name, df)

    def insert(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, raising on a constraint violation. Existing rows are not revalidated."""
        spec = self._specs[name]
        typed_df = self.typed(name, df)
        local_rules = {
            label: rule
            for label, rule in spec.constraints().items()
            if not isinstance(rule, ForeignKey)
        }
        enforce_constraints({name: typed_df}, local_rules)
        violations = {
            f"{name}.{key} foreign key": self.unknown_references(name, df, key)
            for key in spec.foreign_keys
        }
        keys_df = self.meet(
            name,
            typed_df.select(columns(spec.primary_key)).distinct(),
            spec.primary_key[0],
        )
        violations[f"{name} primary key"] = keys_df.filter("_stored IS NOT NULL")
        if violation_counts := {
            label: count
            for label, values_df in violations.items()
            if (count := values_df.count())
        }:
            raise ConstraintError(f"Offending values per rule: {violation_counts}")
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows that the caller has already validated."""
        self._write("INTO", name, df)

    def meet(self, name: str, df: DataFrame, lookup_column: str) -> DataFrame:
        """Left join `df` to the table on its primary key, adding the table's `lookup_column` as `_stored`.

        `df` must be unique on that key. It is repartitioned to match the table's buckets, or Spark might shuffle the
        table instead. An outer join is used because Spark would push a semi or anti join below the repartition.
        """
        join_keys = list(self._specs[name].primary_key)
        existing_df = self.table(name).select(
            *columns(join_keys), column(lookup_column).alias("_stored")
        )
        return self._by_bucket(name, df).join(existing_df, join_keys, "left")

    def unknown_references(
        self, name: str, df: DataFrame, foreign_key: str
    ) -> DataFrame:
        """Return distinct foreign key values missing from the target table. Rows in `df` may reference each other."""
        target, target_key = self._specs[name].foreign_keys[foreign_key]
        typed_df = self.typed(name, df)
        keys_df = (
            typed_df.select(column(foreign_key).alias(target_key)).dropna().distinct()
        )
        if target == name:
            keys_df = keys_df.join(
                typed_df.select(column(target_key)).distinct(), target_key, "anti"
            )
        if [target_key] == list(self._specs[target].primary_key):
            return (
                self.meet(target, keys_df, target_key)
                .filter("_stored IS NULL")
                .drop("_stored")
                .toDF(foreign_key)
            )
        return keys_df.join(self.table(target), target_key, "anti").toDF(foreign_key)

    def typed(self, name: str, df: DataFrame) -> DataFrame:
        """Cast `df` to the table's schema, filling missing columns with nulls."""
        return df.select(
            [
                (column(col_name) if col_name in df.columns else F.lit(None))
                .cast(data_type)
                .alias(col_name)
                for col_name, data_type in self._specs[name].columns.items()
            ]
        )

    def _check(self, changed: Mapping[str, DataFrame]) -> None:
        rules = {
            label: rule
            for spec in self._specs.values()
            for label, rule in spec.constraints().items()
            if rule.table in changed
            or (isinstance(rule, ForeignKey) and rule.target_table in changed)
        }
        enforce_constraints(
            {
                name: changed[name] if name in changed else self.table(name)
                for name in self._specs
            },
            rules,
        )

    def _by_bucket(self, name: str, df: DataFrame) -> DataFrame:
        spec = self._specs[name]
        bucket_cols = [
            column(col_name).cast(spec.columns[col_name])
            for col_name in spec.primary_key
        ]
        return df.repartition(spec.buckets, *bucket_cols) if spec.buckets else df

    def _write(self, mode: str, name: str, df: DataFrame) -> None:
        # Repartition first, or each task would write one file per bucket.
        df = self._by_bucket(name, df)
        column_list = ", ".join(map(quoted, df.columns))
        self._spark.sql(
            f"INSERT {mode} {self._qualified(name)} ({column_list}) SELECT * FROM {{rows}}",
            rows=df,
        )

    def _qualified(self, name: str) -> str:
        return f"{self.name}.{quoted(name)}"
