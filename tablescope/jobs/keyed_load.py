"""Load batches into a table, enforcing its key constraints and quarantining rows that violate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import column, columns
from tablescope.operators.skew import sparse_lookup_join
from tablescope.runtime.storage import materialize, release
from tablescope.sources.catalog import Database, TableSpec

ERROR = "error"
MISSING_KEY = "missing key"
MISSING_VALUE = "missing value"
UNKNOWN_REFERENCE = "unknown reference"
DUPLICATE_KEY = "duplicate key"


def build_quarantine_spec(spec: TableSpec, row_column: str) -> TableSpec:
    """Return the spec of the quarantine table: all columns of `spec` plus `error`, keyed by `row_column`."""
    return TableSpec(
        f"{spec.name}_rejected",
        {**spec.columns, ERROR: "string"},
        [row_column],
        buckets=spec.buckets,
    )


def load_batch(
    database: Database, table_name: str, batch: DataFrame, row_column: str
) -> None:
    """Append a batch's valid rows to a table and its invalid rows to the matching quarantine table.

    The quarantine table (see `build_quarantine_spec`) must also be declared. `row_column` numbers rows in arrival
    order across all batches. Each rejected row records the first violation that applies: a null primary key, a null
    required value, an unmatched foreign key, or a duplicate of an earlier accepted row's key. Rejected rows are
    ignored when checking later rows for duplicates.

    Loads are idempotent: rows already in either table are skipped, so a batch can be replayed or retried after a
    failure. Existing rows in bucketed tables are not shuffled. Keys are checked without the other columns, so most
    batch rows are shuffled only once, into their buckets.
    """
    spec = database.spec(table_name)
    quarantine_table = build_quarantine_spec(spec, row_column).name
    typed_df = database.typed(table_name, batch)
    already_rejected_df = database.meet(
        quarantine_table, typed_df.select(column(row_column)), row_column
    ).filter("_stored IS NOT NULL")
    already_rejected_df = materialize(already_rejected_df.drop("_stored"), "seen")
    checked_df = materialize(
        sparse_lookup_join(
            _with_row_level_errors(database, spec, typed_df),
            already_rejected_df,
            row_column,
            "anti",
        ),
        "checked",
    )

    primary_key = list(spec.primary_key)
    batch_keys = checked_df.filter(F.col(ERROR).isNull()).groupBy(columns(primary_key))
    batch_keys = batch_keys.agg(
        F.min(column(row_column)).alias("_first"), (F.count("*") > 1).alias("_repeats")
    )
    duplicate_keys = database.meet(table_name, batch_keys, row_column).filter(
        "_repeats OR _stored IS NOT NULL"
    )
    first_occurrences = materialize(duplicate_keys.drop("_repeats"), "owners")
    new_rows = sparse_lookup_join(checked_df, first_occurrences, primary_key).filter(
        ~column(row_column).eqNullSafe(F.col("_stored"))
    )
    error = F.coalesce(
        ERROR,
        F.when(column(row_column) != F.coalesce("_stored", "_first"), DUPLICATE_KEY),
    )
    validated_df = new_rows.withColumn(ERROR, error).drop("_first", "_stored")

    database.append(table_name, validated_df.filter(F.col(ERROR).isNull()).drop(ERROR))
    database.append(quarantine_table, validated_df.filter(F.col(ERROR).isNotNull()))
    release(already_rejected_df, checked_df, first_occurrences)


def _with_row_level_errors(
    database: Database, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Add an `error` column with each row's first not-null or foreign key violation. Uniqueness is not checked."""
    error_exprs = [
        F.when(column(name).isNull(), MISSING_KEY) for name in spec.primary_key
    ]
    error_exprs += [
        F.when(column(name).isNull(), MISSING_VALUE) for name in spec.required
    ]
    flagged_df = df
    for index, name in enumerate(spec.foreign_keys):
        orphan_keys = database.unknown_references(spec.name, df, name)
        orphan_keys = materialize(
            orphan_keys.withColumn(f"_fault_{index}", F.lit(UNKNOWN_REFERENCE))
        )
        flagged_df = sparse_lookup_join(flagged_df, orphan_keys, name)
        error_exprs.append(F.col(f"_fault_{index}"))
    return flagged_df.select(
        *columns(spec.columns), F.coalesce(*error_exprs).alias(ERROR)
    )
