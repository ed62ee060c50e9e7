"""JSON readers that infer the schema from all objects, preserve nesting and fail on invalid JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablescope.sources.json_splits import split_arrays


def read_json_arrays(
    spark: SparkSession,
    path: str,
    known_fields: str | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Read files that each contain one JSON array into one row per object, splitting large files across tasks.

    `known_fields` is a partial DDL schema: its columns get the declared types and are included even if absent from
    the data. All other columns are inferred. See `split_arrays` for `in_order`.
    """
    return read_json_lines(spark, split_arrays(spark, path, in_order), known_fields)


def read_json_lines(
    spark: SparkSession, path: str, known_fields: str | None = None
) -> DataFrame:
    """Like `read_json_arrays`, but for files with one object or one array of objects per line."""
    reader = spark.read.options(
        mode="FAILFAST", allowSingleQuotes=False, allowNonNumericNumbers=False
    )
    inferred_df = reader.json(path)
    if known_fields is None:
        return inferred_df
    known_schema = StructType.fromDDL(known_fields)
    extra_fields = [
        field for field in inferred_df.schema if field.name not in known_schema.names
    ]
    return reader.schema(StructType([*known_schema, *extra_fields])).json(path)
