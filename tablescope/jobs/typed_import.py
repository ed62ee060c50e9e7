"""Import untyped text into a table with typed columns."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.names import column
from tablescope.operators.cell_types import (
    cast_column,
    infer_types,
    parse_records,
    require_types,
)
from tablescope.runtime.sizing import create_small_dataframe, repartition_small_input
from tablescope.runtime.storage import materialize
from tablescope.sources.json_files import read_json_arrays
from tablescope.sources.outputs import write_table

log = logging.getLogger(__name__)


class Cast(NamedTuple):
    """A derived column: the `source` field cast to the `target` type (`int`, `float`, `bool` or `string`)."""

    source: str
    target: str


def import_json_dump(
    spark: SparkSession, path: str, output: str, known_fields: str | None = None
) -> DataFrame:
    """Write the objects in a JSON array file of any size to a table, and return that table.

    The schema is inferred from the keys of all objects, and `known_fields` sets explicit types for selected columns.
    Nothing is written unless the whole file is valid.
    """
    df = read_json_arrays(spark, path, known_fields)
    if not df.columns:
        raise ValueError(
            f"No object in {path} has a key; name the fields to store an empty table"
        )
    return write_table(df, output)


def import_records(
    lines: DataFrame,
    record_column: str,
    fields: Sequence[str],
    casts: Mapping[str, Cast],
    output: str,
) -> DataFrame:
    """Parse a column of CSV records into `fields`, infer their types from all values, and write and return `table`.

    Each entry in `casts` adds a column only if every value converts. Numeric and boolean casts use the raw text, while
    string casts use the typed field. Malformed records are quarantined in `set_aside`. Each failed cast is logged and
    recorded in `failed_casts` with a sample invalid value.
    """
    if unknown_columns := [
        cast.source for cast in casts.values() if cast.source not in fields
    ]:
        raise ValueError(
            f"Unknown columns {unknown_columns}; the records have {list(fields)}"
        )
    if conflicting_columns := [
        name for name in casts if name in (*fields, *lines.columns)
    ]:
        raise ValueError(f"The table already has the columns {conflicting_columns}")
    require_types(cast.target for cast in casts.values())

    parsed_df = materialize(
        parse_records(
            repartition_small_input(lines),
            record_column,
            dict.fromkeys(fields, "string"),
        ),
        "cells",
    )
    write_table(
        parsed_df.filter("malformed").select([column(name) for name in lines.columns]),
        f"{output}/set_aside",
    )
    valid_df = parsed_df.filter(~F.col("malformed")).drop(
        "malformed", *({record_column} - set(fields))
    )
    typed_df = infer_types(
        valid_df.withColumns(
            {name: column(cast.source) for name, cast in casts.items()}
        ),
        fields,
    )
    failures = []
    for name, cast in casts.items():
        try:
            source_df = (
                typed_df.withColumn(name, column(cast.source))
                if cast.target == "string"
                else typed_df
            )
            typed_df = cast_column(source_df, name, cast.target)
        except ValueError as error:
            log.warning("%s; the column is left out", error)
            failures.append((name, *cast, str(error)))
            typed_df = typed_df.drop(name)
    report = create_small_dataframe(
        lines.sparkSession,
        failures,
        "name string, source string, target string, problem string",
    )
    write_table(report, f"{output}/failed_casts")
    return write_table(typed_df, f"{output}/table")
