"""Read and write CSV files that have a header row and escape quotes by doubling them."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablescope.functions.cells import NULL_TOKENS, is_record, null_if_missing
from tablescope.functions.names import column, pushdown_barrier
from tablescope.operators.cell_types import parse_records
from tablescope.operators.skew import lookup_join
from tablescope.runtime.sizing import create_small_dataframe
from tablescope.sources.csv_records import PLACE, CsvRecords, inspect_splits, read_lines
from tablescope.sources.outputs import result_writer

# Name prefix for columns with an empty header cell; the column index is appended.
UNNAMED = "Unnamed"

# Matches a raw field and its trailing comma. Valid as both a Java and a Python regex.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_UNQUOTE_SQL = """if(startswith({0}, '"'), replace(substr({0}, 2, length({0}) - 2), '""', '"'), nullif({0}, ''))"""


class CsvOptions(NamedTuple):
    """CSV read options. `null_tokens` and empty unquoted cells become null. `encoding` must be one of `ENCODINGS`."""

    null_tokens: Sequence[str] = NULL_TOKENS
    encoding: str = "UTF-8"


class CsvParseResult(NamedTuple):
    """The parsed, typed rows and the quarantined malformed lines."""

    rows: DataFrame
    set_aside: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    layout: CsvOptions = CsvOptions(),
    with_place: bool = False,
) -> DataFrame:
    """Read CSV files, splitting large files across tasks. Without a schema, all columns are strings.

    The read fails on an unclosed or stray quote, a wrong field count, a value that cannot be cast to `schema`, invalid
    bytes for the encoding, or a header mismatch. `with_place` adds the source position columns in `PLACE`.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = CsvRecords.read(spark, path, layout.encoding, with_place)
    headers = {
        file: _column_names(file, header) for file, header in records.headers.items()
    }
    names = target_schema.names if target_schema else next(iter(headers.values()), [])
    _validate_headers(headers, names)
    position_cols = PLACE if with_place else []
    fields_df = _with_fields(records.table, F.lit(len(names)), path)
    cells_df = fields_df.selectExpr(
        *(_UNQUOTE_SQL.format(f"fields[{i}]") for i in range(len(names))),
        *position_cols,
    )
    string_cols = [
        null_if_missing(name, layout.null_tokens).alias(name) for name in names
    ]
    df = cells_df.toDF(*names, *position_cols).select(*string_cols, *position_cols)
    return (
        df.select(*map(_cast_field, target_schema), *position_cols)
        if target_schema
        else df
    )


def read_csv_with_file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files whose headers may differ, returning each record's `cells` and its file's `header` as arrays."""
    records = CsvRecords.read(spark, path, with_place=True)
    headers = (_header_cells(file, header) for file, header in records.headers.items())
    df = lookup_join(
        records.table,
        create_small_dataframe(
            spark, enumerate(headers), "_file bigint, header array<string>"
        ),
        "_file",
    )
    fields_df = _with_fields(df, F.size("header"), path)
    return fields_df.selectExpr(
        "header", f"transform(fields, field -> {_UNQUOTE_SQL.format('field')}) AS cells"
    )


def read_csv_lines(
    spark: SparkSession, path: str, fields: Mapping[str, str], strict: bool = False
) -> CsvParseResult:
    """Read CSV files line by line, so that a malformed line cannot corrupt subsequent records.

    `fields` declares the columns as in `parse_records`. Malformed lines are quarantined with their file name, or raise
    `ValueError` if `strict`. All files must have the same header, and any line equal to it is skipped as a header.
    """
    raw_df = read_lines(spark, path)
    splits = (
        split for split in reversed(inspect_splits(raw_df)) if split["first_line"]
    )
    headers = dict(
        sorted(
            {
                split["path"]: split["first_line"].removesuffix("\r")
                for split in splits
            }.items()
        )
    )
    raw_df = raw_df.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    header = next(iter(headers.values()), None)
    _validate_headers(headers, header)
    lines_df = raw_df.filter(~F.col("line").eqNullSafe(header))
    lines_df = lines_df.select(
        F.col("line").alias("record"), F.substring_index("path", "/", -1).alias("file")
    )
    malformed_df = lines_df.filter(~is_record("record", len(fields)))
    malformed_row = malformed_df.first() if strict else None
    if malformed_row is not None:
        raise ValueError(
            f"Malformed line in {malformed_row['file']}: {malformed_row['record']!r}"
        )
    parsed_df = parse_records(
        lines_df.select(F.col("record").alias("_record")), "_record", fields
    )
    return CsvParseResult(
        parsed_df.filter(~F.col("malformed")).drop("_record", "malformed"), malformed_df
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a directory of UTF-8 CSV files, each with a header, overwriting any previous export at `path`."""
    result_writer(df, path, "csv", partition_by).options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path)


def _header_cells(file: str, header: str) -> list[str]:
    if not re.fullmatch(f"(?:{_FIELD_PATTERN})+", f"{header},"):
        raise ValueError(f"Malformed CSV header in {file}: {header[:200]!r}")
    cells = (
        field[1:-1].replace('""', '"') if '"' in field else field
        for field in re.findall(_FIELD_PATTERN, f"{header},")
    )
    return [cell or f"{UNNAMED}: {i}" for i, cell in enumerate(cells)]


def _column_names(file: str, header: str) -> list[str]:
    """Parse column names from the header, appending the column index to case-insensitive duplicates."""
    cells = _header_cells(file, header)
    name_counts = Counter(map(str.lower, cells))
    return [
        cell if name_counts[cell.lower()] == 1 else f"{cell}{i}"
        for i, cell in enumerate(cells)
    ]


def _validate_headers(headers: Mapping[str, object], expected: object) -> None:
    for file, header in headers.items():
        if header != expected:
            raise ValueError(
                f"The header {header!r} of {file} does not conform to {expected!r}"
            )


def _with_fields(records_df: DataFrame, n_fields: Column, path: str) -> DataFrame:
    """Split each `record` into raw `fields`. Most records contain no quotes, so a plain split is the fast path."""
    record = F.col("record")
    terminated = F.concat("record", F.lit(","))
    regex_fields = F.when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        F.regexp_extract_all(terminated, F.lit(_FIELD_PATTERN), 1),
    )
    fields = F.when(
        record.contains('"') | record.contains("\r"), regex_fields
    ).otherwise(F.split(record, ","))
    parse_error = F.raise_error(
        F.concat(F.lit(f"MALFORMED record in {path}: "), F.left(record, F.lit(200)))
    )
    fields_df = records_df.withColumn("fields", pushdown_barrier(fields))
    return fields_df.filter(
        F.when(F.array_size("fields") == n_fields, True).otherwise(parse_error)
    )


def _cast_field(field: StructField) -> Column:
    raw_value = column(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    error_prefix = F.lit(
        f"Column {field.name} is {field.dataType.simpleString()} but holds "
    )
    cast_error = F.when(
        raw_value.isNotNull(), F.raise_error(F.concat(error_prefix, raw_value))
    )
    return F.coalesce(raw_value.try_cast(field.dataType), cast_error).alias(field.name)
