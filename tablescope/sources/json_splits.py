"""Split files that each contain one JSON array into many small arrays that can be parsed in parallel.

Files are split at closing braces, whether or not those end an object. Each chunk is scanned twice: once assuming it
starts outside a string, and once inside. Cumulative quote and bracket counts then determine which scan is correct, and
thus where the chunk's last complete element ends. Only the remainder is carried over to a later chunk.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.functions.names import pushdown_barrier
from tablescope.operators.skew import lookup_join
from tablescope.runtime.session import session_settings
from tablescope.runtime.storage import materialize, release, scratch_path
from tablescope.sources.splits import split_lines, split_runs

# A chunk's net depth change, its minimum depth after a closing bracket, and the end offset of the last such bracket.
_SCAN_STATS_FIELDS = "rise", "lowest", "last"
_CHUNK_SCHEMA = """key bigint, offset bigint, number bigint, text binary, size bigint, opening binary, n_quotes bigint,
    surveys array<struct<rise: bigint, lowest: bigint, last: bigint>>"""
_POSITION_COLUMNS = ["key", "offset", "number"]
_WHITE_SPACE = " \t\r\n"
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"[]{}'))
_BYTE_ORDER_MARK_SIZE = 3
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst|zstd)$"
# Tuned for large rows, since each row holds an entire chunk.
_CHUNK_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "200000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "parquet.page.size.row.check.min": "1",
}


def split_arrays(spark: SparkSession, path: str, in_order: bool = False) -> str:
    """Rewrite UTF-8 JSON array files with one smaller array per line, and return the output directory.

    A file that is not exactly one array fails here; errors within an element surface when the lines are parsed.
    `in_order` preserves element order (by file name, then position in the file) at the cost of a sort.
    """
    lines_df = split_lines(spark, path, "}")
    output_dir = scratch_path(spark, "json-lines")
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("xxhash64(_metadata.file_path) key", "path", "length")
    )
    with session_settings(spark, _CHUNK_SETTINGS):
        chunks_df = materialize(
            lines_df.select("key", "offset", F.col("line").cast("binary")).mapInArrow(
                _chunks, _CHUNK_SCHEMA
            )
        )
        states_df = materialize(
            _compute_chunk_states(chunks_df).join(files_df, "key"), "chunk-states"
        )
        if malformed_row := states_df.filter(~_is_well_formed()).first():
            raise ValueError(
                f"Malformed JSON: {malformed_row['path']} does not hold exactly one whole array of objects"
            )
        text_df = chunks_df.select(*_POSITION_COLUMNS, "text")
        boundaries_df = materialize(
            _with_carryover(text_df, states_df), "closing-chunks"
        )
        runs_df = lookup_join(text_df, boundaries_df, _POSITION_COLUMNS, "inner")
        _build_array_lines(
            runs_df.orderBy("path", "run") if in_order else runs_df
        ).write.text(output_dir)
    release(chunks_df, states_df, boundaries_df)
    return output_dir


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rows of `_CHUNK_SCHEMA`. A split's last line gets its own chunk because it may be the end of the file."""
    for (key, offset), runs in groupby(split_runs(batches), lambda run: run[0]):
        pending, chunk_index = [], 0
        for chunk_index, (_, lines) in enumerate(runs):
            lines = pa.concat_arrays([*pending, lines])
            pending = [lines[-1:]]
            if len(lines) > 1:
                yield _build_chunk(key, offset, chunk_index, lines[:-1])
        yield _build_chunk(key, offset, chunk_index + 1, pending[0])


def _build_chunk(
    key: int, offset: int, chunk_index: int, lines: pa.Array
) -> pa.RecordBatch:
    text = (
        pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), b"}")[
            0
        ].as_py()
        + b"}"
    )
    # Mask escaped backslashes and quotes so that every remaining quote opens or closes a string.
    data = np.frombuffer(text.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    positions = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
    tokens = data[positions]
    quote_counts = np.cumsum(tokens == ord('"'))
    bracket_deltas = np.isin(tokens, list(b"[{")).astype(int) - np.isin(
        tokens, list(b"]}")
    )
    scan_stats = []
    for starts_in_string in (0, 1):
        deltas = bracket_deltas * (quote_counts % 2 == starts_in_string)
        depths = np.cumsum(deltas)[deltas < 0][::-1]
        ends = positions[deltas < 0][::-1] + 1
        scan_stats.append(
            (
                deltas.sum(),
                *(
                    (depths.min(), ends[depths.argmin()])
                    if len(depths)
                    else (None, None)
                ),
            )
        )
    scan_stats = pa.array(
        [scan_stats], pa.list_(pa.struct(dict.fromkeys(_SCAN_STATS_FIELDS, pa.int64())))
    )
    prefix = text.translate(None, _WHITE_SPACE.encode())[:4]
    fields = [
        [key],
        [offset],
        [chunk_index],
        [text],
        [len(text)],
        [prefix],
        quote_counts[-1:],
        scan_stats,
    ]
    return pa.record_batch(
        fields, [*_POSITION_COLUMNS, "text", "size", "opening", "n_quotes", "surveys"]
    )


def _compute_chunk_states(chunks_df: DataFrame) -> DataFrame:
    """Resolve each chunk's scan statistics, its starting `depth`, and the index of the element `run` it continues.

    A single task sorts all chunks of a file, but it only handles a few metadata values per chunk.
    """
    file_window = Window.partitionBy("key").orderBy("offset", "number")

    def sum_preceding(expr: str) -> Column:
        return F.ifnull(
            F.sum(F.expr(expr)).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        )

    scan_stats = F.col("surveys")[(sum_preceding("n_quotes") % 2).cast("int")].alias(
        "survey"
    )
    return (
        chunks_df.select(
            *_POSITION_COLUMNS,
            "size",
            "opening",
            scan_stats,
            F.lead("key").over(file_window).isNull().alias("is_last"),
        )
        .select(
            "*",
            "survey.*",
            sum_preceding("survey.rise").alias("depth"),
            sum_preceding("size").alias("bytes_before"),
        )
        .withColumn(
            "ends_element", F.expr("NOT is_last AND ifnull(depth + lowest = 1, false)")
        )
        .withColumn(
            "follows_element",
            F.lag(F.expr("ends_element AND last = size"), default=False).over(
                file_window
            ),
        )
        .withColumn("run", sum_preceding("int(ends_element)"))
    )


def _is_well_formed() -> Column:
    """Check that the top-level array stays open until the file's last line, which must only close it."""
    closes_array = F.expr(
        "if(bytes_before = 0, string(opening) = '[]}', follows_element AND string(opening) = ']}')"
    )
    # A brace was appended to every line. If the total size matches the file length, the file really ends with one.
    size_diff = F.col("length") - F.col("bytes_before") - F.col("size")
    has_trailing_brace = size_diff.isin(0, _BYTE_ORDER_MARK_SIZE) & ~F.col(
        "path"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    return F.when(F.col("is_last"), closes_array & ~has_trailing_brace).otherwise(
        F.expr("ifnull(depth + lowest, 1) > 0")
    )


def _with_carryover(text_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Return chunks in which an element ends, with their first element's prefix from earlier chunks as `carried`."""
    remainders_df = lookup_join(
        text_df, states_df, _POSITION_COLUMNS, "inner"
    ).selectExpr(
        *_POSITION_COLUMNS,
        "run + int(ends_element) AS run",
        "string(substr(text, if(ends_element, last, 0) + 1)) AS text",
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("offset", "number", "text"))
    )["text"]
    carryover_df = remainders_df.groupBy("key", "run").agg(
        F.array_join(sorted_fragments, "").alias("carried")
    )
    return (
        states_df.filter("ends_element")
        .select(*_POSITION_COLUMNS, "path", "run", "last")
        .join(carryover_df, ["key", "run"], "left")
    )


def _build_array_lines(runs_df: DataFrame) -> DataFrame:
    """Format each run of elements as a single-line JSON array.

    Line breaks are replaced with tabs, which are likewise valid between tokens and invalid inside strings.
    """
    elements = F.ltrim(
        F.expr("concat_ws('', carried, string(substr(text, 1, last)))"),
        F.lit(_WHITE_SPACE),
    )
    line_sql = """if(
        is_valid_utf8(text) AND startswith(text, if(run = 0, '[', ',')),
        '[' || replace(replace(substr(text, 2), '\\n', '\\t'), '\\r', '\\t') || ']',
        raise_error('Malformed JSON: ' || path || ' lacks a comma or is not UTF-8'))"""
    return runs_df.withColumn("text", pushdown_barrier(elements)).selectExpr(line_sql)
