"""Read web archive (WARC, ISO 28500) files into raw records and parse the records into columns."""

import io
import re
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.names import column, pushdown_barrier, require_columns
from tablescope.operators.skew import lookup_join
from tablescope.runtime.session import session_settings
from tablescope.runtime.sizing import task_count
from tablescope.runtime.storage import materialize

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
# The middle two bytes of `_BLANK_LINE`. Every record contains them, so no chunk is longer than a record.
_CHUNK_DELIMITER = "\n\r"
_BATCH_BYTES = 1 << 22
_HEADER_END = re.compile(rb"\n[^\S\n]*\n")
_MAX_HEADER_BYTES = 1 << 16
_MIN_RECORD_BYTES = len("WARC/\ncontent-length:0\n\n")
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
_WHOLE_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
_RECORD_SCHEMA = "file string, record binary"
_SEGMENT_SCHEMA = "file string, part bigint, number bigint"
_SEGMENT_KEY = ["file", "part", "number"]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or `.gz` archives into `file` and binary `record` columns. A corrupt archive fails the read.

    Uncompressed archives larger than Spark's split size are read in parallel; all others are streamed by one task each.
    A task buffers a few megabytes or one record at a time, regardless of file size. The records are materialized, so
    downstream stages can split them freely without decompressing the input again.
    """
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_split = F.expr(
        f"_metadata.file_size > {split_bytes} AND NOT endswith(_metadata.file_name, '.gz')"
    )
    fields = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS part",
        "CAST(value AS binary) AS piece",
    )
    chunks = spark.read.text(path, lineSep=_CHUNK_DELIMITER)
    unsplit_df, split_df = (
        chunks.filter(condition).selectExpr(*fields)
        for condition in (~is_split, is_split)
    )
    with session_settings(spark, _SMALL_BATCH_CONF):
        with session_settings(spark, _WHOLE_FILE_CONF):
            records = materialize(
                unsplit_df.mapInArrow(_split_archives, _RECORD_SCHEMA), "records"
            )
        if split_df.isEmpty():
            return records
        return records.union(
            materialize(
                _align_splits_to_records(split_df).mapInArrow(
                    _split_runs, _RECORD_SCHEMA
                ),
                "records",
            )
        )


def parse_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse each raw record into a row, using only built-in Spark functions.

    The output columns are `record_id`, `warc_type`, `target_uri`, `fetched_at`, `profile`, `refers_to`,
    `payload_digest` and `truncated`, plus `status`, `headers` (an array of `name` and `value`) and `payload` for HTTP
    responses. Fields missing from a null, empty or corrupt record are null. `truncated` flags records that are marked
    as incomplete or are shorter than their declared length. Other columns are dropped.
    """
    require_columns(records, [record_column])
    df = records.select(
        pushdown_barrier(column(record_column).cast("binary")).alias("record")
    )
    df = df.withColumn("head", pushdown_barrier(_extract_header("record")))
    content_length = _extract_header_field("Content-Length").try_cast("int")
    df = df.withColumn(
        "block",
        pushdown_barrier(F.substring("record", _body_start("head"), content_length)),
    )
    http_header = F.when(
        F.substring("block", 1, 5) == F.lit(b"HTTP/"), _extract_header("block")
    )
    df = df.withColumn("http_head", pushdown_barrier(http_header))
    unfolded = F.regexp_replace(
        F.decode(F.col("http_head").cast("binary"), "ISO-8859-1"), r"\r\n[ \t]+", " "
    )
    names, values = (
        F.regexp_extract_all(unfolded, F.lit(r"\n([^:\s]+):[ \t]*([^\r\n]*)"), group)
        for group in (1, 2)
    )
    return df.select(
        _extract_header_field("WARC-Record-ID").alias("record_id"),
        F.lower(_extract_header_field("WARC-Type")).alias("warc_type"),
        F.btrim(_extract_header_field("WARC-Target-URI"), F.lit("<>")).alias(
            "target_uri"
        ),
        _extract_header_field("WARC-Date").try_cast("timestamp").alias("fetched_at"),
        _extract_header_field("WARC-Profile").alias("profile"),
        _extract_header_field("WARC-Refers-To").alias("refers_to"),
        _extract_header_field("WARC-Payload-Digest").alias("payload_digest"),
        (
            _extract_header_field("WARC-Truncated").isNotNull()
            | (F.octet_length("block") < content_length)
        ).alias("truncated"),
        F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.arrays_zip(names.alias("name"), values.alias("value")).alias("headers"),
        F.substring("block", _body_start("http_head"), content_length).alias("payload"),
    )


def header_value(headers: Column, name: str) -> Column:
    """Return the trimmed value of the first header matching `name` (case-insensitive), or null if there is none."""
    return F.trim(
        F.get(
            F.filter(headers, lambda header: F.lower(header["name"]) == name.lower()), 0
        )["value"]
    )


def _extract_header(column_name: str) -> Column:
    """Return the bytes before the first blank line. Both the cast and the search preserve invalid UTF-8 bytes."""
    return F.substring_index(F.col(column_name).cast("string"), _BLANK_LINE, 1)


def _body_start(header_column: str) -> Column:
    return F.octet_length(header_column) + len(_BLANK_LINE) + 1


def _extract_header_field(name: str) -> Column:
    return F.nullif(
        F.trim(F.regexp_extract("head", rf"\n(?i){name}:[ \t]*([^\r\n]*)", 1)),
        F.lit(""),
    )


class _SegmentStream(io.RawIOBase):
    """A readable byte stream over consecutive segments of a file."""

    def __init__(self, segments: Iterator[bytes]):
        self._stretches = filter(None, segments)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if n_read := self._current.readinto(buffer):
            return n_read
        if (segment := next(self._stretches, None)) is not None:
            self._current = io.BytesIO(segment)
        return self._current.readinto(buffer)


def _align_splits_to_records(chunks: DataFrame) -> DataFrame:
    """Regroup arbitrary file splits into parts that each start on a record boundary.

    A split can start inside a payload that itself looks like WARC records. Tasks therefore index every candidate
    header, and the real ones are found by following the declared lengths through that index, which holds only offsets.
    """
    candidate_schema = f"{_SEGMENT_SCHEMA}, data binary, size bigint, starts array<bigint>, ends array<bigint>"
    segments = materialize(
        chunks.mapInArrow(_find_candidate_records, candidate_schema), "stretches"
    )
    candidates = (
        segments.drop("data").repartition("file").sortWithinPartitions(_SEGMENT_KEY)
    )
    boundaries = materialize(
        candidates.mapInArrow(
            _resolve_record_boundaries, f"{_SEGMENT_SCHEMA}, run bigint, cut bigint"
        ),
        "cuts",
    )
    split_segments = lookup_join(segments, boundaries, _SEGMENT_KEY).selectExpr(
        *_SEGMENT_KEY,
        "stack(2, run, substring(data, 1, cut), run + 1, substring(data, cut + 1)) AS (run, stretch)",
    )
    runs = split_segments.repartition(
        task_count(chunks), "file", "run"
    ).sortWithinPartitions("file", "run", "part", "number")
    return runs.selectExpr("file", "run AS part", "stretch")


def _find_candidate_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each segment with the start and end offsets of its candidate records, relative to the segment start."""
    for index, (path, part, data) in enumerate(_stretches(batches)):
        starts = []
        ends = []
        padded = data + f"{_CHUNK_DELIMITER}\n".encode()
        for start in (match.start() for match in re.finditer(b"WARC/", data)):
            header_end = _HEADER_END.search(padded, start, start + _MAX_HEADER_BYTES)
            if (
                header_end
                and (length := _CONTENT_LENGTH.search(padded, start, header_end.end()))
                and len(length[1]) < 19
            ):
                starts.append(start)
                ends.append(header_end.end() + int(length[1]))
        segment = {
            "file": [path],
            "part": [part],
            "number": [index],
            "data": [data],
            "size": [len(data)],
        }
        offsets = pa.array([starts, ends], pa.list_(pa.int64()))
        yield pa.record_batch(segment | {"starts": offsets[:1], "ends": offsets[1:]})


def _resolve_record_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each segment, yield the `run` of records it continues and the offset (`cut`) where the next run starts.

    If no candidate header follows a record, the rest of the file stays in one run for the parser to read or reject.
    """
    for _, segments in groupby(
        (row for batch in batches for row in batch.to_pylist()), lambda row: row["file"]
    ):
        run_id = expected_start = 0
        for segment in segments:
            boundary = segment["size"]
            for start, end in zip(segment["starts"], segment["ends"], strict=True):
                if 0 <= start - expected_start < _MIN_RECORD_BYTES:
                    boundary = min(boundary, start)
                    expected_start = end
            yield pa.record_batch(
                {name: [segment[name]] for name in _SEGMENT_KEY}
                | {"run": [run_id], "cut": [boundary]}
            )
            run_id += boundary < segment["size"]
            expected_start -= segment["size"]


def _split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _split_parts(_stretches(batches))


def _split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _split_parts(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    )


def _split_parts(
    keyed_segments: Iterator[tuple[str, int, bytes]],
) -> Iterator[pa.RecordBatch]:
    for (path, _), segments in groupby(keyed_segments, lambda item: item[:2]):
        stream = io.BufferedReader(_SegmentStream(segment for *_, segment in segments))
        for records in _batch_records(_read_records(stream, path)):
            yield pa.record_batch(
                {
                    "file": [path] * len(records),
                    "record": pa.array(records, pa.binary()),
                }
            )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    """Yield a (file, split offset, bytes) segment per split in each batch, restoring the chunks' leading delimiters."""
    previous_split = None
    for batch in batches:
        ends = {
            end
            for name in ("file", "part")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, stop in pairwise([0, *sorted(ends)]):
            path = batch["file"][start].as_py()
            part = batch["part"][start].as_py()
            prefix = [b""] if part > 0 or (path, part) == previous_split else []
            chunks = batch["piece"][start:stop].to_numpy(zero_copy_only=False)
            yield path, part, _CHUNK_DELIMITER.encode().join([*prefix, *chunks])
            previous_split = path, part


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record)
        if n_bytes >= _BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _read_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    """Yield raw records from a stream. Records are framed by Content-Length, so payloads may contain any bytes."""
    header = b""
    for line in stream:
        if header or line.strip():
            header += line
        if header and not line.strip():
            length = header.startswith(b"WARC/") and _CONTENT_LENGTH.search(header)
            if not length or len(block := stream.read(int(length[1]))) < int(length[1]):
                break
            yield header + block
            header = b""
    if header:
        raise ValueError(
            f"{path} holds a damaged record that starts with {header[:80]!r}"
        )
