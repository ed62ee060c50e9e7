"""Tests for WARC reading and revisit resolution. All records are synthetic, including the corrupt ones."""

import gzip
import random
import zlib

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tablescope.llm.revisits import resolve_revisits
from tablescope.llm.warc import parse_records, read_warc
from tablescope.runtime.session import session_settings
from tests.support import assert_rows, collect_tuples

URL = "https://a.example/page"


def build_warc_record(name, kind, second, http_message, url=URL, fields=""):
    header = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nwarc-target-uri: <{url}>\r\n{fields}"
    timestamp = f"2024-01-01T00:{second // 60:02}:{second % 60:02}Z"
    return (
        f"{header}WARC-Date: {timestamp}\r\nContent-Length: {len(http_message)}\r\n\r\n".encode()
        + http_message
    )


def response(name, second, headers="", status=200, payload=None, **rest):
    http_message = f"HTTP/1.1 {status} X\r\n{headers}\r\n".encode() + (
        name.encode() if payload is None else payload
    )
    return build_warc_record(name, "response", second, http_message, **rest)


def revisit(name, second, headers="", **rest):
    return build_warc_record(
        name,
        "revisit",
        second,
        f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n".encode(),
        **rest,
    )


@pytest.fixture
def resolve(table):
    conflicting_columns = {"url": F.lit(1), "outcome": F.lit(2)}
    return lambda rows: resolve_revisits(
        parse_records(table("record binary", rows)).withColumns(conflicting_columns)
    )


def test_arbitrary_payloads_round_trip_through_plain_and_gzip_files(spark, tmp_path):
    payloads = [
        b"",
        bytes(range(256)) * 2000,
        b"\xf0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ]
    serialized = [
        response("r", 0, "X: caf\xe9\r\n more\r\n", payload=body) + b"\r\n\r\n"
        for body in payloads
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(serialized))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, serialized)))
    df = parse_records(read_warc(spark, str(tmp_path))).select(
        "payload", "status", "truncated", "headers.value"
    )
    assert_rows(df, [(body, 200, False, ["caf\xc3\xa9 more"]) for body in payloads] * 2)
    (tmp_path / "a.warc").write_bytes(serialized[1][:-100])
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).count()


@pytest.mark.parametrize(
    "settings", [{"maxPartitionBytes": "64k"}, {"maxPartitionNum": "1"}]
)
def test_archives_larger_than_a_batch_or_split_round_trip_exactly(
    spark, tmp_path, settings
):
    rng = random.Random(2)
    nested_archive = (response("inner", 0) + b"\r\n\r\n") * 9_000
    newline_bodies = [
        bytes(rng.choices(b"\r\n\xff", k=rng.randrange(9_000))) for _ in range(150)
    ]
    records = [
        response("r", 0, payload=body)
        for body in (nested_archive, *newline_bodies, rng.randbytes(5 << 20), b"\n\r")
    ]
    serialized = [record + b"\r\n\r\n" for record in records]
    (tmp_path / "a.warc").write_bytes(b"".join(serialized))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record, 1) for record in serialized)
    )
    (tmp_path / "empty.warc").touch()
    with session_settings(
        spark, {f"spark.sql.files.{name}": value for name, value in settings.items()}
    ):
        df = read_warc(spark, str(tmp_path)).select(
            F.substring_index("file", "/", -1), F.crc32("record")
        )
    assert_rows(
        df,
        [
            (name, zlib.crc32(record))
            for name in ("a.warc", "b.warc.gz")
            for record in records
        ],
    )


def test_large_uncompressed_archive_is_split_across_partitions(spark, tmp_path):
    nested_record = response("inner", 0) + b"\r\n\r\n"
    records = [
        response(f"r{index}", 0, payload=nested_record * (index % 40))
        for index in range(200)
    ]
    archive_bytes = b"".join(record + b"\r\n\r\n" for record in records)
    (tmp_path / "a.warc").write_bytes(archive_bytes)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = read_warc(spark, str(tmp_path))
        assert_rows(df.select("record"), [(record,) for record in records])
        assert max(
            count
            for _, count in collect_tuples(df.groupBy(F.spark_partition_id()).count())
        ) < len(records)
        (tmp_path / "a.warc").write_bytes(
            archive_bytes.replace(records[90], b"junk" + records[90])
        )
        with pytest.raises(PythonException, match="damaged"):
            read_warc(spark, str(tmp_path))


def test_truncated_gzip_file_raises(spark, tmp_path):
    gzip_members = [
        gzip.compress(response(f"r{second}", second) + b"\r\n\r\n")
        for second in range(2)
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip_members[0] + gzip_members[1][:12])
    with pytest.raises(Py4JJavaError, match="Unexpected end"):
        read_warc(spark, str(tmp_path))


def test_resolves_revisits_to_originals_and_checks_validators(resolve):
    profile = (
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
    )
    rows = [
        revisit("too early", 10),
        *[response("v1", 10, 'ETag: "1"\r\nLast-Modified: Monday\r\n')] * 2,
        *[
            revisit(
                "weak tag", 11, 'etag: W/"1"\r\n', url="HTTPS://A.example:443/page#x"
            )
        ]
        * 2,
        revisit("other date", 12, 'ETag: "1"\r\nLast-Modified: Friday\r\n'),
        response("v2", 20, 'ETag: "2"\r\n'),
        response("error", 21, status=500),
        response("cut", 22, fields="WARC-Truncated: length\r\n"),
        response("short", 23)[:-1],
        build_warc_record("bare", "revisit", 30, b"", fields=profile),
        revisit("old tag", 31, 'ETag: "1"\r\n'),
        revisit("named", 32, fields="WARC-Refers-To: v2\r\n"),
        revisit("elsewhere", 33, url="https://b.example/"),
        response("nowhere", 1, url=""),
        revisit("no url", 34, url=""),
        *(None, b"", b"\xff\xfe not a record"),
    ]
    expected = [
        *[("weak tag", "resolved", "v1", ["etag"], b"v1")] * 2,
        ("other date", "validator_mismatch", "v1", ["etag"], None),
        ("bare", "resolved", "v2", [], b"v2"),
        ("old tag", "validator_mismatch", "v2", [], None),
        ("named", "resolved", "v2", ["refers-to"], b"v2"),
        *(
            (name, "no_earlier_response", None, [], None)
            for name in ("too early", "elsewhere", "no url")
        ),
    ]
    assert_rows(
        resolve(rows).select(
            "record_id", "outcome", "original_record_id", "validators", "payload"
        ),
        expected,
    )
    assert resolve([]).count() == 0


def test_only_permitted_headers_are_merged(resolve):
    original = "Content-Length: 2\r\nSet-Cookie: a\r\nSet-Cookie: b\r\nServer: old\r\n"
    update = "content-length: 0\r\nset-cookie: c\r\nConnection: close, X-Hop\r\nX-Hop: 1\r\nAge: 5\r\n"
    ((headers,),) = collect_tuples(
        resolve([response("v1", 1, original), revisit("again", 2, update)]).select(
            "headers"
        )
    )
    expected = [
        ("Content-Length", "2"),
        ("Server", "old"),
        ("set-cookie", "c"),
        ("Age", "5"),
    ]
    assert [(header["name"], header["value"]) for header in headers] == expected


def test_revisit_resolution_with_skewed_urls_matches_brute_force(resolve, no_broadcast):
    rng = random.Random(1)
    urls = [f"{URL}{rng.choice([0, n % 40])}" for n in range(1500)]
    fetches = [
        (f"r{n}", rng.randrange(600), url, rng.random() < 0.1)
        for n, url in enumerate(urls)
    ]
    rows = [
        (response if is_response else revisit)(record_id, second, url=url)
        for record_id, second, url, is_response in fetches
    ]
    expected = []
    for record_id, second, url, _ in (fetch for fetch in fetches if not fetch[3]):
        candidates = [
            (ts, other_id.encode())
            for other_id, ts, other_url, is_response in fetches
            if is_response and other_url == url and ts < second
        ]
        expected.append((record_id, max(candidates, default=(0, None))[1]))
    assert_rows(resolve(rows).select("record_id", "payload"), expected)
