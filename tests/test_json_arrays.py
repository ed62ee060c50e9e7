"""Test parallel reads of a single JSON array file. All files, including malformed ones, are synthetic."""

import gzip
import json
import random
from datetime import datetime

import pytest

from tablescope.jobs.typed_import import import_json_dump
from tablescope.runtime.session import session_settings
from tablescope.sources.files import read_with_row_numbers
from tablescope.sources.json_files import read_json_arrays
from tests.support import assert_rows

VALID_ELEMENTS = ",".join(f'{{"a": {i}}}' for i in range(40))
MALFORMED_CASES = {
    "cut off in an object": f'[{VALID_ELEMENTS}, {{"a"',
    "never closed": f"[{VALID_ELEMENTS}",
    "never opened": f"{VALID_ELEMENTS}]",
    "unclosed string": f'[{VALID_ELEMENTS}, {{"a": "x}}, {VALID_ELEMENTS}]',
    "missing comma": f"[{VALID_ELEMENTS} {VALID_ELEMENTS}]",
    "comma before the end": f"[{VALID_ELEMENTS},]",
    "second array": f"[{VALID_ELEMENTS}] [{VALID_ELEMENTS}]",
    "text after the end": f"[{VALID_ELEMENTS}] x",
    "brace after the end": f"[{VALID_ELEMENTS}]}}",
    "bare word": f'[{VALID_ELEMENTS}, {{"a": NaN}}, {VALID_ELEMENTS}]',
    "line break in a string": f'[{VALID_ELEMENTS}, {{"b": "x\ny"}}, {VALID_ELEMENTS}]',
    "not UTF-8": f'[{VALID_ELEMENTS}, {{"b": "M\xfcller"}}, {VALID_ELEMENTS}]',
}


def override_split_size(spark, n_bytes: int):
    return session_settings(spark, {"spark.sql.files.maxPartitionBytes": str(n_bytes)})


def edge_case_objects() -> list[dict]:
    rng = random.Random(0)
    fragments = [*'{}[],:"\\ \né🙂', '},{"id":', '\\"', "}]"]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 5, 20, 20, 900])))
        for _ in range(40)
    ]
    return [
        {"id": 2**62 + n, "inner": [{"k": [n]}] * (n % 3), "text": text}
        for n, text in enumerate(texts)
    ]


def test_row_numbers_follow_file_order(spark, tmp_path, no_broadcast):
    (path := tmp_path / "dump.json").write_text(f"[{VALID_ELEMENTS}]")
    with override_split_size(spark, 100), session_settings(
        spark, {"spark.sql.files.maxPartitionNum": "4"}
    ):
        assert_rows(
            read_with_row_numbers(spark, str(path), "row"),
            [(i, i + 1) for i in range(40)],
        )


@pytest.mark.parametrize("fault", MALFORMED_CASES)
def test_malformed_json_fails_import_before_writing(spark, tmp_path, fault):
    (path := tmp_path / "dump.json").write_bytes(
        MALFORMED_CASES[fault].encode("latin-1")
    )
    with override_split_size(spark, 400), pytest.raises(
        Exception, match="(?i)malformed"
    ):
        import_json_dump(spark, str(path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_reads_files_with_bom_gzip_or_empty_array(spark, tmp_path):
    (tmp_path / "marked.json").write_text('[{"a": 1}]\r\n', encoding="utf-8-sig")
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b'[{"a": 2}, {}]'))
    (tmp_path / "empty.json").write_text(" [\n] ")
    assert_rows(read_json_arrays(spark, str(tmp_path)), [(1,), (2,), (None,)])


def test_import_with_declared_schema_preserves_exact_values(spark, tmp_path):
    (path := tmp_path / "dump.json").write_text(
        '[{"at": "2023-03-12T02:30:00.000001", "note": ""}, {"more": true}]'
    )
    imported_df = import_json_dump(
        spark, str(path), str(tmp_path / "out"), "at timestamp_ntz, note string"
    )
    assert_rows(
        imported_df,
        [(datetime(2023, 3, 12, 2, 30, 0, 1), "", None), (None, None, True)],
    )
