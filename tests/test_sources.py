"""Tests for file sources, SQL views, catalog tables, keyed tables and scratch storage."""

import random
from datetime import date, datetime
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.finance.prices import PriceStore
from tablescope.jobs.file_summaries import describe_file, summarize_file
from tablescope.jobs.orders import ingest_orders
from tablescope.operators.constraints import ConstraintError
from tablescope.runtime import storage
from tablescope.runtime.batches import CachedRows
from tablescope.sources.catalog import Database, TableSpec
from tablescope.sources.csv_files import CsvOptions, read_csv, write_csv
from tablescope.sources.files import read_file
from tablescope.sources.json_files import read_json_arrays
from tablescope.sources.keyed_tables import StreamingUpsertTable
from tablescope.sources.tables import SCHEMAS, load_table
from tablescope.sources.versions import VersionStore
from tests.support import assert_rows, read_csv_export, collect_tuples


def test_csv_export_overwrites_previous_export_and_is_readable_by_other_tools(
    spark, table, tmp_path
):
    texts = [
        'say "hi", ok',
        " padded\t",
        "back\\slash\\",
        "line\nbreak",
        "cr\r\nlf",
        "bare\rreturn",
        "nul\0",
        "#1",
    ]
    write_csv(table("id int, text string", [(0, "old")] * 30), str(tmp_path))
    write_csv(table("id int, text string", list(enumerate(texts))), str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), "id int, text string"), list(enumerate(texts))
    )
    assert set(texts[:6]) <= set(read_csv_export(tmp_path)["text"])


def test_csv_round_trip_preserves_random_special_characters(spark, table, tmp_path):
    rng = random.Random(0)
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "a",
        "#",
        "'",
        "\0",
        "\x85",
        "\ufeff",
        "\uffff",
        "🙂",
    ]
    rows = [
        tuple(
            "".join(rng.choices(alphabet, k=rng.randint(0, 5))) or None for _ in "abc"
        )
        for _ in range(30_000)
    ]
    write_csv(table("a string, b string, c string", rows), str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path)), rows)


def test_csv_export_does_not_overwrite_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(table("id int", [1]), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_null_tokens_are_configurable(spark, tmp_path):
    (tmp_path / "a.csv").write_text(',a,b,c\r\n1,,"",NA\r\n')
    assert read_csv(spark, str(tmp_path)).columns == ["Unnamed: 0", "a", "b", "c"]
    assert collect_tuples(read_csv(spark, str(tmp_path))) == [("1", None, None, None)]
    assert collect_tuples(
        read_csv(spark, str(tmp_path), layout=CsvOptions(null_tokens=()))
    ) == [("1", None, "", "NA")]


# Synthetic files that are intentionally malformed.
@pytest.mark.parametrize("content", ["a,b\n1,2,3\n", "a,b\nx,2\n", "b,a\n1,2\n"])
def test_read_csv_fails_on_invalid_record_value_or_header(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="MALFORMED|holds x|does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").select("a").collect()


def test_malformed_lines_are_quarantined_or_fail_in_strict_mode(spark, tmp_path):
    # The unclosed quote is deliberate.
    (tmp_path / "in.csv").write_text('State,Sum\nRI,40\n"MA,50\n RI,60\nNA,45\nMA,5\n')
    args = (
        f"{tmp_path}/in.csv",
        {"state": "string", "sum": "float"},
        "sum > 30",
        "state",
        "sum",
        ["avg"],
    )
    assert_rows(
        summarize_file(spark, *args, f"{tmp_path}/bad"),
        [(None, 1, 45.0, 1), ("RI", 2, 50.0, 2)],
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/bad"), [('"MA,50', "in.csv")])
    with pytest.raises(ValueError, match="Malformed line"):
        summarize_file(spark, *args)


def test_describe_file_detects_numeric_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,mixed\n1,1\n2.5e0,x\n-Infinity,2\nNA,3\n")
    assert collect_tuples(describe_file(spark, str(tmp_path)))[:2] == [
        ("count", 2.0),
        ("mean", 1.75),
    ]


def test_json_schema_is_inferred_from_all_objects(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"a": 1},\n {"b": [{"c": "x"}]}]')
    (tmp_path / "empty.json").write_text("[]")
    assert collect_tuples(read_json_arrays(spark, str(tmp_path), "z int")) == [
        (None, 1, None),
        (None, None, [{"c": "x"}]),
    ]
    # Intentionally truncated JSON.
    (tmp_path / "broken.json").write_text('[{"a": 1}, {"a"')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_json_arrays(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "name, content",
    [("t.csv", "a\n1\n"), ("t.json", '[{"a": 1}]'), ("t.jsonl", '{"a": 1}\n')],
)
def test_read_file_infers_format_from_extension(spark, tmp_path, name, content):
    (tmp_path / name).write_text(content)
    assert collect_tuples(read_file(spark, str(tmp_path / name))) == [(1,)]


def test_catalog_tables_enforce_constraints(spark, table, tmp_path):
    shelf_spec = TableSpec("shelf", {"id": "int", "label": "string"}, ["id"], ["label"])
    jar_spec = TableSpec(
        "jar",
        {"id": "int", "shelf": "int"},
        ["id"],
        foreign_keys={"shelf": ("shelf", "id")},
    )
    database = Database(spark, str(tmp_path), [shelf_spec, jar_spec])
    for _ in range(2):
        database.load({"shelf": table("label string, id int", [("top", 1)])})
    database.insert("jar", table("shelf int, id int", [(1, 7)]))
    for invalid_row in [(1, 7), (2, 8), (1, None)]:
        with pytest.raises(ConstraintError):
            database.insert("jar", table("shelf int, id int", [invalid_row]))
    with pytest.raises(ConstraintError, match="foreign key"):
        database.load({"shelf": table("label string, id int", [("other", 2)])})
    assert {name: collect_tuples(df) for name, df in database.tables().items()} == {
        "shelf": [(1, "top")],
        "jar": [(7, 1)],
    }


def test_price_merge_is_idempotent_order_independent_and_atomic(
    spark, table, tmp_path, monkeypatch
):
    january_date = date(2022, 1, 3)
    july_date = date(2022, 7, 1)
    initial_rows = [
        ("A", january_date, 1.0, datetime(2022, 1, 3)),
        ("A", july_date, 2.0, datetime(2022, 7, 1)),
    ]
    tombstones = [("A", july_date, None, datetime(2022, 7, 9))]
    store = PriceStore(spark, str(tmp_path))
    assert store.read().count() == 0
    store.merge(table(SCHEMAS["daily_closes"], initial_rows))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionStore, "publish", lambda *_: 1 / 0)
        store.merge(table(SCHEMAS["daily_closes"], tombstones))
    assert_rows(store.read(), initial_rows)

    store.merge(table(SCHEMAS["daily_closes"], tombstones))
    store.merge(table(SCHEMAS["daily_closes"], initial_rows))
    assert_rows(PriceStore(spark, str(tmp_path)).read(), [initial_rows[0], *tombstones])


def test_single_correction_does_not_rewrite_existing_files(
    spark, folder, table, tmp_path
):
    store = PriceStore(spark, str(tmp_path))
    store.merge(load_table(spark, folder, "daily_closes"))
    files_before = set(store.read().inputFiles())
    correction = ("FLAT", date(2021, 1, 4), 11.0, datetime(2030, 1, 1))
    store.merge(table(SCHEMAS["daily_closes"], [correction]))
    assert files_before < set(store.read().inputFiles())
    assert_rows(
        spark.read.parquet(*set(store.read().inputFiles()) - files_before), [correction]
    )
    assert correction in collect_tuples(store.read(F.col("symbol") == "FLAT"))


def test_upsert_table_compacts_batches_and_deletes_only_its_own_directories(
    spark, table, tmp_path
):
    StreamingUpsertTable(spark, str(tmp_path), "key int, n int", ["key"]).update(
        table("key int, n int", [(0, 0)]), 0
    )
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    counts_table = StreamingUpsertTable(spark, str(tmp_path), "key int, n int", ["key"])
    stored_bytes = []
    for batch_id in (*range(1, 25), 24):
        counts_table.update(
            table("key int, n int", [(batch_id % 2 + 1, batch_id), (9, batch_id)]),
            batch_id,
        )
        stored_bytes.append(
            sum(path.stat().st_size for path in tmp_path.glob("data/*/*.parquet"))
        )
    assert_rows(counts_table.read(), [(0, 0), (1, 24), (2, 23), (9, 24)])
    assert len(VersionStore(spark, f"{tmp_path}/versions").current()) < 5
    assert max(stored_bytes[12:]) <= 1.05 * max(stored_bytes[:12])
    assert previous_run_dir.exists()


def test_order_ingestion_is_idempotent(spark, table, tmp_path):
    sent_at = datetime(2022, 1, 1)
    valid_payload = '{"items": [{"name": "cup", "price": 2}]}'
    feed_df = table(
        SCHEMAS["order_feed"],
        [(1, sent_at, valid_payload), (1, sent_at, valid_payload), (2, sent_at, "{}")],
    )
    for _ in range(2):
        ingest_orders(feed_df, str(tmp_path))
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/status={status}")
        for status in ("accepted", "rejected")
    )
    assert collect_tuples(accepted_df.select("items", "total")) == [
        ([{"name": "cup", "price": 2.0}], 2.0)
    ]
    assert collect_tuples(rejected_df.select("payload", "error")) == [
        ("{}", "Order must contain items")
    ]


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(storage.CHECKPOINT_SETTING) in path for path in files
    )


def test_clear_scratch_deletes_only_tables_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(storage, "_own_folders", set())
    (tmp_path / "tablescope-of-another-run").mkdir()
    storage.materialize(spark.range(3))
    storage.clear_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["tablescope-of-another-run"]


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("shape", [(2, 3), (700, 400)])
def test_partial_sums_aggregate_with_or_without_executor_side_merge(spark, shape):
    pattern = np.arange(np.prod(shape), dtype=float).reshape(shape)
    with CachedRows(spark.range(0, 1000, numPartitions=8)) as cached_rows:
        assert np.array_equal(
            cached_rows.total(lambda batch: batch.num_rows * pattern, shape),
            1000 * pattern,
        )


def test_replace_materialized_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    first_df = storage.replace_materialized(source_df, source_df.union(source_df))
    files = first_df.inputFiles()
    second_df = storage.replace_materialized(first_df, first_df.union(source_df))
    assert (source_df.count(), second_df.count()) == (2, 6) and not any(
        storage.exists(spark, file) for file in files
    )
