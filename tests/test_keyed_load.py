"""Test tables bucketed by primary key and batch loads into them."""

import pytest

from tablescope.jobs.keyed_load import load_batch, build_quarantine_spec
from tablescope.operators.constraints import ConstraintError
from tablescope.sources.catalog import Database, TableSpec
from tests.support import assert_rows, get_physical_plan, measure_shuffle_bytes

OWNERS = TableSpec("owners", {"name": "string", "town": "string"}, ["name"], buckets=3)
LICENCES = TableSpec("licences", {"name": "string", "year": "int"}, ["name"], buckets=3)
PETS = TableSpec(
    "pets",
    {"row": "bigint", "tag": "bigint", "owner": "string", "kind": "string"},
    ["tag"],
    required=["kind"],
    foreign_keys={"owner": ("owners", "name")},
    buckets=3,
)
INCOMING_SCHEMA = "row int, tag int, owner string, kind string"


@pytest.fixture
def database(spark, table, tmp_path):
    db = Database(
        spark,
        str(tmp_path),
        [OWNERS, LICENCES, PETS, build_quarantine_spec(PETS, "row")],
    )
    db.append(
        "owners", table("name string, town string", [("ann", "Ely"), ("bo", None)])
    )
    return db


def test_load_records_first_error_per_row_and_is_idempotent(database, table):
    expected_errors = {
        (1, None, "nobody", None): "missing key",
        (2, 7, "nobody", None): "missing value",
        (3, 7, "Ann", "cat"): "unknown reference",
        (4, 7, "ann", "cat"): None,
        (5, 7, "bo", "dog"): "duplicate key",
        (6, 7, "nobody", "dog"): "unknown reference",
        (7, 7, None, "dog"): "duplicate key",
        (8, 8, None, "hen"): None,
    }
    for start, stop in [(0, 5), (5, 8), (0, 8)]:
        load_batch(
            database,
            "pets",
            table(INCOMING_SCHEMA, list(expected_errors)[start:stop]),
            "row",
        )
    assert_rows(
        database.table("pets"),
        [row for row, error in expected_errors.items() if not error],
    )
    assert_rows(
        database.table("pets_rejected"),
        [(*row, error) for row, error in expected_errors.items() if error],
    )


def test_retry_completes_load_interrupted_between_writes(database, table):
    rows = [(1, 7, "ann", "cat"), (2, 7, "bo", "dog")]
    database.append("pets", table(INCOMING_SCHEMA, rows[:1]))
    load_batch(database, "pets", table(INCOMING_SCHEMA, rows), "row")
    assert_rows(database.table("pets"), rows[:1])
    assert_rows(database.table("pets_rejected"), [(*rows[1], "duplicate key")])


def test_key_joins_and_checks_do_not_shuffle_bucketed_tables(
    database, table, no_broadcast
):
    database.insert("licences", table("name string, year int", [("bo", 2024)]))
    joined_df = database.table("owners").join(database.table("licences"), "name")
    assert "Exchange" not in get_physical_plan(joined_df)
    assert_rows(joined_df, [("bo", None, 2024)])

    incoming_df = table("name string", ["bo", "cy"])
    orphans_df = database.unknown_references("pets", incoming_df.toDF("owner"), "owner")
    key_lookup_df = database.meet("owners", incoming_df.distinct(), "name")
    for result_df, expected in [
        (key_lookup_df, [("bo", "bo"), ("cy", None)]),
        (orphans_df, [("cy",)]),
    ]:
        *_, bucketed_side_plan = get_physical_plan(result_df).rpartition("+- Sort ")
        assert (
            "Bucketed: true" in bucketed_side_plan
            and "Exchange" not in bucketed_side_plan
        )
        assert_rows(result_df, expected)
    with pytest.raises(ConstraintError, match="primary key"):
        database.insert("owners", incoming_df)


def test_load_shuffles_full_rows_only_once(spark, database, no_broadcast):
    batch_df = spark.range(5_000).selectExpr(
        "id AS row",
        "id % 4990 AS tag",
        "concat_ws('', transform(sequence(1, 30), n -> md5(id || ' ' || n))) AS kind",
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: load_batch(database, "pets", batch_df, "row")
        )
        < 1.6 * 5_000 * 30 * 32
    )
    assert (
        database.table("pets").count(),
        database.table("pets_rejected").count(),
    ) == (4_990, 10)
