"""Test that fuzzy matching returns the same results as a brute-force comparison of all pairs."""

import random

import pytest

from tablescope.jobs.reconciliation import NameFile, reconcile_files
from tests import brute_force
from tests.support import INF, assert_rows, read_records


def generate_names_with_typos(seed: int) -> tuple[list, list]:
    """Return names with random typos and their synthetic targets, which use a small alphabet and often share a suffix."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices("abcé🙂", k=rng.randint(1, 7)))

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(0, 5)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", "a", "Z", " "])
                + name[index + rng.randint(0, 1) :]
            )
        return " ".join(reversed(name.split(" "))) if rng.random() < 0.2 else name

    names = [
        f"{generate_word()} {generate_word()}{rng.choice(['', ' holdings inc'])}"
        for _ in range(120)
    ] + ["a", "b" * 450]
    names += [
        "".join(rng.choices("klmnopqrstuvwxyz", k=11)) + " inc" for _ in range(60)
    ]
    targets = [*names, names[0].upper(), None, " "]
    return [
        *(add_typos(name) for name in names * 3),
        None,
        "\xa0",
        "very long " * 3000,
    ], targets


@pytest.fixture(scope="module")
def best(folder):
    buyers = [deal["company_name"] for deal in read_records(folder, "deals")]
    companies = [
        (row["listing_no"], row["long_name"])
        for row in read_records(folder, "listings")
    ]
    return brute_force.best_matches(buyers, companies, 80)


def deals_with_normalized_names(folder) -> list[tuple[dict, str]]:
    return [
        (deal, (deal["company_name"] or "").lower().strip())
        for deal in read_records(folder, "deals")
    ]


def finite_sum(values) -> float:
    return sum((value for value in values if value and abs(value) < INF), 0.0)


def test_reconciliation_reports_original_row_numbers(spark, tmp_path):
    (tmp_path / "bills.csv").write_text("payee,amount\n,1\nAcme Tols,2\nNobody,3\n")
    (tmp_path / "vendors.csv").write_text(
        "vendor,city\nACME TOOLS,Old\nOther,X\nAcme Tools,New\n"
    )
    (tmp_path / "empty.csv").write_text("vendor\n")
    bills = NameFile(f"{tmp_path}/bills.csv", "payee")
    vendors = NameFile(f"{tmp_path}/vendors.csv", "vendor")
    reconcile_files(spark, bills, vendors, f"{tmp_path}/out")

    def read_output(name: str):
        return spark.read.parquet(f"{tmp_path}/out/{name}")

    assert_rows(read_output("matches"), [(2, "acme tols", "acme tools", 90, 3)])
    assert_rows(read_output("unmatched"), [("Nobody", "3", 3)])
    assert_rows(
        read_output("details").select("Similarity", "Source_amount", "Match_city"),
        [(90, "2", "New")],
    )
    assert_rows(
        read_output("source").select("amount", "Row_Number"),
        [("1", 1), ("2", 2), ("3", 3)],
    )
    with pytest.raises(ValueError, match="no rows"):
        reconcile_files(
            spark, bills, NameFile(f"{tmp_path}/empty.csv", "vendor"), f"{tmp_path}/out"
        )
