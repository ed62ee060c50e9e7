"""Smoke tests that every CLI subcommand parses its arguments and runs its job."""

import shlex

import pytest

from tablescope import cli
from tablescope.commands import COMMANDS
from tablescope.runtime.session import session_settings

# Maps each command line to an expected output substring. {data} holds the standard tables; {csv} is a small file.
COMMAND_CASES = {
    "report rating_shares {data} --save {out}": "Very Positive",
    "sql \"SELECT count(*) AS n FROM t WHERE kind = 'A'\" --tables t={csv} --ignore-case": "| 15|",
    "describe {csv}": "14.5",
    "summarize {csv} --fields x=int y=float kind=string --keys kind --values y --where 'x < 4'": "y_avg",
    "import-typed {csv} kind {out} --fields letter --casts again=letter:string": "again",
    "import-prices {prices} {out} --date-format d.M.yyyy": "2024-02-01",
    "statement-sheets {data}/baskets.parquet {data} {out} --views common_size": "Common Size",
    "rank-features {csv} y {out}": "kind=a",
    "reconcile {csv} kind {csv} kind {out} --threshold 100": "similarity",
    "import-json {dump} {out} --fields 'at date'": "2024-02-01",
    "load-deals {data}/personnel.parquet {out} {data}/deals.parquet": "active",
    "frontier {data}/baskets.parquet {data} --analysis-end 2021-03-31 --points 3": "volatility",
    "train-sentiment {csv} x kind y {out}": "probabilities",
    "embed {csv} kind {out} --learn --size 4": "embedding",
    "key-phrases {data}/reviews.parquet review": "came from",
    "phrase-cards {data}/documents.parquet {out} --deck-name Terms": "Terms ",
    "map-rows {csv} {out} --numeric x --categorical kind --size 1 --metric euclidean": "Map_1",
    "compare-statements {data}/baskets.parquet {data} {out} --types 'Balance Sheet' --views original": "amount",
    "backtest {data}/baskets.parquet {data} {out} --analysis-end 2021-06-30 --backtest-start 2023-10-01": "is_best",
    "merge-prices {data}/daily_closes.parquet {out}": "close_price",
    "intake-orders {data}/order_feed.parquet {out}": "accepted",
    "score-file {csv} y {out} --model tests.test_text:by_last_digit": "Negative",
    "score-pages {data}/review_pages.parquet {out} --rated {data}/reviews.parquet": "Positive",
    "flashcards {pages} {out} --deck-name Pets": "Pets 1",
    "cluster {csv} {out} --numeric x y --k 2 --unscaled --max-terms 9 --ngrams 1 3 --selection-epsilon 1": "Cluster",
    "find-formula {csv} y {out} --features x --generations 12 --tournament 3": "n_nodes",
    "validate-formula {csv} y {out} --variables x kind --population 40 --generations 2": "mape",
    "fit-neuron {csv} y {out} --features x --key x --learning-rate 0.001": "mape",
    "stream-orders {data}/order_feed.parque[t] {out}": "total_spent",
    "stream-closes {data}/daily_closes.parque[t] {out}": "max_drawdown",
    "stream-words {data}/reviews.parque[t] {out}": "n_reviews",
    "stream-sentiment {data}/reviews.parque[t] {out} --rated {data}/reviews.parquet": "Positive",
}


@pytest.mark.parametrize("line", COMMAND_CASES, ids=lambda line: line.split()[0])
def test_command_prints_expected_output(spark, data_root, tmp_path, capsys, line):
    (tmp_path / "t.csv").write_text(
        "x,y,kind\n" + "".join(f"{x},{2 * x},{'ab'[x % 2]}\n" for x in range(30))
    )
    (tmp_path / "pages.csv").write_text(
        "doc_id,page_no,text\n1,1,We fed the cat at noon.\n"
    )
    (tmp_path / "prices.csv").write_text("day,ABC\n1.2.2024,3.5\n")
    paths = {name: tmp_path / f"{name}.csv" for name in ("pages", "prices")}
    paths |= {
        "data": data_root / "sf0.001",
        "csv": tmp_path / "t.csv",
        "dump": tmp_path / "dump.json",
    }
    paths["dump"].write_text('[{"at": "2024-02-01"}]')
    args = cli.build_parser().parse_args(
        shlex.split(line.format(**paths, out=tmp_path / "out"))
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        cli.run(spark, args)
    assert COMMAND_CASES[line] in capsys.readouterr().out


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(command.__name__.replace("_", "-") in help_text for command in COMMANDS)
