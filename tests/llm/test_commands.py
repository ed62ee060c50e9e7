"""Smoke tests that parse and run every corpus subcommand."""

import shlex

import pytest

from tablescope import cli
from tablescope.llm.commands import COMMANDS
from tests.llm.test_warc import response, revisit

# Command line -> expected output substring. {data} holds the standard tables and {own} a few synthetic files.
COMMAND_CASES = {
    "identify-languages {own}/docs.csv {own}/docs.csv": "lang_pred",
    "drop-near-copies {own}/docs.csv --words 2": "un deux",
    "repeated-passages {data}/documents.parquet": "first_doc_id",
    "filter-urls {data}/pages.parquet {own}/rules.csv": "block",
    "restore-revisits {own}/crawl.warc": "resolved",
    "score-texts {own}/docs.csv {own}/docs.csv": "bits_per_byte",
    "mix {data}/documents.parquet --targets lang:en=3 lang:fr=1 source=1 --tokens n_chars --keep-share .1": "fr",
    "pack {own}/docs.csv --capacity 16": "[1, 2]",
    "pack-best-fit {own}/docs.csv --capacity 16": "[2, 1]",
    "align-tokens {own}/docs.csv --pairs": "is_best",
    "repair-chats {data}/conversations.parquet --summary": "KKKK",
    "format-chats {data}/conversations.parquet": "<|im_start|>",
    "find-neighbours {data}/embeddings.parquet {data}/embeddings.parquet --k 1": "query_id",
}


@pytest.mark.parametrize("line", COMMAND_CASES, ids=lambda line: line.split()[0])
def test_command_prints_expected_output(spark, data_root, tmp_path, capsys, line):
    (tmp_path / "docs.csv").write_text(
        "doc_id,text,lang\n1,one two three,en\n2,un deux trois,fr\n"
    )
    (tmp_path / "rules.csv").write_text("verdict,host,path\nblock,com,/\nblock,org,/\n")
    (tmp_path / "crawl.warc").write_bytes(
        response("first", 1) + b"\r\n\r\n" + revisit("again", 2)
    )
    argv = shlex.split(line.format(data=data_root / "sf0.001", own=tmp_path))
    cli.run(spark, cli.build_parser(COMMANDS).parse_args(argv))
    assert COMMAND_CASES[line] in capsys.readouterr().out
