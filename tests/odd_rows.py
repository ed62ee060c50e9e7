"""Edge-case rows appended to the standard tables. All rows are synthetic, including the malformed ones."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN

_BASE_ID = 1 << 50
# This local time falls in the daylight saving gap of the test session's time zone.
_DST_GAP_TIMESTAMP = datetime(2022, 3, 13, 2, 30, 0, 123456)
_FIRST_DAY = date(2021, 1, 4)
_FETCHED = datetime(2021, 2, 1)


def _assign_ids(id_column: str, rows: list[dict], **defaults) -> list[dict]:
    return [
        {id_column: _BASE_ID + index, **defaults, **row}
        for index, row in enumerate(rows)
    ]


EDGE_CASE_ROWS = {
    "deals": _assign_ids(
        "row_no",
        [
            {},
            {
                "revenue": INF,
                "company_name": "",
                "office": "",
                "cancelled": " yes",
                "deal_ts": _DST_GAP_TIMESTAMP,
            },
            {
                "revenue": -INF,
                "company_name": "\xa0\t",
                "salesperson_name": "  ",
                "salesperson_email": "nobody",
            },
            {
                "revenue": 2.5,
                "company_name": "\N{EM SPACE}Straße 🙂 AG\n",
                "salesperson_name": "🙂 é",
                "office": "🙂",
            },
            {
                "revenue": 3.5,
                "company_name": "NA",
                "deal_ts": datetime(2022, 12, 31, 23, 59, 59, 999999),
            },
            {
                "revenue": NAN,
                "company_name": "ag 🙂🙂 straße",
                "office": "\N{FULLWIDTH TILDE}",
                "transaction_id": 1,
            },
        ],
    ),
    "listings": _assign_ids(
        "listing_no",
        [
            {"symbol": "FLAT", "long_name": "Straße 🙂 AG", "market_cap": INF},
            {"symbol": "NONAME", "market_cap": -5.0},
        ],
    ),
    "daily_closes": [
        {
            "symbol": symbol,
            "trade_date": trade_date,
            "close_price": close_price,
            "fetched_at": _FETCHED,
        }
        for symbol, trade_date, close_price in [
            ("FLAT", _FIRST_DAY, 10.0),
            ("FLAT", date(2021, 1, 5), INF),
            ("FLAT", date(2021, 1, 6), -3.0),
            ("STEP", _FIRST_DAY, 10.0),
            ("STEP", date(2021, 1, 5), 0.0),
            ("STEP", date(2021, 1, 6), 8.0),
            ("VOID", _FIRST_DAY, None),
        ]
    ],
    "baskets": _assign_ids(
        "basket_id",
        [
            {},
            {"tickers": " ;,\n"},
            {"tickers": "flat"},
            {"tickers": "\xa0step;FLAT,flat,void,unknown"},
        ],
    ),
    "statement_lines": [
        {
            "symbol": "FLAT",
            "statement_type": statement_type,
            "period_end": date(2022, 12, 31),
            **line,
        }
        for statement_type, line in [
            (
                "Balance Sheet",
                {"line_no": 1, "line_item": "Total Assets", "amount": INF},
            ),
            ("Balance Sheet", {"line_no": 2, "line_item": "Cash", "amount": 4.0}),
            (
                "Other / Notes",
                {"line_no": 1, "line_item": "CASH used, operating", "amount": -8.0},
            ),
            (
                "Other / Notes",
                {"line_no": 1, "line_item": "operating cash", "amount": 2.0},
            ),
            ("", {"line_no": 1, "line_item": "", "amount": 1.0}),
            ("Income Statement", {"line_no": 1, "line_item": "Costs", "amount": 0.5}),
        ]
    ],
    "reviews": _assign_ids(
        "review_id",
        [
            {},
            {"review": "", "product": "NaN", "stars": 9},
            {
                "review": ' "quoted", back\\slash\\',
                "product": "\\",
                "posted_at": _DST_GAP_TIMESTAMP,
                "stars": -1,
            },
            {"review": "bare\rreturn\r\nand\nfeeds\r", "product": "#tag\t"},
            {
                "review": "café x2_pro well-made ²two 🙂smile",
                "product": '"',
                "stars": 3,
            },
        ],
    ),
    "review_pages": _assign_ids(
        "fetch_id",
        [{}, {"html": ""}, {"html": "<![broken <p class=comment>lost"}],
        url="https://a.example",
        page_no=1,
    ),
    "order_feed": _assign_ids(
        "message_id",
        [
            {"payload": payload}
            for payload in [
                "{}",
                "null",
                '[{"id": 1}]',
                '{"id": 1.5}',
                '{"user_id": "7"}',
                '{"address": 5}',
                '{"items": {}}',
                '{"items": [1]}',
                '{"items": [{"name": 4, "price": 1}]}',
                '{"items": [{"price": "NaN"}]}',
                '{"items": [{"price": 2}]} trailing',
                '{"id": 9007199254740993, "items": [{"price": 2e1, "name": null}, {}], "address": "a\\n\\"b"}',
            ]
        ],
        sent_at=_DST_GAP_TIMESTAMP,
    ),
    "purchase_lines": _assign_ids(
        "line_no",
        [
            {"record": record}
            for record in [
                '99999999999999999999,"NA",na,1e999,1,.5,',
                '+7,"a ""b"", c",\xa0RI ,31 ,yes,12.0,x',
                '1,a"b,c,1,1,1,',
                '1,"a"b,c,1,1,1,',
                ",,,,,,",
            ]
        ],
    ),
    "specimens": _assign_ids(
        "specimen_id",
        [
            {},
            {
                "length_mm": INF,
                "x1": -INF,
                "x2": 0.0,
                "pos_x": NAN,
                "pos_y": 1.0,
                "material": "",
                "note": "NA",
            },
            {
                "x1": 0.0,
                "x2": 0.0,
                "x3": 0.0,
                "x4": 0.0,
                "response": 0.0,
                "wear": 0.0,
                "pos_x": -0.0,
                "pos_y": 0.0,
            },
        ],
    ),
    "embeddings": _assign_ids(
        "vec_id",
        [
            {},
            {"embedding": [0.0] * 64},
            {"embedding": [1.0] * 63},
            {"embedding": [None] + [1.0] * 63},
        ],
    ),
    "conversations": [
        {"conv_id": _BASE_ID, "turn": turn, "text": text}
        for turn, text in [
            (0, "One saw the ca"),
            (1, "t sit down. It ate"),
            (2, None),
            (None, "x"),
            (3, " a fish up."),
        ]
    ],
    "documents": _assign_ids(
        "doc_id",
        [
            {"text": text}
            for text in (
                None,
                "",
                " . ",
                "Süße  Grüße, süße grüße\tund Süße Grüße 🙂 " * 9,
                "la " * 500,
            )
        ],
    ),
    "part": _assign_ids(
        "p_partkey",
        [
            {"p_retailprice": price, "p_size": 3}
            for price in (1.005, -2.675, NAN, 1e8, None)
        ]
        + [{"p_retailprice": 1.0}],
    ),
    "lineitem": [{"l_orderkey": 1}, {"l_orderkey": 1, "l_partkey": 1, "l_suppkey": -1}],
    "supplier": [],
    "personnel": [],
    "factor_days": [],
}


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy each report input table to `target_dir` with its edge-case rows appended."""
    for table_name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        nullable_schema = pa.schema(field.with_nullable(True) for field in table.schema)
        combined_table = pa.concat_tables(
            [table.cast(nullable_schema), pa.Table.from_pylist(rows, nullable_schema)]
        )
        pq.write_table(combined_table, target_dir / f"{table_name}.parquet")
