"""Standard input tables for the built-in reports, each stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "deals": """row_no bigint, transaction_id bigint, type_code int, deal_ts timestamp_ntz, company_name string,
        revenue double, salesperson_name string, salesperson_email string, cancelled string, office string""",
    "personnel": """person_id bigint, email string, person_name string, seniority_level string,
        scientist_bool string, dept_name string, salary int, active int""",
    "listings": "listing_no bigint, symbol string, long_name string, market_cap double",
    "daily_closes": "symbol string, trade_date date, close_price double, fetched_at timestamp_ntz",
    "factor_days": "factor_date date, mkt_rf double, smb double, hml double, rf double",
    "baskets": "basket_id bigint, tickers string",
    "statement_lines": """symbol string, statement_type string, period_end date, line_no int, line_item string,
        amount double""",
    "reviews": "review_id bigint, posted_at timestamp_ntz, product string, review string, stars int",
    "review_pages": "fetch_id bigint, url string, page_no int, html string",
    "order_feed": "message_id bigint, sent_at timestamp_ntz, payload string",
    "purchase_lines": "line_no bigint, record string",
    "specimens": """specimen_id bigint, length_mm double, width_mm double, mass_g double, material string,
        finish string, origin string, note string, pos_x double, pos_y double, x1 double, x2 double, x3 double,
        x4 double, response double, wear double""",
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if available to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))
