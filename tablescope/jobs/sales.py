"""Sales database: staff keyed by email, and deals keyed by transaction ID with a foreign key to the salesperson."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablescope.jobs.keyed_load import ERROR, load_batch, build_quarantine_spec
from tablescope.operators.cleaning import keep_first
from tablescope.operators.skew import lookup_join
from tablescope.runtime.sizing import task_count
from tablescope.sources.catalog import Database, TableSpec
from tablescope.sources.tables import SCHEMAS
from tablescope.sources.versions import VersionStore


def open_sales_database(spark: SparkSession, folder: str, num_buckets: int) -> Database:
    """Open the `staff`, `deals` and `deals_rejected` tables in `folder`. `num_buckets` only applies on creation."""

    def get_column_types(schema_name: str) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(SCHEMAS[schema_name])
        }

    layout_store = VersionStore(spark, f"{folder}/_layout")
    if not layout_store.count():
        layout_store.publish({"buckets": num_buckets})
    foreign_keys = {"salesperson_email": ("staff", "email")}
    staff_spec = TableSpec(
        "staff", get_column_types("personnel"), ["email"], **layout_store.require()
    )
    deals_spec = TableSpec(
        "deals",
        get_column_types("deals"),
        ["transaction_id"],
        foreign_keys=foreign_keys,
        **layout_store.require(),
    )
    return Database(
        spark,
        folder,
        [staff_spec, deals_spec, build_quarantine_spec(deals_spec, "row_no")],
    )


def load_deal_batches(
    batches: Sequence[DataFrame], personnel: DataFrame, folder: str
) -> DataFrame:
    """Load the staff, keeping the first record per email, then load one or more batches of deals in order.

    Returns one row per accepted or rejected deal, with its `row_no`, its `transaction_id`, and either its `error` or
    the salesperson's `active` flag.
    """
    database = open_sales_database(
        personnel.sparkSession, folder, task_count(batches[0])
    )
    database.load(
        {
            "staff": database.typed(
                "staff", keep_first(personnel, "person_id", subset=["email"])
            )
        }
    )
    for batch in batches:
        load_batch(database, "deals", batch, "row_no")
    salespeople = database.table("staff").selectExpr(
        "email AS salesperson_email", "active"
    )
    accepted_df = lookup_join(database.table("deals"), salespeople, "salesperson_email")
    all_deals = accepted_df.unionByName(
        database.table("deals_rejected"), allowMissingColumns=True
    )
    return all_deals.select("row_no", "transaction_id", ERROR, "active")
