"""Parsing, validation and aggregation of JSON order messages, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import ColumnOrName, column, pushdown_barrier

# Validation errors in order of precedence, followed by the error for users with no valid orders.
MALFORMED_ERROR = "Malformed payload"
NO_ITEMS_ERROR = "Order must contain items"
NON_POSITIVE_TOTAL_ERROR = "Order total must be positive"
NO_ORDERS_ERROR = "No orders found for user "

# String fields are declared as variants because Spark would silently coerce any JSON value to a string.
PAYLOAD_SCHEMA = "id bigint, user_id bigint, items array<struct<name variant, price double>>, address variant"
ITEMS_TYPE = "array<struct<name string, price double>>"

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def sum_prices(items: ColumnOrName) -> Column:
    """Sum `price` over an array of items, in array order. A null price or array counts as 0."""
    total = F.aggregate(
        column(items),
        F.lit(0.0),
        lambda acc, item: acc + F.coalesce(item["price"], F.lit(0.0)),
    )
    return F.coalesce(total, F.lit(0.0))


def validate_orders(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add `order_id`, `user_id`, `items`, `n_items`, `total`, `address` and `error` to each message.

    `error` is null for a valid order. Missing ids default to 0. For malformed messages, only `error` is populated.
    """
    parsed = F.from_json(
        column(payload_col), f"{PAYLOAD_SCHEMA}, _corrupt string", _STRICT_JSON_OPTIONS
    )
    order = F.col("_order")
    # The parser stops after the first value; wrapping the payload in an array exposes any trailing content.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), column(payload_col), F.lit(",0]")))
        == 2
    )
    has_valid_item_types = order["items"].isNull() | F.forall(
        order["items"], lambda item: item.isNotNull() & _is_text(item["name"])
    )
    is_well_formed = (
        is_single_value
        & order["_corrupt"].isNull()
        & _is_text(order["address"])
        & has_valid_item_types
    )
    fields = F.struct(
        F.coalesce(order["id"], F.lit(0)).alias("order_id"),
        F.coalesce(order["user_id"], F.lit(0)).alias("user_id"),
        order["items"].cast(ITEMS_TYPE).alias("items"),
        F.coalesce(F.array_size(order["items"]), F.lit(0)).alias("n_items"),
        sum_prices(order["items"]).alias("total"),
        order["address"].cast("string").alias("address"),
    )
    error = (
        F.when(F.col("total").isNull(), MALFORMED_ERROR)
        .when(F.col("n_items") == 0, NO_ITEMS_ERROR)
        .when((F.col("total") <= 0) | F.isnan("total"), NON_POSITIVE_TOTAL_ERROR)
    )
    orders = messages.withColumn("_order", parsed).withColumn(
        "_order", pushdown_barrier(F.when(is_well_formed, fields))
    )
    return orders.select("*", "_order.*").drop("_order").withColumn("error", error)


def spending_per_user(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `num_orders`, `total_spent` and `average_order` over each user's valid orders, plus any `extra_aggs`."""
    amount = F.when(F.col("error").isNull(), F.col("total"))
    return (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(amount).alias("num_orders"),
            F.sum(amount).alias("total_spent"),
            F.try_divide(F.sum(amount), F.count(amount)).alias("average_order"),
            *extra_aggs,
        )
    )


def customer_metrics(orders: DataFrame) -> DataFrame:
    """Return `spending_per_user` with an `error` for each user who has no valid orders."""
    message = F.concat(F.lit(NO_ORDERS_ERROR), F.col("user_id").cast("string"))
    return spending_per_user(orders).withColumn(
        "error", F.when(F.col("num_orders") == 0, message)
    )


def _is_text(value: Column) -> Column:
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
