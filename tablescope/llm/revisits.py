"""Restore the content of "not modified" WARC revisit records from their original responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.urls import canonical_url
from tablescope.llm.warc import header_value
from tablescope.operators.blocks import with_running_aggregates
from tablescope.operators.row_order import RowOrder
from tablescope.operators.skew import lookup_join
from tablescope.runtime.storage import materialize

RESOLVED = "resolved"
NO_EARLIER_RESPONSE = "no_earlier_response"
VALIDATOR_MISMATCH = "validator_mismatch"

# Headers that a 304 must not update in a stored response (RFC 9111, sections 3.1 and 3.2): those describing the stored
# payload, and hop-by-hop headers.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_IS_FULL_RESPONSE = (
    "warc_type = 'response' AND status = 200 AND NOT ifnull(truncated, false)"
)
_IS_NOT_MODIFIED = "warc_type = 'revisit' AND (endswith(profile, 'server-not-modified') OR status = 304)"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each not-modified revisit to its original response, returning one row per revisit.

    `records` must have the `parse_records` schema. The original is the latest complete 200 response for the same
    canonical URL that was fetched strictly earlier, with ties broken by the highest record id. The ETag, Last-Modified
    date, payload digest and refers-to id must match wherever both sides provide them. The `outcome` is `resolved`,
    `validator_mismatch` or `no_earlier_response`; the last also covers a revisit without a URL or date. `validators`
    lists the validators that matched.

    The other columns are the revisit's `record_id`, `target_uri` and `fetched_at`, the `original_record_id` and
    `original_fetched_at`, and, for resolved revisits, the merged `headers` and the `payload`. Duplicate revisits
    produce duplicate rows; duplicate responses have no effect. Other records, responses without an id, URL or date,
    and extra columns are ignored.

    The as-of join runs on record metadata only, in blocks that split the history of a hot URL to limit skew. Payloads
    are read in a second scan and shuffled once.
    """
    is_response = F.expr(_IS_FULL_RESPONSE)
    metadata = records.filter(is_response | F.expr(_IS_NOT_MODIFIED)).select(
        *(
            "record_id",
            "target_uri",
            "fetched_at",
            "refers_to",
            "payload_digest",
            "headers",
        ),
        canonical_url("target_uri").alias("url"),
        F.ifnull(is_response, F.lit(False)).alias("is_response"),
    )
    is_valid_response = F.expr(
        "is_response AND url IS NOT NULL AND fetched_at IS NOT NULL AND record_id IS NOT NULL"
    )
    response = F.when(
        is_valid_response,
        F.struct("fetched_at", "record_id", "payload_digest", "headers"),
    )
    order = RowOrder(["fetched_at", "is_response", "record_id"], "url")
    revisits = with_running_aggregates(
        materialize(metadata, "heads"), order, {"original": (F.max, response)}
    ).filter("NOT is_response")

    checks = _validator_checks()
    outcome = (
        F.when(F.col("original").isNull(), NO_EARLIER_RESPONSE)
        .when(F.array_contains(F.array(*checks.values()), False), VALIDATOR_MISMATCH)
        .otherwise(RESOLVED)
    )
    classified = revisits.withColumn("outcome", outcome).select(
        *("record_id", "target_uri", "fetched_at", "outcome"),
        F.array_compact(
            F.array(*(F.when(is_match, name) for name, is_match in checks.items()))
        ).alias("validators"),
        F.col("original.record_id").alias("original_record_id"),
        F.col("original.fetched_at").alias("original_fetched_at"),
        F.when(
            F.col("outcome") == RESOLVED, merge_headers("original.headers", "headers")
        ).alias("headers"),
    )
    classified = materialize(classified, "revisits")

    join_keys = ["original_record_id", "original_fetched_at"]
    payloads = (
        records.filter(is_response)
        .select("record_id", "fetched_at", "payload")
        .toDF(*join_keys, "payload")
    )
    restored = lookup_join(
        classified.filter(F.col("outcome") == RESOLVED),
        payloads.dropDuplicates(join_keys),
        join_keys,
    )
    unresolved = classified.filter(F.col("outcome") != RESOLVED)
    return unresolved.unionByName(restored, allowMissingColumns=True)


def merge_headers(stored_column: str, update_column: str) -> Column:
    """Upsert the permitted update headers into the stored headers, replacing all stored headers with the same name."""
    empty_headers = F.array().cast("array<struct<name: string, value: string>>")
    stored_headers = F.ifnull(stored_column, empty_headers)
    new_headers = F.ifnull(update_column, empty_headers)
    hop_by_hop_names = F.split(
        F.lower(F.ifnull(header_value(new_headers, "connection"), F.lit(""))),
        r"\s*,\s*",
    )

    def is_permitted(header: Column) -> Column:
        name = F.lower(header["name"])
        return ~name.isin(*FIXED_HEADERS) & ~F.array_contains(hop_by_hop_names, name)

    def apply_updates(updates: Column) -> Column:
        def is_retained(header: Column) -> Column:
            return ~F.exists(
                updates,
                lambda update: F.lower(update["name"]) == F.lower(header["name"]),
            )

        return F.concat(F.filter(stored_headers, is_retained), updates)

    # Wrap the permitted headers in a single-element array so they are evaluated once rather than per stored header.
    return F.transform(F.array(F.filter(new_headers, is_permitted)), apply_updates)[0]


def _validator_checks() -> dict[str, Column]:
    """Return whether each validator matches the original's, or null if either is missing. ETags use weak comparison."""
    revisit_headers = F.col("headers")
    stored_headers = F.col("original.headers")
    revisit_etag, stored_etag = (
        F.regexp_replace(header_value(headers, "etag"), "^W/", "")
        for headers in (revisit_headers, stored_headers)
    )
    return {
        "etag": revisit_etag == stored_etag,
        "last-modified": header_value(revisit_headers, "last-modified")
        == header_value(stored_headers, "last-modified"),
        "payload-digest": F.lower("payload_digest")
        == F.lower("original.payload_digest"),
        "refers-to": F.col("refers_to") == F.col("original.record_id"),
    }
