"""Allow or block pages by URL rules, propagating blocks through redirects and canonical links.

Only DataFrame functions are used; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import column, collection_literal, require_columns
from tablescope.llm.contraction import find_connected_components
from tablescope.llm.urls import (
    ascii_lower,
    canonical_url,
    resolve_url,
    url_host,
    url_path,
)
from tablescope.operators.skew import lookup_join
from tablescope.runtime.sizing import collect_bounded
from tablescope.runtime.storage import materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"

_MAX_HOST_DEPTHS = 10_000
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link\b[^<>]*\srel\s*=\s*["']?canonical\b[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\b[^<>]*\shttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def extract_url_aliases(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract (`url`, `target`) links from `<link rel=canonical>` and `<meta http-equiv=refresh>` tags.

    Relative targets are resolved. Markup in comments and scripts is ignored, and null HTML produces no rows.
    """
    require_columns(pages, [url_column, html_column])
    candidate_pages = pages.filter(column(html_column).rlike("(?i)canonical|refresh"))
    markup = F.regexp_replace(column(html_column), _INERT_MARKUP, "")
    references = [
        F.regexp_extract(F.regexp_extract("markup", tag_pattern, 0), target_pattern, 1)
        for tag_pattern, target_pattern in (
            (_CANONICAL_TAG, _CANONICAL_TARGET),
            (_REFRESH_TAG, _REFRESH_TARGET),
        )
    ]
    links = candidate_pages.select(
        column(url_column).alias("url"), markup.alias("markup")
    )
    links = links.select(
        "url", F.explode(F.array(*references)).alias("reference")
    ).filter("reference != ''")
    return links.select(
        "url",
        resolve_url("url", F.replace("reference", F.lit("&amp;"), F.lit("&"))).alias(
            "target"
        ),
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, `host`, `path`, `rule`, `verdict`, `alias_group` and `blocked_via` for each row of `pages`.

    `rules` follows `RULES_SCHEMA`. A rule matches URLs on its host or any subdomain whose path starts with the rule's
    path. The longest rule wins, and allow wins ties. `aliases` (`url`, `target`) are redirects and canonical links.
    They may form chains or cycles of any length, and their endpoints need not be in `pages`. URLs that are connected
    by aliases or share a canonical form make up an alias group, identified by its smallest URL.

    A page's own rule takes precedence, so an explicit allow overrides any block among its aliases. A page with no
    matching rule is blocked if a rule blocks any URL in its group; `blocked_via` is the smallest such URL. Allows do
    not propagate, since a site could otherwise bypass a block by declaring a trusted site as canonical.

    Null or malformed URLs match no rule and are allowed. URLs are never truncated, duplicate pages are preserved, and
    empty input returns no rows. Aliases with a null endpoint and rules with a null host are ignored, a null rule path
    is treated as empty, and extra columns are ignored.
    """
    require_columns(pages, [id_column, url_column])
    links = materialize(aliases.select("url", "target"), "aliases")
    page_urls = pages.select(
        column(id_column).alias("id"), column(url_column).alias("url")
    )
    page_urls = materialize(page_urls.withColumn("node", canonical_url("url")), "pages")
    urls = (
        page_urls.select("url")
        .union(links.select(F.explode(F.array("url", "target"))))
        .distinct()
    )
    rule_matches = materialize(_match_longest_rules(urls, rules), "ruled")
    components = find_connected_components(
        links.select(
            canonical_url("url").alias("a"), canonical_url("target").alias("b")
        )
    )

    def add_alias_group(df: DataFrame) -> DataFrame:
        return lookup_join(df, components, "node").withColumn(
            "alias_group", F.coalesce("component", "node")
        )

    blocked_urls = add_alias_group(
        rule_matches.filter(F.col("verdict") == BLOCK).withColumn(
            "node", canonical_url("url")
        )
    )
    blocked_groups = materialize(
        blocked_urls.groupBy("alias_group").agg(F.min("url").alias("culprit")),
        "tainted",
    )
    annotated_pages = lookup_join(
        materialize(
            add_alias_group(lookup_join(page_urls, rule_matches, "url")), "judged"
        ),
        blocked_groups,
        "alias_group",
    )
    blocked_via = F.when(F.col("rule").isNull(), F.col("culprit"))
    return annotated_pages.select(
        F.col("id").alias(id_column),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "rule",
        F.coalesce(
            "verdict", F.when(blocked_via.isNotNull(), BLOCK), F.lit(ALLOW)
        ).alias("verdict"),
        "alias_group",
        blocked_via.alias("blocked_via"),
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each `url` that has a match.

    Host suffixes and path prefixes are matched with equi-joins, so this scales to any number of rules per host.
    """
    if not rules.filter(
        ~F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
    ).isEmpty():
        raise ValueError(f"A rule's verdict is either {ALLOW!r} or {BLOCK!r}")
    rules = rules.select(
        "verdict",
        ascii_lower(F.col("host")).alias("host"),
        F.ifnull("path", F.lit("")).alias("path"),
    )
    rules = materialize(rules.filter("host != ''").distinct(), "rules")
    path_lengths = materialize(
        rules.select("host", F.length("path").alias("length")).distinct(), "lengths"
    )
    domains = urls.withColumn("host", url_host("url")).withColumn(
        "host", F.explode(_candidate_domains(F.col("host"), rules))
    )
    prefixes = lookup_join(domains, path_lengths, "host", "inner").withColumn(
        "path", F.left(url_path("url"), F.col("length"))
    )
    matches = lookup_join(prefixes, rules, ["host", "path"], "inner").withColumn(
        "rule", F.concat("host", "path")
    )
    best_match = F.max(
        F.struct(F.length("rule"), F.col("verdict") == ALLOW, "rule", "verdict")
    )
    return (
        matches.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _candidate_domains(host: Column, rules: DataFrame) -> Column:
    """Return the host and its parent domains, limited to those with the same label count as some rule's host."""
    depths = rules.select(F.size(F.split("host", r"\."))).distinct()
    depths = collection_literal(
        [
            row[0]
            for row in collect_bounded(depths, _MAX_HOST_DEPTHS, "depths of hosts")
        ],
        "array<int>",
    )
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    return F.array_distinct(suffixes)
