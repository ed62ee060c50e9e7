"""Exact document self-join on the Jaccard similarity of word n-grams, using vertical partitioning.

A global n-gram ordering is partitioned into fragments (Rong et al. 2017), and each document has one segment per
fragment. Partial overlaps are computed between segments in the task that holds the fragment, then summed per pair.

Three lossless steps prune the candidate pairs. Identical sets are deduplicated. Sets that share too few n-grams with
the corpus are filtered out. The rest are joined only on their rarest n-grams, and only if enough n-grams remain to
reach the threshold (the prefix and positional filters of Xiao et al. 2008).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.names import column, require_columns
from tablescope.llm.link_tiles import count_near_duplicate_links
from tablescope.llm.selection import filter_by_ids
from tablescope.llm.shared_shingles import shared_shingle_counts
from tablescope.llm.shingles import ShingleSets
from tablescope.llm.texts import slice_batches
from tablescope.operators.components import connected_components
from tablescope.operators.skew import salted_join, lookup_join
from tablescope.runtime.sizing import repartition_small_input
from tablescope.runtime.storage import materialize

# `reach` is the maximum size of a set that can still match the posting's set if this is their first shared n-gram.
_SIZE_FILTER = "size <= other_reach AND other_size <= reach"
# In a similar pair, the smaller set's posting for the first shared n-gram always satisfies this predicate.
_CAN_BE_SMALLER = "size <= reach"


class JaccardJoin:
    """Self-join that links documents whose `n_words`-gram sets have a Jaccard similarity of at least `threshold`.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and n-grams are compared by 64-bit hash. A text shorter
    than `n_words` yields a single n-gram of all its words. A null or blank text has an empty set and no links. Rows
    with a null id are skipped. Rows with the same id are treated as one document, using the largest of their sets.
    Other columns are ignored. Construction scans the texts three times and materializes narrow intermediate tables.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        n_words: int = 5,
        n_fragments: int = 8,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if not 0 < threshold <= 1 or n_words < 1 or n_fragments < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the counts at least 1"
            )
        require_columns(docs, [id_column, text_column])
        self._docs, self._id_column = docs, id_column
        self._parts, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        texts = docs.select(
            column(id_column).cast("bigint").alias("id"),
            column(text_column).alias("text"),
        )
        texts = repartition_small_input(texts.filter("id IS NOT NULL"))
        self._members = _members(texts, n_words)
        self._sets = self._promising_sets(texts, n_words, n_fragments)
        self._prefixes = self._prefix_postings()

    def members(self) -> DataFrame:
        """Return each document's id, `n_shingles` and `set_id` (minimum id with the same set, or its own if empty)."""
        return self._members.select(
            F.col("id").alias(self._id_column),
            F.col("size").alias("n_shingles"),
            "set_id",
        )

    def pairs(self) -> DataFrame:
        """Return all links between distinct sets as `set_id` < `other_set_id`, `overlap` and `similarity`.

        The output is quadratic in the size of each near-duplicate cluster; `components` avoids enumerating it.
        """
        links = self._links(
            _pair_across_groups(self._prefixes.withColumn("group", F.col("id")))
        )
        return links.toDF("set_id", "other_set_id", "overlap", "similarity")

    def link_counts(self) -> DataFrame:
        """Return each document's id and `n_links`, the number of others it matches, including exact duplicates."""
        return self.components_with_link_counts().select(
            column(self._id_column), "n_links"
        )

    def components_with_link_counts(self) -> DataFrame:
        """Return the `components` columns plus `n_links`. Links are verified and counted without being stored."""
        members = (
            self.components()
            .toDF("id", "size", "component")
            .join(self._members.select("id", "set_id"), "id")
        )
        members = materialize(members, "components")
        set_stats = members.groupBy(
            F.col("set_id").alias("id"), "size", "component"
        ).agg(F.count("*").alias("copies"))
        set_stats = materialize(set_stats, "placed")
        near_counts = count_near_duplicate_links(
            set_stats, self._sets, self._prefixes, self._parts, self._whole
        )
        totals = (
            near_counts.union(set_stats.selectExpr("id", "copies - 1"))
            .groupBy("id")
            .sum("count")
            .toDF("set_id", "n_links")
        )
        result = lookup_join(members, materialize(totals, "links"), "set_id").select(
            "id", "size", "component", "n_links"
        )
        return result.toDF(self._id_column, "n_shingles", "component_id", "n_links")

    def components(self) -> DataFrame:
        """Return each document's id, `n_shingles` and `component_id`, the minimum id in its connected component.

        Each set is first compared with one representative set per prefix n-gram, which connects a near-duplicate
        cluster in linear work. A second pass verifies all candidate pairs that are still in different groups.
        """
        groups = _label_components(self._links(_pair_with_leaders(self._prefixes)))
        grouped_prefixes = materialize(
            _relabel(self._prefixes, "id", groups, "group"), "grouped"
        )
        cross_group_links = self._links(_pair_across_groups(grouped_prefixes))
        merged_groups = _label_components(
            _relabel(_relabel(cross_group_links, "a", groups, "a"), "b", groups, "b")
        )
        labelled = _relabel(
            _relabel(self._members, "set_id", groups, "group"),
            "group",
            merged_groups,
            "component_id",
        )
        return labelled.select(
            F.col("id").alias(self._id_column),
            F.col("size").alias("n_shingles"),
            "component_id",
        )

    def representatives(self) -> DataFrame:
        """Deduplicate `docs`, keeping one full row with the minimum id from each component."""
        roots = self.components().filter(
            column(self._id_column) == F.col("component_id")
        )
        result = filter_by_ids(
            self._docs, materialize(roots.select(column(self._id_column)), "kept")
        )
        duplicate_ids = self._members.filter("n_rows > 1").select(
            F.col("id").alias(self._id_column)
        )
        if not duplicate_ids.isEmpty():
            deduplicated = filter_by_ids(result, duplicate_ids).dropDuplicates(
                [self._id_column]
            )
            result = result.join(duplicate_ids, self._id_column, "anti").unionByName(
                deduplicated
            )
        return result.select([column(name) for name in self._docs.columns])

    def _promising_sets(
        self, texts: DataFrame, n_words: int, n_fragments: int
    ) -> DataFrame:
        """Return `id`, `size` and `segments` for each distinct set with enough shared n-grams to possibly match."""
        shared_counts = shared_shingle_counts(
            texts, n_words, self._members.agg(F.sum("size")).first()[0] or 0
        )
        candidates = self._members.filter("id = set_id").join(shared_counts, "id")
        candidates = materialize(
            candidates.filter(f"{self._whole} * n_shared >= {self._parts} * size"),
            "wanted",
        )
        sets = filter_by_ids(texts, candidates.select("id")).mapInArrow(
            partial(_describe_sets, n_words=n_words, n_fragments=n_fragments),
            "id bigint, size bigint, digest binary, segments array<array<bigint>>",
        )
        if not candidates.filter("n_rows > 1").isEmpty():
            sets = sets.dropDuplicates(["id", "digest"]).join(
                candidates, ["id", "digest"], "semi"
            )
        return materialize(sets.select("id", "size", "segments"), "sets")

    def _prefix_postings(self) -> DataFrame:
        """Return postings (`shingle`, `id`, `size`, `reach`) that could be a similar pair's rarest shared n-gram."""
        postings = self._sets.select(
            "id", "size", F.explode(F.flatten("segments")).alias("shingle")
        )
        shingle_counts = materialize(
            postings.groupBy("shingle").count().filter("count > 1"), "holders"
        )
        frequency_window = Window.partitionBy("id").orderBy(
            F.desc("count"), F.desc("shingle")
        )
        ranked = lookup_join(postings, shingle_counts, "shingle", "inner").withColumn(
            "remaining", F.row_number().over(frequency_window).cast("bigint")
        )
        reach_expr = (
            f"remaining * {self._parts + self._whole} DIV {self._parts} - size AS reach"
        )
        prefixes = ranked.filter(f"{self._whole} * remaining >= {self._parts} * size")
        return materialize(
            prefixes.selectExpr("shingle", "id", "size", reach_expr), "prefixes"
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs (`id`, `other`) by summing per-fragment overlaps, and return matches as `a` < `b`."""
        pairs = candidates.selectExpr(
            "least(id, other) AS a",
            "greatest(id, other) AS b",
            "size + other_size AS sizes",
        )
        pairs = materialize(pairs.distinct(), "candidates")

        def explode_segments(side: str) -> DataFrame:
            sets = filter_by_ids(
                self._sets.withColumnRenamed("id", side), pairs.select(side)
            )
            return sets.select(
                side, F.posexplode("segments").alias("fragment", f"of_{side}")
            )

        # Adaptive query execution splits the skewed partitions caused by sets that appear in many pairs.
        joined = pairs.join(explode_segments("a"), "a").join(
            explode_segments("b"), ["b", "fragment"]
        )
        overlaps = joined.groupBy("a", "b", "sizes").agg(
            F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("overlap")
        )
        links = overlaps.filter(
            f"{self._whole} * overlap >= {self._parts} * (sizes - overlap)"
        )
        return materialize(
            links.selectExpr(
                "a", "b", "overlap", "overlap / (sizes - overlap) AS similarity"
            ),
            "links",
        )


def _describe_sets(
    batches: Iterator[pa.RecordBatch], n_words: int, n_fragments: int = 0
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = ShingleSets.of(batch["text"], n_words)
        summary = pa.record_batch(
            {"id": batch["id"], "size": sets.sizes, "digest": sets.digests()}
        )
        yield (
            summary.append_column("segments", sets.segments(n_fragments))
            if n_fragments
            else summary
        )


def _members(texts: DataFrame, n_words: int) -> DataFrame:
    """Return one row per id with its `n_rows` and its set's `size`, `digest` and canonical `set_id`."""
    summaries = texts.mapInArrow(
        partial(_describe_sets, n_words=n_words),
        "id bigint, size bigint, digest binary",
    )
    documents = summaries.groupBy("id").agg(
        F.max(F.struct("size", "digest")).alias("set"), F.count("*").alias("n_rows")
    )
    documents = materialize(documents.select("id", "set.*", "n_rows"), "documents")
    canonical_ids = (
        documents.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("set_id"), F.count("*").alias("n"))
    )
    members = lookup_join(
        documents,
        materialize(canonical_ids.filter("n > 1").drop("n"), "copies"),
        "digest",
    )
    return materialize(
        members.withColumn("set_id", F.coalesce("set_id", "id")), "members"
    )


def _pair_with_leaders(prefixes: DataFrame) -> DataFrame:
    """Pair each posting with its n-gram's leader: the containing set with the lowest fraction of rarer n-grams."""
    leader_key = F.expr(
        "struct(size / reach, id AS other, size AS other_size, reach AS other_reach)"
    )
    leaders = (
        prefixes.filter(_CAN_BE_SMALLER)
        .groupBy("shingle")
        .agg(F.min(leader_key).alias("leader"))
    )
    leaders = leaders.select(
        "shingle", "leader.other", "leader.other_size", "leader.other_reach"
    )
    return lookup_join(
        prefixes, materialize(leaders, "leaders"), "shingle", "inner"
    ).filter(f"id != other AND {_SIZE_FILTER}")


def _pair_across_groups(prefixes: DataFrame) -> DataFrame:
    """Generate all candidate pairs of sets from different groups.

    Postings are first joined to one aggregate row per n-gram and group, so within-group pairs are never generated.
    """
    smaller_set_postings = prefixes.filter(_CAN_BE_SMALLER).selectExpr(
        "shingle",
        "group AS other_group",
        "id AS other",
        "size AS other_size",
        "reach AS other_reach",
    )
    group_bounds = smaller_set_postings.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    probes = salted_join(prefixes, materialize(group_bounds, "groups"), "shingle")
    probes = probes.filter(
        f"group != other_group AND other_size <= size AND {_SIZE_FILTER}"
    )
    probes = materialize(probes.drop("other_size", "other_reach"), "visits")
    return salted_join(smaller_set_postings, probes, ["shingle", "other_group"]).filter(
        _SIZE_FILTER
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Return each `node` in `links` with the minimum node of its connected component as `label`."""
    if links.isEmpty():
        return links.selectExpr("a AS node", "b AS label")
    components = connected_components(links.select("a", "b"))
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("label")), "smallest"
    )
    return materialize(
        lookup_join(components, min_nodes, "component").select("node", "label"),
        "labels",
    )


def _relabel(
    df: DataFrame, key: str, labels: DataFrame, output_column: str
) -> DataFrame:
    """Set `output_column` to the label of the node in column `key`, falling back to the node itself."""
    return (
        lookup_join(df, labels.toDF(key, "label"), key)
        .withColumn(output_column, F.coalesce("label", key))
        .drop("label")
    )
