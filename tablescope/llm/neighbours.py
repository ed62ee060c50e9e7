"""Approximate nearest neighbour search by Euclidean distance, using one pruned graph per shard.

Rows are hash-partitioned by id, so shards are balanced regardless of the vector distribution. A search shuffles each
shard once, to a task that loads a few shards and streams all queries through them in small blocks. The top-k results
from each shard are merged, first within that task and then globally.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import column, require_columns
from tablescope.llm.pruned_graph import NO_NODE, GraphSettings, PrunedGraph
from tablescope.llm.texts import lengths_to_offsets, run_starts
from tablescope.operators.ordering import head_per_group
from tablescope.runtime.batches import to_matrix, to_vectors
from tablescope.runtime.storage import materialize

_QUERIES_PER_BLOCK = 256
# Vector components, edges and ids loaded per task: about 64 MB, or a single shard if that is larger.
_NUMBERS_PER_TASK = 1 << 23

# Takes a shard's nodes and points and returns a function that maps each query to a row of candidate nodes.
CandidateGenerator = Callable[
    [pa.Table, np.ndarray], Callable[[np.ndarray], np.ndarray]
]


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index backed by a materialized `nodes` table.

    The columns are `shard`, `size` (the vector dimension), `node`, `ids`, `vector`, `edges` and `is_entry`.

    Identical vectors within a shard share one node. Rows with a null id, or a vector that is null, empty, all zeros or
    has a null or non-finite component, are excluded from both indexing and querying. Rows are deduplicated by id,
    keeping the minimum vector. Only vectors of the same dimension are compared. Other columns are ignored.
    """

    nodes: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: GraphSettings = GraphSettings(),
        shard_rows: int = 16_384,
        min_shards: int = 12,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "GraphIndex":
        """Index all valid rows into at least `min_shards` shards of up to roughly `shard_rows` rows each."""
        valid_vectors = materialize(
            _prepare_vectors(vectors, id_column, vector_column), "vectors"
        )
        n_shards = max(math.ceil(valid_vectors.count() / shard_rows), min_shards)

        def build_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            points = to_matrix(shard["vector"])
            points, first_rows, row_to_node = np.unique(
                points, return_index=True, return_inverse=True, axis=0
            )
            graph = PrunedGraph.build(points, settings)
            ids = shard["id"].to_numpy()[np.argsort(row_to_node, stable=True)]
            node_ids = np.arange(len(points), dtype=np.int32)
            fields = {
                "node": node_ids,
                "ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(row_to_node)), ids
                ),
                "edges": to_vectors(graph.edges.astype(np.int32)),
                "is_entry": np.isin(node_ids, graph.entries),
            }
            return pa.table(
                {
                    name: shard[name].take(first_rows)
                    for name in ("shard", "size", "vector")
                }
                | fields
            )

        schema = f"""shard int, size int, vector {valid_vectors.schema["vector"].dataType.simpleString()}, node int,
            ids array<bigint>, edges array<int>, is_entry boolean"""
        shards = valid_vectors.withColumn(
            "shard", _hash_bucket(n_shards)
        ).repartitionById(n_shards, "shard")
        return cls(
            materialize(
                shards.groupBy("shard", "size").applyInArrow(build_shard, schema),
                "index",
            ),
            n_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int = 96,
        skip_own_id: bool = True,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query.

        The columns are `query_id`, `rank` (1-based), `vec_id` and `score` (the distance). Distances are exact, in
        double precision, and ties are broken by the smaller id. A wider `beam` improves recall.
        """

        def make_beam_search(
            nodes: pa.Table, points: np.ndarray
        ) -> Callable[[np.ndarray], np.ndarray]:
            entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
            graph = PrunedGraph(
                points, to_matrix(nodes["edges"]).astype(int), entry_points
            )
            return lambda block: graph.search(block, max(beam, k + 1))

        return self._nearest(
            _prepare_vectors(queries, id_column, vector_column),
            k,
            skip_own_id,
            make_beam_search,
        )

    def recall(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int = 96,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> float:
        """Return the recall@k of `search`, using a blockwise brute-force search as ground truth."""

        def make_exact_search(
            _: pa.Table, points: np.ndarray
        ) -> Callable[[np.ndarray], np.ndarray]:
            return lambda block: np.argsort(
                [np.linalg.norm(points - query, axis=1) for query in block]
            )[:, : 2 * k + 1]

        exact = self._nearest(
            _prepare_vectors(queries, id_column, vector_column),
            k,
            True,
            make_exact_search,
        )
        approx = self.search(
            queries, k, beam, True, id_column, vector_column
        ).withColumn("hit", F.lit(1))
        n_true, n_hits = (
            exact.join(approx, ["query_id", "vec_id"], "left")
            .agg(F.count("*"), F.count("hit"))
            .first()
        )
        return n_hits / n_true if n_true else 1.0

    def _nearest(
        self, queries: DataFrame, k: int, skip_own_id: bool, propose: CandidateGenerator
    ) -> DataFrame:
        if k < 1:
            raise ValueError(f"Cannot find {k} neighbours")
        search = partial(_search_shards, k=k, skip_own_id=skip_own_id, propose=propose)
        candidates = self._meetings(queries).mapInArrow(
            search, "query_id bigint, vec_id bigint, score double"
        )
        nearest = head_per_group(candidates, k, "query_id", ["score", "vec_id"], "rank")
        return nearest.select("query_id", "rank", "vec_id", "score")

    def _meetings(self, queries: DataFrame) -> DataFrame:
        """Co-locate shards and queries: each partition holds the nodes of its shards, followed by every query block.

        A block is a single row with a null `node`, containing the query `ids` and their concatenated vectors.
        """
        n_blocks = max(math.ceil(queries.count() / _QUERIES_PER_BLOCK), 1)
        blocks = queries.groupBy("size", _hash_bucket(n_blocks)).agg(
            F.collect_list(F.struct("id", "vector")).alias("asked")
        )
        blocks = blocks.selectExpr(
            "size", "asked.id AS ids", "flatten(asked.vector) AS vector"
        )
        n_values = (
            self.nodes.agg(
                F.sum(F.col("size") + F.size("edges") + F.size("ids"))
            ).first()[0]
            or 0
        )
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(
            max(math.ceil(n_values / _NUMBERS_PER_TASK), n_cores), self.n_shards
        )
        nodes = self.nodes.withColumn("task", F.col("shard") % n_tasks)
        combined = nodes.unionByName(
            blocks.withColumn("task", _explode_buckets(n_tasks)),
            allowMissingColumns=True,
        )
        return combined.repartitionById(n_tasks, "task").sortWithinPartitions(
            F.asc_nulls_last("shard"), "size", "node"
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    k: int,
    skip_own_id: bool,
    propose: CandidateGenerator,
) -> Iterator[pa.RecordBatch]:
    """Load the shards at the start of a partition, then run each following query block against all of them."""
    node_batches, shards = [], []
    for batch in batches:
        n_nodes = len(batch) - batch["node"].null_count
        if n_nodes:
            node_batches.append(batch[:n_nodes])
        if node_batches and n_nodes < len(batch):
            node_batches, shards = [], list(
                _load_graphs(pa.Table.from_batches(node_batches), k, propose)
            )
        for row in range(n_nodes, len(batch)):
            query_ids = batch["ids"][row].values.to_numpy()
            queries = to_matrix(batch["vector"][row : row + 1]).reshape(
                len(query_ids), -1
            )
            for points, ids, find_candidates in shards:
                if points.shape[1] == queries.shape[1]:
                    yield _rerank_candidates(
                        query_ids,
                        queries,
                        find_candidates(queries),
                        points,
                        ids,
                        k,
                        skip_own_id,
                    )


def _load_graphs(
    nodes: pa.Table, k: int, propose: CandidateGenerator
) -> Iterator[tuple[np.ndarray, pa.ListArray, Callable]]:
    """Yield each graph's points, first `k + 1` ids per point, and search function. `nodes` must be sorted."""
    graph_keys = (
        nodes["shard"].to_numpy().astype(np.int64) << 32 | nodes["size"].to_numpy()
    )
    for start, stop in pairwise([*run_starts(graph_keys), len(nodes)]):
        graph_nodes = nodes[start:stop]
        points = to_matrix(graph_nodes["vector"])
        yield points, pc.list_slice(
            graph_nodes["ids"].combine_chunks(), 0, k + 1
        ), propose(graph_nodes, points)


def _prepare_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    require_columns(vectors, [id_column, vector_column])
    df = vectors.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    df = df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return (
        df.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("size", F.size("vector"))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _rerank_candidates(
    block_query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    points: np.ndarray,
    ids: pa.ListArray,
    k: int,
    skip_own_id: bool,
) -> pa.RecordBatch:
    """Expand candidate nodes to vector ids and return the top `k` per query by exact distance."""
    rows = np.nonzero(candidates != NO_NODE)[0]
    nodes = candidates[candidates != NO_NODE]
    distances = np.sqrt(np.square(points[nodes] - queries[rows]).sum(axis=1))
    candidate_ids = ids.take(nodes)
    parents = pc.list_parent_indices(candidate_ids).to_numpy()
    query_ids = block_query_ids[rows[parents]]
    vec_ids = candidate_ids.flatten().to_numpy()
    scores = distances[parents]
    order = np.lexsort([vec_ids, scores, query_ids])
    if skip_own_id:
        order = order[(query_ids != vec_ids)[order]]
    order = order[
        np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order]) < k
    ]
    return pa.record_batch(
        {"query_id": query_ids[order], "vec_id": vec_ids[order], "score": scores[order]}
    )
