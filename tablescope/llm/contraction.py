"""Connected components via randomized contraction (Bögeholz et al. 2020), using only joins and aggregations.

Each round rehashes the nodes. Every node points to its lowest-hash neighbour and merges into the lowest-hash node
along that pointer chain. A hub's leaves merge in one round, a path keeps less than a third of its edges, and a fully
contracted component has none left, so each round processes only a fraction of the previous round's edges.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.operators.skew import lookup_join
from tablescope.runtime.storage import materialize, release, replace_materialized

# Each pointer jump doubles the distance covered; longer descending chains are rare under a random ordering.
_POINTER_JUMPS = 2


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the smallest node in its `component`.

    The smallest nodes themselves are omitted, and edges with a null endpoint are ignored. Nodes may be of any orderable
    type and are first assigned integer IDs, so each round shuffles only integers. Adjacency lists are never collected:
    pointers are aggregated before the shuffle, and the edges of high-degree nodes are salted across several tasks.
    """
    valid_edges_df = materialize(edges_df.filter("a != b").select("a", "b"), "edges")
    nodes_df = valid_edges_df.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    node_ids_df = materialize(
        nodes_df.withColumn("root", F.monotonically_increasing_id()), "numbers"
    )
    active_edges_df = replace_materialized(
        valid_edges_df, _relabel_edges(valid_edges_df, node_ids_df), "links"
    )
    layers = [node_ids_df]
    for seed in count():
        if active_edges_df.isEmpty():
            break
        roots_df, remaining_df = contract_edges(active_edges_df, seed)
        active_edges_df = replace_materialized(active_edges_df, remaining_df, "links")
        layers.append(roots_df)

    roots_df = layers.pop()
    for layer_df in reversed(layers):
        roots_df = replace_materialized(
            roots_df,
            _follow_pointers(layer_df, roots_df, F.col("next").isNotNull()),
            "roots",
        )
        release(layer_df)
    labels_df = materialize(
        roots_df.groupBy("root").agg(F.min("node").alias("component")), "smallest"
    )
    components_df = materialize(
        lookup_join(roots_df, labels_df, "root")
        .filter("node != component")
        .drop("root"),
        "components",
    )
    release(active_edges_df, roots_df, labels_df)
    return components_df


def contract_edges(edges_df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction round on integer-ID edges, returning the `node` to `root` mapping and the remaining edges."""
    rank, next_rank = (F.xxhash64(name, F.lit(seed)) for name in ("root", "next"))
    neighbours_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, root)")
    roots_df = materialize(
        neighbours_df.groupBy("node").agg(F.min_by("root", rank).alias("root")), "roots"
    )
    for _ in range(_POINTER_JUMPS):
        roots_df = replace_materialized(
            roots_df, _follow_pointers(roots_df, roots_df, next_rank < rank), "roots"
        )
    return roots_df, _relabel_edges(edges_df, roots_df)


def _follow_pointers(
    pointers_df: DataFrame, next_hop_df: DataFrame, should_follow: Column
) -> DataFrame:
    root = F.when(should_follow, F.col("next")).otherwise(F.col("root"))
    return lookup_join(pointers_df, next_hop_df.toDF("root", "next"), "root").select(
        "node", root.alias("root")
    )


def _relabel_edges(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = lookup_join(
            edges_df, roots_df.toDF(endpoint, f"root_{endpoint}"), endpoint, "inner"
        ).drop(endpoint)
    non_loop_edges_df = edges_df.filter("root_a != root_b")
    return non_loop_edges_df.selectExpr(
        "least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b"
    ).distinct()
