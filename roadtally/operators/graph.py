"""Graph algorithms implemented as iterative joins.

Each iteration doubles the distance covered (pointer jumping), so the iteration count is logarithmic in
the longest path and no depth limit is needed. Every iteration is materialized to shared storage, which
truncates the lineage and yields a row count. Once that count exceeds `TASK_ROWS`, hot keys are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.skew import (
    TASK_ROWS,
    find_hot_keys,
    salted_join,
    with_group_totals,
)
from roadtally.workspace import materialize_with_metrics


def _join_next_hop(
    frontier: DataFrame, size: int, next_hops: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a frontier of `size` rows to its next hops, salting hot keys since many rows can share a node."""
    return salted_join(
        frontier,
        next_hops,
        key,
        find_hot_keys(frontier, key) if size > TASK_ROWS else [],
        how,
    )


def traverse_chains(links: DataFrame, node: str) -> DataFrame:
    """Return the rows of `links` reachable from the start nodes. Chains may merge or contain cycles.

    `links` has one row per `node`, with its `successor` (null at the end of a chain) and `is_start`.
    """
    can_advance = F.col("reached") & F.isnotnull("jump")
    nodes = links.withColumns(
        {
            "jump": F.nullif("successor", node),
            "reached": F.col("is_start"),
            "is_new": F.col("is_start"),
        }
    )
    while True:
        nodes, metrics = materialize_with_metrics(
            nodes,
            new=F.count_if("is_new"),
            open=F.count_if(can_advance),
            jumping=F.count("jump"),
        )
        if not (metrics["new"] and metrics["open"]):
            return nodes.filter("reached").select(links.columns)
        jump_targets = nodes.filter(can_advance).select(
            F.col("jump").alias(node), F.lit(True).alias("hit")
        )
        next_hops = nodes.select(
            F.col(node).alias("jump"), F.col("jump").alias("double_jump")
        )
        advanced_nodes = _join_next_hop(
            nodes.dropna(subset="jump"), metrics["jumping"], next_hops, "jump", "left"
        ).drop("jump")
        is_new = ~F.col("reached") & F.isnotnull("hit")
        nodes = (
            advanced_nodes.withColumnRenamed("double_jump", "jump")
            .unionByName(nodes.filter(F.isnull("jump")))
            .join(jump_targets.distinct(), node, "left")
            .withColumns({"is_new": is_new, "reached": F.col("reached") | is_new})
            .drop("hit")
        )


def compute_ancestor_closure(links: DataFrame) -> DataFrame:
    """Pair every `node` with each `ancestor`, including itself, with the shortest path length as `depth`.

    `links` has one row per `node`, with its `parent`. A parent need not be a node itself, and each
    member of a cycle appears only once among a node's ancestors.
    """
    initial_paths = F.array(
        F.struct(F.col("node").alias("ancestor"), F.lit(0).alias("depth")),
        F.struct(F.nullif("parent", "node").alias("ancestor"), F.lit(1).alias("depth")),
    )
    paths = links.select("node", F.inline(initial_paths)).dropna()
    max_depth = 1
    while True:
        is_at_max_depth = F.col("depth") == max_depth
        paths, metrics = materialize_with_metrics(
            paths, unfinished=F.count_if(is_at_max_depth)
        )
        if not metrics["unfinished"]:
            return paths
        frontier = paths.filter(is_at_max_depth).select(
            "node", F.col("ancestor").alias("via")
        )
        next_hops = paths.filter(F.col("depth") > 0).withColumnRenamed("node", "via")
        extended_paths = _join_next_hop(
            frontier, metrics["unfinished"], next_hops, "via"
        ).select("node", "ancestor", (F.col("depth") + max_depth).alias("depth"))
        paths = (
            paths.union(extended_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("depth").alias("depth"))
        )
        max_depth *= 2


def find_cycle_nodes(links: DataFrame) -> DataFrame:
    """Find the nodes that lie on a cycle. `links` has one row per `node`, with its `parent`.

    Each iteration prunes nodes with no incoming pointer or a dangling one, then doubles the jump distance.
    Acyclic chains therefore shrink from both ends, and no iteration has more than one row per node.
    """
    pointers = links.select("node", F.col("parent").alias("jump")).dropna()
    prev_count = None
    while True:
        pointers, metrics = materialize_with_metrics(pointers, nodes=F.count("*"))
        if metrics["nodes"] in (0, prev_count):
            return pointers.select("node")
        prev_count = metrics["nodes"]
        referenced_nodes = pointers.join(
            pointers.select(F.col("jump").alias("node")).distinct(), "node", "left_semi"
        )
        advanced_nodes = _join_next_hop(
            referenced_nodes, prev_count, pointers.toDF("jump", "double_jump"), "jump"
        )
        pointers = advanced_nodes.select("node", F.col("double_jump").alias("jump"))


def _large_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Large-star step: connect each node's larger neighbors to the minimum of the node and its neighbors."""
    bidirectional_edges = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("neighbor")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("neighbor")),
    )
    edges_with_min = with_group_totals(
        edges.select(F.inline(bidirectional_edges)),
        "node",
        "neighbor" if use_salting else None,
        lowest=(F.min, "neighbor"),
    )
    return edges_with_min.filter(F.col("neighbor") > F.col("node")).select(
        F.col("neighbor").alias("high"),
        F.least("node", "lowest").alias("low"),
        (F.col("lowest") < F.col("node")).alias("moved"),
    )


def _small_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Small-star step: connect each node and its smaller neighbors to the minimum among them."""
    edges_with_min = with_group_totals(
        edges, "high", "low" if use_salting else None, lowest=(F.min, "low")
    )
    is_unchanged = F.col("low") == F.col("lowest")
    return edges_with_min.groupBy(
        F.when(is_unchanged, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("lowest").alias("low"),
    ).agg(F.bool_or(F.col("moved") | ~is_unchanged).alias("moved"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its connected component as `root`. Roots have no row.

    `edges` has two columns of node ids. The algorithm alternates large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until no edge changes.
    """
    endpoint_columns = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = (
        edges.filter(F.col("high") != F.col("low"))
        .distinct()
        .withColumn("moved", F.lit(True))
    )
    while True:
        edges, metrics = materialize_with_metrics(
            edges, moved=F.count_if("moved"), edges=F.count("*")
        )
        if not metrics["moved"]:
            break
        use_salting = metrics["edges"] > TASK_ROWS
        edges = _small_star(_large_star(edges, use_salting), use_salting)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
