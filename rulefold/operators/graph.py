"""Graph algorithms over a materialized table of distinct (``source``, ``target``) edges.

Each iteration is materialized and the previous one released; there is no depth limit. Whole-graph
traversals use pointer jumping, so a chain of n edges takes about log n iterations. Only the
shortest-path functions enumerate node pairs, since those pairs are their output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.operators.relational import join_totals, union_all
from rulefold.session import map_concurrently, materialize, release

# Path lengths on a cycle keep doubling until it is detected; this cap prevents overflow.
_ENDLESS = 1 << 60
_LEVELS_PER_STEP = 3
# Compact the intermediate results into one table once this many have accumulated.
_MAX_STORED_STEPS = 12


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each reachable (``source``, ``target``) pair with its minimum hops as ``depth``."""
    hops = edges.selectExpr("source", "target", "1L AS depth")
    # Most edges point to leaves and can only end a path, so exclude them from the iteration.
    paths = materialize(_filter_edges_with_successor(hops))
    frontier, depth = paths, 1
    while not frontier.isEmpty():
        # A new shortest path of up to 2 * depth edges is a frontier path plus a known path.
        new_paths = _find_new_paths(_concat_paths(frontier, paths), paths)
        paths = paths.unionByName(new_paths)
        depth = 2 * depth
        frontier = new_paths.where(F.col("depth") == depth)
    return _keep_shortest_paths(hops.unionByName(_concat_paths(paths, hops)))


def shortest_paths_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``shortest_paths`` whose ``target`` is in ``targets``.

    Searches backward from the targets, several levels per iteration, so no other pairs are built.
    """
    hops = edges.selectExpr("source", "target", "1L AS depth")
    non_leaf_hops = materialize(_filter_edges_with_successor(hops))
    path_dfs = [materialize(hops.join(targets, "target", "left_semi"))]
    depth = 1
    while not (frontier := path_dfs[-1].where(F.col("depth") == depth)).isEmpty():
        levels = [frontier]
        for _ in range(_LEVELS_PER_STEP):
            levels.append(
                _keep_shortest_paths(_concat_paths(non_leaf_hops, levels[-1]))
            )
        path_dfs.append(_find_new_paths(union_all(levels[1:]), union_all(path_dfs)))
        depth += _LEVELS_PER_STEP
        if len(path_dfs) == _MAX_STORED_STEPS:
            prev_path_dfs = path_dfs
            path_dfs = [materialize(union_all(path_dfs))]
            release(*prev_path_dfs)
    release(non_leaf_hops)
    return union_all(path_dfs).select("source", "target", "depth")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an undirected graph with its component's lowest node as ``label``."""
    edges = materialize(edges.where("source != target"))
    return _label_by_min_reachable(
        edges.unionByName(_reverse_edges(edges)), undirected=True
    )


def loops(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with the lowest node in its strongly connected component.

    Nodes in one component share the same lowest reachable node both forward and backward. A
    component is resolved when those two labels are equal. Edges between nodes with different
    labels cannot be on a cycle, so they are dropped and the search repeats on the rest.
    """
    results = [edges.selectExpr("source AS node", "source AS label").limit(0)]
    while not (edges := _filter_edges_between_cycles(edges)).isEmpty():
        forward, backward = map_concurrently(
            edges.sparkSession, _label_by_min_reachable, [edges, _reverse_edges(edges)]
        )
        labels = forward.toDF("node", "ahead").join(
            backward.toDF("node", "behind"), "node"
        )
        labeled = join_totals(
            edges, labels.withColumnRenamed("node", "source"), ["source"]
        )
        same_label_edges = materialize(
            labeled.join(
                labels.withColumnRenamed("node", "target"),
                ["target", "ahead", "behind"],
            )
        )
        resolved = same_label_edges.where("ahead = behind")
        results.append(resolved.selectExpr("source AS node", "ahead AS label"))
        edges = same_label_edges.where("ahead != behind").select("source", "target")
    return union_all(results).distinct()


def heights(edges: DataFrame) -> DataFrame:
    """Return each source ``node``'s longest path length as ``height``; null if it reaches a cycle.

    An edge is closed (its target set to null) once its length to a leaf is known. Each iteration
    contracts the nodes with at most one open edge, which prunes leaves and halves chains.
    """
    non_leaf = edges.select(
        F.col("source").alias("target"), F.lit(True).alias("inner")
    ).distinct()
    edges = materialize(
        join_totals(edges, non_leaf, ["target"], "left")
        .selectExpr("source", "if(inner, target, NULL) AS target", "1L AS length")
        .distinct()
    )
    while True:
        prev_edges = edges
        edges = materialize(_contract_simple_nodes(edges))
        release(prev_edges)
        if edges.where("just_closed").isEmpty():
            break
    height = F.when(F.count("target") == 0, F.max("length"))
    return edges.groupBy(F.col("source").alias("node")).agg(height.alias("height"))


def _contract_simple_nodes(edges: DataFrame) -> DataFrame:
    """Run one iteration of ``heights``.

    ``just_closed`` flags the edges whose target's height was resolved in this iteration.
    """
    out_edge_stats = edges.groupBy("source").agg(
        F.count("target").alias("open"),
        F.max("target").alias("onward"),
        F.expr("max(length) FILTER (WHERE target IS NOT NULL) AS onward_length"),
        F.expr("max(length) FILTER (WHERE target IS NULL) AS closed_length"),
    )
    contractible = out_edge_stats.where("open <= 1").withColumnRenamed(
        "source", "target"
    )
    # Reroute edges into a contractible node along that node's outgoing edges; keep the rest.
    successors = """stack(3,
        target, if(open IS NULL, length, NULL),
        onward, length + onward_length,
        NULL, length + closed_length
    ) AS (target, length)"""
    return (
        join_totals(edges.where("target IS NOT NULL"), contractible, ["target"], "left")
        .unionByName(edges.where("target IS NULL"), allowMissingColumns=True)
        .selectExpr("source", "open", successors)
        .where("length IS NOT NULL")
        .groupBy("source", "target")
        .agg(
            F.least(F.max("length"), F.lit(_ENDLESS)).alias("length"),
            F.bool_or(F.col("open") == 0).alias("just_closed"),
        )
    )


def _label_by_min_reachable(edges: DataFrame, undirected: bool = False) -> DataFrame:
    """Return each ``node`` with its lowest reachable node, including itself, as ``label``."""
    labels = materialize(
        edges.selectExpr(
            "stack(2, source, least(source, target), target, target) AS (node, label)"
        )
        .groupBy("node")
        .agg(F.min("label").alias("label"))
        .withColumn("previous", F.col("node"))
    )
    while not (changed := labels.where("label != previous")).isEmpty():
        edge_dfs = [edges, labels.selectExpr("node AS source", "label AS target")]
        if undirected:
            # Propagate the new label to the previous label's node, and so to all nodes using it.
            edge_dfs.append(changed.selectExpr("previous AS source", "label AS target"))
        messages = union_all(edge_dfs).join(
            labels.selectExpr("node AS target", "label"), "target"
        )
        prev_labels = labels
        labels = materialize(
            labels.withColumn("previous", F.col("label"))
            .unionByName(
                messages.selectExpr("source AS node", "label"), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("previous").alias("previous"))
        )
        release(prev_labels)
    return labels.drop("previous")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("target AS source", "source AS target")


def _filter_edges_with_successor(edges: DataFrame) -> DataFrame:
    """Keep the edges whose target has an outgoing edge."""
    sources = edges.selectExpr("source AS target").distinct()
    return join_totals(edges, sources, ["target"], "left_semi")


def _filter_edges_between_cycles(edges: DataFrame) -> DataFrame:
    """Keep the edges that have a cycle both upstream and downstream."""
    if edges.isEmpty():
        return edges
    edges = materialize(_filter_edges_with_successor(edges))
    forward, backward = map_concurrently(
        edges.sparkSession, heights, [edges, _reverse_edges(edges)]
    )
    for endpoint, node_heights in (("target", forward), ("source", backward)):
        unbounded_nodes = node_heights.where("height IS NULL").withColumnRenamed(
            "node", endpoint
        )
        edges = join_totals(edges, unbounded_nodes, [endpoint], "left_semi")
    return materialize(edges)


def _concat_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    first = first.selectExpr("source", "target AS via", "depth AS first")
    second = second.selectExpr("source AS via", "target", "depth AS second")
    return first.join(second, "via").selectExpr(
        "source", "target", "first + second AS depth"
    )


def _find_new_paths(candidates: DataFrame, known: DataFrame) -> DataFrame:
    return materialize(
        _keep_shortest_paths(candidates).join(known, ["source", "target"], "left_anti")
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("depth").alias("depth"))
