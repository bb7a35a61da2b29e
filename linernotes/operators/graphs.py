"""Graph algorithms on edge tables `(src, dst)`.

Every step is a join and an aggregation with a fixed-size result per node, so adjacency lists are
never collected and high-degree nodes need no special handling. Each pass is staged, which truncates
the query plan and means that losing an executor costs at most one pass.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    count,
    element_at,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nvl2,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from linernotes.operators.joins import skew_join
from linernotes.operators.ordering import hash_prefixed_keys
from linernotes.operators.sizing import scaled_shuffle_partitions
from linernotes.sources.scratch import drop_staged, stage

# The longest shortcut spans 2**_DOUBLINGS edges. Longer chains need multiple shortcuts.
_DOUBLINGS = 12
_DOUBLINGS_PER_PASS = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with the other columns unchanged."""
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    endpoints = inline(array(struct("src", "dst"), reverse))
    return edges.select(endpoints, *edges.drop("src", "dst").columns)


def _follow_pointers(pointers: DataFrame, steps: int) -> DataFrame:
    """Follow `(node, next)` pointers for `steps` hops and return the visited nodes as `trail`."""
    successors = pointers.toDF("next", "after")
    paths = pointers.withColumn("trail", array("next"))
    for _ in range(steps - 1):
        paths = skew_join(paths, successors, "next").select(
            "node",
            col("after").alias("next"),
            concat("trail", array("after")).alias("trail"),
        )
    return paths.select("node", "trail")


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their group from the `(node, group)` mapping."""
    for endpoint in ("src", "dst"):
        edges = skew_join(edges, groups.toDF(endpoint, "group"), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("group", endpoint)
    return edges


def merge_groups(groups: DataFrame, merges: DataFrame) -> DataFrame:
    """Reassign each `(node, group)` row to its parent group in `merges`, if it has one."""
    merged = skew_join(groups, merges.toDF("group", "larger"), "group", "left")
    return merged.select("node", coalesce("larger", "group").alias("group"))


def _resolve_groups(nodes: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Apply all merge levels to the nodes and label each group with its smallest node."""
    levels = [nodes.select("node", col("node").alias("group")), *merges]
    groups = stage(
        reduce(lambda upper, lower: merge_groups(lower, upper), reversed(levels))
    )
    labels = groups.groupBy("group").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    return skew_join(groups, labels, "group").select(
        "node", col("name").alias("group"), "size"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `node` with its component's smallest node (`group`) and `size`.

    Edges are treated as undirected. In each pass, every node points to its neighbour with the
    lowest hash. Pointer chains quickly end in a 2-cycle, and nodes whose chains lead to the same
    node are contracted. A star collapses in one pass, and even a chain shrinks by a constant factor
    per pass.
    """

    def simplify_edges(df: DataFrame) -> DataFrame:
        return stage(
            df.filter(col("src") != col("dst")).select("src", "dst").distinct()
        )

    merges: list[DataFrame] = []
    graph = simplify_edges(symmetrize_edges(edges))
    while not graph.isEmpty():
        min_neighbour = F.min(struct(xxhash64("dst", lit(len(merges))), "dst"))["dst"]
        pointers = stage(graph.groupBy("src").agg(min_neighbour).toDF("node", "next"))
        root = array_min(F.slice("trail", -2, 2))
        merges.append(
            stage(_follow_pointers(pointers, 4).select("node", root.alias("group")))
        )
        prev_graph = graph
        graph = simplify_edges(_contract_edges(graph, merges[-1]))
        drop_staged(prev_graph, pointers)
    return _resolve_groups(nodes, merges)


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Combine consecutive `(node, dst, length)` edges of equal length into shortcuts twice as long.

    Shortcuts only pass through nodes with out-degree at most 2, so they span chains and avoid hubs.
    """
    successors = array_distinct(array(F.min("dst"), F.max("dst"))).alias("exits")
    low_degree = (
        edges.groupBy("node").agg(successors, count("*").alias("n")).filter("n <= 2")
    )
    return (
        skew_join(edges, low_degree.withColumnRenamed("node", "dst"), "dst")
        .selectExpr("node", "explode(exits) AS dst", "2 * length AS length")
        .filter("node <> dst")
        .distinct()
    )


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, steps_per_pass: int = 4
) -> DataFrame:
    """Find the nearest seed of each `node` reachable from the `(node, seed)` rows, seeds included.

    Edges are directed. `hops` is the shortest distance and `seed` is the smallest label at that
    distance. This is a breadth-first search with no depth limit. Between passes, it prunes edges
    into settled nodes and adds shortcut edges, so a long chain takes few passes over little data.
    """
    with scaled_shuffle_partitions(edges):
        return _multi_source_bfs(edges, seeds, steps_per_pass)


def _multi_source_bfs(
    edges: DataFrame, seeds: DataFrame, steps_per_pass: int
) -> DataFrame:
    def keep_shortest(paths: DataFrame) -> DataFrame:
        best = F.min(struct("hops", "seed", "step")).alias("best")
        return (
            paths.groupBy(hash_prefixed_keys(["node"]))
            .agg(best)
            .select("node", "best.*")
        )

    graph = edges.selectExpr("src AS node", "dst", "1 AS length")
    frontier = unsettled = stage(
        keep_shortest(seeds.selectExpr("*", "0 AS hops", "0 AS step"))
    )
    settled, staged_edges = [], []
    step = 0
    lengths = (2**n for n in range(_DOUBLINGS))
    while True:
        frontiers = [unsettled]
        for _ in range(steps_per_pass):
            step += 1
            next_hop = (
                "dst AS node",
                "hops + length AS hops",
                "seed",
                "step + 1 AS step",
            )
            frontier = keep_shortest(
                skew_join(graph, frontier, "node").selectExpr(*next_hop)
            )
            frontiers.append(frontier)
        visited = stage(keep_shortest(reduce(DataFrame.union, frontiers)))
        frontier = visited.filter(col("step") == step)
        if frontier.isEmpty():
            return reduce(DataFrame.union, settled, visited).drop("step")
        # Distances up to `step` are final. Longer ones were found via shortcuts and may improve.
        settled.append(visited.filter(col("hops") <= step))
        unsettled = visited.filter(col("hops") > step)
        graph = stage(
            skew_join(graph, settled[-1].selectExpr("node AS dst"), "dst", "left_anti")
        )
        drop_staged(*staged_edges)
        staged_edges = [graph]
        for length in islice(lengths, _DOUBLINGS_PER_PASS):
            staged_edges.append(
                stage(_build_shortcut_edges(graph.filter(col("length") == length)))
            )
            graph = graph.unionByName(staged_edges[-1])


def find_reachable_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source `node` and all nodes reachable via directed edges, with minimum `hops`."""
    return find_nearest_seeds(edges, sources.withColumn("seed", lit(0))).drop("seed")


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def pagerank(
    nodes: DataFrame,
    cliques: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.005,
    steps_per_pass: int = 4,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in a graph given as `(members, weight)` cliques.

    A clique adds its weight to the edge between any two of its distinct members. Scores propagate
    from the members to the clique and back, so the cost is linear, not quadratic, in clique size.

    A dangling node distributes its score over all nodes. That only rescales the solution of
    `value = 1 + damping * inflow`, which is solved by Chebyshev iteration: on an undirected graph
    it needs about a third of the steps of plain power iteration. Iteration stops when no node's
    residual exceeds `tolerance`, which also bounds the relative error of every score.
    """
    members = stage(
        cliques.filter(size("members") > 1)
        .withColumn("id", monotonically_increasing_id())
        .selectExpr(
            "id", "weight", "size(members) - 1 AS others", "explode(members) AS node"
        )
    )
    totals = members.groupBy("node").agg(
        F.sum(col("weight") * col("others")).alias("total"),
        F.sum("weight").alias("own_weight"),
    )
    # Each node also gets a single-member pool that acts as a self-loop. Its negative weight cancels
    # the node's contribution to itself via its cliques, and it carries the node's previous values.
    is_self_loop = col("id") < 0
    pool_key = struct("id", when(is_self_loop, col("node")).alias("owner")).alias(
        "pool"
    )
    pool_edges = stage(
        skew_join(members, totals, "node")
        .select("id", "node", "weight", "total")
        .union(totals.select(lit(-1), "node", -col("own_weight"), "total"))
        .select(pool_key, "node", "weight", "total", is_self_loop.alias("is_own"))
    )
    drop_staged(members)

    def get_self_value(column: str) -> Column:
        return F.max(when(col("is_own"), col(column)))

    uniform = lit(1 / (1 - damping))
    state = stage(
        pool_edges.filter("is_own").select(
            "node", uniform.alias("value"), uniform.alias("before")
        )
    )
    jacobi_update = 1 + damping * F.sum(col("weight") * col("pooled"))
    weights = _chebyshev_weights(damping)
    converged = False
    while not converged:
        prev_state = state
        for weight in islice(weights, steps_per_pass):
            pool_totals = (
                skew_join(pool_edges, state, "node")
                .groupBy("pool")
                .agg(
                    F.sum(col("value") / col("total")),
                    get_self_value("value"),
                    get_self_value("before"),
                )
                .toDF("pool", "pooled", "value", "before")
            )
            state = (
                skew_join(pool_edges, pool_totals, "pool")
                .groupBy("node")
                .agg(
                    weight * jacobi_update + (1 - weight) * get_self_value("before"),
                    get_self_value("value"),
                    jacobi_update,
                )
                .toDF("node", "value", "before", "solved")
            )
        state = stage(state)
        drop_staged(prev_state)
        converged = state.filter(
            F.abs(col("solved") - col("before")) > tolerance
        ).isEmpty()

    raw_scores = stage(nodes.join(state.select("node", "solved"), "node", "left"))
    exact_total = raw_scores.select(F.sum(nvl2("solved", uniform, lit(1.0)))).scalar()
    return raw_scores.select(
        "node", (coalesce("solved", lit(1.0)) / exact_total).alias("score")
    )


def iter_community_levels(
    edges: DataFrame, min_gain: float = 0.01
) -> Iterator[DataFrame]:
    """Yield progressively coarser communities, given each undirected edge once with a `weight`.

    Each level is a set of `(node, group)` rows whose nodes are the groups of the previous level. At
    each level, every group points to the neighbour whose edge weight most significantly exceeds its
    expected value, and all groups whose pointers lead to the same 2-cycle are merged. Iteration
    stops when the modularity gain falls below `min_gain`. The result is deterministic.
    """

    def compute_volumes(graph: DataFrame) -> DataFrame:
        internal_weight = F.sum(
            when(col("src") == col("dst"), col("weight")).otherwise(0)
        )
        volumes = graph.groupBy("src").agg(
            F.sum("weight").cast("double"), internal_weight
        )
        return volumes.toDF("node", "volume", "inside")

    def compute_modularity(graph: DataFrame) -> float:
        terms = col("inside") / total_weight - (col("volume") / total_weight) ** 2
        return compute_volumes(graph).select(F.sum(terms)).first()[0]

    graph = stage(symmetrize_edges(edges))
    total_weight = graph.select(F.sum("weight")).first()[0]
    if not total_weight:
        return
    expected = col("src_volume") * col("dst_volume") / total_weight
    # Edge ranking is symmetric, so a pointer chain cannot end in a cycle longer than 2.
    tie_break = xxhash64(least("src", "dst"), greatest("src", "dst"))
    edge_score = struct((col("weight") - expected) / sqrt(expected), tie_break, "dst")
    third_last, second_last, last = (
        element_at("trail", index) for index in (-3, -2, -1)
    )
    group = when(last == third_last, least(second_last, last)).otherwise(col("node"))

    modularity = compute_modularity(graph)
    gain = min_gain
    while gain >= min_gain:
        scored, volumes = graph, compute_volumes(graph).drop("inside")
        for endpoint in ("src", "dst"):
            scored = skew_join(
                scored, volumes.toDF(endpoint, f"{endpoint}_volume"), endpoint
            )
        is_merge_candidate = (col("src") != col("dst")) & (col("weight") > expected)
        best_neighbour = coalesce(
            F.max(when(is_merge_candidate, edge_score))["dst"], "src"
        )
        pointers = stage(scored.groupBy("src").agg(best_neighbour).toDF("node", "next"))
        groups = stage(
            _follow_pointers(pointers, 6).select("node", group.alias("group"))
        )
        contracted = _contract_edges(graph, groups).groupBy("src", "dst")
        prev_graph, graph = graph, stage(
            contracted.agg(F.sum("weight").alias("weight"))
        )
        drop_staged(prev_graph, pointers)
        gain = compute_modularity(graph) - modularity
        modularity += gain
        if gain > 0:
            yield groups


def detect_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `node` with its community's smallest node (`group`) and `size`."""
    return _resolve_groups(nodes, list(iter_community_levels(edges)))
