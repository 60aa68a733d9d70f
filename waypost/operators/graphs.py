"""Graph algorithms on an edge table with columns ``src, dst``.

Each pass is materialized, so query plans stay small and a lost executor costs at most one pass.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from waypost.operators.keyed import lookup, top_n_per_key
from waypost.workspace import ScratchSpace, cached, materialize

_STEPS_PER_PASS = 4
# Maximum out-degree of a node on a chain: one forward edge and one back edge.
_MAX_CHAIN_DEGREE = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge to another node.

    A component is identified by its lowest node. Each pass merges every node into the one with the
    lowest hash among itself and its neighbours. The graph shrinks geometrically, so even a chain
    takes a logarithmic number of passes.
    """
    with ScratchSpace() as scratch:
        edges, leader_maps = scratch.store(_undirected(edges)), []
        while not leader_maps or not edges.isEmpty():
            leader_maps.append(scratch.store(_elect_leaders(edges)))
            contracted = _relabel(
                _relabel(edges, "src", leader_maps[-1]), "dst", leader_maps[-1]
            )
            edges = scratch.replace(edges, _undirected(contracted))
        labels = reduce(
            lambda acc, df: _relabel(df, "leader", acc), reversed(leader_maps)
        )
        labels = materialize(labels)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, ["leader"]).select("node", "component")


def _undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame) -> DataFrame:
    leader = F.when(F.xxhash64("src") < F.xxhash64("dst"), F.col("src")).otherwise(
        F.col("dst")
    )
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), leader.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64("offer")).alias("leader")
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    mapping = leaders.select(F.col("node").alias(column), F.col("leader").alias("_new"))
    joined = lookup(df, mapping, [column])
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")


def hop_counts(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``node, depth`` for each node reachable by directed edges from ``start_nodes.node``.

    Runs a frontier search that takes several steps per pass and continues from every node whose
    depth improved. What remains after the first pass is mostly long chains, such as paginated
    pages. Shortcut edges along these chains double in length twice per pass, so a chain takes a
    logarithmic number of passes. Each shortcut represents a real path, so depths are unaffected.
    """
    with ScratchSpace() as scratch:
        steps = scratch.store(edges.select("src", "dst", F.lit(1).alias("hops")))
        sources = start_nodes.select("node", F.lit(0).alias("depth")).distinct()
        known = scratch.store(_advance(steps, sources, sources))
        remaining_steps = lookup(
            steps, known.select("node").toDF("dst"), ["dst"], "left_anti"
        )
        steps = scratch.replace(steps, remaining_steps)
        frontier, shortcuts = known.filter(
            F.col("depth") == _STEPS_PER_PASS
        ), _chain_edges(steps)
        length = 1
        while not frontier.isEmpty():
            doubled = _double_paths(shortcuts.filter(F.col("hops") == length))
            shortcuts, length = scratch.store(
                doubled.union(_double_paths(doubled))
            ), min(4 * length, 2**31)
            steps = steps.union(shortcuts.select(*steps.columns))
            known = scratch.replace(known, _advance(steps, frontier, known))
            frontier = known.filter("improved")
        return materialize(known.drop("improved"))


def _advance(steps: DataFrame, frontier: DataFrame, known: DataFrame) -> DataFrame:
    """Expand ``frontier`` by one pass and update ``known``, flagging the ``improved`` depths."""
    candidates = [known.select("node", "depth", F.col("depth").alias("before"))]
    for _ in range(_STEPS_PER_PASS):
        sources = frontier.select(F.col("node").alias("src"), "depth")
        by_dst = lookup(steps, sources, ["src"], "inner").groupBy(
            F.col("dst").alias("node")
        )
        frontier = by_dst.agg(F.min(F.try_add("depth", "hops")).alias("depth"))
        candidates.append(frontier.withColumn("before", F.lit(None)))
    improved = ~F.min("depth").eqNullSafe(F.min("before"))
    by_node = reduce(DataFrame.union, candidates).groupBy("node")
    return by_node.agg(F.min("depth").alias("depth"), improved.alias("improved"))


def _chain_edges(edges: DataFrame) -> DataFrame:
    """Return the out-edges of low-degree nodes as paths with ``second`` and ``penultimate``."""
    chain_nodes = (
        edges.groupBy("src").count().filter(F.col("count") <= _MAX_CHAIN_DEGREE)
    )
    path_cols = {"second": F.col("dst"), "penultimate": F.col("src")}
    return lookup(edges, chain_nodes, ["src"], "left_semi").withColumns(path_cols)


def _double_paths(paths: DataFrame) -> DataFrame:
    """Concatenate paths without backtracking, keeping at most `_MAX_CHAIN_DEGREE` per source."""
    suffix = F.struct("dst", "hops", "second", "penultimate").alias("rest")
    joined = (
        lookup(paths, paths.select(F.col("src").alias("dst"), suffix), ["dst"], "inner")
        .filter(
            (F.col("rest.second") != F.col("penultimate"))
            & (F.col("rest.dst") != F.col("src"))
        )
        .withColumn("hops", F.try_add("hops", "rest.hops"))
        .select("src", "rest.dst", "hops", "second", "rest.penultimate")
        .dropna()
    )
    return top_n_per_key(
        joined, ["src"], ["dst", "second"], _MAX_CHAIN_DEGREE, "rank"
    ).drop("rank")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes``, given distinct edges between their ``node`` values.

    Dangling nodes distribute their score evenly over all nodes. Each score is the inflow along
    edges plus an equal share of the remainder, so only the inflow is stored and the share is a
    scalar.
    """
    node_count = max(nodes.count(), 1)
    weights = edges.groupBy("src").agg((damping / F.count("*")).alias("weight"))
    # Cache the edges partitioned by source, so the join in each iteration shuffles only the inflow.
    weighted_edges = (
        lookup(edges, weights, ["src"]).repartition("src").sortWithinPartitions("src")
    )
    inflow = nodes.select(F.col("node").alias("src"), F.lit(0.0).alias("inflow")).limit(
        0
    )
    base_score = 1 / node_count
    scratch = ScratchSpace()
    with cached(weighted_edges):
        for _ in range(iterations):
            contribution = (F.coalesce("inflow", F.lit(0.0)) + base_score) * F.col(
                "weight"
            )
            observation = Observation()
            inflow = scratch.replace(
                inflow,
                weighted_edges.join(inflow, "src", "left")
                .groupBy(F.col("dst").alias("src"))
                .agg(F.sum(contribution).alias("inflow"))
                .observe(observation, F.sum("inflow").alias("inflow")),
            )
            base_score = (1 - (observation.get["inflow"] or 0.0)) / node_count
    scored = nodes.join(inflow.withColumnRenamed("src", "node"), "node", "left")
    return scored.withColumn(
        "score", F.coalesce("inflow", F.lit(0.0)) + base_score
    ).drop("inflow")


def resolve_pointer_chains(edges: DataFrame, max_hops: int) -> DataFrame:
    """Follow the chain from each ``src`` to its final node and return ``src, dst, hops``.

    Each ``src`` must have exactly one edge. ``dst`` and ``hops`` are null if the chain is longer
    than ``max_hops``, which includes all cycles. Uses pointer jumping: each pass doubles the
    distance covered.
    """
    scratch = ScratchSpace()
    paths = scratch.store(edges.select("src", "dst", F.lit(1).alias("hops")))
    for _ in range(max_hops.bit_length()):
        extended = lookup(paths, paths.toDF("dst", "next", "more"), ["dst"]).select(
            "src",
            F.coalesce("next", "dst").alias("dst"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
        )
        paths = scratch.replace(paths, extended)
    is_resolved = F.col("hops") <= max_hops
    return paths.withColumns(
        {name: F.when(is_resolved, F.col(name)) for name in ("dst", "hops")}
    )
