"""Graph algorithms implemented as iterative joins.

Loops run until convergence and write scratch tables to truncate lineage, which keeps plans short
and recovery from executor loss cheap. Joins that may be skewed on a node broadcast the lookup table
if it is small enough, and otherwise salt the rows of hubs (high-degree nodes) across tasks.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from ledger_risk.operators.lookup import lookup_join, materialized_lookup_join
from ledger_risk.sources.scratch import (
    Workspace,
    new_scratch_path,
    scratch_table,
    write_table,
)

_PROPAGATION_STATE_COLUMNS = ("pieces", "base", "value")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return distinct (`node`, `neighbour`) edges in both directions from the first two columns."""
    pairs = edges.select(*edges.columns[:2]).toDF("a", "b").filter("a != b")
    return pairs.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)").distinct()


def _pointer_jump_step(state: DataFrame) -> DataFrame:
    """Advance each unresolved pointer to its target's target, summing the steps."""
    next_pointers = state.selectExpr(
        "node AS target", "struct(target, steps, continues) AS onward"
    )
    advanced = materialized_lookup_join(
        state.filter("continues"), next_pointers, ["target"]
    ).selectExpr(
        "node", "onward.target", "steps + onward.steps AS steps", "onward.continues"
    )
    # Without coalescing, every iteration would write more files than the previous one.
    return (
        state.filter("NOT continues")
        .unionByName(advanced)
        .coalesce(state.rdd.getNumPartitions())
    )


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve chains by pointer jumping, doubling the distance covered in each iteration.

    Args:
        pointers: One row per `node` with the `target` it has reached after `steps` steps, and
            whether the chain `continues` with the target's own pointer.

    Returns:
        `node`, its final `target` and the total `steps`, for all chains that terminate.
    """
    with Workspace(pointers.sparkSession) as workspace:
        state, prev_unresolved = workspace.store(pointers), math.inf
        # If an iteration resolves no chains, the remaining ones all lead into cycles.
        while 0 < (unresolved := state.filter("continues").count()) < prev_unresolved:
            state, prev_unresolved = (
                workspace.replace(state, _pointer_jump_step(state)),
                unresolved,
            )
        return workspace.retain(state).filter("NOT continues").drop("continues")


def _merge_with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Merge each node with its smallest neighbour; a group's `target` is its smallest node."""
    parents = scratch_table(
        edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
    )
    with_grandparents = materialized_lookup_join(
        parents, parents.toDF("parent", "grandparent"), ["parent"]
    )
    # Every chain of parent pointers ends in two nodes that point at each other.
    pointers = with_grandparents.selectExpr(
        "node",
        "least(parent, grandparent) AS target",
        "0 AS steps",
        "grandparent != node AS continues",
    )
    return resolve_pointer_chains(pointers).drop("steps")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable from it.

    `edges` must come from `symmetrize_edges`. As in Boruvka's algorithm, each node is merged with a
    neighbour and the contracted graph is solved recursively. Each level at least halves the node
    count, and a hub or a chain of any length can be contracted in a single level.
    """
    edges = scratch_table(edges)
    if edges.isEmpty():
        return edges.toDF("node", "component")
    groups = _merge_with_min_neighbour(edges)
    group_edges = edges.filter("node < neighbour")
    for endpoint_col, group_col in (("node", "target"), ("neighbour", "other_target")):
        group_edges = materialized_lookup_join(
            group_edges, groups.toDF(endpoint_col, group_col), [endpoint_col]
        )
    components = connected_components(
        symmetrize_edges(group_edges.select("target", "other_target"))
    )
    labelled = materialized_lookup_join(
        groups, components.toDF("target", "component"), ["target"], "left"
    )
    return scratch_table(
        labelled.selectExpr("node", "coalesce(component, target) AS component")
    )


def _remove_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    removed = scratch_table(
        nodes.select("node").distinct().withColumn("gone", lit(True))
    )
    for endpoint_col in ("node", "neighbour"):
        flagged = materialized_lookup_join(
            edges, removed.toDF(endpoint_col, "gone"), [endpoint_col], "left"
        )
        edges = flagged.filter("gone IS NULL").select("node", "neighbour")
    return scratch_table(edges)


def _build_chain_shortcuts(edges: DataFrame, terminals: DataFrame) -> DataFrame:
    """Build edges with a `length` from each end of a chain to its other end and interior nodes.

    A chain is a path whose interior nodes have degree 2 and are not in `terminals`.
    """
    neighbour_stats = edges.groupBy("node").agg(
        F.min("neighbour"), F.max("neighbour"), count("*")
    )
    interior_nodes = (
        neighbour_stats.join(terminals, "node", "left_anti")
        .toDF("neighbour", "one_side", "other_side", "degree")
        .filter("degree = 2")
    )
    edge = array("node", "neighbour")
    next_edge = array("neighbour", expr("if(node = one_side, other_side, one_side)"))
    is_interior = col("degree").isNotNull()
    pointers = lookup_join(edges, interior_nodes, ["neighbour"], "left").select(
        edge.alias("node"),
        when(is_interior, next_edge).otherwise(edge).alias("target"),
        lit(1).alias("steps"),
        is_interior.alias("continues"),
    )
    chains = resolve_pointer_chains(pointers)
    return chains.selectExpr(
        "target[1] AS node", "node[0] AS neighbour", "steps AS length"
    )


def _with_shortcuts(edges: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return the edges with a `length` of 1, plus shortcuts over chains, ignoring leaf nodes."""
    leaves = (
        edges.groupBy("node")
        .count()
        .filter("count = 1")
        .join(terminals, "node", "left_anti")
    )
    shortcuts = _build_chain_shortcuts(_remove_nodes(edges, leaves), terminals)
    return edges.withColumn("length", lit(1)).unionByName(shortcuts)


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = F.min(struct("hops", "source")).alias("winner")
    return paths.groupBy("node").agg(shortest).select("node", "winner.*")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, single_hops: int = 16
) -> DataFrame:
    """Run a multi-source breadth-first search over materialised `symmetrize_edges` output.

    The frontier advances one hop per iteration, and most graphs converge within `single_hops`
    iterations. Otherwise, shortcuts are added to the remaining graph so that any chain is traversed
    in one iteration. Each iteration writes only the nodes for which it found a better path.

    Returns:
        Each reachable `node` with the `hops` to its nearest `source`; ties go to the smallest one.
    """
    search_dir = new_scratch_path(edges.sparkSession, "search")
    frontier = write_table(
        sources.selectExpr("node", "0 AS hops", "node AS source"), f"{search_dir}/0"
    )
    weighted_edges = edges.withColumn("length", lit(1))
    iteration = 0
    reader = edges.sparkSession.read

    def read_frontiers(first: int, last: int) -> DataFrame:
        frontier_dirs = [
            f"{search_dir}/{index}" for index in range(max(first, 0), last + 1)
        ]
        return reader.schema(frontier.schema).parquet(*frontier_dirs)

    while not frontier.isEmpty():
        if iteration == single_hops:
            weighted_edges = _with_shortcuts(
                _remove_nodes(edges, read_frontiers(0, iteration - 1)), frontier
            )
        candidates = materialized_lookup_join(
            weighted_edges, frontier, ["node"]
        ).selectExpr("neighbour AS node", "hops + length AS hops", "source")
        # A single hop cannot reach nodes visited before the previous iteration.
        visited = read_frontiers(min(iteration, single_hops) - 1, iteration).alias(
            "known"
        )
        is_no_worse = expr("(known.hops, known.source) <= (offer.hops, offer.source)")
        is_dominated = expr("known.node = offer.node") & is_no_worse
        improved = (
            _keep_shortest_paths(candidates)
            .alias("offer")
            .join(visited, is_dominated, "left_anti")
        )
        iteration += 1
        frontier = write_table(improved, f"{search_dir}/{iteration}")
    return _keep_shortest_paths(read_frontiers(0, iteration))


def _salt_hub_links(edges: DataFrame, state: DataFrame) -> DataFrame:
    # Self-loops pass each node its own state, so an iteration reads the state only once.
    with_self_loops = edges.unionByName(state.selectExpr("node", "node AS neighbour"))
    hubs = state.filter("pieces > 1").select("node", "pieces")
    salt = expr("pmod(xxhash64(neighbour), coalesce(pieces, 1)) AS piece")
    return materialized_lookup_join(with_self_loops, hubs, ["node"], "left").select(
        "node", "neighbour", salt
    )


def _propagate_step(
    salted_edges: DataFrame, state: DataFrame, step_size: float
) -> DataFrame:
    replicated_state = state.withColumn(
        "piece", explode(expr("sequence(0, pieces - 1)"))
    )
    messages = salted_edges.join(replicated_state, ["node", "piece"]).groupBy(
        "neighbour"
    )
    state_exprs = [
        f"max({name}) FILTER (WHERE node = neighbour) AS {name}"
        for name in _PROPAGATION_STATE_COLUMNS
    ]
    neighbour_mean = "avg(value) FILTER (WHERE node != neighbour) AS around"
    aggregated = messages.agg(*map(expr, [*state_exprs, neighbour_mean]))
    residual = expr("(base + around) / 2 - value")
    return aggregated.select(
        col("neighbour").alias("node"),
        "pieces",
        "base",
        (col("value") + residual * step_size).alias("value"),
        residual.alias("residual"),
    )


def propagate_values(
    edges: DataFrame, base_values: DataFrame, tolerance: float, edges_per_bucket: int
) -> DataFrame:
    """Solve `value = base / 2 + mean(value of the neighbours) / 2` for every node.

    Plain fixed-point iteration halves the error per step. Step sizes derived from the roots of a
    Chebyshev polynomial reduce it to about a quarter per step instead. They are applied in cycles
    until the residual guarantees that every value is within `tolerance`.

    Args:
        edges: Materialised output of `symmetrize_edges`.
        base_values: The `base` of each `node` in `edges`.
        tolerance: The maximum absolute error.
        edges_per_bucket: The approximate number of a hub's edges in each salt bucket.
    """
    cycle_length = 6
    roots = [
        math.cos(math.pi * (index + 0.5) / cycle_length) / 2
        for index in range(cycle_length)
    ]
    bucket_counts = edges.groupBy("node").agg(
        ceil(count("*") / edges_per_bucket).alias("pieces")
    )
    with Workspace(edges.sparkSession) as workspace:
        state = workspace.store(
            base_values.join(bucket_counts, "node").withColumn("value", col("base"))
        )
        salted_edges = workspace.store(_salt_hub_links(edges, state))
        while True:
            next_state = state
            for root in roots:
                next_state = _propagate_step(salted_edges, next_state, 1 / (1 - root))
            state = workspace.replace(state, next_state)
            # Error bound: at most 2x the residual before the last step, which adds less than 1x.
            if state.filter(3 * F.abs("residual") > tolerance).isEmpty():
                return workspace.retain(state).select("node", "value")
