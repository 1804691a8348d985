"""Per-wallet transfer graph metrics. Each function takes the output of `build_transfer_edges`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, lower, zeroifnull

from ledger_risk.functions.scores import MAX_SCORE
from ledger_risk.ledger.events import action_is
from ledger_risk.operators import graph
from ledger_risk.operators.lookup import lookup_join, materialized_lookup_join
from ledger_risk.rules import LIQUIDATION
from ledger_risk.sources.scratch import scratch_table


def find_wallet_clusters(edges: DataFrame) -> DataFrame:
    """Group wallets into connected components, each identified by its smallest wallet address."""
    symmetric_edges = graph.symmetrize_edges(edges.select("sender", "receiver"))
    members = graph.connected_components(symmetric_edges).toDF("wallet", "cluster_id")
    sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(members, sizes, ["cluster_id"]).select("wallet", *sizes.columns)


def compute_liquidation_distance(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the `hops` from each wallet to the nearest liquidated one; null if unreachable."""
    symmetric_edges = scratch_table(
        graph.symmetrize_edges(edges.select("sender", "receiver"))
    )
    liquidated = events.filter(action_is(LIQUIDATION)).select(
        lower("wallet").alias("node")
    )
    nearest = graph.find_nearest_sources(symmetric_edges, liquidated.distinct())
    wallets = symmetric_edges.select("node").distinct().join(nearest, "node", "left")
    return wallets.selectExpr("node AS wallet", "hops", "source AS nearest_wallet")


def find_first_funders(edges: DataFrame) -> DataFrame:
    """Return each wallet's first `funder` and `funded_at` time; null if it received no tokens."""
    endpoints = edges.selectExpr(
        "stack(2, receiver, struct(first_seconds, sender), sender, NULL) AS (wallet, inflow)"
    )
    first_inflows = endpoints.groupBy("wallet").agg(F.min("inflow").alias("first"))
    return first_inflows.selectExpr(
        "wallet", "first.sender AS funder", "first.first_seconds AS funded_at"
    )


def find_funding_roots(edges: DataFrame) -> DataFrame:
    """Follow each wallet's chain of first funders while funding times strictly decrease."""
    funders = scratch_table(find_first_funders(edges))
    upstream = funders.selectExpr("wallet AS target", "funded_at AS target_funded_at")
    with_target = funders.withColumn("target", coalesce("funder", "wallet"))
    pointers = materialized_lookup_join(with_target, upstream, ["target"]).selectExpr(
        "wallet AS node",
        "target",
        "int(funder IS NOT NULL) AS steps",
        "coalesce(target_funded_at < funded_at, false) AS continues",
    )
    roots = graph.resolve_pointer_chains(pointers).toDF(
        "wallet", "root_wallet", "depth"
    )
    return funders.drop("funded_at").join(roots, "wallet")


def propagate_scores(
    edges: DataFrame, scores: DataFrame, tolerance: float = 1e-6, hub_piece: int = 1_000
) -> DataFrame:
    """Blend each wallet's score equally with the mean blended score of its neighbours.

    Unscored wallets use the global mean as their base score, so only their neighbours affect them.
    """
    symmetric_edges = scratch_table(
        graph.symmetrize_edges(edges.select("sender", "receiver"))
    )
    mean_score = scores.agg(zeroifnull(avg("credit_score"))).first()[0]
    node_scores = scores.selectExpr("wallet AS node", "credit_score")
    wallets = (
        symmetric_edges.select("node").distinct().join(node_scores, "node", "left")
    )
    base_scores = wallets.select(
        "node", coalesce("credit_score", lit(mean_score)).alias("base")
    )
    blended = graph.propagate_values(symmetric_edges, base_scores, tolerance, hub_piece)
    return blended.join(node_scores, "node", "left").selectExpr(
        "node AS wallet",
        "credit_score",
        f"least(greatest(value, 0), {MAX_SCORE}) AS blended_score",
    )
