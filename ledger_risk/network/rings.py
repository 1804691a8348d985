"""Detect rings of wallets that appear to be controlled by a single operator."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, col, count, count_if, expr, lit, lower

from ledger_risk.ledger.lockstep import DEFAULT_MIN_OVERLAP, lockstep_links
from ledger_risk.network.reach import find_first_funders
from ledger_risk.network.transfers import find_round_trips, build_transfer_edges
from ledger_risk.operators.graph import symmetrize_edges, connected_components
from ledger_risk.operators.lookup import lookup_join
from ledger_risk.sources.scratch import scratch_table

_EVIDENCE_TYPES = ("lockstep", "round_trip", "shared_funder")


def find_suspicious_links(
    events: DataFrame, transfers: DataFrame, min_overlap: float = DEFAULT_MIN_OVERLAP
) -> DataFrame:
    """Find wallet pairs with evidence of a common operator; `binds` marks sufficient evidence.

    Lockstep activity is sufficient on its own if it makes up at least `min_overlap` of the pair's
    activity, since busy wallets also overlap by chance. Round trips are often legitimate, so they
    count only between wallets with the same first funder. A shared funder alone is not sufficient,
    since an exchange funds thousands of unrelated wallets. A farm of wallets with matching activity
    is linked in a star topology.
    """
    transfers = scratch_table(transfers)
    lockstep_edges = lockstep_links(
        events.withColumn("wallet", lower("wallet")), min_overlap
    )
    pair_exprs = ("least(sender, receiver)", "greatest(sender, receiver)")
    round_trips = find_round_trips(transfers).selectExpr(*pair_exprs, "false")
    evidence = lockstep_edges.withColumn("in_step", lit(True)).union(round_trips)
    pairs = scratch_table(
        evidence.groupBy("wallet_a", "wallet_b").agg(
            bool_or("in_step").alias("lockstep"),
            bool_or(~col("in_step")).alias("round_trip"),
        )
    )
    funders = scratch_table(
        find_first_funders(build_transfer_edges(transfers)).drop("funded_at")
    )
    for wallet_col, funder_col in (("wallet_a", "funder_a"), ("wallet_b", "funder_b")):
        pairs = lookup_join(
            pairs, funders.toDF(wallet_col, funder_col), [wallet_col], "left"
        )
    return pairs.withColumn(
        "binds", expr("lockstep OR (round_trip AND funder_a = funder_b)")
    )


def _count_ring_evidence(links: DataFrame, members: DataFrame) -> DataFrame:
    """Count each ring's internal links by evidence type, including non-binding links."""
    for wallet_col, ring_col in (("wallet_a", "ring_id"), ("wallet_b", "other_ring")):
        links = lookup_join(links, members.toDF(wallet_col, ring_col), [wallet_col])
    internal_links = scratch_table(links.filter("ring_id = other_ring"))
    endpoints = internal_links.selectExpr(
        "ring_id", "stack(2, wallet_a, funder_a, wallet_b, funder_b)"
    )
    funders_by_ring = (
        endpoints.toDF("ring_id", "wallet", "funder").distinct().groupBy("ring_id")
    )
    shared_funders = funders_by_ring.agg(
        expr("count(funder) - count(DISTINCT funder) AS shared_funder_links")
    )
    link_counts = internal_links.groupBy("ring_id").agg(
        *(count_if(kind).alias(f"{kind}_links") for kind in ("lockstep", "round_trip"))
    )
    num_kinds = sum((col(f"{kind}_links") > 0).cast("int") for kind in _EVIDENCE_TYPES)
    return link_counts.join(shared_funders, "ring_id").withColumn(
        "evidence_kinds", num_kinds
    )


def find_operator_rings(
    links: DataFrame, scores: DataFrame, min_size: int = 3
) -> DataFrame:
    """Return one row per member of each ring of at least `min_size` wallets.

    A ring is a connected component of the binding links from `find_suspicious_links`. Each row has
    the member's `credit_score` and the ring's attributes: `ring_id` (its smallest wallet address),
    `ring_size`, link counts per evidence type, the number of types present (`evidence_kinds`, for
    prioritising a review queue), and `score_lift`, the ring's mean score minus the global mean.
    Member addresses are lower case, so the addresses in `scores` must be too.
    """
    links = scratch_table(links)
    binding_edges = symmetrize_edges(
        links.filter("binds").select("wallet_a", "wallet_b")
    )
    members = connected_components(binding_edges).toDF("wallet", "ring_id")
    scored_members = scratch_table(members.join(scores, "wallet", "left"))
    mean_score = scores.agg(avg("credit_score")).first()[0]
    ring_stats = scored_members.groupBy("ring_id").agg(
        count("*").alias("ring_size"),
        (avg("credit_score") - mean_score).alias("score_lift"),
    )
    large_rings = ring_stats.filter(col("ring_size") >= min_size)
    rings = large_rings.join(_count_ring_evidence(links, members), "ring_id")
    return lookup_join(scored_members, rings, ["ring_id"])
