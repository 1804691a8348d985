"""Detect wallets that repeatedly perform the same action in the same block, suggesting one script."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from ledger_risk.operators.grouped import with_group_aggregates
from ledger_risk.operators.lookup import lookup_join, materialized_lookup_join
from ledger_risk.operators.overlap import find_overlapping_pairs
from ledger_risk.sources.scratch import checkpoint

# Two active wallets can co-occur by chance, but only in a small fraction of their slots.
DEFAULT_MIN_OVERLAP = 0.1

_SLOT_KEY = ("network", "block_number", "action", "asset")


def _get_slot_memberships(events: DataFrame) -> DataFrame:
    valid_events = events.dropna(subset=_SLOT_KEY).filter("block_number > 0")
    return checkpoint(
        valid_events.select(
            col("wallet").alias("owner"), struct(*_SLOT_KEY).alias("item")
        ).distinct()
    )


def find_lockstep_pairs(events: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return wallet pairs that share at least `min_shared` slots, regardless of slot size.

    A slot is a (network, block, action, asset) combination. `overlap` is the Jaccard similarity of
    the two wallets' slot sets.
    """
    memberships = _get_slot_memberships(events)
    slot_counts = checkpoint(memberships.groupBy("owner").count())
    pairs = find_overlapping_pairs(memberships, min_shared).toDF(
        "wallet_a", "wallet_b", "shared_slots"
    )
    enriched = checkpoint(pairs)
    for wallet_col, slots_col in (("wallet_a", "slots_a"), ("wallet_b", "slots_b")):
        enriched = materialized_lookup_join(
            enriched, slot_counts.toDF(wallet_col, slots_col), [wallet_col]
        )
    overlap_expr = "shared_slots / (slots_a + slots_b - shared_slots) AS overlap"
    return enriched.selectExpr(*pairs.columns, overlap_expr)


def _aggregate_shared_slots(memberships: DataFrame) -> DataFrame:
    with_slot_sizes = with_group_aggregates(memberships, ["item"], crowd=count("*"))
    hash_exprs = [
        f"bit_xor(xxhash64({salt}, item)) FILTER (WHERE crowd > 1)" for salt in (0, 1)
    ]
    return with_slot_sizes.groupBy(col("owner").alias("wallet")).agg(
        count("*").alias("slots"),
        count_if(col("crowd") > 1).alias("shared_slots"),
        expr(f"struct({', '.join(hash_exprs)}) AS signature"),
    )


def summarize_shared_slots(events: DataFrame) -> DataFrame:
    """Return each wallet's `slots` and `shared_slots` counts and a `signature` of its shared slots.

    No wallet pairs are generated, so the cost does not depend on the size of a wallet farm.
    """
    return _aggregate_shared_slots(_get_slot_memberships(events))


def lockstep_links(
    events: DataFrame, min_overlap: float, min_shared: int = 3
) -> DataFrame:
    """Return a subset of the lockstep pairs meeting `min_overlap`, preserving connected components.

    Wallets with identical shared slots form a farm. Its leader is the wallet with the fewest
    unshared slots, so its overlap with any wallet is at least that of the other members. The pair
    search runs only on leaders, and every edge has a leader as one endpoint.
    """
    memberships = _get_slot_memberships(events)
    candidates = checkpoint(
        _aggregate_shared_slots(memberships).filter(col("shared_slots") >= min_shared)
    )
    farms = with_group_aggregates(
        candidates, ["signature"], leader=F.min(struct("slots", "wallet"))
    )

    def meets_min_overlap(shared_col: str, other_col: str) -> Column:
        return (
            expr(f"{shared_col} / (slots + {other_col}.slots - {shared_col})")
            >= min_overlap
        )

    is_follower = meets_min_overlap("shared_slots", "leader") & expr(
        "wallet != leader.wallet"
    )
    members = checkpoint(farms.withColumn("follows", is_follower))
    leaders = members.filter("wallet = leader.wallet").selectExpr(
        "wallet AS owner", "leader"
    )
    leader_slots = lookup_join(memberships, leaders, ["owner"]).selectExpr(
        "leader AS owner", "item"
    )
    leader_pairs = find_overlapping_pairs(
        checkpoint(leader_slots), min_shared
    ).selectExpr(
        "stack(2, owner_a, owner_b, owner_b, owner_a) AS (leader, partner)", "shared"
    )
    non_followers = members.filter("NOT follows")
    inter_farm = non_followers.join(leader_pairs, "leader").filter(
        meets_min_overlap("shared", "partner")
    )
    intra_farm = members.filter("follows").select("wallet", "leader.wallet")
    edges = intra_farm.union(inter_farm.select("wallet", "partner.wallet")).toDF(
        "one", "other"
    )
    return edges.selectExpr(
        "least(one, other) wallet_a", "greatest(one, other) wallet_b"
    ).distinct()
