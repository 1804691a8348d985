"""Exact set overlap join: find pairs of sets that share at least k items.

To avoid generating all pairs for frequent items, each set uses the cheaper of two exact strategies:

- Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Two sets that share k items still
  share one after each drops its k - 1 most frequent items (its suffix, stored in `tail`). Only the
  remaining prefix generates candidate pairs, which are then verified against the suffixes.
- Signatures (Deng, Tao and Li, SIGMOD 2018). A small set, even one with only frequent items,
  enumerates its combinations of k items. Sets that share a combination are a guaranteed match.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from ledger_risk.operators.latest import top_n_per_key
from ledger_risk.operators.lookup import lookup_join
from ledger_risk.sources.scratch import checkpoint

# Sets with more items than this always use prefix filtering.
_MAX_SIGNATURE_ITEMS = 64


def _filter_shared_items(memberships: DataFrame) -> DataFrame:
    """Keep items found in multiple sets, replacing `item` with a (frequency, item) struct."""
    frequencies = (
        memberships.groupBy("item").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    with_frequency = lookup_join(memberships, frequencies, ["item"])
    return checkpoint(
        with_frequency.select("owner", struct("crowd", "item").alias("item"))
    )


def _compute_owner_stats(shared_items: DataFrame, min_shared: int) -> DataFrame:
    """Return the size, suffix (`tail`) and prefix join cost of each set with enough items."""
    suffixes = (
        top_n_per_key(shared_items, ["owner"], [desc("item")], min_shared - 1)
        .groupBy("owner")
        .agg(
            expr("sort_array(collect_list(item)) AS tail"),
            F.sum("item.crowd").alias("spared"),
        )
    )
    totals = shared_items.groupBy("owner").agg(
        count("*").alias("size"), F.sum("item.crowd").alias("meetings")
    )
    owners = totals.filter(col("size") >= min_shared).join(suffixes, "owner")
    return owners.selectExpr(
        "owner", "size", "tail", "meetings - spared AS prefix_cost"
    )


def _join_on_item(probes: DataFrame, members: DataFrame, tile_size: int) -> DataFrame:
    """Join probes (`a`) to members (`b`) on item, salting frequent items into tiles."""
    num_tiles = ceil(col("item.crowd") / tile_size)
    left = probes.withColumn("tile", explode(sequence(lit(0), num_tiles - 1))).alias(
        "a"
    )
    right = members.withColumn("tile", pmod(xxhash64("owner"), num_tiles)).alias("b")
    return left.hint("merge").join(right, ["item", "tile"])


def _combination_counts(min_shared: int) -> list[float]:
    """Return the number of signatures for each set size from 1 to `_MAX_SIGNATURE_ITEMS`."""
    return [
        float(math.comb(size, min_shared))
        for size in range(1, _MAX_SIGNATURE_ITEMS + 1)
    ]


def _signatures(
    shared_items: DataFrame, owners: DataFrame, min_shared: int
) -> DataFrame:
    """Return one row per owner and combination of `min_shared` of its items, stored in `item`."""
    items_by_owner = lookup_join(
        shared_items, owners.select("owner"), ["owner"]
    ).groupBy("owner")
    combinations = items_by_owner.agg(
        expr("sort_array(collect_list(item.item)) AS rest")
    )
    # Start from an empty combination and append one of the remaining items per iteration.
    combinations = combinations.withColumn("item", F.slice("rest", 1, 0))
    for _ in range(min_shared):
        combinations = combinations.selectExpr(
            "*", "posexplode(rest) AS (index, next)"
        ).selectExpr(
            "owner",
            "slice(rest, index + 2, size(rest)) AS rest",
            "item || array(next) AS item",
        )
    return combinations.drop("rest")


def _pairs_by_signature(
    signatures: DataFrame, min_shared: int, tile_size: int
) -> DataFrame:
    """Find pairs that share signatures, deriving their overlap from the number they share."""
    matches = _join_on_item(signatures, signatures, tile_size).filter(
        "a.owner < b.owner"
    )
    pairs = matches.groupBy(
        col("a.owner").alias("owner_a"), col("b.owner").alias("owner_b")
    )
    overlap = array_position(lit(_combination_counts(min_shared)), count("*"))
    return pairs.agg(overlap.alias("shared"))


def _pairs_by_prefix(
    shared_items: DataFrame, owners: DataFrame, tile_size: int
) -> DataFrame:
    """Find candidate pairs in which at least one set is not `signed`, with their exact overlap."""
    enriched = lookup_join(
        shared_items, owners.select("owner", "tail", "signed"), ["owner"]
    )
    prefixes = enriched.filter("item < tail[0]")
    matches = _join_on_item(prefixes.filter("NOT signed"), prefixes, tile_size)
    # Count the items shared by both prefixes. Any other shared item is in the lower-ranked suffix.
    candidates = (
        matches.filter("a.owner < b.owner OR b.signed")
        .groupBy(
            least("a.owner", "b.owner").alias("owner_a"),
            greatest("a.owner", "b.owner").alias("owner_b"),
            least("a.tail", "b.tail").alias("tail"),
            expr("if(a.tail <= b.tail, b.owner, a.owner)").alias("owner"),
        )
        .agg(count("*").alias("in_prefixes"))
    )
    suffix_lookups = lookup_join(
        checkpoint(candidates.withColumn("item", explode("tail")).drop("tail")),
        shared_items.withColumn("found", lit(True)),
        ["owner", "item"],
        "left",
    )
    overlap = (F.max("in_prefixes") + count("found")).alias("shared")
    return suffix_lookups.groupBy("owner_a", "owner_b").agg(overlap)


def find_overlapping_pairs(
    memberships: DataFrame, min_shared: int, tile_size: int = 500
) -> DataFrame:
    """Find all pairs `owner_a` < `owner_b` with at least `min_shared` items in common.

    The `shared` column holds the number of common items.

    Args:
        memberships: Distinct rows of `owner` and `item`, stored or checkpointed.
        min_shared: Must be at least 2; with 1, the result would be every pair for every item.
        tile_size: Number of join matches below which it is not worth splitting them across tasks
            or switching to signatures to avoid them.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    shared_items = _filter_shared_items(memberships)
    owners = checkpoint(_compute_owner_stats(shared_items, min_shared))
    size = col("size").try_cast("int")
    enumeration_cost = try_element_at(lit(_combination_counts(min_shared)), size)
    is_eligible = (enumeration_cost + tile_size < col("prefix_cost")).eqNullSafe(True)
    if owners.filter(is_eligible).isEmpty():
        pairs = _pairs_by_prefix(
            shared_items, owners.withColumn("signed", lit(False)), tile_size
        )
    else:
        # Sets with a large overlap match on very many signatures, so compute the join cost first.
        signatures = _filter_shared_items(
            _signatures(shared_items, owners.filter(is_eligible), min_shared)
        )
        costs = signatures.groupBy("owner").agg(
            F.sum("item.crowd").alias("signature_cost")
        )
        uses_signatures = is_eligible & (
            zeroifnull("signature_cost") < col("prefix_cost")
        )
        owners = checkpoint(
            owners.join(costs, "owner", "left").withColumn("signed", uses_signatures)
        )
        selected_signatures = signatures.join(
            owners.filter("signed"), "owner", "left_semi"
        )
        pairs = _pairs_by_prefix(shared_items, owners, tile_size).unionByName(
            _pairs_by_signature(selected_signatures, min_shared, tile_size)
        )
    return pairs.filter(col("shared") >= min_shared)
