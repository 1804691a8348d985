"""Build connected components of verified links from posting lists, without enumerating all pairs.

1. Each posting list is merged into the candidate group of its most central item, the leader. The
   many lists of a near-duplicate cluster collapse into one group, so each text is shuffled about
   once.
2. Each group is split into blocks of bounded size, with the leader replicated to every block. A
   task verifies pairs within a block and skips those it has already connected, so a cluster of
   duplicates costs one comparison per member.
3. A group with several blocks may leave members outside the leader's component. The shingles
   unique to a member bound the size of any match, and these remaining members are compared with
   all members within that bound. No candidate pair that could still merge two components is
   skipped.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    octet_length,
)

from ledger_risk.llm.batches import map_rows
from ledger_risk.llm.postings import KEY_DTYPE, find_shared_postings
from ledger_risk.llm.shingles import ShingleSet
from ledger_risk.llm.union_find import union_find
from ledger_risk.operators.grouped import with_group_aggregates
from ledger_risk.operators.lookup import materialized_lookup_join
from ledger_risk.session import get_shuffle_partitions
from ledger_risk.sources.scratch import Workspace

# Each row is either a link from `item` to `other`, or the profile of `item` relative to `leader`.
_COMPARISON_SCHEMA = pa.schema(
    dict.fromkeys(["item", "other", "leader", "seats", "size"], pa.int64())
    | {"additions": pa.binary()}
)

# Target block capacity in slots (`seats`). Longer texts use more slots, up to a quarter of a block.
_SEATS = 128

# Set sizes within this ratio of each other are bucketed and searched together.
_SIZE_BUCKET_RATIO = 1.02

# Small tiles are batched for shingling until the batch has this many characters.
_SHINGLE_BATCH_BYTES = 32 << 10


def _accept_all_candidates(_row: dict, rivals: list[dict]) -> list[bool]:
    return [True] * len(rivals)


@dataclass(frozen=True)
class JaccardVerifier:
    """Verifies candidate pairs by exact Jaccard similarity.

    Attributes:
        shingles: Computes the full shingle set of each text in an array.
        threshold: Minimum Jaccard similarity for two sets to be linked.
        block_bytes: Target bytes of text per block. A task holds the shingle sets of two blocks.
        screen: Cheap prefilter that, given a row and its candidates, flags those to compare exactly.
    """

    shingles: Callable[[pa.Array], list[ShingleSet]]
    threshold: Fraction
    block_bytes: int
    screen: Callable[[dict, list[dict]], Sequence[bool]] = _accept_all_candidates

    def are_similar(self, left: ShingleSet, right: ShingleSet) -> bool:
        """Return whether two sets meet the threshold, using exact integer arithmetic."""
        numer, denom = self.threshold.as_integer_ratio()
        return left.is_within(
            (left.size + right.size) * (denom - numer) // (denom + numer), right
        )

    def spanning_links(
        self, rows: list[dict], shingle_sets: list[ShingleSet]
    ) -> Iterator[dict]:
        """Yield enough links to connect each query row with all similar target rows after it.

        Query rows are flagged by `asks` and target rows by `answers`. Rows with the same `label`
        are already connected.
        """
        labels = [row["label"] for row in rows]
        targets = [index for index, row in enumerate(rows) if row["answers"]]
        for i in (index for index, row in enumerate(rows) if row["asks"]):
            candidates = [j for j in targets if j > i and labels[j] != labels[i]]
            mask = (
                self.screen(rows[i], [rows[j] for j in candidates])
                if candidates
                else ()
            )
            for j, passed in zip(candidates, mask):
                label_i, label_j = labels[i], labels[j]
                if (
                    passed
                    and label_i != label_j
                    and self.are_similar(shingle_sets[i], shingle_sets[j])
                ):
                    labels = [
                        label_i if label == label_j else label for label in labels
                    ]
                    yield {"item": rows[i]["item"], "other": rows[j]["item"]}


def exact_threshold(similarity: float) -> Fraction:
    """Convert `similarity` to an exact decimal fraction, so pairs right at the threshold match."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    return Fraction(str(similarity))


def _compute_profiles(
    rows: list[dict], shingle_sets: list[ShingleSet]
) -> Iterator[dict]:
    """Yield each row with its set `size` and keys for the shingles its leader lacks (`additions`)."""
    for row, shingle_set in zip(rows, shingle_sets):
        # The leader is the first row of every block, but is only emitted for the first block.
        if row["item"] != row["leader"] or not row["tile"]:
            keys = shingle_set.hashes_beyond(shingle_sets[0]) ^ row["leader"]
            yield row | {
                "size": shingle_set.size,
                "additions": keys.astype(KEY_DTYPE).tobytes(),
            }


def _batch_tiles(rows: Iterator[dict]) -> Iterator[list[list[dict]]]:
    batch, size = [], 0
    for _, tile in groupby(rows, itemgetter("leader", "tile")):
        batch.append(list(tile))
        size += sum(len(row["text"]) for row in batch[-1])
        if size >= _SHINGLE_BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _findings(
    tiles: DataFrame, texts: DataFrame, verifier: JaccardVerifier
) -> DataFrame:
    """Return the verified links within each `tile`, plus row profiles for `is_partial` tiles."""

    def compare_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for batch in _batch_tiles(rows):
            batch_sets = iter(
                verifier.shingles(
                    pa.array([row["text"] for tile in batch for row in tile])
                )
            )
            for tile in batch:
                tile_sets = list(islice(batch_sets, len(tile)))
                yield from verifier.spanning_links(tile, tile_sets)
                if tile[0]["is_partial"]:
                    yield from _compute_profiles(tile, tile_sets)

    # Assign a leader's tiles to consecutive partitions to avoid the skew that hashing could cause.
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    partitioned = (
        tiles.hint("shuffle_hash")
        .join(texts, "item")
        .repartitionById(
            n_partitions,
            expr(f"int(pmod(hash(leader) + tile % {n_partitions}, {n_partitions}))"),
        )
        .sortWithinPartitions("leader", "tile", desc("asks"), expr("item != leader"))
    )
    return map_rows(partitioned, compare_partition, _COMPARISON_SCHEMA)


def build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Return the distinct (`leader`, `item`) pairs of all posting lists with more than one item.

    Args:
        postings: Materialized rows of `key`, `item` and `centrality`, a count that grows with the
            item's overlap with other items. Items that share a key are candidates.
    """
    # The fractional hash term breaks ties consistently across posting lists.
    leader = max_by("item", col("centrality") + F.hash("item") / 2**32)
    with_leaders = with_group_aggregates(
        postings, ["key"], leader=leader, length=count("*")
    )
    return with_leaders.filter("length > 1").select("leader", "item").distinct()


def _build_block_tiles(
    members: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Build one tile per block, in which every row is both a query and a target."""
    by_leader = members.join(texts.select("item", "seats"), "item").groupBy("leader")
    block_counts = by_leader.agg(ceil(F.sum("seats") / _SEATS).alias("blocks"))
    large_groups = workspace.store(block_counts.filter("blocks > 1"))
    with_counts = materialized_lookup_join(
        members, large_groups, ["leader"], "left"
    ).fillna({"blocks": 1})
    tile_expr = "explode(if(item = leader, sequence(0, blocks - 1), array(pmod(hash(item), blocks))))"
    return with_counts.selectExpr(
        *("leader", f"{tile_expr} AS tile", "item", "item AS label"),
        *("true AS asks", "true AS answers", "blocks > 1 AS is_partial"),
    )


def _with_component_labels(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's component (`label`), its leader's (`home`) and whether they match (`is_home`)."""
    for node_col, label_col in (("item", "label"), ("leader", "home")):
        joined = materialized_lookup_join(
            profiles, components.toDF(node_col, label_col), [node_col], "left"
        )
        profiles = joined.withColumn(label_col, coalesce(label_col, node_col))
    return profiles.withColumn("is_home", expr("label = home"))


def _with_size_limits(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add `limit` to the materialized `members`: an upper bound on the size of any similar set."""
    n_additions = f"(octet_length(additions) DIV {KEY_DTYPE.itemsize})"
    postings = members.selectExpr("member AS item", "additions AS keys")
    shared_postings = find_shared_postings(
        postings, members.selectExpr(f"sum({n_additions})").first()[0]
    )
    shared_counts = shared_postings.groupBy("item").count().toDF("member", "shared")
    numer, denom = threshold.as_integer_ratio()
    max_overlap = f"cast(size - {n_additions} + zeroifnull(shared) AS decimal(12, 0))"
    limit = expr(f"{max_overlap} * {denom + numer} DIV {numer} - size")
    return (
        members.join(shared_counts, "member", "left")
        .withColumn("limit", limit)
        .drop("additions")
    )


def _group_into_size_buckets(members: DataFrame) -> DataFrame:
    """Group each leader's members into size buckets (`classes`), split by `is_home`."""
    size_bin = floor(log(_SIZE_BUCKET_RATIO, "size")).alias("step")
    bins = members.groupBy("leader", "is_home", size_bin).agg(
        expr("min(size) smallest"), expr("max(size) largest"), expr("sum(seats) seats")
    )
    # Merge adjacent bins that fit in the same block into one bucket.
    end_offset = F.sum("seats").over(
        Window.partitionBy("leader").orderBy("is_home", "step")
    )
    block_range = array(
        floor((end_offset - col("seats")) / _SEATS), floor(end_offset / _SEATS)
    )
    bucket_expr = "struct(is_home, min(smallest) smallest, max(largest) largest, sum(seats) seats) class"
    buckets = bins.withColumn("blocks", block_range).groupBy(
        "leader", "is_home", "blocks"
    )
    return (
        buckets.agg(expr(bucket_expr))
        .groupBy("leader")
        .agg(expr("collect_list(class) classes"))
    )


def _build_candidate_tiles(
    members: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Build tiles that pair each member with equal-sized or smaller members within its size limit.

    The smaller set of a similar pair always has `limit >= size`, so only such members are targets.
    Two members of the leader's component are never compared.
    """
    query_buckets = f"""filter(classes, class -> class.smallest <= least(size, limit)
        AND class.largest + 1 >= size * {float(threshold)}D AND NOT (is_home AND class.is_home))"""
    target_buckets = """filter(classes, class -> limit >= size
        AND class.is_home = is_home AND size >= class.smallest AND size <= class.largest)"""
    buckets = workspace.store(_group_into_size_buckets(members.filter("limit >= size")))
    assignments = (
        materialized_lookup_join(members, buckets, ["leader"])
        .selectExpr(
            "*",
            f"stack(2, true, {query_buckets}, false, {target_buckets}) AS (asks, chosen)",
        )
        .selectExpr(
            "leader", "item", "label", "seats", "asks", "explode(chosen) AS class"
        )
    )
    query_slots = expr("sum(if(asks, seats, 0))")
    with_totals = with_group_aggregates(
        workspace.store(assignments), ["leader", "class"], asking=query_slots
    )
    replicated = with_totals.filter("asking > 0").selectExpr(
        "*",
        f"pmod(xxhash64(item), ceil(if(asks, asking, class.seats) / {_SEATS})) AS own",
        f"explode(sequence(0, ceil(if(asks, class.seats, asking) / {_SEATS}) - 1)) AS other",
    )
    tile_expr = (
        "xxhash64(class, if(asks, array(own, other), array(other, own))) AS tile"
    )
    return replicated.selectExpr(
        "leader",
        tile_expr,
        "item",
        "label",
        "asks",
        "NOT asks AS answers",
        "false AS is_partial",
    )


def find_verified_components(
    members: DataFrame,
    texts: DataFrame,
    verifier: JaccardVerifier,
    workspace: Workspace,
) -> DataFrame:
    """Return each `item` with a verified link and its `component`, the smallest connected item.

    Args:
        members: Materialized output of `build_candidate_groups`.
        texts: One materialized row per `item` in `members`, with its `text` and any other columns
            that `verifier.screen` reads.
        verifier: Decides which candidate pairs are linked.
        workspace: Stores the intermediate tables and the result.
    """
    slots = least(
        ceil(octet_length("text") / verifier.block_bytes * _SEATS), lit(_SEATS // 4)
    )
    texts = texts.withColumn("seats", slots)
    comparisons = workspace.store(
        _findings(_build_block_tiles(members, texts, workspace), texts, verifier)
    )
    links = comparisons.select("item", "other").dropna()
    components = union_find(links, workspace)
    labelled = _with_component_labels(
        comparisons.filter("other IS NULL").drop("other"), components
    )
    profiles = workspace.store(
        labelled.withColumn("member", monotonically_increasing_id())
    )
    if not profiles.filter("NOT is_home").isEmpty():
        with_limits = workspace.store(_with_size_limits(profiles, verifier.threshold))
        candidate_tiles = _build_candidate_tiles(
            with_limits, verifier.threshold, workspace
        )
        extra_links = workspace.store(
            _findings(candidate_tiles, texts, verifier).select("item", "other")
        )
        if not extra_links.isEmpty():
            components = union_find(links.union(extra_links), workspace)
    return components.toDF("item", "component")
