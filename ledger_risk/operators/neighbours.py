"""Nearest neighbours of every point, without comparing all pairs.

Space is partitioned into boxes of bounded size, level by level as in a k-d tree. Each point first
searches its own box. That gives an upper bound on the distance to its neighbours, so it then
searches only the boxes within that distance. Identical vectors share a single search.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    substring_index,
    when,
    xxhash64,
)

from ledger_risk.operators.latest import top_n_per_key
from ledger_risk.operators.lookup import lookup_join
from ledger_risk.sources.scratch import checkpoint, scratch_table

# An oversized box is split into up to 2^5 child boxes, at the medians of a sample of its points.
_SPLITS_PER_LEVEL = 5
_SAMPLE_SIZE = 4_096

# A box with more queries than this multiple of its capacity is searched by several tasks.
_MAX_QUERIES_PER_POINT = 4

# A child box has one pair of bounds per split: it spans `low` to `high` along an `axis`.
_BOUND_COLUMNS = [(f"axis{n}", f"low{n}", f"high{n}") for n in range(_SPLITS_PER_LEVEL)]
_CHILD_BOX_SCHEMA = "box string, part string, " + ", ".join(
    f"{axis} int, {low} double, {high} double" for axis, low, high in _BOUND_COLUMNS
)
_MATCH_SCHEMA = "id string, neighbour string, distance double"


def _make_box_splitter(box_size: int, k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find_best_split(points: np.ndarray) -> tuple[int, float]:
        """Prefer splits that leave `k` points on both sides, then balanced, high-variance ones."""
        candidates = []
        for axis, values in enumerate(points.T):
            unique_values, counts = np.unique(values, return_counts=True)
            if len(unique_values) > 1:
                left_counts = np.cumsum(counts[:-1])
                smaller_side = np.minimum(left_counts, len(values) - left_counts)
                size = smaller_side.max()
                threshold = unique_values[smaller_side.argmax() + 1]
                candidates.append((size >= k, size * values.std(), axis, threshold))
        return max(candidates)[2:]

    def split_bounds(
        points, low, high, max_points, splits_left
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(points) <= max_points or not splits_left:
            yield low, high
            return
        axis, threshold = find_best_split(points)
        on_axis = np.arange(len(low)) == axis
        is_left = points[:, axis] < threshold
        limits = (max_points, splits_left - 1)
        yield from split_bounds(
            points[is_left], low, np.where(on_axis, threshold, high), *limits
        )
        yield from split_bounds(
            points[~is_left], np.where(on_axis, threshold, low), high, *limits
        )

    def flatten_bounds(low: np.ndarray, high: np.ndarray) -> list:
        """Return the values for `_BOUND_COLUMNS`. Unused bounds are set to infinity."""
        split_axes_first = np.argsort(np.isinf(low) & np.isinf(high))
        axes = np.resize(split_axes_first, _SPLITS_PER_LEVEL)
        is_padding = np.arange(_SPLITS_PER_LEVEL) >= len(low)
        lows = np.where(is_padding, -np.inf, low[axes])
        highs = np.where(is_padding, np.inf, high[axes])
        return [value for bound in zip(axes, lows, highs) for value in bound]

    def split_box(sample: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(sample["vector"])
        box = sample["box"].iloc[0]
        max_points = max(k, 0.8 * box_size * len(points) / sample["count"].iloc[0])
        unbounded = np.full(points.shape[1], np.inf)
        children = enumerate(
            split_bounds(points, -unbounded, unbounded, max_points, _SPLITS_PER_LEVEL)
        )
        return pd.DataFrame(
            [(box, f"{box}/{n}", *flatten_bounds(*bounds)) for n, bounds in children]
        )

    return split_box


def _make_box_searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search_box(queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame) -> pd.DataFrame:
        if queries_pdf.empty or points_pdf.empty:
            return pd.DataFrame()
        queries = np.stack(queries_pdf["vector"])
        points = np.stack(points_pdf["vector"])
        count = min(k, len(points))
        squared_norms = (points**2).sum(axis=1)
        batches = np.array_split(queries, len(queries) // 512 + 1)
        batch_indices = (
            np.argpartition(squared_norms - 2 * batch @ points.T, count - 1)
            for batch in batches
        )
        nearest = np.vstack([indices[:, :count].copy() for indices in batch_indices])
        distances = np.linalg.norm(points[nearest] - queries[:, None], axis=2)
        in_radius = distances <= queries_pdf["radius"].to_numpy()[:, None]
        return pd.DataFrame(
            {
                "id": queries_pdf["id"].to_numpy().repeat(in_radius.sum(axis=1)),
                "neighbour": points_pdf["id"].to_numpy()[nearest[in_radius]],
                "distance": distances[in_radius],
            }
        )

    return search_box


def _descend_level(df: DataFrame, level: DataFrame, condition: Column) -> DataFrame:
    """Reassign rows from each box split at `level` to the child boxes that satisfy `condition`."""
    joined = df.join(level, "box", "left").where(col("part").isNull() | condition)
    return joined.withColumn("box", coalesce("part", "box")).select(*df.columns)


def _partition_into_boxes(
    points: DataFrame, box_size: int, k: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their assigned `box`, and the splits made at each tree level."""
    in_bounds = [
        f"{low} <= vector[{axis}] AND vector[{axis}] < {high}"
        for axis, low, high in _BOUND_COLUMNS
    ]
    assigned = scratch_table(points.withColumn("box", lit("")))
    levels = []
    while True:
        oversized = checkpoint(
            assigned.groupBy("box").count().where(col("count") > box_size)
        )
        if oversized.isEmpty():
            return assigned, levels
        is_sampled = pmod(xxhash64("id", "box"), "count") < _SAMPLE_SIZE
        samples = (
            lookup_join(assigned, oversized, ["box"]).where(is_sampled).groupBy("box")
        )
        levels.append(
            scratch_table(
                samples.applyInPandas(
                    _make_box_splitter(box_size, k), _CHILD_BOX_SCHEMA
                )
            )
        )
        assigned = scratch_table(
            _descend_level(assigned, levels[-1], expr(" AND ".join(in_bounds)))
        )


def _search_boxes(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Find up to `k` nearest points in each query's box, limited to the query's `radius`."""
    # Both sides derive from the same table, so re-alias the columns to avoid ambiguous references.
    columns = ["box AS box", "id AS id", "vector AS vector"]
    left = queries.selectExpr(*columns, "radius").groupBy("box")
    right = points.selectExpr(*columns).groupBy("box")
    return left.cogroup(right).applyInPandas(_make_box_searcher(k), _MATCH_SCHEMA)


def _replicate_hot_boxes(
    queries: DataFrame, points: DataFrame, max_queries: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the queries and replicate each box so a replica gets at most about `max_queries`."""
    replica_counts = queries.groupBy("box").agg(
        ceil(F.count("*") / max_queries).alias("copies")
    )
    salted_box = expr("box || '#' || pmod(xxhash64(id), copies)")
    replicated_box = expr(
        "explode(transform(sequence(0, copies - 1), n -> box || '#' || n))"
    )
    return (
        lookup_join(queries, replica_counts, ["box"]).withColumn("box", salted_box),
        points.join(replica_counts, "box").withColumn("box", replicated_box),
    )


def _find_candidate_boxes(
    queries: DataFrame, points: DataFrame, levels: list[DataFrame]
) -> DataFrame:
    """Return one row per query and other box that may contain points within the query's `reach`.

    Boxes are pruned by the minimum bounding box of their points, which is far tighter than their
    split bounds.
    """
    if not levels:
        return queries.limit(0)
    axes = range(len(points.first().vector))

    def compute_bounds(
        df: DataFrame, box: Column, lows_col: str, highs_col: str
    ) -> DataFrame:
        return df.groupBy(box.alias("part")).agg(
            array(*(F.min(col(lows_col)[axis]) for axis in axes)).alias("lows"),
            array(*(F.max(col(highs_col)[axis]) for axis in axes)).alias("highs"),
        )

    leaf_bounds = scratch_table(compute_bounds(points, col("box"), "vector", "vector"))
    gaps = [
        f"greatest(lows[{n}] - vector[{n}], vector[{n}] - highs[{n}], 0)" for n in axes
    ]
    in_range = sqrt(expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))) < col("reach")
    candidates = checkpoint(queries.withColumns({"home": col("box"), "box": lit("")}))
    for depth, level in enumerate(levels, start=2):
        bounds = compute_bounds(
            leaf_bounds, substring_index("part", "/", depth), "lows", "highs"
        )
        child_boxes = scratch_table(level.select("box", "part").join(bounds, "part"))
        candidates = _descend_level(candidates, child_boxes, in_range)
    return checkpoint(candidates.where("box != home"))


def find_nearest_neighbours(
    points: DataFrame, count: int, slack: float = 0.0, box_size: int = 2_048
) -> DataFrame:
    """Find the `count` nearest other points of each point.

    The result has the columns `id`, `place` (the rank), `neighbour` and `distance`.

    Args:
        points: A unique string `id` and a finite `vector` per row, stored or checkpointed.
        count: Number of neighbours to find.
        slack: Approximation tolerance. Each distance is at most `1 + slack` times the true distance
            at that rank. With 0 the search is exact; a small value prunes most other boxes.
        box_size: Maximum number of points per box; must exceed `count`.
    """
    if box_size <= count:
        raise ValueError("box_size must exceed count")
    # Search for one extra neighbour so that `count` remain after excluding the point itself.
    k = count + 1
    candidates = top_n_per_key(points, ["vector"], ["id"], k)
    assigned, levels = _partition_into_boxes(candidates, box_size, k)
    queries = assigned.where("place = 1")
    local_matches = checkpoint(
        _search_boxes(queries.withColumn("radius", lit(np.inf)), assigned, k)
    )
    radius = when(F.count("*") < k, np.inf).otherwise(F.max("distance"))
    radii = local_matches.groupBy("id").agg(radius.alias("radius"))
    bounded_queries = queries.join(radii, "id").withColumn(
        "reach", col("radius") / (1 + slack)
    )
    cross_box_queries = _find_candidate_boxes(bounded_queries, assigned, levels)
    salted_inputs = _replicate_hot_boxes(
        cross_box_queries, assigned, _MAX_QUERIES_PER_POINT * box_size
    )
    matches = local_matches.unionByName(_search_boxes(*salted_inputs, k))
    top_matches = (
        top_n_per_key(matches, ["id"], ["distance", "neighbour"], k)
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("distance", "neighbour"))).alias("shortlist")
        )
    )
    matches_by_vector = queries.join(top_matches, "id").select("vector", "shortlist")
    neighbours = F.slice(
        F.filter("shortlist", lambda x: x.neighbour != col("id")), 1, count
    )
    return (
        lookup_join(points, matches_by_vector, ["vector"])
        .select("id", posexplode(neighbours).alias("index", "near"))
        .selectExpr("id", "index + 1 AS place", "near.neighbour", "near.distance")
    )
