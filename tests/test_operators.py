"""Test the generic operators against naive implementations, using heavily skewed keys."""

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number, spark_partition_id, zeroifnull

from ledger_risk.operators.asof import asof_join
from ledger_risk.operators.grouped import with_group_row_numbers, with_group_aggregates
from ledger_risk.operators.latest import latest_per_key
from ledger_risk.operators.lookup import lookup_join
from ledger_risk.operators.neighbours import find_nearest_neighbours
from ledger_risk.operators.ordered import (
    OrderedRows,
    running_max,
    running_min,
    running_sum,
)
from ledger_risk.operators.overlap import find_overlapping_pairs
from ledger_risk.operators.quantiles import exact_median, rank_values
from ledger_risk.operators.tiles import tiled_join
from tests.builders import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_slices")


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_aggregates_match_window_functions(spark):
    rng = random.Random(1)
    values = [None, *range(-9, 10)]
    rows = [(rng.choice("abhhhhhz"), step, rng.choice(values)) for step in range(400)]
    df = make_df(
        spark, [*rows, ("only nulls", 0, None)], "key string, step int, value int"
    )
    totals = OrderedRows.of(df, ["key"], ["step"]).running(
        total=running_sum("value"), best_before=running_max("value").before_row()
    )
    window = Window.partitionBy("key").orderBy("step")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        zeroifnull(F.sum("value").over(window)).alias("total"),
        F.max("value").over(preceding_window),
    )
    assert collect_sorted_rows(
        totals.running(low=running_min("total")).rows
    ) == collect_sorted_rows(expected_df.withColumn("low", F.min("total").over(window)))


def test_chained_aggregates_preserve_null_keys_and_duplicates(spark):
    rows = [(None, 0, 5), ("", 0, None), *[("copies", 0, -1)] * 40]
    df = make_df(spark, rows, "key string, step int, value int")
    totals = OrderedRows.of(df, ["key"], ["step"]).running(total=running_sum("value"))
    actual = collect_sorted_rows(
        totals.running(low=running_min("total")).rows, "key", "total", "low"
    )
    assert actual == [
        (None, 5, 5),
        ("", 0, 0),
        *(("copies", n, n) for n in range(-40, 0)),
    ]


def test_chained_aggregates_shuffle_only_split_keys_to_compute_carry_over(spark):
    df = spark.range(4000).selectExpr("if(id < 1000, 0, id) AS key", "id AS step")
    totals = OrderedRows.of(df, ["key"], ["step"]).running(total=running_sum("step"))
    context = spark.sparkContext._jsc.sc()
    context.setJobGroup("carry", "carried totals", False)
    try:
        totals.running(low=running_min("total"))
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("carry"))
    stages = map(
        context.statusStore().lastStageAttempt,
        {n for job in jobs for n in job.stageIds},
    )
    assert 1000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 1100


def test_running_aggregate_plan_stays_small_with_many_shuffle_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    configure("spark.sql.shuffle.partitions", "20000")
    df = spark.range(100, numPartitions=1).selectExpr("id % 2 AS key", "id AS step")
    totals_df = (
        OrderedRows.of(df, ["key"], ["step"]).running(total=running_sum("step")).rows
    )
    assert len(totals_df._jdf.queryExecution().optimizedPlan().toString()) < 10_000


def test_asof_join_matches_most_recent_record(spark):
    rng = random.Random(2)
    history = [(rng.choice("ahh"), rng.randrange(10, 60), n) for n in range(60)]
    rows = [(rng.choice("ahhx"), rng.randrange(70)) for _ in range(200)]

    def get_latest_value(key, time):
        candidates = [
            (ts, value)
            for row_key, ts, value in history
            if row_key == key and ts <= time
        ]
        return max(candidates, default=(None, None))[1]

    joined_df = asof_join(
        make_df(spark, [(None, 50), ("a", None), *rows], "key string, time int"),
        make_df(spark, history, "key string, time int, value int"),
        ["key"],
        "time",
        "value",
    )
    expected = [(*row, get_latest_value(*row)) for row in sorted(rows)]
    assert collect_sorted_rows(joined_df) == [
        (None, 50, None),
        ("a", None, None),
        *expected,
    ]


def test_asof_join_supports_forward_matching(spark):
    history = [
        ("a", 5, 2),
        ("a", 5, 1),
        ("a", 7, None),
        ("a", 9, 0),
        ("b", 6, 7),
        (None, 9, 9),
    ]
    rows = [(None, 1), ("a", None), ("a", 0), ("a", 5), ("a", 6), ("a", 10)]
    joined_df = asof_join(
        make_df(spark, rows, "key string, time int"),
        make_df(spark, history, "key string, time int, value int"),
        ["key"],
        "time",
        "value",
        ahead=True,
    )
    assert [value for *_, value in collect_sorted_rows(joined_df)] == [
        None,
        None,
        1,
        1,
        0,
        None,
    ]


def test_asof_join_spreads_duplicate_timestamps_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    duplicates_df = spark.range(8_000, numPartitions=8).selectExpr(
        "'a' AS key", "5 AS time"
    )
    history_df = make_df(spark, [("a", 1, 42)], "key string, time int, value int")
    joined_df = asof_join(duplicates_df, history_df, ["key"], "time", "value").filter(
        "value = 42"
    )
    assert joined_df.count() == 8_000
    assert largest_partition_share(joined_df) <= 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_limit", ["10MB", "1k", "-1"])
def test_lookup_join_matches_standard_join_without_skew(
    spark, configure, how, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(6_000, numPartitions=16).selectExpr(key_expr)
    lookup_df = spark.range(0, 3_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert largest_partition_share(joined_df) < 0.3


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_group_aggregates_match_window_function_without_skew(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 2 = 0, -1, id % 500) AS key", "id % 7 AS value"
    )
    actual_df = with_group_aggregates(df, ["key"], total=F.sum("value"))
    expected_df = df.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert largest_partition_share(actual_df.filter("total >= 0")) < 0.2


def test_group_row_numbers_are_consecutive_without_skew(spark):
    df = spark.range(3_000).selectExpr("id", "if(id % 2 = 0, -1, id % 500) AS key")
    actual_df = with_group_row_numbers(df, "key", ["id"], "position")
    expected_df = df.select(
        "key", row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    )
    assert collect_sorted_rows(actual_df, "key", "position") == collect_sorted_rows(
        expected_df
    )
    assert largest_partition_share(actual_df.filter("position >= 0")) < 0.15


def test_tiled_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    left_df = spark.range(300).selectExpr("id", "greatest(id, 280) AS key")
    right_df = spark.range(100, 290).selectExpr("id", "greatest(id, 280) AS key")
    pairs_df = tiled_join(left_df, right_df, ["key"], tile_rows=40)
    expected_df = left_df.join(right_df.toDF("other", "key"), "key").select(
        "id", "other"
    )
    assert collect_sorted_rows(
        pairs_df.selectExpr("left.id", "right.id AS other")
    ) == collect_sorted_rows(expected_df)
    assert largest_partition_share(pairs_df) < 0.35


def test_latest_per_key_keeps_entire_row_and_is_idempotent(spark):
    rows = [("a", 1, "old"), ("a", 2, None), ("a", None, "oldest"), (None, 1, "x")]
    latest_df = latest_per_key(
        make_df(spark, rows, "key string, at int, text string"), ["key"], ["at"]
    )
    assert collect_sorted_rows(latest_df) == [(None, 1, "x"), ("a", 2, None)]
    assert collect_sorted_rows(
        latest_per_key(latest_df, ["key"], ["at"])
    ) == collect_sorted_rows(latest_df)


@pytest.mark.parametrize("size", [1, 2, 7, 60])
def test_median_is_exact(spark, size):
    values = random.Random(size).choices(range(40), k=size)
    ranked_df = rank_values(
        make_df(spark, [("k", v) for v in values], "k string, value int"), ["k"]
    )
    assert ranked_df.agg(exact_median(lit(size))).first()[0] == statistics.median(
        values
    )


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_overlapping_pairs_are_complete_with_frequent_items(spark, min_shared):
    rng = random.Random(min_shared)
    item_probabilities = dict(enumerate([1.0, 0.8, 0.6, 0.5, *[0.08] * 30]))
    item_sets = {
        n: {i for i, p in item_probabilities.items() if rng.random() < p}
        for n in range(60)
    }
    item_sets |= {n: {*range(n - 60, 75), 0} for n in range(60, 63)}
    rows = [(owner, item) for owner, items in item_sets.items() for item in items]
    actual_df = find_overlapping_pairs(
        make_df(spark, rows, "owner int, item int"), min_shared, tile_size=7
    )
    overlaps = [
        (a, b, len(item_sets[a] & item_sets[b]))
        for a, b in itertools.combinations(item_sets, 2)
    ]
    assert collect_sorted_rows(actual_df) == [
        pair for pair in overlaps if pair[2] >= min_shared
    ]


def test_two_items_shared_by_all_owners_generate_no_candidate_pairs(spark):
    owners_df = spark.range(100_000).withColumnRenamed("id", "owner")
    memberships_df = owners_df.selectExpr(
        "owner", "explode(array(-1, -2, greatest(owner, 1))) AS item"
    )
    assert collect_sorted_rows(find_overlapping_pairs(memberships_df, 3)) == [(0, 1, 3)]


def test_small_sets_of_frequent_items_avoid_pairwise_comparison(spark):
    # Each item has 1,600 owners, but no two of the first 64,000 owners share all three items.
    owners_df = spark.range(64_001).withColumnRenamed("id", "owner")
    items_expr = "array(owner % 40, 40 + owner div 40 % 40, 80 + owner div 1600 % 40)"
    memberships_df = owners_df.selectExpr("owner", f"explode({items_expr}) AS item")
    assert collect_sorted_rows(find_overlapping_pairs(memberships_df, 3)) == [
        (0, 64_000, 3)
    ]


@pytest.mark.parametrize(("size", "slack"), [(1, 0), (4, 0), (900, 0), (900, 0.2)])
def test_nearest_neighbours_satisfy_approximation_bound(spark, size, slack):
    vectors = np.random.default_rng(size).standard_t(3, size=(size, 4))
    vectors[: size // 3] = vectors[0]
    vectors[:, 3] = vectors[:, 3] > 1
    rows = [(str(index), vector) for index, vector in enumerate(vectors.tolist())]
    points_df = make_df(spark, rows, "id string, vector array<double>")
    actual = collect_sorted_rows(
        find_nearest_neighbours(points_df, count=5, slack=slack, box_size=16)
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    sorted_distances = np.sort(distances, axis=1)
    assert len(actual) == len({(point, neighbour) for point, _, neighbour, _ in actual})
    assert len(actual) == size * min(5, size - 1)
    for point, rank, neighbour, distance in actual:
        assert point != neighbour
        assert distance == pytest.approx(distances[int(point), int(neighbour)])
        assert distance <= sorted_distances[int(point), rank] * (1 + slack) + 1e-9
