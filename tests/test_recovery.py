"""Test that results stay correct when shuffle files are lost after some partitions are fetched.

Rows are dropped or duplicated if a recomputed stage assigns them to different partitions.
"""

import pytest
from pyspark.sql.functions import count

from ledger_risk.ledger.events import clean_events
from ledger_risk.ledger.timing import compute_action_gaps
from ledger_risk.operators.grouped import with_group_row_numbers, with_group_aggregates
from ledger_risk.operators.lookup import lookup_join
from tests.builders import event, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_slices")


def collect_with_shuffle_loss(df):
    """Collect one partition at a time, forcing all upstream shuffles to be recomputed for each."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    rows = []
    for row in df.toLocalIterator():
        rows.append(tuple(row))
        tracker.removeOutputsOnExecutor(executor_id)
    return sorted(rows)


def test_shuffle_loss_exposes_nondeterministic_partitioning(spark):
    random_salt_expr = "reflect('java.lang.Math', 'random') AS salt"
    shuffled_df = (
        spark.range(300)
        .selectExpr("id", random_salt_expr)
        .repartition("salt")
        .select("id")
    )
    assert collect_with_shuffle_loss(shuffled_df) != [(n,) for n in range(300)]


def test_salted_join_survives_shuffle_loss(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = (
        spark.range(300)
        .repartition("id")
        .selectExpr("id", "if(id < 200, 0, id) AS key")
    )
    joined_df = lookup_join(df, spark.range(300).toDF("key"), ["key"]).select("id")
    assert collect_with_shuffle_loss(joined_df) == [(n,) for n in range(300)]


def test_slice_boundaries_survive_shuffle_loss(spark):
    ledger_df = make_df(
        spark, [event("a", n // 50) for n in range(300)], "ledger_events"
    )
    gaps_df = compute_action_gaps(clean_events(ledger_df)).select(
        "gap_number", "gap_seconds"
    )
    assert collect_with_shuffle_loss(gaps_df) == [
        (n, n % 50 == 0) for n in range(1, 300)
    ]


def test_large_group_aggregates_and_row_numbers_survive_shuffle_loss(spark):
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, id) AS key")
    totals_df = with_group_aggregates(df, ["key"], size=count("*")).select("id", "size")
    assert collect_with_shuffle_loss(totals_df) == [
        (n, 200 if n < 200 else 1) for n in range(300)
    ]
    numbered_df = with_group_row_numbers(
        df.repartition("id"), "key", ["id"], "position"
    )
    assert collect_with_shuffle_loss(numbered_df) == collect_sorted_rows(numbered_df)
