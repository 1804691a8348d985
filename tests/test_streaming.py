"""Test streaming jobs with late data, duplicates, restarts and batch replay after a crash."""

import json
import os
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ledger_risk.functions.times import WEEK
from ledger_risk.rules import FEATURES
from ledger_risk.scoring.features import wallet_features
from ledger_risk.scoring.scale import score_events
from ledger_risk.sources.ledger_folder import (
    RANGE_BYTES,
    estimate_read_tasks,
    stream_ledger_files,
)
from ledger_risk.sources.tables import stream_parquet
from ledger_risk.streaming.alerts import LiquidationAlerts
from ledger_risk.streaming.ingest import (
    FeedLedgerStream,
    LedgerDeduplicator,
    LedgerFileLoader,
)
from ledger_risk.streaming.monitors import FetchHealthMonitor, HourlyActivityMonitor
from ledger_risk.streaming.scores import FeatureStream, ScoreStream
from ledger_risk.streaming.sessions import SessionStream
from ledger_risk.streaming.state import build_time_range_filter
from tests.builders import (
    ALICE,
    BOB,
    NEW_YEAR_EPOCH,
    make_call,
    event,
    make_events_df,
    make_df,
    utc_datetime,
    make_json_record,
    make_response,
    collect_sorted_rows,
    make_transfer,
    make_wallet_list_df,
    write_rows,
)
from tests.compare import assert_same_table
from tests.faults import STOP_MESSAGE


def crash_before_commit(job, stream_df):
    """Fail the job after it writes a micro-batch but before the checkpoint is committed."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError(STOP_MESSAGE)

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match=STOP_MESSAGE):
        job.start(stream_df).awaitTermination()


@pytest.fixture
def run_in_waves(spark, tmp_path):
    """Return a runner that commits one batch, crashes on the second, then restarts and finishes."""

    def run(job_factory, *batches, table="ledger_events"):
        create_job = partial(job_factory, spark, str(tmp_path / "job"))
        for index, rows in enumerate(batches):
            write_rows(tmp_path / "landing" / f"{index}.parquet", rows, table)
            stream_df = stream_parquet(
                spark, str(tmp_path / "landing"), table, files_per_batch=1
            )
            if index == 0:
                create_job().start(stream_df).awaitTermination()
            elif index == 1:
                crash_before_commit(create_job(), stream_df)
        job = create_job()
        job.start(stream_df).awaitTermination()
        return job

    return run


@pytest.mark.parametrize("range_bytes", [5, 10**6])
def test_each_file_is_loaded_exactly_once(spark, tmp_path, range_bytes):
    landing_dir = tmp_path / "landing place"
    landing_dir.mkdir()
    records = [
        make_json_record("1", "a"),
        make_json_record("1", "a"),
        make_json_record("2", None),
    ]
    # The truncated file is synthetic test data.
    contents = {
        "a": json.dumps(records),
        "b": "[]",
        "c": "[{}, {",
        "d": json.dumps(records[:1]),
    }
    for name, text in contents.items():
        (landing_dir / name).write_text(text)
    stream_df = stream_ledger_files(spark, str(landing_dir), 2)
    crash_before_commit(
        LedgerFileLoader(spark, str(tmp_path / "job"), range_bytes), stream_df
    )
    job = LedgerFileLoader(spark, str(tmp_path / "job"), range_bytes)
    job.start(stream_df).awaitTermination()

    report = [row[1:] for row in collect_sorted_rows(job.read())]
    assert report == [
        ("loaded", 3, 1),
        ("loaded", 0, 0),
        ("rejected", 0, 0),
        ("loaded", 1, 1),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "content") == [
        (contents["c"].encode(),)
    ]
    assert job.ledger.batches() == [0, 1]

    (landing_dir / "restored").write_text("[]")
    os.utime(landing_dir / "restored", (0, 0))
    job.start(stream_df).awaitTermination()
    assert job.files.read().filter("is_sound").count() == 4

    for name, text in {"_underscore": "[{}]", "zero bytes": ""}.items():
        (landing_dir / name).write_text(text)
        job.start(stream_df).awaitTermination()
        outcomes = [
            row[1:3] for row in collect_sorted_rows(job.read()) if row[0].endswith(name)
        ]
        assert outcomes == [("loaded", 1) if text else ("rejected", 0)]
    assert job.read().count() == 7


def measure_max_stage_tasks(spark, query):
    """Wait for the query to finish and return the maximum task count across its stages."""
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def test_task_count_is_bounded_for_small_ledger_files(spark, configure, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    num_files = 40 + 4 * num_cores
    configure("spark.sql.files.maxPartitionBytes", "4m")
    configure("spark.sql.shuffle.partitions", str(num_files))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for index in range(num_files):
        (landing_dir / f"{index}.json").write_text(
            json.dumps([make_json_record(str(index), "a")])
        )
    job = LedgerFileLoader(spark, str(tmp_path / "job"))
    query = job.start(stream_ledger_files(spark, str(landing_dir), num_files))
    assert measure_max_stage_tasks(spark, query) <= 4 * num_cores
    assert [row[1:] for row in collect_sorted_rows(job.read())] == [
        ("loaded", 1, 1)
    ] * num_files


def test_task_count_is_bounded_for_small_parquet_files(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    num_files = 40 + 4 * num_cores
    for index in range(num_files):
        rows = [event("a", log_id=str(index))]
        write_rows(tmp_path / "landing" / f"{index}.parquet", rows, "ledger_events")
    job = LedgerDeduplicator(spark, str(tmp_path / "job"))
    query = job.start(
        stream_parquet(spark, str(tmp_path / "landing"), "ledger_events", num_files)
    )
    assert measure_max_stage_tasks(spark, query) <= 4 * num_cores
    assert job.read().count() == num_files


def test_read_task_count_scales_with_input_size(spark, configure):
    num_cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", str(3 * num_cores))
    sizes = [0, 2 * num_cores * RANGE_BYTES - 1, 100 * num_cores * RANGE_BYTES]
    task_counts = [
        estimate_read_tasks(spark.range(size, size + 1).toDF("size")) for size in sizes
    ]
    assert task_counts == [num_cores, 2 * num_cores, 3 * num_cores]


def test_file_stream_uses_caller_session_without_modifying_it(spark, tmp_path):
    original_conf = spark.conf.getAll
    assert stream_ledger_files(spark, str(tmp_path), 1).sparkSession is spark
    assert spark.conf.getAll == original_conf
    assert not spark.sql("SHOW VIEWS IN global_temp LIKE 'landing_*'").count()


def test_late_transfer_does_not_overwrite_matching_call(spark, run_in_waves):
    job = run_in_waves(
        partial(FeedLedgerStream, wallet_list=make_wallet_list_df(spark, ALICE, ALICE)),
        [
            make_response("txlist", make_call("x", "mint"), fetched=5),
            make_response("tokentx", make_transfer("y")),
        ],
        [
            make_response("tokentx", make_transfer("x"), make_transfer(""), fetched=9),
            make_response("txlist", body=""),
        ],
        [
            make_response("txlist", make_call("x"), make_call("y")),
            make_response("txlist", make_call("z"), address=BOB),
        ],
        table="explorer_responses",
    )
    assert collect_sorted_rows(job.read(), "tx_hash", "action") == [
        ("x", "deposit"),
        ("y", "borrow"),
    ]
    assert (job.failed.read().count(), job.malformed.read().count()) == (1, 1)


def test_deduplicates_events_across_restarts(run_in_waves):
    null_key_events = [event(None), event("a", log_id=None)]
    job = run_in_waves(
        LedgerDeduplicator,
        [event("a", 1, log_id="x"), event("a", 1, log_id="x")],
        [event("A", 2, log_id="x"), event("a", 9, log_id="x"), *null_key_events],
        [event("A", 9, log_id="x"), event("a", 0, log_id="")],
    )
    deduplicated_rows = collect_sorted_rows(
        job.read(), "user_wallet", "log_id", "epoch_seconds"
    )
    assert deduplicated_rows == [("A", "x", 2), ("a", "", 0), ("a", "x", 1)]
    assert job.set_aside.read().count() == 2


def make_mixed_batches():
    rng = random.Random(4)
    actions = ["deposit", "borrow", "repay", "liquidationcall", "swap", None]
    timestamps = [None, 0, *range(NEW_YEAR_EPOCH, NEW_YEAR_EPOCH + 5_000_000, 400_000)]
    rows = [
        event(rng.choice("aaabcd"), rng.choice(timestamps), rng.choice(actions), amount)
        for amount in range(60)
    ]
    return [*rows[:20], event("idle"), event(None)], rows[20:40], rows[35:]


def test_streaming_features_match_batch_features(spark, run_in_waves):
    batches = make_mixed_batches()
    expected_df = wallet_features(make_events_df(spark, sum(batches, []))).select(
        "wallet", *FEATURES
    )
    assert_same_table(
        run_in_waves(FeatureStream, *batches).read().toArrow(), expected_df.toArrow()
    )


def test_streaming_scores_match_batch_scores(spark, run_in_waves):
    batches = make_mixed_batches()
    actual_df = run_in_waves(ScoreStream, *batches).read().drop("band")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        score_events(make_events_df(spark, sum(batches, [])))
    )


def test_late_events_update_hourly_aggregates(run_in_waves):
    job = run_in_waves(
        HourlyActivityMonitor,
        [event("a", 3599, amount=2), event("a", NEW_YEAR_EPOCH, "repay", asset=None)],
        [event("a", 0, amount=3), event("a", None), event(None)],
        [
            event("b", 5, "liquidationcall"),
            event("a", NEW_YEAR_EPOCH + 9, "borrow", "nan", asset=None),
        ],
    )
    assert collect_sorted_rows(job.read()) == [
        (utc_datetime(0), "DAI", 3, 1, 5, 0, 0),
        (utc_datetime(NEW_YEAR_EPOCH), None, 2, 0, 0, 0, 1),
    ]


def test_response_is_counted_in_four_sliding_windows(run_in_waves):
    job = run_in_waves(
        FetchHealthMonitor,
        [make_response("txlist", fetched=900)],
        [make_response("txlist", fetched=899, body=None)],
        [make_response("txlist", fetched=901, body="{}")],
        table="explorer_responses",
    )
    assert collect_sorted_rows(job.read().drop("feed")) == [
        (utc_datetime(NEW_YEAR_EPOCH - 2700), 1, 0, 1, 1),
        *(
            (utc_datetime(NEW_YEAR_EPOCH + offset), 3, 1, 1, 2 / 3)
            for offset in (-1800, -900, 0)
        ),
        (utc_datetime(NEW_YEAR_EPOCH + 900), 2, 1, 0, 0.5),
    ]


def test_late_events_extend_and_merge_sessions(run_in_waves):
    job = run_in_waves(
        SessionStream,
        [
            event("a", 1000),
            event("a", 4600, "borrow"),
            event("a", 6401),
            event("idle", 5),
        ],
        [event("a", 2800), event("a", 6401, "borrow"), event("a", None)],
        [event("a", 0), event("a", 1000), event("a", 99_999)],
    )
    assert collect_sorted_rows(job.read()) == [
        ("a", utc_datetime(0), utc_datetime(4600), 5, 1),
        ("a", utc_datetime(6401), utc_datetime(6401), 2, 1),
        ("a", utc_datetime(99_999), utc_datetime(99_999), 1, 0),
        ("idle", utc_datetime(5), utc_datetime(5), 1, 0),
    ]


def test_sessions_merge_across_week_boundary(run_in_waves):
    job = run_in_waves(
        SessionStream,
        [
            event("a", WEEK - 1800),
            event("b", 9 * WEEK + 1799),
            event("b", 9 * WEEK + 3599),
        ],
        [event("a", WEEK)],
        [event("b", 9 * WEEK - 1)],
        [event("a", WEEK + 1800), event("b", 9 * WEEK + 3600)],
    )
    assert collect_sorted_rows(job.read(), "wallet", "events") == [("a", 3), ("b", 4)]


@pytest.mark.parametrize("weeks", [[], [0, 2800, 2801], [n * n for n in range(40)]])
def test_time_range_filter_keeps_nearby_rows_and_excludes_distant_rows(spark, weeks):
    batch_df = make_df(spark, [(week * WEEK,) for week in weeks], "seconds bigint")
    nearby_times = {week * WEEK + offset for week in weeks for offset in (-60, 0, 60)}
    distant_times = {1500 * WEEK, 9000 * WEEK}
    state_df = make_df(
        spark,
        [(seconds,) for seconds in nearby_times | distant_times],
        "seconds bigint",
    )
    assert {
        ts
        for (ts,) in collect_sorted_rows(
            state_df.filter(build_time_range_filter(batch_df, margin=60))
        )
    } == nearby_times


def test_alert_is_emitted_once_regardless_of_arrival_order(run_in_waves):
    def make_event(record_id, seconds, asset="DAI"):
        action = "borrow" if record_id.startswith("loan") else "liquidationcall"
        return event("a", seconds, action, asset=asset, record_id=record_id)

    first_batch = [
        make_event("loan 1", 0),
        make_event("hit 1", 86_401),
        make_event("loan of nothing", 0, None),
    ]
    second_batch = [
        make_event("hit 2", 86_400),
        make_event("loan 2", 86_400),
        make_event("hit of nothing", 5, None),
    ]
    third_batch = [
        make_event("loan 3", 86_401),
        make_event("loan elsewhere", 9, "ETH"),
        make_event("hit 3", None),
    ]
    job = run_in_waves(
        LiquidationAlerts,
        first_batch,
        second_batch + second_batch,
        third_batch + first_batch,
    )
    assert collect_sorted_rows(
        job.read(), "liquidation_id", "borrow_id", "seconds_after_borrow"
    ) == [
        ("hit 1", "loan 2", 1),
        ("hit 1", "loan 3", 0),
        ("hit 2", "loan 1", 86_400),
        ("hit 2", "loan 2", 0),
    ]


def test_alerts_prune_week_partitions_outside_batch_range(spark, tmp_path):
    job = LiquidationAlerts(spark, str(tmp_path))

    def store_batch(batch_id, *rows):
        job.store(job.transform(make_df(spark, rows, "ledger_events")), batch_id)

    store_batch(0, event("a", 0, "borrow"), event("a", 9 * WEEK - 1, "borrow"))
    (out_of_range_file,) = tmp_path.glob("watched/batch=0/bucket=0/*.parquet")
    # Corrupt the file so the test fails if its partition is read.
    out_of_range_file.write_text("not Parquet")
    store_batch(1, event("a", 9 * WEEK, "liquidationcall"))
    assert collect_sorted_rows(job.read(), "seconds_after_borrow") == [(1,)]


def test_job_config_applies_to_query_without_modifying_session(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", "500")
    write_rows(tmp_path / "landing" / "0.parquet", [event("a")], "ledger_events")
    stream_df = stream_parquet(
        spark, str(tmp_path / "landing"), "ledger_events", files_per_batch=1
    )
    query = HourlyActivityMonitor(spark, str(tmp_path / "job")).start(stream_df)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
