"""End-to-end tests for the batch jobs: outputs, idempotent reruns and failure recovery."""

import json

import pytest

from ledger_risk.jobs.export_merge import LedgerStore
from ledger_risk.jobs.feature_store import FeatureStore
from ledger_risk.jobs.feed_ingest import FeedIngest
from ledger_risk.jobs.score_feeds import export_feed_ledger, score_feeds
from ledger_risk.jobs.score_files import score_ledger_folder
from ledger_risk.jobs.score_table import ScoreTable
from ledger_risk.ledger.validation import BadAmountError
from ledger_risk.rules import FEATURES
from ledger_risk.scoring.features import wallet_features
from tests.builders import (
    ALICE,
    BOB,
    NEW_YEAR_EPOCH,
    make_call,
    read_csv_lines,
    event,
    make_events_df,
    make_df,
    utc_datetime,
    make_json_record,
    make_response,
    collect_sorted_rows,
    make_wallet_list_df,
)
from tests.faults import stopped_before_commit


def test_score_ledger_folder_reports_corrupt_files_and_can_be_rerun(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "one line.json").write_text(
        json.dumps([make_json_record("1", "b", "LiquidationCall")])
    )
    (input_dir / "indented.json").write_text(
        json.dumps([make_json_record("2", "a")], indent=2)
    )
    # Simulate a truncated file.
    (input_dir / "late.json").write_text(
        json.dumps([make_json_record("3", "c")] * 2)[:-9]
    )

    scores_df = score_ledger_folder(spark, str(input_dir), str(output_dir))
    assert collect_sorted_rows(scores_df) == [
        ("a", 1000, "901-1000"),
        ("b", 0, "0-100"),
    ]
    assert read_csv_lines(output_dir / "scores") == [
        "wallet,credit_score",
        "a,1000",
        "b,0",
    ]
    header, *bands = read_csv_lines(output_dir / "distribution")
    assert header == "band,score_range,wallet_count"
    assert (len(bands), bands[0], bands[1]) == (10, "1,0-100,1", "2,101-200,0")
    assert [
        "late.json" in line for line in read_csv_lines(output_dir / "unsound_files")
    ] == [False, True]

    (input_dir / "late.json").write_text(json.dumps([make_json_record("3", "c")]))
    score_ledger_folder(spark, str(input_dir), str(output_dir))
    assert read_csv_lines(output_dir / "scores")[1:] == ["a,1000", "b,0", "c,1000"]
    assert read_csv_lines(output_dir / "unsound_files")[1:] == []


def test_score_feeds_quarantines_invalid_input(spark, tmp_path):
    wallets_path = tmp_path / "wallets.csv"
    output_dir = tmp_path / "out"
    rows = [
        make_response(
            "txlist", make_call("h", "repay"), make_call("bad", value="many")
        ),
        make_response("txlist", make_call("h", "borrow"), address=BOB),
        make_response("tokentx", http_status=502),
    ]

    def run_job(*addresses):
        wallets_path.write_text("\r\n".join(["address", *addresses]))
        score_feeds(
            str(wallets_path),
            make_df(spark, rows, "explorer_responses"),
            str(output_dir),
        )
        return read_csv_lines(output_dir / "scores")[1:]

    def read_report(name, column):
        return collect_sorted_rows(spark.read.parquet(str(output_dir / name)), column)

    assert run_job("0xshort") == []
    assert not (output_dir / "ledger").exists()

    assert run_job(BOB, "0xshort", ALICE) == [f"{ALICE},1000", f"{BOB},0"]
    assert spark.read.json(str(output_dir / "ledger")).count() == 2
    assert read_report("skipped_addresses", "wallet_id") == [("0xshort",)]
    assert read_report("failed_responses", "outcome") == [("transport_error",)]
    assert read_report("malformed_records", "tx_hash") == [("bad",)]

    assert run_job() == []
    assert not (output_dir / "ledger").exists()


def test_unparseable_amounts_are_reported_and_fail_in_strict_mode(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    bad_records = [
        make_json_record("2", None, amount="n/a"),
        make_json_record("3", amount=[], timestamp=-1),
    ]
    (input_dir / "_a.json").write_text(
        json.dumps([make_json_record("1", "", amount=None), *bad_records])
    )
    (input_dir / "b.json").touch()
    with pytest.raises(BadAmountError, match="2 records"):
        score_ledger_folder(spark, str(input_dir), str(output_dir), strict=True)
    assert not (output_dir / "scores").exists()
    audit_rows = [
        row[1:]
        for row in collect_sorted_rows(spark.read.parquet(str(output_dir / "audit")))
    ]
    assert audit_rows == [(True, 3, 1, 1, 2, 1), (False, 0, 0, 0, 0, None)]
    assert score_ledger_folder(spark, str(input_dir), str(output_dir)).count() == 2
    assert "2 records have an unreadable amount" in caplog.text


def test_exported_ledger_scores_match_feed_scores(spark, tmp_path):
    rows = [
        make_response("txlist", make_call("h", "repay")),
        make_response("txlist", make_call("h"), address=BOB),
    ]
    responses_df = make_df(spark, rows, "explorer_responses")

    def export_ledger(*addresses):
        wallet_list_df = make_wallet_list_df(spark, *addresses)
        return export_feed_ledger(
            wallet_list_df, responses_df, str(tmp_path), one_file=True
        )

    scores_df = score_ledger_folder(
        spark, export_ledger(ALICE, ALICE, BOB), str(tmp_path)
    )
    assert collect_sorted_rows(scores_df, "wallet", "credit_score") == [
        (ALICE, 1000),
        (BOB, 0),
    ]
    assert read_csv_lines(tmp_path / "unsound_files")[1:] == []
    (ledger_file,) = tmp_path.glob("ledger_files/*.json")
    assert len(json.loads(ledger_file.read_text())) == 3
    export_ledger()
    assert not list(tmp_path.glob("ledger_files/*"))


def test_interrupted_ingest_resumes_with_original_batch_plan(spark, tmp_path):
    wallets = [f"0x{i:040X}" for i in range(10, 22)]
    rows = [
        make_response("txlist", make_call("h", blockNumber="7"), address=w.lower())
        for w in wallets
    ]
    inputs = make_wallet_list_df(spark, *wallets), make_df(
        spark, rows, "explorer_responses"
    )

    assert not FeedIngest(spark, str(tmp_path)).run(
        *inputs, 3, lambda batch: batch == 1
    )
    ingest = FeedIngest(spark, str(tmp_path))
    uncommitted_files = {
        file.name for file in tmp_path.glob("_draft*/**/batch=1/*.parquet")
    }
    assert uncommitted_files and ingest.ledger.batches() == [0]
    assert uncommitted_files.isdisjoint(
        file.name for file in tmp_path.glob("ledger/**/*")
    )

    processed_batches = []
    assert ingest.run(*inputs, 5, processed_batches.append)
    assert ingest.run(*inputs, 3, processed_batches.append)
    assert processed_batches == [1, 2]
    assert uncommitted_files.isdisjoint(
        file.name for file in tmp_path.glob("ledger/**/*")
    )
    assert collect_sorted_rows(ingest.coverage()) == [
        (wallet.lower(), 1, 1, 7, 7) for wallet in wallets
    ]


def test_export_merge_is_order_independent_and_idempotent(spark, tmp_path):
    def make_export(export_id, arrival_seconds, *records):
        return (
            export_id,
            "ledger.json",
            utc_datetime(arrival_seconds),
            json.dumps(records),
        )

    versions = make_json_record("both", "first"), make_json_record("both", None)
    newer = make_export(1, 20, *versions, make_json_record(None))
    older = make_export(
        2, 10, make_json_record("both", "stale"), make_json_record("new", "b")
    )
    missing = (3, "ledger.json", utc_datetime(30), None)
    store = LedgerStore(spark, str(tmp_path))
    existing = event(None, record_id="old")
    store.preload(
        make_df(
            spark, [existing, existing, event("a", record_id="both")], "ledger_events"
        )
    )
    initial_rows = collect_sorted_rows(store.read())

    with stopped_before_commit("ledger"):
        store.apply(1, make_df(spark, [newer, missing], "ledger_exports"))
    assert collect_sorted_rows(store.read()) == initial_rows

    for run_id, exports in enumerate([[newer, missing], [older], [older]], start=1):
        store.apply(run_id, make_df(spark, exports, "ledger_exports"))
    assert collect_sorted_rows(
        store.read(), "record_id", "user_wallet", "outcome", "export_id"
    ) == [
        ("both", None, "replaced", 1),
        ("new", "b", "inserted", 2),
        ("old", None, "kept", None),
    ]
    assert collect_sorted_rows(store.unsound_files.read(), "export_id") == [(3,)]
    assert collect_sorted_rows(store.records_without_id.read(), "export_id", "pos") == [
        (1, 2)
    ]


@pytest.mark.parametrize("compact_after", [1, 16])
def test_batch_is_applied_exactly_once_after_interruption(
    spark, tmp_path, compact_after
):
    first_batch = [event("a", NEW_YEAR_EPOCH + 100), event("idle", action="borrow")]
    ingested_at = utc_datetime(NEW_YEAR_EPOCH + 999)
    second_batch = [
        event("a", ts, "repay", ingested_at=ingested_at)
        for ts in (0, NEW_YEAR_EPOCH, None)
    ]

    def apply_batch(batch_id, rows):
        store = FeatureStore(spark, str(tmp_path), compact_after)
        store.apply(batch_id, make_df(spark, rows, "ledger_events"))

    apply_batch(1, first_batch)
    with stopped_before_commit("features"):
        apply_batch(2, second_batch)
    with pytest.raises(ValueError, match="delivery 2 is unfinished"):
        apply_batch(3, [])
    for batch_id, rows in [(2, second_batch), (1, first_batch), (3, [])]:
        apply_batch(batch_id, rows)

    stored_df = FeatureStore(spark, str(tmp_path)).read()
    expected_df = wallet_features(make_events_df(spark, first_batch + second_batch))
    assert collect_sorted_rows(stored_df, "wallet", *FEATURES) == collect_sorted_rows(
        expected_df, "wallet", *FEATURES
    )
    assert collect_sorted_rows(stored_df, "deliveries", "last_ingested_at") == [
        (1, utc_datetime(NEW_YEAR_EPOCH)),
        (2, ingested_at),
    ]


def test_single_wallet_batch_reads_only_its_own_bucket(spark, tmp_path):
    def apply_batch(batch_id, wallets, buckets):
        ledger_df = make_df(spark, map(event, wallets), "ledger_events")
        FeatureStore(spark, str(tmp_path), compact_after=2, buckets=buckets).apply(
            batch_id, ledger_df
        )

    apply_batch(0, "a", buckets=4)
    (bucket_dir,) = tmp_path.glob("tallies/batch=0/bucket=*")
    apply_batch(1, "abcdefghij", buckets=99)
    other_bucket_files = [
        f
        for f in tmp_path.glob("tallies/*/*/*.parquet")
        if f.parent.name != bucket_dir.name
    ]
    for file in other_bucket_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_text("not Parquet")
    apply_batch(2, "a", buckets=None)
    stored_df = FeatureStore(spark, str(tmp_path)).read().filter("wallet = 'a'")
    assert len(other_bucket_files) == 3 and collect_sorted_rows(
        stored_df, "num_actions"
    ) == [(3,)]


def test_scores_are_published_atomically_and_changes_logged_once(spark, tmp_path):
    table = ScoreTable(spark, str(tmp_path))

    def publish(run_id, **scores):
        table.publish(
            run_id, make_df(spark, scores.items(), "wallet string, credit_score int")
        )

    publish(1, a=0, b=1000)
    with stopped_before_commit("scores"):
        publish(2, a=0, b=400, c=1000)
    assert collect_sorted_rows(table.scores.read(), "credit_score") == [(0,), (1000,)]
    with stopped_before_commit("changes"):
        publish(2, a=0, b=400, c=1000)
    for _ in range(2):
        publish(2, a=0, b=400, c=1000)

    assert collect_sorted_rows(table.scores.read()) == [
        ("a", 0, 0, "unchanged"),
        ("b", 400, 1000, "updated"),
        ("c", 1000, None, "inserted"),
    ]
    change_log = collect_sorted_rows(table.changes.read(), "run", "wallet")
    assert change_log == [(1, "a"), (1, "b"), (2, "b"), (2, "c")]
