"""End-to-end tests for each CLI command, from argument parsing to output files."""

import json
from datetime import date

import pytest

from ledger_risk.cli import main
from ledger_risk.jobs.export_merge import LedgerStore
from ledger_risk.jobs.feature_store import FeatureStore
from ledger_risk.jobs.feed_ingest import FeedIngest
from ledger_risk.jobs.score_table import ScoreTable
from ledger_risk.ledger.validation import BadAmountError
from ledger_risk.scoring.history import read_history
from ledger_risk.streaming.ingest import FeedLedgerStream, LedgerFileLoader
from ledger_risk.streaming.sessions import SessionStream
from tests.builders import (
    ALICE,
    BOB,
    NEW_YEAR_EPOCH,
    make_call,
    read_csv_lines,
    event,
    utc_datetime,
    make_json_record,
    make_response,
    collect_sorted_rows,
    write_rows,
)

EXPECTED_SCORE_LINES = ["wallet,credit_score", f"{ALICE},1000", f"{BOB},0"]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Return paths to every input type, each with one low-risk and one high-risk wallet."""
    data_dir = tmp_path_factory.mktemp("inputs")
    records = [
        make_json_record("1", ALICE),
        make_json_record("2", BOB, "liquidationcall"),
    ]
    tables = {
        "ledger_events": [
            event(ALICE),
            event(BOB, action="liquidationcall", amount="n/a"),
        ],
        "ledger_exports": [(1, "ledger.json", utc_datetime(0), json.dumps(records))],
        "wallet_labels": [
            (ALICE, False, utc_datetime(0)),
            (BOB, True, utc_datetime(0)),
        ],
        "explorer_responses": [
            make_response("txlist", make_call("h", "repayBorrow")),
            make_response("txlist", make_call("h", "liquidateBorrow"), address=BOB),
        ],
    }
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet" / "part.parquet", rows, table)
    (data_dir / "files").mkdir()
    (data_dir / "files" / "ledger.json").write_text(json.dumps(records))
    (data_dir / "lines.jsonl").write_text("\n".join(map(json.dumps, records)))
    (data_dir / "wallets.csv").write_text(f"address\n{ALICE}\n{BOB}\n")
    return {"data": data_dir, **{path.stem: path for path in data_dir.iterdir()}}


@pytest.fixture
def run(inputs, tmp_path):
    """Run a command line with `{name}` path placeholders and return the output directory."""

    def run_command(command_line):
        main([arg.format(out=tmp_path, **inputs) for arg in command_line.split()])
        return str(tmp_path)

    return run_command


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    "line",
    [
        "score-files {files}/ledger.json {out}",
        "score-files {lines} {out} --lines",
        "score-feeds {wallets} {explorer_responses} {out} --corrected",
    ],
)
def test_scoring_commands_write_single_csv(run, tmp_path, line):
    run(f"{line} --one-file")
    (csv_path,) = tmp_path.glob("scores/*.csv")
    assert csv_path.read_text().splitlines() == EXPECTED_SCORE_LINES


def test_exported_feed_ledger_passes_audit(spark, run):
    run("export-feeds {wallets} {explorer_responses} {out}")
    output_dir = run("audit-files {out}/ledger_files {out}")
    audit_df = spark.read.parquet(f"{output_dir}/audit").selectExpr(
        "bool_and(is_sound)", "sum(records)"
    )
    assert collect_sorted_rows(audit_df) == [(True, 2)]


def test_named_query_writes_result_and_side_outputs(spark, run, tmp_path):
    run("query credit_scores {data} {out}")
    assert read_csv_lines(tmp_path / "scores") == EXPECTED_SCORE_LINES
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (ALICE, 1000),
        (BOB, 0),
    ]


def test_only_time_split_queries_accept_cutoff(spark, run):
    output_dir = run("query frozen_scale_scores {data} {out} --cutoff 2020-01-01")
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/result"), "is_new"
    ) == [(True,), (True,)]
    with pytest.raises(SystemExit, match="takes no --cutoff"):
        run("query clean_ledger {data} {out} --cutoff 2020-01-01")


def test_saved_scale_is_reused_by_later_run(run, tmp_path):
    run("save-scale {ledger_events} {out}")
    run("score-on-scale {out}/scale {ledger_events} {out}")
    assert read_csv_lines(tmp_path / "scores") == EXPECTED_SCORE_LINES


def test_saved_bot_model_predicts_without_labels(spark, run):
    run("train-bots {ledger_events} {wallet_labels} {out}")
    output_dir = run("predict-bots {out}/model {ledger_events} {out}")
    probabilities = dict(
        collect_sorted_rows(spark.read.parquet(f"{output_dir}/result"))
    )
    assert probabilities[ALICE] < 0.5 < probabilities[BOB]


def test_saved_liquidation_model_predicts_later_quarter(spark, run, tmp_path):
    loans = [event(ALICE, action="borrow"), event(BOB, action="borrow", amount=900)]
    liquidation = event(BOB, NEW_YEAR_EPOCH + 60 * 86_400, "liquidationcall")
    write_rows(tmp_path / "loans.parquet", [*loans, liquidation], "ledger_events")
    run("train-liquidations {out}/loans.parquet 2024-05-01 {out}")
    output_dir = run(
        "predict-liquidations {out}/model {out}/loans.parquet 2024-08-01 {out}"
    )
    probabilities = dict(
        collect_sorted_rows(spark.read.parquet(f"{output_dir}/result"))
    )
    assert probabilities[ALICE] < 0.5 < probabilities[BOB]


@pytest.mark.parametrize(
    ("command", "purpose"),
    [("query", "Each wallet's busiest hour"), ("stream", "failure rate")],
)
def test_help_describes_each_choice(run, capsys, command, purpose):
    with pytest.raises(SystemExit):
        run(f"{command} --help")
    assert purpose in capsys.readouterr().out


def test_strict_validation_raises_on_invalid_amount(run):
    with pytest.raises(BadAmountError):
        run("validate {ledger_events} {out} --strict")


def test_rescore_month_writes_score_history(spark, run):
    output_dir = run("rescore-month {ledger_events} {out} --month 2024-02")
    months = collect_sorted_rows(
        read_history(spark, f"{output_dir}/history"), "month_start"
    )
    assert months == [(date(2024, 2, 1),)] * 2


@pytest.mark.parametrize(
    ("line", "open_table", "rows"),
    [
        (
            "merge-exports {ledger_events} {ledger_exports} {out} --run 1",
            LedgerStore,
            4,
        ),
        ("refresh-features {ledger_events} {out} --run 1", FeatureStore, 2),
        (
            "publish-scores {ledger_events} {out} --run 1",
            lambda *args: ScoreTable(*args).scores,
            2,
        ),
        (
            "ingest-feeds {wallets} {explorer_responses} {out} --batches 1",
            lambda *args: FeedIngest(*args).ledger,
            2,
        ),
        ("stream sessions {ledger_events} {out}", SessionStream, 2),
        ("stream-files {files} {out}", LedgerFileLoader, 1),
        (
            "stream-feeds {wallets} {explorer_responses} {out}",
            lambda *args: FeedLedgerStream(*args, wallet_list=None),
            2,
        ),
    ],
)
def test_table_commands_write_expected_row_count(spark, run, line, open_table, rows):
    assert open_table(spark, run(line)).read().count() == rows
