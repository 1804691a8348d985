"""Command-line interface with one subcommand per job, plus `query` to run any named query."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.jobs.export_merge import LedgerStore
from ledger_risk.jobs.feature_store import FeatureStore
from ledger_risk.jobs.feed_ingest import FeedIngest
from ledger_risk.jobs.score_feeds import export_feed_ledger, score_feeds
from ledger_risk.jobs.score_files import (
    audit_ledger_folder,
    publish_scores,
    score_ledger_folder,
    score_ledger_lines,
)
from ledger_risk.jobs.score_table import ScoreTable
from ledger_risk.ledger.events import clean_events
from ledger_risk.ledger.validation import validate_ledger
from ledger_risk.models import bots, liquidations
from ledger_risk.plans.catalog import QUERIES
from ledger_risk.rules import CORRECTED_RULES, DEFAULT_RULES, FeedRules
from ledger_risk.scoring.features import wallet_features
from ledger_risk.scoring.history import month_end_scores, write_history
from ledger_risk.scoring.scale import Population, ScoreScale, score_events
from ledger_risk.session import build_session
from ledger_risk.sources.csv_files import read_wallet_list
from ledger_risk.sources.ledger_folder import stream_ledger_files
from ledger_risk.sources.scratch import checkpoint, write_table
from ledger_risk.sources.tables import read_parquet, stream_parquet
from ledger_risk.streaming.alerts import LiquidationAlerts
from ledger_risk.streaming.ingest import (
    FeedLedgerStream,
    LedgerDeduplicator,
    LedgerFileLoader,
)
from ledger_risk.streaming.monitors import FetchHealthMonitor, HourlyActivityMonitor
from ledger_risk.streaming.scores import FeatureStream, ScoreStream
from ledger_risk.streaming.sessions import SessionStream

# Streaming jobs that read a directory of Parquet files, each paired with its source table name.
_TABLE_STREAMS = {
    "dedupe": (LedgerDeduplicator, "ledger_events"),
    "features": (FeatureStream, "ledger_events"),
    "scores": (ScoreStream, "ledger_events"),
    "hourly-activity": (HourlyActivityMonitor, "ledger_events"),
    "sessions": (SessionStream, "ledger_events"),
    "liquidation-alerts": (LiquidationAlerts, "ledger_events"),
    "fetch-health": (FetchHealthMonitor, "explorer_responses"),
}


def _parse_utc_date(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d").replace(tzinfo=UTC)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


_ARGUMENTS = {
    "input": {"help": "folder in which the input files are, or land"},
    "output": {"help": "folder below which the command keeps its results"},
    "ledger": {"help": "Parquet file or folder of ledger_events"},
    "exports": {"help": "Parquet file or folder of ledger_exports"},
    "responses": {"help": "Parquet file or folder of explorer_responses"},
    "labels": {"help": "Parquet file or folder of wallet_labels"},
    "saved": {"help": "the scale or model folder that an earlier command saved"},
    "day": {
        "type": _parse_utc_date,
        "help": "YYYY-MM-DD; only events before that day are used",
    },
    "wallets": {"help": "CSV with a header and addresses in its first column"},
    "data": {"help": "folder that holds the input tables as <table>.parquet"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of the queries below"},
    "job": {
        "choices": _TABLE_STREAMS,
        "metavar": "job",
        "help": "one of the jobs below",
    },
    "--run": {
        "type": int,
        "required": True,
        "help": "rising number; repeat it to retry",
    },
    "--batches": {
        "type": int,
        "default": 16,
        "help": "how many batches of wallets to form",
    },
    "--month": {"type": _parse_month, "required": True, "help": "YYYY-MM"},
    "--cutoff": {
        "type": _parse_utc_date,
        "help": "YYYY-MM-DD, for queries that divide time",
    },
    "--strict": {"action": "store_true", "help": "fail if any amount is not a number"},
    "--lines": {
        "action": "store_true",
        "help": "read JSON Lines, not one array per file",
    },
    "--one-file": {
        "action": "store_true",
        "help": "write the scores or ledger as one file",
    },
    "--corrected": {"action": "store_true", "help": "use the corrected feed rules"},
    "--every": {"help": "keep running at an interval such as '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "default": 1_000,
        "help": "most files in one batch",
    },
}


def _rules(options: argparse.Namespace) -> FeedRules:
    return CORRECTED_RULES if options.corrected else DEFAULT_RULES


def _ledger(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_parquet(spark, options.ledger, "ledger_events")


def _events(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return clean_events(_ledger(spark, options))


def _score_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score ledger JSON files and write the scores and their distribution as CSV."""
    score_fn = score_ledger_lines if options.lines else score_ledger_folder
    score_fn(
        spark,
        options.input,
        options.output,
        one_file=options.one_file,
        strict=options.strict,
    )


def _audit_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write an audit of every ledger JSON file and its invalid records to <output>/audit."""
    write_table(audit_ledger_folder(spark, options.input), f"{options.output}/audit")


def _score_feeds(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the listed wallets' JSON ledger from explorer responses, and score it."""
    responses = read_parquet(spark, options.responses, "explorer_responses")
    score_feeds(
        options.wallets, responses, options.output, _rules(options), options.one_file
    )


def _export_feeds(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the listed wallets' ledger to <output>/ledger_files as JSON array files."""
    wallet_list = read_wallet_list(spark, options.wallets)
    responses = read_parquet(spark, options.responses, "explorer_responses")
    export_feed_ledger(
        wallet_list, responses, options.output, _rules(options), options.one_file
    )


def _ingest_feeds(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest feeds into a ledger table in batches; rerun to resume."""
    responses = read_parquet(spark, options.responses, "explorer_responses")
    ingest = FeedIngest(spark, options.output, _rules(options))
    ingest.run(read_wallet_list(spark, options.wallets), responses, options.batches)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the ledger and quarantine invalid records."""
    validate_ledger(_ledger(spark, options), options.output, options.strict)


def _merge_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert JSON exports into a ledger table initialized from the given ledger."""
    store = LedgerStore(spark, options.output)
    store.preload(_ledger(spark, options))
    store.apply(options.run, read_parquet(spark, options.exports, "ledger_exports"))


def _refresh_features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update the feature table with one batch of ledger rows."""
    FeatureStore(spark, options.output).apply(options.run, _ledger(spark, options))


def _publish_scores(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rescore the ledger, upsert the score table and log the changes."""
    ScoreTable(spark, options.output).publish(
        options.run, score_events(_events(spark, options))
    )


def _rescore_month(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute and overwrite one month of the score history."""
    month_scores = month_end_scores(_events(spark, options), options.month)
    write_history(month_scores, f"{options.output}/history")


def _fit_scaler(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit the score scaler on a ledger and save it to <output>/scale."""
    population = Population.of(wallet_features(_events(spark, options)))
    population.scale.save(spark, f"{options.output}/scale")


def _score_with_scaler(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a ledger with a saved scaler, so that scores are comparable across runs."""
    scaler = ScoreScale.load(spark, options.saved)
    scores = Population(
        checkpoint(wallet_features(_events(spark, options))), scaler
    ).scores
    publish_scores(scores, options.output, options.one_file)


def _train_liquidation_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the liquidation model on the quarter before <day> and save it to <output>/model."""
    events = _events(spark, options)
    liquidations.train_liquidation_model(events, options.day, f"{options.output}/model")


def _predict_liquidations(spark: SparkSession, options: argparse.Namespace) -> None:
    """Predict each borrower's liquidation risk for the quarter from <day> with a saved model."""
    preds = liquidations.predict_liquidations(
        _events(spark, options), options.day, options.saved
    )
    write_table(preds, f"{options.output}/result")


def _train_bot_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the bot classifier on labelled wallets and save it to <output>/model."""
    labels = read_parquet(spark, options.labels, "wallet_labels")
    wallets = bots.with_labels(
        bots.build_behaviour_features(_events(spark, options)), labels
    )
    bots.train_bot_classifier(wallets, f"{options.output}/model")


def _predict_bots(spark: SparkSession, options: argparse.Namespace) -> None:
    """Predict each wallet's probability of being a bot with a saved model."""
    preds = bots.predict_bots(
        bots.build_behaviour_features(_events(spark, options)), options.saved
    )
    write_table(preds.select("wallet", "probability"), f"{options.output}/result")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on a landing directory of Parquet files."""
    job_cls, table = _TABLE_STREAMS[options.job]
    stream = stream_parquet(spark, options.input, table, options.files_per_batch)
    job_cls(spark, options.output).start(stream, options.every).awaitTermination()


def _stream_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load ledger JSON files into a table as they arrive."""
    stream = stream_ledger_files(spark, options.input, options.files_per_batch)
    LedgerFileLoader(spark, options.output).start(
        stream, options.every
    ).awaitTermination()


def _stream_feeds(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the listed wallets' feed ledger as explorer responses arrive."""
    wallet_list = read_wallet_list(spark, options.wallets)
    stream = stream_parquet(
        spark, options.input, "explorer_responses", options.files_per_batch
    )
    job = FeedLedgerStream(spark, options.output, wallet_list, _rules(options))
    job.start(stream, options.every).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query and write its rows as Parquet to <output>/result."""
    query = QUERIES[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = {"output_dir": options.output} if "output_dir" in query_params else {}
    if options.cutoff:
        if "cutoff" not in query_params:
            raise SystemExit(f"{options.name} takes no --cutoff")
        kwargs["cutoff"] = options.cutoff
    write_table(query(spark, options.data, **kwargs), f"{options.output}/result")


_STREAM_OPTIONS = ("--every", "--files-per-batch")
_COMMANDS = {
    "score-files": (
        _score_files,
        "input",
        "output",
        "--lines",
        "--one-file",
        "--strict",
    ),
    "audit-files": (_audit_files, "input", "output"),
    "score-feeds": (
        _score_feeds,
        "wallets",
        "responses",
        "output",
        "--corrected",
        "--one-file",
    ),
    "export-feeds": (
        _export_feeds,
        "wallets",
        "responses",
        "output",
        "--corrected",
        "--one-file",
    ),
    "ingest-feeds": (
        _ingest_feeds,
        "wallets",
        "responses",
        "output",
        "--batches",
        "--corrected",
    ),
    "validate": (_validate, "ledger", "output", "--strict"),
    "merge-exports": (_merge_exports, "ledger", "exports", "output", "--run"),
    "refresh-features": (_refresh_features, "ledger", "output", "--run"),
    "publish-scores": (_publish_scores, "ledger", "output", "--run"),
    "rescore-month": (_rescore_month, "ledger", "output", "--month"),
    "save-scale": (_fit_scaler, "ledger", "output"),
    "score-on-scale": (_score_with_scaler, "saved", "ledger", "output", "--one-file"),
    "train-liquidations": (_train_liquidation_model, "ledger", "day", "output"),
    "predict-liquidations": (_predict_liquidations, "saved", "ledger", "day", "output"),
    "train-bots": (_train_bot_model, "ledger", "labels", "output"),
    "predict-bots": (_predict_bots, "saved", "ledger", "output"),
    "stream": (_run_stream, "job", "input", "output", *_STREAM_OPTIONS),
    "stream-files": (_stream_files, "input", "output", *_STREAM_OPTIONS),
    "stream-feeds": (
        _stream_feeds,
        "wallets",
        "input",
        "output",
        "--corrected",
        *_STREAM_OPTIONS,
    ),
    "query": (_run_query, "name", "data", "output", "--cutoff"),
}


def _format_choices(choices: Mapping[str, object]) -> str:
    """Format help text that lists each choice with the first line of its docstring."""
    summaries = {
        name: inspect.getdoc(choice).splitlines()[0] for name, choice in choices.items()
    }
    return "\n".join(
        f"  {name:27}{summary}" for name, summary in sorted(summaries.items())
    )


def _build_parser() -> argparse.ArgumentParser:
    epilogs = {
        "query": _format_choices(QUERIES),
        "stream": _format_choices(
            {name: job for name, (job, _) in _TABLE_STREAMS.items()}
        ),
    }
    parser = argparse.ArgumentParser(
        prog="ledger_risk", description="Wallet credit scoring."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilogs.get(name),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.handler(SparkSession.getActiveSession() or build_session(), options)
