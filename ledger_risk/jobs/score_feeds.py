"""Build a ledger from explorer responses for a list of wallets, and score it."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, struct, when

from ledger_risk.feeds import records
from ledger_risk.feeds.ledger import (
    dedupe_listed_candidates,
    to_ledger,
    transaction_columns,
)
from ledger_risk.feeds.responses import failed_responses, has_failed, parse_responses
from ledger_risk.feeds.wallets import validate_wallet_entries
from ledger_risk.ledger.events import clean_events
from ledger_risk.rules import DEFAULT_RULES, FeedRules
from ledger_risk.scoring.features import wallet_features
from ledger_risk.scoring.scale import Population
from ledger_risk.sources.csv_files import read_wallet_list, write_scores
from ledger_risk.sources.filesystem import create_folder
from ledger_risk.sources.ledger_json import write_ledger_arrays, write_ledger_lines
from ledger_risk.sources.scratch import Workspace, write_table

logger = logging.getLogger(__name__)


def _write_reports(output_dir: str, **reports: DataFrame) -> None:
    """Write each report to `<output_dir>/<name>` and log a warning if it is not empty."""
    for name, report in reports.items():
        observation = Observation()
        write_table(
            report.observe(observation, count("*").alias("rows")),
            f"{output_dir}/{name}",
        )
        if row_count := observation.get.get("rows"):
            logger.warning(
                "%d %s; see %s/%s", row_count, name.replace("_", " "), output_dir, name
            )


def _parse_and_classify(responses: DataFrame, rules: FeedRules) -> DataFrame:
    """Parse responses in one pass into `failure`, `malformed` and `candidate` struct columns."""
    parsed_responses = parse_responses(responses)
    validated = records.validate_records(
        records.explode_feed_records_outer(parsed_responses), rules
    )
    validation_status = when(col("pos").isNotNull(), col("verdict"))
    categories = {
        "failure": (has_failed(), struct(*failed_responses(parsed_responses).columns)),
        "malformed": (
            validation_status == records.MALFORMED,
            struct(*records.RAW_COLUMNS),
        ),
        "candidate": (
            validation_status == records.KEPT,
            records.dedupe_candidate(*transaction_columns(rules)),
        ),
    }
    return validated.select(
        *(when(*when_args).alias(name) for name, when_args in categories.items())
    )


def _build_ledger_with_reports(
    wallet_list: DataFrame,
    responses: DataFrame,
    output_dir: str,
    rules: FeedRules,
    workspace: Workspace,
) -> DataFrame:
    classified = workspace.store(_parse_and_classify(responses, rules))
    _write_reports(
        output_dir,
        skipped_addresses=validate_wallet_entries(wallet_list).filter("NOT is_valid"),
        failed_responses=classified.filter("failure IS NOT NULL").select("failure.*"),
        malformed_records=classified.filter("malformed IS NOT NULL").select(
            "malformed.*"
        ),
    )
    return to_ledger(dedupe_listed_candidates(classified, wallet_list), rules)


def write_feed_ledger(
    wallet_list: DataFrame,
    responses: DataFrame,
    output_dir: str,
    rules: FeedRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the ledger for the listed wallets to `<output_dir>/ledger` and read it back.

    Invalid input does not fail the job. It is reported in `skipped_addresses`, `failed_responses`
    and `malformed_records` under `output_dir`.
    """
    with Workspace(responses.sparkSession) as workspace:
        ledger = _build_ledger_with_reports(
            wallet_list, responses, output_dir, rules, workspace
        )
        return write_ledger_lines(ledger, f"{output_dir}/ledger")


def export_feed_ledger(
    wallet_list: DataFrame,
    responses: DataFrame,
    output_dir: str,
    rules: FeedRules = DEFAULT_RULES,
    one_file: bool = False,
) -> str:
    """Like `write_feed_ledger`, but write JSON array files for the file-based ledger jobs.

    Returns:
        The path of the export directory, which has no files if there are no transactions.
    """
    export_dir = f"{output_dir}/ledger_files"
    with Workspace(responses.sparkSession) as workspace:
        ledger = _build_ledger_with_reports(
            wallet_list, responses, output_dir, rules, workspace
        )
        write_ledger_arrays(ledger, export_dir, one_file)
    create_folder(responses.sparkSession, export_dir)
    return export_dir


def score_feeds(
    wallet_csv: str,
    responses: DataFrame,
    output_dir: str,
    rules: FeedRules = DEFAULT_RULES,
    one_file: bool = False,
) -> DataFrame:
    """Run `write_feed_ledger` for a wallet CSV, score the ledger and write `scores` as CSV."""
    wallet_list = read_wallet_list(responses.sparkSession, wallet_csv)
    events = clean_events(write_feed_ledger(wallet_list, responses, output_dir, rules))
    features = wallet_features(events, liquidation_actions=rules.liquidation_actions)
    scores = Population.of(features).scores
    write_scores(scores, f"{output_dir}/scores", one_file)
    return scores
