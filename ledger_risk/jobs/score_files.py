"""Audit and score a folder of ledger JSON files."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from ledger_risk.functions.numbers import ledger_amount
from ledger_risk.functions.scores import band_label
from ledger_risk.functions.times import valid_seconds_or_null
from ledger_risk.ledger.events import clean_events
from ledger_risk.ledger.validation import BadAmountError
from ledger_risk.rules import DEFAULT_WEIGHTS
from ledger_risk.scoring.reports import band, score_distribution
from ledger_risk.scoring.scale import score_events
from ledger_risk.sources.csv_files import write_csv, write_scores
from ledger_risk.sources.ledger_folder import (
    ParsedFiles,
    list_ledger_files,
    parse_ledger_files,
)
from ledger_risk.sources.ledger_json import read_ledger_lines
from ledger_risk.sources.scratch import write_table

logger = logging.getLogger(__name__)


def publish_scores(
    scores: DataFrame, output_dir: str, one_file: bool = False
) -> DataFrame:
    """Write `scores` and their `distribution` as CSV; return the scores with their band label."""
    write_scores(scores, f"{output_dir}/scores", one_file)
    distribution = score_distribution(scores).coalesce(1).sortWithinPartitions("band")
    write_csv(distribution, f"{output_dir}/distribution")
    return scores.withColumn("score_range", band_label(band()))


def _parse_for_scoring(spark: SparkSession, input_dir: str) -> ParsedFiles:
    action_data = struct("action_data.amount", "action_data.asset_symbol").alias(
        "action_data"
    )
    columns = ["user_wallet", "epoch_seconds", "action", action_data]
    return parse_ledger_files(list_ledger_files(spark, input_dir), columns)


def _audit_parsed_files(parsed: ParsedFiles) -> DataFrame:
    is_bad_amount = ledger_amount(col("action_data.amount")).isNull()
    count_exprs = {
        "records": F.count("*"),
        "null_wallets": count_if(col("user_wallet").isNull()),
        "bad_times": count_if(valid_seconds_or_null(col("epoch_seconds")).isNull()),
        "bad_amounts": count_if(is_bad_amount),
    }
    file_stats = parsed.records.groupBy("file_path").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min(when(is_bad_amount, col("pos"))).alias("first_bad_pos"),
    )
    return (
        parsed.files.drop("size")
        .join(file_stats, "file_path", "left")
        .fillna(0, list(count_exprs))
    )


def audit_ledger_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return data quality metrics for each file, including whether it is well-formed (`is_sound`).

    Among a well-formed file's `records`, `null_wallets` counts those that scoring drops,
    `bad_times` those without a valid timestamp, and `bad_amounts` those excluded from amount
    totals. `first_bad_pos` is the position of the first record with a bad amount.
    """
    return _audit_parsed_files(_parse_for_scoring(spark, input_dir))


def _report_bad_amounts(count: int, strict: bool) -> None:
    if count and strict:
        raise BadAmountError(f"{count} records have an unreadable amount")
    if count:
        logger.warning(
            "%d records have an unreadable amount, which adds to no total", count
        )


def score_ledger_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    one_file: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Score the wallets from all files in `input_dir` as one population and publish the result.

    Files that are not a single complete JSON array of objects are skipped and listed in
    `<output_dir>/unsound_files`. The `audit_ledger_folder` report is written to
    `<output_dir>/audit`.

    Raises:
        BadAmountError: In `strict` mode, if an amount is unparseable. No scores are published.
    """
    parsed = _parse_for_scoring(spark, input_dir)
    audit = write_table(_audit_parsed_files(parsed), f"{output_dir}/audit")
    write_csv(
        audit.filter("NOT is_sound").select("file_path"), f"{output_dir}/unsound_files"
    )
    skipped_count, bad_amount_count = audit.selectExpr(
        "count_if(NOT is_sound)", "sum(bad_amounts)"
    ).first()
    if skipped_count:
        logger.warning(
            "Skipped %d unsound files; see %s/unsound_files", skipped_count, output_dir
        )
    _report_bad_amounts(bad_amount_count, strict)
    return publish_scores(
        score_events(clean_events(parsed.records), weights), output_dir, one_file
    )


def score_ledger_lines(
    spark: SparkSession,
    path: str,
    output_dir: str,
    one_file: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Like `score_ledger_folder` for JSON Lines; corrupt lines go to `<output_dir>/damaged_lines`."""
    records, corrupt_lines = read_ledger_lines(spark, path)
    if skipped_count := write_table(
        corrupt_lines, f"{output_dir}/damaged_lines"
    ).count():
        logger.warning(
            "Skipped %d damaged lines; see %s/damaged_lines", skipped_count, output_dir
        )
    is_bad_amount = ledger_amount(col("action_data.amount")).isNull()
    _report_bad_amounts(records.filter(is_bad_amount).count(), strict)
    return publish_scores(score_events(clean_events(records)), output_dir, one_file)
