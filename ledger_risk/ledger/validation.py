"""Data quality checks for the four ledger fields required for scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count, explode, size, when

from ledger_risk.functions.numbers import ledger_amount
from ledger_risk.functions.text import is_missing
from ledger_risk.functions.times import valid_seconds_or_null
from ledger_risk.sources.scratch import write_table

BAD_AMOUNT = "bad_amount"


class BadAmountError(ValueError):
    """Raised when strict validation finds non-numeric amounts."""


def find_invalid_records(ledger: DataFrame) -> DataFrame:
    """Return distinct invalid records with all columns, their `problems` and a `copies` count."""
    checks = {
        "no_wallet": is_missing(col("user_wallet")),
        "no_action": is_missing(col("action")),
        "bad_time": valid_seconds_or_null(col("epoch_seconds")).isNull(),
        BAD_AMOUNT: ledger_amount(col("action_data.amount")).isNull(),
        "repeated": col("copies") > 1,
    }
    problems = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    records = ledger.groupBy(*ledger.columns).agg(count("*").alias("copies"))
    return records.withColumn("problems", problems).filter(size("problems") > 0)


def validate_ledger(
    ledger: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write invalid records to `<output_dir>/quarantine` and return one row per failed check.

    Raises:
        BadAmountError: In `strict` mode, if any amount is invalid. The quarantine is written first.
    """
    quarantine = write_table(find_invalid_records(ledger), f"{output_dir}/quarantine")
    problems = quarantine.select(
        "record_id", explode("problems").alias("problem"), "copies"
    )
    if strict and (bad_count := problems.filter(col("problem") == BAD_AMOUNT).count()):
        raise BadAmountError(
            f"{bad_count} records have a bad amount; see {output_dir}/quarantine"
        )
    return problems
