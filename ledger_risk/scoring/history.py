"""Month-end score snapshots and wallet migration between score bands."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    lag,
    last_day,
    lead,
    lit,
)

from ledger_risk.functions.scores import score_band
from ledger_risk.ledger.events import filter_timed_events
from ledger_risk.scoring.features import (
    PARTIAL_AGG_MEASURES,
    features_from_totals,
    preaggregate_events,
    wallet_features,
    with_new_days,
)
from ledger_risk.scoring.scale import Population, score_within_groups
from ledger_risk.sources.filesystem import Draft, create_folder, list_names
from ledger_risk.sources.scratch import checkpoint

_HISTORY_SCHEMA = (
    "month_start date, wallet string, credit_score int, num_actions bigint"
)
_HISTORY_COLUMNS = ("month_start", "wallet", "credit_score", "num_actions")


def _collect_distinct_months(df: DataFrame) -> list[date]:
    """Collect the sorted distinct months. Valid event times span fewer than 4,000 months."""
    return sorted(month for (month,) in df.select("month_start").distinct().collect())


def _cumulative_totals_by_month(partial_aggs: DataFrame) -> DataFrame:
    """Compute monthly running totals per wallet and action, forward-filling inactive months."""
    months = _collect_distinct_months(partial_aggs)
    calendar = lit(months).cast("array<date>")
    cumulative_window = Window.partitionBy("wallet", "action").orderBy("month_start")
    position = array_position(calendar, col("month_start"))
    next_position = lead(position, default=len(months) + 1).over(cumulative_window)
    measures = {**PARTIAL_AGG_MEASURES, "new_days": F.sum}
    totals = with_new_days(partial_aggs).select(
        "wallet",
        "action",
        F.slice(calendar, position, next_position - position).alias("months"),
        *(
            agg_fn(name).over(cumulative_window).alias(name)
            for name, agg_fn in measures.items()
        ),
    )
    return totals.withColumn("month_start", explode("months"))


def compute_score_history(events: DataFrame) -> DataFrame:
    """Compute each wallet's month-end score for every month with events, in a single scan.

    Each month is scaled over the wallets seen up to that point, so later events never change it.
    """
    totals = _cumulative_totals_by_month(
        checkpoint(preaggregate_events(filter_timed_events(events)))
    )
    features = checkpoint(features_from_totals(totals, ["wallet", "month_start"]))
    return score_within_groups(features, ["month_start"]).select(*_HISTORY_COLUMNS)


def month_end_scores(events: DataFrame, month: date) -> DataFrame:
    """Compute the `compute_score_history` rows for the month containing the given date."""
    month_start = lit(month.replace(day=1))
    events_to_date = events.filter(col("event_date") <= last_day(month_start))
    scored = Population.of(wallet_features(events_to_date)).scored
    return scored.withColumn("month_start", month_start).select(*_HISTORY_COLUMNS)


def write_history(history: DataFrame, path: str) -> None:
    """Write scores partitioned by month, overwriting only the partitions present in `history`.

    Existing partitions stay in place until all the new ones have been staged.
    """
    spark = history.sparkSession
    with Draft(spark, path) as staging:
        history.write.partitionBy("month_start").parquet(staging.path)
        create_folder(spark, path)
        for name in list_names(spark, staging.path):
            if name.startswith("month_start="):
                staging.publish(name)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the score history written by `write_history`."""
    return spark.read.schema(_HISTORY_SCHEMA).parquet(path).select(*_HISTORY_COLUMNS)


def band_migration(history: DataFrame) -> DataFrame:
    """Count wallet transitions between bands per month; `from_band` is 0 for new wallets."""
    band = score_band(col("credit_score"))
    previous_band = lag(band, default=0).over(
        Window.partitionBy("wallet").orderBy("month_start")
    )
    transitions = history.select(
        "month_start", previous_band.alias("from_band"), band.alias("to_band")
    )
    counts = transitions.groupBy(*transitions.columns).agg(count("*").alias("wallets"))
    from_band_total = F.sum("wallets").over(
        Window.partitionBy("month_start", "from_band")
    )
    return counts.withColumn("share", col("wallets") / from_band_total)
