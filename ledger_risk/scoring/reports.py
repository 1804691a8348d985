"""Reports on a scored population: distributions, rankings, and band and cohort profiles."""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, zeroifnull

from ledger_risk.functions.scores import (
    BAND_COUNT,
    HIGH_SCORE,
    LOW_SCORE,
    band_label,
    score_band,
    score_cohort,
)
from ledger_risk.ledger.debt import MONEY_TYPE
from ledger_risk.ledger.events import action_is
from ledger_risk.operators.latest import top_n_per_key
from ledger_risk.operators.quantiles import exact_median, rank_values
from ledger_risk.rules import BORROW, FEATURES

GOOD_REPAY_RATIO = 0.8

# Treat ratios this close to the threshold as equal to it, so summation order has no effect.
_RATIO_TOLERANCE = 1e-9

_COHORT_MEANS = {
    "mean_liquidations": "num_liquidations",
    "mean_repay_ratio": "repay_ratio",
    "mean_entropy": "action_entropy",
    "mean_days_active": "distinct_days_active",
    "mean_gap_seconds": "avg_time_between_actions",
}


def band() -> Column:
    """Return a `band` column derived from `credit_score`."""
    return score_band(col("credit_score")).alias("band")


def all_bands(spark: SparkSession) -> DataFrame:
    """Return one row per `band`, so that reports can include empty bands."""
    return spark.range(1, BAND_COUNT + 1, numPartitions=1).selectExpr("int(id) AS band")


def score_distribution(scores: DataFrame) -> DataFrame:
    """Count the wallets in each of the ten bands, ordered by band."""
    counts = scores.groupBy(band()).count()
    return (
        all_bands(scores.sparkSession)
        .join(broadcast(counts), "band", "left")
        .select(
            "band",
            band_label(col("band")).alias("score_range"),
            zeroifnull("count").alias("wallet_count"),
        )
        .orderBy("band")
    )


def rank_wallets(scores: DataFrame) -> DataFrame:
    """Return each wallet's band, its rank, and the share of wallets that score the same or lower.

    Ranks are derived from a histogram of the 1,001 possible scores to avoid a global sort.
    """
    histogram = scores.groupBy("credit_score").count().toArrow().sort_by("credit_score")
    cumulative_histogram = histogram.append_column(
        "at_or_below", pc.cumulative_sum(histogram["count"])
    )
    total_wallets = pc.sum(histogram["count"], min_count=0).as_py()
    at_or_below = col("at_or_below")
    rank_lookup = scores.sparkSession.createDataFrame(cumulative_histogram)
    return scores.join(broadcast(rank_lookup), "credit_score").select(
        "wallet",
        "credit_score",
        band(),
        band_label(band()).alias("score_range"),
        (total_wallets - at_or_below + 1).alias("score_rank"),
        (at_or_below / total_wallets).alias("share_at_or_below"),
    )


def _compute_cohort_means(
    scored: DataFrame, low: int, high: int, metrics: dict[str, Column | str]
) -> DataFrame:
    cohorts = scored.groupBy(
        score_cohort(col("credit_score"), low, high).alias("cohort")
    )
    means = [avg(column).alias(name) for name, column in metrics.items()]
    return cohorts.agg(count("*").alias("wallets"), *means)


def cohort_profile(
    scored: DataFrame, low: int = LOW_SCORE, high: int = HIGH_SCORE
) -> DataFrame:
    """Return mean behaviour metrics for the low, middle and high score cohorts."""
    return _compute_cohort_means(scored, low, high, _COHORT_MEANS)


def cohort_shares(
    scored: DataFrame, low: int = LOW_SCORE, high: int = HIGH_SCORE
) -> DataFrame:
    """Return each cohort's share of good repayers, never-liquidated and single-action wallets."""
    conditions = {
        "share_good_repayers": col("repay_ratio") > GOOD_REPAY_RATIO + _RATIO_TOLERANCE,
        "share_never_liquidated": col("num_liquidations") == 0,
        "share_single_action": col("action_kinds") <= 1,
    }
    flags = {name: condition.cast("int") for name, condition in conditions.items()}
    return _compute_cohort_means(scored, low, high, flags)


def band_feature_profile(scored: DataFrame) -> DataFrame:
    """Compute the minimum, exact median, mean and maximum of each feature by band."""
    banded = scored.select(band(), *FEATURES)
    unpivoted = banded.unpivot("band", list(FEATURES), "feature", "value")
    band_sizes = banded.groupBy("band").agg(count("*").alias("wallets"))
    ranked = rank_values(unpivoted, ["band", "feature"]).join(
        broadcast(band_sizes), "band"
    )
    return ranked.groupBy("band", "feature", "wallets").agg(
        F.min("value").alias("min_value"),
        exact_median(col("wallets")).alias("median_value"),
        (F.sum(col("value") * col("copies")) / col("wallets")).alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def riskiest_borrowers(
    events: DataFrame, scores: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the lowest-scoring borrowers per asset, breaking ties by highest borrow count."""
    borrows = events.filter(action_is(BORROW) & col("asset").isNotNull())
    borrowers = borrows.groupBy("asset", "wallet").agg(count("*").alias("borrows"))
    order_by = ["credit_score", desc("borrows"), "wallet"]
    riskiest = top_n_per_key(
        borrowers.join(scores, "wallet"), ["asset"], order_by, top_n
    )
    return riskiest.select("asset", "place", "wallet", "credit_score", "borrows")


def debt_by_band(debts: DataFrame, scores: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate `get_open_debts` output by band and asset, valued in USD at `get_latest_prices`."""
    debt_totals = (
        debts.join(scores, "wallet")
        .groupBy(band(), "asset")
        .agg(
            count("*").alias("debtors"),
            F.sum("debt").cast(MONEY_TYPE).alias("open_debt"),
        )
    )
    debt_usd = (col("open_debt") * col("price_usd")).alias("open_debt_usd")
    return debt_totals.join(prices, "asset", "left").select(
        *debt_totals.columns, debt_usd
    )
