"""Queries for score reporting, explainability and validation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.ledger.debt import get_open_debts
from ledger_risk.ledger.prices import get_latest_prices
from ledger_risk.plans.inputs import DEFAULT_CUTOFF, load_events, load_population
from ledger_risk.scoring import backtest, explain, history, reports, stability, vintages
from ledger_risk.sources.tables import read_table


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wallets in each of the ten score bands."""
    return reports.score_distribution(load_population(spark, data_dir).scores)


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's score band and its rank in the whole population."""
    return reports.rank_wallets(load_population(spark, data_dir).scores)


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean behaviour metrics for the low, middle and high score cohorts."""
    return reports.cohort_profile(load_population(spark, data_dir).scored)


def cohort_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's share of good repayers, never-liquidated and single-action wallets."""
    return reports.cohort_shares(load_population(spark, data_dir).scored)


def band_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each feature by score band."""
    return reports.band_feature_profile(load_population(spark, data_dir).scored)


def riskiest_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 lowest-scoring borrowers per asset."""
    scores = load_population(spark, data_dir).scores
    return reports.riskiest_borrowers(load_events(spark, data_dir), scores)


def debt_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open debt by score band and asset, in asset units and USD."""
    return reports.debt_by_band(
        get_open_debts(load_events(spark, data_dir)),
        load_population(spark, data_dir).scores,
        get_latest_prices(read_table(spark, data_dir, "price_quotes")),
    )


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month wallet transitions between score bands."""
    return history.band_migration(
        history.compute_score_history(load_events(spark, data_dir))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the score."""
    return explain.feature_correlations(load_population(spark, data_dir))


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that lower each wallet's score most relative to the mean."""
    return explain.score_reasons(load_population(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance by rescoring all wallets without it."""
    return explain.feature_ablation(load_population(spark, data_dir))


def score_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute borrowers' post-cutoff liquidation rate by their score band at the cutoff."""
    borrowers = backtest.build_backtest_population(load_events(spark, data_dir), cutoff)
    return backtest.liquidation_rate_by_band(borrowers)


def score_separation(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure how well the score and each feature predict post-cutoff liquidation (AUC and KS)."""
    return backtest.compute_separation_metrics(
        backtest.build_backtest_population(load_events(spark, data_dir), cutoff)
    )


def scale_setters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wallet with each feature's maximum and how much it compresses the scale."""
    return stability.find_feature_max_wallets(load_population(spark, data_dir))


def score_change_causes(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute how much of each score change since the cutoff is due to the wallet's activity."""
    baseline = load_population(spark, data_dir, ingested_before=cutoff)
    return stability.attribute_score_changes(baseline, load_population(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the score distribution."""
    return stability.score_drift(
        history.compute_score_history(load_events(spark, data_dir))
    )


def split_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that have multiple scores because of inconsistent casing in the ledger."""
    return stability.split_wallets(load_population(spark, data_dir).scored)


def loan_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time to loan closure by origination month and the borrower's pre-loan score band."""
    return vintages.loan_vintages(load_events(spark, data_dir))
