"""Score wallets from explorer feeds, either alone or combined with ledger history.

Duplicate wallet list entries multiply the partial aggregates instead of duplicating events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from ledger_risk.feeds.ledger import dedupe_listed_candidates
from ledger_risk.feeds.records import dedupe_candidate
from ledger_risk.feeds.wallets import get_listed_wallets
from ledger_risk.functions import transactions as tx
from ledger_risk.functions.times import utc_date
from ledger_risk.ledger.events import dedupe_records
from ledger_risk.rules import (
    CORRECTED_RULES,
    DEFAULT_RULES,
    LIQUIDATION,
    REDEEM,
    FeedRules,
)
from ledger_risk.scoring.features import features_from_partial_aggs, preaggregate_events
from ledger_risk.scoring.scale import Population
from ledger_risk.sources.scratch import checkpoint, scratch_table

# Maps feed action names to their ledger equivalents where the two differ.
_FEED_TO_LEDGER_ACTIONS = {"liquidate": LIQUIDATION, "withdraw": REDEEM}

_ADDITIVE_MEASURES = ("events", "timed_events", "amount")


def _preaggregate_listed_wallets(
    screened_records: DataFrame,
    wallet_list: DataFrame,
    rules: FeedRules,
    **extra_keys: Column
) -> DataFrame:
    """Deduplicate and pre-aggregate the listed wallets' transactions, keeping `times_listed`."""
    candidate = dedupe_candidate(
        tx.number_or_zero("time_text").alias("seconds"),
        lower(tx.record_action(rules)).alias("action"),
        tx.token_amount().alias("amount"),
        *(column.alias(name) for name, column in extra_keys.items()),
    )
    transactions = dedupe_listed_candidates(
        scratch_table(screened_records.select(candidate)), wallet_list
    )
    events = transactions.withColumn("event_date", utc_date(col("seconds")))
    return preaggregate_events(events, ["wallet", "times_listed", *extra_keys])


def _compute_features_with_rules(
    rules: FeedRules, partial_aggs: DataFrame
) -> DataFrame:
    if rules.count_every_listing:
        weighted_measures = {
            name: col(name) * col("times_listed") for name in _ADDITIVE_MEASURES
        }
        partial_aggs = partial_aggs.withColumns(weighted_measures)
    return features_from_partial_aggs(
        partial_aggs, liquidation_actions=rules.liquidation_actions
    )


def compute_feed_features(
    screened_records: DataFrame,
    wallet_list: DataFrame,
    rules: FeedRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute features from feed records, matching `wallet_features` on `build_ledger`."""
    return _compute_features_with_rules(
        rules, _preaggregate_listed_wallets(screened_records, wallet_list, rules)
    )


def compare_corrected_scores(
    screened_records: DataFrame, wallet_list: DataFrame
) -> DataFrame:
    """Return each wallet's score under the corrected and default rules, and the difference."""
    corrected_action = lower(tx.record_action(CORRECTED_RULES))
    partial_aggs = checkpoint(
        _preaggregate_listed_wallets(
            screened_records, wallet_list, DEFAULT_RULES, correction=corrected_action
        )
    )
    corrected_aggs = partial_aggs.withColumn("action", col("correction"))
    corrected_scores = Population.of(
        _compute_features_with_rules(CORRECTED_RULES, corrected_aggs)
    ).scores
    default_scores = Population.of(
        _compute_features_with_rules(DEFAULT_RULES, partial_aggs)
    ).scores
    joined = corrected_scores.join(
        default_scores.toDF("wallet", "default_score"), "wallet"
    )
    return joined.withColumn("score_change", col("credit_score") - col("default_score"))


def listed_wallet_scores(
    wallet_list: DataFrame, ledger_scores: DataFrame, feed_scores: DataFrame
) -> DataFrame:
    """Return each listed wallet's ledger and feed scores (null if missing) and the difference."""
    return (
        get_listed_wallets(wallet_list)
        .select("wallet")
        .join(
            ledger_scores.selectExpr("wallet", "credit_score AS ledger_score"),
            "wallet",
            "left",
        )
        .join(
            feed_scores.selectExpr("wallet", "credit_score AS feed_score"),
            "wallet",
            "left",
        )
        .withColumn("score_gap", col("feed_score") - col("ledger_score"))
    )


def cross_source_scores(
    events: DataFrame, screened_records: DataFrame, wallet_list: DataFrame
) -> DataFrame:
    """Compute one score per lowercased wallet from ledger records and corrected feed events."""
    columns = [
        lower("wallet").alias("wallet"),
        "seconds",
        "event_date",
        "action",
        "amount",
    ]
    ledger_aggs = preaggregate_events(dedupe_records(events, *columns))
    feed_aggs = _preaggregate_listed_wallets(
        screened_records, wallet_list, CORRECTED_RULES
    ).drop("times_listed")
    combined = ledger_aggs.selectExpr(
        "*", "events AS ledger_rows", "0 AS feed_rows"
    ).unionByName(feed_aggs.selectExpr("*", "0 AS ledger_rows", "events AS feed_rows"))
    source_measures = {"ledger_rows": F.sum, "feed_rows": F.sum}
    features = features_from_partial_aggs(
        combined.replace(_FEED_TO_LEDGER_ACTIONS, subset="action"),
        extra=source_measures,
    )
    return Population.of(features).scored.select(
        "wallet", *source_measures, "credit_score"
    )
