"""Vintage analysis: loan outcomes by origination month, loan age and the borrower's prior score band."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    count_if,
    get,
    greatest,
    inline,
    lit,
    trunc,
)

from ledger_risk.functions.scores import score_band
from ledger_risk.functions.times import DAY, utc_date
from ledger_risk.ledger.debt import match_repayments
from ledger_risk.ledger.events import filter_timed_events
from ledger_risk.scoring.history import compute_score_history

AGES_IN_DAYS = (7, 30, 90, 180)

_OUTCOMES = ("repaid_loans", "liquidated_loans", "open_loans")


def _outcome_count_exprs(age_days: int, ledger_end: int) -> dict[str, Column]:
    """Build aggregate expressions that count the loans observable at `age_days` by outcome."""
    age_seconds = age_days * DAY
    is_observed = col("borrowed_at") + age_seconds <= ledger_end
    is_closed = (col("seconds_to_close") <= age_seconds).eqNullSafe(True)
    was_liquidated = col("liquidated") > 0
    conditions = (is_closed & ~was_liquidated, is_closed & was_liquidated, ~is_closed)
    return {
        name: count_if(is_observed & condition)
        for name, condition in zip(_OUTCOMES, conditions)
    }


def loan_vintages(events: DataFrame, ages: Sequence[int] = AGES_IN_DAYS) -> DataFrame:
    """Count repaid, liquidated and open loans by `vintage` month, score `band` and loan age.

    The band comes from the most recent prior month with events, and is 0 if the wallet had no score
    then. A loan is counted at an age only if the ledger covers that age. It is liquidated if it
    closed with any part liquidated, and open while any part is outstanding.
    """
    month = trunc("event_date", "month")
    month_ends = dict(
        filter_timed_events(events).groupBy(month).agg(F.max("seconds")).collect()
    )
    exprs_by_age = [
        _outcome_count_exprs(age, max(month_ends.values(), default=0)) for age in ages
    ]
    # Keep all ages in one row until the band is joined, so the aggregation and join share a shuffle.
    wallet_counts = (
        match_repayments(events)
        .withColumn("vintage", trunc(utc_date(col("borrowed_at")), "month"))
        .groupBy("wallet", "vintage")
        .agg(
            *(
                array(*(exprs[name] for exprs in exprs_by_age)).alias(name)
                for name in _OUTCOMES
            )
        )
    )
    months = lit(sorted(month_ends)).cast("array<date>")
    next_month = get(months, array_position(months, col("month_start")).cast("int"))
    bands = compute_score_history(events).select(
        "wallet",
        next_month.alias("vintage"),
        score_band(col("credit_score")).alias("band"),
    )
    total_loans = sum(F.sum(name) for name in _OUTCOMES)
    # The build side has one row per join key, so a shuffle hash join is balanced and avoids sorting.
    return (
        wallet_counts.hint("shuffle_hash")
        .join(bands, ["wallet", "vintage"], "left")
        .fillna({"band": 0})
        .withColumn("age_days", lit(list(ages)))
        .select("vintage", "band", inline(arrays_zip("age_days", *_OUTCOMES)))
        .filter(greatest(*_OUTCOMES) > 0)
        .groupBy("vintage", "band", "age_days")
        .agg(
            total_loans.alias("loans"),
            *(F.sum(name).alias(name) for name in _OUTCOMES),
            (F.sum("open_loans") / total_loans).alias("open_share"),
        )
    )
