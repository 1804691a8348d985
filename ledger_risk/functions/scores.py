"""Expressions for score scaling, weighting, bands and cohorts.

Formulas that span all features are built as SQL strings. Building them with Column operators takes
thousands of Py4J calls, which is slower than scoring a small ledger.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import ceil, concat, greatest, lit, rint, when

from ledger_risk.functions.numbers import sql_double

MAX_SCORE = 1000
BAND_WIDTH = 100
BAND_COUNT = MAX_SCORE // BAND_WIDTH

# Inclusive thresholds for the low and high cohorts.
LOW_SCORE = 200
HIGH_SCORE = 800

# A range below ten machine epsilons is floating-point noise, so its values count as constant.
CONSTANT_RANGE_TOLERANCE = 2.2e-15


def min_max_scale_sql(value: str, low: str, high: str) -> str:
    """Return SQL that scales `low`..`high` to 0..1 with clipping; a constant range maps to 0.

    Spark ML's `MinMaxScaler` is not used because it maps a constant column to 0.5.
    """
    span = f"({high} - {low})"
    above_low = f"{span} >= {CONSTANT_RANGE_TOLERANCE} AND {value} > {low}"
    return f"if({above_low}, least(({value} - {low}) / {span}, 1), 0)"


def weighted_sum_sql(values: Mapping[str, str], weights: Mapping[str, float]) -> str:
    """Return SQL for the weighted sum of `values`, matched by name, in the order of `weights`."""
    terms = [
        f"{values[name]} * {sql_double(weight)}" for name, weight in weights.items()
    ]
    return f"({' + '.join(terms)})"


def to_points(fraction: Column) -> Column:
    """Convert a fraction in 0..1 to an integer score, rounding half to even."""
    return rint(fraction * MAX_SCORE).cast("int")


def score_band(score: Column) -> Column:
    """Bucket a score into a band: 1 for 0-100, 2 for 101-200, and so on; null if out of range."""
    band = greatest(ceil(score / BAND_WIDTH), lit(1))
    return when(score.between(0, MAX_SCORE), band.cast("int"))


def band_label(band: Column) -> Column:
    """Return the label of a band: '0-100', '101-200', and so on."""
    lower_bound = when(band == 1, 0).otherwise((band - 1) * BAND_WIDTH + 1)
    return concat(
        lower_bound.cast("string"), lit("-"), (band * BAND_WIDTH).cast("string")
    )


def score_cohort(score: Column, low: int = LOW_SCORE, high: int = HIGH_SCORE) -> Column:
    """Return 'low' for scores <= `low`, 'high' for scores >= `high`, and 'middle' otherwise."""
    return when(score <= low, "low").when(score >= high, "high").otherwise("middle")
