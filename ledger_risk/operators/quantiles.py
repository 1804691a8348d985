"""Exact order statistics, without collecting a group's values in memory as `percentile` does."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledger_risk.operators.ordered import OrderedRows, running_sum


def rank_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's distinct `value`s with their count (`copies`) and `last_position`.

    Positions are 1-based in ascending order, and each duplicate occupies its own position.
    """
    counts = df.groupBy(*keys, "value").agg(count("*").alias("copies"))
    return (
        OrderedRows.of(counts, keys, ["value"])
        .running(last_position=running_sum("copies"))
        .rows
    )


def value_at_position(position: Column) -> Column:
    """Aggregate `rank_values` output to the value at `position`, rounding fractions up."""
    return F.min(when(col("last_position") >= position, col("value")))


def exact_median(group_size: Column) -> Column:
    """Aggregate `rank_values` output to the middle value, or the mean of the two middle values."""
    return (
        value_at_position(group_size / 2) / 2
        + value_at_position((group_size + 1) / 2) / 2
    )
