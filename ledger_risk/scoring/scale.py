"""Compute credit scores: min-max scale the features, then rescale their weighted sum to 0-1000.

Scores are relative to the scored population, so filter wallets after scoring, not before.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, struct

from ledger_risk.functions.numbers import sql_double
from ledger_risk.functions.scores import (
    CONSTANT_RANGE_TOLERANCE,
    min_max_scale_sql,
    to_points,
    weighted_sum_sql,
)
from ledger_risk.operators.lookup import lookup_join
from ledger_risk.rules import DEFAULT_WEIGHTS
from ledger_risk.scoring.features import wallet_features
from ledger_risk.sources.scratch import checkpoint, write_table

RAW_SCORE = "raw_score"

Ranges = Mapping[str, tuple[float, float]]

_SCALE_SCHEMA = pa.schema(
    {
        "feature": "string",
        "weight": "double",
        "min_value": "double",
        "max_value": "double",
    }
)


def compute_column_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Compute each column's min and max in one pass. The result is empty if `df` has no rows."""
    bounds = df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in columns)
    ).first()
    return {
        name: (float(min_value), float(max_value))
        for name, (min_value, max_value) in zip(columns, bounds)
        if min_value is not None
    }


@dataclass(frozen=True)
class ScoreScale:
    """Feature weights and fitted min-max ranges used to compute a score.

    Attributes:
        weights: The weight of each feature.
        ranges: The population's minimum and maximum of each feature and of `raw_score`.
    """

    weights: Mapping[str, float]
    ranges: Ranges

    @classmethod
    def fit(
        cls, features: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS
    ) -> "ScoreScale":
        """Fit the ranges in two passes; `features` should be materialized or checkpointed."""
        ranges = compute_column_ranges(features, list(weights))
        raw_scores = features.select(cls(weights, ranges).raw_score.alias(RAW_SCORE))
        return cls(
            weights, {**ranges, **compute_column_ranges(raw_scores, [RAW_SCORE])}
        )

    @property
    def scaled_features(self) -> list[Column]:
        """Each feature scaled to [0, 1] and aliased to its name. Out-of-range values are clipped."""
        return [expr(f"{self._scaled(name, name)} AS {name}") for name in self.weights]

    @property
    def raw_score(self) -> Column:
        """The weighted sum of the scaled features."""
        return expr(self._weighted_sum())

    @property
    def credit_score(self) -> Column:
        """The integer score from 0 to 1000."""
        return to_points(expr(self._scaled(self._weighted_sum(), RAW_SCORE)))

    def range_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted ranges as `feature`, `min_value`, `max_value` and `is_constant`."""
        is_constant = col("max_value") - col("min_value") < CONSTANT_RANGE_TOLERANCE
        fitted_df = self._as_table(spark).filter("min_value IS NOT NULL")
        return fitted_df.drop("weight").withColumn("is_constant", is_constant)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights and ranges so that later runs can score on the same scale."""
        write_table(self._as_table(spark).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoreScale":
        """Load a scale written by `save`: one row per feature and one for the raw score."""
        rows = spark.read.parquet(path).collect()
        weights = {row.feature: row.weight for row in rows if row.weight is not None}
        fitted_rows = [row for row in rows if row.min_value is not None]
        return cls(
            weights,
            {row.feature: (row.min_value, row.max_value) for row in fitted_rows},
        )

    def _scaled(self, value_sql: str, range_name: str) -> str:
        return min_max_scale_sql(
            value_sql, *map(sql_double, self.ranges.get(range_name, (0.0, 0.0)))
        )

    def _weighted_sum(self) -> str:
        return weighted_sum_sql(
            {name: self._scaled(name, name) for name in self.weights}, self.weights
        )

    def _as_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, self.weights.get(name), *self.ranges.get(name, (None, None)))
            for name in (*self.weights, RAW_SCORE)
        ]
        return spark.createDataFrame(pa.table(list(zip(*rows)), schema=_SCALE_SCHEMA))


@dataclass(frozen=True)
class Population:
    """Features and fitted scale for a set of wallets that are scored relative to each other."""

    features: DataFrame
    scale: ScoreScale

    @classmethod
    def of(
        cls, features: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS
    ) -> "Population":
        """Checkpoint `features` and fit the scale, so that the events are scanned only once."""
        checkpointed_df = checkpoint(features)
        return cls(checkpointed_df, ScoreScale.fit(checkpointed_df, weights))

    @cached_property
    def scored(self) -> DataFrame:
        """The features with a `credit_score` column added."""
        return self.features.withColumn("credit_score", self.scale.credit_score)

    @property
    def scores(self) -> DataFrame:
        """The `wallet` and `credit_score` columns."""
        return self.scored.select("wallet", "credit_score")

    @cached_property
    def normalized(self) -> DataFrame:
        """The features scaled to [0, 1], with `wallet`, `raw_score` and `credit_score`."""
        return self.features.select(
            "wallet",
            *self.scale.scaled_features,
            self.scale.raw_score.alias(RAW_SCORE),
            self.scale.credit_score.alias("credit_score"),
        )


def score_events(
    events: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return `wallet` and `credit_score` for every wallet that has events."""
    return Population.of(wallet_features(events), weights).scores


def _with_group_ranges(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    bounds = [expr(f"array(min({name}), max({name})) AS {name}") for name in columns]
    ranges = df.groupBy(*group_cols).agg(
        struct(count("*").alias("size"), *bounds).alias("group")
    )
    return lookup_join(df, ranges, group_cols)


def _group_min_max_sql(col_name: str) -> str:
    return min_max_scale_sql(col_name, f"group.{col_name}[0]", f"group.{col_name}[1]")


def rescale_within_groups(
    raw_scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Min-max scale `raw_score` to a `credit_score` from 0 to 1000 within each group."""
    return (
        _with_group_ranges(raw_scores, group_cols, [RAW_SCORE])
        .withColumn("credit_score", to_points(expr(_group_min_max_sql(RAW_SCORE))))
        .drop(RAW_SCORE, "group")
    )


def score_within_groups(
    features: DataFrame,
    group_cols: Sequence[str],
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score each group as a separate population; `features` should be materialized or checkpointed.

    Returns `group_cols`, `wallet`, `num_actions`, `population` (the group size) and `credit_score`.
    """
    raw_score_sql = weighted_sum_sql(
        {name: _group_min_max_sql(name) for name in weights}, weights
    )
    raw_scores = _with_group_ranges(features, group_cols, list(weights)).selectExpr(
        *group_cols,
        "wallet",
        "num_actions",
        "group.size AS population",
        f"{raw_score_sql} AS {RAW_SCORE}",
    )
    return rescale_within_groups(checkpoint(raw_scores), group_cols)
