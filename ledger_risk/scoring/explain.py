"""Score explainability: feature correlations, per-wallet reason codes and feature ablation."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit, posexplode

from ledger_risk.functions.numbers import sql_double
from ledger_risk.functions.scores import (
    CONSTANT_RANGE_TOLERANCE,
    MAX_SCORE,
    score_band,
    weighted_sum_sql,
)
from ledger_risk.operators.moments import compute_column_moments, standardize
from ledger_risk.scoring.scale import RAW_SCORE, Population, rescale_within_groups

# Effects smaller than this are treated as floating-point noise and not reported as reasons.
_MIN_EFFECT = 1e-9


def feature_correlations(population: Population) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and score; null if one is constant."""
    signals = sorted([*population.scale.weights, "credit_score"])
    # Scaling preserves correlations and prevents overflow when squaring 78-digit amounts.
    standardized = standardize(population.normalized, signals)
    pair_exprs = [
        f"'{a}', '{b}', sum({a} * {b}) / count(*)" for a, b in combinations(signals, 2)
    ]
    return standardized.selectExpr(
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (signal_a, signal_b, correlation)"
    )


def score_reasons(population: Population, top_n: int = 3) -> DataFrame:
    """Return the features that cost each wallet the most `points` relative to the mean."""
    weights = population.scale.weights
    moments = compute_column_moments(population.normalized, list(weights))
    effect_exprs = [
        f"struct(({name} - {sql_double(moments[name].mean)}) * {sql_double(weight)} AS effect,"
        f" '{name}' AS feature)"
        for name, weight in weights.items()
    ]
    lowest_effects = expr(
        f"slice(sort_array(array({', '.join(effect_exprs)})), 1, {top_n})"
    )
    raw_min, raw_max = population.scale.ranges.get(RAW_SCORE, (0.0, 0.0))
    return (
        population.normalized.select(
            "wallet", posexplode(lowest_effects).alias("index", "reason")
        )
        .filter(
            (col("reason.effect") < -_MIN_EFFECT)
            & lit(raw_max - raw_min >= CONSTANT_RANGE_TOLERANCE)
        )
        .select(
            "wallet",
            (col("index") + 1).alias("reason_rank"),
            "reason.feature",
            (col("reason.effect") * MAX_SCORE / (raw_max - raw_min)).alias("points"),
        )
    )


def feature_ablation(population: Population) -> DataFrame:
    """Measure score and band changes when all wallets are rescored without each feature."""
    weights = population.scale.weights
    normalized_cols = {name: name for name in weights}
    # Replace each feature column with the raw score computed without that feature.
    raw_scores = population.normalized.selectExpr(
        "credit_score AS full_score",
        *(
            f"{weighted_sum_sql(normalized_cols, {**weights, name: 0.0})} AS {name}"
            for name in weights
        ),
    )
    ablated_scores = raw_scores.unpivot(
        "full_score", list(weights), "feature", RAW_SCORE
    )
    score = col("credit_score")
    full_score = col("full_score")
    shift = F.abs(score - full_score)
    return (
        rescale_within_groups(ablated_scores, ["feature"])
        .groupBy("feature")
        .agg(
            avg(shift).alias("mean_shift"),
            F.max(shift).alias("max_shift"),
            count_if(score_band(score) != score_band(full_score)).alias("band_changes"),
        )
    )
