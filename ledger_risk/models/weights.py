"""Fit score weights to observed outcomes and calibrate scores to probabilities."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from ledger_risk.operators.moments import (
    cross_products,
    linear_combination,
    to_symmetric_matrix,
)
from ledger_risk.scoring.backtest import count_outcomes
from ledger_risk.scoring.scale import Population
from ledger_risk.sources.scratch import checkpoint

INTERCEPT = "intercept"

# Newton's method stops once the expected decrease in the objective is below this value.
_TOLERANCE = 1e-8


def _compute_log_loss(
    examples: DataFrame, terms: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, gradient and Hessian at `weights` in a single aggregation."""
    predictions = examples.withColumn(
        "margin", linear_combination(terms, weights)
    ).selectExpr(
        "*",
        "1 / (1 + exp(-margin)) AS chance",
        "greatest(margin, 0) + log1p(exp(-abs(margin))) - target * margin AS loss",
    )
    gradient_sql = ", ".join(f"sum((chance - target) * {term})" for term in terms)
    count, loss, gradient, hessian_upper = predictions.agg(
        F.count("*"),
        F.sum("loss"),
        expr(f"array({gradient_sql})"),
        cross_products(terms, "chance * (1 - chance)"),
    ).first()
    return (
        loss / count,
        np.array(gradient) / count,
        to_symmetric_matrix(hessian_upper, len(terms)) / count,
    )


def _fit_logistic(
    examples: DataFrame,
    terms: Sequence[str],
    penalties: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise the mean log loss with per-term L2 `penalties` using Newton's method.

    Spark ML divides each input by its standard deviation even with standardisation disabled, and
    stalls when one extreme outlier wallet has scaled the other values down to 1e-70.
    """
    weights = initial_weights
    step = np.zeros(len(terms))
    best_objective = np.inf
    while True:
        candidate = weights - step
        loss, gradient, hessian = _compute_log_loss(examples, terms, candidate)
        objective = loss + penalties @ candidate**2
        if objective > best_objective + _TOLERANCE:
            step = step / 2
            continue
        weights, best_objective = candidate, objective
        penalized_gradient = gradient + 2 * penalties * weights
        step = np.linalg.solve(hessian + np.diag(2 * penalties), penalized_gradient)
        if penalized_gradient @ step / 2 < _TOLERANCE:
            return weights - step


def learn_weights(borrowers: Population, penalty: float = 0.0005) -> DataFrame:
    """Fit logistic regression weights that predict which borrowers stayed solvent.

    `borrowers` comes from `build_backtest_population`. Inputs use the same scaling as the score, so
    learned and default weights are comparable. The result is empty unless both classes are present.
    """
    scale = borrowers.scale
    terms = [*scale.weights, INTERCEPT]
    examples = checkpoint(
        borrowers.features.select(
            *scale.scaled_features,
            lit(1.0).alias(INTERCEPT),
            expr("double(NOT liquidated_later) AS target"),
        )
    )
    solvent_rate = examples.agg(avg("target")).first()[0]
    has_both_classes = solvent_rate is not None and 0 < solvent_rate < 1
    weights = np.zeros(len(terms))
    if has_both_classes:
        weights[-1] = np.log(solvent_rate / (1 - solvent_rate))
        penalties = np.array([0.0 if term == INTERCEPT else penalty for term in terms])
        weights = _fit_logistic(examples, terms, penalties, weights)
    defaults = [scale.weights.get(term) for term in terms]
    table = pa.table(
        {"term": terms, "learned_weight": weights, "default_weight": defaults}
    )
    return examples.sparkSession.createDataFrame(table).filter(lit(has_both_classes))


def calibrate_scores(borrowers: Population) -> DataFrame:
    """Map each score in the backtest population to a non-increasing liquidation probability."""
    counts = count_outcomes(borrowers.scored, "credit_score")
    inputs = ["double(credit_score) AS features", "liquidated / borrowers AS label"]
    observed = checkpoint(counts.selectExpr("*", *inputs))
    model = IsotonicRegression(isotonic=False, weightCol="borrowers").fit(observed)
    return model.transform(observed).selectExpr(
        *counts.columns, "prediction AS probability"
    )
