"""Column means, standard deviations and cross products, each from one small-result aggregation."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ledger_risk.functions.numbers import sql_double
from ledger_risk.functions.scores import CONSTANT_RANGE_TOLERANCE


class Moments(NamedTuple):
    """The mean and the population standard deviation of a column."""

    mean: float
    deviation: float


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute each column's moments. The deviation is exactly 0 for a constant or empty column."""
    template = "array(zeroifnull(avg({0})), if(max({0}) - min({0}) >= {1}, stddev_pop({0}), 0))"
    stats = df.selectExpr(
        *(template.format(name, CONSTANT_RANGE_TOLERANCE) for name in columns)
    ).first()
    return {name: Moments(*values) for name, values in zip(columns, stats)}


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale `columns` to zero mean and unit variance; a constant column becomes null."""
    return df.withColumns(
        {
            name: expr(f"try_divide({name} - {sql_double(mean)}, {sql_double(stddev)})")
            for name, (mean, stddev) in compute_column_moments(df, columns).items()
        }
    )


def cross_products(columns: Sequence[str], weight: str = "1") -> Column:
    """Aggregate the weighted sums of pairwise column products into a flattened upper triangle."""
    pairs = zip(*np.triu_indices(len(columns)))
    sums = [
        f"zeroifnull(sum({weight} * {columns[i]} * {columns[j]}))" for i, j in pairs
    ]
    return expr(f"array({', '.join(sums)})")


def to_symmetric_matrix(triangle: Sequence[float], size: int) -> np.ndarray:
    """Expand a `cross_products` result into the full symmetric matrix."""
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = triangle
    return upper + np.triu(upper, 1).T


def linear_combination(columns: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Return the sum of each column multiplied by its coefficient."""
    terms = zip(columns, map(sql_double, coefficients), strict=True)
    return expr(" + ".join(f"{name} * {coefficient}" for name, coefficient in terms))
