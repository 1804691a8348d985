"""As-of join: match each row to the nearest value in time, backward or forward."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from ledger_risk.operators.ordered import OrderedRows, running_max, running_min


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    ahead: bool = False,
) -> DataFrame:
    """Add `value_col` from the key's last `history` entry at or before each row's `time_col`.

    `time_col` must be numeric. With `ahead`, the first entry at or after that time is used. Entries
    with equal times are ordered by ascending value. The value is null if no entry matches.

    To avoid a range join, both inputs are unioned and the nearest entry is filled along the time
    order. All columns of `df` are shuffled, so select only the required ones first.
    """
    entries = history.select(*keys, time_col, value_col).dropna()
    sort_cols = {
        "_time": -col(time_col) if ahead else col(time_col),
        "_is_row": col(value_col).isNull(),
    }
    timeline = df.unionByName(entries, allowMissingColumns=True).withColumns(sort_cols)
    entry = when(~col("_is_row"), struct(time_col, value_col))
    nearest = running_min(entry) if ahead else running_max(entry)
    filled = (
        OrderedRows.of(timeline, keys, list(sort_cols)).running(_nearest=nearest).rows
    )
    return filled.filter("_is_row").select(*df.columns, f"_nearest.{value_col}")
