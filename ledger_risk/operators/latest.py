"""Latest-row and top-N selection per key, with map-side reduction to limit skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row in ascending `order_by` order, nulls first.

    Unlike `dropDuplicates`, this defines which row is kept. `aggregates` are computed over all rows
    of the key and added to the kept row, replacing any columns of the same name.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("winner")
    agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
    return (
        df.groupBy(*keys).agg(latest, *agg_exprs).select(*keys, "winner.*", *aggregates)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first `n` rows per key in `order_by` order, numbered from 1 in `place`.

    Spark also applies the limit before the shuffle, so a task emits at most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
