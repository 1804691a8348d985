"""Skew-resistant versions of two common window operations: group aggregates and row numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ledger_risk.session import get_shuffle_partitions

# A group is considered large once it exceeds a quarter of the target rows per task.
_SLICES_PER_TASK = 4


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over all rows with the same `keys` to each row. Keys must not be null.

    Large groups use partial aggregation and a broadcast join; there are fewer than four of them per
    task. All other groups use a window. `df` is read three times, so materialise it first.
    """
    large_col = unique_column_name(df, "_large")
    salt_col = unique_column_name(df, "_salt")
    size_threshold = df.count() / (
        get_shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK
    )
    agg_struct = struct(*(agg.alias(name) for name, agg in aggregates.items()))
    groups = df.groupBy(*keys).agg(
        when(count("*") > size_threshold, agg_struct).alias(large_col)
    )
    large_groups = broadcast(groups.filter(col(large_col).isNotNull()))
    # A materialised row's position separates even exact duplicates and is stable on task retry.
    salted = df.withColumn(salt_col, monotonically_increasing_id())
    is_large = col(large_col).isNotNull()
    window = Window.partitionBy(*keys, when(is_large, col(salt_col)))
    columns = {
        name: when(is_large, col(large_col)[name]).otherwise(agg.over(window))
        for name, agg in aggregates.items()
    }
    return (
        salted.join(large_groups, list(keys), "left")
        .withColumns(columns)
        .drop(large_col, salt_col)
    )


def with_group_row_numbers(
    df: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each non-null `key` as `output_col`.

    Rows are ordered by the hash of `id_cols`, so the order is pseudo-random but deterministic; rows
    with equal `id_cols` get consecutive numbers. Each task numbers one hash range for all keys and
    adds the row count of the preceding ranges as an offset. `df` is read twice.
    """
    partition_col = unique_column_name(df, "_part")
    offset_col = unique_column_name(df, "_before")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    row_hash = xxhash64(*id_cols)
    partition_id = shiftright((shiftright(row_hash, 32) + 2**31) * num_partitions, 32)
    bucketed = df.withColumn(partition_col, partition_id.cast("int"))
    running_count = F.sum(count("*")).over(
        Window.partitionBy(key).orderBy(partition_col)
    )
    offsets = bucketed.groupBy(key, partition_col).agg(
        (running_count - count("*")).alias(offset_col)
    )
    partitioned, partitioned_offsets = (
        side.repartitionById(num_partitions, partition_col)
        for side in (bucketed, offsets)
    )
    window = Window.partitionBy(partition_col, key).orderBy(row_hash, *id_cols)
    row_number = col(offset_col) + F.row_number().over(window) - 1
    with_offsets = partitioned.join(
        partitioned_offsets.hint("shuffle_hash"), [key, partition_col]
    )
    return with_offsets.withColumn(output_col, row_number).drop(
        partition_col, offset_col
    )
