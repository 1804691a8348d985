"""Skew-resistant running aggregates per key.

A plain `Window.partitionBy(key)` sorts all rows of a key in a single task. Here the rows are
range-partitioned on `(key, order)`, so that a hot key is split into many slices. Windows run within
a slice, and a small carry-over table supplies each key's aggregates from earlier slices. The rows
are shuffled once, and only those of the few split keys are read again for their totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ledger_risk.session import get_shuffle_partitions
from ledger_risk.sources.scratch import checkpoint

_KEY = "_key"
_PLACE = "_place"
_ORIGIN = "_origin"
_CUTS, _SLICE, _TASK = "_cuts", "_slice", "_task"

# Slice ID for keys that are not split.
_UNSPLIT = -1

# Sampling only determines the slice boundaries; it does not affect results.
_SAMPLES_PER_TASK = 32


@dataclass(frozen=True)
class Running:
    """A running aggregate, with a `combine` function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before_row(self) -> "Running":
        """Return the same aggregate with the current row excluded from the window frame."""
        return replace(self, last_row=-1)


def running_sum(value: Column | str) -> Running:
    """Return a cumulative sum, which is 0 until the first non-null value."""
    return Running(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_min(value: Column | str) -> Running:
    """Return a cumulative minimum that ignores nulls."""
    return Running(value, F.min, least)


def running_max(value: Column | str) -> Running:
    """Return a cumulative maximum that ignores nulls.

    For structs whose leading fields are the sort columns, this is the latest value.
    """
    return Running(value, F.max, greatest)


def _compute_slice_boundaries(keyed: DataFrame, num_partitions: int) -> DataFrame:
    """Return a sorted list of boundaries per key that divide the rows about evenly.

    There are fewer than `num_partitions` boundaries in total.
    """
    fraction = min(_SAMPLES_PER_TASK * num_partitions / max(keyed.count(), 1), 1.0)
    sample = keyed.select(_KEY, _PLACE).sample(fraction, seed=0)
    sorted_sample = sample.agg(
        sort_array(collect_list(struct(_KEY, _PLACE))).alias("sample")
    )
    quantiles = f"transform(sequence(1, {num_partitions}), n -> get(sample, int(n / {num_partitions} * size(sample))))"
    boundaries = sorted_sample.selectExpr(
        f"inline(array_compact({quantiles}))"
    ).groupBy(_KEY)
    return checkpoint(boundaries.agg(sort_array(collect_list(_PLACE)).alias(_CUTS)))


def _with_slice(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add the slice ID: the number of boundaries at or before each row, found by binary search."""
    df = df.withColumn(_SLICE, lit(0))
    for bit in reversed(range(num_partitions.bit_length())):
        candidate = f"{_SLICE} + {1 << bit}"
        reaches_boundary = f"get({_CUTS}, {candidate} - 1) <= {_PLACE}"
        df = df.withColumn(
            _SLICE, expr(f"if({reaches_boundary}, {candidate}, {_SLICE})")
        )
    df = df.withColumn(_SLICE, expr(f"if({_CUTS} IS NULL, {_UNSPLIT}, {_SLICE})"))
    # When tracing a join key or pushing down a filter, the optimiser would inline each step three
    # times into the next. The generator acts as an optimisation barrier.
    return df.withColumn(_SLICE, explode(array(_SLICE)))


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending `order` within `keys`, split into slices for running aggregates.

    `sliced` and `placed` hold the same rows, but `placed` is repartitioned so that each slice is in
    one partition. Window functions need that; per-slice totals do not.
    """

    sliced: DataFrame
    placed: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedRows":
        """Split `df` into slices.

        Ties are ordered arbitrarily, and aggregates do not carry over between slices of a null key.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        # Break ties by source partition ID, so that even exact duplicates can be split up.
        tagged = checkpoint(df.withColumn(_ORIGIN, spark_partition_id()))
        keyed = tagged.withColumns(
            {_KEY: struct(*keys), _PLACE: struct(*order, _ORIGIN)}
        )
        with_boundaries = keyed.join(
            broadcast(_compute_slice_boundaries(keyed, num_partitions)), _KEY, "left"
        )
        sliced = _with_slice(with_boundaries, num_partitions).select(
            *df.columns, _SLICE
        )
        # Hash partitioning would send several slices of a hot key to the same partition.
        partition_id = pmod(
            F.hash(*keys) + col(_SLICE).cast("long"), lit(num_partitions)
        )
        sliced = sliced.withColumn(_TASK, partition_id.cast("int"))
        return cls(sliced, sliced.repartitionById(num_partitions, _TASK), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with all running aggregate columns added so far."""
        return self.sliced.drop(_SLICE, _TASK)

    def running(self, **measures: Running) -> "OrderedRows":
        """Add one running aggregate column per measure."""
        slice_window = Window.partitionBy(_TASK, *self.keys, _SLICE).orderBy(
            *self.order
        )
        columns = {}
        for name, measure in measures.items():
            frame = slice_window.rowsBetween(
                Window.unboundedPreceding, measure.last_row
            )
            slice_aggregate = measure.aggregate(measure.value).over(frame)
            columns[name] = measure.combine(col(f"_carried.{name}"), slice_aggregate)
        # Safe to broadcast: at most one row per boundary, so fewer rows than partitions.
        carry_over = broadcast(checkpoint(self._carried(measures)))
        joined = self.placed.join(carry_over, [*self.keys, _SLICE], "left")
        result = joined.withColumns(columns).drop("_carried")
        return replace(self, sliced=result, placed=result)

    def _carried(self, measures: dict[str, Running]) -> DataFrame:
        """Aggregate the preceding slices for every slice of a key except its first."""
        # A filter is only pushed below the shuffle of earlier windows if it uses their partition
        # columns.
        split_key_rows = self.sliced.filter(col(_SLICE) != _UNSPLIT)
        totals = split_key_rows.groupBy(*self.keys, _SLICE).agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
        # The cast limits the precision of decimal sums so that adding them does not reduce scale.
        carry_over_columns = [
            measure.aggregate(name)
            .over(preceding)
            .cast(totals.schema[name].dataType)
            .alias(name)
            for name, measure in measures.items()
        ]
        has_preceding = count("*").over(preceding) > 0
        return totals.select(
            *self.keys,
            _SLICE,
            when(has_preceding, struct(*carry_over_columns)).alias("_carried"),
        ).filter(col("_carried").isNotNull())
