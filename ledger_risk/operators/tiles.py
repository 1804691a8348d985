"""Many-to-many join for keys that may be skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledger_risk.operators.grouped import with_group_aggregates
from ledger_risk.session import get_shuffle_partitions
from ledger_risk.sources.scratch import checkpoint


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1_000
) -> DataFrame:
    """Inner join two tables with the same columns, returning the structs `left` and `right`.

    Both sides are salted to split each key's pairs into tiles of about `tile_rows` rows per side,
    which are distributed across tasks. Join keys must not be null.
    """
    row = struct(*left.columns).alias("row")
    tagged_left = left.select(*keys, row, lit(True).alias("is_left"))
    combined = checkpoint(tagged_left.union(right.select(*keys, row, lit(False))))
    is_left = col("is_left")
    counted = with_group_aggregates(
        combined, keys, lefts=count_if(is_left), rights=count_if(~is_left)
    )
    matched = checkpoint(counted.filter("lefts > 0 AND rights > 0"))

    def salt_side(side: str, other_side: str) -> DataFrame:
        num_salts, other_num_salts = (
            ceil(col(f"{name}s") / tile_rows) for name in (side, other_side)
        )
        replicated = matched.filter(is_left == (side == "left")).select(
            *keys,
            col("row").alias(side),
            pmod(xxhash64("row"), num_salts).alias(f"{side}_strip"),
            explode(sequence(lit(0), other_num_salts - 1)).alias(f"{other_side}_strip"),
        )
        # Fix the partition count: AQE would coalesce tiles based on input size, not join output.
        return replicated.repartition(
            get_shuffle_partitions(left.sparkSession), *join_keys
        )

    join_keys = [*keys, "left_strip", "right_strip"]
    return (
        salt_side("left", "right")
        .join(salt_side("right", "left"), join_keys)
        .select("left", "right")
    )
