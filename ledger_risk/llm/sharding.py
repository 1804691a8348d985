"""Stable sharding with jump consistent hashing (Lamping and Veach, 2014), in pure Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledger_risk.operators.grouped import with_group_row_numbers
from ledger_risk.sources.filesystem import replacing

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757

# Its 32-bit halves. The low half is signed so that no product with a 32-bit number overflows.
_MULTIPLIER_LOW = (_MULTIPLIER + 2**31) % 2**32 - 2**31
_MULTIPLIER_HIGH = (_MULTIPLIER - _MULTIPLIER_LOW) >> 32

# A key jumps about ln(num_shards) times. The probability of reaching this limit is below 1e-50.
_MAX_JUMPS = 128


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(lit(2**32 - 1))


def _next_state(state: Column) -> Column:
    """Compute `state * _MULTIPLIER + 1` mod 2^64 in halves, since Spark raises on overflow."""
    high = shiftrightunsigned(state, 32)
    low = _low_32_bits(state)
    next_low = low * _MULTIPLIER_LOW + 1
    next_high = (
        _low_32_bits(high * _MULTIPLIER_LOW)
        + _low_32_bits(low * _MULTIPLIER_HIGH)
        + shiftright(next_low, 32)
    )
    return shiftleft(next_high, 32).bitwiseOR(_low_32_bits(next_low))


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a well-mixed 64-bit `key` to a shard from 0 to `num_shards - 1`.

    Adding a shard moves one in `num_shards + 1` keys to the new shard and leaves the rest in place.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def build_accumulator(state: Column, shard: Column, target: Column) -> Column:
        fields = {"state": state, "shard": shard, "target": target}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(acc: Column, _: Column) -> Column:
        state = _next_state(acc["state"])
        jump_factor = float(2**31) / (shiftrightunsigned(state, 33) + 1)
        next_acc = build_accumulator(
            state, acc["target"], (acc["target"] + 1) * jump_factor
        )
        return when(acc["target"] < num_shards, next_acc).otherwise(acc)

    def extract_shard(acc: Column) -> Column:
        max_jumps_error = raise_error(lit(f"a key jumped more than {_MAX_JUMPS} times"))
        return (
            when(acc["target"] < num_shards, max_jumps_error)
            .otherwise(acc["shard"])
            .cast("int")
        )

    steps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(steps, build_accumulator(key, lit(0), lit(0)), jump, extract_shard)


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type, based on its string value. Null is a valid key."""
    key = col(key) if isinstance(key, str) else key
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, contiguous from 0.

    Slots are ordered by a hash of the key, so each shard is read in a deterministic pseudorandom
    order. Rows with the same key, including null, share a shard. For hot keys, `tie_breakers`
    names columns that order the rows and distribute them across tasks; remaining ties get
    consecutive slots. No other column is read. Empty input returns an empty result.
    """
    sharded_df = df.withColumn("shard", shard_for_key(key, num_shards))
    return with_group_row_numbers(sharded_df, "shard", [key, *tie_breakers], "slot")


def write_shards(
    df: DataFrame,
    output_dir: str,
    num_shards: int,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> None:
    """Write each shard as Parquet to `<output_dir>/shard=<number>`, using many tasks if large.

    Reading a shard's files in filename order yields its rows in `assign_shards` slot order.
    Existing contents of `output_dir` are moved aside once the new shards are complete.
    """
    sort_cols = [xxhash64(key, *tie_breakers), key, *tie_breakers]
    sorted_df = df.withColumn("shard", shard_for_key(key, num_shards)).orderBy(
        "shard", *sort_cols
    )
    with replacing(df.sparkSession, output_dir) as target:
        sorted_df.write.partitionBy("shard").parquet(target)


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that a change in the number of shards moves, from `shard` to `new_shard`."""
    shard_cols = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")
