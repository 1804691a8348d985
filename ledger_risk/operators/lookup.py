"""Skew-resistant lookup joins using broadcasting or key salting."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from ledger_risk.session import get_shuffle_partitions
from ledger_risk.sources.scratch import checkpoint

_KEY_HASH = "_key_hash"
_PIECES = "_pieces"
_TASK = "_task"

# A key is salted once it exceeds a quarter of the target rows per task.
_SLICES_PER_TASK = 4

# Hash table overhead per value, in addition to the value's own size.
_BYTES_PER_VALUE = 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _estimate_size_bytes(df: DataFrame) -> int:
    row_overhead = _BYTES_PER_VALUE * len(df.columns)
    size_expr = f"zeroifnull(sum(octet_length(string(struct(*))) + {row_overhead}))"
    return df.selectExpr(size_expr).first()[0]


def _find_hot_keys(df: DataFrame, num_partitions: int) -> DataFrame:
    """Find key hashes that need multiple salt buckets; the total bucket count bounds the result."""
    counts = checkpoint(df.groupBy(_KEY_HASH).count())
    total_rows = counts.selectExpr("zeroifnull(sum(count))").first()[0]
    bucket_size = total_rows // (num_partitions * _SLICES_PER_TASK) + 1
    num_buckets = least(ceil(col("count") / bucket_size), lit(num_partitions))
    return counts.filter(col("count") > bucket_size).select(
        _KEY_HASH, num_buckets.alias(_PIECES)
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    df, lookup_df = (
        side.withColumn(_KEY_HASH, F.hash(*keys)) for side in (df, lookup_df)
    )
    hot_keys = broadcast(_find_hot_keys(df, num_partitions))

    def repartition_by_salt(side: DataFrame, salt: Column) -> DataFrame:
        """Assign a key's salt buckets to consecutive partitions, avoiding hash collisions."""
        with_salt = (
            side.join(hot_keys, _KEY_HASH, "left")
            .fillna({_PIECES: 1})
            .withColumn(_TASK, salt)
        )
        partition_id = pmod(col(_KEY_HASH) + col(_TASK), lit(num_partitions)).cast(
            "int"
        )
        return (
            with_salt.withColumn(_TASK, partition_id)
            .drop(_KEY_HASH, _PIECES)
            .repartitionById(num_partitions, _TASK)
        )

    # Salt by input partition ID: unlike a row hash, it also spreads exact duplicates, and unlike a
    # random number, it is stable on task retry.
    salted = repartition_by_salt(df, pmod(spark_partition_id(), _PIECES))
    replicated = repartition_by_salt(
        lookup_df, explode(sequence(lit(0), col(_PIECES) - 1))
    )
    return salted.join(replicated, [*keys, _TASK], how).drop(_TASK)


def materialized_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a materialised `lookup_df` with one row per key, handling skew.

    The lookup table is broadcast if its estimated size is within the session's broadcast threshold.
    Otherwise, hot keys are salted and their lookup rows are replicated to each salt bucket. Salting
    requires an extra scan of the keys of `df`, so checkpoint it if it is expensive to compute.
    """
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            "keys must have the same types on both sides, or their hashes would differ"
        )
    if _estimate_size_bytes(lookup_df) <= _get_broadcast_threshold(
        lookup_df.sparkSession
    ):
        return df.join(broadcast(lookup_df), list(keys), how)
    return _salted_join(df, lookup_df, keys, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint `lookup_df`, then join to it with `materialized_lookup_join`."""
    return materialized_lookup_join(df, checkpoint(lookup_df), keys, how)
