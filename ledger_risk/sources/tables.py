"""Schemas and readers for the input tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from ledger_risk.session import clone_session

LEDGER_RECORD_SCHEMA = """
    record_id string, user_wallet string, network string, protocol string, tx_hash string,
    log_id string, epoch_seconds bigint, block_number bigint, action string,
    action_data struct<
        action_type: string, amount: string, asset_symbol: string,
        asset_price_usd: string, pool_id: string, user_id: string
    >
"""

SCHEMAS = {
    "ledger_events": f"{LEDGER_RECORD_SCHEMA}, ingested_at timestamp",
    "ledger_exports": "export_id bigint, file_name string, landed_at timestamp, file_text string",
    "explorer_responses": """
        response_id bigint, address string, feed string, fetched_at timestamp,
        http_status int, body string
    """,
    "wallet_list": "wallet_id string",
    "price_quotes": "asset_symbol string, quoted_at timestamp, price_usd double",
    "wallet_labels": "wallet string, is_bot boolean, labelled_at timestamp",
    "lending_markets": """
        market_address string, token_symbol string, asset_symbol string, asset_decimals int
    """,
    "weight_profiles": "profile string, feature string, weight double",
}

# The unique ID column of each table that holds raw JSON.
_JSON_TABLE_IDS = {"ledger_exports": "export_id", "explorer_responses": "response_id"}

# Shuffling raw JSON before parsing only pays off if parallelism grows by at least this factor.
_MIN_REPARTITION_GAIN = 4

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def repartition_if_unsplittable(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition by `id_col` if a few files with large row groups would leave most cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) * _MIN_REPARTITION_GAIN > cores:
        return df
    num_partitions = df.rdd.getNumPartitions()
    non_empty_partitions = df.select(spark_partition_id()).distinct()
    if (
        num_partitions <= 1
        or non_empty_partitions.count() * _MIN_REPARTITION_GAIN > cores
    ):
        return df
    return df.repartition(max(num_partitions, cores), id_col)


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of the named input table."""
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    if table in _JSON_TABLE_IDS:
        return repartition_if_unsplittable(df, _JSON_TABLE_IDS[table])
    return df


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int, **options: str | bool
) -> DataFrame:
    """Create a file stream that, unlike Spark's default, includes files modified over a week ago.

    File listing uses one task per core, where Spark would start one per file. The source keeps
    reading that setting from the session that defined it, not from the running query, so it is
    defined in a cloned session and exposed to `spark` through a global temp view.
    """
    session = clone_session(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    )
    reader = session.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    view_name = f"landing_{uuid.uuid4().hex}"
    reader.load(folder, **options).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def stream_parquet(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the named input table's schema."""
    return read_file_stream(
        spark, folder, files_per_batch, format="parquet", schema=SCHEMAS[table]
    )
