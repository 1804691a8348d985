"""Builders for small input tables. All addresses, hashes and amounts in the tests are synthetic."""

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledger_risk.feeds.records import get_valid_records
from ledger_risk.feeds.responses import parse_responses
from ledger_risk.ledger.events import clean_events
from ledger_risk.sources.tables import SCHEMAS

NEW_YEAR_EPOCH = 1_704_067_200
ALICE, BOB, CAROL, MARKET = ("0x" + digit * 40 for digit in "abce")

_id_counter = itertools.count(1)


def utc_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, UTC)


def _to_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_rows(path: Path, rows: Iterable[tuple | dict], table_name: str) -> None:
    """Write one Parquet file with the schema of an input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def write_data_dir(directory: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables, leaving omitted ones empty, and return the directory path."""
    for table_name in SCHEMAS:
        write_rows(
            directory / f"{table_name}.parquet", tables.get(table_name, []), table_name
        )
    return str(directory)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Timestamps are returned in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def event(
    wallet,
    seconds=NEW_YEAR_EPOCH,
    action="deposit",
    amount=1,
    asset="DAI",
    price=None,
    **columns,
):
    """Build a `ledger_events` row with a unique record ID."""
    event_id = next(_id_counter)
    amount_str = None if amount is None else str(amount)
    return {
        "record_id": f"r{event_id:07}",
        "user_wallet": wallet,
        "network": "mainnet",
        "protocol": "lend",
        "log_id": f"log{event_id}",
        "epoch_seconds": seconds,
        "block_number": event_id,
        "action": action,
        "action_data": {
            "amount": amount_str,
            "asset_symbol": asset,
            "asset_price_usd": price,
        },
        "ingested_at": utc_datetime(NEW_YEAR_EPOCH),
        **columns,
    }


def make_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of cleaned events from raw ledger rows."""
    return clean_events(make_df(spark, rows, "ledger_events"))


def make_call(tx_hash, function_name="borrow(uint256)", **keys) -> dict:
    """Build a call feed record."""
    return {"hash": tx_hash, "functionName": function_name, "to": MARKET, **keys}


def make_transfer(tx_hash, sender=MARKET, receiver=ALICE, **keys) -> dict:
    """Build a transfer feed record."""
    return {
        "hash": tx_hash,
        "from": sender,
        "to": receiver,
        "tokenSymbol": "cDAI",
        **keys,
    }


def make_response(feed, *records, address=ALICE, fetched=0, **columns) -> dict:
    """Build an `explorer_responses` row, by default a successful response containing `records`."""
    return {
        "response_id": next(_id_counter),
        "address": address,
        "feed": feed,
        "fetched_at": utc_datetime(NEW_YEAR_EPOCH + fetched),
        "http_status": 200,
        "body": json.dumps({"status": "1", "message": "OK", "result": records}),
        **columns,
    }


def make_triaged_df(spark: SparkSession, *responses: dict) -> DataFrame:
    """Create a DataFrame of parsed and classified responses."""
    return parse_responses(make_df(spark, responses, "explorer_responses"))


def make_valid_records_df(spark: SparkSession, *responses: dict) -> DataFrame:
    """Create a DataFrame of the response records that pass validation."""
    return get_valid_records(make_triaged_df(spark, *responses))


def make_wallet_list_df(spark: SparkSession, *entries: str | None) -> DataFrame:
    """Create a `wallet_list` DataFrame with one row per entry."""
    return make_df(spark, [(entry,) for entry in entries], "wallet_list")


def make_json_record(
    record_id, wallet=ALICE, action="deposit", amount="1", **keys
) -> dict:
    """Build a record for a ledger JSON file."""
    return {
        "_id": {"$oid": record_id},
        "userWallet": wallet,
        "timestamp": NEW_YEAR_EPOCH,
        "action": action,
        "actionData": {"amount": amount},
        **keys,
    }


def read_csv_lines(directory: Path) -> list[str]:
    """Return the header followed by the data lines of all CSV part files, in file name order."""
    parts = [part.read_text().splitlines() for part in sorted(directory.glob("*.csv"))]
    return parts[0][:1] + [line for part in parts for line in part[1:]]
