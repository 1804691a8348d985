"""Explode responses into raw records, validate them, and deduplicate by wallet and hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from ledger_risk.feeds.responses import RECORD_KEYS
from ledger_risk.functions.text import is_missing
from ledger_risk.functions.transactions import is_call, is_transfer, number_or_zero
from ledger_risk.operators.latest import latest_per_key
from ledger_risk.rules import (
    CALL,
    CALL_FEED,
    DEFAULT_RULES,
    FEED_KINDS,
    TRANSFER,
    FeedRules,
)

KEPT = "kept"
MALFORMED = "malformed"

TRANSACTION_KEY = ("wallet", "tx_hash")
FETCH_ORDER = ("fetched_at", "response_id", "pos")
RAW_COLUMNS = ("response_id", "pos", "wallet", "kind", "fetched_at", *RECORD_KEYS)

# Minimum and maximum number of digits allowed in each numeric field.
_DIGITS = {
    "time_text": (1, 10),
    "block_text": (1, 18),
    "value_text": (1, 78),
    "token_decimal": (0, 2),
}


def _record_columns() -> list[Column]:
    kind = when(col("feed") == CALL_FEED, CALL).otherwise(TRANSFER).alias("kind")
    return [
        kind,
        *(expr(f"record.`{key}` AS {name}") for name, key in RECORD_KEYS.items()),
    ]


def explode_feed_records(parsed_responses: DataFrame) -> DataFrame:
    """Return one row of raw strings per record of either feed, with its source and position."""
    return (
        parsed_responses.filter(col("feed").isin(*FEED_KINDS))
        .select("*", posexplode("result").alias("pos", "record"))
        .select("*", *_record_columns())
        .select(*RAW_COLUMNS)
    )


def explode_feed_records_outer(parsed_responses: DataFrame) -> DataFrame:
    """Like `explode_feed_records`, but keep all responses and their columns.

    A response without records produces one row with a null `pos`.
    """
    records = when(col("feed").isin(*FEED_KINDS), col("result"))
    exploded = parsed_responses.select(
        "*", posexplode_outer(records).alias("pos", "record")
    )
    return exploded.select("*", *_record_columns()).drop("result", "record")


def validate_records(records: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Add a `verdict` column with the first rejection reason, or 'kept' for valid records."""
    is_allowed_token = coalesce(col("token_symbol").isin(*rules.tokens), lit(False))
    invalid_number_exprs = [
        f"length({name}) NOT BETWEEN {min_digits} AND {max_digits} OR {name} RLIKE '[^0-9]'"
        for name, (min_digits, max_digits) in _DIGITS.items()
    ]
    is_malformed = is_missing(col("tx_hash")) | expr(" OR ".join(invalid_number_exprs))
    in_range = number_or_zero("block_text").between(rules.first_block, rules.last_block)
    verdict = (
        when(is_transfer() & ~is_allowed_token, "foreign_token")
        .when(is_call() & is_missing(col("function_name")), "no_function")
        .when(is_malformed, MALFORMED)
        .when(~in_range, "out_of_range")
        .otherwise(KEPT)
    )
    return records.withColumn("verdict", verdict)


def get_valid_records(
    parsed_responses: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Return the records in parsed responses that pass validation."""
    validated = validate_records(explode_feed_records(parsed_responses), rules)
    return validated.filter(col("verdict") == KEPT).drop("verdict")


def malformed_records(
    parsed_responses: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Return the in-scope records that have a missing hash or an invalid numeric field."""
    validated = validate_records(explode_feed_records(parsed_responses), rules)
    return validated.filter(col("verdict") == MALFORMED).drop("verdict")


def dedupe_priority() -> Column:
    """Return the deduplication sort key, which prefers calls to transfers, then later fetches."""
    return struct(is_call().alias("is_call"), *FETCH_ORDER).alias("precedence")


def dedupe_candidate(*columns: Column | str) -> Column:
    """Build the `candidate` struct for deduplication: transaction key, `columns`, `precedence`."""
    return struct(*TRANSACTION_KEY, *columns, dedupe_priority()).alias("candidate")


def dedupe_transactions(valid_records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per wallet and hash, with the `columns` of the highest-priority record.

    `columns` are computed before the shuffle to avoid shuffling the raw strings they derive from.
    The result also includes the selected record's `precedence` and the record count in `copies`.
    """
    candidates = valid_records.select(dedupe_candidate(*columns)).select("candidate.*")
    return latest_per_key(
        candidates, TRANSACTION_KEY, ["precedence"], copies=count("*")
    )
