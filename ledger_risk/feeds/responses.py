"""Parse and classify raw explorer responses, and find the feeds that need to be refetched."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    max_by,
    struct,
    transform,
    when,
    window,
)

from ledger_risk.feeds.wallets import get_listed_wallets
from ledger_risk.functions.text import is_array_of_objects, parse_strict_json
from ledger_risk.operators.lookup import lookup_join
from ledger_risk.rules import FEED_KINDS
from ledger_risk.sources.scratch import checkpoint

OK = "ok"
EMPTY = "empty"
API_ERROR = "api_error"
TRANSPORT_ERROR = "transport_error"

# Values the explorer API returns on success and for an address with no activity.
_SUCCESS_STATUS = "1"
_EMPTY_MESSAGE = "No transactions found"

# Maps each raw transaction column to its JSON key.
RECORD_KEYS = {
    "tx_hash": "hash",
    "time_text": "timeStamp",
    "block_text": "blockNumber",
    "tx_from": "from",
    "tx_to": "to",
    "contract_address": "contractAddress",
    "value_text": "value",
    "token_symbol": "tokenSymbol",
    "token_decimal": "tokenDecimal",
    "function_name": "functionName",
    "call_input": "input",
    "is_error": "isError",
}

_HEADER_SCHEMA = "status string, message string"
_RESULT_SCHEMA = "array<struct<{}>>".format(
    ", ".join(f"`{key}`: string" for key in RECORD_KEYS.values())
)


def _parse_header(body: Column) -> Column:
    """Parse the body into (status, message); null if it is not a single complete JSON object."""
    return parse_strict_json(body, f"struct<{_HEADER_SCHEMA}>")


def _parse_body(body: Column) -> Column:
    """Like `_parse_header`, but also parse the records in `result`."""
    with_records = parse_strict_json(
        body, f"struct<{_HEADER_SCHEMA}, result {_RESULT_SCHEMA}>"
    )
    # Error responses put a string or another type in `result`. Only those are parsed twice.
    header = _parse_header(body)
    without_records = transform(
        array(header),
        lambda parsed: parsed.withField("result", lit(None).cast(_RESULT_SCHEMA)),
    )
    return coalesce(with_records, without_records[0])


def _classify_responses(responses: DataFrame, parsed_body: Column) -> DataFrame:
    outcome = (
        when(col("answer").isNull(), TRANSPORT_ERROR)
        .when(col("answer.status") == _SUCCESS_STATUS, OK)
        .when(col("answer.message") == _EMPTY_MESSAGE, EMPTY)
        .otherwise(API_ERROR)
    )
    payload = when(col("http_status") < 400, parsed_body)
    # The explode blocks predicate pushdown, which would reparse the body in downstream filters.
    return responses.withColumn("answer", explode(array(payload))).select(
        "response_id",
        lower("address").alias("wallet"),
        "feed",
        "fetched_at",
        outcome.alias("outcome"),
        "answer.*",
    )


def get_response_outcomes(responses: DataFrame) -> DataFrame:
    """Return the `outcome` and `message` of each response. Supports streaming input.

    The outcome is `transport_error` if no complete response was received, `ok` on success, `empty`
    if the wallet has no transactions, and `api_error` otherwise.
    """
    return _classify_responses(responses, _parse_header(col("body"))).drop("status")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Like `get_response_outcomes`, but also parse `ok` responses' records at about twice the cost.

    `result` is null for all other responses, so a truncated body never yields partial records.
    """
    result = col("result")
    has_valid_result = (col("outcome") == OK) & is_array_of_objects(result)
    classified = _classify_responses(responses, _parse_body(col("body"))).drop("status")
    return classified.withColumn("result", when(has_valid_result, result))


def has_failed() -> Column:
    """Return whether a response's outcome is an API error or a transport error."""
    return col("outcome").isin(API_ERROR, TRANSPORT_ERROR)


def failed_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the failed responses, without the `result` column."""
    return parsed_responses.filter(has_failed()).drop("result")


def compute_fetch_failure_rates(
    outcomes: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute each feed's failure rate over sliding windows. Supports streaming input."""
    counts = outcomes.groupBy(
        window("fetched_at", window_duration, slide_duration), "feed"
    ).agg(
        count("*").alias("responses"),
        count_if(col("outcome") == API_ERROR).alias("api_errors"),
        count_if(col("outcome") == TRANSPORT_ERROR).alias("transport_errors"),
    )
    return counts.selectExpr(
        "window.start AS period_start",
        "* EXCEPT (window)",
        "(api_errors + transport_errors) / responses AS failure_rate",
    )


def get_feeds_to_refetch(outcomes: DataFrame, wallet_list: DataFrame) -> DataFrame:
    """Return the feeds of listed wallets that were never fetched or whose latest request failed.

    `failures` counts the requests since the last successful one, which was made at `last_good_at`.
    """
    feed_key = ["wallet", "feed"]
    request = struct("fetched_at", "response_id").alias("request")
    attempts = checkpoint(outcomes.select(*feed_key, request, "outcome"))
    last_good = (
        attempts.filter(~has_failed())
        .groupBy(*feed_key)
        .agg(F.max("request").alias("last_good"))
    )
    feed_status = (
        lookup_join(attempts, last_good, feed_key, "left")
        .filter("last_good IS NULL OR request >= last_good")
        .groupBy(*feed_key)
        .agg(
            max_by("outcome", "request").alias("reason"),
            count_if(has_failed()).alias("failures"),
            F.max("last_good.fetched_at").alias("last_good_at"),
        )
    )
    feeds = explode(lit(list(FEED_KINDS))).alias("feed")
    expected_feeds = get_listed_wallets(wallet_list).select("wallet", feeds)
    return (
        expected_feeds.join(feed_status, feed_key, "left")
        .fillna({"reason": "never_fetched", "failures": 0})
        .filter(~col("reason").isin(OK, EMPTY))
    )
