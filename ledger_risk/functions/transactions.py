"""Column expressions that derive transaction fields from the output of `explode_feed_records`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    nullif,
    when,
)

from ledger_risk.functions.numbers import from_base_units
from ledger_risk.functions.text import contains_any, lower_or_empty
from ledger_risk.rules import (
    CALL,
    CALL_ACTIONS,
    DEFAULT_RULES,
    DEPOSIT_KEYWORDS,
    TRANSFER,
    WITHDRAWAL_KEYWORDS,
    FeedRules,
)

UNMATCHED_CALL = "contract_interaction"

# The value of a contract call is denominated in the chain's native asset.
NATIVE_ASSET = "ETH"
NATIVE_DECIMALS = 18


def is_call() -> Column:
    """Return whether the record is a contract call."""
    return col("kind") == CALL


def is_transfer() -> Column:
    """Return whether the record is a token transfer."""
    return col("kind") == TRANSFER


def number_or_zero(column: str, data_type: str = "long") -> Column:
    """Cast a string column to a number, defaulting to 0 if it is null, empty or unparseable."""
    return coalesce(col(column).try_cast(data_type), lit(0))


def call_action(function_name: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """Classify a call by the first keyword that matches its lowercased function name."""
    matches = [
        when(function_name.contains(keyword), CALL_ACTIONS[keyword])
        for keyword in rules.call_keywords
    ]
    return coalesce(*matches, lit(UNMATCHED_CALL))


def transfer_action(function_name: Column) -> Column:
    """Classify a transfer by direction and function name. Self-transfers count as incoming."""
    is_incoming = lower_or_empty("tx_to") == col("wallet")
    is_outgoing = lower_or_empty("tx_from") == col("wallet")
    return (
        when(is_incoming & contains_any(function_name, DEPOSIT_KEYWORDS), "deposit")
        .when(is_incoming, "cToken_transfer_in")
        .when(
            is_outgoing & contains_any(function_name, WITHDRAWAL_KEYWORDS), "withdraw"
        )
        .when(is_outgoing, "cToken_transfer_out")
        .otherwise("other")
    )


def record_action(rules: FeedRules = DEFAULT_RULES) -> Column:
    """Return the lending action of a call or transfer record."""
    function_name = lower_or_empty("function_name")
    return (
        when(is_call(), call_action(function_name, rules))
        .when(is_transfer(), transfer_action(function_name))
        .otherwise("other")
    )


def token_amount() -> Column:
    """Convert the value from base units to tokens. Transfers without decimals are not scaled."""
    declared_decimals = number_or_zero("token_decimal", "int")
    decimals = when(is_call() & (declared_decimals == 0), NATIVE_DECIMALS).otherwise(
        declared_decimals
    )
    return from_base_units(number_or_zero("value_text", "double"), decimals)


def asset_symbol() -> Column:
    """Return the token symbol, or a default if it is null or empty."""
    default_symbol = when(is_call(), NATIVE_ASSET).otherwise("UNKNOWN")
    return coalesce(nullif("token_symbol", lit("")), default_symbol)


def pool_id() -> Column:
    """Return the contract address, falling back to the recipient only if it is null."""
    return coalesce("contract_address", "tx_to", lit(""))


def record_id() -> Column:
    """Return a deterministic ID for a wallet's transaction, as a 32-character MD5 hex digest."""
    return md5(concat_ws(":", length("wallet").cast("string"), "wallet", "tx_hash"))


def log_id(action: Column) -> Column:
    """Concatenate the transaction hash and the action with an underscore."""
    return concat("tx_hash", lit("_"), action)
