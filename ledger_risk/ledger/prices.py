"""Enrich ledger events with USD prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_seconds

from ledger_risk.functions.numbers import is_finite, parse_number
from ledger_risk.functions.times import next_whole_second, utc_date
from ledger_risk.ledger.events import TYPED_COLUMNS
from ledger_risk.operators.asof import asof_join

_PRICING_COLUMNS = (*TYPED_COLUMNS, "action_data.asset_price_usd")


def _filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a finite, positive price. The `quote` struct sorts by time, then price."""
    price = col("price_usd")
    return quotes.filter(is_finite(price) & (price > 0)).select(
        col("asset_symbol").alias("asset"),
        next_whole_second(col("quoted_at")).alias("seconds"),
        struct("quoted_at", "price_usd").alias("quote"),
    )


def get_latest_prices(quotes: DataFrame) -> DataFrame:
    """Return the latest `price_usd` for each `asset`."""
    latest_price = F.max("quote")["price_usd"].alias("price_usd")
    return _filter_valid_quotes(quotes).groupBy("asset").agg(latest_price)


def get_closing_prices(quotes: DataFrame) -> DataFrame:
    """Return the closing `price_usd` for each `asset` and UTC `day` that has a quote."""
    day = utc_date(unix_seconds("quote.quoted_at")).alias("day")
    closing_price = F.max("quote")["price_usd"].alias("price_usd")
    return _filter_valid_quotes(quotes).groupBy("asset", day).agg(closing_price)


def _add_prices(events: DataFrame, quotes: DataFrame) -> DataFrame:
    event_price = parse_number(col("asset_price_usd"))
    has_price = (event_price > 0).eqNullSafe(True)
    event_priced = events.filter(has_price).select(
        *TYPED_COLUMNS,
        event_price.alias("price_usd"),
        lit("event").alias("price_source")
    )
    unpriced = events.filter(~has_price).select(*TYPED_COLUMNS)
    quote_priced = asof_join(
        unpriced, _filter_valid_quotes(quotes), ["asset"], "seconds", "quote"
    ).selectExpr(
        *TYPED_COLUMNS,
        "quote.price_usd",
        "if(quote IS NULL, 'none', 'quote') AS price_source"
    )
    return event_priced.unionByName(quote_priced).withColumn(
        "amount_usd", expr("amount * price_usd")
    )


def with_prices(events: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the typed event columns plus `price_usd`, `price_source` and `amount_usd`.

    Uses the event's own price if it is positive ('event'), falling back to the asset's latest quote
    as of the event time, with no staleness limit ('quote'). Otherwise the price is null ('none').
    """
    return _add_prices(events.select(*_PRICING_COLUMNS), quotes)


def dedupe_and_price_records(events: DataFrame, quotes: DataFrame) -> DataFrame:
    """Like `with_prices`, but deduplicate the records before the price lookup."""
    return _add_prices(events.select(*_PRICING_COLUMNS).distinct(), quotes)
