"""Outstanding debt and FIFO repayment matching, using exact decimal arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from ledger_risk.functions.numbers import exact_quantity, sum_where
from ledger_risk.ledger.events import action_is, dedupe_records, filter_timed_events
from ledger_risk.operators.ordered import (
    OrderedRows,
    running_max,
    running_min,
    running_sum,
)
from ledger_risk.rules import BORROW, LIQUIDATION, REPAY

MONEY_TYPE = "decimal(38,8)"

# Leave headroom in intermediate results: at precision 38, Spark reduces the scale on subtraction.
_INTERMEDIATE_MONEY_TYPE = "decimal(36,8)"

_ACCOUNT_KEY = ("wallet", "asset")
_EVENT_ORDER = ("seconds", "is_payment", "record_id")


def _signed_quantity() -> Column:
    return expr("if(is_payment, -quantity, quantity)")


def _compute_running_balances(events: DataFrame) -> OrderedRows:
    """Return borrows and payments with cumulative `borrowed` and `balance`, which may be negative."""
    quantity = exact_quantity(col("action_data.amount"))
    debt_events = (
        filter_timed_events(events)
        .filter(action_is(BORROW, REPAY, LIQUIDATION))
        .dropna(subset="asset")
    )
    balance_changes = (
        dedupe_records(
            debt_events, *_ACCOUNT_KEY, "seconds", "action", quantity.alias("quantity")
        )
        .filter("quantity IS NOT NULL")
        .withColumn("is_payment", ~action_is(BORROW))
    )
    is_payment = col("is_payment")
    quantity_col = col("quantity")
    return OrderedRows.of(balance_changes, _ACCOUNT_KEY, _EVENT_ORDER).running(
        balance=running_sum(_signed_quantity()),
        borrowed=running_sum(when(~is_payment, quantity_col)),
    )


def _compute_debt_history(events: DataFrame) -> DataFrame:
    """Extend `_compute_running_balances` with each event's resulting `debt` and overpayment (`excess`).

    Flooring debt at 0 does not require a sequential pass: debt equals the raw balance plus the
    cumulative overpayment, which is how far the running minimum balance has fallen below 0.
    """
    history = _compute_running_balances(events).running(
        lowest_before=running_min("balance").before_row()
    )
    unclamped_debt = (col("balance") - least("lowest_before", lit(0))).cast(
        _INTERMEDIATE_MONEY_TYPE
    )
    return history.rows.withColumns(
        {
            "debt": greatest(unclamped_debt, lit(0)),
            "excess": greatest(-unclamped_debt, lit(0)),
        }
    )


def running_debt(events: DataFrame) -> DataFrame:
    """Compute the `debt` per wallet and asset after each borrow, repayment and liquidation.

    Borrows sort before payments within the same second. An overpayment clears the debt but does
    not offset later borrows. Interest is not accrued.
    """
    return _compute_debt_history(events).select(
        "record_id",
        *_ACCOUNT_KEY,
        timestamp_seconds("seconds").alias("event_time"),
        "action",
        col("quantity").cast(MONEY_TYPE),
        col("debt").cast(MONEY_TYPE),
    )


def get_open_debts(events: DataFrame) -> DataFrame:
    """Return the outstanding `debt` per wallet and asset, excluding zero balances."""
    overpayment = -least(F.min("balance"), lit(0))
    debt = (
        (F.sum(_signed_quantity()) + overpayment)
        .cast(_INTERMEDIATE_MONEY_TYPE)
        .alias("debt")
    )
    return (
        _compute_running_balances(events)
        .rows.groupBy(*_ACCOUNT_KEY)
        .agg(debt)
        .filter("debt > 0")
    )


def _build_fifo_intervals(events: DataFrame) -> DataFrame:
    """Map each event to an interval [`start`, `end`) of its account's cumulative borrowed quantity.

    A loan's interval covers the units borrowed, and a payment's covers the units it settled.
    """
    borrowed = col("borrowed").cast(_INTERMEDIATE_MONEY_TYPE)
    end = (
        when(col("is_payment"), borrowed - col("debt"))
        .otherwise(borrowed)
        .cast(_INTERMEDIATE_MONEY_TYPE)
    )
    length = (col("quantity") - col("excess")).cast(_INTERMEDIATE_MONEY_TYPE)
    return (
        _compute_debt_history(events)
        .filter(length > 0)
        .select(
            *_ACCOUNT_KEY,
            *_EVENT_ORDER,
            "action",
            (end - length).alias("start"),
            end.alias("end"),
        )
    )


def match_repayments(events: DataFrame) -> DataFrame:
    """Return one row per loan with its borrow time, repaid and liquidated amounts, and time to close.

    Payments are matched to open loans in FIFO order. To avoid a many-to-many join, a single
    sweep-line pass over the intervals visits each loan-payment overlap once, at the later of the
    two start points.
    """
    is_payment = col("is_payment")
    interval = struct("start", "end", "seconds", "action", "record_id")
    sweep = OrderedRows.of(
        _build_fifo_intervals(events), _ACCOUNT_KEY, ["start", "is_payment"]
    ).running(
        loan=running_max(when(~is_payment, interval)),
        payment=running_max(when(is_payment, interval)),
    )
    overlap = least("loan.end", "payment.end") - col("start")
    closes_loan = col("payment.end") >= col("loan.end")

    def sum_settled_by(action: str) -> Column:
        return sum_where(
            (col("payment.action") == action) & (overlap > 0), overlap
        ).cast(MONEY_TYPE)

    return sweep.rows.groupBy(
        col("loan.record_id").alias("record_id"), *_ACCOUNT_KEY
    ).agg(
        F.max(col("loan.end") - col("loan.start")).cast(MONEY_TYPE).alias("principal"),
        sum_settled_by(REPAY).alias("repaid"),
        sum_settled_by(LIQUIDATION).alias("liquidated"),
        F.min(when(closes_loan, expr("payment.seconds - loan.seconds"))).alias(
            "seconds_to_close"
        ),
        F.min("loan.seconds").alias("borrowed_at"),
    )
