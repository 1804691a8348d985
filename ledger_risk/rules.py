"""Scoring constants and the rules for converting explorer feeds into ledger records."""

from dataclasses import dataclass

# The 13 behaviour features, in column order, with their hand-picked weights.
DEFAULT_WEIGHTS = {
    "num_deposits": 0.05,
    "total_deposited": 0.10,
    "num_borrows": -0.05,
    "total_borrowed": -0.10,
    "num_repays": 0.15,
    "total_repaid": 0.15,
    "repay_ratio": 0.20,
    "num_liquidations": -0.25,
    "borrow_to_deposit_ratio": -0.15,
    "num_actions": -0.05,
    "avg_time_between_actions": 0.05,
    "distinct_days_active": 0.10,
    "action_entropy": 0.10,
}
FEATURES = tuple(DEFAULT_WEIGHTS)

# Lowercase ledger actions referenced by features and reports. Other actions may also occur.
DEPOSIT = "deposit"
BORROW = "borrow"
REPAY = "repay"
REDEEM = "redeemunderlying"
LIQUIDATION = "liquidationcall"

# The two explorer feeds and their record types.
TRANSFER = "erc20_token_transfer"
CALL = "normal_transaction_contract_call"
TRANSFER_FEED = "tokentx"
CALL_FEED = "txlist"
FEED_KINDS = {TRANSFER_FEED: TRANSFER, CALL_FEED: CALL}

# Symbols of the deposit tokens whose transfers are included in the ledger.
DEPOSIT_TOKENS = (
    "cAAVE",
    "cBAT",
    "cCOMP",
    "cDAI",
    "cETH",
    "cLINK",
    "cMKR",
    "cSAI",
    "cSUSHI",
    "cUNI",
    "cUSDC",
    "cUSDT",
    "cWBTC",
    "cYFI",
    "cZRX",
)

# Maps keywords in a called function's name to ledger actions.
CALL_ACTIONS = {
    "borrow": "borrow",
    "repay": "repay",
    "liquidate": "liquidate",
    "mint": "deposit",
    "redeem": "withdraw",
}

# Keywords that classify an incoming transfer as a deposit, or an outgoing one as a withdrawal.
DEPOSIT_KEYWORDS = ("mint", "supply")
WITHDRAWAL_KEYWORDS = ("redeem", "withdraw")


@dataclass(frozen=True)
class FeedRules:
    """Configuration for filtering, classifying and counting feed records.

    Attributes:
        tokens: Token symbols whose transfers are included, matched exactly.
        first_block: Minimum block number, inclusive.
        last_block: Maximum block number, inclusive.
        call_keywords: Keys of `CALL_ACTIONS` in match priority order.
        liquidation_actions: Actions that `num_liquidations` counts.
        count_every_listing: Whether a wallet's events count once per entry in the wallet list.
        network: Network name set on ledger records.
        protocol: Protocol name set on ledger records.
    """

    tokens: tuple[str, ...] = DEPOSIT_TOKENS
    first_block: int = 0
    last_block: int = 99_999_999
    call_keywords: tuple[str, ...] = tuple(CALL_ACTIONS)
    liquidation_actions: tuple[str, ...] = (LIQUIDATION,)
    count_every_listing: bool = True
    network: str = "ethereum"
    protocol: str = "compound"


# The default rules preserve three legacy quirks so that published scores stay reproducible:
# `repayBorrow` calls are classified as borrows, `liquidate` is not counted as a liquidation,
# and duplicate wallet list entries multiply a wallet's events.
DEFAULT_RULES = FeedRules()

CORRECTED_RULES = FeedRules(
    call_keywords=("liquidate", "repay", "borrow", "mint", "redeem"),
    liquidation_actions=(LIQUIDATION, "liquidate"),
    count_every_listing=False,
)
