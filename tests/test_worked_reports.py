"""Test reports on small datasets against hand-calculated values.

Each wallet in `LEDGER` has one event, so only counts and totals vary. The raw scores are -0.25 for
the liquidation, -0.05 - 0.01 per unit borrowed, 0 for a swap, 0.15 for the deposit, and
0.15 + 0.01 per unit repaid. The scaled score is therefore (raw + 0.25) / 0.55 * 1000.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from ledger_risk.functions.times import DAY
from ledger_risk.plans.catalog import QUERIES
from ledger_risk.plans.inputs import DEFAULT_CUTOFF
from ledger_risk.scoring import reports
from tests.builders import (
    ALICE,
    BOB,
    CAROL,
    MARKET,
    NEW_YEAR_EPOCH,
    make_call,
    event,
    make_df,
    utc_datetime,
    make_response,
    collect_sorted_rows,
    make_transfer,
    write_data_dir,
)

CUTOFF = int(DEFAULT_CUTOFF.timestamp())
JANUARY, MARCH, OCTOBER = (date(2024, month, 1) for month in (1, 3, 10))
DAVE, UNLISTED = ("0x" + digit * 40 for digit in "df")

LEDGER = [
    event("L", action="liquidationcall"),
    event("B10", action="borrow", amount=10),
    event("B9", action="borrow", amount=9, price="5"),
    event("N", action="swap", asset=None),
    event("n", action="swap"),
    event("S", action="deposit", amount=10),
    event("R4", action="repay", amount=4),
    event("R15", action="repay", amount=15),
]
QUOTES = [
    ("DAI", utc_datetime(NEW_YEAR_EPOCH + offset), price)
    for offset, price in [(0, 2.0), (DAY, 1.0), (DAY, 3.0), (2 * DAY, 0.0)]
]
DATASETS = {
    "ledger": {"ledger_events": LEDGER, "price_quotes": QUOTES},
    "better fails": {
        "ledger_events": [*LEDGER, event("B9", CUTOFF, "liquidationcall")]
    },
    "worse fails": {
        "ledger_events": [*LEDGER, event("B10", CUTOFF, "liquidationcall")]
    },
    "whale": {
        "ledger_events": [
            event(f"w{n:02}", amount=amount)
            for n, amount in enumerate([0] * 97 + [5, 10, 1e3])
        ]
    },
    "actions": {
        "ledger_events": [
            *(
                event("a", 5, "Deposit", 2),
                event("a", 9, "deposit", 3, "ETH"),
                event("a", 7),
            ),
            *(event("a", None, "deposit ", "nan"), event("a", 1, None)),
        ]
    },
    "positions": {
        "price_quotes": QUOTES,
        "ledger_events": [
            *(
                event("a", NEW_YEAR_EPOCH, "deposit", 10),
                event("a", NEW_YEAR_EPOCH + DAY - 1, "borrow", 4),
            ),
            event("a", NEW_YEAR_EPOCH + DAY, "redeemunderlying", 1e18),
            *(
                event("a", NEW_YEAR_EPOCH + DAY + 1, "deposit", 2),
                event("a", 0, "deposit", 1, "ETH"),
            ),
            *(
                event("b", 0, "borrow", 1),
                event("b", NEW_YEAR_EPOCH + DAY, "repay", 5),
                event("saver"),
            ),
        ],
    },
    "loans": {
        "ledger_events": [
            event(wallet, NEW_YEAR_EPOCH + days * DAY, action)
            for wallet, days, action in [
                *(("a", 0, "repay"), ("b", 0, "liquidationcall")),
                *(("a", 60, "borrow"), ("a", 67, "repay"), ("new", 60, "borrow")),
                *(
                    ("b", 60, "borrow"),
                    ("b", 90, "liquidationcall"),
                    ("late", 84, "borrow"),
                ),
            ]
        ]
    },
    "feeds": {
        "ledger_events": [event(ALICE, 0), event(BOB.upper(), 0, "liquidationcall")],
        "wallet_list": [(wallet,) for wallet in (ALICE, ALICE, BOB, CAROL, DAVE)],
        "explorer_responses": [
            make_response("txlist", make_call("h", "repayBorrow", value=str(10**18))),
            make_response(
                "tokentx",
                make_transfer("h", value="500", tokenDecimal="2", functionName="mint"),
            ),
            make_response("txlist", make_call("h", "liquidateBorrow"), address=BOB),
            make_response("txlist", make_call("h", "approve"), address=DAVE),
            make_response(
                "txlist",
                make_call("m", "Mint"),
                make_call("n", "mint"),
                address=UNLISTED,
            ),
            make_response(
                "tokentx",
                *(make_transfer("in", BOB, UNLISTED, value=value) for value in "12"),
                make_transfer("out", UNLISTED, BOB, value="3"),
                make_transfer(
                    "out", UNLISTED, MARKET, value="4", functionName="redeem"
                ),
                make_transfer("between others", BOB, CAROL, value="9"),
                address=UNLISTED,
            ),
        ],
    },
}

# Query name -> (dataset name, filter on the result, *expected rows).
CASES = {
    "action_summary": (
        *("actions", "true"),
        ("a", "deposit", 3, 6, 0.75, utc_datetime(5), utc_datetime(9)),
        ("a", "deposit ", 1, 0, 0.25, None, None),
    ),
    "feature_ranges": (
        *("ledger", "feature IN ('num_actions', 'raw_score', 'total_repaid')"),
        ("num_actions", 1, 1, True),
        ("raw_score", -0.25, 0.3, False),
        ("total_repaid", 0, 15, False),
    ),
    "score_bands": (
        *("ledger", "true"),
        ("B10", 182, 2, "101-200", 7, 2 / 8),
        ("B9", 200, 2, "101-200", 6, 3 / 8),
        ("L", 0, 1, "0-100", 8, 1 / 8),
        ("N", 455, 5, "401-500", 4, 5 / 8),
        ("R15", 1000, 10, "901-1000", 1, 1),
        ("R4", 800, 8, "701-800", 2, 7 / 8),
        ("S", 727, 8, "701-800", 3, 6 / 8),
        ("n", 455, 5, "401-500", 4, 5 / 8),
    ),
    "cohort_profile": (
        *("ledger", "true"),
        ("high", 2, 0, 0, -1.442695e-9, 1, 0),
        ("low", 3, 1 / 3, 0, -1.442695e-9, 1, 0),
        ("middle", 3, 0, 0, -1.442695e-9, 1, 0),
    ),
    "cohort_shares": (
        *("worse fails", "cohort != 'middle'"),
        ("high", 2, 0, 1, 1),
        ("low", 3, 0, 1 / 3, 2 / 3),
    ),
    "band_feature_profile": (
        *("ledger", "(band, feature) IN ((2, 'total_borrowed'), (8, 'total_repaid'))"),
        (2, "total_borrowed", 2, 9, 9.5, 9.5, 10),
        (8, "total_repaid", 2, 0, 2, 2, 4),
    ),
    "riskiest_borrowers": (
        "ledger",
        "true",
        ("DAI", 1, "B10", 182, 1),
        ("DAI", 2, "B9", 200, 1),
    ),
    "debt_by_band": ("ledger", "true", (2, "DAI", 2, 19, 57)),
    "split_wallets": ("ledger", "true", ("n", 2, 2, 455, 455)),
    "band_migration": (
        *("worse fails", "2 IN (from_band, to_band)"),
        (JANUARY, 0, 2, 2, 0.25),
        (OCTOBER, 2, 1, 1, 0.5),
        (OCTOBER, 2, 2, 1, 0.5),
    ),
    # Without the liquidation feature, the scores are 333, 0, 22, 333, 333, 667, 756 and 1000.
    "feature_ablation": (
        *("ledger", "feature IN ('num_deposits', 'num_liquidations', 'repay_ratio')"),
        ("num_deposits", 91 / 8, 91, 1),
        ("num_liquidations", 1041 / 8, 333, 6),
        ("repay_ratio", 0, 0, 0),
    ),
    "clipped_scores": (
        *("whale", "wallet >= 'w96'"),
        *(("w96", 0, 0), ("w97", 500, 5), ("w98", 1000, 10), ("w99", 1000, 1000)),
    ),
    "usd_scores": (
        *("ledger", "wallet IN ('B10', 'B9', 'N')"),
        *(("B10", 0, 20, 0, 0, 283), ("B9", 0, 45, 0, 0, 182), ("N", 0, 0, 0, 1, 455)),
    ),
    "market_activity_totals": (
        *("ledger", "true"),
        ("all", None, None, 7, 7, 1, 20, 65, 38),
        ("asset", "DAI", None, 7, 7, 1, 20, 65, 38),
        ("asset_month", "DAI", JANUARY, 7, 7, 1, 20, 65, 38),
        ("month", None, JANUARY, 7, 7, 1, 20, 65, 38),
    ),
    "score_backtest": ("better fails", "band <= 2", (1, 0, 0, None), (2, 2, 1, 0.5)),
    "score_separation": (
        *(
            "better fails",
            "signal IN ('credit_score', 'num_borrows', 'total_borrowed')",
        ),
        ("credit_score", 1, 1, 1, 1),
        ("num_borrows", 1, 1, 0.5, 0),
        ("total_borrowed", 1, 1, 0, 1),
    ),
    "score_calibration": ("better fails", "true", (182, 1, 0, 0.5), (200, 1, 1, 0.5)),
    "daily_loan_to_value": (
        *("positions", "true"),
        (JANUARY, "a", 8, 20, 1, 0.4),
        (JANUARY, "b", 2, 0, 0, None),
        (date(2024, 1, 2), "a", 12, 6, 1, 2),
    ),
    "loan_vintages": (
        *("loans", "true"),
        *((MARCH, 0, 7, 1, 0, 0, 1, 1), (MARCH, 0, 30, 1, 0, 0, 1, 1)),
        *((MARCH, 1, 7, 1, 0, 0, 1, 1), (MARCH, 1, 30, 1, 0, 1, 0, 0)),
        *((MARCH, 10, 7, 1, 1, 0, 0, 0), (MARCH, 10, 30, 1, 1, 0, 0, 0)),
    ),
    "collateral_flows": (
        *("feeds", "true"),
        *((ALICE, "cDAI", 1, 5, 0, 0, 0), (UNLISTED, "cDAI", 3, 0, 4, 2, 3)),
    ),
    "dedupe_loss_audit": (
        "feeds",
        "true",
        (ALICE, "h", "cDAI", "deposit", "borrow", 5, 1),
    ),
    "function_rule_audit": (
        *("feeds", "true"),
        ("approve", 1, 1, "contract_interaction", "contract_interaction", "unmatched"),
        ("liquidateborrow", 1, 1, "borrow", "liquidate", "differs"),
        ("mint", 2, 1, "deposit", "deposit", "agrees"),
        ("repayborrow", 1, 1, "borrow", "repay", "differs"),
    ),
    # The raw scores are 0.3, -0.25 and 0 when corrected, and -0.2, -0.025 and 0 by default.
    "feeds_to_scores_corrected": (
        *("feeds", "true"),
        *((ALICE, 1000, 0, 1000), (BOB, 0, 875, -875), (DAVE, 455, 1000, -545)),
    ),
    "listed_wallet_scores": (
        *("feeds", "true"),
        *((ALICE, 1000, 0, -1000), (BOB, None, 875, None)),
        *((CAROL, None, None, None), (DAVE, None, 1000, None)),
    ),
    # The raw scores for the combined sources are 0.5, -0.3 and 0.
    "cross_source_scores": (
        *("feeds", "true"),
        *((ALICE, 1, 1, 1000), (BOB, 1, 1, 0), (DAVE, 0, 1, 375)),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, data_dir):
        return collect_sorted_rows(
            QUERIES[name](spark, data_dir).filter(CASES[name][1])
        )

    data_dirs = {
        dataset: write_data_dir(tmp_path_factory.mktemp("data"), **tables)
        for dataset, tables in DATASETS.items()
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, data_dirs[case[0]])
            for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_values(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in CASES[name][2:]
    ]
    assert results[name].result() == expected


def test_good_repayer_ratio_must_exceed_threshold_by_more_than_tolerance(spark):
    rows = [(201, 0.8 + 1e-10, 0, 0), (799, 0.81, 1, 2)]
    schema = (
        "credit_score int, repay_ratio double, num_liquidations int, action_kinds int"
    )
    assert collect_sorted_rows(reports.cohort_shares(make_df(spark, rows, schema))) == [
        ("middle", 2, *[0.5] * 3)
    ]
