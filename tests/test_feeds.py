"""Unit tests for the feed processing rules and their edge cases."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import array_size, struct

from ledger_risk.feeds import ledger, records, signals
from ledger_risk.feeds.responses import get_feeds_to_refetch
from ledger_risk.feeds.wallets import validate_wallet_entries
from ledger_risk.functions import transactions as tx
from ledger_risk.ledger.events import clean_events
from ledger_risk.rules import CALL, CORRECTED_RULES, DEFAULT_RULES, TRANSFER
from ledger_risk.scoring.features import wallet_features
from tests.builders import (
    ALICE,
    BOB,
    CAROL,
    MARKET,
    NEW_YEAR_EPOCH,
    make_call,
    make_df,
    utc_datetime,
    make_valid_records_df,
    make_response,
    collect_sorted_rows,
    make_transfer,
    make_triaged_df,
    make_wallet_list_df,
)


def collect_in_feed_order(df, column):
    return [row[0] for row in df.orderBy("response_id", "pos").select(column).collect()]


def test_address_validation_checks_only_prefix_and_length(spark):
    non_hex = "0x" + "Z" * 40
    non_bmp = "0x" + "🎁" * 40
    uppercase_prefix = "0X" + "a" * 40
    entries = [
        non_hex,
        non_hex,
        non_bmp,
        uppercase_prefix,
        f"{ALICE} ",
        None,
        "",
        " \t",
        "\xa0",
    ]
    assert collect_sorted_rows(
        validate_wallet_entries(make_wallet_list_df(spark, *entries))
    ) == [
        (uppercase_prefix, 1, False, None),
        (non_hex, 2, True, non_hex.lower()),
        (f"{ALICE} ", 1, False, None),
        (non_bmp, 1, True, non_bmp),
        ("\xa0", 1, False, None),
    ]


def test_classifies_every_response_type(spark):
    # The malformed bodies are synthetic test data.
    transport_error = ("transport_error", None, None)
    cases = [
        (200, '{"status":"1","message":"OK","result":[{},{"x":[1]}]}', ("ok", "OK", 2)),
        (399, '{"result":"[{}]","status":"1","message":"text"}', ("ok", "text", None)),
        (
            200,
            '{"result":[{},1],"status":"1","message":"mixed"}',
            ("ok", "mixed", None),
        ),
        (200, '{"status":"1","result":[{},null]}', ("ok", None, None)),
        (200, '{"status":"1","result":{"hash":"h"}}', ("ok", None, None)),
        (
            200,
            '{"message":"No transactions found"}',
            ("empty", "No transactions found", None),
        ),
        (
            200,
            '{"message":"no transactions found"}',
            ("api_error", "no transactions found", None),
        ),
        (200, '{"Status":"1"}', ("api_error", None, None)),
        (400, '{"status":"1","message":"OK","result":[{}]}', transport_error),
        (None, '{"status":"1"}', transport_error),
        (200, '{"status":"1","message":"OK","result":[{},{"ha', transport_error),
        (200, '{"status":"1"} <html>', transport_error),
        (200, "{'status':'1'}", transport_error),
        *(
            (200, body, transport_error)
            for body in ('[{"status":"1"}]', "null", "", None)
        ),
    ]
    responses = [
        make_response("txlist", http_status=status, body=body)
        for status, body, _ in cases
    ]
    triaged_df = make_triaged_df(spark, *responses).orderBy("response_id")
    rows = triaged_df.select("outcome", "message", array_size("result")).collect()
    assert [tuple(row) for row in rows] == [expected for *_, expected in cases]


def test_validation_reports_first_rejection_reason(spark):
    transfers = [
        (make_transfer(None, tokenSymbol="cdai"), "foreign_token"),
        (make_transfer("h", tokenSymbol=None), "foreign_token"),
        (make_transfer(""), "malformed"),
        (make_transfer("h", value="1" * 79), "malformed"),
        (make_transfer("h", timeStamp="5\n", blockNumber="100000000"), "malformed"),
        (make_transfer("h", blockNumber="100000000"), "out_of_range"),
        (make_transfer("h", blockNumber="99999999", tokenDecimal=""), "kept"),
    ]
    calls = [
        (make_call(None, ""), "no_function"),
        (make_call("h", " ", isError="1"), "kept"),
    ]
    triaged_df = make_triaged_df(
        spark,
        make_response("tokentx", *(record for record, _ in transfers)),
        make_response("txlist", *(record for record, _ in calls)),
        make_response("txlistinternal", make_call("h")),
    )
    verdicts = collect_in_feed_order(
        records.validate_records(records.explode_feed_records(triaged_df)), "verdict"
    )
    assert verdicts == [verdict for _, verdict in transfers + calls]


def test_tokens_and_block_range_are_configurable(spark):
    rules = replace(DEFAULT_RULES, tokens=("aDAI",), first_block=5, last_block=6)
    transfers = [
        make_transfer(f"h{n}", tokenSymbol="aDAI", blockNumber=str(n))
        for n in range(4, 8)
    ]
    valid_df = records.get_valid_records(
        make_triaged_df(spark, make_response("tokentx", *transfers)), rules
    )
    assert collect_in_feed_order(valid_df, "tx_hash") == ["h5", "h6"]


def test_dedupe_keeps_last_valid_record_per_wallet_and_hash(spark):
    valid_df = make_valid_records_df(
        spark,
        make_response("txlist", make_call("both", value="1"), make_call("unnamed", "")),
        make_response(
            "tokentx",
            make_transfer("both"),
            make_transfer("unnamed", value="2"),
            fetched=9,
        ),
        make_response(
            "tokentx",
            make_transfer("unnamed", value="stale"),
            make_transfer("unnamed", value="0"),
        ),
        make_response(
            "tokentx",
            make_transfer("both"),
            make_transfer("both", value="3"),
            address=BOB.upper(),
        ),
    )
    deduped_df = records.dedupe_transactions(valid_df, "kind", "value_text").drop(
        "precedence"
    )
    assert collect_sorted_rows(deduped_df) == [
        (ALICE, "both", CALL, "1", 2),
        (ALICE, "unnamed", TRANSFER, "2", 2),
        (BOB, "both", TRANSFER, "3", 2),
    ]


def test_calls_are_classified_by_first_matching_keyword(spark):
    expected_actions = {
        "repayBorrow(uint256)": ("borrow", "repay"),
        "repay(address borrower)": ("borrow", "repay"),
        "liquidateBorrow(uint256 repayAmount)": ("borrow", "liquidate"),
        "MINT": ("deposit", "deposit"),
        "redeemUnderlying": ("withdraw", "withdraw"),
        "supply": ("contract_interaction", "contract_interaction"),
        "withdraw": ("contract_interaction", "contract_interaction"),
    }
    valid_df = make_valid_records_df(
        spark,
        make_response("txlist", *(make_call("h", name) for name in expected_actions)),
    )
    actions_col = struct(
        tx.record_action(DEFAULT_RULES), tx.record_action(CORRECTED_RULES)
    )
    assert [
        tuple(pair) for pair in collect_in_feed_order(valid_df, actions_col)
    ] == list(expected_actions.values())


def test_transfers_are_classified_by_direction(spark):
    expected_actions = {
        (MARKET, ALICE.upper(), "Supply"): "deposit",
        (ALICE, ALICE, "redeem"): "cToken_transfer_in",
        (ALICE, MARKET, "withdraw"): "withdraw",
        (ALICE, None, None): "cToken_transfer_out",
        (BOB, CAROL, "mint"): "other",
    }
    transfers = [
        make_transfer("h", sender, receiver, functionName=name)
        for sender, receiver, name in expected_actions
    ]
    valid_df = make_valid_records_df(spark, make_response("tokentx", *transfers))
    assert collect_in_feed_order(valid_df, tx.record_action()) == list(
        expected_actions.values()
    )


def test_amounts_assets_and_pools_have_defaults(spark):
    valid_df = make_valid_records_df(
        spark,
        make_response(
            "tokentx",
            make_transfer("h", value="100", tokenDecimal="0", contractAddress="0xPool"),
        ),
        make_response(
            "tokentx",
            make_transfer("h", receiver=None, value=str(2**256 - 1), tokenDecimal="8"),
        ),
        make_response(
            "txlist",
            make_call("h", value="100", tokenDecimal="", contractAddress=""),
            make_call("h"),
        ),
    )
    amounts = collect_in_feed_order(valid_df, tx.token_amount())
    assert amounts == pytest.approx([100, 2**256 / 1e8, 1e-16, 0], abs=0, rel=1e-15)
    assert collect_in_feed_order(valid_df, tx.asset_symbol()) == [
        "cDAI",
        "cDAI",
        "ETH",
        "ETH",
    ]
    assert collect_in_feed_order(valid_df, tx.pool_id()) == ["0xPool", "", "", MARKET]


@pytest.mark.parametrize(
    ("rules", "counts"), [(DEFAULT_RULES, (2, 0)), (CORRECTED_RULES, (1, 1))]
)
def test_duplicate_wallet_entries_and_liquidation_counts_depend_on_rules(
    spark, rules, counts
):
    valid_df = make_valid_records_df(
        spark,
        make_response("txlist", make_call("h", "liquidate(address)")),
        make_response("txlist", make_call("unlisted"), address=BOB),
    )
    wallet_list_df = make_wallet_list_df(spark, ALICE, "0x" + ALICE[2:].upper())
    events_df = clean_events(ledger.build_ledger(valid_df, wallet_list_df, rules))
    features_df = wallet_features(
        events_df, liquidation_actions=rules.liquidation_actions
    )
    assert collect_sorted_rows(
        features_df, "wallet", "num_actions", "num_liquidations"
    ) == [(ALICE, *counts)]


def test_ingest_counts_cover_every_wallet_list_entry(spark):
    valid_df = make_valid_records_df(
        spark, make_response("txlist", make_call("h"), make_call("h"), make_call("i"))
    )
    case_variant = "0x" + ALICE[2:].upper()
    wallet_list_df = make_wallet_list_df(
        spark, ALICE, ALICE, case_variant, ALICE.upper(), BOB, None
    )
    counts_df = ledger.compute_ingest_counts(valid_df, wallet_list_df)
    assert collect_sorted_rows(counts_df) == [
        (ALICE.upper(), 1, 0, "skipped"),
        (case_variant, 1, 2, "scored"),
        (ALICE, 2, 2, "scored"),
        (BOB, 1, 0, "no_transactions"),
    ]
    expected_totals = {
        "addresses_loaded": 5,
        "addresses_skipped": 1,
        "wallets_scored": 1,
    }
    assert ledger.compute_ingest_totals(counts_df) == expected_totals


@pytest.mark.usefixtures("many_slices")
def test_refetch_counts_failures_since_last_successful_response(spark):
    triaged_df = make_triaged_df(
        spark,
        make_response("txlist", fetched=3, body="{}"),
        make_response("txlist", fetched=1, body=None),
        make_response("txlist", fetched=2),
        make_response("txlist", fetched=2, body=None),
        make_response("tokentx", fetched=1, body=None),
        make_response("tokentx", fetched=2),
        make_response("txlist", address=BOB, body=None),
    )
    assert collect_sorted_rows(
        get_feeds_to_refetch(triaged_df, make_wallet_list_df(spark, ALICE, BOB, BOB))
    ) == [
        (ALICE, "txlist", "api_error", 2, utc_datetime(NEW_YEAR_EPOCH + 2)),
        (BOB, "tokentx", "never_fetched", 0, None),
        (BOB, "txlist", "transport_error", 1, None),
    ]


@pytest.mark.usefixtures("many_slices")
def test_successful_repayment_resolves_earlier_failures_on_same_contract(spark):
    attempts = [
        (1, "1", MARKET),
        (2, "1", MARKET),
        (2, None, MARKET.upper()),
        (3, "1", MARKET),
    ]
    calls = [
        make_call(
            f"h{n}",
            "repayBorrow",
            timeStamp=str(timestamp),
            isError=is_error,
            to=contract,
        )
        for n, (timestamp, is_error, contract) in enumerate([*attempts, (0, "1", None)])
    ]
    valid_df = make_valid_records_df(
        spark,
        make_response(
            "txlist", *calls, make_call("x", "liquidate(repay)", isError="1")
        ),
    )
    assert collect_sorted_rows(signals.count_failed_repayments(valid_df)) == [
        (ALICE, 5, 4, 2)
    ]


def test_decodes_amount_from_calldata(spark):
    selector = "0x0a1b2c3d"
    calls = [
        make_call("a", "Borrow(uint256)", input=f"{selector}{2_500_000:064X} and more"),
        make_call("b", "repayBorrow", input=selector + "fF" * 32),
        make_call("c", "mint(", input=selector + "0" * 63),
        make_call("d", "repay"),
        make_call("e", "redeem(uint256)"),
        make_call("f", to=BOB),
    ]
    markets_df = make_df(spark, [(MARKET, "cUSDC", "USDC", 6)], "lending_markets")
    decoded_df = signals.decode_call_amounts(
        make_valid_records_df(spark, make_response("txlist", *calls)), markets_df
    )
    assert collect_sorted_rows(decoded_df, "tx_hash", "outcome", "amount") == [
        ("a", "decoded", 2.5),
        ("b", "everything", None),
        ("c", "unreadable", None),
        ("d", "unreadable", None),
    ]
