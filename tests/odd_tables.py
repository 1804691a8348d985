"""Generate edge-case input tables with ties, boundary values, nulls, duplicates and corrupt data.

All values, including the intentionally corrupted strings, are synthetic test data.
"""

import json
import random
from pathlib import Path

from tests.builders import MARKET, NEW_YEAR_EPOCH, utc_datetime, write_data_dir

CUTOFF = 1_727_740_800
MISSING = object()

ADDRESSES = [f"0x{'ab' * 19}{index:02x}" for index in range(14)]
ADDRESS_VARIANTS = [
    *ADDRESSES,
    *ADDRESSES[:1] * 6,
    "0x" + ADDRESSES[1][2:].upper(),
    "0x" + "🎁" * 40,
]
WALLETS = [*ADDRESS_VARIANTS, None, "", " ", 'a,"b"', "ｚ", "line\nbreak"]
ACTIONS = [
    *["borrow", "Borrow", "repay", "deposit", "LiquidationCall", "redeemunderlying"]
    * 3,
    *[None, "", " repay", "DÉPÔT", "liquidate", "withdraw"],
]
AMOUNTS = [
    *["1", "2", "8", "64", "0.25", "1024.5", " 3 ", "1.", "+.5", "25E-1", "1e3", "-4"]
    * 3,
    *[
        None,
        "",
        "nan",
        "Infinity",
        "12d",
        "1,250",
        "1e999",
        "\t1",
        "١",
        "0",
        "-0",
        "0x10",
    ],
]
ASSETS = ["DAI", "DAI", "DAI", "ETH", "dai", "", None]
OFFSETS = [0, 0, 1, -1, 1_800, 1_801, 3_599, 3_600, 86_400, 86_401, 604_800, 604_801]
FUNCTIONS = [
    *[
        "borrow(uint256)",
        "repayBorrow(uint256)",
        "REPAY",
        "liquidateBorrow(uint256 repayAmount)",
    ],
    *[
        "mint()",
        "redeemUnderlying(uint256)",
        "supply",
        "withdraw",
        " mint",
        " ",
        "",
        None,
        MISSING,
    ],
]


def _random_epoch_seconds(rng: random.Random) -> int:
    return rng.choice(
        [NEW_YEAR_EPOCH, NEW_YEAR_EPOCH + 60 * 86_400, CUTOFF]
    ) + rng.choice(OFFSETS)


def _random_fields(rng: random.Random, **choices: list) -> dict:
    sampled_fields = {key: rng.choice(values) for key, values in choices.items()}
    return {key: value for key, value in sampled_fields.items() if value is not MISSING}


def _maybe_corrupt_json(rng: random.Random, value: object) -> str | None:
    text = json.dumps(
        value, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    corrupt_variants = [
        None,
        "",
        "null",
        "<html>",
        "[1]",
        "{}",
        text[:-2],
        f"{text}x",
        text * 2,
    ]
    return rng.choice(corrupt_variants) if rng.random() < 0.2 else text


def _random_event(rng: random.Random, index: int) -> dict:
    prices = [None, None, None, "2", "0", "-1", "nan", " 0.5"]
    return _random_fields(
        rng,
        record_id=[f"r{index}"],
        ingested_at=[
            utc_datetime(_random_epoch_seconds(rng)),
            utc_datetime(1_719_792_000),
        ],
        user_wallet=WALLETS,
        network=["main"] * 6 + ["", None],
        protocol=["lend", "lend", "Lend", None],
        log_id=[f"log{index % 90}"] * 8 + ["", None],
        epoch_seconds=[_random_epoch_seconds(rng)] * 40
        + [None, 0, -1, 10**10 - 1, 10**10, 2**63 - 1],
        block_number=[1, 1, 1, 2, 2**63 - 1, 0, -1, None],
        action=ACTIONS,
        action_data=[
            _random_fields(
                rng, amount=AMOUNTS, asset_symbol=ASSETS, asset_price_usd=prices
            )
        ]
        * 20
        + [None],
    )


def _random_export(rng: random.Random, export_id: int) -> tuple:
    def random_record() -> dict:
        action_data = _random_fields(
            rng, amount=[*AMOUNTS, 7, 0.5, True, [1], MISSING], assetSymbol=ASSETS
        )
        return _random_fields(
            rng,
            _id=[{"$oid": f"r{rng.randrange(880, 920)}"}] * 6 + [{}, None, MISSING],
            userWallet=[*WALLETS, MISSING],
            timestamp=[_random_epoch_seconds(rng)] * 6
            + ["5", 5.5, None, 2**63, -1, MISSING],
            blockNumber=[7, "7", True, {}, MISSING],
            action=ACTIONS,
            actionData=[action_data] * 6 + [None, [action_data], "text", 5, MISSING],
            note=['"]}, {"_id": \\', [{"_id": 1}, {"_id": 2}], MISSING],
        )

    text = _maybe_corrupt_json(rng, [random_record() for _ in range(rng.randrange(8))])
    return export_id, "same name.json", utc_datetime(rng.randrange(3)), text


def _random_response(rng: random.Random, response_id: int) -> tuple:
    address = rng.choice([*ADDRESS_VARIANTS, "", f" {ADDRESSES[2]}"])
    parties = [address] * 6 + [
        *ADDRESSES[:6],
        address.upper(),
        MARKET.upper(),
        "",
        None,
        MISSING,
    ]

    def random_record() -> dict:
        return _random_fields(
            rng,
            hash=[f"h{rng.randrange(25)}"] * 20 + ["H1", "", None],
            timeStamp=[str(_random_epoch_seconds(rng))] * 20
            + ["0", "", "1" * 11, MISSING],
            blockNumber=["007"] * 20 + ["99999999", "100000000", "9" * 19, None],
            **{"from": parties, "to": parties + [MARKET] * 5},
            contractAddress=[MARKET, "0xPool", "", None, MISSING],
            value=[str(2 ** rng.randrange(70))] * 20 + ["0", "-1", "1.5", "١", MISSING],
            tokenSymbol=["cDAI"] * 8 + ["cETH", "cdai", "сDAI", "", None],
            tokenDecimal=["8"] * 12 + ["00", "", "18", "100", None],
            functionName=FUNCTIONS,
            input=[
                f"0x0a1b2c3d{2**200:064X}",
                "0x" + "f" * 80,
                "0X" + "0" * 72,
                "0x",
                None,
            ],
            isError=["0", "1", "1", " 1", None],
        )

    records = [random_record() for _ in range(rng.randrange(12))]
    body = _random_fields(
        rng,
        status=["1"] * 8 + ["0", "0", None, MISSING],
        message=["OK", "No transactions found", "no transactions found", MISSING],
        result=[records] * 12
        + [[*records, None], [[]], "rate limit", {"hash": "h"}, MISSING],
    )
    feed = rng.choice(["tokentx", "txlist"] * 6 + ["TXLIST", ""])
    http_status = rng.choice([200] * 12 + [399, 400, -1, None])
    fetched_at = utc_datetime(rng.choice([-1, 0, 899.999999, 900, 3_600]))
    return (
        response_id,
        address,
        feed,
        fetched_at,
        http_status,
        _maybe_corrupt_json(rng, body),
    )


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all input tables to `data_dir`."""
    rng = random.Random(seed)
    events = [_random_event(rng, index) for index in range(900)]
    non_finite_values = [float("nan"), float("inf")]
    edge_case_entries = [
        '""',
        "a\\",
        "#",
        "\r\n",
        "a\r\nb",
        "a\rb",
        "\xa0",
        f"{MARKET} ",
        MARKET.upper(),
    ]
    return write_data_dir(
        data_dir,
        ledger_events=events + events[:40] + events[:1] * 30,
        ledger_exports=[_random_export(rng, export_id) for export_id in range(-5, 45)],
        explorer_responses=[
            _random_response(rng, n) for n in rng.sample(range(-50, 500), 300)
        ],
        wallet_list=[
            (entry,)
            for entry in [*ADDRESSES[:9], *WALLETS[-10:], *edge_case_entries, MARKET]
        ],
        price_quotes=[
            (
                rng.choice(["DAI", "DAI", "", "unused"]),
                utc_datetime(
                    _random_epoch_seconds(rng) + rng.choice([0, 0, 0.5, -0.25])
                ),
                rng.choice([0.5, 1.0, 2.0, 4.0, 0.0, -1.0, None, *non_finite_values]),
            )
            for _ in range(80)
        ],
        wallet_labels=[
            (
                rng.choice(ADDRESS_VARIANTS),
                rng.choice([True, False, None]),
                utc_datetime(index % 3),
            )
            for index in range(40)
        ],
        lending_markets=[(MARKET, "cDAI", "DAI", 18), (ADDRESSES[5], "cETH", "ETH", 0)],
        weight_profiles=[
            ("", "num_actions", -3.0),
            ("broken", "num_deposits", non_finite_values[0]),
            ("broken", "repay_ratio", 1.0),
            ("unknown", "NUM_ACTIONS", 1.0),
        ],
    )
