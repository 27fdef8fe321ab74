"""Generators for random ledgers with edge-case rows, skewed toward one account."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from basisbook.sources.tables import (
    LEDGER,
    LEDGER_IMPORTS,
    MARKET_SNAPSHOT,
    PRICE_HISTORY,
    VALUATION_REQUESTS,
)
from tests.support import make_transaction, make_typed_row, write_rows

NOW = datetime(2025, 6, 30, 12)

_TYPES = ["buy", "sell", "trade", " Reward", "INTEREST", "airdrop", "", None]
_CURRENCIES = (
    ["AAA"] * 8 + ["BBB"] * 3 + ["USD"] * 3 + ["aaa", "AAA ", "usd", "", "ÉCU", None]
)
_QUANTITIES = [
    "1",
    "2",
    "2",
    "3",
    "5",
    "0.1",
    "0.3",
    "0.000000000000000001",
    "0",
    "-1",
    "9",
    None,
]
_DOLLARS = [
    "0",
    "1",
    "1.000000000000000001",
    "10",
    "20",
    "30",
    "45.5",
    "100",
    "-5",
    None,
]
_TIME_GAPS = [
    timedelta(microseconds=1),
    timedelta(seconds=20),
    timedelta(minutes=30),
    timedelta(minutes=30, microseconds=1),
    timedelta(hours=12),
    timedelta(days=9),
]


def generate_edge_case_ledger(
    seed: int, size: int = 300, accounts: int = 3
) -> list[dict]:
    """Generate transactions going back from shortly after `NOW`, with over half in account 1."""
    rng = random.Random(seed)

    def generate_leg(probability: float) -> tuple:
        if rng.random() > probability:
            return ()
        return rng.choice(_QUANTITIES), rng.choice(_CURRENCIES), rng.choice(_DOLLARS)

    rows, timestamp = [], NOW + timedelta(hours=12)
    for _ in range(size):
        timestamp -= rng.choice(_TIME_GAPS)
        row = make_transaction(
            timestamp,
            got=generate_leg(0.85),
            gave=generate_leg(0.65),
            account=rng.choice([1, rng.randint(1, accounts)]),
            type=rng.choice(_TYPES),
            fee_amount=rng.choice(["0.5", None]),
            fee_currency=rng.choice(["AAA", None]),
            fee_cost_basis=rng.choice(["0.25", None]),
            realized_return=rng.choice(["-3", "0", "4", None]),
        )
        rows.append(make_typed_row(LEDGER, row))
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(folder: Path, seed: int) -> None:
    """Write an edge-case ledger along with edge-case prices, imports and valuation requests."""
    rng = random.Random(seed)
    ledger = generate_edge_case_ledger(seed, size=400, accounts=8)
    prices = ["0.00000007", "2.5", "5", "7", "7.1", "11", "13", "0", "-1", None]
    symbols = ["aaa", "bbb", "écu", "", "AAA"]
    history = [
        (symbol, NOW.date() - timedelta(days), *rng.choices(prices, k=3))
        for symbol in symbols
        for days in (range(40, 200) if symbol == "bbb" else range(-2, 420))
        if rng.random() < 0.9
    ]
    snapshot = [
        {"id": f"coin-{n}", "symbol": symbol, "current_price": rng.choice(prices[:8])}
        | {"market_cap": rng.choice([None, 0, 5])}
        for n, symbol in enumerate([*symbols, *symbols, None])
    ]
    offsets = [timedelta(0), *_TIME_GAPS, *(-gap for gap in _TIME_GAPS)]
    requests = [
        (n, row["account_id"], row["date"] + rng.choice(offsets))
        for n, row in enumerate(rng.choices(ledger, k=600))
    ]
    incoming = generate_edge_case_ledger(-seed - 1, size=60, accounts=9) + ledger[:5]
    imports = [
        {"import_id": n, "arrived_at": NOW - timedelta(days=n % 3), **row}
        for n, row in enumerate(rng.choices(incoming, k=80))
    ]
    rows_by_table = {
        LEDGER: ledger,
        PRICE_HISTORY: history,
        MARKET_SNAPSHOT: snapshot,
        VALUATION_REQUESTS: requests,
        LEDGER_IMPORTS: imports + imports[:9],
    }
    for spec, rows in rows_by_table.items():
        write_rows(folder / f"{spec.name}.parquet", spec, rows)
