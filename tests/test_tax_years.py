import random
from collections import Counter, defaultdict, deque
from datetime import date, datetime, timedelta

import pytest

from basisbook.analytics.transfers import match_transfers
from basisbook.operators.lots import origins
from basisbook.operators.lots.oldest_first import match_lots_fifo_with_offsets
from basisbook.operators.lots.stock import get_lot_legs
from basisbook.plans import tax
from basisbook.queries import tax as tax_queries
from basisbook.sources import tables
from basisbook.sources.store import Table
from tests.support import (
    assert_same_rows,
    frame,
    collect_dicts,
    make_transaction,
    collect_sorted_tuples,
)

NOW = datetime(2025, 6, 30, 12)
TAX_TABLES = (
    tables.DISPOSALS,
    tables.OPEN_LOTS,
    tables.LOSS_CANDIDATES,
    tables.COIN_SUMMARY,
)


def buy(when, quantity, dollars, account=1):
    return make_transaction(when, (quantity, "AAA", dollars), (dollars, "USD"), account)


def sell(when, quantity, dollars, account=1):
    return make_transaction(when, (dollars, "USD", dollars), (quantity, "AAA"), account)


def send(when, quantity, account=1):
    return make_transaction(when, gave=(quantity, "AAA"), account=account)


def make_acquisition(when, quantity, account, dollars=7):
    return make_transaction(when, got=(quantity, "AAA", dollars), account=account)


def populate_store(store, ledger):
    history = [
        ("aaa", "2022-12-31", 20),
        ("aaa", "2023-12-31", 0),
        ("aaa", "2025-06-30", 30),
    ]
    for spec, rows in {
        tables.LEDGER: ledger,
        tables.PRICE_HISTORY: history,
        tables.MARKET_SNAPSHOT: [{"id": "a-coin", "symbol": "aaa", "current_price": 4}],
    }.items():
        store.table(spec).replace(frame(store.spark, spec, rows))


@pytest.mark.parametrize(
    ("today", "price"), [(date(2025, 6, 30), 4), (date(2025, 7, 9), 30)]
)
def test_cost_basis_rolls_forward_through_inactive_years(store, today, price):
    ledger = [
        buy("2022-03-01", 10, 100),
        sell("2022-12-31 23:59:59.999999", 2, 90),
        send("2024-01-01", 3),
        buy("2024-05-01", 1, 40),
        sell(NOW, 4, 1),
        buy(NOW + timedelta(microseconds=1), 9, 9),
        buy("2021-01-01", 1, 5, account=2),
        sell("2022-01-01", 3, 9, account=2),
        sell("2024-01-01", 1, 9, account=2),
    ]
    populate_store(store, ledger)
    assert [
        (row[0], *row[2:])
        for row in collect_sorted_tuples(tax.close_tax_years(store, NOW, today))
    ] == [
        (1, 2022, 0, 100, 20, 0, 8, 80, 160, 80),
        (1, 2023, 80, 0, 0, 0, 8, 80, None, None),
        (1, 2024, 80, 40, 0, 30, 6, 90, None, None),
        (1, 2025, 90, 0, 40, 0, 2, 50, 2 * price, 2 * price - 50),
        (2, 2021, 0, 5, 0, 0, 1, 5, None, None),
        (2, 2022, 5, 0, 5, 0, 0, 0, 0, 0),
    ]
    lots_df = store.read(tables.CLOSING_LOTS, [202412])
    assert collect_sorted_tuples(lots_df, "tax_year", "quantity", "cost_basis") == [
        (2024, 1, 40),
        (2024, 5, 50),
    ]


def test_late_arriving_purchase_amends_tax_years_after_restart(
    spark, store, monkeypatch
):
    ledger = [
        buy("2023-06-01", 4, 40),
        sell("2023-09-01", 1, 30),
        sell("2024-02-01", 2, 60),
    ]
    populate_store(
        store, [*ledger, buy("2023-01-01", 2, 50, 2), sell("2023-02-01", 1, 9, 2)]
    )
    late_rows = [
        buy("2022-01-01", 2, 2),
        buy("2023-06-01", 99, 99),
        buy("2025-01-01", 1, 9, account=3),
    ]
    import_rows = [
        {"import_id": n, "arrived_at": NOW, **row} for n, row in enumerate(late_rows)
    ]
    imports_df = frame(spark, tables.LEDGER_IMPORTS, import_rows * 2)
    original_publish = Table._publish

    def fail_after_ledger_publish(table, *args):
        original_publish(table, *args)
        if table.spec is tables.LEDGER:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_publish", fail_after_ledger_publish)
        tax.amend_tax_reports(store, imports_df, NOW)
    assert collect_sorted_tuples(tax.amend_tax_reports(store, imports_df, NOW)) == [
        (1, 2023, 1, 1, 0, 20, 29, 0, 29),
        (1, 2024, 1, 0, 1, 40, 49, 0, 29),
    ]
    amended_tables = [collect_dicts(store.read(spec)) for spec in TAX_TABLES]
    tax.rebuild_tax_tables(store, NOW)
    for spec, rows in zip(TAX_TABLES, amended_tables):
        assert rows
        assert_same_rows(store.read(spec), rows)


def test_amendment_matches_lots_once_before_and_once_after_import(
    spark, store, monkeypatch
):
    populate_store(
        store,
        [
            buy("2023-06-01", 4, 4_000),
            sell("2023-09-01", 1, 30),
            sell("2099-01-01", 2, 60),
        ],
    )
    late_row = {"import_id": 1, "arrived_at": NOW, **buy("2022-01-01", 2, 4_000)}
    calls, match_lots = [], tax.oldest_first_pieces
    monkeypatch.setattr(
        tax, "oldest_first_pieces", lambda legs: calls.append(1) or match_lots(legs)
    )
    report_df = tax.amend_tax_reports(
        store, frame(spark, tables.LEDGER_IMPORTS, [late_row]), NOW
    )
    assert collect_sorted_tuples(report_df, "tax_year", "old_gain", "new_gain") == [
        (2023, -970, -1_970),
        (2099, -1_940, -2_940),
    ]
    # The future-dated sale has not reduced either lot yet.
    losses_df = store.read(tables.LOSS_CANDIDATES)
    assert collect_sorted_tuples(losses_df, "quantity_sold", "cost_basis") == [
        (1, 2_000),
        (4, 4_000),
    ]
    assert len(calls) == 2


def compute_carryover_basis(spark, rows):
    ledger_df = frame(spark, tables.LEDGER, rows)
    return origins.carry_over_basis(
        match_lots_fifo_with_offsets(get_lot_legs(ledger_df)),
        match_transfers(ledger_df),
    )


def test_cost_basis_and_acquisition_date_carry_over_two_transfers(spark):
    ledger = [
        buy("2020-01-01", 2, 20),
        buy("2024-01-01", 1, 50),
        send("2024-02-01 10:00", 4),
        # A later send that is also a candidate match for the same receipt.
        buy("2019-01-01", 4, 4, account=4),
        send("2024-02-01 10:10", 4, account=4),
        make_acquisition("2024-02-01 10:30", 4, account=2, dollars=400),
        send("2024-03-01", 3, account=2),
        make_acquisition("2024-03-01", 3, account=3),
        sell("2024-04-01", 4, 800, account=3),
    ]
    columns = (
        "account_id",
        "origin_account_id",
        "quantity",
        "cost_basis",
        "gain",
        "term",
    )
    assert collect_sorted_tuples(compute_carryover_basis(spark, ledger), *columns) == [
        (2, 2, 1, 100, None, None),
        (3, None, 1, 0, 200, None),
        (3, 1, 1, 50, 150, "short"),
        (3, 1, 2, 20, 380, "long"),
    ]


def test_long_transfer_chains_match_per_unit_simulation(
    spark, any_group_limit, monkeypatch
):
    monkeypatch.setattr(origins, "_LINKS_PER_CELL", 2)
    rng = random.Random(23)
    holdings = defaultdict(deque)
    ledger = []
    expected = Counter()
    for when in (datetime(2024, 1, 1) + timedelta(hours=2 * n) for n in range(160)):
        (account, recipient), quantity = rng.sample(range(3), 2), rng.randint(1, 3)
        action = rng.choice([buy] * 2 + [sell] * 2 + [send] * 6)
        if action is buy:
            ledger.append(buy(when, quantity, 9, account))
            holdings[account] += [(when, account, when)] * quantity
            continue
        if action is send:
            quantity = max(1, len(holdings[account]) + 2 - quantity)
        inventory = holdings[account]
        units = [
            inventory.popleft() if inventory else (None,) * 3 for _ in range(quantity)
        ]
        if action is sell:
            ledger.append(sell(when, quantity, 9, account))
            expected.update((account, when, *unit) for unit in units)
        else:
            ledger += [
                send(when, quantity, account),
                make_acquisition(when, quantity, recipient),
            ]
            holdings[recipient] += [
                (when, *unit[1:]) if unit[0] else (when, recipient, when)
                for unit in units
            ]
    expected.update(
        (account, None, *unit) for account, units in holdings.items() for unit in units
    )
    actual = collect_sorted_tuples(compute_carryover_basis(spark, ledger))
    assert len(actual) == len(expected)
    assert {row[:5]: row[6] for row in actual} == expected


def test_basis_carryover_preserves_sample_disposal_and_open_lot_quantities(
    spark, data_dir
):
    location = str(data_dir / "sf0.01")
    carryover_df = tax_queries.carry_basis_across_transfers(spark, location)
    group_keys = ("account_id", "date_sold", "date_received")
    disposals_df = tax_queries.fifo_disposals(spark, location).select(
        *group_keys[:2], "date_acquired", "quantity"
    )
    open_lots_df = tax_queries.open_lots(spark, location).selectExpr(
        group_keys[0], "NULL", "date", "quantity"
    )
    expected = collect_dicts(
        disposals_df.union(open_lots_df).toDF(*group_keys, "sum(quantity)")
    )
    assert_same_rows(carryover_df.groupBy(*group_keys).sum("quantity"), expected)
    assert not carryover_df.filter("origin_account_id != account_id").isEmpty()
