"""Test cost basis methods against Python reference implementations using exact fractions."""

from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from basisbook.operators import valuation
from basisbook.operators.lots import gains
from basisbook.operators.lots.average_cost import compute_average_cost_positions
from basisbook.operators.lots.dearest_first import match_lots_hifo
from basisbook.operators.lots.oldest_first import oldest_first_pieces
from basisbook.operators.lots.stock import get_lot_legs
from basisbook.plans.tax import export_capital_gains
from basisbook.queries import tax
from basisbook.sources.tables import LEDGER, MARKET_SNAPSHOT
from tests.ledgers import generate_edge_case_ledger
from tests.support import (
    assert_same_rows,
    frame,
    collect_dicts,
    make_transaction,
    collect_sorted_tuples,
    make_typed_row,
    write_rows,
)

WORKED_EXAMPLE = [
    make_transaction("2022-01-10", got=(2, "AAA", 200), gave=(200, "USD", 200)),
    make_transaction("2022-06-01", got=(3, "AAA", 600), gave=(600, "USD", 600)),
    make_transaction(
        "2023-01-10", got=(150, "USD", 150), gave=(1, "AAA", 100), realized_return=50
    ),
    make_transaction(
        "2023-01-11", got=(300, "USD", 300), gave=(2, "AAA", 300), realized_return=0
    ),
]


def group_legs_by_holding(ledger):
    """Group (side, quantity, usd_amount, row) legs by account and currency, in date order."""
    legs = defaultdict(list)
    for row in sorted(ledger, key=lambda row: row["date"]):
        for side in ("received", "sent"):
            currency = row[f"{side}_currency"]
            quantity = Fraction(row[f"{side}_quantity"] or 0)
            currencies_differ = row["received_currency"] != row["sent_currency"]
            if (
                currencies_differ
                and currency is not None
                and currency.lower() != "usd"
                and quantity > 0
            ):
                usd_amount = Fraction(row["received_cost_basis"] or 0)
                legs[row["account_id"], currency].append(
                    (side, quantity, usd_amount, row)
                )
    return legs


def compute_expected_lot_matches(ledger, sort_key):
    matches = set()
    for key, legs in group_legs_by_holding(ledger).items():
        lots = []
        for side, quantity, usd_amount, row in legs:
            if side == "received":
                lots.append(
                    {
                        "date": row["date"],
                        "left": quantity,
                        "unit_cost": usd_amount / quantity,
                    }
                )
                continue
            lots = sorted((lot for lot in lots if lot["left"]), key=sort_key)
            for lot in [*lots, {"date": None, "left": quantity}]:
                matched_quantity = min(quantity, lot["left"])
                quantity, lot["left"] = (
                    quantity - matched_quantity,
                    lot["left"] - matched_quantity,
                )
                matches.add((*key, lot["date"], row["date"], matched_quantity))
        matches |= {(*key, lot["date"], None, lot["left"]) for lot in lots}
    return {match for match in matches if match[-1]}


def oldest(lot):
    return lot["date"]


def dearest(lot):
    return -lot["unit_cost"], lot["date"]


def compute_expected_pools(ledger):
    pools = []
    for (account, currency), legs in group_legs_by_holding(ledger).items():
        balance = cost = gain = Fraction(0)
        for side, quantity, usd_amount, row in legs:
            if side == "received":
                balance = balance + quantity
                cost = cost + usd_amount
                continue
            disposed_cost = cost * min(quantity / balance, 1) if balance else 0
            balance = max(balance - quantity, 0)
            cost = cost - disposed_cost
            gain += (
                usd_amount - disposed_cost
                if row["received_currency"] is not None
                else 0
            )
        pools.append(
            {
                "account_id": account,
                "currency": currency,
                "quantity": float(balance),
                "cost_basis": float(cost),
                "unit_cost": float(cost / balance) if balance else None,
                "realized_gain": float(gain),
            }
        )
    return pools


def assert_lot_matches_equal(matches_df, expected):
    acquired_col = matches_df["lot.date"].alias("acquired")
    actual = collect_sorted_tuples(
        matches_df, "account_id", "currency", acquired_col, "outflow.date", "quantity"
    )
    assert len(actual) == len(expected)
    assert {(*match[:-1], Fraction(match[-1])) for match in actual} == expected


def test_fifo_reports_match_worked_example(spark):
    ledger_df = frame(spark, LEDGER, WORKED_EXAMPLE)
    snapshot_df = frame(
        spark, MARKET_SNAPSHOT, [{"id": "a", "symbol": "aaa", "current_price": 140}]
    )
    matches_df = oldest_first_pieces(get_lot_legs(ledger_df))
    assert [
        row[4:] for row in collect_sorted_tuples(gains.get_disposals(matches_df))
    ] == [
        (1, 150, 100, 50, "short"),
        (1, 150, 100, 50, "long"),
        (1, 150, 200, -50, "short"),
    ]
    assert collect_sorted_tuples(gains.open_lots(matches_df)) == [
        (1, datetime(2022, 6, 1), "AAA", 200, 2, 400)
    ]
    losses_df = gains.find_loss_candidates(
        matches_df, snapshot_df, datetime(2024, 1, 1)
    )
    assert collect_sorted_tuples(
        losses_df, "quantity_sold", "proceeds", "cost_basis", "loss"
    ) == [(2, 280, 400, -120)]
    summary = collect_sorted_tuples(valuation.coin_summary(ledger_df, snapshot_df))[0]
    assert summary == (1, "AAA", 140, 5, 3, 2, 800, 400, 400, 280, -120, 50)


@pytest.mark.parametrize("seed", [1, 2])
def test_fifo_matches_reference(spark, any_group_limit, seed):
    ledger = generate_edge_case_ledger(seed)
    matches_df = oldest_first_pieces(get_lot_legs(frame(spark, LEDGER, ledger)))
    assert_lot_matches_equal(matches_df, compute_expected_lot_matches(ledger, oldest))


def test_hifo_matches_reference(spark, any_group_limit):
    days = [datetime(2020, 1, 1) + timedelta(days=n) for n in range(40)]
    single_lot_rows = [make_transaction(days[5], got=(20, "ONE", 50))]
    single_lot_rows += [
        make_transaction(day + timedelta(hours=1), gave=(1, "ONE")) for day in days
    ]
    # These unit costs are indistinguishable at double precision.
    near_tie_rows = [
        (
            make_transaction(day, got=(f"3.{n * 7 % 10:018}", "TIE", 1), account=9)
            if n % 4 < 3
            else make_transaction(day, gave=(4, "TIE"), account=9)
        )
        for n, day in enumerate(days)
    ]
    ledger = generate_edge_case_ledger(3, size=150) + [
        make_typed_row(LEDGER, row) for row in single_lot_rows + near_tie_rows
    ]
    matches_df = match_lots_hifo(get_lot_legs(frame(spark, LEDGER, ledger)))
    assert_lot_matches_equal(matches_df, compute_expected_lot_matches(ledger, dearest))


def test_average_cost_matches_reference(spark, any_group_limit):
    ledger = generate_edge_case_ledger(4)
    pools_df = compute_average_cost_positions(
        get_lot_legs(frame(spark, LEDGER, ledger))
    )
    assert_same_rows(pools_df, compute_expected_pools(ledger))


def test_average_cost_and_hifo_match_reference_on_sample_ledger(spark, data_dir):
    location = data_dir / "sf0.001"
    ledger = pq.read_table(location / "ledger.parquet").to_pylist()
    assert_same_rows(
        tax.average_cost_positions(spark, str(location)), compute_expected_pools(ledger)
    )

    exchanges = [row for row in ledger if row["received_currency"] is not None]
    sale_keys = {(row["account_id"], row["date"]) for row in exchanges}
    columns = ("account_id", "currency", "date_acquired", "date_sold", "quantity")
    matches = [
        dict(zip(columns, match))
        for match in compute_expected_lot_matches(ledger, dearest)
    ]
    expected = [
        match
        for match in matches
        if (match["account_id"], match["date_sold"]) in sale_keys
    ]
    assert_same_rows(
        tax.highest_cost_disposals(spark, str(location)).select(*columns), expected
    )


def test_compare_cost_methods_reports_gain_per_method(spark, tmp_path):
    unsold = make_transaction("2022-01-01", got=(1, "AAA", None), account=2)
    oversold = make_transaction(
        "2022-01-01", got=(7, "USD", 7), gave=(1, "AAA"), account=3
    )
    write_rows(tmp_path / "ledger.parquet", LEDGER, [*WORKED_EXAMPLE, unsold, oversold])
    assert collect_sorted_tuples(tax.compare_cost_methods(spark, str(tmp_path))) == [
        pytest.approx((1, 450 - 400, 450 - 600, 450 - 480)),
        (2, 0, 0, 0),
        (3, 7, 7, 7),
    ]


def test_loss_candidates_exclude_break_even_lots(spark):
    lots = [
        make_transaction("2024-01-01", got=(3, "AAA", "2.1")),
        make_transaction("2024-01-02", got=(3, "AAA", "2.100000000000000001")),
    ]
    snapshot_df = frame(
        spark, MARKET_SNAPSHOT, [{"id": "a", "symbol": "aaa", "current_price": "0.7"}]
    )
    matches_df = oldest_first_pieces(get_lot_legs(frame(spark, LEDGER, lots)))
    (candidate,) = collect_dicts(
        gains.find_loss_candidates(matches_df, snapshot_df, datetime(2025, 1, 1))
    )
    assert candidate["date_acquired"] == datetime(2024, 1, 2)


def test_capital_gains_export_is_partitioned_by_tax_year(spark, tmp_path):
    oversold = make_transaction("2024-03-01", got=(30, "USD", 30), gave=(3, "AAA"))
    ledger_df = frame(spark, LEDGER, [*WORKED_EXAMPLE, oversold])
    disposals_df = gains.get_disposals(oldest_first_pieces(get_lot_legs(ledger_df)))
    report_path = tmp_path / "report"
    totals_df = export_capital_gains(disposals_df, str(report_path))
    assert collect_sorted_tuples(
        totals_df, "tax_year", "term", "sale_count", "gain"
    ) == [
        (2023, "long", 1, 50),
        (2023, "short", 2, 0),
        (2024, "long", 1, -380),
        (2024, "unknown", 1, 10),
    ]
    assert pq.read_table(report_path / "tax_year=2023" / "section=lines").num_rows == 3
    assert pq.read_table(report_path / "tax_year=2024" / "section=totals").num_rows == 2
    with pytest.raises(Exception, match="already exists"):
        export_capital_gains(disposals_df, str(report_path))
