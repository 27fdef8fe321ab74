"""Check reports against hand-calculated values at the default as-of time, 2025-06-30 12:00."""

from datetime import date, datetime, timedelta
from statistics import stdev

import pytest

from basisbook.queries import accounts, feeds, market, portfolio, risk, symbols, tax
from basisbook.sources import tables
from tests.support import (
    make_response,
    make_transaction,
    collect_sorted_tuples,
    write_rows,
)

MIN_AMOUNT = "0.000000000000000001"
JAN_1 = 1704067200000


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks its full sorted output."""

    def assert_query_result(query, expected, **table_rows):
        for spec in tables.BASE_TABLES + tables.LANDING_TABLES:
            write_rows(
                tmp_path / f"{spec.name}.parquet", spec, table_rows.get(spec.name, [])
            )
        approx_expected = [tuple(map(roughly, row)) for row in expected]
        assert collect_sorted_tuples(query(spark, str(tmp_path))) == approx_expected

    return assert_query_result


def roughly(value):
    is_number = isinstance(value, int | float) and not isinstance(value, bool)
    return (
        pytest.approx(value, rel=1e-12, abs=0 if value else 1e-12)
        if is_number
        else value
    )


def jan(day):
    return datetime(2024, 1, day)


def june(day):
    return date(2025, 6, day)


def make_quote(symbol, price, market_cap=None, coin_id=None):
    return {
        "id": coin_id or symbol,
        "symbol": symbol,
        "current_price": price,
        "market_cap": market_cap,
    }


def test_net_positions_are_exact_at_both_thresholds(check):
    ledger = [
        make_transaction(jan(1), got=("0.1", "ZERO", 9), gave=(9, "USD", None)),
        make_transaction(jan(2), got=("0.2", "ZERO", None), gave=("0.3", "ZERO", 1)),
        make_transaction(jan(3), got=(1, "ONE", 1), fee_amount=5, fee_currency="FEE"),
        make_transaction(
            jan(4), got=(MIN_AMOUNT, "one", f"1{MIN_AMOUNT[1:]}"), gave=(4, None, 4)
        ),
        make_transaction(jan(5), got=(None, "")),
    ]
    expected = [
        (1, "", 0, 0, 0, 0, 0, 0, False),
        (1, "ONE", 1, 1, 0, 0, 1, 1, False),
        (1, "USD", 0, 0, 9, 0, -9, 0, False),
        (1, "ZERO", 0.3, 9, 0.3, 1, 0, 8, False),
        (1, "one", 1e-18, 1, 0, 0, 1e-18, 1, True),
    ]
    check(portfolio.net_positions, expected, ledger=ledger)


def test_legs_use_transaction_date_price_without_fallback(check):
    today = datetime(2025, 6, 30, 23)
    check(
        portfolio.value_ledger_legs,
        [
            (1, jan(1), "fee", "aaa", None, 10, 0),
            (1, jan(1), "received", "AAA", 2, 10, 20),
            (1, jan(1), "sent", "BBB", 3, 0, 0),
            (1, jan(2), "received", "AAA", 2, None, 0),
            (1, today, "received", "AAA", -1, 7, -7),
            (1, today, "sent", "BBB", 1, None, 0),
        ],
        ledger=[
            make_transaction(jan(1), (2, "AAA"), (3, "BBB"), fee_currency="aaa"),
            make_transaction(jan(2), (2, "AAA"), (5, None)),
            make_transaction(today, (-1, "AAA"), (1, "BBB")),
        ],
        price_history=[
            ("aaa", "2024-01-01", 10),
            ("bbb", "2024-01-01", 0),
            ("bbb", june(30), 9),
        ],
        market_snapshot=[make_quote("aaa", 7, 0), make_quote("aaa", 99, None, "a")],
    )


def test_holder_outside_top_10_counts_toward_totals_but_is_not_listed(check):
    ledger = [
        make_transaction(jan(1), got=(1, "AAA", 5), account=n) for n in range(1, 12)
    ]
    ledger.append(make_transaction(jan(2), got=(9, "aaa", 5), account=7))
    ledger.append(make_transaction(jan(2), got=(50, "AAA", 1), account=12))
    tied_accounts = [n for n in range(1, 11) if n != 7]
    expected = [("aaa", 1, 7, 10, 30, 11, 0.5)]
    expected += [
        ("aaa", rank, n, 1, 3, 11, 0.05) for rank, n in enumerate(tied_accounts, 2)
    ]
    check(
        risk.top_holders,
        expected,
        ledger=ledger,
        market_snapshot=[make_quote("aaa", 3)],
    )


def test_exposure_normalizes_symbol_case_and_ignores_negative_balances(check):
    check(
        risk.daily_coin_exposure,
        [
            ("aaa", june(28), 1, 3, 30, 12, 0.75),
            ("aaa", june(29), 2, 7, 140, 21, 1),
            ("bbb", june(28), 1, 5, 10, 2, 0.25),
        ],
        ledger=[
            make_transaction(jan(1), got=(1, "AAA", 5)),
            make_transaction(jan(2), got=(2, "aaa", 7)),
            make_transaction("2025-06-28 12:00:01", got=(4, "AAA", 9), account=2),
            make_transaction(
                jan(1), got=(5, "BBB", 2), gave=(100, "AAA", 9), account=3
            ),
        ],
        price_history=[
            ("aaa", june(28), 10),
            ("aaa", june(29), 20),
            ("bbb", june(28), 2),
        ],
    )


def test_holding_period_ends_at_zero_balance_or_cost_basis_of_one(check):
    ledger = [
        make_transaction(jan(1), got=(2, "AAA", 10)),
        make_transaction(jan(2), got=(9, "AAA", 0), gave=(6, "AAA", 0)),
        make_transaction(jan(3), gave=(5, "AAA", 2)),
        make_transaction(jan(4), got=(1, "AAA")),
        make_transaction(jan(5), gave=(None, "AAA", 7)),
        make_transaction(jan(6), got=(None, "AAA", MIN_AMOUNT)),
    ]
    periods = [(jan(1), jan(3), 2, 5), (jan(4), jan(5), 1, 1), (jan(6), None, 1, 1)]
    check(
        accounts.holding_periods,
        [(1, "AAA", *period) for period in periods],
        ledger=ledger,
    )


def test_negative_balance_period_ends_at_exactly_zero(check):
    ledger = [
        make_transaction(jan(1), gave=("0.3", "AAA")),
        make_transaction(jan(2), got=("0.1", "AAA"), gave=(50, "usd")),
        make_transaction(jan(3), got=("-0.1", "AAA")),
        make_transaction(jan(4), got=("0.3", "AAA")),
        make_transaction(jan(5), gave=(MIN_AMOUNT, "AAA")),
    ]
    periods = [(jan(1), jan(4), 3, -0.3, jan(1)), (jan(5), None, 1, -1e-18, jan(5))]
    check(
        accounts.negative_balance_spells,
        [(1, "AAA", *period) for period in periods],
        ledger=ledger,
    )


def test_exactly_twice_or_half_market_value_is_not_off_market(check):
    costs = ["0.6", "0.600000000000000001", "0.15", "0.149999999999999999", "0"]
    times = [jan(1) + timedelta(hours=n) for n in range(5)]
    ledger = [
        make_transaction(timestamp, got=(3, "AAA", cost))
        for timestamp, cost in zip(times, costs)
    ]
    check(
        accounts.off_market_trades,
        [(1, times[1], "aaa", 0.6, 0.3, 2), (1, times[3], "aaa", 0.15, 0.3, 0.5)],
        ledger=[*ledger, make_transaction(jan(2), got=(3, "AAA", 99))],
        price_history=[("aaa", "2024-01-01", "0.1")],
    )


def test_income_is_aggregated_by_type_and_calendar_year(check):
    ledger = [
        make_transaction(
            "2023-12-31 23:59:59.999999", got=(1, "A", 3), type=" Reward "
        ),
        make_transaction(jan(1), got=(1, "A", 5), type="INTEREST", fee_cost_basis=2),
        make_transaction(
            jan(2), got=(1, "A", -1), type="airdrop", fee_realized_return=4
        ),
        make_transaction(
            jan(3), got=(1, "A", 100), fee_cost_basis="0.5", realized_return=-10
        ),
    ]
    expected = [(1, 2023, 1, 0, 3, 0, 0, 0, 0), (1, 2024, 3, 1, 0, 5, -1, 2.5, -6)]
    check(tax.yearly_income_and_fees, expected, ledger=ledger)


def test_reported_gain_is_counted_once_for_multi_lot_sale(check):
    ledger = [
        make_transaction(jan(1), got=(1, "AAA", 10)),
        make_transaction(jan(2), got=(2, "AAA", 40)),
        make_transaction(jan(3), (100, "USD", 100), (2, "AAA"), realized_return=60),
        make_transaction(jan(4), (50, "USD", 50), (2, "AAA")),
        make_transaction(jan(5), gave=(1, "AAA"), realized_return=999),
    ]
    check(
        tax.reconcile_realized_returns,
        [(1, "AAA", 2024, 2, 1, 1, 60, 100, -40)],
        ledger=ledger,
    )


def test_value_at_risk_is_19th_worst_result_with_ties_counted_separately(check):
    def make_price_history(symbol, lows):
        prices = [price for low in lows for price in (low, 100)]
        return [
            (symbol, june(29) - timedelta(n), price) for n, price in enumerate(prices)
        ]

    check(
        risk.value_at_risk,
        [(1, 200, 20, (100 + 18 * 20) / 19), (2, 200, 0, 18 * 20 / 19)],
        ledger=[
            make_transaction(jan(1), got=(2, coin, 9), account=n)
            for n, coin in enumerate("AB", 1)
        ],
        price_history=make_price_history("a", [50, *[90] * 20])
        + make_price_history("b", [90] * 18),
        market_snapshot=[make_quote("a", 100), make_quote("b", 100)],
    )


# Daily growth factors are 1.2, 0.5 and 2 regardless of deposits; June 30 has no price.
VOLATILE_PRICE_TABLES = {
    "ledger": [
        make_transaction(jan(1), got=(1, "A", 9)),
        make_transaction(june(28), got=(50, "A", 9)),
    ],
    "price_history": [
        ("a", june(26 + n), price) for n, price in enumerate([10, 12, 6, 12])
    ]
    + [("m", june(26 + n), price, 1) for n, price in enumerate([400, 440, 330, 495])],
}


def test_returns_and_drawdown_ignore_deposits(check):
    check(
        risk.return_and_drawdown,
        [(1, 3, 0.2, stdev([1.2, 0.5, 2]), 0.5)],
        **VOLATILE_PRICE_TABLES,
    )


def test_beta_is_two_when_daily_returns_are_twice_market_returns(check):
    expected = [(1, 3, 0.2, 495 / 400 - 1, 2, stdev([0.1, -0.25, 0.5]))]
    check(risk.returns_against_market, expected, **VOLATILE_PRICE_TABLES)


def test_price_availability_changes_are_attributed_to_holdings(check):
    check(
        risk.monthly_value_attribution,
        [(1, date(2025, 5, 1), 2 * 1, 2 * 10), (1, june(1), 2 * 4, 3 * 15 - 5 * 15)],
        ledger=[
            make_transaction(jan(1), got=(2, "A", 9)),
            make_transaction(june(1), got=(3, "A", 9)),
        ],
        price_history=[
            ("a", "2025-05-30", 10),
            ("a", "2025-05-31", 11),
            ("a", june(1), 15),
        ],
    )


def test_index_weights_by_prior_day_market_cap_and_skips_days_without_constituents(
    check,
):
    history = [
        ("a", 1, 10, 30),
        ("a", 2, 20, 5),
        ("a", 3, 10, 9),
        ("a", 5, 1, 7),
        ("a", 6, 3, 0),
    ]
    history += [
        ("b", 1, 4, 10),
        ("b", 2, 4, 5),
        ("b", 3, 2, 1),
        ("c", 1, 1, 0),
        ("c", 2, 9, None),
    ]
    expected = [
        (june(2), 2, 1.75, 175, "a", 0.75),
        (june(3), 2, 0.5, 87.5, "a", 0.5),
        (june(6), 1, 3, 262.5, "a", 1),
    ]
    dated_history = [(symbol, june(day), *rest) for symbol, day, *rest in history]
    check(market.market_index, expected, price_history=dated_history)


def test_candles_skip_unpriced_days_and_weight_by_positive_volumes(check):
    daily_rows = [(1, 0, 99), (2, 4, 1), (3, 9, -5), (4, 2, None), (30, 8, 3)]
    history = [
        ("a", june(day), price, None, volume) for day, price, volume in daily_rows
    ]
    july = date(2025, 7, 1)
    expected = [
        ("a", june(1), 4, 4, 9, 2, 8, 4, 7),
        ("a", july, 1, 5, 5, 5, 5, 0, None),
    ]
    check(market.monthly_candles, expected, price_history=[*history, ("a", july, 5)])


def test_coin_outside_top_250_counts_toward_market_cap_but_is_not_listed(check):
    small_caps = [make_quote(f"s{n:03}", 1, 1) for n in range(250)]
    large_caps = [
        make_quote("a", 2, 750, "x"),
        make_quote("a", 3, 750, "y"),
        make_quote("a", 4, None, "b"),
    ]
    expected = [("a", 1, "x", 2, 750, 2, 0.75)]
    expected += [(f"s{n:03}", n + 2, f"s{n:03}", 1, 1, 0, 0.001) for n in range(249)]
    snapshot = [*small_caps, *large_caps, make_quote(None, 1, 9_999, "nameless")]
    check(market.top_coins_by_market_cap, expected, market_snapshot=snapshot)


def test_price_changes_require_exact_lookback_date_and_extremes_use_earliest_date(
    check,
):
    year_ago, nulls = date(2024, 6, 9), [None] * 3
    prices = [(year_ago, 5), (june(1), 10), (june(7), 0), (june(8), 5), (june(9), 10)]
    expected = [
        ("a", year_ago, 5, None, None, *nulls, None, 5, year_ago, 5, year_ago),
        ("a", june(1), 10, None, None, *nulls, None, 10, june(1), 5, year_ago),
        ("a", june(8), 5, None, -50, *nulls, None, 10, june(1), 5, year_ago),
        ("a", june(9), 10, 100, None, *nulls, 100, 10, june(1), 5, year_ago),
    ]
    check(
        market.price_changes_and_extremes,
        expected,
        price_history=[("a", *p) for p in prices],
    )


def test_revisions_include_only_stored_days_with_changed_values(check):
    # Synthetic chart whose first price equals the stored value, written in scientific notation.
    days = [JAN_1 + n * 86_400_000 for n in range(4)]
    prices = ", ".join(
        f"[{day}, {price}]" for day, price in zip(days, ["15e-1", "null", 3, 4])
    )
    caps = ", ".join(
        f"[{day}, {cap}]" for day, cap in zip(days, ["null", "null", MIN_AMOUNT])
    )
    chart = f'{{"prices": [{prices}], "market_caps": [{caps}]}}'
    stored_rows = [
        ("a", "2024-01-01", "1.5"),
        ("a", "2024-01-02", 2),
        ("a", "2024-01-03", 3, 0),
    ]
    check(
        feeds.price_revisions,
        [
            ("a", date(2024, 1, 2), 2, None, True, False, False),
            ("a", date(2024, 1, 3), 3, 3, False, True, False),
        ],
        user_coins=[("a", "coin")],
        price_history=stored_rows,
        chart_responses=[make_response(1, chart, id="coin")],
    )


def test_refetch_reason_comes_from_latest_attempt_today(check):
    # Synthetic responses, some intentionally malformed.
    attempts = [
        ("done", "{}", 200),
        ("done", "", 429),
        ("slow", "{}", 502),
        ("slow", "{}", 429),
    ]
    attempts += [("cut", "", 429), ("cut", '{"prices": [', 200), ("lost", None, None)]
    responses = [
        make_response(n, body, status=code, id=coin)
        for n, (coin, body, code) in enumerate(attempts)
    ]
    check(
        feeds.charts_to_refetch,
        [
            ("cut", "cut", 2, 1, "bad_payload", None),
            ("lost", "lost", 1, 0, "failed", None),
            ("old", "old", 0, 0, "not_requested", june(2)),
            ("slow", "slow", 2, 1, "throttled", None),
        ],
        user_coins=[(name, name) for name in ("done", "slow", "cut", "lost", "old")]
        + [("none",)],
        chart_responses=[
            *responses,
            make_response(9, "{}", "2025-06-29 23:59", id="old"),
        ],
        price_history=[("old", june(1), 1), ("old", june(2), None)],
    )


def test_stale_mapping_reports_first_applicable_issue(check):
    received = [(1, "AAA"), (1, "OLD"), (1, "old"), (2, "Old"), (3, "idle ")]
    check(
        symbols.stale_mappings,
        [
            ("blank", "", "no_id", None, 0, 0),
            ("gone", "g", "not_in_catalog", None, 2, 0),
            ("idle", "i", "unused", "idle", 1, 0),
            ("old", "o", "symbol_differs", "OLD", 0, 2),
        ],
        user_coins=[
            ("aaa", "a"),
            ("blank", ""),
            ("gone", "g"),
            ("idle", "i"),
            ("old", "o"),
        ],
        coin_list=[
            ("a", "aaa"),
            ("g1", "gone"),
            ("g2", "gone"),
            ("i", "idle"),
            ("o", "OLD"),
        ],
        ledger=[
            make_transaction(jan(n), got=(1, coin), account=account)
            for n, (account, coin) in enumerate(received, 1)
        ],
    )
