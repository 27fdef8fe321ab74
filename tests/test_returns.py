from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from basisbook.analytics import market, price_series
from basisbook.analytics.money_weighted import compute_money_weighted_returns
from basisbook.queries import risk
from basisbook.sources.tables import LEDGER, MARKET_SNAPSHOT, PRICE_HISTORY
from tests.ledgers import NOW, generate_edge_case_ledger
from tests.support import frame, collect_dicts, make_transaction, collect_sorted_tuples

START = date(2000, 1, 1)


def make_price_series(symbol, prices, market_cap=None):
    return [
        (symbol, START + timedelta(n), price, market_cap)
        for n, price in enumerate(prices)
    ]


def create_current_prices_df(spark, **prices):
    rows = [{"symbol": symbol, "price": price} for symbol, price in prices.items()]
    return frame(spark, PRICE_HISTORY, rows).select("symbol", "price")


def assert_rate_zeroes_npv(position, ledger):
    cash_flows = []
    for row in ledger:
        if row["account_id"] == position["account_id"] and row["date"] <= NOW:
            age_years, usd_amount = (NOW - row["date"]) / timedelta(days=365), row[
                "received_cost_basis"
            ]
            if row["received_currency"] == position["coin"]:
                cash_flows.append((age_years, -float(usd_amount or 0)))
            if row["sent_currency"] == position["coin"]:
                paid_out = row["sent_cost_basis"] if usd_amount is None else usd_amount
                cash_flows.append((age_years, float(paid_out or 0)))

    def compute_npv(rate):
        return position["value"] + sum(
            usd_amount * (1 + rate) ** age_years for age_years, usd_amount in cash_flows
        )

    net_cash_flow = float(position["paid_out"] - position["paid_in"])
    assert net_cash_flow == pytest.approx(
        sum(usd_amount for _, usd_amount in cash_flows), abs=1e-6
    )
    rate = position["annual_rate"]
    assert (rate is not None) == (compute_npv(-0.99) * compute_npv(10) < 0)
    if rate is not None:
        assert compute_npv(rate - 1e-8) * compute_npv(rate + 1e-8) <= 0


def test_money_weighted_return_for_single_purchase(spark):
    ledger = [
        make_transaction(NOW - timedelta(days=730), got=(1, "AAA", 100)),
        make_transaction(NOW - timedelta(days=1), got=(1, "BBB", 100)),
    ]
    prices_df = create_current_prices_df(spark, aaa=121, bbb=200)
    positions_df = compute_money_weighted_returns(
        frame(spark, LEDGER, ledger), prices_df, NOW
    )
    rates = collect_sorted_tuples(positions_df, "coin", "annual_rate")
    assert rates == [("AAA", pytest.approx(0.1, abs=1e-10)), ("BBB", None)]


def test_money_weighted_returns_on_edge_case_ledger(spark):
    ledger = generate_edge_case_ledger(9, size=600, accounts=30)
    prices_df = create_current_prices_df(spark, aaa=9, bbb=14)
    positions = collect_dicts(
        compute_money_weighted_returns(frame(spark, LEDGER, ledger), prices_df, NOW)
    )
    assert any(position["annual_rate"] for position in positions)
    for position in positions:
        assert_rate_zeroes_npv(position, ledger)


def test_money_weighted_returns_on_sample_ledger(spark, data_dir):
    location = data_dir / "sf0.001"
    ledger = pq.read_table(location / "ledger.parquet").to_pylist()
    positions = collect_dicts(risk.money_weighted_return(spark, str(location)))
    assert positions
    for position in positions:
        assert_rate_zeroes_npv(position, ledger)


def test_ema_is_numerically_stable_over_long_series(spark):
    prices = [1 + n * 37 % 101 for n in range(12_000)]
    expected = [prices[0]]
    for price in prices[1:]:
        expected.append(price * 2 / 31 + expected[-1] * 29 / 31)
    stats_df = price_series.compute_rolling_stats(
        frame(spark, PRICE_HISTORY, make_price_series("aaa", prices))
    )
    assert [
        ema for _, ema in collect_sorted_tuples(stats_df, "date", "ema_30")
    ] == pytest.approx(expected, rel=1e-11)


def test_price_gaps_include_invalid_prices_and_trailing_missing_days(spark):
    history = make_price_series("aaa", [None, 0, 5, 5, -1, 5, 0]) + make_price_series(
        "bbb", [1] * 12
    )
    gaps_df = price_series.find_price_gaps(
        frame(spark, PRICE_HISTORY, history), date(2000, 1, 10)
    )
    actual = [
        (start.day, end.day, *rest)
        for _, start, end, *rest in collect_sorted_tuples(gaps_df)
    ]
    assert actual == [(1, 2, 2, 2, False), (5, 5, 1, 1, False), (7, 10, 4, 1, True)]


def test_spikes_exclude_prices_at_exactly_three_times_median(spark):
    history = [
        *make_price_series("exact", ["0.1", "0.1", "0.3", "0.1", "0.1"]),
        *make_price_series(
            "above", ["0.1", "0.1", "0.300000000000000001", "0.1", "0.1"]
        ),
        *make_price_series("third", ["0.3", "0.3", "0.1", "0.3", "0.3"]),
        *make_price_series("short", ["0.1", "9", "0.1"]),
    ]
    spikes_df = price_series.find_price_spikes(frame(spark, PRICE_HISTORY, history))
    assert collect_sorted_tuples(spikes_df, "symbol", "neighbours") == [("above", 4)]


def test_correlation_is_null_for_zero_variance_returns(spark):
    volatile_prices = [10, 12, 9, 14, 13, 17]
    constant_growth_prices = [Decimal("1.1") ** n for n in range(6)]
    history = (
        make_price_series("market", volatile_prices, 1)
        + make_price_series("flat", [1] * 6)
        + make_price_series("steady", constant_growth_prices)
    )
    history = frame(
        spark, PRICE_HISTORY, history + make_price_series("twin", volatile_prices)
    )
    betas = {
        row[0]: row[2:]
        for row in collect_sorted_tuples(market.compute_coin_betas(history, min_days=5))
    }
    assert betas["flat"] == (0, 0, None)
    assert betas["steady"] == (pytest.approx(0, abs=1e-12), pytest.approx(0.1), None)
    assert betas["twin"] == pytest.approx((1, 0, 1))

    snapshot_df = frame(spark, MARKET_SNAPSHOT, [(symbol, symbol) for symbol in betas])
    correlations_df = market.compute_coin_correlations(
        history, snapshot_df, date(2000, 1, 6), min_days=5
    )
    non_null_correlations = [
        row for row in collect_sorted_tuples(correlations_df) if row[-1] is not None
    ]
    assert (correlations_df.count(), non_null_correlations) == (
        6,
        [("market", "twin", 5, pytest.approx(1))],
    )
