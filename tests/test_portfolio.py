import random
from bisect import bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from basisbook.analytics.exposure import compute_portfolio_concentration
from basisbook.operators import valuation
from basisbook.operators.calendar import ReportingWindow
from basisbook.operators.cutoffs import value_portfolio_at_requests
from basisbook.operators.holdings import get_holdings_at
from basisbook.plans import portfolio
from basisbook.queries.inputs import AS_OF_CONF, TODAY_CONF, load_valuation_inputs
from basisbook.queries.portfolio import portfolio_as_of
from basisbook.sources import tables
from basisbook.sources.store import Store
from tests.support import (
    assert_same_rows,
    frame,
    collect_dicts,
    make_transaction,
    collect_sorted_tuples,
    write_rows,
)

WINDOW = ReportingWindow.ending(datetime(2024, 1, 5, 12), days=4)

TRANSACTIONS = [
    # An opening balance from before the window.
    make_transaction("2023-12-30 09:00", got=(2, "AAA", 200), gave=(200, "USD", 200)),
    # Exactly at a cutoff, then one second after it.
    make_transaction("2024-01-02 12:00", got=(10, "BBB", 50), gave=(50, "USD", 50)),
    make_transaction(
        "2024-01-02 12:00:01", got=(1, "AAA", 120), fee_amount="0.5", fee_currency="AAA"
    ),
    # A dust balance, and a lowercase symbol that is tracked as a separate position.
    make_transaction("2024-01-03 08:00", got=(5, "DST", 1)),
    make_transaction("2024-01-03 09:00", got=(1, "aaa", 90)),
    make_transaction("2024-01-04 10:00", got=(20, "BBB", 130), gave=(1, "AAA", 100)),
    make_transaction("2024-01-04 11:00", gave=(3, "NEG", 30)),
    make_transaction("2024-01-05 11:00", got=(210, "USD", 210), gave=(30, "BBB", 180)),
    # After the last cutoff.
    make_transaction("2024-01-05 13:00", got=(7, "AAA", 900), gave=(900, "USD", 900)),
]
HISTORY = [
    ("aaa", "2024-01-02", 110),
    ("aaa", "2024-01-03", 120),
    ("aaa", "2024-01-04", 130),
    ("aaa", "2024-01-05", 999),
    ("bbb", "2024-01-02", 5),
    ("bbb", "2024-01-04", "6.5"),
    ("dst", "2024-01-03", 4),
]
SNAPSHOT = [
    {"id": "a-coin", "symbol": "aaa", "current_price": 140, "market_cap": 9},
    {"id": "a-copy", "symbol": "aaa", "current_price": 1, "market_cap": 9},
    {"id": "a-blank", "symbol": "aaa", "current_price": 2},
    {"id": "b-coin", "symbol": "bbb", "current_price": 7},
]


@pytest.fixture
def store(spark, tmp_path):
    write_rows(tmp_path / "ledger.parquet", tables.LEDGER, TRANSACTIONS)
    write_rows(tmp_path / "price_history.parquet", tables.PRICE_HISTORY, HISTORY)
    write_rows(tmp_path / "market_snapshot.parquet", tables.MARKET_SNAPSHOT, SNAPSHOT)
    return Store(spark, str(tmp_path))


def collect_by_day(df, *columns):
    return [
        (day.day, *rest) for day, *rest in collect_sorted_tuples(df, "date", *columns)
    ]


def inputs(store):
    return store.read(tables.LEDGER), portfolio.read_daily_prices(store, WINDOW.today)


def test_positions_and_totals_match_worked_example(store):
    for _ in range(2):
        portfolio.build_portfolio(store, WINDOW)
    assert collect_by_day(
        store.read(tables.PORTFOLIO), "coin", "quantity", "value", "cost_basis"
    ) == [
        (2, "AAA", 2, 220, 200),
        (2, "BBB", 10, 50, 50),
        (3, "AAA", 3, 360, 320),
        (3, "aaa", 1, 120, 90),
        (4, "AAA", 2, 260, 220),
        (4, "BBB", 30, 195, 180),
        (4, "aaa", 1, 130, 90),
        (5, "AAA", 2, 280, 220),
        (5, "aaa", 1, 140, 90),
    ]
    totals = collect_by_day(portfolio.read_totals(store), "value", "cost_basis")
    assert totals == [(2, 270, 250), (3, 480, 410), (4, 585, 490), (5, 420, 310)]


def test_daily_portfolio_matches_as_of_valuation_at_each_cutoff(spark, store):
    daily_df = valuation.build_daily_portfolio(*inputs(store), WINDOW)
    columns = ("coin", "quantity", "value", "cost_basis")
    cutoffs = collect_sorted_tuples(WINDOW.cutoffs(spark))
    assert [cutoff for _, cutoff in cutoffs] == [
        datetime(2024, 1, day, 12) for day in (2, 3, 4, 5)
    ]
    assert collect_sorted_tuples(daily_df, "date", *columns) == [
        (day, *position)
        for day, cutoff in cutoffs
        for position in collect_sorted_tuples(
            valuation.value_portfolio_as_of(*inputs(store), cutoff), *columns
        )
    ]


def test_shorter_window_overwrites_positions_but_preserves_older_totals(store):
    portfolio.build_portfolio(store, WINDOW)
    portfolio.build_portfolio(
        store, ReportingWindow.ending(datetime(2024, 1, 5, 14), days=1)
    )
    assert set(collect_by_day(store.read(tables.PORTFOLIO))) == {(5,)}
    values = collect_by_day(store.read(tables.DAILY_VALUE), "value")
    assert values == [(2, 270), (3, 480), (4, 585), (5, 1400)]


def test_missing_prices_can_be_reported_or_forward_filled(store):
    unpriced_df = valuation.find_unpriced_positions(*inputs(store), WINDOW)
    assert collect_sorted_tuples(
        unpriced_df, "coin", "reason", "day_count", "first_date"
    ) == [("BBB", "no_row", 1, date(2024, 1, 3))]
    filled_totals_df = valuation.compute_forward_filled_totals(*inputs(store), WINDOW)
    assert collect_by_day(
        filled_totals_df, "stale_positions", "oldest_price_days", "value"
    )[1] == (3, 1, 1, 530)


def test_daily_position_uses_highest_request_id_where_coin_is_held(spark, store):
    sale_time = datetime(2024, 1, 5, 11)
    requests = [
        (1, 1, "2024-01-05 14:00"),
        (2, 1, "2024-01-05 03:00"),
        (3, 1, sale_time - timedelta(microseconds=1)),
        (4, 1, sale_time),
        (5, 1, None),
        (6, 2, sale_time),
    ]
    ledger_df, prices_df = inputs(store)
    positions_df = value_portfolio_at_requests(
        ledger_df, frame(spark, tables.VALUATION_REQUESTS, requests), prices_df
    )
    assert collect_sorted_tuples(positions_df, "coin", "quantity", "request_id") == [
        ("AAA", 2, 4),
        ("BBB", 30, 3),
        ("aaa", 1, 4),
    ]


def test_valuation_handles_many_holding_periods_and_request_days(
    spark, any_group_limit
):
    rng = random.Random(22)
    start = datetime(2024, 1, 1)

    def sample_timestamps(count):
        return [
            start + timedelta(hours=hours) for hours in rng.sample(range(4_000), count)
        ]

    timestamps = sorted(sample_timestamps(400))
    quantities = [n // 2 + 1 for n in range(len(timestamps))]
    ledger = [
        make_transaction(
            timestamp, **{"gave" if n % 2 else "got": (quantities[n], "AAA", 5)}
        )
        for n, timestamp in enumerate(timestamps)
    ]
    requests = [(n, 1, cutoff) for n, cutoff in enumerate(sample_timestamps(700))]
    expected = {}
    for request_id, _, cutoff in requests:
        if (transaction_count := bisect_right(timestamps, cutoff)) % 2:
            expected[cutoff.date()] = (
                cutoff.date(),
                quantities[transaction_count - 1],
                request_id,
            )
    prices = [("aaa", start.date() + timedelta(days), 1) for days in range(170)]
    specs = (tables.LEDGER, tables.VALUATION_REQUESTS, tables.PRICE_HISTORY)
    positions_df = value_portfolio_at_requests(
        *map(partial(frame, spark), specs, (ledger, requests, prices))
    )
    assert collect_sorted_tuples(
        positions_df, "date", "quantity", "request_id"
    ) == sorted(expected.values())


def test_restatement_matches_full_rebuild(spark, store):
    late_transactions = [
        make_transaction("2024-01-04 01:00", gave=(1, "aaa", 90)),
        make_transaction("2024-01-03 01:00", got=(1, "DST", "0.000000000000000001")),
        make_transaction("2024-01-05 01:00", got=(1, "BBB", 6), account=2),
        make_transaction("2024-01-06 01:00", got=(1, "AAA", 6)),
    ]
    import_rows = [
        {"import_id": n, "arrived_at": "2024-01-06", **row}
        for n, row in enumerate(late_transactions)
    ]
    imports_df = frame(spark, tables.LEDGER_IMPORTS, import_rows)
    portfolio.rebuild_positions(store, WINDOW)
    for _ in range(2):
        report_df = portfolio.restate_after_imports(store, imports_df, WINDOW)
        assert collect_by_day(
            report_df, "account_id", "changed_positions", "old_value", "new_value"
        ) == [
            (3, 1, 1, 480, 504),
            (4, 1, 1, 585, 455),
            (5, 1, 1, 420, 280),
            (5, 2, 1, None, 7),
        ]
    rebuilt_df = valuation.build_daily_portfolio(*inputs(store), WINDOW)
    assert_same_rows(store.read(tables.PORTFOLIO), collect_dicts(rebuilt_df))


def test_concentration_ties_are_unaffected_by_floating_point_error(spark):
    ledger = [
        make_transaction("2024-01-01", got=(1, "AAA", 5)),
        make_transaction("2024-01-02", got=(1, "BBB", 5)),
        make_transaction("2024-01-03", got=(2, "bbb", 5)),
    ]
    history = [("aaa", "2024-01-04", "0.3"), ("bbb", "2024-01-04", "0.1")]
    prices_df = frame(spark, tables.PRICE_HISTORY, history)
    concentration_df = compute_portfolio_concentration(
        frame(spark, tables.LEDGER, ledger), prices_df, WINDOW
    )
    assert collect_by_day(concentration_df, "symbols", "top_symbol") == [(4, 2, "aaa")]


def test_netting_large_quantities_preserves_decimal_precision(spark):
    quantity_prefix = "1234567890123456789.12345678901234567"
    rows = [
        make_transaction("2024-01-01", got=(f"{quantity_prefix}8", "AAA", 9)),
        make_transaction("2024-01-02", gave=(f"{quantity_prefix}7", "AAA", 1)),
    ]
    holdings_df = get_holdings_at(frame(spark, tables.LEDGER, rows), WINDOW.end)
    assert collect_sorted_tuples(holdings_df, "quantity") == [(Decimal("1e-18"),)]


def test_window_accepts_zero_days_and_rejects_negative_days(store):
    portfolio.build_portfolio(store, ReportingWindow.ending(WINDOW.end, days=0))
    assert (
        collect_sorted_tuples(store.read(tables.PORTFOLIO))
        == collect_sorted_tuples(store.read(tables.DAILY_VALUE))
        == []
    )
    with pytest.raises(ValueError):
        ReportingWindow.ending(WINDOW.end, days=-1)


@pytest.mark.parametrize(
    ("as_of", "value", "unread"),
    [
        ("2024-01-04T12:00", 130, "market_snapshot"),
        ("2024-01-05T12:00", 140, "price_history"),
    ],
)
def test_only_today_is_priced_from_the_snapshot(
    spark, store, configure, as_of, value, unread
):
    configure(TODAY_CONF, "2024-01-05")
    configure(AS_OF_CONF, as_of)
    positions_df = portfolio_as_of(spark, store.folder.uri)
    assert collect_sorted_tuples(positions_df.filter("coin = 'aaa'"), "value") == [
        (value,)
    ]
    assert not any(unread in file for file in positions_df.inputFiles())


def test_daily_build_scans_ledger_once_without_shuffling_daily_rows(
    spark, data_dir, capsys
):
    positions_df = valuation.build_daily_portfolio(
        *load_valuation_inputs(spark, str(data_dir / "sf0.001"))
    )
    positions_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ledger.parquet") == 1
    assert "LessThanOrEqual(date," in plan
    assert "fee_amount" not in plan
    assert not any(
        slow_operator in plan for slow_operator in ("NestedLoop", "Cartesian", "Python")
    )
    assert plan.index("Generate") < plan.index("Exchange")
