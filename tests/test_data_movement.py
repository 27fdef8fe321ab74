"""Tests for shuffle and broadcast row counts when tables exceed the broadcast threshold."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from basisbook.analytics import exposure, swaps
from basisbook.functions import frames
from basisbook.operators import valuation
from basisbook.operators.calendar import ReportingWindow
from basisbook.operators.cutoffs import value_portfolio_at_requests
from basisbook.operators.lots.oldest_first import oldest_first_pieces
from basisbook.operators.lots.stock import get_lot_legs
from basisbook.operators.lots.wash_sales import adjust_for_wash_sales
from basisbook.plans import portfolio
from basisbook.queries.inputs import AS_OF_CONF, TODAY_CONF, WINDOW_DAYS_CONF
from basisbook.queries.portfolio import daily_totals
from basisbook.session import MAX_GROUP_ROWS_CONF
from basisbook.sources import tables
from basisbook.sources.scratch import materialize
from tests.support import frame, make_transaction, collect_sorted_tuples
from tests.traffic import DataMovementMetrics

SMALL_ROW_LIMIT = 20

WINDOW = ReportingWindow.ending(datetime(2024, 12, 31, 12), days=300)
ACCOUNTS, COINS = 3, 40
ACCOUNT_DAYS = ACCOUNTS * (WINDOW.days - 1)
POSITION_DAYS = ACCOUNT_DAYS * COINS


@pytest.fixture
def traffic(monkeypatch):
    """Record data movement for every Parquet write, with a broadcast limit of `SMALL_ROW_LIMIT`."""
    metrics = DataMovementMetrics()
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        metrics.run(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", SMALL_ROW_LIMIT)
    return metrics


@pytest.fixture
def token_sales(spark):
    """Return a ledger in which each of 200 tokens is sold for cash."""
    sales = [
        make_transaction("2024-01-01", (1, "USD"), (1, f"T{n}"), account=n)
        for n in range(200)
    ]
    return frame(spark, tables.LEDGER, sales)


@pytest.fixture
def savers(spark, store, configure):
    """Return a store where each account holds one of every coin, priced at 2 on all days but today."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 8)
    days = [WINDOW.first_day + timedelta(n) for n in range(WINDOW.days)]
    rows_by_table = {
        tables.LEDGER: [
            make_transaction(
                datetime(2023, 1, 1, 0, coin), (1, f"C{coin}", 5), account=account
            )
            for account in range(ACCOUNTS)
            for coin in range(COINS)
        ],
        tables.PRICE_HISTORY: [
            (f"c{coin}", day, 2) for coin in range(COINS) for day in days
        ],
        tables.MARKET_SNAPSHOT: [],
    }
    for spec, rows in rows_by_table.items():
        store.table(spec).replace(frame(spark, spec, rows).coalesce(1))
    return store


def read_ledger_and_prices(store):
    return store.read(tables.LEDGER), portfolio.read_daily_prices(store, WINDOW.today)


def test_lookup_join_replicates_only_hot_keys_regardless_of_key_type(spark, traffic):
    join_key = when(col("id") % 2 == 0, 7).otherwise(col("id")).cast("int")
    fact_df = spark.range(4_000).select("id", join_key).toDF("account_id", "key")
    dimension_df = spark.range(4_000).toDF("key")
    joined_df = frames.lookup_join(fact_df, dimension_df, ["key"], dimension_rows=4_000)
    assert traffic.run(joined_df) == 4_000
    assert not traffic.broadcasts
    assert sum(traffic.shuffles) < 8_200


def test_cash_out_routes_do_not_broadcast_large_levels(token_sales, traffic):
    assert traffic.run(swaps.find_cash_out_routes(token_sales)) == 201
    assert max(traffic.broadcasts, default=0) <= SMALL_ROW_LIMIT


def test_page_rank_does_not_broadcast_large_score_table(spark, traffic):
    swap_cycle = [
        make_transaction("2024-01-01", (1, f"T{n}"), (1, f"T{(n + 1) % 99}"), n)
        for n in range(99)
    ]
    assert (
        traffic.run(
            swaps.compute_currency_page_rank(frame(spark, tables.LEDGER, swap_cycle))
        )
        == 99
    )
    assert max(traffic.broadcasts, default=0) <= SMALL_ROW_LIMIT


def test_request_time_buckets_are_not_broadcast(spark, traffic):
    requests = [
        (n, 1, datetime(2024, 1, 1, 20) - timedelta(minutes=5 * n)) for n in range(200)
    ]
    purchases = [
        make_transaction(datetime(2024, 1, 1, 12, n), got=(1, "AAA", 9))
        for n in range(SMALL_ROW_LIMIT)
    ]
    valuations_df = value_portfolio_at_requests(
        materialize(frame(spark, tables.LEDGER, purchases)),
        materialize(frame(spark, tables.VALUATION_REQUESTS, requests)),
        materialize(frame(spark, tables.PRICE_HISTORY, [("aaa", "2024-01-01", 2)])),
    )
    assert traffic.run(valuations_df) == 1
    assert max(traffic.broadcasts) <= SMALL_ROW_LIMIT


def test_wash_sales_do_not_broadcast_large_set_of_holdings_with_losses(spark, traffic):
    purchases = [
        make_transaction("2024-01-01", (2, "AAA", 20), account=n) for n in range(100)
    ]
    sales = [
        make_transaction("2024-01-02", (5, "USD", 5), (1, "AAA"), account=n)
        for n in range(100)
    ]
    lot_matches_df = oldest_first_pieces(
        get_lot_legs(frame(spark, tables.LEDGER, purchases + sales))
    )
    assert traffic.run(adjust_for_wash_sales(lot_matches_df)) == 200
    assert max(traffic.broadcasts, default=0) <= SMALL_ROW_LIMIT


def test_restatement_does_not_shuffle_unaffected_positions(spark, savers, traffic):
    portfolio.rebuild_positions(savers, WINDOW)
    late_import = {
        "import_id": 1,
        "arrived_at": WINDOW.end,
        **make_transaction("2023-06-01", (1, "C0", 5)),
    }
    traffic.clear()
    imports_df = frame(spark, tables.LEDGER_IMPORTS, [late_import])
    report_df = portfolio.restate_after_imports(savers, imports_df, WINDOW)
    assert traffic.run(report_df) == WINDOW.days - 1
    assert sum(traffic.shuffles) < POSITION_DAYS / 5
    assert set(
        collect_sorted_tuples(report_df, "changed_positions", "old_value", "new_value")
    ) == {(1, 80, 82)}
    assert savers.read(tables.PORTFOLIO).count() == POSITION_DAYS


def test_anti_join_loses_no_rows_when_prefilter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(frames, "_SIEVE_WORDS", 1)
    unmatched_df = frames.prefiltered_anti_join(
        spark.range(2_000), spark.range(0, 2_000, 2), ["id"], ["id"]
    )
    assert collect_sorted_tuples(unmatched_df) == [(n,) for n in range(1, 2_000, 2)]


def test_daily_value_upsert_shuffles_one_row_per_account_and_day(savers, traffic):
    portfolio.rebuild_positions(savers, WINDOW)
    traffic.clear()
    portfolio.upsert_totals(savers, [tables.DAILY_VALUE])
    assert sum(traffic.shuffles) == ACCOUNT_DAYS
    assert (
        collect_sorted_tuples(savers.read(tables.DAILY_VALUE), "value")
        == [(80,)] * ACCOUNT_DAYS
    )


def test_cost_basis_upsert_preserves_unmatched_rows_without_shuffling_them(
    spark, savers, traffic
):
    closed_account_rows = [
        (account, "2024-06-01", 7.0) for account in range(ACCOUNTS, ACCOUNTS + 2_000)
    ]
    cost_table = savers.table(tables.DAILY_COST_BASIS)
    cost_table.replace(
        frame(spark, cost_table.spec, [(0, "2024-06-01", 1.0), *closed_account_rows])
    )
    portfolio.rebuild_positions(savers, WINDOW)
    traffic.clear()
    portfolio.upsert_totals(savers, [cost_table.spec])
    assert max(traffic.shuffles) <= ACCOUNT_DAYS
    assert (
        collect_sorted_tuples(cost_table.read(), "cost_basis")
        == [(7,)] * 2_000 + [(200,)] * ACCOUNT_DAYS
    )


def test_position_counts_shuffle_one_row_per_account_and_day(savers, traffic):
    portfolio.build_portfolio(savers, WINDOW)
    counts_df = valuation.compute_daily_totals(savers.read(tables.PORTFOLIO)).drop(
        "value", "cost_basis"
    )
    traffic.clear()
    assert traffic.run(counts_df) == sum(traffic.shuffles) == ACCOUNT_DAYS
    totals_df = portfolio.read_totals(savers, counts_df.filter("account_id = 1")).drop(
        "date"
    )
    assert collect_sorted_tuples(totals_df) == [(1, COINS, 80, 200)] * (WINDOW.days - 1)


def test_concentration_shuffles_monthly_instead_of_daily_rows(savers, traffic):
    concentration_df = exposure.compute_portfolio_concentration(
        *read_ledger_and_prices(savers), WINDOW
    )
    assert traffic.run(concentration_df) == ACCOUNT_DAYS
    assert sum(traffic.shuffles) < POSITION_DAYS / 12


def test_daily_totals_are_combined_and_sorted_in_one_shuffle(
    savers, traffic, configure
):
    configure(AS_OF_CONF, WINDOW.end)
    configure(TODAY_CONF, WINDOW.today)
    configure(WINDOW_DAYS_CONF, WINDOW.days)
    totals_df = daily_totals(savers.spark, savers.folder.uri)
    traffic.clear()
    assert traffic.run(totals_df) == ACCOUNT_DAYS
    assert traffic.shuffles == [2 * ACCOUNT_DAYS]
    days = [row.date for row in totals_df.collect() if row.account_id == 1]
    assert days == [WINDOW.first_day + timedelta(n) for n in range(WINDOW.days - 1)]


def test_exposure_merges_symbol_variants_without_extra_shuffle(spark, savers, traffic):
    purchases = [
        make_transaction("2023-01-01", (1, "C0", 5), account=n) for n in range(3_000)
    ]
    _, prices_df = read_ledger_and_prices(savers)
    exposure_df = exposure.compute_daily_coin_exposure(
        frame(spark, tables.LEDGER, purchases), prices_df, WINDOW
    )
    assert collect_sorted_tuples(exposure_df, "holders", "value") == [
        (3_000, 6_000)
    ] * (WINDOW.days - 1)
    assert sum(traffic.shuffles) < 3 * len(purchases)


@pytest.mark.parametrize("partitions", [4, 32])
def test_value_legs_shuffles_prices_about_once(savers, traffic, configure, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    assert (
        traffic.run(valuation.value_legs(*read_ledger_and_prices(savers)))
        == ACCOUNTS * COINS
    )
    assert sum(traffic.shuffles) < 1.1 * COINS * WINDOW.days


@pytest.mark.parametrize(("proceeds", "washed"), [(4, 6), (15, 0)])
def test_wash_sales_broadcast_only_skewed_holdings(
    spark, traffic, configure, monkeypatch, proceeds, washed
):
    ledger = [
        make_transaction("2024-01-01", (1, "AAA", 10), account=n) for n in range(100)
    ]
    ledger += [
        make_transaction("2024-01-02", (5, "USD", 5), (1, "AAA"), n)
        for n in range(1, 100)
    ]
    ledger.append(
        make_transaction(
            "2024-01-02", (proceeds, "USD", proceeds), (1, "AAA"), account=0
        )
    )
    ledger += [
        make_transaction(datetime(2024, 1, 3, n), (1, "AAA", 10), account=0)
        for n in range(SMALL_ROW_LIMIT)
    ]
    lot_matches_df = materialize(
        oldest_first_pieces(get_lot_legs(frame(spark, tables.LEDGER, ledger)))
    )
    configure(MAX_GROUP_ROWS_CONF, 12)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 1_000)
    traffic.clear()
    adjusted_df = materialize(adjust_for_wash_sales(lot_matches_df))
    assert max(traffic.broadcasts) <= SMALL_ROW_LIMIT
    assert collect_sorted_tuples(adjusted_df, "basis_adjustment") == [(0,)] * (
        99 + SMALL_ROW_LIMIT
    ) + [(washed,)]


def test_cost_basis_upsert_shuffles_one_row_per_account_and_month(savers, traffic):
    portfolio.rebuild_positions(savers, WINDOW)
    traffic.clear()
    portfolio.upsert_totals(savers, [tables.DAILY_COST_BASIS])
    assert sum(traffic.shuffles) == ACCOUNTS * 10
    assert (
        collect_sorted_tuples(savers.read(tables.DAILY_COST_BASIS), "cost_basis")
        == [(200,)] * ACCOUNT_DAYS
    )


def test_daily_totals_match_when_grouped_by_month_or_day(spark):
    days = [None, "2023-12-31", "2024-01-01", "2024-01-31", "2024-02-29", "2024-12-31"]
    positions = [
        (account, day, coin, 1.0, float(n), None if n == 2 else n + 0.5)
        for account in (None, 1, 2)
        for n, day in enumerate(days)
        for coin in "ABC"[: n + 1]
    ]
    df = frame(spark, tables.PORTFOLIO, positions)
    by_day_df = valuation.compute_daily_totals(df)
    by_month_df = valuation.compute_daily_totals(df, by_month=True)
    assert by_month_df.dtypes == by_day_df.dtypes
    assert sorted(by_month_df.collect(), key=str) == sorted(
        by_day_df.collect(), key=str
    )


def test_prefiltered_anti_join_matches_on_full_join_key(spark):
    left_df = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 2), (1, None), (2, 1)], "a int, b int"
    )
    right_df = spark.createDataFrame(
        [(1, 1), (1, 1), (1, None), (3, 1)], "a int, b int"
    )
    unmatched_df = frames.prefiltered_anti_join(left_df, right_df, ["a", "b"], ["a"])
    assert collect_sorted_tuples(unmatched_df.fillna(0)) == [
        (1, 0),
        (1, 2),
        (1, 2),
        (2, 1),
    ]


def test_exposure_does_not_replicate_prices(savers, traffic):
    ledger_df, prices_df = read_ledger_and_prices(savers)
    exposure_df = exposure.compute_daily_coin_exposure(
        ledger_df, materialize(prices_df.coalesce(1)), WINDOW
    )
    assert max(traffic.shuffles) <= ACCOUNTS * COINS
    assert collect_sorted_tuples(exposure_df, "holders", "value") == [
        (ACCOUNTS, 6)
    ] * COINS * (WINDOW.days - 1)
