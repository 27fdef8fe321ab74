"""Test sketch-based approximate reports against exact results."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from basisbook.analytics.activity import estimate_active_accounts, find_frequent_pairs
from basisbook.queries import activity
from basisbook.sources.tables import LEDGER
from tests.ledgers import generate_edge_case_ledger
from tests.support import frame, make_transaction, collect_sorted_tuples, write_rows


@pytest.fixture(scope="module", params=["sample", "odd"])
def dataset(request, data_dir, tmp_path_factory):
    location = data_dir / "sf0.01"
    if request.param == "odd":
        location = tmp_path_factory.mktemp("odd")
        write_rows(
            location / "ledger.parquet",
            LEDGER,
            generate_edge_case_ledger(8, accounts=40),
        )
    return str(location), pq.read_table(location / "ledger.parquet").to_pylist()


def filter_two_sided_transactions(ledger):
    return [
        row
        for row in ledger
        if None not in (row["sent_currency"], row["received_currency"])
    ]


def test_active_accounts(spark, dataset):
    location, ledger = dataset
    accounts = defaultdict(list)
    for row in ledger:
        for currency in (row["received_currency"], row["sent_currency"]):
            if currency is not None:
                for period in (f"{row['date']:%Y-%m}", f"{row['date']:%Y}", "all"):
                    accounts[currency.lower(), period].append(row["account_id"])
    actual = collect_sorted_tuples(activity.approx_active_accounts(spark, location))
    assert [row[:2] for row in actual] == sorted(accounts)
    for symbol, period, leg_count, estimate in actual:
        assert leg_count == len(accounts[symbol, period])
        assert estimate == pytest.approx(len(set(accounts[symbol, period])), rel=0.05)


def test_trade_size_quantiles(spark, dataset):
    location, ledger = dataset
    groups = defaultdict(list)
    for row in filter_two_sided_transactions(ledger):
        if (row["received_cost_basis"] or 0) > 0:
            size = float(row["received_cost_basis"])
            groups[row["received_currency"].lower(), row["date"].year].append(size)
    actual = collect_sorted_tuples(
        activity.approx_trade_size_quantiles(spark, location)
    )
    assert [row[:2] for row in actual] == sorted(groups)
    for symbol, year, count, max_size, *quantiles in actual:
        sizes = sorted(groups[symbol, year])
        assert (count, max_size) == (len(sizes), sizes[-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert size in sizes[max(min_rank - 1, 0) : max_rank]


def test_frequent_pairs(spark, dataset):
    location, ledger = dataset
    swaps = filter_two_sided_transactions(ledger)
    pairs = [
        (row["sent_currency"].lower(), row["received_currency"].lower())
        for row in swaps
    ]
    counts = Counter(pair for pair in pairs if pair[0] != pair[1])
    actual = collect_sorted_tuples(activity.approx_frequent_pairs(spark, location))
    reported_pairs = {row[:2] for row in actual}
    assert {
        pair for pair in counts if counts[pair] >= 0.002 * counts.total()
    } <= reported_pairs
    for sent, received, estimate, total in actual:
        assert total == counts.total()
        assert counts[sent, received] >= 0.001 * total
        assert abs(estimate - counts[sent, received]) <= 0.001 * total


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    account_id_col = col("account_id")
    currency_col = when(account_id_col % 500 == 0, "often").when(
        account_id_col % 1100 == 1, "seldom"
    )
    ledger_df = (
        frame(spark, LEDGER, [make_transaction("2024-01-01", gave=(1, "USD"))])
        .withColumn("account_id", explode(sequence(lit(1), lit(100_000))))
        .withColumn(
            "received_currency", currency_col.otherwise(account_id_col.cast("string"))
        )
        .repartition(4)
    )
    expected_count = pytest.approx(200, abs=100)
    assert collect_sorted_tuples(find_frequent_pairs(ledger_df)) == [
        ("usd", "often", expected_count, 100_000)
    ]
    usd_accounts_df = estimate_active_accounts(ledger_df).filter(
        "symbol = 'usd' AND period = 'all'"
    )
    assert collect_sorted_tuples(usd_accounts_df, "accounts") == [
        (pytest.approx(100_000, rel=0.05),)
    ]
