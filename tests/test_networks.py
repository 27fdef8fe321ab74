import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from basisbook.analytics import co_holding, graphs, peers, swaps, transfers
from basisbook.queries import activity
from basisbook.sources.tables import LEDGER, LONG, STRING, TableSpec
from tests.support import (
    frame,
    collect_dicts,
    run_sql_query,
    make_transaction,
    collect_sorted_tuples,
    make_typed_row,
)

HOLDINGS = TableSpec("held", {"account_id": LONG, "symbol": STRING}, key=())
EDGES = TableSpec("links", {"high": LONG, "low": LONG}, key=())


def make_swap_ledger(pairs):
    return [
        make_typed_row(
            LEDGER,
            make_transaction(
                "2024-01-01", got=(1, received), gave=(1, sent), account=n
            ),
        )
        for n, (sent, received) in enumerate(pairs)
    ]


def get_symbol_pairs(ledger):
    two_sided_rows = [
        row
        for row in ledger
        if None not in (row["sent_currency"], row["received_currency"])
    ]
    pairs = [
        (row["sent_currency"].lower(), row["received_currency"].lower())
        for row in two_sided_rows
    ]
    return [(sent, received) for sent, received in pairs if sent != received]


def compute_expected_routes(ledger):
    quantity_columns = ("sent_quantity", "received_quantity")
    trades = [
        row for row in ledger if all((row[name] or 0) > 0 for name in quantity_columns)
    ]
    edges = sorted(set(get_symbol_pairs(trades)))
    routes, frontier, hops = {"usd": (0, None)}, {"usd"}, 0
    while frontier:
        hops += 1
        for source, target in edges:
            if target in frontier:
                routes.setdefault(source, (hops, target))
        frontier = {symbol for symbol, route in routes.items() if route[0] == hops}
    currencies = {
        row[f"{side}_currency"] for row in ledger for side in ("sent", "received")
    }
    symbols = {currency.lower() for currency in currencies - {None}}
    return [(symbol, *routes.get(symbol, (None, None))) for symbol in sorted(symbols)]


def compute_expected_ranks(ledger):
    pairs = get_symbol_pairs(ledger)
    index = {
        symbol: n
        for n, symbol in enumerate({symbol for pair in pairs for symbol in pair})
    }
    counts = np.zeros((len(index), len(index)))
    for sent, received in pairs:
        counts[index[sent], index[received]] += 1
    counts[counts.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * (counts / counts.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(index)) - damped_transitions, np.full(len(index), 0.15 / len(index))
    )
    return dict(zip(index, scores))


@pytest.fixture(scope="module")
def sample(data_dir):
    location = data_dir / "sf0.01"
    return str(location), pq.read_table(location / "ledger.parquet").to_pylist()


def test_transfers_match_brute_force_search(spark, any_group_limit):
    rng, quantities = random.Random(5), [1, 1, 2]
    timestamps = [
        f"2024-01-01 {hour:02}:{minute}"
        for hour in range(24)
        for minute in ("00", "30")
    ]
    keys = rng.sample(
        [(timestamp, account) for timestamp in timestamps for account in range(5)], 90
    )
    ledger = [
        make_typed_row(
            LEDGER,
            make_transaction(
                timestamp, account=account, **{side: (rng.choice(quantities), coin)}
            ),
        )
        for timestamp, account in keys
        for side, coin in [rng.choice([("got", "AAA"), ("gave", "aaa")])]
    ]
    expected = []
    for send in (row for row in ledger if row["sent_currency"]):
        receipts = [
            (row["date"], row["account_id"])
            for row in ledger
            if row["received_quantity"] == send["sent_quantity"]
            and row["account_id"] != send["account_id"]
            and 0 <= (row["date"] - send["date"]).total_seconds() <= 3600
        ]
        expected.append(
            (send["account_id"], send["date"], *min(receipts, default=(None, None)))
        )
    matches_df = transfers.match_transfers(frame(spark, LEDGER, ledger))
    actual = collect_sorted_tuples(
        matches_df, "account_id", "sent_at", "received_at", "to_account_id"
    )
    assert actual == sorted(expected)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(6).sample(range(100), 100)
    star_edges = [(250, leaf) for leaf in range(200, 240)]
    edges = [*pairwise(path_nodes), *star_edges, *pairwise([701, 702, 703, 701])]
    components_df = graphs.connected_components(
        frame(spark, EDGES, [(max(edge), min(edge)) for edge in edges])
    )
    expected = {node: 0 for node in path_nodes} | {
        node: 200 for node in [*range(200, 240), 250]
    }
    assert collect_sorted_tuples(components_df) == sorted(
        (expected | dict.fromkeys([701, 702, 703], 701)).items()
    )


def test_routes_follow_edge_direction_without_hop_limit(spark):
    path_edges = pairwise([*(f"T{n}" for n in range(11)), "USD"])
    ledger = make_swap_ledger(
        [*path_edges, ("USD", "TRAP"), ("X", "T10"), ("X", "A"), ("A", "usd")]
    )
    ledger.append(
        make_typed_row(
            LEDGER, make_transaction("2024-01-02", got=(0, "USD"), gave=(1, "TRAP"))
        )
    )
    routes = collect_sorted_tuples(
        swaps.find_cash_out_routes(frame(spark, LEDGER, ledger))
    )
    assert routes == compute_expected_routes(ledger)
    assert {("t0", 11, "t1"), ("trap", None, None), ("x", 2, "a")} <= set(routes)


def test_routes_match_reference_on_sample_ledger(spark, sample):
    location, ledger = sample
    assert collect_sorted_tuples(
        activity.cash_out_routes(spark, location)
    ) == compute_expected_routes(ledger)


def test_page_rank_converges_with_closed_cycle_and_dangling_node(spark):
    ledger = make_swap_ledger(
        [("a", "b"), ("b", "a"), ("c", "a"), ("c", "d"), ("c", "d"), ("e", "E")]
    )
    ranks_df = swaps.compute_currency_page_rank(frame(spark, LEDGER, ledger))
    scores = dict(collect_sorted_tuples(ranks_df, "symbol", "score"))
    assert scores == pytest.approx(compute_expected_ranks(ledger), rel=1e-4)
    assert collect_sorted_tuples(ranks_df, "symbol", "swaps_out", "swaps_in")[2:] == [
        ("c", 3, 0),
        ("d", 0, 2),
    ]


def test_page_rank_matches_reference_on_sample_ledger(spark, sample):
    location, ledger = sample
    scores = dict(
        collect_sorted_tuples(
            activity.currency_flow_rank(spark, location), "symbol", "score"
        )
    )
    assert scores == pytest.approx(compute_expected_ranks(ledger), rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("tile_symbols", [3, 12, 256])
def test_co_holding_counts_are_exact_across_portfolio_sizes(spark, tile_symbols):
    rng = random.Random(7)
    basket_sizes = [rng.randint(1, 8) for _ in range(150)] + [30, 40, 55]
    baskets = [
        sorted(f"s{n}" for n in rng.sample(range(60), size)) for size in basket_sizes
    ]
    baskets += [baskets[0], baskets[-1], ["alone"]]
    holdings_df = frame(
        spark,
        HOLDINGS,
        [(n, coin) for n, basket in enumerate(baskets) for coin in basket],
    )
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    lift_df = co_holding.compute_co_holding_lift(holdings_df, tile_symbols)
    assert collect_sorted_tuples(
        lift_df, "symbol_a", "symbol_b", "holders_both"
    ) == sorted((*pair, count) for pair, count in counts.items() if count > 1)


def test_similar_portfolios_match_and_disjoint_portfolios_have_no_peer(spark):
    baskets = {1: "abcdefghij", 2: "abcdefghij", 3: "abcdefghi", 4: "xyz", 5: "ab"}
    holdings_df = frame(
        spark,
        HOLDINGS,
        [(n, symbol) for n, basket in baskets.items() for symbol in basket],
    )
    actual = collect_sorted_tuples(
        peers.find_similar_portfolios(holdings_df),
        "account_id",
        "symbols",
        "similarity",
    )
    assert actual == [(1, 10, 1), (2, 10, 1), (3, 9, 0.9), (4, 3, None)]


def test_approximate_peers_are_near_optimal_on_sample_ledger(spark, data_dir):
    location = data_dir / "sf0.1"
    holdings = defaultdict(set)
    for row in run_sql_query("held_now", location):
        holdings[row["account_id"]].add(row["symbol"])
    holdings = {
        account: symbols for account, symbols in holdings.items() if len(symbols) >= 3
    }

    def compute_jaccard(left, right):
        return len(holdings[left] & holdings[right]) / len(
            holdings[left] | holdings[right]
        )

    actual = collect_dicts(activity.approx_similar_portfolios(spark, str(location)))
    assert sorted(row["account_id"] for row in actual) == sorted(holdings)
    within_tolerance = []
    for account, _, peer, similarity in (row.values() for row in actual):
        assert peer != account
        assert similarity == (compute_jaccard(account, peer) if peer else None)
        max_similarity = max(
            compute_jaccard(account, other) for other in holdings if other != account
        )
        if max_similarity >= 0.5:
            within_tolerance.append(max_similarity - (similarity or 0) <= 0.1)
    assert np.mean(within_tolerance) >= 0.97
