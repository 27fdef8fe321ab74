import pytest

from basisbook.operators import symbols
from basisbook.plans import market
from basisbook.sources.tables import (
    COIN_CHOICES,
    COIN_LIST,
    LEDGER,
    UNRESOLVED_SYMBOLS,
    USER_COINS,
)
from tests.support import frame, make_transaction, collect_sorted_tuples

RECEIVED_CURRENCIES = ["AAA", "aaa", "BBB", "CCC", "DDD", "EEE", "FFF", "USD", None]
SAVED_MAPPINGS = [("aaa", "a-old"), ("fff", None), ("unused", "a-old")]
IDS = [
    "a-coin",
    "b-coin",
    "c-one",
    "c-two",
    "d-one",
    "d-two",
    "e-one",
    "e-two",
    "f-coin",
]
CHOICES = [
    (1, "ccc", None),
    (2, "ccc", "c-two"),
    (3, "ccc", "c-one"),
    (4, "eee", "b-coin"),
]


@pytest.fixture
def ledger(spark):
    rows = [
        make_transaction(f"2024-01-0{n + 1}", got=(1, coin))
        for n, coin in enumerate(RECEIVED_CURRENCIES)
    ]
    return frame(
        spark,
        LEDGER,
        [*rows, make_transaction("2024-01-01", gave=(1, "ZZZ"), account=2)],
    )


@pytest.fixture
def inputs(spark, ledger):
    return (
        symbols.get_received_symbols(ledger),
        frame(spark, USER_COINS, SAVED_MAPPINGS),
        frame(
            spark,
            COIN_LIST,
            [(coin_id, coin_id[0] * 3, coin_id.title()) for coin_id in IDS],
        ),
        frame(spark, COIN_CHOICES, CHOICES),
    )


def test_resolve_symbols_covers_every_outcome(inputs):
    assert collect_sorted_tuples(symbols.resolve_symbols(*inputs)) == [
        ("aaa", "a-old", "cached", 1),
        ("bbb", "b-coin", "unique", 1),
        ("ccc", "c-two", "chosen", 2),
        ("ddd", None, "ambiguous", 2),
        ("eee", None, "ambiguous", 2),
        ("fff", None, "cached", 1),
        ("usd", None, "unknown", 0),
    ]


def test_candidate_menu_numbers_options_and_flags_selection(inputs):
    menu = collect_sorted_tuples(
        symbols.build_candidate_menu(*inputs), "id", "option_number", "picked"
    )
    assert menu == [
        (coin_id, 1 + coin_id.endswith("two"), coin_id == "c-two")
        for coin_id in IDS[2:8]
    ]


def test_builds_request_list_for_every_account(ledger, inputs):
    request_lists_df = symbols.build_request_lists(
        ledger, symbols.resolve_symbols(*inputs)
    )
    assert collect_sorted_tuples(request_lists_df) == [
        (1, 7, 3, "a-old,b-coin,c-two"),
        (2, 0, 0, ""),
    ]


def test_save_inserts_only_new_mappings_and_records_unresolved_symbols(store, inputs):
    received_df, saved_df, coin_list_df, choices_df = inputs
    store.table(USER_COINS).replace(saved_df)
    store.table(COIN_LIST).replace(coin_list_df)
    for _ in range(2):
        market.save_mappings(
            store, market.resolve_against_store(store, received_df, choices_df)
        )
        new_mappings = [("bbb", "b-coin"), ("ccc", "c-two")]
        assert collect_sorted_tuples(store.read(USER_COINS)) == sorted(
            SAVED_MAPPINGS + new_mappings
        )
        assert collect_sorted_tuples(store.read(UNRESOLVED_SYMBOLS), "symbol") == [
            ("ddd",),
            ("eee",),
            ("usd",),
        ]
