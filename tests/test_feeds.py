"""Tests for feed parsing and loading. All payloads, including the corrupt ones, are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from basisbook.operators import market_data
from basisbook.plans import market
from basisbook.plans.setup import init_store
from basisbook.sources import feeds, landing, tables
from tests.support import frame, collect_dicts, make_response, collect_sorted_tuples

COIN = {"id": "a-coin", "symbol": "aaa", "name": "A"}
JAN_1 = 1704067200000
JAN_2 = 1704153600000
JAN_2_NOON = 1704196800000

INVALID_ARRAY_PAYLOADS = [
    None,
    "",
    "null",
    "<html></html>",
    '{"id": "a"}',
    '[{"id": "a"}, {"id": "b',
    '[{"id": "a"},]',
    '[{"id": "a"}] trailing',
    '[{"id": "a"}]]',
    '[{"id": "a"}]}',
    '[{"id": "a"}], [{"id": "b"}]',
    '[{"id": "a"}], "more": 1',
    '[]],"x":[[]',
    '[]],"values":[[]',
    '[], "end"]',
    "[{'id': 'a'}]",
    '[{"id": "a", "extra": NaN}]',
    '[{"id": "a", "name": tru}, {"id": "b"}]',
]


def create_responses_df(spark, *bodies, spec=tables.MARKET_RESPONSES, **overrides):
    return frame(
        spark,
        spec,
        [make_response(n, body, **overrides) for n, body in enumerate(bodies)],
    )


def charts(spark, *bodies):
    return create_responses_df(spark, *bodies, spec=tables.CHART_RESPONSES, id="a-coin")


def parse_market_records(spark, body):
    parsed_df = feeds.parse_market(create_responses_df(spark, body))
    return collect_dicts(feeds.cast_market_records(feeds.explode_records(parsed_df)))


def test_parse_catalog_accepts_only_well_formed_json_arrays(spark):
    parsed_df = feeds.parse_catalog(
        create_responses_df(spark, " [ ]\n", *INVALID_ARRAY_PAYLOADS)
    )
    failures = [
        failure
        for _, failure in collect_sorted_tuples(parsed_df, "response_id", "failure")
    ]
    assert failures == [None] + ["bad_payload"] * len(INVALID_ARRAY_PAYLOADS)
    assert feeds.explode_records(parsed_df).isEmpty()


@pytest.mark.parametrize(
    ("parse", "body"),
    [
        (feeds.parse_catalog, [COIN, {"id": None, "more": {"x": [1, 2.5e-9]}}]),
        (
            feeds.parse_market,
            [COIN | {"ath": 1.5, "roi": {"percentage": -2}, "market_cap": 10}],
        ),
        (
            feeds.parse_charts,
            {"prices": [[10, 1.5], [20, None]], "market_caps": [], "x": "y"},
        ),
        (feeds.check_charts, {"prices": [[10, 1.5], [20, None]], "x": "y"}),
    ],
)
def test_mutated_payload_is_usable_only_if_still_valid_json(spark, parse, body):
    json_text = json.dumps(body)
    mutated_payloads = [
        json_text[:offset] + insertion + json_text[offset + delete_count :]
        for offset in range(len(json_text) + 1)
        for insertion in ["", *'[]{}",:0e\\\n']
        for delete_count in (0, 1, len(json_text))
    ]

    def is_usable(payload):
        try:
            return isinstance(json.loads(payload), type(body))
        except ValueError:
            return False

    usable_df = market_data.filter_usable_responses(
        parse(create_responses_df(spark, *mutated_payloads))
    )
    actual = {
        mutated_payloads[response_id]
        for (response_id,) in collect_sorted_tuples(usable_df, "response_id")
    }
    assert actual == set(filter(is_usable, mutated_payloads))


@pytest.mark.parametrize("status", [None, 429])
def test_bad_status_is_rejected_despite_valid_body(spark, status):
    parsed_df = feeds.parse_catalog(create_responses_df(spark, [COIN], status=status))
    assert collect_sorted_tuples(parsed_df, "failure", "body") == [("bad_status", None)]


def test_malformed_elements_do_not_affect_other_records(spark):
    body = '[5, null, ["x"], {"id": "\\u00e9\\ud83d\\ude00 ", "extra": {"id": "no"}}, {"id": ""}]'
    parsed_df = feeds.parse_catalog(
        create_responses_df(spark, body, '[{"id": "first", "id": "second"}]')
    )
    assert collect_sorted_tuples(
        feeds.explode_records(parsed_df), "response_id", "position", "id"
    ) == [
        (0, 1, None),
        (0, 2, None),
        (0, 3, None),
        (0, 4, "é😀 "),
        (0, 5, ""),
        (1, 1, "second"),
    ]


@pytest.mark.parametrize("odd_element", ["", ", 7"])
def test_market_fields_are_cast_independently(spark, odd_element):
    body = """[{"id": "a", "current_price": 1.123456789012345678, "high_24h": "2.5",
        "low_24h": 1.5e-7, "ath": "n/a", "atl": true, "price_change_24h": "1,5",
        "market_cap": 2.5, "total_volume": "-2.5", "fully_diluted_valuation": 1e30,
        "market_cap_rank": "none", "total_supply": "NaN", "max_supply": 1e400,
        "circulating_supply": {"a": 1}, "ath_change_percentage": "1d",
        "ath_date": "soon", "last_updated": "2025-06-30T01:02:03.456Z"}"""
    record = parse_market_records(spark, f"{body}{odd_element}]")[0]
    expected = {
        "symbol": None,
        "current_price": Decimal("1.123456789012345678"),
        "high_24h": Decimal("2.5"),
        "low_24h": Decimal("1.5e-7"),
        "market_cap": 3,
        "total_volume": -3,
        "market_cap_rank": None,
        "ath_date": None,
        "last_updated": datetime(2025, 6, 30, 1, 2, 3, 456_000),
    }
    invalid_fields = [
        "ath",
        "atl",
        "price_change_24h",
        "fully_diluted_valuation",
        "total_supply",
    ]
    invalid_fields += ["max_supply", "circulating_supply", "ath_change_percentage"]
    expected |= dict.fromkeys(invalid_fields, 0)
    assert {name: record[name] for name in expected} == expected


def test_roi_is_null_only_when_missing_or_not_an_object(spark):
    body = [{"roi": {"percentage": 4.5}}, {"roi": {}}, {"roi": None}, {}, {"roi": 3}]
    assert [record["roi"] for record in parse_market_records(spark, body)] == [
        4.5,
        0,
        None,
        None,
        None,
    ]


def test_extract_prices_aligns_arrays_by_position_and_keeps_last_point_per_day(spark):
    chart = {
        "prices": [[JAN_1, 10], [JAN_2_NOON, 11], [JAN_2, 12], [None, 13]],
        "market_caps": [[JAN_1, 100], [JAN_2_NOON, 110]],
        "total_volumes": [[0, 1], [0, 2], [0, 3], [0, 4], [0, 5]],
    }
    user_coins_df = frame(spark, tables.USER_COINS, [("aaa", "a-coin"), ("bbb", None)])
    prices_df = market_data.extract_prices(
        feeds.parse_charts(charts(spark, chart)), user_coins_df
    )
    assert collect_sorted_tuples(prices_df, *tables.PRICE_HISTORY.columns) == [
        ("aaa", date(2024, 1, 1), 10, 100, 1),
        ("aaa", date(2024, 1, 2), 12, None, 3),
    ]


@pytest.mark.parametrize("number_type", [tables.AMOUNT_TYPE, tables.DOUBLE])
def test_malformed_chart_points_preserve_array_positions(spark, number_type):
    chart = {
        "prices": [[JAN_1], None, 5, [JAN_2, "7"], [1e19, 8]],
        "market_caps": "none",
    }
    parsed_df = feeds.parse_charts(
        charts(spark, chart, {}, {"prices": None}, [1]), number_type
    )
    assert collect_sorted_tuples(
        feeds.explode_chart_points(parsed_df), "position", "date", "price", "market_cap"
    ) == [
        (1, date(2024, 1, 1), None, None),
        (2, None, None, None),
        (3, None, None, None),
        (4, date(2024, 1, 2), 7, None),
        (5, None, 8, None),
    ]


def test_catalog_is_overwritten_with_latest_valid_records(spark, store):
    store.table(tables.COIN_LIST).replace(
        frame(spark, tables.COIN_LIST, [("old", "o", "O")])
    )
    responses = [
        make_response(
            1, [COIN | {"name": "B"}, COIN | {"name": "C"}], "2025-06-30 09:00"
        ),
        make_response(2, [COIN], "2025-06-30 08:00"),
        make_response(3, [COIN | {"name": None}], "2025-06-30 10:00"),
        make_response(4, "[", "2025-06-30 11:00"),
    ]
    for _ in range(2):
        market.load_catalog(store, frame(spark, tables.CATALOG_RESPONSES, responses))
        assert collect_sorted_tuples(store.read(tables.COIN_LIST)) == [
            ("a-coin", "aaa", "C")
        ]
        assert collect_sorted_tuples(
            store.read(tables.FEED_REJECTS), "response_id", "position", "rule"
        ) == [
            (1, 2, "repeated_id"),
            (3, 1, "null_name"),
            (4, 0, "bad_payload"),
        ]


@pytest.mark.parametrize(("body", "rows_left"), [("[", 1), ("[]", 0)])
def test_only_usable_responses_overwrite_tables(spark, store, body, rows_left):
    for spec in (tables.COIN_LIST, tables.MARKET_SNAPSHOT):
        store.table(spec).replace(frame(spark, spec, [COIN]))
    coins_df = store.read(tables.COIN_LIST)
    responses_df = create_responses_df(spark, body)
    changes_df = market_data.find_catalog_changes(
        coins_df, feeds.parse_catalog(responses_df), coins_df
    )
    market.load_catalog(store, responses_df)
    market.load_snapshot(store, responses_df, coins_df)
    assert store.read(tables.COIN_LIST).count() == rows_left
    assert store.read(tables.MARKET_SNAPSHOT).count() == rows_left
    assert changes_df.count() == 1 - rows_left


def test_snapshot_keeps_top_requested_coins_by_market_cap(spark):
    coins = [
        {"id": coin_id, "market_cap": cap}
        for coin_id, cap in zip("abcde", (5, 9, 5, 1, 99))
    ]
    long_symbol_coin = {"id": "a", "symbol": "x" * 11, "market_cap": 0}
    parsed_df = feeds.parse_market(
        create_responses_df(spark, coins, [long_symbol_coin])
    )
    requested_ids_df = frame(spark, tables.COIN_LIST, zip("abcd")).select("id")
    assert collect_sorted_tuples(
        market_data.extract_snapshot(parsed_df, requested_ids_df, 2), "id"
    ) == [("a",), ("b",)]
    assert market_data.extract_snapshot(parsed_df, requested_ids_df, None).count() == 4


def test_archive_quotes_skips_already_archived_responses(spark, store):
    market.archive_quotes(store, create_responses_df(spark, [COIN, {}]))
    market.archive_quotes(store, create_responses_df(spark, [COIN, {}], [COIN]))
    archived_rows = collect_sorted_tuples(
        store.read(tables.QUOTE_ARCHIVE), "response_id", "position", "id"
    )
    assert archived_rows == [(0, 1, "a-coin"), (0, 2, None), (1, 1, "a-coin")]


def test_landing_preserves_payloads_and_corrupt_files_are_quarantined(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing folder"
    bodies = ['[{"id": "é",\r\n "name": " x "}]', "", '[{"id": "cut', None]
    landing.land_payloads(create_responses_df(spark, *bodies), str(landing_dir))
    file_contents = {
        file.name: file.read_bytes().decode() for file in landing_dir.glob("*/*")
    }
    assert file_contents == {"0.json": bodies[0], "1.json": "", "2.json": bodies[2]}
    assert collect_sorted_tuples(
        market.read_catalog_files(store, str(landing_dir))
    ) == [(0, 1, "é", None, " x ")]
    assert collect_sorted_tuples(store.read(tables.FEED_REJECTS), "response_id") == [
        (1,),
        (2,),
    ]


def test_catalog_files_are_read_recursively_except_hidden_directories(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    body = '[{"id": "a"}]'
    file_contents = {
        "1.json": body,
        "2.json": "",
        "a/b/3.json": body,
        "a/b/4.json": "",
        "c/5.json": "",
    }
    file_contents |= {"_drafts/6.json": body, "_drafts/7.json": "", "a/notes.txt": ""}
    for relative_path, content in file_contents.items():
        (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / relative_path).write_text(content)
    assert collect_sorted_tuples(
        market.read_catalog_files(store, str(landing_dir)), "response_id"
    ) == [(1,), (3,)]
    assert collect_sorted_tuples(store.read(tables.FEED_REJECTS), "response_id") == [
        (2,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize("run_id", [None, "nightly"])
def test_rerun_completes_interrupted_refresh(spark, store, monkeypatch, run_id):
    init_store(store)
    purchase = {"account_id": 1, "date": "2024-01-01", "received_currency": "AAA"}
    store.table(tables.LEDGER).replace(frame(spark, tables.LEDGER, [purchase]))
    inputs = market.MarketInputs(
        create_responses_df(spark, [COIN]),
        create_responses_df(spark, [COIN | {"current_price": 3}]),
        charts(spark, {"prices": [[JAN_1, 1], [JAN_2, None]]}),
        frame(spark, tables.COIN_CHOICES),
    )

    def simulate_failure(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(market, "load_snapshot", simulate_failure)
        market.refresh_market(store, inputs, run_id)
    market.refresh_market(store, inputs, run_id)
    assert collect_sorted_tuples(market.summarize_coverage(store)) == [
        ("aaa", "a-coin", "A", 3, 2, date(2024, 1, 1), date(2024, 1, 2), None)
    ]
