import random
from datetime import datetime
from decimal import Decimal, localcontext

import pytest
from pyspark.sql.functions import col

from basisbook.functions import amounts, times
from basisbook.functions.amounts import AMOUNT_TYPE
from basisbook.sources.tables import TIMESTAMP, LONG, STRING, TableSpec
from tests.support import frame, collect_dicts

UNIT = Decimal("1e-18")


def evaluate(spark, expression, rows, **column_types):
    spec = TableSpec("arguments", column_types, key=())
    result_df = frame(spark, spec, rows).withColumn("result", expression)
    return [row["result"] for row in collect_dicts(result_df)]


def test_subtract_preserves_decimal_scale(spark):
    rows = [("1.000000000000000003", UNIT), (UNIT, UNIT), (None, 1), ("5e19", "4e19")]
    results = evaluate(
        spark, amounts.subtract("a", "b"), rows, a=AMOUNT_TYPE, b=AMOUNT_TYPE
    )
    assert results == [1 + 2 * UNIT, 0, None, 10**19]


def test_multiply_by_int_preserves_decimal_scale(spark):
    rows = [(1 + UNIT,), ("9e18",)]
    assert evaluate(spark, amounts.multiply_by_int("a", 3), rows, a=AMOUNT_TYPE) == [
        3 + 3 * UNIT,
        27 * 10**18,
    ]


def test_multiply_as_double_does_not_round_small_product_to_zero(spark):
    results = evaluate(
        spark, amounts.multiply_as_double("a", "a"), [("0.0001",)], a=AMOUNT_TYPE
    )
    assert results == [pytest.approx(1e-8, rel=1e-15, abs=0)]


def test_compare_product_is_exact(spark):
    rng = random.Random(1)
    rows = [
        ("0.1", "3", "0.3"),
        (0, 5, 0),
        (UNIT, UNIT, 0),
        ("9e19", "9e19", 1),
        (1, 1, -1),
    ]
    with localcontext(prec=100):
        for _ in range(200):
            a, b = (rng.randrange(10 ** rng.randint(1, 27)) * UNIT for _ in "ab")
            rows += [
                (a, b, (a * b).quantize(UNIT) + offset * UNIT) for offset in (-1, 0, 1)
            ]
        expected = [(Decimal(a) * Decimal(b)).compare(Decimal(c)) for a, b, c in rows]
    comparison = amounts.compare_product("a", "b", "c")
    assert (
        evaluate(spark, comparison, rows, a=AMOUNT_TYPE, b=AMOUNT_TYPE, c=AMOUNT_TYPE)
        == expected
    )


def test_compare_product_propagates_nulls(spark):
    rows = [(None, 1, 1), (1, None, 1), (1, 1, None)]
    comparison = amounts.compare_product("a", "b", "c")
    assert (
        evaluate(spark, comparison, rows, a=AMOUNT_TYPE, b=AMOUNT_TYPE, c=AMOUNT_TYPE)
        == [None] * 3
    )


def test_timestamps_are_parsed_as_utc(spark):
    cases = {
        # This hour does not exist in the session's time zone.
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.250Z": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        "2025-03-09T04:30:00+02:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-02-30T00:00:00Z": None,
        "2025": None,
        "now": None,
        "": None,
        None: None,
    }
    results = evaluate(spark, times.parse_timestamp("text"), zip(cases), text=STRING)
    assert results == list(cases.values())


def test_epoch_conversions(spark):
    rows = [(1741487400001,), (-1,), (10**17,), (None,)]
    assert evaluate(spark, times.from_epoch_millis("ms"), rows, ms=LONG) == [
        datetime(2025, 3, 9, 2, 30, 0, 1000),
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
        None,
        None,
    ]
    timestamps = [("2025-03-09 02:59:59.999999",), ("1969-12-31 23:30",)]
    hours = evaluate(spark, times.truncate_to_hour("at"), timestamps, at=TIMESTAMP)
    assert hours == [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]


def test_holding_is_long_term_only_after_more_than_one_year(spark):
    rows = [
        ("2022-01-10 09:00", "2023-01-10 23:00"),
        ("2022-01-10 09:00", "2023-01-11 00:00"),
        ("2024-02-29 09:00", "2025-02-28 23:00"),
        ("2024-02-29 09:00", "2025-03-01 00:00"),
        (None, "2025-03-01 00:00"),
    ]
    terms = evaluate(
        spark,
        times.classify_holding_term("a", col("b")),
        rows,
        a=TIMESTAMP,
        b=TIMESTAMP,
    )
    assert terms == ["short", "long", "short", "long", None]
