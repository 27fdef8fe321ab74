import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from basisbook.operators.lots.oldest_first import oldest_first_pieces
from basisbook.operators.lots.stock import get_lot_legs
from basisbook.operators.lots.wash_sales import adjust_for_wash_sales, flag_wash_sales
from basisbook.queries import tax
from basisbook.sources.tables import LEDGER
from tests.support import frame, make_transaction, collect_sorted_tuples


def buy(day, quantity, dollars):
    return make_transaction(day, got=(quantity, "AAA", dollars), gave=(dollars, "USD"))


def sell(day, quantity, dollars, **others):
    return make_transaction(
        day, got=(dollars, "USD", dollars), gave=(quantity, "AAA"), **others
    )


def collect_wash_sale_adjustments(spark, ledger, *columns):
    adjusted_df = adjust_for_wash_sales(
        oldest_first_pieces(get_lot_legs(frame(spark, LEDGER, ledger)))
    )
    sort_columns = [
        adjusted_df[name].alias(f"by_{name}") for name in ("date_acquired", "held_from")
    ]
    return [
        row[2:] for row in collect_sorted_tuples(adjusted_df, *sort_columns, *columns)
    ]


def test_flags_replacements_within_thirty_calendar_days_of_sale(spark):
    ledger = [
        buy("2024-01-30 23:59", 100, 1),
        buy("2024-01-31 00:00", 1, 1),
        sell("2024-03-01 12:00", 8, 1, realized_return=-16),
        make_transaction(
            "2024-03-02", got=(100, "aaa"), gave=(100, "AAA"), realized_return=-1
        ),
        make_transaction("2024-03-31 23:59", got=(2, "aaa")),
        buy("2024-04-01 00:00", 100, 1),
    ]
    flags_df = flag_wash_sales(frame(spark, LEDGER, ledger))
    assert collect_sorted_tuples(
        flags_df, "replacements", "replacement_quantity", "loss_at_risk"
    ) == [(2, 3, -6)]


def test_loss_and_holding_period_carry_over_to_replacement_lot(spark):
    ledger = [
        buy("2024-01-01", 10, 1000),
        sell("2024-03-01", 10, 750),
        buy("2024-03-31", 4, 320),
    ]
    columns = ("status", "held_from", "cost_basis", "disallowed_loss", "gain")
    assert collect_wash_sale_adjustments(spark, ledger, *columns) == [
        ("sold", date(2024, 1, 1), 1000, 100, -150),
        ("open", date(2024, 1, 31), 420, 0, None),
    ]


def test_chained_wash_sales_defer_losses_and_extend_holding_period(spark):
    ledger = [
        buy("2023-01-01", 1, 100),
        sell("2023-07-01", 1, 60),
        buy("2023-07-10", 1, 50),
        # This gain becomes a loss once the first disallowed loss is added to the cost basis.
        sell("2023-12-01", 1, 70),
        buy("2023-12-05", 1, 65),
        sell("2024-03-01", 1, 200),
    ]
    assert collect_wash_sale_adjustments(
        spark, ledger, "basis_adjustment", "disallowed_loss", "gain", "term"
    ) == [
        (0, 40, 0, "short"),
        (40, 20, 0, "short"),
        (20, 0, 115, "long"),
    ]


def test_replacement_units_are_used_once_and_may_predate_sale(spark):
    ledger = [
        buy("2024-01-01", 4, 400),
        buy("2024-05-20", 3, 150),
        sell("2024-06-01", 2, 100),
        sell("2024-06-02", 2, 80),
    ]
    actual = collect_wash_sale_adjustments(
        spark, ledger, "status", "quantity", "basis_adjustment", "disallowed_loss"
    )
    assert actual == [
        ("sold", 2, 0, 60),
        ("sold", 2, 0, 100),
        ("open", 1, 60, 0),
        ("open", 2, 100, 0),
    ]


@pytest.mark.parametrize(
    "ledger",
    [
        [
            buy("2024-01-01", 1, 100),
            sell("2024-03-01", 1, 50),
            buy("2024-04-01", 1, 50),
        ],
        [buy("2024-01-01", 2, 200), sell("2024-01-05", 1, 50)],
        [
            buy("2024-01-01", 1, 100),
            buy("2024-01-02", 1, 100),
            sell("2024-01-05", 2, 50),
        ],
        [
            buy("2024-01-01", 1, 100),
            sell("2024-03-01", 2, 300),
            buy("2024-03-02", 1, 50),
        ],
    ],
    ids=["too late", "rest of the same lot", "sold together", "no loss"],
)
def test_non_wash_sales_are_not_adjusted(spark, ledger):
    assert set(
        collect_wash_sale_adjustments(
            spark, ledger, "basis_adjustment", "disallowed_loss"
        )
    ) == {(0, 0)}


def test_adjusts_intraday_wash_sale(spark):
    day = "2024-01-01"
    ledger = [
        buy(f"{day} 09:00", 1, 100),
        sell(f"{day} 10:00", 1, 60),
        buy(f"{day} 11:00", 1, 55),
    ]
    assert collect_wash_sale_adjustments(
        spark, ledger, "disallowed_loss", "cost_basis"
    ) == [(40, 100), (0, 95)]


def test_gain_and_loss_with_same_dates_are_not_netted(spark):
    ledger = [buy("2024-01-01 09:00", 1, 100), buy("2024-01-01 10:00", 1, 20)]
    ledger += [sell(f"2024-03-01 {hour}:00", 1, 60) for hour in (11, 12)]
    ledger.append(buy("2024-03-05", 1, 9))
    assert collect_wash_sale_adjustments(spark, ledger, "disallowed_loss", "gain") == [
        (40, 0),
        (0, 40),
        (0, None),
    ]


def simulate_wash_sales_per_unit(ledger):
    """Simulate wash sales per unit, averaging cost basis by lot, sale and holding period."""
    units, sold_count = [], 0
    for row in ledger:
        if row["received_currency"] == "AAA":
            count, day = row["received_quantity"], row["date"].date()
            unit = {
                "bought": row["date"],
                "sold": None,
                "from": day,
                "used": False,
                "washed": 0,
            }
            units += [
                unit | {"cost": row["received_cost_basis"] / count}
                for _ in range(count)
            ]
        else:
            for unit in units[sold_count : sold_count + row["sent_quantity"]]:
                price = row["received_quantity"] / row["sent_quantity"]
                unit |= {"sold": row["date"], "got": price}
                sold_count += 1

    def get_group_key(unit):
        return unit["bought"], unit["sold"], unit["from"]

    for disposal_key in sorted(
        {get_group_key(unit)[:2] for unit in units[:sold_count]}
    ):
        for unit in sorted(
            (unit for unit in units if get_group_key(unit)[:2] == disposal_key),
            key=get_group_key,
        ):
            cost = fmean(
                other["cost"]
                for other in units
                if get_group_key(other) == get_group_key(unit)
            )
            loss = cost - unit["got"]
            replacements = (
                candidate
                for candidate in units
                if not candidate["used"] and candidate["bought"] > unit["bought"]
                if abs((candidate["bought"].date() - unit["sold"].date()).days) <= 30
                if not candidate["sold"] or candidate["sold"] > unit["sold"]
            )
            if loss > 1e-6 and (replacement := next(replacements, None)):
                replacement["from"] -= unit["sold"].date() - unit["from"]
                replacement["cost"] += loss
                replacement["used"], unit["washed"] = True, loss
    groups = defaultdict(list)
    for unit in units:
        groups[get_group_key(unit)].append((1, unit["cost"], unit["washed"]))
    return {
        key: pytest.approx(tuple(map(sum, zip(*rows)))) for key, rows in groups.items()
    }


def test_frequent_trades_match_per_unit_simulation(spark, any_group_limit):
    rng = random.Random(21)
    timestamp = datetime(2024, 1, 1)
    ledger = []
    for _ in range(90):
        timestamp += timedelta(hours=rng.choice([1, 2, 24, 24, 150, 500]))
        quantity = rng.randint(1, 6)
        ledger.append(
            rng.choice([buy, sell])(timestamp, quantity, quantity * rng.randint(5, 15))
        )
    columns = ("date_acquired", "date_sold", "held_from", "quantity", "cost_basis")
    actual = collect_wash_sale_adjustments(spark, ledger, *columns, "disallowed_loss")
    assert sum(row[-1] > 0 for row in actual) > 20
    assert {
        row[:3]: tuple(map(float, row[3:])) for row in actual if row[0]
    } == simulate_wash_sales_per_unit(ledger)


def test_adjustments_only_defer_losses_on_sample_ledger(spark, data_dir):
    location = str(data_dir / "sf0.001")
    adjusted_df = tax.wash_sale_basis_adjustments(spark, location)
    is_sold = col("status") == "sold"
    totals = adjusted_df.agg(
        F.sum("disallowed_loss").alias("disallowed"),
        F.sum("basis_adjustment").alias("added"),
        F.sum("gain").alias("gain"),
        F.sum(when(~is_sold, col("basis_adjustment"))).alias("deferred"),
        F.sum(when(is_sold, col("quantity"))).alias("sold"),
    ).first()
    unadjusted_totals = (
        tax.fifo_disposals(spark, location)
        .agg(F.sum("gain"), F.sum("quantity"))
        .first()
    )
    assert totals.disallowed == pytest.approx(totals.added)
    assert totals.disallowed > 0
    assert (totals.gain - totals.deferred, totals.sold) == pytest.approx(
        tuple(unadjusted_totals)
    )
