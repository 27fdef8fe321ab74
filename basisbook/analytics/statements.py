"""Periodic statements and audit reports computed directly from the ledger."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    months_between,
    sequence,
    when,
    year,
)

from basisbook.functions.amounts import (
    add,
    compare_product,
    multiply_by_int,
    coalesce_zero,
    multiply_as_double,
    safe_divide,
    total,
)
from basisbook.functions.text import currency_to_symbol, normalize_transaction_type
from basisbook.functions.times import truncate_to_month
from basisbook.operators.holdings import filter_to_cutoff
from basisbook.operators.legs import (
    POSITION_KEY,
    RECEIVED,
    SENT,
    explode_legs,
    on_side,
    signed_amount,
)
from basisbook.operators.prices import is_priced, with_daily_price

INCOME_TYPES = ("reward", "interest", "airdrop")


def monthly_statements(ledger: DataFrame, end_date: date) -> DataFrame:
    """Compute monthly opening, received, sent and closing quantities per position through `end_date`.

    Months with no legs are included as long as the balance is nonzero.
    """
    active_months = (
        explode_legs(filter_to_cutoff(ledger, datetime.combine(end_date, time.max)))
        .groupBy(*POSITION_KEY, truncate_to_month("date").alias("active_month"))
        .agg(
            count("*").alias("legs"),
            total(on_side(RECEIVED, "quantity")).alias("received"),
            total(on_side(SENT, "quantity")).alias("sent"),
            F.sum(signed_amount("quantity")).alias("change"),
        )
    )
    window = Window.partitionBy(*POSITION_KEY).orderBy("active_month")
    balances = active_months.withColumns(
        {
            "opening": F.sum("change").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "closing": F.sum("change").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_active": lead("active_month").over(window),
        }
    )
    gap_end_date = coalesce(date_sub("next_active", 1), lit(end_date))
    gap_months = months_between(truncate_to_month(gap_end_date), "active_month").cast(
        "int"
    )
    months_to_fill = when(col("closing") != 0, gap_months).otherwise(0)
    is_active = col("months_on") == 0
    return balances.withColumn(
        "months_on", explode(sequence(lit(0), months_to_fill))
    ).select(
        *POSITION_KEY,
        add_months("active_month", "months_on").alias("month_start"),
        coalesce_zero(when(is_active, col("legs"))).alias("legs"),
        when(is_active, coalesce_zero("opening"))
        .otherwise(col("closing"))
        .alias("opening"),
        coalesce_zero(when(is_active, col("received"))).alias("received"),
        coalesce_zero(when(is_active, col("sent"))).alias("sent"),
        "closing",
    )


def compute_yearly_income_and_fees(ledger: DataFrame) -> DataFrame:
    """Aggregate income by type, fees and reported gains per account and calendar year."""
    income_aggs = [
        total(when(col("kind") == income_type, col("received_cost_basis"))).alias(
            f"{income_type}_income"
        )
        for income_type in INCOME_TYPES
    ]
    return (
        ledger.withColumn("kind", normalize_transaction_type())
        .groupBy("account_id", year("date").alias("tax_year"))
        .agg(
            count("*").alias("transactions"),
            count_if(col("type").isNull()).alias("untyped"),
            *income_aggs,
            total("fee_cost_basis").alias("fees"),
            add(total("realized_return"), total("fee_realized_return")).alias(
                "reported_gain"
            ),
        )
    )


def find_off_market_trades(
    ledger: DataFrame, price_history: DataFrame, factor: int = 2
) -> DataFrame:
    """Return acquisitions whose cost basis differs from that day's market value by a factor above `factor`."""
    acquisitions = ledger.filter(
        (col("received_quantity") > 0) & (col("received_cost_basis") > 0)
    ).select(
        "account_id",
        "date",
        currency_to_symbol("received_currency").alias("symbol"),
        col("received_quantity").alias("quantity"),
        col("received_cost_basis").alias("cost_basis"),
    )
    is_overpriced = (
        compare_product(multiply_by_int("price", factor), "quantity", "cost_basis") < 0
    )
    is_underpriced = (
        compare_product("price", "quantity", multiply_by_int("cost_basis", factor)) > 0
    )
    market_value = multiply_as_double("price", "quantity")
    return (
        with_daily_price(acquisitions, price_history.filter(is_priced()))
        .filter(is_overpriced | is_underpriced)
        .select(
            "account_id",
            "date",
            "symbol",
            "cost_basis",
            market_value.alias("market_value"),
            safe_divide("cost_basis", market_value).alias("ratio"),
        )
    )
