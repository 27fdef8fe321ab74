"""Close tax years and detect those changed by late-arriving transactions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    when,
)

from basisbook.functions.amounts import multiply_as_double, total
from basisbook.functions.frames import lookup_join, union_by_name
from basisbook.functions.text import currency_to_symbol
from basisbook.operators.lots.gains import prorated_dollars, with_tax_year
from basisbook.operators.lots.stock import HOLDING_KEY
from basisbook.operators.prices import filter_usable_prices
from basisbook.sources.tables import DISPOSALS

_ROLL_FORWARD_COLUMNS = (
    "opening_cost",
    "acquired_cost",
    "sold_cost",
    "transferred_cost",
    "closing_quantity",
    "closing_cost",
)


def get_closing_lots(lot_matches: DataFrame, cutoff_date: date) -> DataFrame:
    """Return each lot's balance at each year's close. No match may be dated after `cutoff_date`."""
    first_year = F.year("lot.date")
    last_year = coalesce(F.year("outflow.date") - 1, lit(cutoff_date.year))
    return (
        lot_matches.filter(first_year <= last_year)
        .withColumn("tax_year", explode(sequence(first_year, last_year)))
        .groupBy(*HOLDING_KEY, "tax_year", "lot")
        .agg(F.sum("quantity").alias("quantity"))
        .select(
            *HOLDING_KEY,
            "tax_year",
            col("lot.date").alias("date_acquired"),
            _closing_day(col("tax_year"), cutoff_date).alias("closing_day"),
            "quantity",
            prorated_dollars("lot").alias("cost_basis"),
        )
    )


def roll_forward(
    lot_matches: DataFrame,
    closing_lots: DataFrame,
    prices: DataFrame,
    cutoff_date: date,
) -> DataFrame:
    """Compute the cost basis roll-forward and closing market value per holding and tax year.

    `closing_lots` is the output of `get_closing_lots` for `lot_matches`. A year is included if it
    has an opening lot or an acquisition.
    """

    def select_cost_entries(df: DataFrame, timestamp_col: str, name: str) -> DataFrame:
        cost = prorated_dollars("lot").alias(name)
        return df.select(*HOLDING_KEY, F.year(timestamp_col).alias("tax_year"), cost)

    covered = lot_matches.filter(col("lot").isNotNull())
    year = col("tax_year")
    opening_lots = closing_lots.filter(year < cutoff_date.year).withColumn(
        "tax_year", year + 1
    )
    entries = union_by_name(
        opening_lots.withColumnRenamed("cost_basis", "opening_cost"),
        select_cost_entries(covered, "lot.date", "acquired_cost"),
        select_cost_entries(
            covered.filter("outflow.is_sale"), "outflow.date", "sold_cost"
        ),
        select_cost_entries(
            covered.filter("NOT outflow.is_sale"), "outflow.date", "transferred_cost"
        ),
        closing_lots.withColumnsRenamed(
            {"quantity": "closing_quantity", "cost_basis": "closing_cost"}
        ),
    )
    yearly_totals = (
        entries.groupBy(*HOLDING_KEY, "tax_year")
        .agg(*[total(name).alias(name) for name in _ROLL_FORWARD_COLUMNS])
        .withColumns(
            {
                "symbol": currency_to_symbol("currency"),
                "date": _closing_day(year, cutoff_date),
            }
        )
    )
    closing_prices = filter_usable_prices(prices).filter(
        col("date") == _closing_day(F.year("date"), cutoff_date)
    )
    closing_value = multiply_as_double("price", "closing_quantity")
    return lookup_join(
        yearly_totals, closing_prices, ["symbol", "date"], "left"
    ).select(
        *HOLDING_KEY,
        "tax_year",
        *_ROLL_FORWARD_COLUMNS,
        closing_value.alias("closing_value"),
        (closing_value - col("closing_cost")).alias("unrealized_gain"),
    )


def find_amendments(old_disposals: DataFrame, new_disposals: DataFrame) -> DataFrame:
    """Compare two `get_disposals` outputs and summarize the changes per account and tax year."""

    def select_with_prefix(disposals: DataFrame, prefix: str) -> DataFrame:
        return disposals.select(
            *DISPOSALS.key,
            col("quantity").alias(f"{prefix}_quantity"),
            col("gain").alias(f"{prefix}_gain"),
            when(col("term") == "long", col("gain")).alias(f"{prefix}_long_gain"),
        )

    gain_columns = ("old_gain", "new_gain", "old_long_gain", "new_long_gain")
    comparison = (
        union_by_name(
            select_with_prefix(old_disposals, "old"),
            select_with_prefix(new_disposals, "new"),
        )
        .groupBy(*DISPOSALS.key)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("old_quantity", "new_quantity", *gain_columns)
            ]
        )
    )
    change_conditions = {
        "added_lines": col("old_quantity").isNull(),
        "removed_lines": col("new_quantity").isNull(),
        "changed_lines": col("old_quantity") != col("new_quantity"),
    }
    change_counts = [
        count_if(condition).alias(name) for name, condition in change_conditions.items()
    ]
    return (
        with_tax_year(comparison)
        .groupBy("account_id", "tax_year")
        .agg(*change_counts, *[total(name).alias(name) for name in gain_columns])
        .filter(greatest(*change_conditions) > 0)
    )


def _closing_day(year: Column, cutoff_date: date) -> Column:
    return least(make_date(year, lit(12), lit(31)), lit(cutoff_date))
