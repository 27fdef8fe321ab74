"""Derive gains, losses and open lots from the lot matches produced by a cost basis method."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    year,
)

from basisbook.functions.amounts import (
    compare_product,
    to_double,
    coalesce_zero,
    multiply_as_double,
    safe_divide,
    total,
)
from basisbook.functions.frames import lookup_join, union_by_name
from basisbook.functions.text import currency_to_symbol
from basisbook.functions.times import classify_holding_term, timestamp_lit
from basisbook.operators.lots.stock import HOLDING_KEY
from basisbook.operators.prices import get_current_prices, is_priced
from basisbook.sources.tables import DISPOSALS

UNKNOWN_TERM = "unknown"


def prorated_dollars(side: str) -> Column:
    """Prorate the dollar amount of the 'lot' or 'outflow' by matched quantity; 0 if it is null."""
    return coalesce_zero(
        to_double(f"{side}.dollars") * safe_divide("quantity", f"{side}.quantity")
    )


def get_disposals(lot_matches: DataFrame) -> DataFrame:
    """Return one row per sale and consumed lot.

    Quantities without a matching lot have zero cost basis and a null acquisition date and term.
    """
    return _filter_sold(lot_matches).select(*DISPOSALS.columns)


def open_lots(lot_matches: DataFrame) -> DataFrame:
    """Return each open lot's unit `price`, remaining quantity and remaining cost basis."""
    return _filter_open(lot_matches).select(
        "account_id",
        "lot.date",
        "currency",
        safe_divide("lot.dollars", "lot.quantity").alias("price"),
        "quantity",
        prorated_dollars("lot").alias("cost_basis"),
    )


def get_lots_held_at(lot_matches: DataFrame, as_of: datetime) -> DataFrame:
    """Return each lot's remaining quantity at `as_of`, as lot matches with a null outflow.

    Later legs never change an earlier match, so the legs up to `as_of` need not be rematched.
    """
    is_still_held = col("outflow").isNull() | (
        col("outflow.date") > timestamp_lit(as_of)
    )
    held = lot_matches.filter((col("lot.date") <= timestamp_lit(as_of)) & is_still_held)
    is_full_lot = col("quantity") == col("lot.quantity")
    aggregated_partials = (
        held.filter(~is_full_lot)
        .groupBy(*HOLDING_KEY, "lot")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return union_by_name(held.filter(is_full_lot), aggregated_partials).withColumn(
        "outflow", lit(None)
    )


def find_loss_candidates(
    lot_matches: DataFrame, snapshot: DataFrame, sold_at: datetime
) -> DataFrame:
    """Return the open lots that would realize a loss if sold at the snapshot's prices."""
    lots = _filter_open(lot_matches).withColumn(
        "symbol", currency_to_symbol("currency")
    )
    prices = get_current_prices(snapshot).filter(is_priced())
    priced_lots = lookup_join(
        lots, prices, ["symbol"], spread_by=["account_id", "lot.date"]
    )
    proceeds = multiply_as_double("price", "quantity")
    cost_basis = prorated_dollars("lot")
    return priced_lots.filter(
        compare_product("price", "lot.quantity", "lot.dollars") < 0
    ).select(
        "account_id",
        col("lot.date").alias("date_acquired"),
        "currency",
        col("quantity").alias("quantity_sold"),
        timestamp_lit(sold_at).alias("date_sold"),
        proceeds.alias("proceeds"),
        cost_basis.alias("cost_basis"),
        (proceeds - cost_basis).alias("loss"),
    )


def with_tax_year(disposals: DataFrame) -> DataFrame:
    """Add `tax_year`, the calendar year of each disposal's sale date."""
    return disposals.withColumn("tax_year", year("date_sold"))


def aggregate_yearly_gains(disposals: DataFrame) -> DataFrame:
    """Aggregate the output of `get_disposals` by account, tax year and term."""
    term = coalesce("term", lit(UNKNOWN_TERM)).alias("term")
    return (
        with_tax_year(disposals)
        .groupBy("account_id", "tax_year", term)
        .agg(
            count_distinct("date_sold").alias("sale_count"),
            count("*").alias("pieces"),
            *[F.sum(name).alias(name) for name in ("proceeds", "cost_basis", "gain")],
        )
    )


def reconcile_reported_gains(lot_matches: DataFrame) -> DataFrame:
    """Compare ledger-reported gains with gains from lot matching, per holding and tax year."""
    sales = (
        _filter_sold(lot_matches)
        .groupBy(*HOLDING_KEY, "date_sold", "outflow.reported_gain")
        .agg(
            F.sum("gain").alias("gain"), bool_or(col("lot").isNull()).alias("uncovered")
        )
    )
    return (
        with_tax_year(sales)
        .groupBy(*HOLDING_KEY, "tax_year")
        .agg(
            count("*").alias("sale_count"),
            count_if(col("reported_gain").isNull()).alias("unreported_sales"),
            count_if("uncovered").alias("uncovered_sales"),
            total("reported_gain").alias("reported_gain"),
            F.sum("gain").alias("matched_gain"),
        )
        .withColumn("difference", to_double("reported_gain") - col("matched_gain"))
    )


def _filter_open(lot_matches: DataFrame) -> DataFrame:
    return lot_matches.filter(col("outflow").isNull())


def _filter_sold(lot_matches: DataFrame) -> DataFrame:
    sold = lot_matches.filter("outflow.is_sale").withColumns(
        {
            "date_sold": col("outflow.date"),
            "date_acquired": col("lot.date"),
            "proceeds": prorated_dollars("outflow"),
            "cost_basis": prorated_dollars("lot"),
            "term": classify_holding_term("lot.date", "outflow.date"),
        }
    )
    return sold.withColumn("gain", col("proceeds") - col("cost_basis"))
