"""Wash sales: losses on coins that were bought again within 30 days before or after the sale."""

from collections import deque
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal, localcontext
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, struct, unix_date, when
from pyspark.sql.pandas.types import to_arrow_schema

from basisbook.functions.amounts import AMOUNT_TYPE, amount_lit, to_double, safe_divide
from basisbook.functions.frames import lookup_join, force_repartition, union_by_name
from basisbook.functions.text import is_coin, currency_to_symbol
from basisbook.functions.times import to_calendar_date, classify_holding_term
from basisbook.operators.lots.gains import prorated_dollars
from basisbook.operators.lots.stock import HOLDING_KEY
from basisbook.operators.numbering import with_row_number
from basisbook.session import get_max_group_rows
from basisbook.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_location,
)

WASH_WINDOW = timedelta(days=30)

SOLD = "sold"
TRANSFERRED = "transferred"
OPEN = "open"

_DOLLAR_COLUMNS = ("proceeds", "cost_basis", "basis_adjustment", "disallowed_loss")
# Losses below this dollar amount are floating-point error from prorating amounts.
_MIN_LOSS = 1e-6
_PARTS_PER_BATCH = 10_000


def flag_wash_sales(ledger: DataFrame) -> DataFrame:
    """Return sales at a reported loss with acquisitions of the same symbol in the wash sale window.

    This is a quick check that does not track lots, so an acquisition counts toward every nearby sale.
    Acquisitions are aggregated per day, and a range window over days avoids a range join with sales.
    """
    transactions = ledger.where(
        ~currency_to_symbol("received_currency").eqNullSafe(
            currency_to_symbol("sent_currency")
        )
    )
    transactions = transactions.withColumn("day", unix_date(to_calendar_date("date")))
    symbol_day_key = ["account_id", "symbol", "day"]
    loss_sales = transactions.where(
        (col("realized_return") < 0)
        & (col("sent_quantity") > 0)
        & is_coin("sent_currency")
    ).withColumn("symbol", currency_to_symbol("sent_currency"))
    acquisitions = transactions.where(
        (col("received_quantity") > 0) & is_coin("received_currency")
    ).withColumn("symbol", currency_to_symbol("received_currency"))

    daily_acquisitions = (
        union_by_name(
            acquisitions.select(*symbol_day_key, "received_quantity"),
            loss_sales.select(symbol_day_key),
        )
        .groupBy(symbol_day_key)
        .agg(
            count("received_quantity").alias("count"),
            F.sum("received_quantity").alias("sum"),
        )
    )
    window_days = WASH_WINDOW.days
    range_window = (
        Window.partitionBy("account_id", "symbol")
        .orderBy("day")
        .rangeBetween(-window_days, window_days)
    )
    days_with_replacements = daily_acquisitions.select(
        *symbol_day_key,
        F.sum("count").over(range_window).alias("replacements"),
        F.sum("sum").over(range_window).alias("replacement_quantity"),
    ).where(col("replacements") > 0)
    replaced_fraction = least(
        lit(1.0), safe_divide("replacement_quantity", "sent_quantity")
    )
    return loss_sales.join(days_with_replacements, symbol_day_key).select(
        "account_id",
        "date",
        "symbol",
        col("realized_return").alias("loss"),
        "replacements",
        "replacement_quantity",
        (to_double("realized_return") * replaced_fraction).alias("loss_at_risk"),
    )


def adjust_for_wash_sales(pieces: DataFrame) -> DataFrame:
    """Adjust FIFO-matched lot pieces by deferring each wash sale loss to its replacement.

    A replacement is a later lot than the one sold, acquired within `WASH_WINDOW` calendar days of
    the sale and still held after it. Losses are matched to replacements in FIFO order, and each
    unit is used as a replacement at most once. The replacement receives the loss as
    `basis_adjustment` and inherits the sold coins' holding period through an earlier `held_from`.
    If it is also sold at a loss, that loss can be deferred again.

    Each piece yields one row per `held_from`, with the same `date_acquired` and `date_sold` as the
    disposals and open lots. `cost_basis` includes the adjustment, and `gain` excludes the
    `disallowed_loss`.
    """
    unadjusted = materialize(_to_unadjusted_parts(pieces))
    is_sold = col("status") == SOLD
    is_loss = is_sold & (col("cost_basis") - col("proceeds") > _MIN_LOSS)
    first_loss = F.min(
        when(is_loss & col("account_id").isNotNull(), col("date_acquired"))
    )
    max_group_rows = get_max_group_rows(pieces.sparkSession)
    holdings = unadjusted.groupBy(*HOLDING_KEY).agg(
        first_loss.alias("first_loss"), count("*").alias("n")
    )
    skewed_keys, skewed_count = materialize_with_count(
        holdings.where(col("n") > max_group_rows).drop("n")
    )

    # Pieces before a holding's first loss are unaffected, so they never leave the JVM.
    may_change = (col("date_acquired") >= col("first_loss")).eqNullSafe(True)

    def select_adjustable(df: DataFrame) -> DataFrame:
        return df.where(may_change).select(
            *unadjusted.columns, amount_lit(0).alias("unreplaced")
        )

    unskewed, parts = unadjusted, []
    if skewed_count:
        # Only the few skewed holdings get their first loss from a join; the rest use a window.
        join = partial(
            lookup_join, spread_by=["date_acquired"], dimension_rows=skewed_count
        )
        unskewed = join(unadjusted, skewed_keys, HOLDING_KEY, "left_anti")
        skewed = join(unadjusted, skewed_keys, HOLDING_KEY)
        parts += [
            skewed.where(~may_change),
            _apply_wash_sales_in_slices(select_adjustable(skewed), max_group_rows),
        ]
    holding_first_loss = first_loss.over(Window.partitionBy(*HOLDING_KEY))
    unskewed = force_repartition(unskewed, *HOLDING_KEY).withColumn(
        "first_loss", holding_first_loss
    )
    parts += [
        unskewed.where(~may_change),
        _apply_wash_sales(select_adjustable(unskewed)),
    ]
    gain = col("proceeds") - col("cost_basis") + col("disallowed_loss")
    return union_by_name(*parts).select(
        *HOLDING_KEY,
        "date_acquired",
        "date_sold",
        "status",
        "held_from",
        "quantity",
        when(is_sold, col("proceeds")).alias("proceeds"),
        "cost_basis",
        "basis_adjustment",
        "disallowed_loss",
        when(is_sold, gain).alias("gain"),
        when(is_sold, classify_holding_term("held_from", "date_sold")).alias("term"),
    )


def _to_unadjusted_parts(pieces: DataFrame) -> DataFrame:
    """Convert each lot piece to a single part with no wash sale adjustment."""
    status = when(col("outflow").isNull(), OPEN).when(col("outflow.is_sale"), SOLD)
    return pieces.select(
        *HOLDING_KEY,
        col("lot.date").alias("date_acquired"),
        col("outflow.date").alias("date_sold"),
        status.otherwise(TRANSFERRED).alias("status"),
        to_calendar_date("lot.date").alias("held_from"),
        "quantity",
        prorated_dollars("outflow").alias("proceeds"),
        prorated_dollars("lot").alias("cost_basis"),
        lit(0.0).alias("basis_adjustment"),
        lit(0.0).alias("disallowed_loss"),
    )


def _fifo_sort_key() -> Column:
    """Return the sort key for parts. Under FIFO, acquisition order is also disposal order."""
    return struct("date_acquired", col("date_sold").isNull(), "date_sold", "held_from")


def _apply_wash_sales_in_slices(pieces: DataFrame, slice_size: int) -> DataFrame:
    """Run `_apply_wash_sales` on skewed holdings, `slice_size` pieces at a time.

    Whether a sale is a loss depends on all earlier rows, so slices run sequentially and pending
    losses carry forward. Each pass reads only its own slice of every skewed holding.
    """
    if pieces.isEmpty():
        return pieces
    spark = pieces.sparkSession
    scratch_dir = new_scratch_location(pieces.sparkSession, "wash-sales")
    keyed = pieces.withColumns(
        {"holding": struct(*HOLDING_KEY), "turn": _fifo_sort_key()}
    )
    slice_number = floor((col("number") - 1) / slice_size).alias("slice")
    sliced = with_row_number(keyed, "holding", "turn", "number").select(
        *pieces.columns, slice_number
    )
    sliced.write.partitionBy("slice").parquet(f"{scratch_dir}/pieces")
    last_slice = (
        spark.read.parquet(f"{scratch_dir}/pieces").agg(F.max("slice")).first()[0]
    )

    read_parquet = spark.read.schema(pieces.schema).parquet
    is_pending = col("unreplaced") > 0
    pending_losses = pieces.limit(0)
    for slice_id in range(last_slice + 1):
        adjusted = _apply_wash_sales(
            force_repartition(
                union_by_name(
                    read_parquet(f"{scratch_dir}/pieces/slice={slice_id}"),
                    pending_losses,
                ),
                *HOLDING_KEY,
            )
        )
        adjusted.write.parquet(f"{scratch_dir}/parts/slice={slice_id}")
        pending_losses = read_parquet(f"{scratch_dir}/parts/slice={slice_id}").where(
            is_pending
        )
    return union_by_name(
        read_parquet(f"{scratch_dir}/parts").where(~is_pending), pending_losses
    )


def _apply_wash_sales(parts: DataFrame) -> DataFrame:
    """Defer each holding's losses to replacements, starting with those pending from earlier pieces.

    `parts` must be partitioned by holding with `force_repartition`. A pending loss has a positive
    `unreplaced` quantity.
    """
    schema = parts.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def adjust_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_records(batch))
        holdings = groupby(rows, itemgetter(*HOLDING_KEY))
        adjusted = (part for _, holding in holdings for part in _defer_losses(holding))
        with localcontext(prec=AMOUNT_TYPE.precision):
            while batch := [*islice(adjusted, _PARTS_PER_BATCH)]:
                yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    sort_keys = [*HOLDING_KEY, col("unreplaced") > 0, _fifo_sort_key()]
    return parts.sortWithinPartitions(sort_keys).mapInArrow(adjust_partition, schema)


def _iter_records(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over a batch's rows as dicts. NumPy converts temporal types much faster than Arrow."""
    names = batch.schema.names
    columns = [
        (
            column.to_numpy(zero_copy_only=False)
            if pa.types.is_temporal(column.type)
            else column
        )
        for column in batch.columns
    ]
    return (
        dict(zip(names, row)) for row in zip(*(column.tolist() for column in columns))
    )


def _defer_losses(rows: Iterator[dict]) -> Iterator[dict]:
    """Yield the adjusted parts of one holding, given its pieces followed by its pending losses.

    A replacement always sorts after its loss, so losses are processed as a FIFO queue. Only the
    pieces are buffered in memory; pending losses from earlier pieces are read lazily.
    """
    pieces, new_losses = [], deque()
    while (loss := next(rows, None)) and not loss["unreplaced"]:
        pieces.append(loss)

    def pop_next_loss() -> dict | None:
        return next(rows, None) or (new_losses.popleft() if new_losses else None)

    for piece in pieces:
        parts: dict[date, dict] = {}
        unmatched_quantity = piece["quantity"]
        acquired_on = piece["held_from"]
        while unmatched_quantity and (loss := loss or pop_next_loss()):
            sold_on = loss["date_sold"].date()
            if acquired_on - sold_on > WASH_WINDOW:
                loss["unreplaced"] = Decimal(0)
            elif sold_on - acquired_on <= WASH_WINDOW and _is_eligible_replacement(
                piece, loss
            ):
                quantity = min(unmatched_quantity, loss["unreplaced"])
                held_from = acquired_on - min(
                    sold_on - loss["held_from"], acquired_on - date.min
                )
                _add_to_part(
                    parts, piece, held_from, quantity, _disallow_loss(loss, quantity)
                )
                unmatched_quantity -= quantity
            else:
                break
            if not loss["unreplaced"]:
                yield loss
                loss = None
        if unmatched_quantity:
            _add_to_part(parts, piece, acquired_on, unmatched_quantity, 0.0)
        for _, part in sorted(parts.items()):
            if part["status"] == SOLD and _compute_loss(part) > _MIN_LOSS:
                new_losses.append(part | {"unreplaced": part["quantity"]})
            else:
                yield part
    while loss := loss or pop_next_loss():
        yield loss
        loss = None


def _is_eligible_replacement(piece: dict, loss: dict) -> bool:
    is_still_held = piece["date_sold"] is None or piece["date_sold"] > loss["date_sold"]
    return is_still_held and piece["date_acquired"] > loss["date_acquired"]


def _disallow_loss(loss: dict, quantity: Decimal) -> float:
    """Disallow the loss on `quantity` units in place and return the disallowed dollar amount."""
    disallowed_amount = _compute_loss(loss) * float(quantity / loss["quantity"])
    loss["disallowed_loss"] += disallowed_amount
    loss["unreplaced"] -= quantity
    return disallowed_amount


def _add_to_part(
    parts: dict[date, dict],
    piece: dict,
    held_from: date,
    quantity: Decimal,
    adjustment: float,
) -> None:
    """Allocate `quantity` of the piece to the part keyed by `held_from`, creating it if needed."""
    if held_from not in parts:
        zero_amounts = dict.fromkeys(_DOLLAR_COLUMNS, 0.0)
        parts[held_from] = {
            **piece,
            **zero_amounts,
            "held_from": held_from,
            "quantity": Decimal(0),
        }
    part = parts[held_from]
    fraction = float(quantity / piece["quantity"])
    part["quantity"] += quantity
    part["proceeds"] += piece["proceeds"] * fraction
    part["cost_basis"] += piece["cost_basis"] * fraction + adjustment
    part["basis_adjustment"] += adjustment


def _compute_loss(part: dict) -> float:
    return part["cost_basis"] - part["proceeds"]
