"""Trace coins through transfers between accounts back to their original acquisition lots.

FIFO matching assigns cumulative quantity offsets to each holding's units. A transfer maps the
receipt's interval in one holding onto the send's interval in another, where it overlaps the lots
that the send consumed. Each overlap is a *link*, mapping an interval of the receipt to an interval
of a source lot. Links that point to another receipt are composed with that receipt's links, so
each iteration doubles the resolved chain length (pointer jumping). The same step then resolves all
sales and open lots to their origins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from basisbook.functions.amounts import add, safe_divide, subtract, total
from basisbook.functions.frames import prepare_for_skew_join, union_by_name
from basisbook.functions.times import classify_holding_term
from basisbook.operators.lots.gains import prorated_dollars
from basisbook.operators.lots.stock import HOLDING_KEY
from basisbook.sources.scratch import materialize, materialize_with_metrics

# Target links per cell when binning a receipt. An interval joins only to links in its own cells.
_LINKS_PER_CELL = 16


def carry_over_basis(pieces: DataFrame, transfer_matches: DataFrame) -> DataFrame:
    """Split disposals and open lots by original lot, carrying over its cost basis and date.

    `pieces` is the output of `match_lots_fifo_with_offsets`, and `transfer_matches` is the output
    of `match_transfers`. If several sends match one receipt, the earliest is used. Units exceeding
    the sender's inventory are treated as originating in the receipt.
    """
    pieces = materialize(
        pieces.withColumn("start", subtract("end", "quantity")).drop("end")
    )
    transfers = materialize(_locate_transfers(pieces, transfer_matches))
    intervals = _init_source_intervals(pieces, transfers)

    links = _links(intervals, transfers)
    unresolved = True
    while unresolved:
        links, metrics = materialize_with_metrics(
            links, unresolved=count_if("is_receipt")
        )
        if unresolved := metrics["unresolved"]:
            links = _follow_transfer_links(links, links)

    open_or_sold = intervals.filter(col("outflow").isNull() | col("outflow.is_sale"))
    matches_by_origin = (
        _follow_transfer_links(open_or_sold, links)
        .groupBy(*HOLDING_KEY, "outflow", "lot", "source_account_id", "source")
        .agg(F.sum("quantity").alias("quantity"))
    )
    proceeds = when(col("outflow.is_sale"), prorated_dollars("outflow"))
    return matches_by_origin.select(
        "account_id",
        col("outflow.date").alias("date_sold"),
        col("lot.date").alias("date_received"),
        when(col("lot").isNotNull(), col("source_account_id")).alias(
            "origin_account_id"
        ),
        col("source.date").alias("date_acquired"),
        "currency",
        "quantity",
        proceeds.alias("proceeds"),
        prorated_dollars("source").alias("cost_basis"),
        (proceeds - prorated_dollars("source")).alias("gain"),
        classify_holding_term("source.date", "outflow.date").alias("term"),
    )


def _leg_key(account: str, timestamp_col: str) -> Column:
    return struct(col(timestamp_col).alias("date"), col(account).alias("account_id"))


def _locate_transfers(pieces: DataFrame, transfer_matches: DataFrame) -> DataFrame:
    """Pair each `receipt` with its `send`, adding both start offsets and the `covered` quantity."""
    transfer_pairs = (
        transfer_matches.filter(col("to_account_id").isNotNull())
        .groupBy(_leg_key("to_account_id", "received_at").alias("receipt"))
        .agg(F.min(_leg_key("account_id", "sent_at")).alias("send"))
    )
    has_lot = col("lot").isNotNull()
    lots = (
        pieces.filter(has_lot)
        .groupBy(
            _leg_key("account_id", "lot.date").alias("receipt"),
            col("lot").alias("received"),
        )
        .agg(F.min("start").alias("receipt_start"))
    )
    sends = (
        pieces.filter("NOT outflow.is_sale")
        .groupBy(_leg_key("account_id", "outflow.date").alias("send"))
        .agg(
            F.min(when(has_lot, col("start"))).alias("send_start"),
            total(when(has_lot, col("quantity"))).alias("covered"),
        )
    )
    return transfer_pairs.join(lots, "receipt").join(sends, "send")


def _init_source_intervals(pieces: DataFrame, transfers: DataFrame) -> DataFrame:
    """Initialize each match's source to its own lot and flag transfer receipts in `is_receipt`."""
    receipts = transfers.select("receipt", lit(True).alias("is_receipt"))
    source_columns = {
        "source_account_id": "account_id",
        "source": "lot",
        "source_start": "start",
    }
    covered = (
        pieces.filter(col("lot").isNotNull())
        .withColumn("receipt", _leg_key("account_id", "lot.date"))
        .join(receipts, "receipt", "left")
        .drop("receipt")
    )
    return (
        union_by_name(covered, pieces.filter(col("lot").isNull()))
        .fillna({"is_receipt": False})
        .withColumns({name: col(column) for name, column in source_columns.items()})
    )


def _links(intervals: DataFrame, transfers: DataFrame) -> DataFrame:
    """Link the intervals of each `receipt` to their source lots one transfer upstream."""
    source_columns = ("source_account_id", "source", "source_start", "is_receipt")
    receiver_offset = add("receipt_start", subtract("start", "send_start")).alias(
        "start"
    )
    covered_links = (
        intervals.filter(col("lot").isNotNull() & ~col("outflow.is_sale"))
        .join(transfers, _leg_key("account_id", "outflow.date") == col("send"))
        .select("receipt", receiver_offset, "quantity", *source_columns)
    )
    start = add("receipt_start", "covered")
    uncovered_quantity = subtract("received.quantity", "covered")
    uncovered_links = transfers.filter(uncovered_quantity > 0).select(
        "receipt",
        start,
        uncovered_quantity,
        "receipt.account_id",
        "received",
        start,
        lit(False),
    )
    return covered_links.union(uncovered_links)


def _follow_transfer_links(intervals: DataFrame, links: DataFrame) -> DataFrame:
    """Split receipt-sourced intervals at link boundaries and assign each part its link's source."""
    grids = links.groupBy(col("receipt").alias("at")).agg(
        F.min("start").alias("grid_start"),
        safe_divide(F.sum("quantity"), ceil(count("*") / _LINKS_PER_CELL)).alias(
            "cell_width"
        ),
    )

    def get_cell_index(offset: Column | str) -> Column:
        return floor(safe_divide(subtract(offset, "grid_start"), "cell_width"))

    def explode_cells(df: DataFrame, receipt_key: Column, start_col: str) -> DataFrame:
        with_grid = df.withColumn("at", receipt_key).join(
            prepare_for_skew_join(grids), "at"
        )
        cells = sequence(
            get_cell_index(start_col), get_cell_index(add(start_col, "quantity"))
        )
        return with_grid.withColumn("cell", explode(cells))

    binned_links = explode_cells(links, col("receipt"), "start")
    binned_links = binned_links.select(
        "at", "cell", struct(*links.columns).alias("link")
    )
    end_offsets = add("source_start", "quantity"), add("link.start", "link.quantity")
    source_key = _leg_key("source_account_id", "source.date")
    remapped = (
        explode_cells(intervals.filter("is_receipt"), source_key, "source_start")
        .join(binned_links, ["at", "cell"])
        .withColumns(
            {"low": greatest("source_start", "link.start"), "high": least(*end_offsets)}
        )
        .filter((col("low") < col("high")) & (get_cell_index("low") == col("cell")))
        .withColumns(
            {
                "start": add("start", subtract("low", "source_start")),
                "quantity": subtract("high", "low"),
                "source_account_id": col("link.source_account_id"),
                "source": col("link.source"),
                "source_start": add("link.source_start", subtract("low", "link.start")),
                "is_receipt": col("link.is_receipt"),
            }
        )
    )
    return union_by_name(
        intervals.filter(~col("is_receipt")), remapped.select(intervals.columns)
    )
