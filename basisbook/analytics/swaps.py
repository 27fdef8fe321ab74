"""Graph analytics on currency swaps, with currencies as nodes and swaps as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from basisbook.analytics.graphs import page_rank, find_shortest_paths
from basisbook.functions.frames import disable_broadcast
from basisbook.functions.text import CASH_SYMBOL, currency_to_symbol
from basisbook.operators.legs import explode_legs


def extract_swaps(ledger: DataFrame) -> DataFrame:
    """Return transactions that exchange a `sent_symbol` for a different `received_symbol`."""
    return ledger.withColumns(
        {
            "sent_symbol": currency_to_symbol("sent_currency"),
            "received_symbol": currency_to_symbol("received_currency"),
        }
    ).filter(col("sent_symbol") != col("received_symbol"))


def find_cash_out_routes(ledger: DataFrame) -> DataFrame:
    """Return the length and next hop of each symbol's shortest path to cash over observed swaps."""
    swaps = extract_swaps(ledger).filter(
        (col("sent_quantity") > 0) & (col("received_quantity") > 0)
    )
    edges = (
        swaps.select("sent_symbol", "received_symbol")
        .distinct()
        .toDF("source", "target")
    )
    cash_node = ledger.sparkSession.range(1, numPartitions=1).select(
        lit(CASH_SYMBOL).alias("node")
    )
    routes = find_shortest_paths(edges, cash_node).withColumnsRenamed(
        {"node": "symbol", "next_node": "next_symbol"}
    )
    symbols = (
        explode_legs(ledger)
        .select(currency_to_symbol("coin").alias("symbol"))
        .distinct()
    )
    return symbols.join(disable_broadcast(routes), "symbol", "left")


def compute_currency_page_rank(ledger: DataFrame) -> DataFrame:
    """Compute PageRank and outgoing and incoming swap counts for each symbol in the swap graph."""
    edges = extract_swaps(ledger).groupBy("sent_symbol", "received_symbol").count()
    return page_rank(edges.toDF("source", "target", "weight")).withColumnsRenamed(
        {"node": "symbol", "weight_out": "swaps_out", "weight_in": "swaps_in"}
    )
