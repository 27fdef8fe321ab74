"""Compare each account's realized gain across cost basis methods."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basisbook.functions.amounts import total
from basisbook.functions.frames import union_by_name
from basisbook.operators.lots.average_cost import compute_average_cost_positions
from basisbook.operators.lots.dearest_first import match_lots_hifo
from basisbook.operators.lots.gains import get_disposals
from basisbook.operators.lots.oldest_first import oldest_first_pieces
from basisbook.sources.scratch import materialize


def compute_gains_by_method(legs: DataFrame) -> DataFrame:
    """Compute the total realized gain under each method for every account in `get_lot_legs`."""
    legs = materialize(legs)
    gain_sources = {
        "oldest_first_gain": (get_disposals(oldest_first_pieces(legs)), "gain"),
        "highest_cost_gain": (get_disposals(match_lots_hifo(legs)), "gain"),
        "average_cost_gain": (compute_average_cost_positions(legs), "realized_gain"),
    }
    gain_dfs = [
        df.select("account_id", col(gain_col).alias(name))
        for name, (df, gain_col) in gain_sources.items()
    ]
    return (
        union_by_name(*gain_dfs)
        .groupBy("account_id")
        .agg(*[total(name).alias(name) for name in gain_sources])
    )
