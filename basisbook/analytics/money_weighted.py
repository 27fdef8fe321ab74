"""The money-weighted return (internal rate of return) of each position.

Solving for a rate compounds all of a position's cash flows repeatedly, and their number is
unbounded, so they are pre-aggregated once. Cash flows are bucketed by age into quarters. Within a
bucket, compounding is a power series that reaches double precision after a few terms, and whose
coefficients are ordinary aggregates. The rate is then solved from one compact row per position.
"""

import math
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    rint,
    sort_array,
)

from basisbook.functions.amounts import to_double, coalesce_zero, total
from basisbook.functions.text import currency_to_symbol
from basisbook.functions.times import to_epoch_micros, timestamp_lit, duration_to_micros
from basisbook.operators.holdings import BALANCE_COLUMNS, is_held, filter_to_cutoff
from basisbook.operators.legs import (
    POSITION_KEY,
    RECEIVED,
    SENT,
    explode_legs,
    on_side,
    signed_amount,
)
from basisbook.operators.valuation import with_value
from basisbook.sources.tables import DOUBLE

LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0

_YEAR = timedelta(days=365)
_GROUPS_PER_YEAR = 4
_NUM_SERIES_TERMS = 15
_BISECTION_ITERATIONS = 44


def compute_money_weighted_returns(
    ledger: DataFrame, symbol_prices: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute USD paid in and out, and `annual_rate`, per position held and priced at the cutoff.

    At that rate, the cash flows compounded to the cutoff offset the position's value. The rate is
    null unless the net future value changes sign between `LOWEST_RATE` and `HIGHEST_RATE`.
    """
    age_years = (
        to_epoch_micros(timestamp_lit(cutoff)) - to_epoch_micros("date")
    ) / duration_to_micros(_YEAR)
    bucket_age = rint(age_years * _GROUPS_PER_YEAR) / _GROUPS_PER_YEAR
    amount_usd = coalesce("received_cost_basis", on_side(SENT, "sent_cost_basis"))
    cash_flows = (
        explode_legs(filter_to_cutoff(ledger, cutoff))
        .withColumns(
            {
                "dollars": coalesce_zero(amount_usd),
                "age": bucket_age,
                "offset": age_years - bucket_age,
            }
        )
        .withColumn("payout", -to_double(signed_amount("dollars")))
    )
    coefficients = [
        F.sum(col("payout") * F.pow("offset", power)) / math.factorial(power)
        for power in range(_NUM_SERIES_TERMS)
    ]
    age_buckets = cash_flows.groupBy(*POSITION_KEY, "age").agg(
        *[F.sum(signed_amount(name)).alias(name) for name in BALANCE_COLUMNS],
        total(on_side(RECEIVED, "dollars")).alias("paid_in"),
        total(on_side(SENT, "dollars")).alias("paid_out"),
        array("age", *coefficients).alias("series"),
    )
    positions = age_buckets.groupBy(*POSITION_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in (*BALANCE_COLUMNS, "paid_in", "paid_out")
        ],
        sort_array(collect_list("series")).alias("series"),
    )
    held_positions = positions.filter(is_held()).withColumn(
        "symbol", currency_to_symbol("coin")
    )
    rate = arrow_udf(_solve_rates, DOUBLE)("series", "value")
    return with_value(held_positions, symbol_prices).select(
        *POSITION_KEY, "paid_in", "paid_out", "value", rate.alias("annual_rate")
    )


def _solve_rates(series: pa.Array, value: pa.Array) -> pa.Array:
    """Solve the rates for a batch of positions by vectorized bisection on log(1 + rate)."""
    values = value.to_numpy()
    position_indices = np.repeat(
        np.arange(len(values)), series.value_lengths().to_numpy()
    )
    age_buckets = (
        series.flatten().flatten().to_numpy().reshape(-1, _NUM_SERIES_TERMS + 1)
    )
    ages = age_buckets[:, 0]
    coefficients = age_buckets[:, 1:].T

    def compute_net_value_sign(log_growth: np.ndarray) -> np.ndarray:
        bucket_log_growth = log_growth[position_indices]
        bucket_values = np.polynomial.polynomial.polyval(
            bucket_log_growth, coefficients, tensor=False
        )
        future_values = np.exp(bucket_log_growth * ages) * bucket_values
        return np.sign(
            values + np.bincount(position_indices, future_values, len(values))
        )

    low = np.full(len(values), math.log1p(LOWEST_RATE))
    high = np.full(len(values), math.log1p(HIGHEST_RATE))
    low_sign = compute_net_value_sign(low)
    is_bracketed = low_sign * compute_net_value_sign(high) < 0
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (low + high) / 2
        is_below_root = compute_net_value_sign(midpoint) == low_sign
        low = np.where(is_below_root, midpoint, low)
        high = np.where(is_below_root, high, midpoint)
    return pa.array(np.expm1((low + high) / 2), mask=~is_bracketed)
