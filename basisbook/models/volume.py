"""Next-day trading volume forecasts from a single linear model shared by all symbols.

The model predicts the day-over-day change in log volume. Features are relative to each symbol's own
level, so the model also generalizes to unseen symbols.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    first,
    least,
    lit,
    log,
    sqrt,
)

from basisbook.analytics.price_series import day_range_window, with_day_number
from basisbook.functions.amounts import to_double, coalesce_zero, safe_divide
from basisbook.sources.scratch import materialize_with_metrics

_MOVING_AVERAGE_DAYS = (2, 7, 28)
# Cap on absolute daily log returns; larger ones are mostly bad ticks that would distort the fit.
_MAX_PRICE_MOVE = 0.5
# Just enough regularization to keep the fit well defined when a feature is constant.
_RIDGE_PENALTY = 1e-4


def forecast_volume(history: DataFrame, holdout_start: date) -> DataFrame:
    """Forecast each day from `holdout_start` onwards with a model trained on earlier days.

    Falls back to the previous day's volume if there is no training data.
    """
    is_training = col("date") < holdout_start
    examples, metrics = materialize_with_metrics(
        _build_examples(history), training=count_if(is_training)
    )
    examples = examples.withColumn("features", array_to_vector("inputs"))
    if metrics["training"]:
        estimator = LinearRegression(
            labelCol="change", solver="normal", regParam=_RIDGE_PENALTY
        )
        predictions = estimator.fit(examples.filter(is_training)).transform(examples)
    else:
        predictions = examples.withColumn("prediction", lit(0.0))
    return predictions.filter(~is_training).select(
        "symbol",
        "date",
        "actual_log_volume",
        "previous_log_volume",
        (col("previous_log_volume") + col("prediction")).alias("predicted_log_volume"),
    )


def held_out_error(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the RMSE of the model and of the naive previous-day baseline."""

    def rmse(column: str) -> Column:
        return sqrt(avg(F.pow(col(column) - col("actual_log_volume"), 2)))

    return forecasts.agg(
        count("*").alias("forecasts"),
        rmse("predicted_log_volume").alias("model_rmse"),
        rmse("previous_log_volume").alias("baseline_rmse"),
    )


def _build_examples(history: DataFrame) -> DataFrame:
    """Build an example for each traded day that directly follows another.

    The `inputs` features use market data from earlier days only.
    """

    def lag_days(column: str, days: int) -> Column:
        return first(column).over(day_range_window(-days, -days))

    volume_col = "actual_log_volume"
    prev_log_volume = lag_days(volume_col, 1)
    abs_log_return = F.abs(log(safe_divide(lag_days("price", 1), lag_days("price", 2))))
    features = [
        *[
            avg(volume_col).over(day_range_window(-days, -1)) - prev_log_volume
            for days in _MOVING_AVERAGE_DAYS
        ],
        least(coalesce_zero(abs_log_return), lit(_MAX_PRICE_MOVE)),
        *[to_double(F.weekday("date") == weekday) for weekday in range(6)],
    ]
    return (
        with_day_number(history.filter(col("total_volume") > 0))
        .withColumn(volume_col, log(to_double("total_volume")))
        .select(
            "symbol",
            "date",
            volume_col,
            prev_log_volume.alias("previous_log_volume"),
            (col(volume_col) - prev_log_volume).alias("change"),
            array(*features).alias("inputs"),
        )
        .filter(col("previous_log_volume").isNotNull())
    )
