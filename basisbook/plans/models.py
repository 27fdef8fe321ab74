"""Run the models that have held-out data and save their evaluation metrics to `model_scores`."""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from basisbook.models import transaction_types, volume
from basisbook.models.recommendations import Recommender
from basisbook.sources.scratch import materialize
from basisbook.sources.store import Store
from basisbook.sources.tables import LEDGER, MODEL_SCORES, PRICE_HISTORY

log = logging.getLogger(__name__)


def classify_transactions(store: Store, day: date) -> DataFrame:
    """Predict types for unlabeled rows and rows in the year of `day`, training on earlier years."""
    predictions = transaction_types.classify_transactions(
        store.read(LEDGER), _start_of_year(day)
    )
    return _scored(
        store, "types", day, predictions, transaction_types.held_out_accuracy
    )


def forecast_volume(store: Store, day: date) -> DataFrame:
    """Forecast volume for the month of `day` and the previous month, training on earlier data."""
    previous_month_end = day.replace(day=1) - timedelta(days=1)
    forecasts = volume.forecast_volume(
        store.read(PRICE_HISTORY), previous_month_end.replace(day=1)
    )
    return _scored(store, "volume", day, forecasts, volume.held_out_error)


def recommend_coins(store: Store, day: date) -> DataFrame:
    """Recommend coins for each account, training on purchases before the year of `day`."""
    model = Recommender(store.read(LEDGER), _start_of_year(day))
    return _scored(
        store, "recommendations", day, model.suggestions(), model.held_out_hits
    )


def evaluate_models(store: Store, day: date) -> DataFrame:
    """Run all three models as of `day` and return their scores."""
    for run_model in (classify_transactions, forecast_volume, recommend_coins):
        run_model(store, day)
    return store.read(MODEL_SCORES).filter(col("date") == day)


def _start_of_year(day: date) -> datetime:
    return datetime(day.year, 1, 1)


def _scored(
    store: Store,
    model_name: str,
    day: date,
    predictions: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    predictions = materialize(predictions)
    scores = materialize(score_fn(predictions))
    log.info("Model %s on held-out data: %s", model_name, scores.first().asDict())
    score_rows = scores.unpivot([], scores.columns, "measure", "value")
    store.table(MODEL_SCORES).upsert(
        score_rows.withColumns({"model": lit(model_name), "date": lit(day)})
    )
    return predictions
