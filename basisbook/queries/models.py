"""Queries for ML model predictions and evaluation on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basisbook.models import anomalies, segments
from basisbook.plans import models
from basisbook.queries.inputs import get_reporting_window
from basisbook.sources.store import Store
from basisbook.sources.tables import LEDGER, PRICE_HISTORY, TableSpec


def classify_transaction_types(spark: SparkSession, location: str) -> DataFrame:
    """Predict the type of unlabeled and current-year transactions, training on prior years."""
    return models.classify_transactions(*_load_inputs(spark, location, LEDGER))


def segment_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Cluster accounts into five behavioral segments, such as savers, traders and stakers."""
    return segments.segment_accounts(Store(spark, location).read(LEDGER))


def forecast_trading_volume(spark: SparkSession, location: str) -> DataFrame:
    """Forecast next-day volume for the current and previous month, training on earlier data."""
    return models.forecast_volume(*_load_inputs(spark, location, PRICE_HISTORY))


def recommend_coins(spark: SparkSession, location: str) -> DataFrame:
    """Recommend five new coins per account, training on purchases from prior years."""
    return models.recommend_coins(*_load_inputs(spark, location, LEDGER))


def model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate the classifier, forecaster and recommender on held-out data."""
    return models.evaluate_models(*_load_inputs(spark, location, LEDGER, PRICE_HISTORY))


def flag_unusual_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Rank all transactions by anomaly score within each account, with a reason and flag."""
    ledger = Store(spark, location).read(LEDGER)
    return anomalies.rank_for_review(anomalies.score_transactions(ledger))


def _load_inputs(
    spark: SparkSession, location: str, *specs: TableSpec
) -> tuple[Store, date]:
    return Store(spark, location).branch(specs), get_reporting_window(spark).last_day
