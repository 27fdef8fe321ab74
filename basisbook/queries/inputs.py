"""Shared query inputs. None depend on the system clock, so results are reproducible."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from basisbook.operators.calendar import ReportingWindow
from basisbook.plans.portfolio import read_daily_prices
from basisbook.sources.store import Store
from basisbook.sources.tables import LEDGER

AS_OF_CONF = "spark.basisbook.asOf"
TODAY_CONF = "spark.basisbook.today"
WINDOW_DAYS_CONF = "spark.basisbook.windowDays"

DEFAULT_AS_OF = "2025-06-30T12:00:00"
DEFAULT_TODAY = "2025-06-30"
DEFAULT_WINDOW_DAYS = 365


def get_reporting_window(spark: SparkSession) -> ReportingWindow:
    """Return the window of daily cutoffs up to the session's as-of time, which may precede today."""
    as_of = datetime.fromisoformat(spark.conf.get(AS_OF_CONF, DEFAULT_AS_OF))
    days = int(spark.conf.get(WINDOW_DAYS_CONF, str(DEFAULT_WINDOW_DAYS)))
    return ReportingWindow(
        as_of, days, date.fromisoformat(spark.conf.get(TODAY_CONF, DEFAULT_TODAY))
    )


def load_valuation_inputs(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame, ReportingWindow]:
    """Load the ledger, daily prices and reporting window."""
    source = Store(spark, location)
    window = get_reporting_window(spark)
    return source.read(LEDGER), read_daily_prices(source, window.today), window
