"""Account statements and transaction audits."""

from pyspark.sql import DataFrame, SparkSession

from basisbook.analytics import statements, transfers
from basisbook.functions.amounts import cast_decimals_to_double
from basisbook.operators import holdings
from basisbook.operators.legs import compute_movements
from basisbook.queries.inputs import get_reporting_window
from basisbook.sources.store import Store
from basisbook.sources.tables import LEDGER, PRICE_HISTORY


def monthly_statements(spark: SparkSession, location: str) -> DataFrame:
    """Return opening and closing balances, inflows and outflows per account, currency and month."""
    ledger = Store(spark, location).read(LEDGER)
    return cast_decimals_to_double(
        statements.monthly_statements(ledger, get_reporting_window(spark).last_day)
    )


def holding_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return each continuous period in which an account held a coin, with its peak quantity."""
    movements = compute_movements(Store(spark, location).read(LEDGER))
    return cast_decimals_to_double(holdings.find_holding_periods(movements))


def negative_balance_spells(spark: SparkSession, location: str) -> DataFrame:
    """Find negative balance periods per account and coin, which suggest missing transactions."""
    movements = compute_movements(Store(spark, location).read(LEDGER))
    return cast_decimals_to_double(holdings.find_negative_balance_periods(movements))


def off_market_trades(spark: SparkSession, location: str) -> DataFrame:
    """Flag acquisitions that cost over twice or under half their market value as likely errors."""
    source = Store(spark, location)
    return cast_decimals_to_double(
        statements.find_off_market_trades(
            source.read(LEDGER), source.read(PRICE_HISTORY)
        )
    )


def match_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Match each outgoing transfer to its receipt in another account within one hour, if any."""
    return cast_decimals_to_double(
        transfers.match_transfers(Store(spark, location).read(LEDGER))
    )


def linked_account_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group accounts that are directly or transitively connected by transfers."""
    return transfers.group_linked_accounts(Store(spark, location).read(LEDGER))
