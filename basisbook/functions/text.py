"""Normalization of ticker symbols and transaction types."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim

from basisbook.functions import ColumnOrName

CASH_SYMBOL = "usd"


def currency_to_symbol(currency: ColumnOrName) -> Column:
    """Convert a ledger currency to its market data symbol by lowercasing it, without trimming."""
    return lower(currency)


def is_coin(currency: ColumnOrName) -> Column:
    """Return whether a currency is non-cash, or null if the currency is null."""
    return currency_to_symbol(currency) != CASH_SYMBOL


def normalize_transaction_type(raw_type: ColumnOrName = "type") -> Column:
    """Trim and lowercase a transaction type, returning null if it is blank."""
    return nullif(lower(trim(raw_type)), lit(""))
