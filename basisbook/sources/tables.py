"""Schemas, keys and constraints for all tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from basisbook.functions.amounts import AMOUNT_TYPE

DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, columns, primary key and row constraints.

    Large tables are partitioned either `by_month`, on one column or on a period's start and end
    columns, or `by_hash`, on a subset of the key columns.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    by_month: tuple[str, ...] = ()
    by_hash: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )


# Base tables: transactions and market data.

LEDGER = TableSpec(
    "ledger",
    {
        "account_id": LONG,
        "date": TIMESTAMP,
        "type": STRING,
        "received_quantity": AMOUNT_TYPE,
        "received_currency": STRING,
        "received_cost_basis": AMOUNT_TYPE,
        "sent_quantity": AMOUNT_TYPE,
        "sent_currency": STRING,
        "sent_cost_basis": AMOUNT_TYPE,
        "fee_amount": AMOUNT_TYPE,
        "fee_currency": STRING,
        "fee_cost_basis": AMOUNT_TYPE,
        "realized_return": AMOUNT_TYPE,
        "fee_realized_return": AMOUNT_TYPE,
    },
    key=("account_id", "date"),
    required=("account_id", "date"),
    max_lengths={
        "type": 80,
        "received_currency": 80,
        "sent_currency": 80,
        "fee_currency": 80,
    },
    by_month=("date",),
)

COIN_LIST = TableSpec(
    "coin_list",
    {"id": STRING, "symbol": STRING, "name": STRING},
    key=("id",),
    required=("id", "symbol", "name"),
)

USER_COINS = TableSpec(
    "user_coins",
    {"symbol": STRING, "id": STRING},
    key=("symbol",),
    required=("symbol",),
    max_lengths={"symbol": 80, "id": 80},
)

# Column names match the field names in the market feed.
MARKET_SNAPSHOT = TableSpec(
    "market_snapshot",
    {
        "id": STRING,
        "symbol": STRING,
        "name": STRING,
        "image": STRING,
        "current_price": AMOUNT_TYPE,
        "market_cap": LONG,
        "market_cap_rank": INT,
        "fully_diluted_valuation": LONG,
        "total_volume": LONG,
        "high_24h": AMOUNT_TYPE,
        "low_24h": AMOUNT_TYPE,
        "price_change_24h": AMOUNT_TYPE,
        "price_change_percentage_24h": DOUBLE,
        "market_cap_change_24h": DOUBLE,
        "market_cap_change_percentage_24h": DOUBLE,
        "circulating_supply": DOUBLE,
        "total_supply": DOUBLE,
        "max_supply": DOUBLE,
        "ath": AMOUNT_TYPE,
        "ath_change_percentage": DOUBLE,
        "ath_date": TIMESTAMP,
        "atl": AMOUNT_TYPE,
        "atl_change_percentage": DOUBLE,
        "atl_date": TIMESTAMP,
        "roi": DOUBLE,
        "last_updated": TIMESTAMP,
        "price_change_percentage_14d_in_currency": DOUBLE,
        "price_change_percentage_1h_in_currency": DOUBLE,
        "price_change_percentage_1y_in_currency": DOUBLE,
        "price_change_percentage_200d_in_currency": DOUBLE,
        "price_change_percentage_24h_in_currency": DOUBLE,
        "price_change_percentage_30d_in_currency": DOUBLE,
        "price_change_percentage_7d_in_currency": DOUBLE,
    },
    key=("id",),
    required=("id",),
    max_lengths={"id": 50, "symbol": 10, "name": 100, "image": 255},
)

PRICE_HISTORY = TableSpec(
    "price_history",
    {
        "symbol": STRING,
        "date": DATE,
        "price": AMOUNT_TYPE,
        "market_cap": AMOUNT_TYPE,
        "total_volume": AMOUNT_TYPE,
    },
    key=("symbol", "date"),
    required=("symbol", "date"),
    by_month=("date",),
)

# Landing tables: raw input from external sources.

LEDGER_IMPORTS = TableSpec(
    "ledger_imports",
    {"import_id": LONG, "arrived_at": TIMESTAMP, **LEDGER.columns},
    ("import_id",),
)

VALUATION_REQUESTS = TableSpec(
    "valuation_requests",
    {"request_id": LONG, "account_id": LONG, "cutoff": TIMESTAMP},
    key=("request_id",),
)

COIN_CHOICES = TableSpec(
    "coin_choices", {"choice_id": LONG, "symbol": STRING, "id": STRING}, ("choice_id",)
)

_RESPONSE_COLUMNS = {"fetched_at": TIMESTAMP, "http_status": INT, "payload": STRING}

CATALOG_RESPONSES = TableSpec(
    "catalog_responses", {"response_id": LONG, **_RESPONSE_COLUMNS}, ("response_id",)
)

MARKET_RESPONSES = TableSpec(
    "market_responses", {"response_id": LONG, **_RESPONSE_COLUMNS}, ("response_id",)
)

CHART_RESPONSES = TableSpec(
    "chart_responses",
    {"response_id": LONG, "id": STRING, **_RESPONSE_COLUMNS},
    ("response_id",),
)

# Derived tables computed by the tracker.

PORTFOLIO = TableSpec(
    "portfolio",
    {
        "account_id": LONG,
        "date": DATE,
        "coin": STRING,
        "quantity": DOUBLE,
        "value": DOUBLE,
        "cost_basis": DOUBLE,
    },
    key=("account_id", "date", "coin"),
    by_month=("date",),
)

# Variant for stores that value holdings at requested timestamps instead of over a daily window.
REQUESTED_PORTFOLIO = replace(
    PORTFOLIO, columns={**PORTFOLIO.columns, "request_id": LONG}
)

DAILY_VALUE = TableSpec(
    "daily_value",
    {"account_id": LONG, "date": DATE, "value": DOUBLE},
    key=("account_id", "date"),
    by_month=("date",),
)

DAILY_COST_BASIS = TableSpec(
    "daily_cost_basis",
    {"account_id": LONG, "date": DATE, "cost_basis": DOUBLE},
    key=("account_id", "date"),
    by_month=("date",),
)

DISPOSALS = TableSpec(
    "disposals",
    {
        "account_id": LONG,
        "date_sold": TIMESTAMP,
        "date_acquired": TIMESTAMP,
        "currency": STRING,
        "quantity": DOUBLE,
        "proceeds": DOUBLE,
        "cost_basis": DOUBLE,
        "gain": DOUBLE,
        "term": STRING,
    },
    key=("account_id", "date_sold", "date_acquired"),
)

OPEN_LOTS = TableSpec(
    "open_lots",
    {
        "account_id": LONG,
        "date": TIMESTAMP,
        "currency": STRING,
        "price": DOUBLE,
        "quantity": DOUBLE,
        "cost_basis": DOUBLE,
    },
    key=("account_id", "date"),
)

LOSS_CANDIDATES = TableSpec(
    "loss_candidates",
    {
        "account_id": LONG,
        "date_acquired": TIMESTAMP,
        "currency": STRING,
        "quantity_sold": DOUBLE,
        "date_sold": TIMESTAMP,
        "proceeds": DOUBLE,
        "cost_basis": DOUBLE,
        "loss": DOUBLE,
    },
    key=("account_id", "date_acquired"),
)

CLOSING_LOTS = TableSpec(
    "closing_lots",
    {
        "account_id": LONG,
        "tax_year": INT,
        "date_acquired": TIMESTAMP,
        "currency": STRING,
        "closing_day": DATE,
        "quantity": AMOUNT_TYPE,
        "cost_basis": DOUBLE,
    },
    key=("account_id", "tax_year", "date_acquired"),
    by_month=("closing_day",),
)

COIN_SUMMARY = TableSpec(
    "coin_summary",
    {
        "account_id": LONG,
        "coin": STRING,
        "price": DOUBLE,
        "quantity_bought": DOUBLE,
        "quantity_sold": DOUBLE,
        "current_quantity": DOUBLE,
        "cost_basis_bought": DOUBLE,
        "cost_basis_sold": DOUBLE,
        "current_cost_basis": DOUBLE,
        "value": DOUBLE,
        "unrealized_return": DOUBLE,
        "realized_return": DOUBLE,
    },
    key=("account_id", "coin"),
)

MODEL_SCORES = TableSpec(
    "model_scores",
    {"model": STRING, "date": DATE, "measure": STRING, "value": DOUBLE},
    key=("model", "date", "measure"),
)

# Archive, reject and audit tables written during ingestion.

QUOTE_ARCHIVE = TableSpec(
    "quote_archive",
    {
        "response_id": LONG,
        "position": INT,
        "fetched_at": TIMESTAMP,
        **{
            name: DOUBLE if dtype == AMOUNT_TYPE else dtype
            for name, dtype in MARKET_SNAPSHOT.columns.items()
        },
    },
    key=("response_id", "position"),
    by_month=("fetched_at",),
)

FEED_REJECTS = TableSpec(
    "feed_rejects",
    {"feed": STRING, "response_id": LONG, "position": INT, "rule": STRING},
    key=("feed", "response_id", "position", "rule"),
)

IMPORT_LOG = TableSpec(
    "import_log",
    {
        **LEDGER_IMPORTS.columns,
        "deliveries": LONG,
        "outcome": STRING,
        "reasons": ArrayType(STRING),
        "screened_by": STRING,
    },
    key=("import_id",),
    by_month=("date",),
)

UNRESOLVED_SYMBOLS = TableSpec(
    "unresolved_symbols",
    {"symbol": STRING, "status": STRING, "candidates": LONG},
    ("symbol",),
)

# Tables maintained by the streaming jobs.

LIVE_HOLDINGS = TableSpec(
    "live_holdings",
    {
        "account_id": LONG,
        "coin": STRING,
        "quantity": AMOUNT_TYPE,
        "cost_basis": AMOUNT_TYPE,
        "legs": LONG,
        "last_activity": TIMESTAMP,
    },
    key=("account_id", "coin"),
    by_hash=("account_id", "coin"),
)

DAILY_FLOWS = TableSpec(
    "daily_flows",
    {
        "symbol": STRING,
        "date": DATE,
        "legs": LONG,
        "inflow": AMOUNT_TYPE,
        "outflow": AMOUNT_TYPE,
        "net_value": DOUBLE,
    },
    key=("symbol", "date"),
    by_month=("date",),
)

TRADING_SESSIONS = TableSpec(
    "trading_sessions",
    {
        "account_id": LONG,
        "started_at": TIMESTAMP,
        "ended_at": TIMESTAMP,
        "transactions": LONG,
        "turnover": AMOUNT_TYPE,
        "fees": AMOUNT_TYPE,
        "realized_return": AMOUNT_TYPE,
    },
    key=("account_id", "started_at"),
    by_month=("started_at", "ended_at"),
)

PRICE_SOURCES = TableSpec(
    "price_sources",
    {"symbol": STRING, "date": DATE, "response_id": LONG},
    key=("symbol", "date"),
    by_month=("date",),
)

LATEST_QUOTES = TableSpec(
    "latest_quotes",
    {
        "id": STRING,
        "symbol": STRING,
        "current_price": AMOUNT_TYPE,
        "last_updated": TIMESTAMP,
        "fetched_at": TIMESTAMP,
        "records": LONG,
    },
    key=("id",),
)

PRICE_ALERTS = TableSpec(
    "price_alerts",
    {
        "id": STRING,
        "direction": STRING,
        "base_price": AMOUNT_TYPE,
        "first_at": TIMESTAMP,
        "last_at": TIMESTAMP,
        "extreme_price": AMOUNT_TYPE,
    },
    key=("id", "direction"),
)

_QUOTE_COLUMNS = {"id": STRING, "quoted_at": TIMESTAMP, "price": AMOUNT_TYPE}

CANDLE_QUOTES = TableSpec(
    "candle_quotes", _QUOTE_COLUMNS, ("id", "quoted_at"), by_month=("quoted_at",)
)

HOURLY_CANDLES = TableSpec(
    "hourly_candles",
    {
        "id": STRING,
        "hour_start": TIMESTAMP,
        "quotes": LONG,
        "open_price": AMOUNT_TYPE,
        "high_price": AMOUNT_TYPE,
        "low_price": AMOUNT_TYPE,
        "close_price": AMOUNT_TYPE,
    },
    key=("id", "hour_start"),
    by_month=("hour_start",),
)

TRADE_QUOTES = TableSpec(
    "trade_quotes", _QUOTE_COLUMNS, ("id", "quoted_at"), by_month=("quoted_at",)
)

ACQUISITIONS = TableSpec(
    "acquisitions",
    {"account_id": LONG, "date": TIMESTAMP, "id": STRING, "quantity": AMOUNT_TYPE},
    key=("account_id", "date"),
    by_month=("date",),
)

VALUED_TRADES = TableSpec(
    "valued_trades",
    {"account_id": LONG, "date": TIMESTAMP, **_QUOTE_COLUMNS, "value": DOUBLE},
    key=("account_id", "date"),
    by_month=("date",),
)

BASE_TABLES = (LEDGER, COIN_LIST, USER_COINS, MARKET_SNAPSHOT, PRICE_HISTORY)
LANDING_TABLES = (
    LEDGER_IMPORTS,
    VALUATION_REQUESTS,
    COIN_CHOICES,
    CATALOG_RESPONSES,
    MARKET_RESPONSES,
    CHART_RESPONSES,
)
COMPUTED_TABLES = (
    PORTFOLIO,
    DAILY_VALUE,
    DAILY_COST_BASIS,
    DISPOSALS,
    LOSS_CANDIDATES,
    COIN_SUMMARY,
    OPEN_LOTS,
)
