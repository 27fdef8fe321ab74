"""Queries for store initialization, validation and ledger ingestion."""

from pyspark.sql import DataFrame, SparkSession

from basisbook.operators import imports
from basisbook.plans import ledger, setup
from basisbook.sources.store import Store
from basisbook.sources.tables import BASE_TABLES, LEDGER, LEDGER_IMPORTS


def init_store(spark: SparkSession, location: str) -> DataFrame:
    """Initialize a store from the base tables twice and return the sizes of all twelve tables."""
    store = Store(spark, location).branch(BASE_TABLES)
    setup.init_store(store)
    setup.init_store(store)
    return setup.describe_store(store)


def store_violations(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows violating each base table constraint, which Parquet cannot enforce."""
    return setup.validate_store(Store(spark, location))


def import_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Insert valid, deduplicated imports with new keys and return the updated ledger."""
    source = Store(spark, location)
    store = source.branch([LEDGER])
    ledger.import_ledger(store, source.read(LEDGER_IMPORTS))
    return store.read(LEDGER)


def import_violations(spark: SparkSession, location: str) -> DataFrame:
    """Return all key, not-null and length constraint violations in incoming transactions."""
    source = Store(spark, location)
    return imports.import_violations(source.read(LEDGER_IMPORTS), source.read(LEDGER))
