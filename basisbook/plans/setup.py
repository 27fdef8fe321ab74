"""Initialize, describe and validate a store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from basisbook.functions.frames import union_by_name
from basisbook.operators.constraints import count_table_violations
from basisbook.sources.store import Store
from basisbook.sources.tables import BASE_TABLES, COMPUTED_TABLES, TableSpec

STORE_TABLES = BASE_TABLES + COMPUTED_TABLES


def init_store(store: Store) -> None:
    """Create any missing tables as empty tables, leaving existing ones unchanged."""
    for spec in STORE_TABLES:
        store.table(spec).create()


def adopt_base_tables(store: Store, source: Store) -> None:
    """Initialize the store from the base tables in `source` without copying their data.

    Tables with missing columns are rejected, because Spark would read those columns as null.
    """
    existing_specs = [spec for spec in BASE_TABLES if source.table(spec).version()]
    for spec in existing_specs:
        if missing_columns := set(spec.columns) - set(
            source.table(spec).stored_columns()
        ):
            raise ValueError(
                f"{spec.name} in {source.folder.uri} lacks {sorted(missing_columns)}"
            )
    source.branch(existing_specs, store.folder.uri)


def describe_store(
    store: Store, specs: Iterable[TableSpec] = STORE_TABLES
) -> DataFrame:
    """Return one row per table with its column and row counts."""
    return union_by_name(
        *[
            store.read(spec).select(
                lit(spec.name).alias("table_name"),
                lit(len(store.table(spec).stored_columns())).alias("column_count"),
                count("*").alias("row_count"),
            )
            for spec in specs
        ]
    )


def validate_store(store: Store, specs: Iterable[TableSpec] = BASE_TABLES) -> DataFrame:
    """Return one row per table and constraint with the number of stored rows that violate it."""
    return union_by_name(
        *[
            count_table_violations(store.read(spec), spec).select(
                lit(spec.name).alias("table_name"), "rule", "violations"
            )
            for spec in specs
        ]
    )
