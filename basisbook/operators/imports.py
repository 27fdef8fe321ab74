"""Validate and deduplicate incoming transactions before they are added to the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, when

from basisbook.functions.frames import prepare_for_skew_join, union_by_name
from basisbook.operators.constraints import violated_rules, is_valid, build_row_rules
from basisbook.sources.tables import IMPORT_LOG, LEDGER, LEDGER_IMPORTS

ADDED = "added"
INVALID = "invalid"
ALREADY_STORED = "already_stored"
DUPLICATE = "duplicate"
BATCH_JOB, STREAM_JOB = "batch", "stream"

_KEY = list(LEDGER.key)


def deduplicate_imports(imports: DataFrame) -> DataFrame:
    """Deduplicate identical import rows, counting their occurrences in `deliveries`."""
    return imports.groupBy(*LEDGER_IMPORTS.columns).agg(count("*").alias("deliveries"))


def classify_imports(imports: DataFrame, ledger: DataFrame, job: str) -> DataFrame:
    """Add an `outcome` and any rejection `reasons` to each row from `deduplicate_imports`.

    Existing ledger rows are never updated. If several valid imports share a new key, the earliest
    arrival is added. `job` is recorded in `screened_by`.
    """
    arrival_order = struct("arrived_at", "import_id")
    first_valid = F.min(when(is_valid(LEDGER), arrival_order)).alias("first_valid")
    outcome = (
        when(~is_valid(LEDGER), INVALID)
        .when(col("stored"), ALREADY_STORED)
        .when(arrival_order == col("first_valid"), ADDED)
        .otherwise(DUPLICATE)
    )
    uniqueness_rules = {
        "key_in_ledger": col("outcome") == ALREADY_STORED,
        "key_repeated": col("outcome") == DUPLICATE,
    }
    return (
        _with_key_stats(imports, ledger, first_valid)
        .withColumn("outcome", outcome)
        .withColumn(
            "reasons", violated_rules(build_row_rules(LEDGER) | uniqueness_rules)
        )
        .withColumn("screened_by", lit(job))
        .select(*IMPORT_LOG.columns)
    )


def get_added_rows(classified_imports: DataFrame) -> DataFrame:
    """Return the imports classified as added, projected to the ledger schema."""
    return classified_imports.filter(col("outcome") == ADDED).select(*LEDGER.columns)


def import_violations(imports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per import and violated `rule`. Rules are evaluated independently."""
    imports_with_stats = _with_key_stats(
        deduplicate_imports(imports), ledger, count("*").alias("claims")
    )
    rules = build_row_rules(LEDGER) | {
        "key_in_ledger": col("stored"),
        "key_repeated": col("claims") > 1,
        "redelivered": col("deliveries") > 1,
    }
    return imports_with_stats.select(
        "import_id", explode(violated_rules(rules)).alias("rule"), *_KEY
    )


def _with_key_stats(
    imports: DataFrame, ledger: DataFrame, agg_expr: Column
) -> DataFrame:
    """Add a per-key aggregate of the imports and a `stored` flag for keys already in the ledger."""
    has_key = col("account_id").isNotNull() & col("date").isNotNull()
    keyed_imports = imports.filter(has_key)
    key_aggregates = keyed_imports.groupBy(*_KEY).agg(agg_expr)
    # With the ledger on the left, a small import batch is broadcast, avoiding a ledger shuffle.
    existing_keys = ledger.join(key_aggregates, _KEY, "left_semi").select(
        *_KEY, lit(True).alias("stored")
    )
    key_stats = prepare_for_skew_join(key_aggregates.join(existing_keys, _KEY, "left"))
    return union_by_name(keyed_imports.join(key_stats, _KEY), imports.filter(~has_key))
