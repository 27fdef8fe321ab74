"""Validation of rows against the constraints of their target table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    row_number,
    when,
)

from basisbook.functions.frames import union_by_name
from basisbook.sources.feeds import explode_records
from basisbook.sources.tables import TableSpec

RESPONSE_LEVEL_POSITION = 0


def build_row_rules(spec: TableSpec) -> dict[str, Column]:
    """Map each not-null and max-length rule name to a condition that is true on violation."""
    null_rules = {f"null_{name}": col(name).isNull() for name in spec.required}
    length_rules = {
        f"long_{name}": length(name) > max_length
        for name, max_length in spec.max_lengths.items()
    }
    return null_rules | length_rules


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array with the names of the rules that a row violates."""
    return array_compact(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )


def is_valid(spec: TableSpec) -> Column:
    """Return whether a row passes every rule from `build_row_rules`."""
    return coalesce(
        *[when(is_violated, False) for is_violated in build_row_rules(spec).values()],
        lit(True),
    )


def find_failed_responses(parsed: DataFrame, feed: str) -> DataFrame:
    """Return one violation, at position 0, for each failed response."""
    return parsed.filter(col("failure").isNotNull()).select(
        lit(feed).alias("feed"),
        "response_id",
        lit(RESPONSE_LEVEL_POSITION).alias("position"),
        col("failure").alias("rule"),
    )


def find_feed_violations(parsed: DataFrame, feed: str, spec: TableSpec) -> DataFrame:
    """Return a feed's failed responses, `spec` violations and duplicate IDs within a response."""
    # Each window partition holds at most one response, which already fit in a single row.
    occurrence = row_number().over(
        Window.partitionBy("response_id", "id").orderBy("position")
    )
    is_duplicate = col("id").isNotNull() & (col("occurrence") > 1)
    records = explode_records(parsed).withColumn("occurrence", occurrence)
    rule = explode(
        violated_rules({**build_row_rules(spec), "repeated_id": is_duplicate})
    ).alias("rule")
    record_violations = records.select(
        lit(feed).alias("feed"), "response_id", "position", rule
    )
    return union_by_name(find_failed_responses(parsed, feed), record_violations)


def count_table_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count a table's `violations` per `rule`, including rules with no violations.

    'key_repeated' counts every row whose key is not unique.
    """
    rules = build_row_rules(spec)
    counts_per_key = df.groupBy(*spec.key).agg(
        when(count("*") > 1, count("*")).alias("key_repeated"),
        *[count_if(is_violated).alias(name) for name, is_violated in rules.items()],
    )
    rule_names = ["key_repeated", *rules]
    counts = counts_per_key.select(
        [coalesce(F.sum(name), lit(0)).alias(name) for name in rule_names]
    )
    return counts.unpivot([], rule_names, "rule", "violations")
