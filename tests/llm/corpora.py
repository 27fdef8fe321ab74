"""Small test corpora. All texts and vectors are synthetic, and some are deliberately malformed."""

import random
import re
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally, or that are awkward to reference.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key_high",
    "positions",
    "lines",
    "draw",
    "vertex",
    "n",
    "a.b",
    "_" * 10,
)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from `rows`, with at most three partitions."""
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).coalesce(3)


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `vec_id`, `embedding` and `label` columns."""
    vector_type = pa.list_(pa.float64())
    return create_df(
        spark, rows, vec_id=pa.int64(), embedding=vector_type, label=pa.int32()
    )


def add_conflicting_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_cols`, each with its own name as its value."""
    return rows.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def passed_through(records: list[dict]) -> bool:
    """Return whether all `CONFLICTING_COLUMNS` are unchanged since `add_conflicting_columns`."""
    return all(
        record[name] == name for record in records for name in CONFLICTING_COLUMNS
    )


def select_sorted_fields(records: list[dict], *names: str) -> list[tuple]:
    """Return the named fields of each record as tuples, in a deterministic order."""
    return sort_rows(tuple(record[name] for name in names) for record in records)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, allowing None values."""
    return sorted(rows, key=repr)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random, mostly distinct words, some with multibyte characters."""
    letters = "abcdeilmnorstué猫"
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate a single line of `count` random words."""
    return " ".join(generate_words(rng, count))


def generate_edge_case_documents(
    rng: random.Random, long_word_count: int = 30_000
) -> list[Document]:
    """Generate documents with nulls, blank and very long texts, and duplicate IDs and rows."""
    duplicate_text = generate_text(rng, 90)
    long_text = generate_text(rng, long_word_count)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, "one"),
        (None, None),
        (None, generate_text(rng, 80)),
        (None, long_text[:700]),
        (904, duplicate_text),
        (904, duplicate_text),
        (904, generate_text(rng, 50)),
        (905, long_text),
        (-906, "no break\x1cor\x85split \x00 😀 " + long_text[-900:]),
    ]


def compute_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list:
    """Return the smallest ID in each row's connected component; `has_edge` takes row indices."""
    components = [{row} for row in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
