"""Import new transactions into the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basisbook.operators.imports import (
    ADDED,
    BATCH_JOB,
    get_added_rows,
    deduplicate_imports,
    classify_imports,
)
from basisbook.sources.store import Store
from basisbook.sources.tables import IMPORT_LOG, LEDGER


def import_ledger(store: Store, imports: DataFrame) -> DataFrame:
    """Append accepted imports to the ledger and return their ledger rows.

    Each import is validated once, and its outcome is written to `import_log` before the ledger
    changes. A rerun therefore resumes an interrupted import without treating its rows as conflicts.
    """
    ledger = store.table(LEDGER)
    import_log = store.table(IMPORT_LOG).create()
    deduplicated = deduplicate_imports(imports)
    new_imports = deduplicated.join(import_log.read(), "import_id", "left_anti")
    import_log.append(classify_imports(new_imports, ledger.read(), BATCH_JOB))

    join_keys = list(LEDGER.key)
    accepted = get_added_rows(
        import_log.read().join(deduplicated, "import_id", "left_semi")
    )
    existing = ledger.read().join(accepted, join_keys, "left_semi")
    ledger.append(accepted.join(existing, join_keys, "left_anti"))
    return accepted


def get_quarantined_imports(store: Store) -> DataFrame:
    """Return the full invalid and rejected import records, with their `outcome` and `reasons`."""
    return store.read(IMPORT_LOG).filter(col("outcome") != ADDED)
