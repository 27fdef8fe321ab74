import pytest

from basisbook.operators.imports import import_violations
from basisbook.plans.ledger import import_ledger, get_quarantined_imports
from basisbook.sources.store import Table
from basisbook.sources.tables import LEDGER, LEDGER_IMPORTS
from tests.support import frame, make_transaction, collect_sorted_tuples

STORED_TRANSACTIONS = [make_transaction("2024-01-01", type="stored")]


def make_import_row(import_id, arrival_hour, timestamp, **overrides):
    import_metadata = {
        "import_id": import_id,
        "arrived_at": f"2025-06-01 {arrival_hour:02}:00",
    }
    return import_metadata | make_transaction(
        timestamp, **{"type": f"import {import_id}"} | overrides
    )


IMPORTS = [
    make_import_row(1, 9, "2024-01-01"),
    make_import_row(2, 9, "2024-01-02"),
    make_import_row(3, 8, "2024-01-02"),
    make_import_row(3, 8, "2024-01-02"),
    make_import_row(4, 7, "2024-01-02", fee_currency=" " * 81),
    make_import_row(5, 9, None, account=None),
    make_import_row(6, 9, None, account=None),
    make_import_row(7, 9, "2024-01-01 00:00:00.000001", sent_currency="😀" * 80),
]


@pytest.fixture
def imports(spark, store):
    store.table(LEDGER).replace(frame(spark, LEDGER, STORED_TRANSACTIONS))
    return frame(spark, LEDGER_IMPORTS, IMPORTS)


def assert_imported(store):
    assert collect_sorted_tuples(store.read(LEDGER), "type") == [
        ("import 3",),
        ("import 7",),
        ("stored",),
    ]
    assert collect_sorted_tuples(
        get_quarantined_imports(store), "import_id", "outcome", "reasons"
    ) == [
        (1, "already_stored", ["key_in_ledger"]),
        (2, "duplicate", ["key_repeated"]),
        (4, "invalid", ["long_fee_currency"]),
        (5, "invalid", ["null_account_id", "null_date"]),
        (6, "invalid", ["null_account_id", "null_date"]),
    ]


def test_import_is_idempotent(store, imports):
    for _ in range(2):
        import_ledger(store, imports)
        assert_imported(store)


def test_rerun_completes_import_after_failed_ledger_append(store, imports, monkeypatch):
    original_append = Table.append

    def fail_on_ledger_append(table, df):
        if table.spec is LEDGER:
            raise OSError("stopped")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", fail_on_ledger_append)
        import_ledger(store, imports)
    import_ledger(store, imports)
    assert_imported(store)


def test_each_rule_violation_is_reported_separately(store, imports):
    assert collect_sorted_tuples(
        import_violations(imports, store.read(LEDGER)), "import_id", "rule"
    ) == [
        (1, "key_in_ledger"),
        (2, "key_repeated"),
        (3, "key_repeated"),
        (3, "redelivered"),
        (4, "key_repeated"),
        (4, "long_fee_currency"),
        (5, "null_account_id"),
        (5, "null_date"),
        (6, "null_account_id"),
        (6, "null_date"),
    ]
