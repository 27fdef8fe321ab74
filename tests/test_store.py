from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, upper, when

from basisbook.plans.runs import run_stages
from basisbook.plans.setup import (
    STORE_TABLES,
    adopt_base_tables,
    validate_store,
    describe_store,
    init_store,
)
from basisbook.queries import store as store_queries
from basisbook.sources import scratch
from basisbook.sources import store as store_module
from basisbook.sources.store import MissingTableError, Store
from basisbook.sources.tables import DAILY_VALUE, LEDGER, PORTFOLIO, USER_COINS
from tests.support import frame, make_transaction, collect_sorted_tuples, write_rows


def is_tombstone():
    return col("id") == "gone"


def read_mappings(store):
    return dict(collect_sorted_tuples(store.read(USER_COINS)))


def test_upsert_overwrites_with_null_and_preserves_unmatched_rows(spark, store):
    table = store.table(DAILY_VALUE)
    table.replace(
        frame(spark, DAILY_VALUE, [(1, "2024-01-01", 10.0), (1, "2024-01-02", 20.0)])
    )
    for _ in range(2):
        table.upsert(
            frame(
                spark, DAILY_VALUE, [(1, "2024-01-02", None), (1, "2024-01-03", 30.0)]
            )
        )
        assert collect_sorted_tuples(table.read(), "date", "value") == [
            (date(2024, 1, 1), 10),
            (date(2024, 1, 2), None),
            (date(2024, 1, 3), 30),
        ]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(
            st.sampled_from("abcd"), st.sampled_from(["x", "y", None, "gone"])
        ),
        min_size=4,
        max_size=6,
    )
)
def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path_factory, batches):
    store, expected = Store(spark, str(tmp_path_factory.mktemp("store"))), {}
    for batch in batches:
        store.table(USER_COINS).upsert(
            frame(spark, USER_COINS, batch.items()), delete_where=is_tombstone()
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value != "gone"
        }
    assert collect_sorted_tuples(store.read(USER_COINS)) == sorted(expected.items())


def test_upsert_rewrites_only_affected_partitions(spark, store):
    table = store.table(DAILY_VALUE)
    rows = [
        (1, date(2024, month, day), 1.0) for month in range(1, 13) for day in (1, 28)
    ]
    table.replace(frame(spark, DAILY_VALUE, rows))
    before = table.version().folders
    changes = [(1, "2024-03-01", 2.0), (1, "2024-05-01", None), (1, "2024-05-28", None)]
    table.upsert(frame(spark, DAILY_VALUE, changes), delete_where=col("value").isNull())
    after = table.version().folders
    assert {month for month in before if before[month] != after.get(month)} == {
        "202403",
        "202405",
    }
    assert table.read().count() == 22
    assert collect_sorted_tuples(table.read([202403, 202405]), "value") == [(1,), (2,)]


def test_adopted_files_are_not_pruned_until_upsert_partitions_them(spark, tmp_path):
    rows = [(1, "2024-01-01", 1.0), (1, "2024-02-01", 2.0)]
    write_rows(tmp_path / "daily_value.parquet", DAILY_VALUE, rows)
    table = Store(spark, str(tmp_path)).table(DAILY_VALUE)
    table.append(frame(spark, DAILY_VALUE, [(2, "2024-01-01", 3.0)]))
    assert collect_sorted_tuples(table.read([202401]), "value") == [(1,), (2,), (3,)]
    table.upsert(frame(spark, DAILY_VALUE, [(1, "2024-02-01", 4.0)]))
    assert collect_sorted_tuples(table.read([202401]), "value") == [(1,), (3,)]
    assert collect_sorted_tuples(table.read(), "value") == [(1,), (3,), (4,)]


def test_repeated_appends_stay_within_folder_limit(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 4)
    table = store.table(USER_COINS)
    for batch_id, symbol in enumerate("abcdefg"):
        for _ in range(2):
            table.append(frame(spark, USER_COINS, [(symbol, "x")]), batch_id)
    assert len(table.live_folders()) <= 4
    assert collect_sorted_tuples(table.read()) == [
        (symbol, "x") for symbol in "abcdefg"
    ]


def test_append_reinserts_deleted_key(spark, store):
    table = store.table(USER_COINS)
    table.replace(frame(spark, USER_COINS, [("a", "first")]))
    table.upsert(frame(spark, USER_COINS, [("a", "gone")]), delete_where=is_tombstone())
    table.append(frame(spark, USER_COINS, [("a", "again")]))
    assert read_mappings(store) == {"a": "again"}


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    table = store.table(USER_COINS)
    table.replace(frame(spark, USER_COINS, [("a", "old")]))
    failing_df = spark.range(4).select(
        col("id").alias("symbol"), when(col("id") == 3, raise_error("lost")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_df)
    assert read_mappings(store) == {"a": "old"}


def test_table_can_be_replaced_from_its_own_snapshot(spark, store):
    table = store.table(USER_COINS)
    table.replace(frame(spark, USER_COINS, [("a", "old")]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", upper("id")))
    assert (collect_sorted_tuples(snapshot_df), read_mappings(store)) == (
        [("a", "old")],
        {"a": "OLD"},
    )


def test_version_cannot_be_published_twice(store):
    store.folder.publish_text("version", "first")
    with pytest.raises(FileExistsError):
        store.folder.publish_text("version", "second")
    assert store.folder.read_text("version") == "first"


def test_branch_shares_files_without_modifying_source(spark, store):
    table = store.table(USER_COINS)
    table.replace(frame(spark, USER_COINS, [("a", "0"), ("b", "0")]))
    table.upsert(frame(spark, USER_COINS, [("a", "1")]))
    branch = store.branch([USER_COINS])
    assert branch.table(USER_COINS).live_folders() == table.live_folders()
    branch.table(USER_COINS).upsert(frame(spark, USER_COINS, [("a", "2")]))
    assert (read_mappings(store), read_mappings(branch)) == (
        {"a": "1", "b": "0"},
        {"a": "2", "b": "0"},
    )


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingTableError, match="ledger"):
        store.read(LEDGER)


def test_init_store_creates_missing_tables_and_is_idempotent(spark, tmp_path):
    write_rows(tmp_path / "user_coins.parquet", USER_COINS, [("a", "x")])
    store = Store(spark, str(tmp_path))
    store.table(PORTFOLIO).create()
    init_store(store)
    files = sorted(tmp_path.rglob("*"))
    init_store(store)
    assert sorted(tmp_path.rglob("*")) == files
    assert collect_sorted_tuples(describe_store(store)) == sorted(
        (spec.name, len(spec.columns), int(spec is USER_COINS)) for spec in STORE_TABLES
    )


def test_adopt_rejects_table_with_missing_column(spark, store, tmp_path):
    frame(spark, LEDGER).drop("account_id").write.parquet(
        str(tmp_path / "ledger.parquet")
    )
    with pytest.raises(ValueError, match="account_id"):
        adopt_base_tables(store, Store(spark, str(tmp_path)))
    assert store.table(LEDGER).version() is None


def test_init_store_on_sample_data(spark, data_dir):
    location = data_dir / "sf0.001"
    sizes = {
        name: size
        for name, *size in collect_sorted_tuples(
            store_queries.init_store(spark, str(location))
        )
    }
    assert len(sizes) == 12
    assert sizes["ledger"] == [
        14,
        spark.read.parquet(str(location / "ledger.parquet")).count(),
    ]
    assert (sizes["portfolio"], sizes["coin_summary"]) == ([6, 0], [12, 0])


def test_validate_store_counts_constraint_violations(spark, store):
    rows = [
        make_transaction("2024-01-01"),
        make_transaction("2024-01-01", type="x" * 81),
        make_transaction("2024-01-02", type="é" * 80),
        make_transaction(None),
    ]
    store.table(LEDGER).replace(frame(spark, LEDGER, rows))
    counts = dict(
        collect_sorted_tuples(validate_store(store, [LEDGER]), "rule", "violations")
    )
    violations = {rule: count for rule, count in counts.items() if count}
    assert violations == {"key_repeated": 2, "long_type": 1, "null_date": 1}


def test_saved_mappings_have_length_limits(spark, store):
    store.table(USER_COINS).replace(
        frame(spark, USER_COINS, [("s" * 80, "i" * 81), ("s" * 81,)])
    )
    counts = dict(
        collect_sorted_tuples(validate_store(store, [USER_COINS]), "rule", "violations")
    )
    assert (counts["long_symbol"], counts["long_id"]) == (1, 1)


def test_sample_store_has_no_duplicate_keys(spark, data_dir):
    violations_df = store_queries.store_violations(spark, str(data_dir / "sf0.001"))
    assert (
        collect_sorted_tuples(
            violations_df.filter("rule = 'key_repeated'"), "violations"
        )
        == [(0,)] * 5
    )


def test_named_run_resumes_from_failed_stage(store):
    calls = []

    def fail_on_first_attempt():
        calls.append("second")
        if calls.count("second") == 1:
            raise OSError("stopped")

    stages = {"first": lambda: calls.append("first"), "second": fail_on_first_attempt}
    with pytest.raises(OSError):
        run_stages(store, stages, "monday")
    run_stages(store, stages, "monday")
    run_stages(store, stages, "tuesday")
    assert calls == ["first", "second", "second", "first", "second"]


def test_run_id_rejects_path_traversal(store):
    with pytest.raises(ValueError):
        run_stages(store, {}, "../elsewhere")


def test_scratch_scope_cleans_up_only_its_own_files(spark, store):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(outer_df).inputFiles()[0]
        assert store.folder.exists(scoped_file)
    assert not store.folder.exists(scoped_file)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._get_local_temp_dir("yarn")
