import csv

from basisbook.cli import main
from basisbook.queries.inputs import AS_OF_CONF, TODAY_CONF, WINDOW_DAYS_CONF
from basisbook.sources import tables
from basisbook.sources.store import Store
from tests.support import (
    assert_same_rows,
    run_sql_query,
    make_transaction,
    collect_sorted_tuples,
    write_rows,
)

NOON = "2025-06-30T14:00+02:00"


def test_daily_workflow_end_to_end(spark, store, data_dir, tmp_path):
    sample_dir = data_dir / "sf0.001"

    def run_cli(command, *options):
        main([command, "--store", store.folder.uri, *map(str, options)], spark)

    run_cli("init", "--adopt", sample_dir)
    run_cli(
        "run",
        "--inputs",
        sample_dir,
        "--at",
        NOON,
        "--today",
        "2025-06-30",
        "--run-id",
        "monday",
    )
    totals = run_sql_query("refresh_and_revalue", sample_dir)
    expected_values = [
        {name: row[name] for name in tables.DAILY_VALUE.columns} for row in totals
    ]
    assert_same_rows(store.read(tables.DAILY_VALUE), expected_values)

    run_cli("tax", "--at", NOON, "--output", tmp_path / "gains")
    assert_same_rows(
        store.read(tables.OPEN_LOTS), run_sql_query("open_lots", sample_dir)
    )
    assert (tmp_path / "gains" / "tax_year=2025" / "section=totals").is_dir()

    run_cli("import", "--inputs", sample_dir)
    assert_same_rows(
        store.read(tables.LEDGER), run_sql_query("import_ledger", sample_dir)
    )


def test_query_with_as_of_time_writes_csv(spark, tmp_path, configure):
    for conf_key in (AS_OF_CONF, TODAY_CONF, WINDOW_DAYS_CONF):
        configure(conf_key, "")
    rows = [
        make_transaction("2020-01-01", got=(1, "AAA")),
        make_transaction("2020-03-01", got=(2, "AAA")),
    ]
    write_rows(tmp_path / "ledger.parquet", tables.LEDGER, rows)
    options = [
        "--at",
        "2020-02-15",
        "--output",
        str(tmp_path / "out"),
        "--format",
        "csv",
    ]
    main(["query", "monthly_statements", "--store", str(tmp_path), *options], spark)
    csv_parts = [
        file.read_text().splitlines() for file in (tmp_path / "out").glob("*.csv")
    ]
    months = [
        row["month_start"] for lines in csv_parts for row in csv.DictReader(lines)
    ]
    assert sorted(months) == ["2020-01-01", "2020-02-01"]


def test_backdated_build_uses_price_history_and_totals_update_independently(
    spark, tmp_path
):
    snapshot = [{"id": "a-coin", "symbol": "aaa", "current_price": 100}]
    for spec, rows in {
        tables.LEDGER: [make_transaction("2020-01-01", got=(2, "AAA", 5))],
        tables.PRICE_HISTORY: [("aaa", "2020-01-15", 10)],
        tables.MARKET_SNAPSHOT: snapshot,
    }.items():
        write_rows(tmp_path / f"{spec.name}.parquet", spec, rows)
    store = Store(spark, str(tmp_path))
    main(["build", "--store", str(tmp_path), "--at", "2020-01-15T12:00"], spark)
    assert collect_sorted_tuples(store.read(tables.DAILY_VALUE), "value") == [(20,)]

    store.table(tables.PORTFOLIO).replace(
        store.read(tables.PORTFOLIO).replace(20, 30, "value")
    )
    main(["totals", "--store", str(tmp_path)], spark)
    assert collect_sorted_tuples(store.read(tables.DAILY_VALUE), "value") == [(30,)]


def test_query_reads_landed_inputs_from_separate_directory(
    spark, tmp_path, configure, capsys
):
    for conf_key in (AS_OF_CONF, TODAY_CONF, WINDOW_DAYS_CONF):
        configure(conf_key, "")
    ledger_row = make_transaction("2020-01-01")
    write_rows(tmp_path / "ledger.parquet", tables.LEDGER, [ledger_row])
    import_row = {"import_id": 1, "arrived_at": "2020-01-02", **ledger_row}
    write_rows(
        tmp_path / "landed" / "ledger_imports.parquet",
        tables.LEDGER_IMPORTS,
        [import_row],
    )
    path_options = ["--store", str(tmp_path), "--inputs", str(tmp_path / "landed")]
    main(["query", "import_violations", *path_options], spark)
    assert "key_in_ledger" in capsys.readouterr().out


def test_stream_processes_available_input_files(spark, store, tmp_path):
    rows = [make_transaction("2020-01-01", got=(1, "AAA", 5))]
    write_rows(tmp_path / "ledger" / "first.parquet", tables.LEDGER, rows)
    main(
        ["stream", "holdings", "--store", store.folder.uri, "--inputs", str(tmp_path)],
        spark,
    )
    assert collect_sorted_tuples(
        store.read(tables.LIVE_HOLDINGS), "coin", "quantity"
    ) == [("AAA", 1)]
