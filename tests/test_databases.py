"""Test database extracts and loads using an in-memory Derby database in the Spark JVM."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from mostrador.datasets.refresh import warehouse_replace
from mostrador.sinks.published import PublishedTable, publish
from mostrador.sinks.warehouse import (
    AUDIT_TABLE,
    Warehouse,
    WarehouseError,
    load_warehouse,
    rename_statements,
    replace_tables,
)
from mostrador.sources.schemas import CALENDAR
from mostrador.sources.tables import SourceTables
from tests.compare import sorted_tuples
from tests.made_up import arrow_table, make_df, write_source


@pytest.fixture
def url(spark, tmp_path) -> str:
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def write_jdbc_table(df, url: str, table: str) -> None:
    """Write with uppercase column names, as Spark quotes them and Derby uppercases unquoted ones."""
    df.toDF(*(name.upper() for name in df.columns)).write.jdbc(url, table)


def test_load_fully_replaces_warehouse_table(spark, awkward, url, target, monkeypatch):
    monkeypatch.setenv("WAREHOUSE_URL", url)
    warehouse = Warehouse("jdbc", prefix="bi_", secret_options={"url": "WAREHOUSE_URL"})
    calendar_df = SourceTables(spark, awkward)[CALENDAR]
    for df in (calendar_df, calendar_df.filter("dia_habil")):
        publish(df, target, "calendar")
        summary_df = load_warehouse(spark, target, warehouse, ["calendar"])
        assert sorted_tuples(summary_df) == [("calendar", df.count())]
        assert sorted_tuples(spark.read.jdbc(url, "bi_calendar")) == sorted_tuples(df)


def test_load_fails_on_duplicate_write(spark, url, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer: DataFrameWriter) -> None:
        original_save(writer)
        original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    with pytest.raises(RuntimeError, match="6 rows instead of 3"):
        Warehouse("jdbc", options={"url": url}).replace(spark.range(3), "numbers")


@pytest.mark.parametrize("rows", [[], [(1, "a"), (1, "a"), (None, None)]])
def test_load_does_not_rescan_published_table_for_row_count(
    spark, target, monkeypatch, rows
):
    published_df = publish(
        make_df(spark, "key int, value string", rows), target, "things"
    )
    warehouse = Warehouse(
        "catalog", f"t_{uuid.uuid4().hex}_", {"path": f"{target}/warehouse"}
    )
    counted_files = []
    original_count = type(published_df).count

    def count_spy(df) -> int:
        counted_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(type(published_df), "count", count_spy)
    assert sorted_tuples(load_warehouse(spark, target, warehouse, ["things"])) == [
        ("things", len(rows))
    ]
    warehouse_df = spark.table(warehouse.table_of("things"))
    assert sorted_tuples(warehouse_df) == rows
    assert sorted(counted_files) == sorted(warehouse_df.inputFiles())


@pytest.mark.parametrize(
    ("key", "batches", "seen"), [([], 2, 6), (["key"], 1, 2), (["key"], 2, 2)]
)
def test_load_deduplicates_appended_rows_only_for_keyed_tables(
    spark, target, key, batches, seen
):
    table = PublishedTable(spark, target, "things", key=key, newest_by=["value"])
    for _ in range(batches):
        table.append(
            make_df(spark, "key int, value string", [(1, "a"), (1, "b"), (None, None)])
        )
    warehouse = Warehouse(
        "catalog", f"t_{uuid.uuid4().hex}_", {"path": f"{target}/warehouse"}
    )
    assert sorted_tuples(load_warehouse(spark, target, warehouse, ["things"])) == [
        ("things", seen)
    ]


def test_load_fails_on_published_row_count_mismatch(spark, target):
    publish(spark.range(3), target, "numbers")
    (data_path,) = PublishedTable(spark, target, "numbers").paths()
    spark.range(3).write.parquet(data_path, mode="append")
    warehouse = Warehouse(
        "catalog", f"t_{uuid.uuid4().hex}_", {"path": f"{target}/warehouse"}
    )
    with pytest.raises(WarehouseError) as exc_info:
        load_warehouse(spark, target, warehouse, ["numbers"])
    assert "6 rows instead of 3" in str(exc_info.value.__cause__)


def test_warehouse_rejects_file_format_as_connector():
    with pytest.raises(ValueError, match="connector"):
        Warehouse("parquet")


@pytest.mark.parametrize("connector", ["jdbc", "catalog"])
def test_failed_load_preserves_existing_rows_and_is_audited(
    spark, url, target, connector
):
    def read_warehouse_rows() -> list[tuple]:
        name = warehouse.table_of("numbers")
        return sorted_tuples(
            spark.read.jdbc(url, name) if connector == "jdbc" else spark.table(name)
        )

    options = {"url": url} if connector == "jdbc" else {"path": f"{target}/warehouse"}
    warehouse = Warehouse(
        connector, options=options, names={"numbers": f"t_{uuid.uuid4().hex}"}
    )
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "if(id < 7, id, raise_error('lost')) id"
    )
    replace_tables(spark, target, warehouse, {"numbers": spark.range(1)})
    with pytest.raises(WarehouseError, match="numbers"):
        replace_tables(spark, target, warehouse, {"numbers": failing_df})
    assert read_warehouse_rows() == [(0,)]
    replace_tables(spark, target, warehouse, {"numbers": spark.range(5, 7)})
    assert read_warehouse_rows() == [(5,), (6,)]
    assert (
        len(spark.catalog.listTables(pattern=f"{warehouse.table_of('numbers')}_*")) <= 1
    )
    audit_rows = (
        PublishedTable(spark, target, AUDIT_TABLE)
        .read()
        .orderBy("finished_at")
        .collect()
    )
    outcomes = [(row.outcome, row.rows_loaded) for row in audit_rows]
    assert outcomes == [("replaced", 1), ("failed", 0), ("replaced", 2)]


def test_new_calendar_column_propagates_to_warehouse(spark, tmp_path, target):
    source = write_source(tmp_path)
    calendar_table = arrow_table(CALENDAR, [{"fecha": "2025-01-01"}]).append_column(
        "Temporada", [["alta"]]
    )
    pq.write_table(calendar_table, tmp_path / f"{CALENDAR}.parquet")
    warehouse = Warehouse(
        "catalog", f"t_{uuid.uuid4().hex}_", {"path": f"{target}/warehouse"}
    )
    assert warehouse_replace(spark, source, warehouse, target).count() == 5
    assert spark.table(warehouse.table_of("calendar")).first().Temporada == "alta"


def test_bigquery_load_passes_options_and_writes_staging_table_first(
    spark, monkeypatch
):
    calls = []

    def record_options(reader_or_writer, **options):
        calls.append((type(reader_or_writer), options))
        return reader_or_writer

    for io_class in (DataFrameWriter, DataFrameReader):
        monkeypatch.setattr(io_class, "options", record_options)
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer: None)
    monkeypatch.setattr(DataFrameReader, "load", lambda reader: spark.range(3))
    Warehouse("bigquery", "p.d.", {"writeMethod": "direct"}).replace(
        spark.range(3), "sales"
    )
    write_options = [
        options for io_class, options in calls if io_class is DataFrameWriter
    ]
    tables = ["p.d.sales_incoming", "p.d.sales"]
    assert write_options == [
        {"writeMethod": "direct", "table": table} for table in tables
    ]


def test_mysql_renames_all_tables_in_one_statement():
    renames = [("bi.a", "bi.b"), ("bi.c", "bi.a")]
    assert rename_statements("jdbc:mysql:", renames) == [
        "RENAME TABLE bi.a TO bi.b, bi.c TO bi.a"
    ]
    assert (
        rename_statements("jdbc:postgresql:", renames)[0]
        == "ALTER TABLE bi.a RENAME TO b"
    )
