"""Tests for the scheduled refresh: upfront validation, auditing and resuming interrupted runs."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from mostrador.datasets.custom import custom_dataset_refresh, sql_dataset_refresh
from mostrador.datasets.dataset import YEAR_COLUMN
from mostrador.datasets.refresh import (
    AUDIT_TABLE,
    SCHEDULED_DATASETS,
    scheduled_refresh,
)
from mostrador.datasets.retail_detail import retail_lines_newest_first
from mostrador.operators.joins import DuplicateKeyError
from mostrador.sinks.published import PublishedTable
from mostrador.sources.schemas import CALENDAR, MANAGERS, SchemaError
from tests.compare import assert_matches_statement, run_sql, sorted_tuples
from tests.made_up import arrow_table, append_source_files, write_source


def test_interrupted_run_resumes_without_duplicate_loads(
    spark, awkward, target, stop_load
):
    with stop_load("active_sales"):
        scheduled_refresh(spark, awkward, target)
    audit_table = PublishedTable(spark, target, AUDIT_TABLE)
    assert audit_table.current() is None
    assert PublishedTable(spark, target, "active_sales").current() is None

    loads_df = scheduled_refresh(spark, awkward, target)
    assert_matches_statement(loads_df, awkward, "scheduled_refresh")
    for dataset in SCHEDULED_DATASETS:
        table = dataset.table(spark, target)
        assert table.current().version == 1
        assert_matches_statement(
            table.read().drop(YEAR_COLUMN), awkward, f"{dataset.name}_refresh"
        )
    finished_df = audit_table.read().filter("finished_at IS NOT NULL")
    assert sorted_tuples(finished_df.select("dataset", "rows_loaded")) == sorted_tuples(
        loads_df
    )


def test_refresh_after_completed_run_starts_new_run(spark, tmp_path, target):
    for days in (["2025-01-01", "2025-01-02"], ["2025-01-03"]):
        source = write_source(
            tmp_path, calendario_comercial=[{"fecha": day} for day in days]
        )
        loads_df = scheduled_refresh(spark, source, target, ["calendar"])
        assert sorted_tuples(loads_df) == [("calendar", len(days))]
    assert sorted(path.name for path in Path(target).iterdir()) == [
        "calendar",
        AUDIT_TABLE,
    ]
    assert PublishedTable(spark, target, AUDIT_TABLE).read().count() == 2


@pytest.mark.parametrize(("run_id", "days_loaded"), [(None, 1), ("monday", 0)])
def test_resumed_run_reloads_changed_source_unless_run_id_is_given(
    spark, tmp_path, target, stop_load, run_id, days_loaded
):
    with stop_load(AUDIT_TABLE):
        scheduled_refresh(
            spark, write_source(tmp_path), target, ["calendar"], run_id=run_id
        )
    source = write_source(tmp_path, calendario_comercial=[{"fecha": "2025-01-01"}])
    loads_df = scheduled_refresh(spark, source, target, ["calendar"], run_id=run_id)
    assert sorted_tuples(loads_df) == [("calendar", days_loaded)]


def test_refresh_is_idempotent_per_run_id(spark, awkward, target):
    for _ in range(2):
        scheduled_refresh(spark, awkward, target, ["calendar"], run_id="monday")
    assert PublishedTable(spark, target, "calendar").current().version == 1
    assert PublishedTable(spark, target, AUDIT_TABLE).read().count() == 1


def test_periods_are_configurable(spark, awkward, target):
    periods = {"active_years": [2027, 2024], "detail_after": date(2026, 6, 30)}
    loads_df = scheduled_refresh(
        spark, awkward, target, ["retail_detail", "active_sales"], **periods
    )
    expected_sql = """
        SELECT 'active_sales', count(*) FROM dated_sales WHERE sale_year IN (2024, 2027)
        UNION ALL
        SELECT 'retail_detail', count(*) FROM sale_lines WHERE sale_day > '2026-06-30'
    """
    assert sorted_tuples(loads_df) == sorted_tuples(run_sql(awkward, expected_sql))


def test_nothing_is_written_if_validation_fails(spark, tmp_path, target):
    source = write_source(tmp_path, catalogo=[{"id": 1}, {"id": 1}])
    with pytest.raises(DuplicateKeyError):
        scheduled_refresh(spark, source, target, check_keys=True)
    pq.write_table(pa.table({"id": [1]}), tmp_path / f"{MANAGERS}.parquet")
    with pytest.raises(SchemaError, match=MANAGERS):
        scheduled_refresh(spark, source, target)
    with pytest.raises(ValueError, match="unknown datasets"):
        scheduled_refresh(spark, source, target, ["invoices"])
    assert not Path(target).exists()


def test_export_files_preserve_row_order(spark, as_if_large, awkward, target):
    row_count = retail_lines_newest_first(spark, awkward, target).count()
    files = sorted(Path(target).rglob("*.parquet"))
    row_numbers = [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, row_count + 1))


def test_dataset_can_be_defined_in_sql(spark, awkward, target):
    statement = """
        WITH paid AS (SELECT * FROM ventas WHERE Adeudo = :owed AND Fecha_venta > "2025-01-01")
        SELECT idSucursal, count(*) AS orders FROM paid GROUP BY 1
    """
    custom_dataset_refresh(
        spark, awkward, "paid", statement, target, ["ventas"], {"owed": 0}
    )
    published_df = PublishedTable(spark, target, "paid").read()
    standard_sql = statement.replace(":owed", "0").replace('"', "'")
    assert sorted_tuples(published_df) == sorted_tuples(run_sql(awkward, standard_sql))


@pytest.mark.parametrize("faulty", ["SELEC 1 FROM ventas", "SELECT colour FROM ventas"])
def test_invalid_sql_keeps_previous_version(spark, awkward, target, faulty):
    previous_rows = sorted_tuples(
        sql_dataset_refresh(spark, awkward, target, "ids", "SELECT id FROM VENTAS;")
    )
    with pytest.raises(AnalysisException):
        sql_dataset_refresh(spark, awkward, target, "ids", faulty)
    assert (
        previous_rows
        and sorted_tuples(PublishedTable(spark, target, "ids").read()) == previous_rows
    )


def test_resumed_run_detects_file_overwritten_in_place(
    spark, tmp_path, target, stop_load
):
    source = append_source_files(
        tmp_path, calendario_comercial=[{"fecha": "2025-01-01"}]
    )
    with stop_load(AUDIT_TABLE):
        scheduled_refresh(spark, source, target, ["calendar"])
    (file,) = Path(source, f"{CALENDAR}.parquet").iterdir()
    original_size = file.stat().st_size
    pq.write_table(arrow_table(CALENDAR, [{"fecha": "2025-01-02"}]), file)
    assert file.stat().st_size == original_size
    scheduled_refresh(spark, source, target, ["calendar"])
    assert PublishedTable(spark, target, "calendar").read().first().fecha == date(
        2025, 1, 2
    )
