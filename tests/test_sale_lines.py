"""Tests that reports return the same rows from the pre-joined table and ignore it when stale."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from mostrador.jobs import JOBS
from mostrador.plans.sale_lines import (
    PREJOINED,
    PREJOINED_TARGET,
    dated_lines,
    prejoin_sale_lines,
)
from mostrador.sources.tables import SourceTables
from tests.compare import assert_matches_statement, sorted_tuples
from tests.made_up import generate_edge_case_rows, append_source_files, write_source


@pytest.fixture(autouse=True)
def forget_the_copy(spark) -> Iterator[None]:
    yield
    spark.conf.unset(PREJOINED_TARGET)


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> tuple[str, str]:
    source = write_source(
        tmp_path_factory.mktemp("source"), **generate_edge_case_rows(seed=3)
    )
    return source, str(tmp_path_factory.mktemp("prejoined"))


@pytest.fixture
def prejoined(spark, folders) -> str:
    prejoin_sale_lines(spark, *folders)
    return folders[0]


def test_prejoined_table_replaces_join(spark, prejoined, folders):
    files = dated_lines(SourceTables(spark, prejoined)).inputFiles()
    assert files and all(f"{folders[1]}/{PREJOINED}/" in file for file in files)
    assert prejoin_sale_lines(spark, *folders).count() == 1


@pytest.mark.parametrize(
    "job",
    ["product_price_history", "retail_lines_newest_first"],
)
def test_reports_from_prejoined_table_match_reference_sql(spark, prejoined, job):
    assert_matches_statement(JOBS[job](spark, prejoined), prejoined, job)


def test_new_source_file_invalidates_prejoined_table(spark, tmp_path, target):
    source = append_source_files(
        tmp_path,
        ventas_menudeo=[{"id": 1, "idventa": 1}],
        detalle_venta_menudeo_temp=[{"id": 5, "idventa_menudeo": 1}],
    )
    prejoin_sale_lines(spark, source, target)
    append_source_files(tmp_path, ventas=[{"id": 1, "fecha_venta": "2025-01-01"}])
    assert sorted_tuples(
        dated_lines(SourceTables(spark, source)).select("line_id")
    ) == [(5,)]
    loads_df = prejoin_sale_lines(spark, source, target)
    assert sorted_tuples(loads_df.select("version", "rows_loaded")) == [(1, 0), (2, 1)]
