"""Tests that jobs run with non-default parameters match the equivalent reference SQL."""

import re
from datetime import date, datetime

import pytest

from mostrador.jobs import JOBS
from mostrador.operators.joins import DuplicateKeyError
from mostrador.quality.fanout import config_fanout_guard
from tests.compare import STATEMENTS, assert_same_rows, run_sql, sorted_tuples
from tests.made_up import generate_edge_case_rows, write_source

OTHER_YEARS = {"year_a": 2026, "year_b": 2024}, {"2025": "2026", "2026": "2024"}
OTHER_DAY = {"as_of": date(2025, 3, 9)}, {"2026-12-31": "2025-03-09"}
OTHER_CUTOFF = {"arrival_cutoff": datetime(2026, 6, 30)}, {"2026-07-01": "2026-06-30"}
OTHER_CHANNEL = {"channel": "distribuidor"}, {"ecommerce": "distribuidor"}


@pytest.mark.parametrize(
    "job",
    [
        "kpi_growth",
        "kpi_product_share",
        "kpi_top_products",
    ],
)
def test_channel_filter_matches_prefiltered_source(spark, tmp_path, job):
    tables = generate_edge_case_rows(seed=4)
    tables["clientes_full"] = [{"id": 1, "codigo": 50}, {"id": 2, "codigo": 51}]
    rule = {"prioridad": 1, "idsucursal": 1, "codigo": 50, "etiqueta": "ecommerce"}
    tables["reglas_segmento"] = [rule]
    for index, sale in enumerate(tables["ventas"]):
        sale["idcliente_full"] = 1 + index % 2
    online_sales = [
        sale
        for sale in tables["ventas"]
        if sale["idcliente_full"] == sale["idsucursal"] == 1
    ]
    online_source = write_source(
        tmp_path / "online", **{**tables, "ventas": online_sales}
    )
    result_df = JOBS[job](
        spark, write_source(tmp_path / "all", **tables), channel="ecommerce"
    )
    expected = run_sql(online_source, STATEMENTS[job])
    assert expected.num_rows
    assert_same_rows(result_df, expected)


def test_fanout_guard_rejects_only_lookup_with_duplicate_keys(spark, tmp_path):
    terms = [{"id": branch, "idcliente": 1, "idsucursal": branch} for branch in (1, 2)]
    source = write_source(tmp_path, configuracion_clientes_full=terms)
    report_df = config_fanout_guard(spark, source, one_row_per="customer_branch")
    assert sorted_tuples(report_df) == [("customer", 1, None, 2, 0, 0)]
    with pytest.raises(DuplicateKeyError):
        config_fanout_guard(spark, source, one_row_per="customer")
