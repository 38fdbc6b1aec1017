"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from mostrador.datasets.active_sales import ACTIVE_SALES, active_sales
from mostrador.datasets.refresh import DATASETS
from mostrador.datasets.retail_detail import retail_detail
from mostrador.jobs import JOBS
from mostrador.operators.pruning import id_ranges, in_id_ranges
from mostrador.plans.channels import with_channel
from mostrador.plans.lines import staging_lines, with_product
from mostrador.plans.sales import all_sales, first_purchases
from mostrador.sources.schemas import PAYMENTS, POSTED_LINES, SALES, STAGING_LINES
from mostrador.sources.tables import SourceTables


@pytest.fixture
def tables(spark, sample) -> SourceTables:
    return SourceTables(spark, sample)


@pytest.fixture(params=["even", "hot"])
def any_skew(request, monkeypatch) -> None:
    if request.param == "hot":
        monkeypatch.setattr(SourceTables, "hot_keys", lambda *_: [7])


@pytest.fixture
def explain(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan


def scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if f"/{table}.parquet" in line]


def test_date_filters_are_pushed_down(tables, any_skew, explain):
    (active_sales_scan,) = scans(explain(active_sales(tables, [2025, 2026])), SALES)
    assert "GreaterThanOrEqual(fecha_venta,2025-01-01T00:00)" in active_sales_scan
    assert "LessThan(fecha_venta,2027-01-01T00:00)" in active_sales_scan
    (retail_detail_scan,) = scans(explain(retail_detail(tables)), SALES)
    assert "GreaterThanOrEqual(fecha_venta,2025-01-01T00:00)" in retail_detail_scan


@pytest.mark.parametrize(
    "job", ["kpi_online_top_products", "growth_price_volume", "kpi_returns"]
)
def test_lines_are_scanned_once_with_column_pruning(spark, sample, explain, job):
    (scan,) = scans(explain(JOBS[job](spark, sample)), STAGING_LINES)
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == ["idventa_menudeo", "idcatalogo", "cantidad", "importe"]


def pushed_filters(plan: str, table: str) -> str:
    (scan,) = scans(plan, table)
    return scan.partition("PushedFilters: ")[2].partition("ReadSchema")[0]


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        ("growth_price_volume", "GreaterThan(cantidad,0)"),
        ("product_price_history", "GreaterThan(precio_unitario,0.00)"),
        ("kpi_returns", "LessThan(cantidad,0)"),
        ("kpi_top_products", "IsNotNull(idcatalogo)"),
    ],
)
def test_line_filters_are_pushed_down(spark, sample, any_skew, explain, job, wanted):
    assert wanted in pushed_filters(explain(JOBS[job](spark, sample)), STAGING_LINES)


@pytest.mark.parametrize(
    ("dataset", "table", "key"),
    [
        ("retail_detail", STAGING_LINES, "idventa_menudeo"),
        ("sales_model", STAGING_LINES, "idventa_menudeo"),
        ("active_sales", POSTED_LINES, "idventa_menudeo"),
        ("active_sales", PAYMENTS, "idventa"),
    ],
)
def test_join_key_lower_bound_is_pushed_down(
    tables, any_skew, explain, dataset, table, key
):
    plan = explain(DATASETS[dataset].plan(tables))
    assert f"GreaterThanOrEqual({key}," in pushed_filters(plan, table)


def test_small_batch_ids_are_pushed_down_individually(spark, tables, explain):
    ranges = id_ranges(spark.range(5, 4000, 200), "id")
    assert ranges == [(key, key) for key in range(5, 4000, 200)]
    plan = explain(tables[SALES].filter(in_id_ranges("id", ranges)))
    assert "LessThanOrEqual(id,205)" in pushed_filters(plan, SALES)


@pytest.mark.parametrize("dataset", DATASETS)
def test_datasets_avoid_broadcasts_single_partitions_and_python_udfs(
    tables, as_if_large, explain, dataset
):
    plan = explain(DATASETS[dataset].plan(tables))
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan)


def test_small_table_lookups_do_not_shuffle(tables, explain):
    assert "hashpartitioning" not in explain(with_channel(all_sales(tables), tables))
    assert "hashpartitioning" not in explain(
        with_product(staging_lines(tables), tables)
    )


def test_first_purchases_are_partially_aggregated_before_single_shuffle(
    tables, explain
):
    _, before_shuffle = explain(first_purchases(tables)).split("Exchange")
    assert "partial_min" in before_shuffle


def test_year_filter_prunes_partitions(spark, tables, target, explain):
    ACTIVE_SALES.load(tables, target)
    filtered_df = ACTIVE_SALES.table(spark, target).read().filter("sale_year = 2026")
    assert re.search(
        r"PartitionFilters: \[[^]]*sale_year#\d+ = 2026", explain(filtered_df)
    )
