"""Test dashboard queries on the published datasets against reference SQL on the source tables."""

from datetime import date

import pytest

from mostrador.datasets.refresh import scheduled_refresh
from mostrador.kpis.dashboard import dashboard_adhoc_query
from mostrador.sinks.published import PublishedTable
from tests.compare import STATEMENTS, run_sql, sorted_tuples
from tests.made_up import append_source_files


@pytest.fixture(scope="module")
def view(spark, awkward, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("dashboard"))
    return lambda **kwargs: sorted_tuples(
        dashboard_adhoc_query(spark, awkward, target, **kwargs)
    )


def test_default_query_rolls_up_by_year_channel_and_division(view, awkward):
    expected_sql = """
        SELECT
            3 - bit_count(grouping(sale_year, channel, division)), sale_year, channel, division,
            coalesce(sum(importe), 0) AS amount, coalesce(sum(cantidad), 0),
            count(DISTINCT idventa) AS orders, amount::DOUBLE / orders
        FROM sale_lines
        WHERE sale_year IN (2025, 2026)
        GROUP BY ROLLUP (sale_year, channel, division)
    """
    assert view() == sorted_tuples(run_sql(awkward, expected_sql))


def test_line_measures_do_not_fan_out_sale_measures(view, awkward):
    expected_sql = """
        SELECT
            0, sum(total), count(*),
            sum((SELECT sum(cantidad) FROM sale_lines WHERE idventa = s.id))
        FROM dated_sales s
        WHERE sale_year IN (2025, 2026)
    """
    totals = view(levels=[], measures=["sales", "orders", "units"])
    assert totals == sorted_tuples(run_sql(awkward, expected_sql))


def test_filters_on_values_nulls_and_ranges_across_datasets(view, awkward):
    expected_sql = f"""
        SELECT 1 - grouping(pais), pais, coalesce(sum(total), 0), count(DISTINCT idcliente_full)
        FROM dated_sales s
        JOIN calendario_comercial d ON d.fecha = s.sale_day AND d.trimestre_comercial = 1
        LEFT JOIN ({STATEMENTS["customer_view_refresh"]}) c
            ON c.idcliente = s.idcliente_full AND c.idsucursal = s.idsucursal
        WHERE sale_day BETWEEN '2025-03-09' AND '2026-12-31' AND coalesce(s.idsucursal, 2) = 2
        GROUP BY ROLLUP (pais)
    """
    filters = {
        "trimestre_comercial": 1,
        "idsucursal": [2, None],
        "fecha": {"from": date(2025, 3, 9)},
    }
    rows = view(levels=["pais"], measures=["sales", "customers"], filters=filters)
    assert len(rows) > 2
    assert rows == sorted_tuples(run_sql(awkward, expected_sql))


def test_unmatched_filter_returns_no_rows(view):
    assert view(filters={"channel": "no such channel"}) == []


@pytest.mark.parametrize(
    ("choices", "complaint"),
    [
        ({"levels": ["colour"]}, "unknown fields"),
        ({"measures": ["profit"]}, "one or more measures"),
        ({"levels": ["division"], "measures": ["sales"]}, "cannot be split"),
        ({"filters": {"fecha": {"until": date(2025, 1, 1)}}}, "a range has the keys"),
        ({"filters": {"sale_year": 2024}}, "nothing is published for 2024-01-01"),
        (
            {"filters": {"fecha": {"to": date(2027, 1, 1)}}},
            "nothing is published for 2027-01-01",
        ),
    ],
)
def test_rejects_invalid_query(view, choices, complaint):
    with pytest.raises(ValueError, match=complaint):
        view(**choices)


def make_sale_tables(sale_id: int, sale_date: str) -> dict[str, list[dict]]:
    return {
        "ventas": [{"id": sale_id, "fecha_venta": sale_date}],
        "ventas_menudeo": [{"id": sale_id, "idventa": sale_id}],
        "detalle_venta_menudeo_temp": [
            {"id": sale_id, "idventa_menudeo": sale_id, "importe": "10"}
        ],
    }


def test_query_reflects_latest_refresh_and_its_date_range(spark, tmp_path, target):
    def query_totals(**filters) -> list[tuple]:
        measures = ["amount", "orders", "units"]
        result_df = dashboard_adhoc_query(
            spark, tmp_path, target, [], measures, filters
        )
        return sorted_tuples(result_df.select("amount", "orders"))

    datasets = ["retail_detail", "active_sales"]
    scheduled_refresh(
        spark,
        append_source_files(tmp_path, **make_sale_tables(1, "2025-05-05")),
        target,
        datasets,
    )
    assert query_totals() == [(10, 1)]

    append_source_files(tmp_path, **make_sale_tables(2, "2024-05-05"))
    scheduled_refresh(
        spark, tmp_path, target, datasets, [2024, 2025], date(2024, 3, 31)
    )
    assert query_totals() == [(20, 2)]
    assert query_totals(sale_year=2024) == [(10, 1)]
    assert PublishedTable(spark, target, "sales_model").current().version == 2
    with pytest.raises(ValueError, match="from 2024-04-01"):
        query_totals(month_start=date(2024, 3, 1))
