"""Tests that the top products are exact even when the initial candidates are misleading."""

import pytest

from mostrador.kpis.products import kpi_top_products
from tests.compare import sorted_tuples
from tests.made_up import write_source

DATED, UNDATED = 1, 2

# Each line is (sub-sale ID, product ID, units).
MISLEADING_LINES = {
    "returned": [
        (DATED, 8, 90),
        (DATED, 8, -89),
        (DATED, 9, 80),
        (DATED, 9, -80),
        (DATED, 1, 5),
    ],
    "undated": [(UNDATED, 8, 90), (UNDATED, 9, 80), (DATED, 1, 5)],
    "tied": [(UNDATED, 8, 90), (DATED, 9, 6), (DATED, 9, -1), (DATED, 1, 5)],
    "never bought": [(DATED, 8, 2), (DATED, 8, -9), (DATED, 1, None)],
}


@pytest.mark.parametrize("case", MISLEADING_LINES)
def test_product_outside_initial_candidates_can_rank_first(spark, tmp_path, case):
    source = write_source(
        tmp_path,
        ventas=[{"id": DATED, "fecha_venta": "2025-01-01"}, {"id": UNDATED}],
        ventas_menudeo=[{"id": key, "idventa": key} for key in (DATED, UNDATED)],
        detalle_venta_menudeo_temp=[
            {
                "id": 1,
                "idventa_menudeo": sub_sale_id,
                "idcatalogo": product_id,
                "cantidad": units,
            }
            for sub_sale_id, product_id, units in MISLEADING_LINES[case]
        ],
    )
    assert sorted_tuples(
        kpi_top_products(spark, source, top=1).select("idcatalogo")
    ) == [(1,)]
