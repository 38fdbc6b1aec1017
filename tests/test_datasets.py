"""Test the business rules of the published datasets on small inputs with hand-computed results.

All personal names are fictitious.
"""

from collections.abc import Callable
from datetime import date, datetime

import pytest

from mostrador.customers.first_purchases import first_purchase_legacy_rule
from mostrador.datasets.active_sales import active_sales
from mostrador.datasets.customer_view import customer_view
from mostrador.datasets.first_purchase import first_purchase
from mostrador.datasets.retail_detail import retail_detail
from mostrador.plans.code_lists import MANAGER_ROLES
from mostrador.sources.tables import SourceTables
from tests.compare import sorted_tuples
from tests.made_up import write_source

ANA, BEA, CRUZ = 1, 2, 3
DISTRIBUTOR, SALON = 1, 2
EVENT, SHAMPOO = 1, 2

MASTER_DATA = {
    "clientes_full": [
        {
            "id": ANA,
            "nombre": "Ana",
            "apellidos": "Luna",
            "codigo": 70,
            "idmunicipio": 1,
        },
        {"id": BEA, "nombre": "Bea", "apellidos": "Sol", "idregion": 1},
        {"id": CRUZ, "nombre": "Cruz"},
    ],
    "catalogo": [{"id": EVENT, "division": 1}, {"id": SHAMPOO, "division": 2}],
    "listas_maestras": [
        {"lista": "tipos_cliente", "id": DISTRIBUTOR, "nombre": "distribuidor"},
        {"lista": "tipos_cliente", "id": SALON, "nombre": "Salon"},
        {"lista": "divisiones", "id": 1, "nombre": "EVENTOS"},
        {"lista": "regiones", "id": 1, "nombre": "Costa"},
    ],
}


@pytest.fixture
def tables(spark, tmp_path) -> Callable[..., SourceTables]:
    return lambda **rows: SourceTables(
        spark, write_source(tmp_path, **MASTER_DATA, **rows)
    )


def make_sale(
    key: int, customer: int | None, sold_at: str, owed: str = "0", branch: int = 1
) -> dict:
    ids = {"id": key, "idcliente_full": customer, "idsucursal": branch}
    return {**ids, "fecha_venta": sold_at, "adeudo": owed}


def make_terms(
    key: int, customer: int, branch: int | None, kind: int | None, **extra_fields
) -> dict:
    return {
        "id": key,
        "idcliente": customer,
        "idsucursal": branch,
        "idtipo": kind,
        **extra_fields,
    }


def test_terms_in_multiple_branches_do_not_duplicate_lines(tables):
    source = tables(
        ventas=[
            make_sale(1, ANA, "2025-01-01"),
            make_sale(2, ANA, "2025-01-01", branch=2),
        ],
        ventas_menudeo=[
            {"id": key, "idventa": key, "idcliente_full": BEA} for key in (1, 2)
        ],
        detalle_venta_menudeo_temp=[
            {"id": key, "idventa_menudeo": key} for key in (1, 2, 2, 3)
        ],
        configuracion_clientes_full=[
            make_terms(1, ANA, 1, DISTRIBUTOR),
            make_terms(2, ANA, 1, DISTRIBUTOR),
            make_terms(3, BEA, 1, SALON),
            make_terms(4, BEA, 3, SALON),
        ],
    )
    names_df = retail_detail(source).select(
        "idventa", "nombre_distribuidor", "nombre_salon"
    )
    assert sorted_tuples(names_df) == [
        (1, "Ana Luna", "Bea Sol"),
        (2, None, "Bea Sol"),
        (2, None, "Bea Sol"),
    ]


def test_active_sales_classifies_event_sale_as_experience_and_uses_earliest_payment(
    tables,
):
    source = tables(
        ventas=[
            make_sale(1, ANA, "2025-05-05"),
            make_sale(2, BEA, "2026-05-05"),
            make_sale(3, ANA, "2027-01-01"),
        ],
        ventas_menudeo=[{"id": 1, "idventa": 1}, {"id": 2, "idventa": 1}],
        detalle_venta_menudeo=[
            {"id": 1, "idventa_menudeo": 1, "idcatalogo": SHAMPOO},
            {"id": 2, "idventa_menudeo": 2, "idcatalogo": EVENT},
        ],
        pagos_referenciados=[
            {"id": key, "idventa": 1, "fecha_autorizacion": authorized_at}
            for key, authorized_at in enumerate([None, "2025-05-09", "2025-05-01"])
        ],
    )
    sales_df = active_sales(source).select("idventa", "tipo", "fecha_autorizacion")
    assert sorted_tuples(sales_df) == [
        (1, "Experiencias", datetime(2025, 5, 1)),
        (2, "Productos", None),
    ]


def test_only_legacy_first_purchase_selects_unpaid_sale_on_timestamp_tie(spark, tables):
    source = tables(
        ventas=[
            make_sale(1, ANA, "2025-02-02 10:00", owed="5"),
            make_sale(2, ANA, "2025-02-02 10:00"),
            make_sale(3, ANA, "2025-01-01", owed="-5"),
            make_sale(4, BEA, "2025-01-01"),
            make_sale(5, None, "2025-01-01"),
        ],
        configuracion_clientes_full=[
            make_terms(1, ANA, None, DISTRIBUTOR),
            make_terms(2, ANA, 1, SALON),
            make_terms(3, ANA, 2, DISTRIBUTOR),
            make_terms(4, BEA, 1, SALON),
        ],
    )
    assert sorted_tuples(first_purchase(source)) == [
        ("Ana Luna", 2, ANA, date(2025, 2, 2), None, 2)
    ]
    legacy_df = first_purchase_legacy_rule(spark, source.source)
    assert sorted_tuples(legacy_df.select("idventa", "paid_idventa")) == [
        (1, 2),
        (4, 4),
    ]


def test_customer_view_uses_first_non_salon_terms_and_same_branch_director(tables):
    source = tables(
        configuracion_clientes_full=[
            make_terms(1, ANA, 1, SALON, cuota="1", iddirector=9),
            make_terms(2, ANA, 1, DISTRIBUTOR, cuota="2", iddirector=9),
            make_terms(3, ANA, 1, DISTRIBUTOR, cuota="3"),
            make_terms(4, ANA, 2, DISTRIBUTOR, cuota="4"),
            make_terms(5, BEA, 1, None),
        ],
        responsables=[
            {
                "rol": "director",
                "id": 9,
                "nombre": "Dan",
                "apellidos": "Mar",
                "idsucursal": 2,
            }
        ],
    )
    view_df = customer_view(source).select(
        "idcliente", "idsucursal", "cuota", "director"
    )
    assert sorted_tuples(view_df) == [(ANA, 1, 2, None), (ANA, 2, 4, "Dan Mar")]


def test_terms_with_null_branch_have_no_managers(tables):
    manager_ids = {f"id{role}": 9 for role in MANAGER_ROLES}
    source = tables(
        configuracion_clientes_full=[
            make_terms(1, ANA, 1, DISTRIBUTOR, **manager_ids),
            make_terms(2, ANA, None, DISTRIBUTOR, **manager_ids),
        ],
        responsables=[
            {"rol": role, "id": 9, "nombre": "Dan", "apellidos": "Mar"}
            for role in MANAGER_ROLES
        ],
    )
    view_df = customer_view(source).select("idsucursal", *MANAGER_ROLES)
    assert sorted_tuples(view_df) == [
        (1, None, "Dan Mar", "Dan Mar"),
        (None, None, None, None),
    ]


def test_customer_view_derives_segment_company_and_regions(tables):
    source = tables(
        configuracion_clientes_full=[
            make_terms(1, ANA, 1, DISTRIBUTOR),
            make_terms(2, BEA, 2, DISTRIBUTOR),
            make_terms(3, CRUZ, 3, DISTRIBUTOR),
        ],
        reglas_segmento=[
            {"prioridad": 2, "idsucursal": 1, "codigo": 70, "etiqueta": "ecommerce"},
            {"prioridad": 1, "idsucursal": 1, "codigo": 70, "etiqueta": "pruebas"},
        ],
    )
    view_df = customer_view(source).select(
        "nombre_cliente",
        "empresa",
        "filtro_tipo_distribuidor",
        "regioncomercial",
        "regioncomercial_municipio",
    )
    assert sorted_tuples(view_df) == [
        ("Ana Luna", "AVN", "pruebas", None, "Costa"),
        ("Bea Sol", "ANQ", "distribuidor", "Costa", None),
        (None, None, "distribuidor", None, None),
    ]
