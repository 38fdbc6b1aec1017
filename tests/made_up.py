"""Builders for test source tables. All names, contact details and amounts are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mostrador.sources.schemas import SCHEMAS

Rows = Sequence[dict]


def make_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers for each job."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build a source table. Omitted columns are null; dates, times and decimals may be strings."""
    schema = to_arrow_schema(SCHEMAS[name])
    rows = [{"fecha_registro": "2025-01-01", **row} for row in rows]
    columns = [
        [_coerce_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def write_source(source_dir: Path, **tables: Rows) -> str:
    """Write all twelve source tables to a directory. Tables not provided are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def append_source_files(source_dir: Path, **tables: Rows) -> str:
    """Append one part file to each given table in a source that stores tables as directories."""
    for name in SCHEMAS:
        table_dir = source_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            pq.write_table(arrow_table(name, tables.get(name, [])), part_file)
    return str(source_dir)


def _coerce_value(value: object, dtype: pa.DataType) -> object:
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(dtype):
        return date.fromisoformat(value)
    return Decimal(value) if value is not None and pa.types.is_decimal(dtype) else value


# Timestamps at period boundaries, one week apart, and inside a daylight saving gap.
TIMESTAMPS = (
    "2024-02-29 12:00:00",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2025-01-08 00:00:00",
    "2025-01-08 00:00:00.000001",
    "2025-03-09 02:30:00",
    "2025-06-30 10:00:00",
    "2025-12-29 09:00:00",
    "2026-03-08 02:30:00",
    "2026-06-30 23:59:59.999999",
    "2026-07-01 00:00:00",
    "2026-10-01 08:00:00",
    "2026-10-02 08:00:00",
    "2026-11-01 01:30:00",
    "2026-11-30 18:00:00",
    "2026-12-01 00:00:00",
    "2026-12-31 23:59:59.999999",
    "2027-01-01 00:00:00",
)
AMOUNTS = (None, "0", "0.01", "10", "-10", "20", "30", "99.99", "12345678.90")
NAMES = (None, "", "  ", "\t", "Ana", " Ana ", "ÁNGEL", "José", 'O"Brien,\nJr')
EMAILS = (
    None,
    "",
    "sin correo",
    "É@x.example",
    "é@x.example",
    " A@x.example",
    "a@X.example",
)
PHONES = (
    None,
    "s/n",
    "0000000000",
    "555 000 0001",
    "(555) 000-0001",
    "5550000002",
    "15550000002",
)
CODE_LIST_VALUES = {
    "divisiones": (
        "Experiencias",
        "EVENTOS",
        "Eventos ",
        "Color",
        "Color",
        "color",
        None,
    ),
    "tipos_cliente": ("distribuidor", "salon", "SALON", "salón", " salon", None),
    "configuracion_salones": ("oro", None),
    "pais": ("Norte", "Norte", None),
    "estados": ("Uno", "Dos", None),
    "municipios": ("Villa", "villa", None),
    "regiones": ("Costa", "Sierra"),
    "zonas": ("Centro",),
}


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate random rows from low-cardinality value pools to force every kind of collision."""
    rng = random.Random(seed)

    def make_rows(ids: Sequence, **choices: Sequence) -> list[dict]:
        records = [
            {name: rng.choice(pool) for name, pool in choices.items()} for _ in ids
        ]
        return [{"id": key, **row} for key, row in zip(ids, records, strict=True)]

    def make_primary_keys(count: int) -> list[int]:
        return rng.sample([-(2**63), -7, 2**40, 2**63 - 1, *range(count - 4)], count)

    def make_foreign_keys(ids: Sequence[int]) -> list[int | None]:
        return [
            *ids,
            *[ids[0]] * (len(ids) // 3),
            *[None, 999_999] * (1 + len(ids) // 25),
        ]

    customer_ids = make_primary_keys(30)
    sale_ids = make_primary_keys(260)
    sub_sale_ids = make_primary_keys(300)
    product_ids = make_primary_keys(26)
    lookup_ids = make_foreign_keys(range(1, 8))
    branch_ids = (1, 1, 2, 2, 3, None)
    flags = (1, 1, 0, 2, None)
    nullable_timestamps = (*TIMESTAMPS, None)
    line_item_choices = {
        "idventa_menudeo": make_foreign_keys(sub_sale_ids),
        "idcatalogo": make_foreign_keys(product_ids),
        "cantidad": (None, -1, 0, 1, 1, 1, 2, 3),
        "importe": AMOUNTS,
    }
    staging_rows = make_rows(
        rng.choices(make_primary_keys(900), k=1300),
        **line_item_choices,
        idpromocion=(None, None, None, 1, 2),
        idoferta=(None, None, None, 1),
        precio_unitario=(None, "0", "10", "10", "10"),
        fecha_registro=TIMESTAMPS[8:11],
    )
    line_items_by_id = {row["id"]: row for row in staging_rows[:1100]}
    days = sorted(
        {datetime.fromisoformat(timestamp).date() for timestamp in TIMESTAMPS}
    )
    return {
        "ventas": make_rows(
            sale_ids,
            fecha_venta=nullable_timestamps,
            idcliente_full=make_foreign_keys(customer_ids[:24]),
            idsucursal=branch_ids,
            descuento=AMOUNTS,
            total=AMOUNTS,
            adeudo=("0", "0", "0", "10", "-10", "0.01", None),
            extraido=flags,
            empaquetado=flags,
            timbrado=flags,
            ventas_directas=flags,
            status=(None, "enviada", " Cancelada "),
            fecha_registro=TIMESTAMPS,
        ),
        "ventas_menudeo": make_rows(
            sub_sale_ids,
            idventa=make_foreign_keys(sale_ids),
            idcliente_full=make_foreign_keys(customer_ids),
            fecha_venta=nullable_timestamps,
        ),
        "detalle_venta_menudeo_temp": staging_rows + staging_rows[:60],
        "detalle_venta_menudeo": [
            *line_items_by_id.values(),
            *make_rows(range(5000, 5040), **line_item_choices),
        ],
        "pagos_referenciados": make_rows(
            make_primary_keys(420),
            idventa=make_foreign_keys(sale_ids),
            referencia=(None, None, "", "a", "A", "a ", *map(str, range(30))),
            monto=AMOUNTS,
            fecha_autorizacion=nullable_timestamps,
            fecha_registro=TIMESTAMPS,
        ),
        "clientes_full": make_rows(
            customer_ids,
            **dict.fromkeys(
                ["nombre", "apellidos", "colonia", "calle_numero", "zona"], NAMES
            ),
            **dict.fromkeys(
                ["idmunicipio", "idestado", "idpais", "idregion", "idzona"], lookup_ids
            ),
            email=EMAILS + (None,) * 8,
            telefono=PHONES + (None,) * 8,
            fecha_ingreso=(
                None,
                "1970-01-01",
                "2024-01-30",
                "2024-12-01",
                "2024-12-02",
                *days[:4],
            ),
            codigo=(None, 1, 2, 3, 4, 5),
        ),
        "configuracion_clientes_full": make_rows(
            make_primary_keys(90),
            idcliente=make_foreign_keys(customer_ids[:27]),
            idsucursal=branch_ids,
            **dict.fromkeys(["iddirector", "idejecutivo", "idcoordinador"], lookup_ids),
            **dict.fromkeys(["idtipo", "idnivel"], lookup_ids),
            cuota_inicial=AMOUNTS,
            cuota=AMOUNTS,
            descuento_pct=(None, "0", "12.50"),
        ),
        "catalogo": make_rows(product_ids, producto=NAMES, division=lookup_ids),
        "listas_maestras": [
            {"lista": code_list, "id": key, "nombre": name}
            for code_list, names in CODE_LIST_VALUES.items()
            for key, name in enumerate(names, start=1)
        ],
        "responsables": [
            manager
            for role in ("director", "ejecutivo", "coordinador")
            for manager in make_rows(
                range(1, 7),
                rol=[role],
                nombre=NAMES,
                apellidos=NAMES[::2],
                idsucursal=branch_ids,
            )
        ],
        "reglas_segmento": [
            {**rule, "prioridad": rule["id"]}
            for rule in make_rows(
                make_primary_keys(9),
                idsucursal=(1, 2),
                codigo=(1, 2, 3),
                etiqueta=(
                    "ecommerce",
                    "ecommerce",
                    "Ecommerce",
                    "pruebas",
                    "distribuidor",
                ),
            )
        ],
        "calendario_comercial": [
            {**day, "fecha": day["id"]}
            for day in make_rows(
                [
                    *days[2:],
                    *(days[0] - timedelta(days=offset) for offset in range(1, 9)),
                ],
                anio_comercial=(2025, 2026, None),
                trimestre_comercial=(1, 2),
                mes_comercial=(1, 2, None),
                semana_comercial=(1, 53, None),
                dia_habil=(True, False, None),
                campania=(None, "", "Gran venta"),
            )
        ],
    }
