"""Custom datasets defined in SQL instead of Python."""

import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from mostrador.datasets.dataset import Dataset
from mostrador.settings import DETAIL_AFTER
from mostrador.sources.schemas import SCHEMAS
from mostrador.sources.tables import SourceTables

# Each salon's recent purchases per distributor and branch. Resubmitted order lines are summed
# before the join, and customer names are looked up only after aggregation.
SALON_PURCHASES_SQL = """
WITH named AS (
    SELECT ID, concat(Nombre, " ", Apellidos) AS full_name FROM Clientes_full
),
ordered AS (
    SELECT idVenta_menudeo, idCatalogo, sum(Cantidad) AS units, sum(Importe) AS amount
    FROM Detalle_venta_menudeo_temp
    GROUP BY 1, 2
),
purchases AS (
    SELECT
        m.idCliente_full AS id_salon,
        v.idCliente_full AS id_distribuidor,
        v.idSucursal AS idsucursal,
        date(min(v.Fecha_venta)) AS first_day,
        date(max(v.Fecha_venta)) AS last_day,
        count(DISTINCT m.ID) AS retail_orders,
        count(DISTINCT o.idCatalogo) AS products,
        ifnull(sum(o.units), 0) AS units,
        CAST(ifnull(sum(o.amount), 0) AS DECIMAL(28, 2)) AS amount
    FROM Ventas v
    JOIN Ventas_menudeo m ON m.idVenta = v.ID
    JOIN ordered o ON o.idVenta_menudeo = m.ID
    WHERE date(v.Fecha_venta) > :detail_after
    GROUP BY 1, 2, 3
)
SELECT
    id_salon, id_distribuidor, idsucursal,
    salon.full_name AS nombre_salon, distributor.full_name AS nombre_distribuidor,
    first_day, last_day, retail_orders, products, units, amount
FROM purchases
LEFT JOIN named salon ON salon.ID = id_salon
LEFT JOIN named distributor ON distributor.ID = id_distribuidor
"""


def custom_dataset_refresh(
    spark: SparkSession,
    source: str,
    name: str,
    statement: str,
    target: str | None = None,
    sources: Sequence[str] = tuple(SCHEMAS),
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Publish the result of a Spark SQL statement over the source tables as the dataset `name`.

    Tables in `sources` are validated and can be referenced by name, case-insensitively.
    `parameters` bind to `:name` markers. Invalid SQL raises and leaves the existing table intact.
    """

    def build_plan(tables: SourceTables) -> DataFrame:
        # Use unique temp view names so queries on other source directories can run concurrently.
        view_names = {table: f"{table}_{uuid.uuid4().hex}" for table in sources}
        ctes = ", ".join(
            f"{table} AS (TABLE {view})" for table, view in view_names.items()
        )
        query = f"WITH {ctes} SELECT * FROM (\n{statement.strip().removesuffix(';')}\n)"
        try:
            for table, view in view_names.items():
                tables[table].createTempView(view)
            return spark.sql(query, dict(parameters or {}))
        finally:
            for view in view_names.values():
                spark.catalog.dropTempView(view)

    return Dataset(name, tuple(sources), build_plan).refresh(spark, source, target)


def sql_dataset_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = "salon_purchases",
    statement: str = SALON_PURCHASES_SQL,
    detail_after: date = DETAIL_AFTER,
) -> DataFrame:
    """Publish a dataset defined in SQL, by default each salon's purchases per distributor.

    Source tables are inferred from the statement, which may use the `:detail_after` date parameter.
    """
    tokens = set(re.findall(r"\w+", statement.lower()))
    sources = [table for table in SCHEMAS if table in tokens] or tuple(SCHEMAS)
    parameters = {"detail_after": detail_after}
    return custom_dataset_refresh(
        spark, source, name, statement, target, sources, parameters
    )
