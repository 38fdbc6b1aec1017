"""Active sales dataset: sale headers for the dashboard's reporting years, at distributor price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.datasets.dataset import Dataset
from mostrador.plans.lines import experience_sales, build_range_filters, sale_type
from mostrador.plans.sales import first_payments, sales_in_years
from mostrador.settings import ACTIVE_YEARS
from mostrador.sources.schemas import (
    CODE_LISTS,
    PAYMENTS,
    POSTED_LINES,
    PRODUCTS,
    SALES,
    SUB_SALES,
)
from mostrador.sources.tables import SourceTables


def active_sales(
    tables: SourceTables, active_years: Sequence[int] = ACTIVE_YEARS
) -> DataFrame:
    """Return one row per sale in `active_years`, with its type and earliest payment authorisation.

    Lines and payments are aggregated to one row per sale before joining, to avoid fan-out. Range
    filters skip reading those outside the id range of the active sales.
    """
    sales_df = sales_in_years(tables, active_years)
    range_filters = build_range_filters(sales_df, tables)
    return (
        sales_df.join(experience_sales(tables, range_filters), "idventa", "left")
        .join(
            first_payments(tables[PAYMENTS].filter(range_filters.of_sales)),
            "idventa",
            "left",
        )
        .select(
            "idventa",
            "fecha_venta",
            "idcliente",
            "descuento",
            F.col("total").alias("total_precio_distribuidor"),
            "adeudo",
            "extraido",
            "empaquetado",
            "timbrado",
            "ventas_directas",
            "status",
            sale_type("has_experience"),
            "idsucursal",
            "fecha_autorizacion",
        )
    )


ACTIVE_SALES = Dataset(
    "active_sales",
    (SALES, SUB_SALES, POSTED_LINES, PRODUCTS, CODE_LISTS, PAYMENTS),
    active_sales,
    dated_by="fecha_venta",
)


def active_sales_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    active_years: Sequence[int] = ACTIVE_YEARS,
) -> DataFrame:
    """Publish sales for the active years with their type and earliest payment."""
    return ACTIVE_SALES.refresh(spark, source, target, active_years=active_years)
