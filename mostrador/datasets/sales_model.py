"""The sales model: the dashboard's central fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.datasets.dataset import Dataset
from mostrador.functions.measures import to_money, zero_if_null
from mostrador.plans.channels import with_channel
from mostrador.plans.lines import sale_line_totals
from mostrador.plans.sales import first_purchases, sales_in_years
from mostrador.settings import ACTIVE_YEARS
from mostrador.sources.schemas import (
    CALENDAR,
    CUSTOMERS,
    SALES,
    SEGMENT_RULES,
    STAGING_LINES,
    SUB_SALES,
)
from mostrador.sources.tables import SourceTables


def sales_model(
    tables: SourceTables, active_years: Sequence[int] = ACTIVE_YEARS
) -> DataFrame:
    """Return one row per active sale with its commercial period, channel and totals.

    Totals are given at both distributor and public price. `is_first_purchase` is based on the
    customer's full history, not just the active years.
    """
    sales = sales_in_years(tables, active_years)
    first_purchase_flags = first_purchases(tables).select(
        "idventa", F.lit(True).alias("is_first")
    )
    return (
        with_channel(sales, tables)
        .withColumn("fecha", F.to_date("fecha_venta"))
        .join(sale_line_totals(sales, tables), "idventa", "left")
        .join(first_purchase_flags, "idventa", "left")
        .join(tables[CALENDAR], "fecha", "left")
        .select(
            "idventa",
            "fecha",
            "idcliente",
            "idsucursal",
            "anio_comercial",
            "mes_comercial",
            "semana_comercial",
            "channel",
            F.col("is_first").isNotNull().alias("is_first_purchase"),
            F.col("total").alias("total_precio_distribuidor"),
            zero_if_null("line_count").alias("line_count"),
            to_money("amount").alias("importe_precio_publico"),
        )
    )


SALES_MODEL = Dataset(
    "sales_model",
    (SALES, SUB_SALES, STAGING_LINES, CUSTOMERS, SEGMENT_RULES, CALENDAR),
    sales_model,
    dated_by="fecha",
)


def sales_model_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    active_years: Sequence[int] = ACTIVE_YEARS,
) -> DataFrame:
    """Publish active sales enriched with calendar, channel, first-purchase and retail line data."""
    return SALES_MODEL.refresh(spark, source, target, active_years=active_years)
