"""Validation of the staging lines before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.nulls import all_not_null
from mostrador.operators.joins import lookup
from mostrador.plans.lines import hot_sub_sales, products, join_sub_sales
from mostrador.plans.sales import all_sales
from mostrador.sinks.quarantine import REASON_COLUMN, publish_with_quarantine
from mostrador.sources.schemas import STAGING_LINES
from mostrador.sources.tables import SourceTables


def line_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish valid staging lines, and quarantine and return the rest with a rejection reason.

    Writes to `clean_lines` and `clean_lines_quarantine`. The rejection reason is the first check
    a line fails. Returns, gifts and zero quantities are valid.
    """
    tables = SourceTables(spark, source)
    lines = tables[STAGING_LINES]
    sales = all_sales(tables).select(
        "idventa", all_not_null("fecha_venta").alias("is_dated")
    )
    sub_sales = join_sub_sales(sales, tables, how="left").withColumn(
        "has_sub_sale", F.lit(True)
    )
    catalogue = products(tables).withColumn("has_product", F.lit(True))
    rejection_reason = (
        F.when(F.isnull("has_sub_sale"), "no_sub_sale")
        .when(F.isnull("is_dated"), "no_sale")
        .when(~F.col("is_dated"), "undated_sale")
        .when(F.isnull("has_product"), "no_product")
        .when(~all_not_null("cantidad", "precio_unitario", "importe"), "missing_value")
        .when(F.expr("importe != cantidad * precio_unitario"), "amount_mismatch")
    )
    with_sub_sales = lookup(
        lines, sub_sales, "idventa_menudeo", hot=hot_sub_sales(tables)
    )
    enriched_lines = lookup(with_sub_sales, catalogue, "idcatalogo")
    published = publish_with_quarantine(
        enriched_lines.select(*lines.columns, rejection_reason.alias(REASON_COLUMN)),
        target,
        "clean_lines",
        accepted_columns=lines.columns,
        rejected_columns=lines.columns,
    )
    return published.rejected.drop("idpromocion", "idoferta", "fecha_registro")
