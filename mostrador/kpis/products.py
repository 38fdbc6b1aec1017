"""Best sellers and product revenue share. Includes products missing from the catalogue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import month_start
from mostrador.functions.measures import money_sum, safe_divide, integer_sum
from mostrador.functions.nulls import all_not_null
from mostrador.operators.ordering import add_running_totals
from mostrador.operators.selection import top_rows
from mostrador.plans.channels import ONLINE
from mostrador.plans.lines import line_totals, products, with_product
from mostrador.plans.sale_lines import dated_lines
from mostrador.plans.sales import sale_year
from mostrador.session import stage
from mostrador.sources.tables import SourceTables


def kpi_top_products(
    spark: SparkSession, source: str, top: int = 10, channel: str | None = None
) -> DataFrame:
    """Return the top products by units sold, with their revenue and orders."""
    tables = SourceTables(spark, source)
    totals = line_totals(
        dated_lines(tables, all_not_null("idcatalogo"), channel=channel), ["idcatalogo"]
    )
    top_products = top_rows(
        totals, top, [F.desc("units"), "idcatalogo"], rank="product_rank"
    )
    enriched = top_products.join(products(tables), "idcatalogo", "left")
    return enriched.select(
        "product_rank", "idcatalogo", "producto", "units", "amount", "orders"
    )


def kpi_online_top_products(
    spark: SparkSession, source: str, channel: str = ONLINE, top: int = 3
) -> DataFrame:
    """Return a channel's top products by revenue for each month and division."""
    tables = SourceTables(spark, source)
    rank_window = Window.partitionBy("month_start", "division").orderBy(
        F.desc("amount"), "idcatalogo"
    )
    return (
        dated_lines(tables, all_not_null("idcatalogo"), channel=channel)
        .groupBy(month_start("fecha_venta"), "idcatalogo")
        .agg(
            money_sum("importe").alias("amount"), integer_sum("cantidad").alias("units")
        )
        .transform(with_product, tables)
        .withColumn("product_rank", F.row_number().over(rank_window))
        .filter(F.col("product_rank") <= top)
        .select(
            "month_start", "division", "product_rank", "idcatalogo", "amount", "units"
        )
    )


def kpi_product_share(
    spark: SparkSession, source: str, channel: str | None = None
) -> DataFrame:
    """Rank each year's products by revenue, with their share and cumulative share.

    The cumulative share shows how concentrated revenue is among the top products.
    """
    yearly_revenue = (
        dated_lines(
            SourceTables(spark, source), all_not_null("idcatalogo"), channel=channel
        )
        .groupBy(sale_year(), "idcatalogo")
        .agg(money_sum("importe").alias("amount"))
    )
    ranked = add_running_totals(
        yearly_revenue,
        "sale_year",
        [F.desc("amount"), F.col("idcatalogo")],
        {"products": F.lit(1), "amount": F.col("amount")},
    )
    return ranked.select(
        *yearly_revenue.columns,
        F.col("running_products").cast("int").alias("product_rank"),
        safe_divide("amount", "total_amount").alias("share"),
        safe_divide("running_amount", "total_amount").alias("cumulative_share"),
    )


def kpi_product_drilldown(spark: SparkSession, source: str) -> DataFrame:
    """Roll up revenue by division and product, with subtotals and a grand total.

    A sale can contain several products, so `orders` is non-additive and is recounted at each depth.
    """
    tables = SourceTables(spark, source)
    lines = with_product(dated_lines(tables), tables)
    totals = stage(line_totals(lines, ["division", "idcatalogo"], subtotals=2))
    parent_totals = totals.filter("depth < 2").selectExpr(
        "depth + 1 AS child_depth",
        "division AS parent_division",
        "amount AS parent_amount",
    )
    join_condition = F.expr(
        "depth = child_depth AND if(depth = 2, division, NULL) <=> parent_division"
    )
    return totals.join(parent_totals, join_condition, "left").select(
        *totals.columns, safe_divide("amount", "parent_amount").alias("share_of_parent")
    )
