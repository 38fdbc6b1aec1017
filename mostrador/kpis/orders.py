"""Order KPIs: timing, campaign uplift, cancellations and returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import iso_weekday, month_start
from mostrador.functions.measures import (
    growth_rate,
    to_money,
    money_sum,
    safe_divide,
    share_of_total,
    integer_sum,
)
from mostrador.functions.nulls import all_not_null
from mostrador.functions.text import matches_label
from mostrador.plans.channels import with_channel
from mostrador.plans.lines import with_product
from mostrador.plans.sale_lines import dated_lines
from mostrador.plans.sales import (
    daily_channel_series,
    dated_sales,
    sale_year,
    sales_and_orders_aggregates,
    sales_and_orders_rollups,
)
from mostrador.sources.schemas import CALENDAR
from mostrador.sources.tables import SourceTables

# The status of a cancelled sale.
CANCELLED = "cancelada"


def kpi_order_hours(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders by channel, weekday and hour, for scheduling staff and maintenance."""
    tables = SourceTables(spark, source)
    return (
        with_channel(dated_sales(tables), tables)
        .groupBy(
            "channel",
            iso_weekday("fecha_venta"),
            F.hour("fecha_venta").alias("hour_of_day"),
        )
        .agg(*sales_and_orders_aggregates())
        .withColumn("order_share", share_of_total("orders", "channel"))
    )


def campaign_uplift(spark: SparkSession, source: str, weeks: int = 4) -> DataFrame:
    """Compute sales uplift per campaign and channel against a non-campaign baseline.

    A campaign is a run of consecutive days with the same campaign name. Each day's expected sales
    are the mean for the same weekday over the preceding `weeks` weeks, excluding campaign days.
    `baseline` is the sum of those means, or null if any day has no comparable history.
    """
    tables = SourceTables(spark, source)
    weekday_window = Window.partitionBy("channel", F.weekday("fecha")).orderBy("fecha")
    campaign_window = Window.partitionBy("channel", "campania").orderBy("fecha")
    non_campaign_sales = F.when(F.isnull("campania"), F.col("sales"))
    lookback = weekday_window.rowsBetween(-weeks, -1)
    expected = safe_divide(
        F.sum(non_campaign_sales).over(lookback),
        F.count(non_campaign_sales).over(lookback),
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    island_key = F.date_sub("fecha", F.row_number().over(campaign_window))
    return (
        daily_channel_series(tables)
        .join(tables[CALENDAR], "fecha", "left")
        .withColumn("expected", expected)
        .filter(all_not_null("campania"))
        .withColumn("run", island_key)
        .groupBy("campania", "channel", "run")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            *sales_and_orders_rollups(),
            F.when(F.every(all_not_null("expected")), F.sum("expected")).alias(
                "baseline"
            ),
        )
        .drop("run")
        .withColumn("uplift", growth_rate("sales", "baseline"))
    )


def kpi_cancellations(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly sales per channel net of cancellations, which all other KPIs include."""
    tables = SourceTables(spark, source)
    is_cancelled = matches_label(F.trim("status"), CANCELLED)
    return (
        with_channel(dated_sales(tables), tables)
        .groupBy(month_start("fecha_venta"), "channel")
        .agg(
            *sales_and_orders_aggregates(),
            money_sum("total", where=is_cancelled).alias("cancelled_sales"),
            F.count_if(is_cancelled).alias("cancelled_orders"),
        )
        .withColumn("net_sales", to_money(F.col("sales") - F.col("cancelled_sales")))
        .withColumn("cancellation_rate", safe_divide("cancelled_orders", "orders"))
    )


def kpi_returns(spark: SparkSession, source: str) -> DataFrame:
    """Compare returns (line items with negative units) with sales, by year and category."""
    tables = SourceTables(spark, source)
    is_sold = F.col("cantidad") > 0
    is_returned = F.col("cantidad") < 0
    return (
        with_product(dated_lines(tables, is_sold | is_returned), tables)
        .groupBy(sale_year(), "division")
        .agg(
            integer_sum("cantidad", where=is_sold).alias("units_sold"),
            (-integer_sum("cantidad", where=is_returned)).alias("units_returned"),
            money_sum("importe", where=is_sold).alias("amount_sold"),
            (-money_sum("importe", where=is_returned)).alias("amount_returned"),
        )
        .withColumn("return_rate", safe_divide("units_returned", "units_sold"))
    )
