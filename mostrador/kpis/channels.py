"""Sales KPIs by channel, including the monthly online channel scorecard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import month_start
from mostrador.functions.measures import (
    growth_rate,
    to_money,
    money_sum,
    safe_divide,
    share_of_total,
)
from mostrador.operators.series import by_periods, lag_months
from mostrador.plans.channels import ONLINE, with_channel
from mostrador.plans.sales import (
    avg_ticket,
    daily_channel_series,
    dated_sales,
    sale_year,
    sales_and_orders_aggregates,
    sales_and_orders_rollups,
)
from mostrador.sources.tables import SourceTables


def kpi_online_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly online sales, orders, average ticket, share of total sales and growth."""
    tables = SourceTables(spark, source)
    is_online = F.col("channel") == ONLINE
    previous_month_sales = lag_months("online_sales", 1, "month_start")
    return (
        with_channel(dated_sales(tables), tables)
        .groupBy(month_start("fecha_venta"))
        .agg(
            money_sum("total", where=is_online).alias("online_sales"),
            F.count_if(is_online).alias("online_orders"),
            money_sum("total").alias("all_sales"),
        )
        .select(
            "month_start",
            "online_sales",
            "online_orders",
            avg_ticket("online_sales", "online_orders"),
            "all_sales",
            safe_divide("online_sales", "all_sales").alias("online_share"),
            growth_rate("online_sales", previous_month_sales).alias("growth"),
        )
    )


def kpi_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """Rank channels by sales within each year, with orders, average ticket and sales share."""
    tables = SourceTables(spark, source)
    rank_window = Window.partitionBy("sale_year").orderBy(F.desc("sales"))
    return (
        with_channel(dated_sales(tables), tables)
        .groupBy(sale_year(), "channel")
        .agg(*sales_and_orders_aggregates())
        .select(
            "*",
            avg_ticket(),
            share_of_total("sales", "sale_year").alias("share"),
            F.rank().over(rank_window).alias("sales_rank"),
        )
    )


def kpi_trend(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each channel's sales by week, month and year, zero-filling empty periods."""
    return (
        daily_channel_series(SourceTables(spark, source))
        .transform(by_periods, "fecha", ["week", "month", "year"])
        .groupBy("grain", "channel", "period_start")
        .agg(*sales_and_orders_rollups())
        .select("*", avg_ticket())
    )


def kpi_rolling_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily sales per channel, with rolling 7-day and 28-day totals."""
    daily_window = Window.partitionBy("channel").orderBy("fecha")
    window_7d = daily_window.rowsBetween(-6, 0)
    window_28d = daily_window.rowsBetween(-27, 0)
    return (
        daily_channel_series(SourceTables(spark, source))
        .select(
            "channel",
            "fecha",
            "sales",
            to_money(F.sum("sales").over(window_7d)).alias("sales_7d"),
            to_money(F.sum("sales").over(window_28d)).alias("sales_28d"),
            F.sum("orders").over(window_28d).alias("orders_28d"),
        )
        .withColumn("avg_ticket_28d", safe_divide("sales_28d", "orders_28d"))
    )


def kpi_peak_periods(
    spark: SparkSession, source: str, channel: str = ONLINE, top: int = 5
) -> DataFrame:
    """Return a channel's top days, weeks and months by sales; ties share a rank."""
    tables = SourceTables(spark, source)
    rank_window = Window.partitionBy("grain").orderBy(F.desc("sales"))
    return (
        with_channel(dated_sales(tables), tables)
        .filter(F.col("channel") == channel)
        .groupBy(F.to_date("fecha_venta").alias("fecha"))
        .agg(*sales_and_orders_aggregates())
        .transform(by_periods, "fecha", ["day", "week", "month"])
        .groupBy("grain", "period_start")
        .agg(*sales_and_orders_rollups())
        .withColumn("sales_rank", F.rank().over(rank_window))
        .filter(F.col("sales_rank") <= top)
    )
