"""Overall sales KPIs by month, branch, commercial period and geography."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import month_index, month_start
from mostrador.functions.measures import growth_rate, to_money, money_sum, safe_divide
from mostrador.operators.joins import lookup
from mostrador.operators.series import by_periods, lag_months
from mostrador.operators.subtotals import rollup_with_depth
from mostrador.plans.channels import hot_customers, filter_by_channel
from mostrador.plans.customers import customers, with_address_names
from mostrador.plans.sales import (
    avg_ticket,
    dated_sales,
    distinct_customers,
    first_purchases,
    sales_and_orders_aggregates,
    sales_and_orders_rollups,
)
from mostrador.sources.schemas import CALENDAR
from mostrador.sources.tables import SourceTables


def kpi_sales_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute sales, orders, distinct customers and average ticket by month and branch."""
    return (
        dated_sales(SourceTables(spark, source))
        .groupBy(month_start("fecha_venta"), "idsucursal")
        .agg(*sales_and_orders_aggregates(), distinct_customers())
        .select("*", avg_ticket())
    )


def kpi_growth(
    spark: SparkSession, source: str, channel: str | None = None
) -> DataFrame:
    """Compute period-over-period and year-over-year sales growth at month and year grain.

    Comparison values are null if the comparison period has no sales.
    """
    period_sales = (
        _aggregate_monthly_sales(SourceTables(spark, source), channel=channel)
        .transform(by_periods, "month_start", ["month", "year"])
        .groupBy("grain", "period_start")
        .agg(money_sum("sales").alias("sales"))
    )
    month_ago_sales, year_ago_sales = (
        lag_months("sales", n, "period_start", ["grain"]) for n in (1, 12)
    )
    previous_sales = F.when(F.col("grain") == "month", month_ago_sales).otherwise(
        year_ago_sales
    )
    return period_sales.withColumns(
        {
            "previous_sales": previous_sales,
            "growth": growth_rate("sales", previous_sales),
            "year_ago_sales": year_ago_sales,
            "growth_year_ago": growth_rate("sales", year_ago_sales),
        }
    )


def kpi_year_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Compare each branch's year-to-date sales with the same period of the previous year."""
    monthly_window = Window.partitionBy("idsucursal").orderBy(
        month_index("month_start")
    )
    yearly_window = Window.partitionBy("idsucursal").orderBy(F.year("month_start"))

    def ytd_sales(years_back: int) -> Column:
        through_month = monthly_window.rangeBetween(
            Window.unboundedPreceding, -12 * years_back
        )
        prior_years = yearly_window.rangeBetween(
            Window.unboundedPreceding, -1 - years_back
        )
        sales = F.sum("sales")
        return to_money(
            to_money(sales.over(through_month)) - to_money(sales.over(prior_years))
        )

    return (
        _aggregate_monthly_sales(SourceTables(spark, source), "idsucursal")
        .withColumns({"ytd_sales": ytd_sales(0), "previous_ytd_sales": ytd_sales(1)})
        .withColumn("ytd_growth", growth_rate("ytd_sales", "previous_ytd_sales"))
    )


def kpi_commercial_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute total sales, sales per working day and campaign sales by commercial month.

    Sales on dates missing from the calendar are kept in a row with a null year and month.
    """
    tables = SourceTables(spark, source)
    return (
        dated_sales(tables)
        .groupBy(F.to_date("fecha_venta").alias("fecha"))
        .agg(*sales_and_orders_aggregates())
        .join(tables[CALENDAR], "fecha", "full")
        .groupBy("anio_comercial", "mes_comercial")
        .agg(
            *sales_and_orders_rollups(),
            money_sum("sales", where=F.col("campania").isNotNull()).alias(
                "campaign_sales"
            ),
            F.count_if("dia_habil").alias("working_days"),
        )
        .withColumn("sales_per_working_day", safe_divide("sales", "working_days"))
    )


def kpi_new_returning(spark: SparkSession, source: str) -> DataFrame:
    """Segment monthly sales into first purchases, repeats, and sales before the first purchase.

    A customer's first purchase is their earliest paid sale. Every later sale is a repeat, paid
    or not. Sales without a customer are `anonymous`.
    """
    tables = SourceTables(spark, source)
    sort_key = F.struct("fecha_venta", "idventa")
    first_purchase_keys = first_purchases(tables).select(
        "idcliente", sort_key.alias("first_position")
    )
    purchase_kind = (
        F.when(F.col("idcliente").isNull(), "anonymous")
        .when(sort_key == F.col("first_position"), "first")
        .when(sort_key > F.col("first_position"), "repeat")
        .otherwise("before_first")
    )
    return (
        lookup(
            dated_sales(tables),
            first_purchase_keys,
            "idcliente",
            hot=hot_customers(tables),
        )
        .groupBy(month_start("fecha_venta"), purchase_kind.alias("purchase_kind"))
        .agg(*sales_and_orders_aggregates(), distinct_customers())
        .select(
            "month_start", "purchase_kind", "orders", "customers", "sales", avg_ticket()
        )
    )


def kpi_geography_drilldown(spark: SparkSession, source: str) -> DataFrame:
    """Roll up sales by customer country, state and municipality, with subtotals and a grand total.

    Sales are pre-aggregated per customer. Each customer has one location, so customer counts are
    additive and no level needs a distinct count.
    """
    tables = SourceTables(spark, source)
    customer_totals = (
        dated_sales(tables).groupBy("idcliente").agg(*sales_and_orders_aggregates())
    )
    enriched = with_address_names(
        customer_totals.join(customers(tables), "idcliente", "left"), tables
    )
    return rollup_with_depth(
        enriched,
        ["pais", "estado", "municipio"],
        *sales_and_orders_rollups(),
        F.count("idcliente").alias("customers"),
    )


def _aggregate_monthly_sales(
    tables: SourceTables, *keys: str, channel: str | None = None
) -> DataFrame:
    sales = filter_by_channel(dated_sales(tables), tables, channel)
    grouped = sales.groupBy(*keys, month_start("fecha_venta"))
    return grouped.agg(money_sum("total").alias("sales"))
