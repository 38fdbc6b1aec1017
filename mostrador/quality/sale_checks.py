"""Sale header checks for late-arriving records, duplicates and incorrect discounts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.dates import month_start
from mostrador.functions.measures import growth_rate, to_money, money_sum, safe_divide
from mostrador.operators.joins import lookup
from mostrador.plans.channels import hot_customers
from mostrador.plans.customers import CUSTOMER_BRANCH, branch_terms
from mostrador.plans.sales import (
    all_sales,
    customer_sales,
    dated_sales,
    is_paid,
    sales_and_orders_aggregates,
)
from mostrador.sources.tables import SourceTables


def sales_restatement(
    spark: SparkSession, source: str, closing_days: int = 3
) -> DataFrame:
    """Report how much late-arriving records increased each month's sales after the close.

    A month closes `closing_days` after month end. `settled_after_days` is how long after month end
    its last sale arrived, which indicates the lookback window an incremental load needs.
    """
    days_late = F.datediff(
        F.to_date("fecha_registro"), F.last_day(F.to_date("fecha_venta"))
    )
    arrived_by_close = days_late <= closing_days
    return (
        dated_sales(SourceTables(spark, source))
        .groupBy(month_start("fecha_venta"))
        .agg(
            *sales_and_orders_aggregates(),
            money_sum("total", where=arrived_by_close).alias("sales_at_close"),
            F.count_if(arrived_by_close).alias("orders_at_close"),
            F.greatest(F.max(days_late), F.lit(0)).alias("settled_after_days"),
        )
        .withColumn("restatement", growth_rate("sales", "sales_at_close"))
    )


def double_submitted_sales(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate order submissions: sales with the same customer and timestamp.

    The record to keep is the paid one with the lowest id, or the lowest id if none is paid. The
    rest are summed into `excess_sales`, which every sales metric includes, and `excess_debt`.
    """
    paid_id = F.when(is_paid(), F.col("idventa"))

    def get_retained_value(column: str) -> Column:
        first_paid_value = F.min_by(column, paid_id)
        first_value = F.min_by(column, "idventa")
        return F.when(F.count(paid_id) > 0, first_paid_value).otherwise(first_value)

    def sum_excess(column: str) -> Column:
        return to_money(money_sum(column) - to_money(get_retained_value(column)))

    return (
        customer_sales(SourceTables(spark, source))
        .groupBy("idcliente", "fecha_venta")
        .agg(
            F.count("*").alias("copies"),
            F.count(paid_id).alias("paid_copies"),
            get_retained_value("idventa").alias("kept_idventa"),
            sum_excess("total").alias("excess_sales"),
            sum_excess("adeudo").alias("excess_debt"),
        )
        .filter(F.col("copies") > 1)
    )


def discount_compliance(
    spark: SparkSession, source: str, tolerance: float = 0.5
) -> DataFrame:
    """List sales whose discount is more than `tolerance` percentage points off the agreed rate.

    The rate is based on the gross amount, `total` plus `descuento`, and is only checked where that
    is positive. `excess_discount` is the granted amount minus the agreed one, and may be negative.
    """
    tables = SourceTables(spark, source)
    terms = branch_terms(tables, "descuento_pct")
    gross = F.col("total") + F.col("descuento")
    excess_discount = F.col("descuento") - gross * F.col("descuento_pct") * Decimal(
        "0.01"
    )
    return (
        all_sales(tables)
        .filter(gross > 0)
        .transform(
            lookup, terms, *CUSTOMER_BRANCH, how="inner", hot=hot_customers(tables)
        )
        .filter(F.abs(excess_discount) > gross * (Decimal(str(tolerance)) / 100))
        .select(
            "idventa",
            *CUSTOMER_BRANCH,
            F.col("descuento_pct").alias("agreed_pct"),
            safe_divide(F.col("descuento") * 100, gross).alias("granted_pct"),
            to_money(excess_discount).alias("excess_discount"),
        )
    )
