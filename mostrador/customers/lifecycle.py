"""Customer lifecycle metrics: retention, activation, repurchase, RFM and channel migration.

Sales are pre-aggregated to one row per customer and day or month. This bounds each customer's
window partition by the number of calendar periods, even for high-volume accounts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import month_index, month_start, period_start
from mostrador.functions.measures import (
    money_sum,
    safe_divide,
    share_of_total,
    integer_sum,
)
from mostrador.functions.nulls import all_not_null
from mostrador.operators.joins import filter_referenced_rows
from mostrador.operators.ordering import add_quantile_scores
from mostrador.plans.channels import with_channel
from mostrador.plans.customers import customers, non_salon_terms
from mostrador.plans.lines import join_sub_sales
from mostrador.plans.sales import (
    all_sales,
    customer_sales,
    first_purchase_days,
    paid_purchases,
    purchase_profiles,
    sale_year,
    sales_in_years,
)
from mostrador.session import checkpoint
from mostrador.settings import ACTIVE_YEARS, AS_OF
from mostrador.sources.tables import SourceTables


def first_purchase_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first paid purchase."""
    months_since = month_index("month_start") - month_index("cohort_month")
    # All cohort members are active in the first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        paid_purchases(all_sales(SourceTables(spark, source)))
        .groupBy("idcliente", month_start("fecha_venta"))
        .agg(F.sum("total").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("idcliente"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), money_sum("sales").alias("sales"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "sales",
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def customer_activation(spark: SparkSession, source: str) -> DataFrame:
    """Report non-salon customer activations and days to first paid purchase by sign-up month.

    If the first purchase predates sign-up, the number of days is clamped to zero.
    """
    tables = SourceTables(spark, source)
    signups_df = customers(tables).filter(all_not_null("fecha_ingreso"))
    days_to_purchase = F.datediff("primer_compra", "fecha_ingreso")
    return (
        filter_referenced_rows(signups_df, non_salon_terms(tables), "idcliente")
        .join(first_purchase_days(tables, "idcliente"), "idcliente", "left")
        .groupBy(
            period_start("fecha_ingreso", "month").alias("signup_month"),
            F.when(days_to_purchase < 0, 0).otherwise(days_to_purchase).alias("wait"),
        )
        .agg(F.count("*").alias("waiting"))
        .groupBy("signup_month")
        .agg(
            integer_sum("waiting").alias("customers"),
            integer_sum("waiting", where=all_not_null("wait")).alias("activated"),
            integer_sum("waiting", where=F.col("wait") <= 30).alias("activated_30d"),
            F.percentile("wait", 0.5, F.col("waiting")).alias("median_wait_days"),
        )
    )


def repurchase_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the intervals between consecutive purchase dates for each customer."""
    previous_day = F.lag("day").over(Window.partitionBy("idcliente").orderBy("day"))
    return (
        customer_sales(SourceTables(spark, source))
        .select("idcliente", F.to_date("fecha_venta").alias("day"))
        .distinct()
        .withColumn("gap", F.datediff("day", previous_day))
        .groupBy("idcliente")
        .agg(
            F.count("*").alias("purchase_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.avg("gap").alias("mean_gap_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
    )


def customer_rfm(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value.

    Scores are quintiles across all purchasing customers; tied values get the same score.
    """
    profiles_df = checkpoint(purchase_profiles(SourceTables(spark, source), as_of))
    rfm_metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("sales"),
    }
    return add_quantile_scores(profiles_df, rfm_metrics, grades=5)


def buyer_channel_migration(
    spark: SparkSession,
    source: str,
    year_a: int = ACTIVE_YEARS[0],
    year_b: int = ACTIVE_YEARS[1],
) -> DataFrame:
    """Count retail buyers by their primary channel in each of two years.

    Shows whether the online channel acquires new buyers or cannibalises the distributors. A buyer's
    primary channel is the one with the most orders, with ties broken alphabetically, and is null
    for a year with no orders. `share` is relative to all buyers with the same `channel_a`.
    """
    tables = SourceTables(spark, source)
    sales_df = with_channel(sales_in_years(tables, [year_a, year_b]), tables)
    channel_sort_key = F.struct(-F.col("count"), "channel")
    primary_channels = [
        F.min_by("channel", F.when(F.col("sale_year") == year, channel_sort_key)).alias(
            name
        )
        for name, year in (("channel_a", year_a), ("channel_b", year_b))
    ]
    return (
        join_sub_sales(sales_df, tables)
        .filter(all_not_null("id_salon"))
        .groupBy("id_salon", sale_year(), "channel")
        .count()
        .groupBy("id_salon")
        .agg(*primary_channels)
        .groupBy("channel_a", "channel_b")
        .agg(F.count("*").alias("buyers"))
        .withColumn("share", share_of_total("buyers", "channel_a"))
    )
