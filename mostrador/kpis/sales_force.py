"""Performance KPIs for distributors and their managers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.measures import to_money, money_sum, zero_if_null, safe_divide
from mostrador.functions.nulls import all_not_null
from mostrador.functions.text import full_name
from mostrador.operators.joins import lookup
from mostrador.plans.code_lists import MANAGER_ROLES
from mostrador.plans.customers import CUSTOMER_BRANCH, branch_terms
from mostrador.plans.lines import sub_sale_totals, join_sub_sales
from mostrador.plans.sales import (
    customer_sales,
    dated_sales,
    distinct_customers,
    sale_year,
    sales_and_orders_aggregates,
    sales_in_years,
    sales_and_orders_rollups,
)
from mostrador.settings import AS_OF
from mostrador.sources.schemas import MANAGERS
from mostrador.sources.tables import SourceTables


def quota_attainment(
    spark: SparkSession, source: str, year: int = AS_OF.year
) -> DataFrame:
    """Compare a year's sales per customer and branch with the monthly quota.

    `attainment` is relative to twelve monthly quotas, even for customers who joined mid-year.
    """
    tables = SourceTables(spark, source)
    monthly_sales = (
        sales_in_years(tables, [year])
        .groupBy(*CUSTOMER_BRANCH, F.month("fecha_venta"))
        .agg(F.sum("total").alias("month_sales"))
    )
    return (
        branch_terms(tables, "cuota")
        .filter(F.col("cuota") > 0)
        .join(monthly_sales, CUSTOMER_BRANCH, "left")
        .groupBy(*CUSTOMER_BRANCH, "cuota")
        .agg(
            money_sum("month_sales").alias("sales"),
            F.count_if(F.col("month_sales") >= F.col("cuota"))
            .cast("int")
            .alias("months_met"),
        )
        .withColumn("attainment", safe_divide("sales", 12 * F.col("cuota")))
    )


def manager_performance(spark: SparkSession, source: str) -> DataFrame:
    """Rank the directors, executives and coordinators by the yearly sales of their customers.

    Sales whose branch terms match no known manager go to an unranked row with a null `manager_id`,
    so each role's rows sum to total sales.
    """
    tables = SourceTables(spark, source)
    managers = tables[MANAGERS].select(
        "rol",
        F.col("id").alias("named_id"),
        F.col("id").alias("manager_id"),
        full_name().alias("manager_name"),
    )
    assignments = branch_terms(tables, *(f"id{role}" for role in MANAGER_ROLES))
    rank_window = Window.partitionBy("rol", "sale_year").orderBy(
        F.isnull("manager_id"), F.desc("sales")
    )
    return (
        dated_sales(tables)
        .groupBy(*CUSTOMER_BRANCH, sale_year())
        .agg(*sales_and_orders_aggregates())
        .join(assignments, CUSTOMER_BRANCH, "left")
        .unpivot(
            ["idcliente", "sale_year", "sales", "orders"],
            [F.col(f"id{role}").alias(role) for role in MANAGER_ROLES],
            "rol",
            "named_id",
        )
        .transform(lookup, managers, "named_id", "rol")
        .groupBy("rol", "sale_year", "manager_id", "manager_name")
        .agg(*sales_and_orders_rollups(), distinct_customers())
        .withColumn(
            "sales_rank", F.when(all_not_null("manager_id"), F.rank().over(rank_window))
        )
    )


def distributor_sell_through(spark: SparkSession, source: str) -> DataFrame:
    """Compare each distributor's yearly billed amount with the value of the goods at public price.

    The difference is the distributor's `margin`; `salons` counts their distinct buyers.
    """
    tables = SourceTables(spark, source)
    keys = ["id_distribuidor", "sale_year"]
    sales = customer_sales(tables).select(
        "idventa", F.col("idcliente").alias("id_distribuidor"), sale_year(), "total"
    )
    retail_totals = (
        join_sub_sales(sales, tables)
        .join(sub_sale_totals(tables), "idventa_menudeo", "left")
        .groupBy(keys)
        .agg(
            F.sum("amount").alias("amount"),
            F.count_distinct("id_salon").alias("salons"),
        )
    )
    return (
        sales.groupBy(keys)
        .agg(*sales_and_orders_aggregates())
        .join(retail_totals, keys, "left")
        .select(
            *keys,
            "orders",
            F.col("sales").alias("billed"),
            to_money("amount").alias("public_amount"),
            zero_if_null("salons").alias("salons"),
            to_money(to_money("amount") - F.col("sales")).alias("margin"),
        )
        .withColumn("margin_rate", safe_divide("margin", "public_amount"))
    )
