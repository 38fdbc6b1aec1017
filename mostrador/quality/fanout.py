"""Checks for join fan-out caused by duplicate join keys in the customer terms.

The impact is computed from per-key counts, without materializing the duplicated rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.dates import month_start
from mostrador.functions.measures import growth_rate, money_sum, zero_if_null
from mostrador.operators.joins import lookup, find_duplicate_keys, require_unique
from mostrador.plans.customers import CUSTOMER_BRANCH, configured_branches, customers
from mostrador.plans.lines import (
    hot_salons,
    build_range_filters,
    sub_sale_totals,
    join_sub_sales,
)
from mostrador.plans.sales import all_sales, sales_after
from mostrador.settings import DETAIL_AFTER
from mostrador.sources.schemas import TERMS
from mostrador.sources.tables import SourceTables

TERMS_LOOKUPS = {"customer": ["idcliente"], "customer_branch": CUSTOMER_BRANCH}


def config_fanout_guard(
    spark: SparkSession, source: str, one_row_per: str | None = None
) -> DataFrame:
    """Find duplicate keys that would fan out a join of sales to terms, and count the extra rows.

    Set `one_row_per` to `customer` or `customer_branch` to require that join key to be unique. The
    job then raises `DuplicateKeyError` on duplicates, so it can act as a pipeline quality gate.
    """
    tables = SourceTables(spark, source)
    if one_row_per:
        require_unique(tables[TERMS], TERMS_LOOKUPS[one_row_per], TERMS)

    def measure_fanout(lookup_key: str, join_keys: list[str]) -> DataFrame:
        sale_counts = all_sales(tables).groupBy(join_keys).count()
        duplicates = find_duplicate_keys(tables[TERMS], join_keys).join(
            sale_counts, join_keys, "left"
        )
        return duplicates.withColumn("lookup_key", F.lit(lookup_key))

    by_customer, by_branch = (
        measure_fanout(name, keys) for name, keys in TERMS_LOOKUPS.items()
    )
    return by_branch.unionByName(by_customer, allowMissingColumns=True).select(
        "lookup_key",
        *CUSTOMER_BRANCH,
        F.col("copies").alias("config_rows"),
        zero_if_null("count").alias("sales_affected"),
        (zero_if_null("count") * (F.col("copies") - 1)).alias("extra_rows"),
    )


def salon_fanout_impact(
    spark: SparkSession, source: str, detail_after: date = DETAIL_AFTER
) -> DataFrame:
    """Report how much the legacy retail extract overstated lines and revenue, by month and branch.

    The extract joined salons on customer id only, duplicating each line for every branch where its
    salon has terms. This explains why retail detail totals are lower than in older reports.
    """
    tables = SourceTables(spark, source)
    multi_branch_salons = (
        configured_branches(tables)
        .groupBy("idcliente")
        .count()
        .join(customers(tables), "idcliente")
        .selectExpr("idcliente AS id_salon", "count AS branches")
        .filter("branches > 1")
    )
    fanout_factor = F.coalesce("branches", F.lit(1))
    recent_sales = sales_after(tables, detail_after)
    range_filters = build_range_filters(recent_sales, tables)
    return (
        join_sub_sales(recent_sales, tables, where=range_filters.of_sales)
        .transform(lookup, multi_branch_salons, "id_salon", hot=hot_salons(tables))
        .join(sub_sale_totals(tables, range_filters.of_sub_sales), "idventa_menudeo")
        .groupBy(month_start("fecha_venta"), "idsucursal")
        .agg(
            F.sum("line_count").alias("line_count"),
            money_sum("amount").alias("amount"),
            F.sum(F.col("line_count") * fanout_factor).alias("legacy_line_count"),
            money_sum(F.col("amount") * fanout_factor).alias("legacy_amount"),
        )
        .withColumn("overstatement", growth_rate("legacy_amount", "amount"))
    )
