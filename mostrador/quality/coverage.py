"""Audit of the sales excluded when the dashboard is filtered by a customer attribute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.dates import month_start
from mostrador.functions.measures import money_sum, share_of_total, integer_sum
from mostrador.functions.text import matches_label
from mostrador.operators.joins import lookup
from mostrador.plans.channels import hot_customers
from mostrador.plans.customers import (
    CUSTOMER_BRANCH,
    SALON,
    customers,
    with_customer_type,
)
from mostrador.plans.lines import sale_line_totals
from mostrador.plans.sales import distinct_customers, sales_in_years
from mostrador.settings import ACTIVE_YEARS
from mostrador.sources.schemas import TERMS
from mostrador.sources.tables import SourceTables


def dashboard_coverage_audit(
    spark: SparkSession, source: str, active_years: Sequence[int] = ACTIVE_YEARS
) -> DataFrame:
    """Report the customer view's monthly coverage of active sales, with exclusion reasons.

    Customer filters apply to sales through that view, so only `covered` sales are retained. Other
    sales get the first matching finding: `no_customer`, `no_branch`, `not_configured` (no terms
    in the sale's branch), `salon` or `no_type`.
    """
    tables = SourceTables(spark, source)
    sales = sales_in_years(tables, active_years)
    hot_keys = hot_customers(tables)
    known_customers = customers(tables).select(
        "idcliente", F.lit(True).alias("is_on_file")
    )
    is_in_view = F.bool_or(~matches_label("tipo", SALON))
    terms_finding = (
        F.when(is_in_view, "covered").when(~is_in_view, "salon").otherwise("no_type")
    )
    grouped_terms = with_customer_type(tables[TERMS], tables).groupBy(CUSTOMER_BRANCH)
    finding = (
        F.when(F.isnull("is_on_file"), "no_customer")
        .when(F.isnull("idsucursal"), "no_branch")
        .otherwise(F.coalesce("by_terms", F.lit("not_configured")))
    )
    return (
        sales.join(sale_line_totals(sales, tables), "idventa", "left")
        .transform(lookup, known_customers, "idcliente", hot=hot_keys)
        .transform(
            lookup,
            grouped_terms.agg(terms_finding.alias("by_terms")),
            *CUSTOMER_BRANCH,
            hot=hot_keys
        )
        .groupBy(month_start("fecha_venta"), finding.alias("finding"))
        .agg(
            F.count("*").alias("orders"),
            distinct_customers(),
            money_sum("total").alias("sales"),
            integer_sum("line_count").alias("line_count"),
            money_sum("amount").alias("public_amount"),
        )
        .withColumn("share", share_of_total("sales", "month_start"))
    )
