"""Alternative first-purchase definitions: per branch, as a retail buyer, and by the legacy rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.measures import zero_if_null
from mostrador.functions.nulls import all_not_null
from mostrador.operators.joins import lookup
from mostrador.operators.ordering import number_rows
from mostrador.operators.selection import first_per_key
from mostrador.plans.channels import hot_customers
from mostrador.plans.customers import CUSTOMER_BRANCH, customers
from mostrador.plans.lines import sub_sales
from mostrador.plans.sales import (
    all_sales,
    first_payments,
    first_purchases,
    paid_purchases,
)
from mostrador.sources.schemas import PAYMENTS
from mostrador.sources.tables import SourceTables


def first_purchase_by_branch(spark: SparkSession, source: str) -> DataFrame:
    """Return the first paid sale per customer and branch, breaking ties by lowest sale id."""
    paid_df = paid_purchases(all_sales(SourceTables(spark, source))).filter(
        all_not_null("idsucursal")
    )
    order_by = ["fecha_venta", "idventa"]
    first_sales_df = first_per_key(
        paid_df.select(*CUSTOMER_BRANCH, *order_by, "total"), CUSTOMER_BRANCH, order_by
    )
    return first_sales_df.select(
        *CUSTOMER_BRANCH,
        "idventa",
        F.to_date("fecha_venta").alias("primer_compra"),
        "total"
    )


def first_retail_purchase(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's first order date as a retail buyer, regardless of payment status."""
    tables = SourceTables(spark, source)
    order_stats_df = (
        sub_sales(tables)
        .groupBy(F.col("id_salon").alias("idcliente"))
        .agg(F.min("fecha_pedido").alias("first_order"), F.count("*").alias("orders"))
    )
    return (
        customers(tables)
        .join(order_stats_df, "idcliente", "left")
        .select(
            "idcliente",
            F.to_date("first_order").alias("primer_compra"),
            zero_if_null("orders").alias("retail_orders"),
        )
    )


def first_purchase_legacy_rule(spark: SparkSession, source: str) -> DataFrame:
    """List first purchases by the legacy tie-breaker, latest payment first, for migration checks.

    The legacy rule selects the lowest id among all of a customer's sales with the same timestamp
    as their first paid sale. If an order was submitted twice, this can select the unpaid duplicate;
    `differs` flags those customers.
    """
    tables = SourceTables(spark, source)
    first_sales_df = first_purchases(tables).withColumnRenamed(
        "idventa", "paid_idventa"
    )
    join_keys = ["idcliente", "fecha_venta"]
    legacy_df = (
        lookup(
            all_sales(tables),
            first_sales_df,
            *join_keys,
            how="inner",
            hot=hot_customers(tables)
        )
        .groupBy(
            "idcliente", F.to_date("fecha_venta").alias("primer_compra"), "paid_idventa"
        )
        .agg(F.min("idventa").alias("idventa"))
        .join(first_payments(tables[PAYMENTS]), "idventa", "left")
        .select(
            "idcliente",
            "primer_compra",
            "idventa",
            "paid_idventa",
            (F.col("idventa") != F.col("paid_idventa")).alias("differs"),
            F.to_date("fecha_autorizacion").alias("fecha_pago"),
        )
    )
    return number_rows(legacy_df, [F.desc_nulls_last("fecha_pago"), F.col("idcliente")])
