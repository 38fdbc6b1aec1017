"""Customer master data: one row per customer, or per customer and branch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.measures import zero_if_null
from mostrador.functions.text import matches_label
from mostrador.operators.joins import lookup
from mostrador.operators.ordering import number_rows
from mostrador.operators.selection import first_per_key
from mostrador.plans.channels import with_segment
from mostrador.plans.code_lists import MANAGER_ROLES, with_list_name, with_manager_name
from mostrador.plans.customers import (
    CUSTOMER_BRANCH,
    SALON,
    company,
    configured_branches,
    customers,
    non_salon_terms,
    with_customer_type,
)
from mostrador.sources.schemas import TERMS
from mostrador.sources.tables import SourceTables


def customer_master(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per customer, including salons, with type, level, managers and terms.

    Terms come from the row with the lowest branch id (nulls last), with ties broken by the lowest
    row id. `nivel` is populated only for salons.
    """
    tables = SourceTables(spark, source)
    branch_terms_df = first_per_key(
        tables[TERMS].drop("cuota_inicial"), CUSTOMER_BRANCH, ["id"]
    )
    customer_terms_df = first_per_key(
        branch_terms_df.withColumn("lacks_branch", F.isnull("idsucursal")),
        ["idcliente"],
        ["lacks_branch", "idsucursal"],
        F.count("idsucursal").cast("int").alias("branches"),
    )
    customers_df = (
        customers(tables)
        .join(customer_terms_df, "idcliente", "left")
        .transform(with_customer_type, tables)
        .transform(with_list_name, tables, "configuracion_salones", "idnivel", "nivel")
    )
    for role in MANAGER_ROLES:
        customers_df = with_manager_name(customers_df, tables, role)
    return customers_df.select(
        "idcliente",
        "nombre_cliente",
        "idsucursal",
        "tipo",
        F.when(matches_label("tipo", SALON), F.col("nivel")).alias("nivel"),
        *MANAGER_ROLES,
        "cuota",
        F.col("descuento_pct").alias("descuento"),
        zero_if_null("branches").alias("branches"),
    )


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Classify every customer in each branch as test, online, direct or distributor.

    `prioridad` identifies the applied rule, and `rules_matched` shows whether others also matched.
    """
    tables = SourceTables(spark, source)
    accounts_df = lookup(
        configured_branches(tables), customers(tables), "idcliente", how="inner"
    )
    return with_segment(accounts_df, tables).select(
        *CUSTOMER_BRANCH,
        "codigo",
        company().alias("empresa"),
        "segment",
        "prioridad",
        "rules_matched",
    )


def customer_directory_sorted(spark: SparkSession, source: str) -> DataFrame:
    """Number non-salon customer-branch rows by descending account code, for pagination."""
    tables = SourceTables(spark, source)
    customer_branches_df = non_salon_terms(tables).select(CUSTOMER_BRANCH).distinct()
    directory_df = lookup(
        customer_branches_df, customers(tables), "idcliente", how="inner"
    )
    return number_rows(
        directory_df.select("codigo", *CUSTOMER_BRANCH, "nombre_cliente"),
        [F.desc_nulls_last("codigo"), *map(F.asc_nulls_last, CUSTOMER_BRANCH)],
    )
