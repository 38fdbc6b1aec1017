"""Connected components of customer graphs: duplicate accounts and distributor networks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.nulls import all_not_null
from mostrador.functions.text import normalize_email, normalize_phone
from mostrador.operators.components import connected_components
from mostrador.operators.joins import join_group_aggregates, lookup
from mostrador.plans.channels import hot_customers, matched_accounts
from mostrador.plans.customers import CUSTOMER_BRANCH, customers
from mostrador.plans.lines import hot_salons, join_sub_sales
from mostrador.plans.sales import all_sales, first_purchase_days
from mostrador.session import checkpoint
from mostrador.sources.tables import SourceTables


def duplicate_customer_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster duplicate customer accounts by shared email address or phone number.

    `cluster_first_purchase` is the earliest purchase date in the cluster, which prevents a
    duplicate account from being counted as a new customer.
    """
    tables = SourceTables(spark, source)
    components_df = connected_components(_build_shared_contact_edges(tables)).toDF(
        "idcliente", "component"
    )
    members_df = (
        customers(tables)
        .join(components_df, "idcliente", "left")
        .join(first_purchase_days(tables, "idcliente"), "idcliente", "left")
        .selectExpr(
            "idcliente", "primer_compra", "coalesce(component, idcliente) AS component"
        )
    )
    return _with_component_totals(
        members_df,
        F.min("idcliente").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.min("primer_compra").alias("cluster_first_purchase"),
    ).drop("primer_compra")


def distributor_networks(spark: SparkSession, source: str) -> DataFrame:
    """Find connected networks of distributors and the salons they serve.

    Multiple sellers in a network indicate overlapping territories. Test, online and direct accounts
    sell to everyone, so their sales are excluded from the graph.
    """
    tables = SourceTables(spark, source)
    excluded_df = matched_accounts(tables)
    hot_keys = hot_customers(tables)
    sales_df = lookup(
        all_sales(tables), excluded_df, *CUSTOMER_BRANCH, how="left_anti", hot=hot_keys
    )
    customer_ids_df = customers(tables).select("idcliente")
    edges_df = checkpoint(
        join_sub_sales(sales_df, tables)
        .selectExpr("idcliente AS a", "id_salon AS b")
        .filter("a != b")
        .distinct()
        .transform(lookup, customer_ids_df.toDF("a"), "a", how="inner", hot=hot_keys)
        .transform(
            lookup, customer_ids_df.toDF("b"), "b", how="inner", hot=hot_salons(tables)
        )
    )
    members_df = (
        edges_df.unpivot([], ["a", "b"], "end", "idcliente")
        .groupBy("idcliente")
        .agg(F.bool_or(F.col("end") == "a").alias("is_seller"))
        .join(
            connected_components(edges_df).toDF("idcliente", "component"), "idcliente"
        )
    )
    return _with_component_totals(
        members_df,
        F.min("idcliente").alias("network_id"),
        F.count("*").alias("network_size"),
        F.count_if("is_seller").alias("network_sellers"),
    ).select("idcliente", "network_id", "network_size", "network_sellers", "is_seller")


def _build_shared_contact_edges(tables: SourceTables) -> DataFrame:
    """Build edges from each account to the oldest (lowest id) with the same email or phone.

    This keeps the edge count linear, rather than quadratic, in the accounts sharing a contact.
    """
    contact = F.explode(
        F.array(normalize_email("email"), normalize_phone("telefono"))
    ).alias("contact")
    contacts_df = (
        customers(tables).select("idcliente", contact).filter(all_not_null("contact"))
    )
    shared_contacts_df = (
        contacts_df.groupBy("contact")
        .agg(F.min("idcliente").alias("oldest"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    edges_df = join_group_aggregates(
        contacts_df, shared_contacts_df, "contact", spread=["idcliente"]
    )
    return edges_df.selectExpr("idcliente AS a", "oldest AS b")


def _with_component_totals(members_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Add component aggregates with a join; a window would send a giant component to one task."""
    members_df = checkpoint(members_df)
    totals_df = members_df.groupBy("component").agg(
        F.count("*").alias("n_rows"), *aggregates
    )
    joined_df = join_group_aggregates(
        members_df, totals_df, "component", spread=["idcliente"]
    )
    return joined_df.drop("component", "n_rows")
