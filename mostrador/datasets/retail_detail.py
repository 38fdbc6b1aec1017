"""Retail detail dataset: recent sale lines at public price."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.datasets.dataset import Dataset
from mostrador.functions.dates import is_after_day
from mostrador.operators.joins import lookup, filter_referenced_rows
from mostrador.operators.ordering import number_rows
from mostrador.plans.channels import hot_customers
from mostrador.plans.customers import CUSTOMER_BRANCH, configured_branches, customers
from mostrador.plans.lines import (
    hot_sales,
    hot_salons,
    hot_sub_sales,
    join_staging_lines,
    build_range_filters,
    join_sub_sales,
    with_product,
)
from mostrador.plans.sale_lines import dated_lines
from mostrador.plans.sales import sales_after
from mostrador.session import run_concurrently
from mostrador.settings import DETAIL_AFTER
from mostrador.sinks.published import publish
from mostrador.sources.schemas import (
    CODE_LISTS,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STAGING_LINES,
    SUB_SALES,
    TERMS,
)
from mostrador.sources.tables import SourceTables


def retail_detail(tables: SourceTables, detail_after: date = DETAIL_AFTER) -> DataFrame:
    """Return one row per staging line for sales dated after `detail_after`.

    The distributor name is populated only if the distributor has terms in the sale's branch, and
    the salon name only if the salon has terms in any branch. Both lookups are unique on the join
    key, so a salon that buys in two branches causes no fan-out. Names are added before joining the
    lines, so the lines are shuffled only once, after pruning to the ID range of recent sub-sales.
    """
    customer_names = customers(tables).selectExpr(
        "idcliente", "nombre_cliente AS nombre_distribuidor"
    )
    distributors = configured_branches(tables).join(customer_names, "idcliente")
    salons = filter_referenced_rows(customer_names, tables[TERMS], "idcliente").toDF(
        "id_salon", "nombre_salon"
    )

    recent_sales = sales_after(tables, detail_after)
    range_filters, hot_customer_keys, hot_salon_keys, *_ = run_concurrently(
        tables.spark,
        lambda: build_range_filters(recent_sales, tables),
        *(
            partial(find_hot_keys, tables)
            for find_hot_keys in (hot_customers, hot_salons, hot_sales, hot_sub_sales)
        ),
    )
    sales = lookup(recent_sales, distributors, *CUSTOMER_BRANCH, hot=hot_customer_keys)
    sub_sales = join_sub_sales(sales, tables, where=range_filters.of_sales)
    enriched_sub_sales = lookup(sub_sales, salons, "id_salon", hot=hot_salon_keys)
    return with_product(
        join_staging_lines(enriched_sub_sales, tables, range_filters.of_sub_sales),
        tables,
    ).selectExpr(
        "to_date(fecha_venta) AS fecha_venta",
        "idventa",
        "idsucursal",
        "nombre_distribuidor",
        "idcliente AS id_distribuidor",
        "id_salon",
        "nombre_salon",
        "status AS status_venta",
        "idventa_menudeo",
        "idcatalogo",
        "idpromocion",
        "idoferta",
        "producto AS nombre_producto",
        "cantidad",
        "precio_unitario AS precio_unitario_publico",
        "importe AS importe_precio_publico",
        "division",
    )


RETAIL_DETAIL = Dataset(
    "retail_detail",
    (STAGING_LINES, SUB_SALES, SALES, CUSTOMERS, TERMS, PRODUCTS, CODE_LISTS),
    retail_detail,
    dated_by="fecha_venta",
)


def retail_detail_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    detail_after: date = DETAIL_AFTER,
) -> DataFrame:
    """Publish every recent line with its sale, distributor, salon, product and division."""
    return RETAIL_DETAIL.refresh(spark, source, target, detail_after=detail_after)


def retail_lines_newest_first(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    detail_after: date = DETAIL_AFTER,
) -> DataFrame:
    """Export recent lines, newest sale first, with row numbers for pagination.

    Rows are sorted by the full sale timestamp, although only the date is exported. Reading the
    output files in filename order yields the rows in `row_no` order.
    """
    tables = SourceTables(spark, source)
    tiebreakers = ["idventa", "line_id", "idcatalogo", "importe"]
    recent_lines = dated_lines(tables, period=is_after_day("fecha_venta", detail_after))
    lines = recent_lines.select("fecha_venta", *tiebreakers)
    numbered_lines = number_rows(
        lines, [F.desc("fecha_venta"), *map(F.asc_nulls_last, tiebreakers)]
    )
    export_df = numbered_lines.withColumn("fecha_venta", F.to_date("fecha_venta"))
    return publish(export_df, target, "retail_lines_newest_first")
