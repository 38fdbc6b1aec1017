"""Line items of all dated sales, the base dataset for product and category metrics.

Joining lines to sales is the largest shuffle in the project, and a dozen reports need it, so the
join can be materialized once. Reports read the prejoined table only while its three source tables
are unchanged and otherwise recompute the join, so the results are the same either way.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.plans.channels import filter_by_channel, with_channel
from mostrador.plans.customers import CUSTOMER_BRANCH
from mostrador.plans.lines import (
    SaleRangeFilters,
    hot_sales,
    hot_sub_sales,
    join_staging_lines,
    build_range_filters,
    join_sub_sales,
)
from mostrador.plans.sales import dated_sales, sale_year
from mostrador.session import run_concurrently
from mostrador.sinks.merge import cluster_for_write
from mostrador.sinks.published import PublishedTable, load_history, resolve_target
from mostrador.sources.schemas import SALES, STAGING_LINES, SUB_SALES
from mostrador.sources.tables import SourceTables

PREJOINED = "sale_lines"
JOINED_TABLES = (STAGING_LINES, SUB_SALES, SALES)

# Session config key for the target folder where reports look for the prejoined table.
PREJOINED_TARGET = "spark.mostrador.prejoinedTarget"

# Cluster lines by blocks of consecutive sale ids so that each task can count orders locally.
SALES_PER_BLOCK = 4096


def dated_lines(
    tables: SourceTables,
    where: Column | None = None,
    period: Column | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Return the staging lines of dated sales with `id_salon`, the sale keys and `fecha_venta`.

    `where` filters the lines and `period` filters on `fecha_venta`. Predicates passed here are
    pushed down to the scans; if applied to the result, hot-key salting would block the pushdown.
    """
    return _load_sale_lines(
        tables, lambda sales: filter_by_channel(sales, tables, channel), where, period
    )


def channel_lines(tables: SourceTables) -> DataFrame:
    """Return all `dated_lines` with the `channel` of each sale."""
    return _load_sale_lines(tables, lambda sales: with_channel(sales, tables))


def prejoin_sale_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Materialize the join of lines to sales for all reports and return the table's load history.

    The write is skipped if the published table is up to date. Later reports in this session use the
    table; other sessions use it if `spark.mostrador.prejoinedTarget` is set to `target`.
    """
    tables = SourceTables(spark, source)
    target = resolve_target(spark, target)
    # Capture the state before opening any table, so a file arriving mid-run makes the output stale.
    source_state = tables.state(JOINED_TABLES)
    block = F.expr(f"idventa div {SALES_PER_BLOCK}").alias("block")
    lines = _join_sale_lines(tables, lambda sales: sales).select(
        "*", sale_year(), block
    )
    table = PublishedTable(spark, target, PREJOINED, "sale_year")
    table.replace(cluster_for_write(lines, "block").drop("block"), run_id=source_state)
    spark.conf.set(PREJOINED_TARGET, target)
    return load_history(spark, target, [PREJOINED])


def _load_sale_lines(
    tables: SourceTables,
    transform_sales: Callable[[DataFrame], DataFrame],
    where: Column | None = None,
    period: Column | None = None,
) -> DataFrame:
    lines = _stored(tables)
    if lines is None:
        return _join_sale_lines(tables, transform_sales, where, period)
    for condition in (where, period):
        lines = lines if condition is None else lines.filter(condition)
    return transform_sales(lines)


def _join_sale_lines(
    tables: SourceTables,
    transform_sales: Callable[[DataFrame], DataFrame],
    where: Column | None = None,
    period: Column | None = None,
) -> DataFrame:
    no_filter = F.lit(True)

    def select_sales() -> DataFrame:
        sales = dated_sales(tables).select("idventa", *CUSTOMER_BRANCH, "fecha_venta")
        return sales if period is None else sales.filter(period)

    sales, range_filters, *_ = run_concurrently(
        tables.spark,
        lambda: transform_sales(select_sales()),
        lambda: (
            SaleRangeFilters(no_filter, no_filter)
            if period is None
            else build_range_filters(select_sales(), tables)
        ),
        lambda: hot_sales(tables),
        lambda: hot_sub_sales(tables),
    )
    sub_sales = join_sub_sales(sales, tables, where=range_filters.of_sales).drop(
        "fecha_pedido"
    )
    return join_staging_lines(
        sub_sales,
        tables,
        range_filters.of_sub_sales & (no_filter if where is None else where),
    )


def _stored(tables: SourceTables) -> DataFrame | None:
    target = tables.spark.conf.get(PREJOINED_TARGET, None)
    if not target:
        return None
    table = PublishedTable(tables.spark, target, PREJOINED)
    manifest = table.current()
    is_current = manifest and manifest.run_id == tables.state(JOINED_TABLES)
    return table.read().drop("sale_year") if is_current else None
