"""Backfill the monthly retail line partitions affected by late-arriving data."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.dates import in_months, month_start, is_on_or_after
from mostrador.functions.measures import money_sum
from mostrador.incremental.arrivals import HighWaterMark
from mostrador.operators.joins import filter_referenced_rows
from mostrador.operators.pruning import id_ranges, in_id_ranges
from mostrador.plans.lines import (
    join_staging_lines,
    build_range_filters,
    sub_sales,
    join_sub_sales,
)
from mostrador.plans.sales import sales_after
from mostrador.settings import ARRIVAL_CUTOFF, DETAIL_AFTER
from mostrador.sinks.merge import cluster_for_write, distinct_partition_values
from mostrador.sinks.published import PublishedTable
from mostrador.sources.schemas import SALES, STAGING_LINES
from mostrador.sources.tables import SourceTables

MONTH_COLUMN = "month_start"
SUB_SALE_KEY = "idventa_menudeo"


def retail_detail_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    detail_after: date = DETAIL_AFTER,
    arrival_cutoff: datetime = ARRIVAL_CUTOFF,
) -> DataFrame:
    """Overwrite the monthly retail line partitions that have new lines since the last run.

    If the table does not exist or covers a different period, it is first initialized with the lines
    that arrived before `arrival_cutoff`. Lines have no merge key, so affected partitions are fully
    overwritten; the files of other partitions are unchanged. A sale that arrives after its lines
    also triggers an overwrite of its month. Nothing is written if there are no new rows. Returns
    the totals for every month in the table.
    """
    tables = SourceTables(spark, source)
    table = PublishedTable(spark, target, "retail_lines_by_month", MONTH_COLUMN)
    sales = sales_after(tables, detail_after)
    source_dfs = {STAGING_LINES: tables[STAGING_LINES], SALES: sales}
    is_late = is_on_or_after("line_registered", arrival_cutoff)
    if table.marks().get("detail_after") != detail_after.isoformat():
        marks = {
            STAGING_LINES: HighWaterMark(arrival_cutoff.isoformat()),
            SALES: HighWaterMark(datetime.min.isoformat()).advanced(sales),
            "detail_after": detail_after.isoformat(),
        }
        table.replace(_build_lines_by_month(sales, tables, ~is_late), marks=marks)

    stored_marks = {name: HighWaterMark(*table.marks()[name]) for name in source_dfs}
    latest_marks = {
        name: stored_marks[name].advanced(df) for name, df in source_dfs.items()
    }
    if latest_marks != stored_marks:
        new_rows = {
            name: df.filter(stored_marks[name].unread(latest_marks[name]))
            for name, df in source_dfs.items()
        }
        affected_sales = _get_sales_for_lines(
            new_rows[STAGING_LINES], sales, tables
        ).unionByName(new_rows[SALES])
        months = distinct_partition_values(
            affected_sales.select(month_start("fecha_venta")), MONTH_COLUMN
        )
        rebuilt_lines = _build_lines_by_month(
            sales.filter(in_months("fecha_venta", months)), tables, F.lit(True)
        )
        table.replace_partitions(rebuilt_lines, months, marks=latest_marks)

    return (
        table.read()
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count("*").alias("line_count"),
            money_sum("importe").alias("amount"),
            F.count_if(is_late).alias("late_lines"),
            F.bool_or(is_late).alias("rewritten"),
        )
    )


def _get_sales_for_lines(
    lines: DataFrame, sales: DataFrame, tables: SourceTables
) -> DataFrame:
    candidates = sub_sales(tables).filter(
        in_id_ranges(SUB_SALE_KEY, id_ranges(lines, SUB_SALE_KEY))
    )
    return filter_referenced_rows(
        sales, filter_referenced_rows(candidates, lines, SUB_SALE_KEY), "idventa"
    )


def _build_lines_by_month(
    sales: DataFrame, tables: SourceTables, line_filter: Column
) -> DataFrame:
    range_filters = build_range_filters(sales, tables)
    parent_sub_sales = join_sub_sales(
        sales, tables, where=range_filters.of_sales
    ).select(SUB_SALE_KEY, "idventa", "fecha_venta", "idsucursal", "id_salon")
    lines = join_staging_lines(
        parent_sub_sales, tables, range_filters.of_sub_sales & line_filter
    )
    return cluster_for_write(
        lines.select("*", month_start("fecha_venta")), MONTH_COLUMN
    )
