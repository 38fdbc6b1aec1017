"""Approximate distinct counts of orders and buyers using HyperLogLog sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import month_start
from mostrador.functions.measures import zero_if_null
from mostrador.functions.nulls import all_not_null
from mostrador.operators.subtotals import rollup_with_depth
from mostrador.plans.lines import sub_sales, with_product
from mostrador.plans.sale_lines import dated_lines
from mostrador.sinks.published import PublishedTable, publish
from mostrador.sources.tables import SourceTables

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_LG_CONFIG_K = 14
DAILY_BUYERS_TABLE = "daily_buyer_sketches"


def approx_orders_and_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct orders and buyers per month and category, with subtotals.

    Sketches are built once per month and category, then merged to compute the subtotals.
    """
    tables = SourceTables(spark, source)
    sketches = (
        with_product(dated_lines(tables), tables)
        .groupBy(month_start("fecha_venta"), "division")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("idventa", HLL_LG_CONFIG_K).alias("orders"),
            F.hll_sketch_agg("id_salon", HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    return rollup_with_depth(
        sketches,
        ["month_start", "division"],
        F.sum("line_count").alias("line_count"),
        _estimate_sketch_union("orders"),
        _estimate_sketch_union("buyers"),
    )


def approx_rolling_buyers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    spans: Sequence[int] = (28, 365),
) -> DataFrame:
    """Estimate rolling distinct retail buyers for each day (28 and 365 days by default).

    One sketch per day is published to `daily_buyer_sketches`. The estimates are computed from that
    table alone, and `buyers_between` can query it for any other date range.
    """
    orders = sub_sales(SourceTables(spark, source)).filter(
        all_not_null("fecha_pedido", "id_salon")
    )
    sketches = orders.groupBy(F.to_date("fecha_pedido").alias("fecha")).agg(
        F.count("*").alias("retail_orders"),
        F.hll_sketch_agg("id_salon", HLL_LG_CONFIG_K).alias("buyers"),
    )
    daily_sketches = publish(sketches, target, DAILY_BUYERS_TABLE)
    daily_series = (
        daily_sketches.agg(F.sequence(F.min("fecha"), F.max("fecha")).alias("days"))
        .select(F.posexplode("days").alias("day_no", "fecha"))
        .join(daily_sketches, "fecha", "left")
    )
    estimates = [
        F.max(F.when(F.col("span") == span, F.col("estimate"))).alias(f"buyers_{span}d")
        for span in spans
    ]
    return (
        daily_series.withColumn("span", F.explode(F.lit(list(spans))))
        .transform(_with_trailing_estimate)
        .groupBy("fecha", zero_if_null("retail_orders").alias("retail_orders"))
        .agg(*estimates)
    )


def buyers_between(
    spark: SparkSession, target: str, first: date, last: date
) -> DataFrame:
    """Estimate distinct retail buyers in an inclusive date range from the published sketches."""
    daily_sketches = PublishedTable(spark, target, DAILY_BUYERS_TABLE).read()
    return daily_sketches.filter(F.col("fecha").between(first, last)).agg(
        _estimate_sketch_union("buyers")
    )


def _with_trailing_estimate(days: DataFrame) -> DataFrame:
    """Add the estimated distinct buyer count over the trailing `span` days.

    Days are partitioned into blocks of length `span`. Each trailing window is then a suffix of one
    block plus a prefix of the next. Both are cumulative sketch unions, so each day needs only three
    merges regardless of the window size.
    """
    block_window = Window.partitionBy("span", F.expr("day_no div span"))
    prefix_window = block_window.orderBy("day_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(F.desc("day_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    same_offset_window = Window.partitionBy("span", F.expr("day_no % span")).orderBy(
        "day_no"
    )
    previous_suffix = F.coalesce(F.lag("tail").over(same_offset_window), "head")
    sketch_union = F.hll_union_agg("buyers", allowDifferentLgConfigK=True)
    trailing_sketch = F.hll_union("head", previous_suffix, allowDifferentLgConfigK=True)
    partial_sketches = days.withColumns(
        {
            "head": sketch_union.over(prefix_window),
            "tail": sketch_union.over(suffix_window),
        }
    )
    return partial_sketches.withColumn(
        "estimate", F.hll_sketch_estimate(trailing_sketch)
    )


def _estimate_sketch_union(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(sketch_col)
