"""Approximate sales distributions: ticket quantiles and the most frequent products."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.nulls import all_not_null
from mostrador.plans.channels import with_channel
from mostrador.plans.sales import dated_sales, sale_year
from mostrador.sources.schemas import STAGING_LINES
from mostrador.sources.tables import SourceTables

PERCENTILES = (50, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# With n counters, the count error is below 3 / n of all lines. Allocating this many counters per
# product that could reach `min_share` keeps the error below 10% of that share.
COUNTERS_PER_PRODUCT = 50

# Maximum sketch size supported by Spark.
MAX_COUNTERS = 1_000_000

# Sketches are merged in two levels, so that no task receives one from every input partition.
MERGE_GROUPS = 512


def approx_ticket_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order totals per year and channel.

    Each estimate is an actual sale total from the group; values are not interpolated.
    """
    tables = SourceTables(spark, source)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("total", probabilities, QUANTILE_ACCURACY)
    return (
        with_channel(dated_sales(tables).filter(all_not_null("total")), tables)
        .groupBy(sale_year(), "channel")
        .agg(
            F.count("*").alias("orders"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def approx_best_sellers(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find products on at least `min_share` of all retail lines, with estimated line counts.

    Frequent-items sketches are built in a single pass, and their size depends only on `min_share`.
    The threshold is set 10% below that share so that estimation error causes no false negatives.
    """
    if not COUNTERS_PER_PRODUCT / MAX_COUNTERS <= min_share <= 1:
        raise ValueError(
            f"min_share must lie between {COUNTERS_PER_PRODUCT / MAX_COUNTERS} and 1"
        )
    threshold = 0.9 * min_share
    max_items_tracked = F.lit(round(COUNTERS_PER_PRODUCT / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("idcatalogo"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        SourceTables(spark, source)[STAGING_LINES]
        .filter(all_not_null("idcatalogo"))
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("lines"))
        # Group by a constant: a global aggregation would fail on tasks with no sketches to merge.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("total_lines"))
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / threshold)}))",
            "total_lines",
        )
        .filter(F.col("count") >= threshold * F.col("total_lines"))
        .toDF("idcatalogo", "line_count", "total_lines")
    )
