"""Row numbers, running totals and quantiles over a global order, without a single-partition sort.

Rows are range-partitioned. Each partition is numbered or summed independently and then offset by
the totals of the preceding partitions. The partitions are checkpointed, so their boundaries stay
the same when an executor is lost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.measures import zero_if_null
from mostrador.session import checkpoint


def number_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a leading `row_no` column that counts from 1 without gaps.

    The output partitions, and the rows within them, are in `row_no` order. Rows that tie on all
    sort columns get consecutive numbers.
    """
    partitioned = _range_partition(df, order_by)
    preceding = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("*").alias("_size"), F.min("_position").alias("_start"))
        .select(
            "_slice",
            (zero_if_null(F.sum("_size").over(preceding)) - F.col("_start")).alias(
                "_shift"
            ),
        )
    )
    # The broadcast holds one row per partition.
    joined = partitioned.join(F.broadcast(offsets), "_slice")
    return joined.select(
        (F.col("_position") + F.col("_shift") + 1).alias("row_no"), *df.columns
    )


def add_running_totals(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add `running_<name>`, including the current row, and `total_<name>` for each measure.

    Both are computed per `group_col`, which must be non-null. Intended for a few large groups;
    use a window function for many small ones.
    """
    partitioned = _range_partition(df, [F.col(group_col), *order_by])
    group_window = Window.partitionBy(group_col)
    preceding = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_window = Window.partitionBy(group_col, "_slice").orderBy("_position")
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            group_col,
            "_slice",
            *(
                zero_if_null(F.sum(name).over(preceding)).alias(f"_shift_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    running = [
        (F.sum(measure).over(partition_window) + F.col(f"_shift_{name}")).alias(
            f"running_{name}"
        )
        for name, measure in measures.items()
    ]
    totals = [f"total_{name}" for name in measures]
    return partitioned.join(offsets, [group_col, "_slice"]).select(
        *df.columns, *running, *totals
    )


def add_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], grades: int
) -> DataFrame:
    """Add a quantile score from 1 to `grades` for each metric, which must be numeric and non-null.

    With N rows of which W have a strictly lower value, the score is 1 + floor(grades * W / N).
    That is one more than the number of exact quantiles below the value, so only those few
    quantiles are computed, from a histogram, and the input rows are never sorted.
    """
    histogram = (
        df.unpivot(
            [],
            [metric.alias(name) for name, metric in metrics.items()],
            "name",
            "merit",
        )
        .groupBy("name", "merit")
        .count()
    )
    cumulative = add_running_totals(
        histogram, "name", [F.col("merit")], {"rows": F.col("count")}
    )
    quantiles = [
        F.min(
            F.when(
                F.col("running_rows") * grades >= F.col("total_rows") * step,
                F.col("merit"),
            )
        )
        for step in range(1, grades)
    ]
    bounds = dict(cumulative.groupBy("name").agg(F.array(*quantiles)).collect())
    scores = {
        name: sum(
            ((metric > bound).cast("int") for bound in bounds.get(name, [])), F.lit(1)
        )
        for name, metric in metrics.items()
    }
    return df.withColumns(scores)


def _range_partition(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    # Range partitioning cannot split equal keys, so use the source partition ID as a tiebreaker.
    partitioned = df.withColumn("_task", F.spark_partition_id()).repartitionByRange(
        *order_by, "_task"
    )
    sorted_df = partitioned.drop("_task").sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))
