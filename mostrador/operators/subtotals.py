"""Rollup and cube aggregations for subtotals."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_with_depth(
    df: DataFrame, levels: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate at every `depth` from 0 (grand total) to all `levels`. Empty input yields no rows.

    Levels below a row's depth are null. Use `depth` to distinguish them from nulls in the data.
    """
    if not levels:
        return df.groupBy(F.lit(0).alias("depth")).agg(*aggregates)
    depth = len(levels) - F.bit_count(F.grouping_id())
    totals = df.rollup(*levels).agg(*aggregates, depth.alias("depth"))
    return totals.select("depth", *totals.columns[:-1])


def cube_within(
    df: DataFrame, keys: Sequence[str], dimensions: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` combined with every subset of `dimensions`.

    `all_mask` has a bit set for each rolled-up dimension; the last dimension is the lowest bit.
    """
    sizes = range(len(dimensions) + 1)
    grouping_sets = [
        [*keys, *subset] for size in sizes for subset in combinations(dimensions, size)
    ]
    grouped = df.groupingSets(grouping_sets, *keys, *dimensions)
    return grouped.agg(F.grouping_id().cast("int").alias("all_mask"), *aggregates)
