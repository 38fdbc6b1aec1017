"""Deduplication by key and top-N selection with an explicit sort order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, nulls first, plus any group aggregates.

    This uses an aggregation instead of a window: each task reduces its part of a group to one row
    before the shuffle, so hot keys cause no skew. The remaining columns break ties, so the result
    does not depend on input order.
    """
    return _select_per_key(F.min, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`; see `first_per_key`."""
    return _select_per_key(F.max, df, keys, order_by, aggregates)


def top_rows(
    df: DataFrame, limit: int, order_by: Sequence[Column | str], rank: str
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, numbered from 1 in a leading column `rank`.

    Each task computes a local top N, and only the final `limit` rows reach the window.
    """
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank), "*"
    )


def _select_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    deduped = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row"), *aggregates
    )
    return deduped.select(*keys, "_row.*", *deduped.columns[len(keys) + 1 :])
