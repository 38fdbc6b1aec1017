"""ID range filters that let a scan skip files that cannot match a join.

IDs increase over time, so the rows of a period or batch are clustered in a few files. The filters
may let extra rows through but never drop a match, so results do not depend on the ID distribution.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.nulls import all_not_null

MAX_ID_RANGES = 32

IdRanges = list[tuple[int, int]]


def id_span(df: DataFrame, key: str) -> IdRanges:
    """Return a single (min, max) key range, or an empty list if there are no non-null keys."""
    low, high = df.agg(F.min(key), F.max(key)).first()
    return [] if low is None else [(low, high)]


def id_ranges(df: DataFrame, key: str) -> IdRanges:
    """Return up to `MAX_ID_RANGES` ranges covering all keys, so a few old IDs widen only one."""
    partitioned = (
        df.select(key).filter(all_not_null(key)).repartitionByRange(MAX_ID_RANGES, key)
    )
    bounds = partitioned.groupBy(F.spark_partition_id()).agg(F.min(key), F.max(key))
    return sorted((low, high) for _, low, high in bounds.collect())


def in_id_ranges(key: str, ranges: IdRanges) -> Column:
    return reduce(
        or_, (F.col(key).between(low, high) for low, high in ranges or [(1, 0)])
    )
