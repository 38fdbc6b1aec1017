"""Upserts into a partitioned table that rewrite only the affected partitions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mostrador.operators.joins import skewed_semi_join
from mostrador.operators.pruning import id_ranges, in_id_ranges
from mostrador.session import stage
from mostrador.sinks.published import LoadManifest, PublishedTable

BUCKET_COLUMN = "bucket"

# A bucket spans at least 2**18 ids, and each power-of-two id range has at most 2**8 buckets.
MIN_WIDTH_BITS = 18
SPLIT_BITS = 8

BUCKET_ORIGIN_KEY = "origin"


def id_bucket(id_col: str, origin: int = 0) -> Column:
    """Return the range bucket used to partition by an id that increases over time.

    Bucket width grows in proportion to the distance from `origin`, so a table of any size has at
    most thousands of buckets, and the latest ids share a bucket that holds less than 0.5% of a
    large table.
    """
    offset = f"(shiftright(bigint({id_col}), {MIN_WIDTH_BITS}) - ({origin >> MIN_WIDTH_BITS}))"
    width_bits = f"greatest(int(log2(abs({offset}))) - {SPLIT_BITS}, 0)"
    return F.expr(f"{offset} & shiftleft(-1L, {width_bits})").alias(BUCKET_COLUMN)


def bucket_origin(table: PublishedTable, df: DataFrame, id_col: str) -> dict[str, int]:
    """Return bucket origin metadata: the stored origin, or else the approximate median id of `df`.

    Buckets are narrowest at the origin. The result is empty until there is data; persist it with
    the first non-empty load.
    """
    origin = table.marks().get(BUCKET_ORIGIN_KEY)
    if origin is None:
        (origin,) = df.agg(F.percentile_approx(id_col, 0.5, 100)).first()
    return {} if origin is None else {BUCKET_ORIGIN_KEY: origin}


def distinct_partition_values(df: DataFrame, partition_col: str) -> set:
    """Collect the distinct partition values, bounded by the table's number of months or buckets."""
    return {row[0] for row in df.select(partition_col).distinct().collect()}


def read_rows_by_key(table: PublishedTable, wanted: DataFrame, key: str) -> DataFrame:
    """Read the rows whose `key` appears in `wanted`, which must include the table's bucket column.

    The scan is pruned to the matching buckets and, within them, to the matching key ranges.
    """
    candidates = table.read(distinct_partition_values(wanted, BUCKET_COLUMN)).filter(
        in_id_ranges(key, id_ranges(wanted, key))
    )
    return skewed_semi_join(candidates, wanted, key)


def cluster_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance for a partitioned write, limiting small files and splitting large partitions."""
    return df.hint("rebalance", column)


def upsert(
    table: PublishedTable,
    changes: DataFrame,
    key: str,
    counts: Mapping[str, Column] | None = None,
    metadata: Mapping | None = None,
    initial: DataFrame | None = None,
) -> LoadManifest:
    """Upsert `changes` by `key`, replacing matching rows and inserting new ones.

    The key must determine the partition. `counts` maps names to conditions; the number of changes
    matching each is recorded with the load, along with `metadata`. A table that has never been
    published is seeded from `initial`, if given. The upsert is idempotent for the table's rows.
    """
    partition_col = table.partition_by
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in (counts or {}).items()
    ]
    observation = Observation()
    merged = changes = stage(
        changes.observe(
            observation, F.collect_set(partition_col).alias(partition_col), *count_exprs
        )
    )
    metrics = observation.get
    partitions = set(metrics.pop(partition_col))
    existing = initial if table.current() is None else table.read(partitions)
    if existing is not None:
        merged = changes.unionByName(existing.join(changes, key, "left_anti"))
    return table.replace_partitions(
        cluster_for_write(merged, partition_col), partitions, metrics, metadata
    )
