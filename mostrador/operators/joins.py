"""Many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.nulls import all_not_null
from mostrador.operators.salting import SALT_COLUMN, HotKeys, hot_keys, add_salt
from mostrador.session import shuffle_partitions, stage_measured

# Lower bound on the target number of rows per salt bucket when splitting a group.
SMALLEST_PART = 200

MORE_PARTITIONS_THAN_ANY_TABLE = 1 << 24


class DuplicateKeyError(ValueError):
    """Raised when a table expected to have unique keys has duplicates that would fan out a join."""


def lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left", hot: HotKeys = ()
) -> DataFrame:
    """Join `rows` to a `table` with one row per key; null keys never match.

    The join keys have the same names on both sides. Spark broadcasts the table if it is under the
    broadcast threshold. Otherwise both sides are shuffled by the unmodified keys, so key filters
    are pushed down to both scans and a subsequent aggregation on the keys needs no shuffle. The
    `hot` values of the first key are salted, and AQE splits any partition that is still too large.
    """
    if hot:
        rows, table = add_salt(rows, table, keys[0], hot)
        return lookup(rows, table, *keys, SALT_COLUMN, how=how).drop(SALT_COLUMN)
    # AQE cannot split a skewed join if the table is still partitioned by an aggregation on the keys.
    # This coalesce merges no partitions, but hides the existing partitioning from the planner.
    joined = rows.join(table.coalesce(MORE_PARTITIONS_THAN_ANY_TABLE), list(keys), how)
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def skewed_lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Run `lookup` with hot keys sampled from `rows`, which should be cheap to read."""
    return lookup(rows, table, *keys, how=how, hot=hot_keys(rows, keys[0]))


def join_group_aggregates(
    rows: DataFrame,
    groups: DataFrame,
    *keys: str,
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `groups`, their aggregate by `keys` with the row count in `n_rows`.

    This replaces a window over the keys without forcing each group into a single task. A group
    larger than the target partition size is salted on the `spread` columns into buckets of about
    that size. There are fewer such groups than partitions, which bounds the broadcast.
    """
    groups, metrics = stage_measured(
        groups, total=F.sum("n_rows"), largest=F.max("n_rows")
    )
    target_size = max(
        SMALLEST_PART, (metrics["total"] or 0) / shuffle_partitions(rows.sparkSession)
    )
    if (metrics["largest"] or 0) <= target_size:
        return rows.join(groups, list(keys), how)
    num_salts = F.ceil(F.col("n_rows") / target_size)
    skewed = groups.filter(F.col("n_rows") > int(target_size)).select(
        *keys, num_salts.alias(SALT_COLUMN)
    )
    salt = F.pmod(F.xxhash64(*spread), F.coalesce(SALT_COLUMN, F.lit(1)))
    rows = rows.join(F.broadcast(skewed), list(keys), "left").withColumn(
        SALT_COLUMN, salt
    )
    groups = groups.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return rows.join(groups, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def hashed_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run `skewed_lookup` on a non-integer key, such as a string or an array, using its hash."""
    rows, table = (df.withColumn("_hash", F.hash(key)) for df in (rows, table))
    return skewed_lookup(rows, table, "_hash", key, how=how).drop("_hash")


def skewed_semi_join(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Semi-join `rows` to `table`, allowing duplicate keys on either side; see `skewed_lookup`."""
    return skewed_lookup(rows, table.select(*keys).distinct(), *keys, how="left_semi")


def filter_referenced_rows(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter `table`, which has one row per key, to the keys referenced by `rows`."""
    return table.join(rows.select(key).distinct(), key, "left_semi")


def find_duplicate_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in `copies`.

    Keys containing a null are excluded because they never match in a join.
    """
    key_counts = (
        table.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("copies"))
    )
    return key_counts.filter(F.col("copies") > 1)


def require_unique(
    table: DataFrame, keys: Sequence[str], name: str = "lookup table"
) -> None:
    """Raise `DuplicateKeyError`, with a few examples, if any key occurs more than once."""
    duplicates = find_duplicate_keys(table, keys).take(3)
    if duplicates:
        examples = ", ".join(str(row.asDict()) for row in duplicates)
        raise DuplicateKeyError(
            f"{name} repeats its key ({', '.join(keys)}), for example {examples}"
        )


def checked_lookup(
    rows: DataFrame, table: DataFrame, *keys: str, hot: HotKeys = ()
) -> DataFrame:
    """Run `lookup`, raising `DuplicateKeyError` if `table` has duplicate keys."""
    require_unique(table, keys)
    return lookup(rows, table, *keys, hot=hot)
