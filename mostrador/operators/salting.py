"""Key salting to distribute the rows of hot join keys across many tasks.

Adaptive query execution (AQE) detects skew by comparing compressed partition sizes to the median.
It therefore misses keys with duplicate rows, which compress to almost nothing, and misses all skew
when there are few partitions. The hottest keys are instead detected by row count and salted.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.session import shuffle_partitions

SALT_COLUMN = "_salt"

# A key is hot if it has at least this share of the rows, and enough rows to keep a task busy.
HOT_SHARE = 0.02
HOT_ROWS = 50_000
SAMPLE_FRACTION = 0.01

HotKeys = Collection[int | None]


def hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Detect up to 50 hot values of `key`, possibly including null, by sampling.

    The sample only affects how a join is partitioned, never its result.
    """
    counts = (
        df.select(key)
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(F.grouping(key).alias("is_total"), F.count("*").alias("rows"))
        .filter(F.col("rows") >= HOT_ROWS * SAMPLE_FRACTION)
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .take(1 + int(1 / HOT_SHARE))
    )
    return [row[key] for row in counts[1:] if row.rows >= HOT_SHARE * counts[0].rows]


def add_salt(
    df: DataFrame, lookup_df: DataFrame, key: str, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both join sides, replicating hot-key lookup rows once per salt value.

    Hot and null keys are salted by partition ID. This also spreads exact duplicates and, unlike a
    random salt, is stable across task retries. All other keys get salt 0. Spark cannot push filters
    down past the salt, so filter before salting.
    """
    is_hot = F.isnull(key) | F.col(key).isin(
        [value for value in hot if value is not None]
    )
    num_salts = F.when(is_hot, 4 * shuffle_partitions(df.sparkSession)).otherwise(1)
    return (
        df.withColumn(SALT_COLUMN, F.spark_partition_id() % num_salts),
        lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    )
