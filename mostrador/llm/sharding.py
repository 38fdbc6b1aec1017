"""Size-balanced sharding by sampled range partitioning, using only DataFrame functions.

Records are sorted by a key of (text hash, id), which shuffles the corpus and keeps identical texts
adjacent. The quantiles of a size-weighted key sample serve as splitters, producing many more ranges
than shards. Each range's size is computed exactly, and oversized ranges are resampled and split
again. A shard is then a run of consecutive ranges. Sampling only determines the range boundaries;
every record is counted and assigned to a shard.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from mostrador.llm.rows import array_literal, unwrap_rows, wrap_rows
from mostrador.session import shuffle_partitions, stage, temporary_staging

RECORD_OVERHEAD = 16
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16

# A range is oversized when it exceeds this multiple of the target size.
MAX_SKEW_FACTOR = 2
MIN_INT64 = -(2**63)

Key = tuple[int, int]


def shard_records(
    docs: DataFrame, num_shards: int, ranges_per_shard: int = RANGES_PER_SHARD
) -> DataFrame:
    """Add each row's `size`, 0-based `shard`, and contiguous 0-based `slot` within that shard.

    The size is the text's UTF-8 byte length (0 if null) plus `RECORD_OVERHEAD`. A shard's size
    deviates from the mean by at most one range: 2 / `ranges_per_shard` of the mean, or one record
    if that is larger. Identical texts get consecutive slots and are split up only if they make a
    range oversized. The driver collects only a few sampled keys and one summary row per range,
    regardless of input size.

    Null ids sort first. Rows with the same id and text get consecutive slots in one shard. Some
    shards are empty if there are fewer records than shards. Existing `size`, `shard` and `slot`
    columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.struct(
        F.xxhash64("text").alias("lot"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MIN_INT64)).alias("id"),
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD
    records = wrap_rows(docs, key=key, size=size)
    target_ranges = max(
        num_shards * ranges_per_shard, 4 * shuffle_partitions(docs.sparkSession)
    )
    keys = records.groupBy("key").agg(
        F.sum("size").alias("size"), F.count("*").alias("records")
    )
    with temporary_staging():
        splitters, ranges = _compute_balanced_ranges(stage(keys), target_ranges)

    assignments = _assign_ranges_to_shards(ranges, len(splitters) + 1, num_shards)
    assignment = array_literal(assignments, "struct<shard: int, first_slot: long>")[
        F.col("range")
    ]
    offset_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    )
    return unwrap_rows(
        records.withColumn("range", _range_index(splitters)),
        size=F.col("size"),
        shard=assignment.shard,
        slot=assignment.first_slot + offset_in_range,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `shard_records` output to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _compute_balanced_ranges(
    keys: DataFrame, wanted: int
) -> tuple[list[Key], list[Row]]:
    """Return splitters and per-range statistics such that only single-key ranges are oversized."""
    splitters: list[Key] = []
    for seed in count():
        bucketed_df = keys.withColumn("range", _range_index(splitters))
        stats_df = bucketed_df.groupBy("range").agg(
            F.sum("size").alias("bytes"),
            F.sum("records").alias("records"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        ranges = sorted(stats_df.collect())
        target_bytes = sum(row.bytes for row in ranges) / wanted
        oversized = {
            row.range: row
            for row in ranges
            if row.bytes > MAX_SKEW_FACTOR * target_bytes and row.low != row.high
        }
        if not oversized:
            return splitters, ranges
        next_splitters = set(splitters)
        for index, (text_hash, doc_id) in _sample_quantiles(
            bucketed_df, list(oversized), target_bytes, seed
        ):
            low = oversized[index].low
            high = oversized[index].high
            if low.lot == high.lot:
                next_splitters.add((text_hash, max(doc_id, low.id + 1)))
            else:
                next_splitters.add((max(text_hash, low.lot + 1), MIN_INT64))
        splitters = sorted(next_splitters)


def _sample_quantiles(
    bucketed_df: DataFrame, range_ids: list[int], target_bytes: float, seed: int
) -> Iterator[tuple[int, Key]]:
    """Yield (range, key) at every `target_bytes` of a size-weighted sample of the given ranges.

    Each key is sampled with probability proportional to its size and weighted to account for the
    unsampled bytes. The sample has at most about `SAMPLES_PER_RANGE` keys per target range.
    """
    stride = target_bytes / SAMPLES_PER_RANGE
    uniform = F.pmod(F.xxhash64("key", F.lit(seed)), 2**52) / 2**52
    sampled_df = bucketed_df.filter(uniform * stride < F.col("size")).select(
        "range", "key", "size"
    )
    sample = sampled_df.filter(
        F.array_contains(array_literal(range_ids, "int"), F.col("range"))
    ).collect()
    running_bytes: Counter[int] = Counter()
    for index, key, size in sorted(sample):
        quantiles, running_bytes[index] = divmod(
            running_bytes[index] + max(size, stride), target_bytes
        )
        if quantiles:
            yield index, key


def _range_index(splitters: list[Key]) -> Column:
    """Count the splitters less than or equal to `key`, using binary search."""
    if not splitters:
        return F.lit(0)
    values = [{"lot": text_hash, "id": doc_id} for text_hash, doc_id in splitters]
    bounds = array_literal(values, "struct<lot: long, id: long>")
    steps = [1 << power for power in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at(bounds, index + step) <= F.col("key")
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _assign_ranges_to_shards(
    ranges: list[Row], num_ranges: int, num_shards: int
) -> list[dict | None]:
    """Map each range to the shard containing its byte midpoint and its first slot in that shard."""
    assignments: list[dict | None] = [None] * num_ranges
    total_bytes = sum(row.bytes for row in ranges)
    running_bytes = 0
    next_slot = Counter()
    for row in ranges:
        shard = (2 * running_bytes + row.bytes) * num_shards // (2 * total_bytes)
        assignments[row.range] = {"shard": shard, "first_slot": next_slot[shard]}
        running_bytes += row.bytes
        next_slot[shard] += row.records
    return assignments
