"""Exact frequent itemset counts for baskets of any size.

Pair counts are the product of the sparse basket-by-item matrix with its transpose. Tasks multiply
blocks of it and emit only aggregated counts, never a row per basket and pair. Three optimizations
limit the skew from very large baskets without changing any count:

* Items below the minimum support are pruned from them, since no frequent itemset can contain one.
* A pair with support n occurs in at least one basket besides the n - 1 largest. Those are therefore
  encoded as a bitmask per item instead of being multiplied, and added to the pair counts afterward.
* Any other large basket is split into slices, whose products are distributed across all tasks.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mostrador.functions.measures import zero_if_null
from mostrador.operators.joins import hashed_lookup, skewed_semi_join, lookup
from mostrador.operators.selection import top_rows
from mostrador.operators.tasks import rechunk_batches, map_batches
from mostrador.session import stage, stage_measured

ITEMS_PER_SLICE = 64
BLOCKS_PER_CHUNK = 200_000
CELLS_PER_PRODUCT = 4_000_000
MASK_BITS = 63


class Baskets:
    """Mine frequent itemsets from rows of `basket` and `item`, both non-null `bigint` columns.

    Duplicate rows are ignored. An itemset is frequent if it occurs in at least `min_baskets`
    baskets and in at least the fraction `min_share` of all `count` baskets.
    """

    def __init__(
        self,
        rows: DataFrame,
        min_baskets: int,
        min_share: float = 0.0,
        items_per_slice: int = ITEMS_PER_SLICE,
    ):
        # Basket sizes only affect partitioning, so a cheap approximation is enough.
        approx_size = F.approx_count_distinct("item", rsd=0.25)
        observation = Observation()
        self._large = stage(
            rows.groupBy("basket")
            .agg(F.ceil(approx_size / items_per_slice).alias("slices"))
            .observe(observation, F.count("*").alias("baskets"))
            .filter("slices > 1")
        )
        basket_slices = stage(
            lookup(rows, self._large, "basket")
            .groupBy("basket", F.pmod(F.xxhash64("item"), "slices").alias("slice"))
            .agg(F.collect_set("item").alias("items"))
        )
        self._small = basket_slices.filter("slice IS NULL").select("items")
        self._members = basket_slices.select(
            "basket", "slice", F.explode("items").alias("item")
        )
        self._large_members = self._members.filter("slice IS NOT NULL")
        self.count: int = observation.get["baskets"]
        self._needed = max(
            1, min_baskets, math.ceil(self.count * Fraction(str(min_share)))
        )

    def frequent_pairs(self) -> DataFrame:
        """Return frequent pairs `a` < `b` with supports `baskets`, `baskets_a` and `baskets_b`."""
        num_masked = min(self._needed - 1, MASK_BITS)
        largest = top_rows(
            self._large, num_masked, [F.desc("slices"), "basket"], rank="place"
        )
        basket_bits = largest.selectExpr("basket", "shiftleft(1L, place - 1) AS bit")
        frequent_items = stage(
            lookup(self._members, basket_bits, "basket")
            .groupBy("item")
            .agg(
                F.count("*").alias("baskets"),
                zero_if_null(F.bit_or("bit")).alias("mask"),
            )
            .filter(F.col("baskets") >= self._needed)
        )
        unmasked = lookup(self._large_members, basket_bits, "basket", how="left_anti")
        members = lookup(unmasked, frequent_items, "item", how="left_semi")
        return (
            map_batches(
                self._blocks(members),
                _count_cooccurrences,
                "a long, b long, shared long",
            )
            .groupBy("a", "b")
            .agg(F.sum("shared").alias("shared"))
            .transform(
                lookup,
                frequent_items.toDF("a", "baskets_a", "mask_a"),
                "a",
                how="inner",
            )
            .transform(
                lookup,
                frequent_items.toDF("b", "baskets_b", "mask_b"),
                "b",
                how="inner",
            )
            .withColumn("baskets", F.expr("shared + bit_count(mask_a & mask_b)"))
            .filter(F.col("baskets") >= self._needed)
            .select("a", "b", "baskets", "baskets_a", "baskets_b")
        )

    def frequent_sets(self) -> DataFrame:
        """Return frequent itemsets of two or more ascending `items`, with support in `baskets`.

        Itemsets grow by one item per pass. A basket is represented by the frequent itemsets it
        contains, each with a `tail` of later items that is pruned to those forming a frequent
        extension. A large basket starts with its frequent items only, and their number cannot
        exceed the mean basket size divided by `min_share`.
        """
        pairs = self.frequent_pairs().select(
            F.array("a", "b").alias("items"), "baskets"
        )
        levels = [stage(pairs)]
        paired_items = levels[0].select(F.explode("items").alias("item"))
        large_groups = skewed_semi_join(
            self._large_members, paired_items, "item"
        ).groupBy("basket")
        all_baskets = self._small.union(
            large_groups.agg(F.collect_list("item")).drop("basket")
        )
        candidates = _extend_itemsets(
            all_baskets.filter("size(items) > 2").selectExpr(
                "CAST(array() AS array<bigint>) AS items", "sort_array(items) AS tail"
            )
        )
        while True:
            candidates = stage(
                _extend_itemsets(_prune_candidates(candidates, levels[-1]))
            )
            frequent_itemsets = (
                candidates.select("items", F.explode("tail").alias("item"))
                .groupBy(F.array_append("items", F.col("item")).alias("items"))
                .agg(F.count("*").alias("baskets"))
                .filter(F.col("baskets") >= self._needed)
            )
            level, metrics = stage_measured(frequent_itemsets, sets=F.count("*"))
            levels.append(level)
            # A frequent itemset of size n requires n frequent subsets of size n - 1.
            if metrics["sets"] < len(levels) + 2:
                return reduce(DataFrame.union, levels)

    def _blocks(self, large_members: DataFrame) -> DataFrame:
        """Return the `items` of each block: a small basket, or one or two slices of a large one.

        In a two-slice block, the first `height` items are paired with the rest. Otherwise `height`
        is 0, and each item is paired with those after it. No pair is generated twice.
        """
        slices = large_members.groupBy("basket", "slice").agg(
            F.collect_list("item").alias("rows")
        )
        large_blocks = (
            slices.join(slices.toDF("basket", "other_slice", "columns"), "basket")
            .filter("slice <= other_slice")
            .repartition("basket", "slice", "other_slice")
            .selectExpr(
                "if(slice = other_slice, rows, concat(rows, columns)) AS items",
                "if(slice = other_slice, 0, size(rows)) AS height",
            )
        )
        return large_blocks.union(self._small.selectExpr("items", "0"))


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for the co-occurrence matrix's upper triangle, in bounded chunks."""
    for blocks in rechunk_batches(batches, BLOCKS_PER_CHUNK):
        item_lists = blocks["items"].combine_chunks()
        items = item_lists.flatten().to_numpy()
        sizes = item_lists.value_lengths().to_numpy()
        ends = np.repeat(np.cumsum(sizes), sizes)
        heights = np.repeat(blocks["height"].to_numpy(), sizes)
        indices = np.arange(len(items))
        boundaries = ends - np.repeat(sizes, sizes) + heights
        starts = np.where(
            heights == 0, indices + 1, np.where(indices < boundaries, boundaries, ends)
        )
        chunk_ids = np.cumsum(ends - starts) // CELLS_PER_PRODUCT
        for rows in np.split(indices, np.flatnonzero(np.diff(chunk_ids)) + 1):
            widths = ends[rows] - starts[rows]
            right_idx = np.arange(widths.sum()) + np.repeat(
                ends[rows] - np.cumsum(widths), widths
            )
            left = np.repeat(items[rows], widths)
            right = items[right_idx]
            pairs = pa.table(
                {"a": np.minimum(left, right), "b": np.maximum(left, right)}
            )
            counts = pairs.group_by(["a", "b"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.rename_columns({"count_all": "shared"}).to_batches()


def _prune_candidates(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Prune each candidate's tail to the items that extend it into a `frequent` itemset."""
    prefix = F.expr("slice(items, 1, size(items) - 1)").alias("items")
    suffixes = F.sort_array(F.collect_list(F.element_at("items", -1))).alias("endings")
    joined = hashed_lookup(
        candidates, frequent.groupBy(prefix).agg(suffixes), "items", how="inner"
    )
    return joined.withColumn("tail", F.array_intersect("endings", "tail"))


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each itemset by each tail item except the last; later items form the new tail."""
    exploded = candidates.select(
        "items", "tail", F.posexplode("tail").alias("place", "item")
    )
    return exploded.filter("place < size(tail) - 1").selectExpr(
        "array_append(items, item) AS items",
        "slice(tail, place + 2, size(tail)) AS tail",
    )
