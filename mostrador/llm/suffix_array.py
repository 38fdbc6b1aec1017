"""Generalized suffix array and LCP intervals, using only DataFrame functions.

The array is built by prefix doubling (Manber and Myers, 1993). The longest common prefix (LCP) of
adjacent suffixes is computed following
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
No step collects identical suffixes into a single task, regardless of how many there are.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.operators.joins import join_group_aggregates
from mostrador.operators.ordering import number_rows
from mostrador.session import shuffle_partitions, stage, stage_measured


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Rank all suffixes of `sequences`, whose rows have a unique `sequence` and a `symbols` array.

    Returns `sequence`, 0-based `offset`, 1-based `rank`, and `lcp`, the number of leading symbols
    shared with the previous suffix in rank order. Suffixes never cross sequence boundaries.
    `sequences` is read several times and should be staged.
    """
    sort_keys = [F.col("names"), F.col("sequence"), F.col("offset")]
    ranked_df = number_rows(
        _rank_by_prefix_doubling(sequences), sort_keys
    ).withColumnRenamed("row_no", "rank")
    return _with_lcp(ranked_df, sequences.select("sequence", "symbols"))


def find_lcp_intervals(suffixes: DataFrame, min_length: int) -> DataFrame:
    """Return suffixes that share a `min_length` prefix with another, labelled by LCP interval.

    An interval is a maximal run of ranks sharing such a prefix, identified by its first rank. Each
    subsequent suffix keeps its `lcp`, so their minimum is the interval's common prefix length.
    Ranks are scanned in blocks, a few per partition, and each block's last boundary is broadcast.
    """
    suffixes, metrics = stage_measured(suffixes, last=F.max("rank"))
    block_size = ceil(
        (metrics["last"] or 1) / (4 * shuffle_partitions(suffixes.sparkSession))
    )
    is_boundary = F.col("lcp") < min_length
    blocked_df = suffixes.withColumns(
        {
            "block": F.expr(f"rank div {block_size}"),
            "boundary": F.when(is_boundary, F.col("rank")),
        }
    )
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundaries_df = (
        blocked_df.groupBy("block")
        .agg(
            F.max("boundary").alias("boundary"),
            F.min_by(is_boundary, "rank").alias("opens"),
        )
        .select(
            "block",
            F.max("boundary").over(preceding_blocks).alias("carried"),
            F.lead("opens", 1, True)
            .over(Window.orderBy("block"))
            .alias("next_block_opens"),
        )
    )
    block_window = Window.partitionBy("block").orderBy("rank")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    intervals_df = blocked_df.join(F.broadcast(boundaries_df), "block").withColumns(
        {
            "interval": F.coalesce(F.max("boundary").over(running_window), "carried"),
            "alone": is_boundary
            & F.coalesce(F.lead(is_boundary).over(block_window), "next_block_opens"),
        }
    )
    lcp = F.when(~is_boundary, F.col("lcp")).alias("lcp")
    return intervals_df.filter(~F.col("alone")).select(
        "interval", "rank", "sequence", "offset", lcp
    )


def _rank_by_prefix_doubling(sequences: DataFrame) -> DataFrame:
    """Compute each suffix's `names`: order-preserving ids for its first 1, 2, 4, ... symbols.

    A doubled prefix gets its id by ranking the id pair of its two halves. A sequence drops out
    once the prefix length reaches its own length, so later iterations get progressively cheaper.
    """
    active_df = sequences.select(
        "sequence", "symbols", F.posexplode("symbols").alias("offset", "symbol")
    ).select(
        "sequence",
        "offset",
        F.size("symbols").alias("length"),
        F.get("symbols", F.col("offset") - 1).alias("before"),
        F.array("symbol").alias("names"),
    )
    max_length = sequences.agg(F.max(F.size("symbols"))).first()[0] or 0
    window_spec = Window.partitionBy("sequence").orderBy("offset")
    prefix_id = F.element_at("names", -1)
    finished_dfs, prefix_length = [], 1
    while prefix_length < max_length:
        id_pair = F.struct(
            prefix_id.alias("head"),
            F.lead(prefix_id, prefix_length).over(window_spec).alias("tail"),
        )
        paired_df = stage(active_df.withColumn("halves", id_pair))
        finished_dfs.append(
            paired_df.filter(F.col("length") <= prefix_length).drop("halves")
        )
        active_df = _double_prefix_length(
            paired_df.filter(F.col("length") > prefix_length)
        )
        prefix_length *= 2
    return reduce(DataFrame.unionByName, [*finished_dfs, stage(active_df)])


def _double_prefix_length(paired_df: DataFrame) -> DataFrame:
    prefix_ids_df = (
        paired_df.groupBy("halves")
        .agg(F.count("*").alias("n_rows"))
        .orderBy("halves")
        .withColumn("name", F.monotonically_increasing_id())
    )
    joined_df = join_group_aggregates(
        paired_df, prefix_ids_df, "halves", spread=["sequence"]
    )
    extended_ids = F.array_append("names", F.col("name"))
    return joined_df.withColumn("names", extended_ids).drop("halves", "n_rows", "name")


def _with_lcp(ranked_df: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add `lcp`, comparing symbols only where a match starts and subtracting 1 per later offset.

    The prefix ids shared by adjacent suffixes bound their LCP to within a factor of two, which
    limits the length of the compared slices. The slices contain O(n log n) symbols in total.
    """
    previous_df = ranked_df.select(
        (F.col("rank") + 1).alias("rank"), F.struct("*").alias("previous")
    )
    num_shared_ids = F.coalesce(
        _common_prefix_length(F.col("names"), F.col("previous.names")), F.lit(0)
    )
    adjacent_df = stage(
        ranked_df.join(previous_df, "rank", "left").select(
            "rank",
            "sequence",
            "offset",
            F.col("previous.sequence").alias("other"),
            F.col("previous.offset").alias("other_offset"),
            F.coalesce(F.col("before") == F.col("previous.before"), F.lit(False)).alias(
                "goes_on"
            ),
            (F.pow(2, num_shared_ids) - 1).cast("int").alias("at_most"),
        )
    )
    is_match_start = ~F.col("goes_on") & (F.col("at_most") > 0)
    suffix_pair = F.array(
        F.struct("sequence", "offset"),
        F.struct(
            F.col("other").alias("sequence"), F.col("other_offset").alias("offset")
        ),
    )
    prefix = F.slice("symbols", F.col("offset") + 1, F.col("at_most"))
    irreducible_lcp_df = (
        adjacent_df.filter(is_match_start)
        .select("rank", "at_most", F.inline(suffix_pair))
        .join(sequences, "sequence")
        .groupBy("rank")
        .agg(F.collect_list(prefix).alias("both"))
        .select(
            "rank",
            _common_prefix_length(F.col("both")[0], F.col("both")[1]).alias("lcp"),
        )
    )
    match_end = F.when(~F.col("goes_on"), F.col("offset") + F.coalesce("lcp", F.lit(0)))
    running_window = Window.partitionBy("sequence").orderBy("offset")
    lcp = F.last(match_end, ignorenulls=True).over(running_window) - F.col("offset")
    joined_df = adjacent_df.join(irreducible_lcp_df, "rank", "left")
    return joined_df.select("sequence", "offset", "rank", lcp.alias("lcp"))


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")
