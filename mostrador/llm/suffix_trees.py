"""Word-level suffix tree, partitioned by prefix into subtrees that fit in memory.

Based on Tata, Hankins and Patel, "Practical suffix tree construction" (2004), and Mansour et al.,
"ERa" (2011). A prefix is extended while it is hot, meaning that too many suffixes start with it.
The suffixes of several prefixes form a group, whose subtree is built top-down by one task. The tree
is truncated at the window length, so an internal node at that depth is a repeated window.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.anchors import min_anchor, find_cross_batch_candidate_spans
from mostrador.llm.kernels import (
    binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    get_string_buffers,
    iter_row_slices,
    hash_strings,
)
from mostrador.llm.spans import DOCUMENT_KEYS, POSITION_KEYS, group_spans, merge_spans
from mostrador.operators.joins import join_group_aggregates
from mostrador.operators.tasks import map_batches
from mostrador.session import (
    shuffle_partitions,
    stage,
    stage_measured,
    stage_final_result,
)

SUFFIXES_PER_GROUP = 100_000
MIN_GROUP_SIZE = 2000

# A prefix is hot above this fraction of the group size, which keeps hashed groups balanced.
MAX_PREFIX_FRACTION = 0.25

# Caps the hot prefix hashes sent to every task at 8 MB per prefix length. A corpus whose candidate
# suffixes could fill more prefixes than this gets larger groups.
MAX_HOT_PREFIXES = 1_000_000

SUFFIXES_PER_BATCH = 20_000
POSITION_SORT_KEYS = [(name, "ascending") for name in POSITION_KEYS]
POSITION_SCHEMA = "doc_id long, version int, start int"
PASSAGE_SCHEMA = f"{POSITION_SCHEMA}, end int, words string"

# Hot prefix hashes, keyed by prefix length in words.
HotPrefixes = dict[int, np.ndarray]


class Subtree(NamedTuple):
    """The `parents` and word `depths` of the internal nodes (root first), plus `leaf_parents`."""

    parents: np.ndarray
    depths: np.ndarray
    leaf_parents: np.ndarray

    def later_leaves(self, min_depth: int) -> np.ndarray:
        """Return a mask of all but the first leaf of each node at least `min_depth` deep."""
        leaves = np.arange(len(self.leaf_parents))
        first_leaves = np.full(len(self.depths), len(leaves))
        np.minimum.at(first_leaves, self.leaf_parents, leaves)
        return (self.depths[self.leaf_parents] >= min_depth) & (
            first_leaves[self.leaf_parents] < leaves
        )


def build_subtree(suffixes: np.ndarray) -> Subtree:
    """Build a compressed trie from the rows of a word code matrix, one level at a time.

    The suffixes under each node are grouped by their next word. A singleton becomes a leaf, and a
    larger group becomes a child node whose depth is the group's longest common prefix length.
    """
    (num_suffixes, length), vocab_size = (
        suffixes.shape,
        int(suffixes.max(initial=0)) + 1,
    )
    parents, depths, sample_rows = (
        np.zeros(num_suffixes + 1, np.int64) for _ in range(3)
    )
    leaf_parents = np.zeros(num_suffixes, np.int64)
    rows = np.arange(num_suffixes)
    num_nodes = 1
    while len(rows):
        edge_keys = (
            leaf_parents[rows] * vocab_size + suffixes[rows, depths[leaf_parents[rows]]]
        )
        edges = pa.array(edge_keys).dictionary_encode().indices.to_numpy()
        is_branch = np.bincount(edges) > 1
        rows = rows[is_branch[edges]]
        edges = edges[is_branch[edges]]
        children = num_nodes + lengths_to_offsets(is_branch)[edges]
        parents[children], depths[children], sample_rows[children] = (
            leaf_parents[rows],
            length,
            rows,
        )
        leaf_parents[rows], num_nodes = children, num_nodes + is_branch.sum()

        # Suffixes in a group share their first word, so an argmax of 0 means no mismatch.
        first_mismatch = (
            suffixes.take(rows, 0) != suffixes.take(sample_rows[children], 0)
        ).argmax(1)
        np.minimum.at(
            depths, children, np.where(first_mismatch, first_mismatch, length)
        )
        rows = rows[depths[children] < length]
    return Subtree(parents[:num_nodes], depths[:num_nodes], leaf_parents)


def find_duplicate_windows(
    passages: DataFrame, window: int, group_suffixes: int, wave_bytes: int
) -> DataFrame:
    """Return spans covering exactly the windows in `passages` that duplicate an earlier window.

    A passage is a span and its `words`: at least `window` words, each followed by one space. No
    window may belong to two passages. Each suffix is shuffled with a full window of words, so
    batches of similar passages are first deduplicated locally, and only windows that may occur in
    another batch are shuffled. The resulting suffix groups are processed in waves, each of which
    shuffles about `wave_bytes` of text.
    """
    spark = passages.sparkSession
    is_candidate = F.isnotnull("words")
    length = F.col("end") - F.col("start")
    deduped_df = stage_final_result(
        spark, partial(_deduplicate_within_batches, passages, window)
    )
    passages, metrics = stage_measured(
        _trim_to_cross_batch_candidates(deduped_df.filter(is_candidate), window),
        suffixes=F.sum(length - window + 1),
        size=F.sum(F.octet_length("words") / length * window * (length - window + 1)),
    )
    num_suffixes = metrics["suffixes"] or 1
    num_partitions = shuffle_partitions(spark)
    group_size = min(
        group_suffixes, max(num_suffixes // (4 * num_partitions), MIN_GROUP_SIZE)
    )
    limit = ceil(max(group_size * MAX_PREFIX_FRACTION, num_suffixes / MAX_HOT_PREFIXES))
    hot_prefixes = overfull_prefixes(passages, window, limit)
    num_groups = ceil(num_suffixes / group_size)
    num_waves = min(
        ceil((metrics["size"] or 1) / wave_bytes), ceil(num_groups / num_partitions)
    )

    def get_group_suffixes(wanted: range) -> DataFrame:
        route_fn = partial(
            _route_windows, overfull=hot_prefixes, groups=num_groups, wanted=wanted
        )
        return _map_suffixes(
            passages, window, route_fn, f"{POSITION_SCHEMA}, words string, group long"
        )

    def find_group_duplicates(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(group, POSITION_SORT_KEYS).to_numpy()
        data, word_offsets, _ = _compute_word_offsets(group["words"].combine_chunks())
        codes = binary_array(data, word_offsets).dictionary_encode().indices.to_numpy()
        is_duplicate = build_subtree(codes.reshape(-1, window)[order]).later_leaves(
            window
        )
        return group.select(POSITION_KEYS).take(order[is_duplicate])

    waves = (
        get_group_suffixes(range(wave, num_groups, num_waves)).groupBy("group")
        for wave in range(num_waves)
    )
    duplicate_dfs = [
        stage(wave.applyInArrow(find_group_duplicates, POSITION_SCHEMA))
        for wave in waves
    ]
    if window in hot_prefixes:
        # A hot prefix of full window length is already a repeated window, so it needs no subtree.
        hot_windows_df = flag_first_occurrence(
            stage(get_group_suffixes(range(num_groups, num_groups + 1)))
        )
        duplicate_dfs.append(
            hot_windows_df.filter("NOT earliest").select(*POSITION_KEYS)
        )
    windows = reduce(DataFrame.union, duplicate_dfs).withColumn(
        "end", F.col("start") + window
    )
    return windows.union(deduped_df.filter(~is_candidate).select(*POSITION_KEYS, "end"))


def overfull_prefixes(passages: DataFrame, window: int, limit: int) -> HotPrefixes:
    """Find the hot prefixes of 1, 2, 4, ... words: those shared by more than `limit` suffixes.

    Runs one pass per prefix length, counting only the suffixes whose shorter prefix was hot.
    """
    hot_prefixes: HotPrefixes = {}
    while window not in hot_prefixes:
        count_fn = partial(_count_prefixes, overfull=dict(hot_prefixes))
        counts = _map_suffixes(passages, window, count_fn, "prefix long, suffixes long")
        totals = counts.groupBy("prefix").agg(F.sum("suffixes").alias("suffixes"))
        hot_hashes = (
            totals.filter(F.col("suffixes") > limit).toArrow()["prefix"].to_numpy()
        )
        if not len(hot_hashes):
            break
        hot_prefixes[_next_prefix_length(hot_prefixes, window)] = np.sort(hot_hashes)
    return hot_prefixes


def flag_first_occurrence(rows: DataFrame) -> DataFrame:
    """Add an `earliest` flag marking the first position among rows with the same `words`."""
    hashed_df = rows.withColumn("digest", F.unhex(F.sha2("words", 256)))
    position = F.struct(*POSITION_KEYS)
    first_positions_df = hashed_df.groupBy("digest").agg(
        F.count("*").alias("n_rows"), F.min(position).alias("first")
    )
    joined_df = join_group_aggregates(
        hashed_df, first_positions_df, "digest", spread=POSITION_KEYS
    )
    return joined_df.select(
        *rows.columns, (position == F.col("first")).alias("earliest")
    )


def _deduplicate_within_batches(passages: DataFrame, window: int) -> DataFrame:
    """Apply `_drop_local_duplicates` to each batch, adding `passage` and `batch` ids.

    Sorting by minimum anchor co-locates similar passages in a batch, and the secondary sort by
    position spreads a hot anchor across tasks. Batch assignment does not affect the final result.
    """
    anchored_df = passages.select(
        *POSITION_KEYS, "words", min_anchor("words", window).alias("anchor")
    )
    # Stage the input because a sort reads it twice, first to sample the range boundaries.
    sorted_df = stage(anchored_df).orderBy("anchor", *POSITION_KEYS)
    numbered_df = sorted_df.withColumn("number", F.monotonically_increasing_id())
    schema = f"{PASSAGE_SCHEMA}, batch long"
    deduped_df = _map_suffixes(
        numbered_df, window, _drop_local_duplicates, schema, "number"
    )
    return deduped_df.withColumn("passage", F.monotonically_increasing_id())


def _trim_to_cross_batch_candidates(passages: DataFrame, window: int) -> DataFrame:
    """Trim locally deduplicated passages to the windows that may also occur in another batch."""
    texts = passages.withColumnRenamed("words", "text")
    key_cols = ["passage"]
    starts = stage_final_result(
        passages.sparkSession,
        lambda: merge_spans(find_cross_batch_candidate_spans(texts, window), key_cols),
    )
    start_offset = F.col("span.start")
    end_offset = F.col("span.end") + window - 1
    words = F.slice("words", start_offset + 1, end_offset - start_offset)
    return (
        passages.join(group_spans(starts, key_cols), key_cols)
        .select(*POSITION_KEYS, "spans", F.split("words", " ").alias("words"))
        .select(*POSITION_KEYS, "words", F.explode("spans").alias("span"))
        .select(
            *DOCUMENT_KEYS,
            (F.col("start") + start_offset).alias("start"),
            (F.col("start") + end_offset).alias("end"),
            F.concat_ws(" ", words, F.lit("")).alias("words"),
        )
    )


class _Suffixes:
    """The suffixes of at least `window` words in a batch of passages, sorted by position."""

    def __init__(self, passages: pa.RecordBatch, window: int):
        self.passages = passages.sort_by(POSITION_SORT_KEYS)
        self.window = window
        self.data, self.bounds, passage_starts = _compute_word_offsets(
            self.passages["words"]
        )
        counts = np.diff(passage_starts) - window + 1
        self.owners = lengths_to_segment_ids(counts)
        self.skipped = concat_ranges(0, counts)
        self.starts = passage_starts[self.owners] + self.skipped
        words = binary_array(self.data, self.bounds).dictionary_encode()
        self.vocabulary = words.dictionary
        self.codes = words.indices.to_numpy()

    def prefixes(self, overfull: HotPrefixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash and the indices of those hot at every known length."""
        word_hashes = hash_strings(self.vocabulary)[self.codes]
        prefixes = np.zeros(len(self.starts), np.uint64)
        active = np.arange(len(self.starts))
        for length in range(1, _next_prefix_length(overfull, self.window) + 1):
            prefixes[active] = mix64(
                prefixes[active] ^ word_hashes[self.starts[active] + length - 1]
            )
            if length in overfull:
                active = active[
                    _isin_sorted(prefixes[active].view(np.int64), overfull[length])
                ]
        return prefixes.view(np.int64), active

    def cut(self, indices: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
        """Return the suffixes at `indices` as passages truncated to `lengths` words."""
        data = self.data.tobytes()
        first_words = self.starts[indices]
        byte_ranges = zip(
            self.bounds[first_words].tolist(),
            self.bounds[first_words + lengths].tolist(),
        )
        text = pa.array(
            [data[begin:end] for begin, end in byte_ranges], pa.binary()
        ).view(pa.string())
        positions = self.passages.select(POSITION_KEYS).take(self.owners[indices])
        start = (positions["start"].to_numpy() + self.skipped[indices]).astype(np.int32)
        columns = [
            *positions.select(DOCUMENT_KEYS).columns,
            start,
            start + lengths.astype(np.int32),
            text,
        ]
        return pa.record_batch(columns, [*POSITION_KEYS, "end", "words"])


def _compute_word_offsets(
    passages: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte buffer, the words' byte offsets, and each passage's first word index."""
    data, offsets = get_string_buffers(passages.cast(pa.string()))
    word_offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    return data, word_offsets, np.searchsorted(word_offsets, offsets)


def _map_suffixes(
    passages: DataFrame,
    window: int,
    map_fn: Callable[[_Suffixes], Iterable[pa.RecordBatch]],
    schema: str,
    *columns: str,
) -> DataFrame:
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches, "words"):
            yield from map_fn(_Suffixes(rows, window))

    return map_batches(
        passages.select(*POSITION_KEYS, "words", *columns), kernel, schema
    )


def _drop_local_duplicates(suffixes: _Suffixes) -> Iterator[pa.RecordBatch]:
    """Split passages into runs of windows and set `words` to null for within-batch duplicates.

    The `batch` id is the `number` of the batch's first passage.
    """
    window = suffixes.window
    matrix = sliding_window_view(suffixes.codes, window)[suffixes.starts]
    is_duplicate = build_subtree(matrix).later_leaves(window)
    run_starts = np.flatnonzero(np.diff(2 * suffixes.owners + is_duplicate, prepend=-1))
    runs = suffixes.cut(
        run_starts, np.diff(run_starts, append=len(is_duplicate)) + window - 1
    )
    words = pc.if_else(is_duplicate[run_starts], None, runs["words"])
    batch_ids = pa.repeat(suffixes.passages["number"][0], len(runs))
    yield runs.drop_columns("words").append_column("words", words).append_column(
        "batch", batch_ids
    )


def _count_prefixes(
    suffixes: _Suffixes, overfull: HotPrefixes
) -> Iterator[pa.RecordBatch]:
    prefixes, hot_indices = suffixes.prefixes(overfull)
    prefix_counts = np.unique(prefixes[hot_indices], return_counts=True)
    yield pa.record_batch(list(prefix_counts), ["prefix", "suffixes"])


def _route_windows(
    suffixes: _Suffixes, overfull: HotPrefixes, groups: int, wanted: range
) -> Iterator[pa.RecordBatch]:
    """Yield the windows assigned to the `wanted` groups. Hot windows go to one extra group."""
    prefixes, hot_indices = suffixes.prefixes(overfull)
    group_ids = prefixes % groups
    if suffixes.window in overfull:
        group_ids[hot_indices] = groups
    in_range = (wanted.start <= group_ids) & (group_ids < wanted.stop)
    selected = np.flatnonzero(
        in_range & ((group_ids - wanted.start) % wanted.step == 0)
    )
    for offset in range(0, len(selected), SUFFIXES_PER_BATCH):
        indices = selected[offset : offset + SUFFIXES_PER_BATCH]
        windows = suffixes.cut(indices, np.full(len(indices), suffixes.window))
        yield windows.drop_columns("end").append_column(
            "group", pa.array(group_ids[indices])
        )


def _next_prefix_length(overfull: HotPrefixes, window: int) -> int:
    return min(2 ** len(overfull), window)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
