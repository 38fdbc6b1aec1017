"""Lossless prefilter for duplicate word windows, using winnowing (Schleimer et al., 2003).

A window's anchor (its fingerprint) is the minimum hash of its word n-grams. Identical windows have
the same anchor, so a window whose anchor is selected at only one position in the corpus has no
duplicates. Adjacent windows usually share an anchor, which makes anchors much cheaper to count.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.kernels import (
    Words,
    clean_text,
    map_texts,
    lengths_to_segment_ids,
    concat_ranges,
    iter_row_slices,
)
from mostrador.llm.spans import DOCUMENT_KEYS
from mostrador.operators.joins import join_group_aggregates
from mostrador.operators.tasks import map_batches
from mostrador.session import stage

ANCHOR_FRACTION = 0.4
ANCHOR_RUN_SCHEMA = "start int, end int, anchor long"


def find_candidate_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return spans of word positions covering the start of every window that occurs more than once."""
    runs = _stage_anchor_runs(texts, window_size, DOCUMENT_KEYS)
    repeated = (
        runs.groupBy("anchor").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    return join_group_aggregates(
        runs, repeated, "anchor", spread=["doc_id", "start"]
    ).drop("anchor", "n_rows")


def find_cross_batch_candidate_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return spans per `passage` covering the start of every window also found in another `batch`."""
    runs = _stage_anchor_runs(texts, window_size, ["passage", "batch"])
    anchor_stats = runs.groupBy("anchor").agg(
        F.count("*").alias("n_rows"),
        (F.min("batch") < F.max("batch")).alias("is_shared"),
    )
    shared_runs = join_group_aggregates(
        runs, anchor_stats.filter("is_shared"), "anchor", spread=["passage", "start"]
    )
    return shared_runs.select("passage", "start", "end")


def min_anchor(text: Column | str, window_size: int) -> Column:
    """Return a text's minimum anchor. Texts that share more windows are more likely to match on it."""

    def compute_min_anchors(texts: pa.Array) -> pa.Array:
        text_indices, _, _, anchors = _find_anchor_runs(Words.of(texts), window_size)
        min_anchors = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_anchors, text_indices, anchors)
        return pa.array(min_anchors)

    return map_texts(text, compute_min_anchors, "long")


def _stage_anchor_runs(
    texts: DataFrame, window_size: int, keys: Sequence[str]
) -> DataFrame:
    """Stage one row per run of consecutive windows sharing an anchor, with its text's `keys`."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "text"):
            text_indices, *run_columns = _find_anchor_runs(
                Words.of(batch["text"].cast(pa.string())), window_size
            )
            key_columns = batch.select(keys).take(text_indices).columns
            yield pa.record_batch(
                [*key_columns, *run_columns], [*keys, "start", "end", "anchor"]
            )

    schema = f"{texts.select(*keys).schema.toDDL()}, {ANCHOR_RUN_SCHEMA}"
    return stage(
        map_batches(
            texts.select(*keys, clean_text("text").alias("text")), extract_runs, schema
        )
    )


def _find_anchor_runs(words: Words, window_size: int) -> list[np.ndarray]:
    """Return the text index, start, end and anchor of each run of windows sharing an anchor position."""
    ngram_size = max(1, round(window_size * ANCHOR_FRACTION))
    hashes = words.window_hashes(ngram_size)

    # Pack the position into each key's low 32 bits so ties on the hash bits go to the leftmost n-gram.
    position_bits = np.uint64(32)
    min_keys = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step

    window_counts = np.maximum(words.counts() - window_size + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    anchor_positions = min_keys[window_starts].astype(np.uint32).astype(np.int64)
    run_offsets = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    text_indices = lengths_to_segment_ids(window_counts)[run_offsets]
    run_starts = window_starts[run_offsets] - words.offsets[text_indices]
    run_ends = run_starts + np.diff(run_offsets, append=len(window_starts))
    anchors = hashes[anchor_positions[run_offsets]].view(np.int64)
    return [
        text_indices,
        run_starts.astype(np.int32),
        run_ends.astype(np.int32),
        anchors,
    ]
