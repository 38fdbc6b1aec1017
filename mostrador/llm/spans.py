"""Utilities for locating, merging and removing spans of lines or words in documents.

A span is a 0-based, half-open interval [`start`, `end`). Its document is identified by `doc_id` and
`version`, a hash of the text that distinguishes different texts with the same id.
Positions are ordered by id, then version, then start.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.rows import hint_shuffle_hash, wrap_rows

DOCUMENT_KEYS = ["doc_id", "version"]
POSITION_KEYS = [*DOCUMENT_KEYS, "start"]


def get_versioned_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `version` and `text` for rows with a non-null id and text."""
    valid_df = docs.filter(F.isnotnull("doc_id") & F.isnotnull("text"))
    return valid_df.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )


def merge_spans(spans: DataFrame, key_cols: Sequence[str] = DOCUMENT_KEYS) -> DataFrame:
    """Merge overlapping or adjacent spans within each `key_cols` group."""
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    running_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("opens", merged_start)
        .select(*key_cols, F.max("opens").over(running_window).alias("start"), "end")
        .groupBy(*key_cols, "start")
        .agg(F.max("end").alias("end"))
    )


def group_spans(spans: DataFrame, key_cols: Sequence[str] = DOCUMENT_KEYS) -> DataFrame:
    """Collect a sorted `spans` array per key, bounded in size by the key's line or word count."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return hint_shuffle_hash(spans.groupBy(*key_cols).agg(sorted_spans.alias("spans")))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Apply `wrap_rows` and add each document's `spans` (null if none) and `covered` item count."""
    wrapped_df = wrap_rows(
        docs, doc_id=F.col("doc_id").cast("long"), version=F.hash("text")
    )
    covered = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span.end - span.start
    )
    joined_df = wrapped_df.join(group_spans(spans), DOCUMENT_KEYS, "left")
    return joined_df.withColumn("covered", F.coalesce(covered, F.lit(0)).cast("long"))


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements covered by `spans`, which must be sorted and disjoint."""

    def slice_gaps(array: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.size(array))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
        )

    # Bind `items` to a lambda argument so it is evaluated once rather than once per span.
    return F.flatten(F.transform(F.array(items), slice_gaps)[0])
