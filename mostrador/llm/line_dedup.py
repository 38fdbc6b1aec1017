"""Line-level deduplication that keeps the first occurrence. Uses DataFrame functions only.

Each document is represented as a sequence of 64-bit hashes of its non-blank lines. A unique line
cannot be part of a duplicate run, so it is dropped and splits the sequence. The LCP intervals of
the suffix array over the remaining sequences identify the duplicate runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.rows import unwrap_rows
from mostrador.llm.spans import (
    DOCUMENT_KEYS,
    merge_spans,
    get_versioned_texts,
    with_spans,
    remove_spans,
)
from mostrador.llm.suffix_array import find_lcp_intervals, build_suffix_array
from mostrador.operators.joins import join_group_aggregates
from mostrador.session import stage, stage_final_result

MIN_LINES = 1


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Remove duplicate line spans from `text` and add the removed line count as `n_removed`.

    Spans come from `find_duplicate_line_spans`. By default a single line counts as a run, so every
    occurrence after the first is removed, regardless of length or frequency. A fully removed text
    becomes empty. Null or empty texts and rows with a null id are unchanged. Rows with the same id
    and text are treated as one document and get the same result. Other columns are preserved,
    except that an existing `n_removed` is overwritten.
    """
    docs_with_spans = with_spans(docs, find_duplicate_line_spans(docs, min_lines))
    text, spans = F.col("row.text"), F.col("spans")
    deduplicated_text = F.array_join(remove_spans(F.split(text, "\n"), spans), "\n")
    return unwrap_rows(
        docs_with_spans,
        text=F.when(F.isnull(spans), text).otherwise(deduplicated_text),
        n_removed=F.col("covered"),
    )


def find_duplicate_line_spans(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Return the maximal line spans covered by runs that also occur earlier in the corpus.

    A run has at least `min_lines` non-blank lines. Blank lines between two covered lines are
    included in the span. Matching is case- and whitespace-sensitive. Runs are detected on the
    original input, so the first occurrence of a line is always kept.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")

    def build_result() -> DataFrame:
        sequences = stage(_build_duplicate_line_sequences(docs, min_lines))
        suffixes = stage(find_lcp_intervals(build_suffix_array(sequences), min_lines))
        position = F.struct("sequence", "offset")
        runs = suffixes.groupBy("interval").agg(
            F.count("*").alias("n_rows"),
            F.min(position).alias("first"),
            F.min("lcp").alias("length"),
        )
        occurrences = join_group_aggregates(suffixes, runs, "interval", spread=["rank"])
        duplicates = occurrences.filter(position > F.col("first"))
        spans = duplicates.selectExpr(
            "sequence", "offset AS start", "offset + length AS end"
        )
        merged_spans = merge_spans(spans, ["sequence"])
        line_numbers = F.col("numbers")
        return merged_spans.join(sequences, "sequence").select(
            *(F.col("sequence")[name].alias(name) for name in DOCUMENT_KEYS),
            line_numbers[F.col("start")].alias("start"),
            (line_numbers[F.col("end") - 1] + 1).alias("end"),
        )

    return stage_final_result(docs.sparkSession, build_result)


def _build_duplicate_line_sequences(docs: DataFrame, min_lines: int) -> DataFrame:
    """Group consecutive non-unique lines into maximal sequences, with their line `numbers`."""
    lines = stage(
        get_versioned_texts(docs)
        .select(
            *DOCUMENT_KEYS, F.posexplode(_non_blank_lines()).alias("position", "line")
        )
        .select(*DOCUMENT_KEYS, "position", "line.*")
    )
    duplicate_counts = (
        lines.groupBy("symbol").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    duplicate_lines = join_group_aggregates(
        lines, duplicate_counts, "symbol", spread=["doc_id", "position"]
    )
    island_id = F.col("position") - F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEYS).orderBy("position")
    )
    return (
        duplicate_lines.select(*lines.columns)
        .distinct()
        .withColumn("stretch", island_id)
        .groupBy(*DOCUMENT_KEYS, "stretch")
        .agg(F.sort_array(F.collect_list(F.struct("number", "symbol"))).alias("lines"))
        .filter(F.size("lines") >= min_lines)
        .select(
            F.struct(*DOCUMENT_KEYS, "stretch").alias("sequence"),
            F.col("lines.symbol").alias("symbols"),
            F.col("lines.number").alias("numbers"),
        )
    )


def _non_blank_lines() -> Column:
    def to_line_struct(line: Column, line_number: Column) -> Column:
        is_non_blank = line.rlike(r"\S")
        return F.when(
            is_non_blank,
            F.struct(line_number.alias("number"), F.xxhash64(line).alias("symbol")),
        )

    return F.array_compact(F.transform(F.split("text", "\n"), to_line_struct))
