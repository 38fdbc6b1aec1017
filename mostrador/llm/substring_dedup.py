"""Exact substring deduplication within and across documents, keeping the first occurrence.

Most suffixes of a corpus are shallow leaves in its suffix tree, so a prefilter drops them without
missing any duplicates. Identical passages are inserted into the tree only once. The tree's deep
nodes identify duplicate windows, and consecutive windows are merged into maximal repeats.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.anchors import find_candidate_spans
from mostrador.llm.kernels import clean_text, limit_arrow_batch_size
from mostrador.llm.rows import unwrap_rows
from mostrador.llm.spans import (
    DOCUMENT_KEYS,
    POSITION_KEYS,
    group_spans,
    merge_spans,
    get_versioned_texts,
    with_spans,
    remove_spans,
)
from mostrador.llm.suffix_trees import (
    SUFFIXES_PER_GROUP,
    find_duplicate_windows,
    flag_first_occurrence,
)
from mostrador.session import stage, stage_final_result

WINDOW_WORDS = 20


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Remove `find_duplicate_spans` matches from `text` and add their word count as `n_removed`.

    Each word is removed with its trailing whitespace. The remaining text keeps its formatting, or
    becomes empty if no words remain. Null texts, texts shorter than the window, and rows with a
    null id are unchanged. Rows with the same id and text count as one document and get the same
    result. All rows and other columns are preserved; an existing `n_removed` is overwritten.
    """
    annotated_df = with_spans(docs, find_duplicate_spans(docs, window, group_suffixes))
    text, spans = F.col("row.text"), F.col("spans")
    words = F.regexp_extract_all(text, F.lit(r"\s*+\S++\s*+"), 0)
    deduped_text = F.array_join(remove_spans(words, spans), "")
    return unwrap_rows(
        annotated_df,
        text=F.when(F.isnull(spans), text).otherwise(deduped_text),
        n_removed=F.col("covered"),
    )


def find_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return the maximal word spans covered by windows that also occur at an earlier position.

    A window is `window` consecutive words of one document, matched exactly against the original
    input. Each task holds a subtree of about `group_suffixes` suffixes at a time.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    texts = get_versioned_texts(docs)
    limit_arrow_batch_size(spark)

    def build_candidate_passages() -> DataFrame:
        starts = stage_final_result(
            spark, lambda: merge_spans(find_candidate_spans(texts, window))
        )
        flagged_df = flag_first_occurrence(
            stage(_extract_passages(texts, starts, window))
        )
        return flagged_df.withColumn("words", F.when(F.col("earliest"), F.col("words")))

    def compute_spans() -> DataFrame:
        passages = stage_final_result(spark, build_candidate_passages)
        # Cap each wave's shuffle at the corpus size, regardless of the duplication rate.
        corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        windows = find_duplicate_windows(
            passages.filter("earliest"), window, group_suffixes, corpus_bytes
        )
        return merge_spans(
            windows.union(passages.filter("NOT earliest").select(*POSITION_KEYS, "end"))
        )

    return stage_final_result(spark, compute_spans)


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse whitespace to single spaces. Null becomes an empty string."""
    irregular_whitespace = r"\s(?:\s+|(?<! ))"
    return F.trim(F.regexp_replace(clean_text(text), irregular_whitespace, " "))


def _extract_passages(texts: DataFrame, starts: DataFrame, window: int) -> DataFrame:
    """Extract the words covered by windows starting in each span of `starts`, once per document."""
    end = F.col("end") + window - 1
    words = F.slice("words", F.col("start") + 1, end - F.col("start"))
    return (
        texts.join(group_spans(starts), DOCUMENT_KEYS)
        .select(
            *DOCUMENT_KEYS,
            "spans",
            F.split(normalize_whitespace("text"), " ").alias("words")
        )
        .select(*DOCUMENT_KEYS, "words", F.inline("spans"))
        .select(
            *POSITION_KEYS,
            end.alias("end"),
            F.concat_ws(" ", words, F.lit("")).alias("words")
        )
        .distinct()
    )
