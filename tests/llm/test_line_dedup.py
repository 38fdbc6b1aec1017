"""Tests for the suffix array and line deduplication against pure-Python implementations."""

import random
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from mostrador.llm.line_dedup import remove_repeated_lines
from mostrador.llm.queries import read_corpus_table, deduplicated_lines
from mostrador.llm.suffix_array import find_lcp_intervals, build_suffix_array
from mostrador.session import stage
from tests.compare import sorted_tuples
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    read_sample_column,
    words,
)
from tests.made_up import make_df


def reference_line_dedup(texts: list[str | None], min_lines: int) -> list[tuple]:
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        for window in zip(*(nonblank_indices[shift:] for shift in range(min_lines))):
            content = tuple(lines[i] for i in window)
            removed.update(window if content in seen else ())
            seen.add(content)
        for adjacent_pair in filter(
            removed.issuperset, zip(nonblank_indices, nonblank_indices[1:])
        ):
            removed.update(range(*adjacent_pair))
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((deduplicated_text if removed else text, len(removed)))
    return results


def test_suffix_ranks_lcp_and_intervals_match_reference(spark):
    rng = random.Random(0)
    sequences = [rng.choices([-5, 1, 1], k=rng.randint(1, 13)) for _ in range(50)]
    sequences += [[1] * 16, *sequences[:9], *[[7, 8, 9]] * 300]
    df = make_df(
        spark, "sequence long, symbols array<long>", list(enumerate(sequences))
    )
    suffix_array = stage(build_suffix_array(df))
    actual = sorted_tuples(suffix_array.select("rank", "lcp", "sequence", "offset"))
    suffixes = sorted(seq[offset:] for seq in sequences for offset in range(len(seq)))
    assert [sequences[seq_id][offset:] for *_, seq_id, offset in actual] == suffixes
    lcp_lengths = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert [row[:2] for row in actual] == list(enumerate(lcp_lengths, 1))

    prefixes = [suffix[:3] for suffix in suffixes]
    assert sorted_tuples(
        find_lcp_intervals(suffix_array, 3).select("rank", "interval")
    ) == [
        (rank, prefixes.index(prefix) + 1)
        for rank, prefix in enumerate(prefixes, 1)
        if len(prefix) == 3 and prefixes.count(prefix) > 1
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_handles_edge_case_long_and_heavily_duplicated_documents(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "a ", "é\r", "", " "]
    texts = [
        "\n".join(rng.choices([*lines, f"own {doc_id}"], k=8)) for doc_id in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["x\ny\n\nz"] * 250,
        "\n".join([*map(str, range(50_000)), *"xyz"]),
    ]
    rows = list(enumerate(texts))
    expected = reference_line_dedup(texts, min_lines)
    docs = documents(
        spark, [*rows, rows[0], rows[399], (None, "x\ny\nz")], clashing=True
    )
    result = remove_repeated_lines(docs.withColumn("n_removed", F.lit(-1)), min_lines)
    assert Counter(sorted_tuples(result)) == Counter(
        (doc_id, text, *CONFLICTING_COLUMN_NAMES, n_removed)
        for doc_id, (text, n_removed) in [
            *enumerate(expected),
            (0, expected[0]),
            (399, expected[399]),
            (None, ("x\ny\nz", 0)),
        ]
    )


@pytest.mark.parametrize(
    ("rows", "removed"), [([], []), ([(1, "a\nb\nc"), (1, "d\na\nb")], [0, 2])]
)
def test_handles_empty_input_and_duplicate_doc_ids(spark, rows, removed):
    result = remove_repeated_lines(documents(spark, rows))
    assert sorted(row.n_removed for row in result.collect()) == removed


def test_removes_duplicate_line_and_keeps_first_occurrence(spark):
    # This copyright notice is synthetic test data.
    notice = "All rights reserved."
    texts = [f"a\n{notice}\nb", f"c\n{notice}\nd", notice, "e\nf\ne\ng"]
    result = remove_repeated_lines(documents(spark, enumerate(texts)))
    assert sorted_tuples(result) == [
        (0, texts[0], 0),
        (1, "c\nd", 1),
        (2, "", 1),
        (3, "e\nf\ng", 1),
    ]


def test_deduplicated_lines_match_reference_on_sample(spark, sample):
    expected = reference_line_dedup(read_sample_column(sample, "documents", "text"), 1)
    assert [
        row[1:] for row in sorted_tuples(deduplicated_lines(spark, sample))
    ] == expected


def test_two_line_windows_match_reference_on_sample(spark, sample):
    expected = reference_line_dedup(read_sample_column(sample, "documents", "text"), 2)
    docs = read_corpus_table(spark, sample, "documents").select("doc_id", "text")
    assert [
        row[1:] for row in sorted_tuples(remove_repeated_lines(docs, 2))
    ] == expected
