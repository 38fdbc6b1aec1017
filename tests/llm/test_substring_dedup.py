"""Check suffix trees and substring deduplication against a sliding-window scan in plain Python."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mostrador.llm import suffix_trees
from mostrador.llm.queries import deduplicated_words
from mostrador.llm.statements import DEDUPLICATED_WORDS_SQL
from mostrador.llm.substring_dedup import remove_repeated_passages, find_duplicate_spans
from mostrador.llm.suffix_trees import PASSAGE_SCHEMA, build_subtree, overfull_prefixes
from tests.compare import assert_same_rows, sorted_tuples
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    random_words,
    words,
)
from tests.made_up import make_df


def reference_substring_dedup(texts: list[str | None], window: int) -> list[list[str]]:
    seen, results = set(), []
    for tokens in map(words, texts):
        removed = set()
        for i, ngram in enumerate(zip(*(tokens[shift:] for shift in range(window)))):
            removed.update(range(i, i + window) if ngram in seen else ())
            seen.add(ngram)
        results.append([word for i, word in enumerate(tokens) if i not in removed])
    return results


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), max_size=30))
def test_internal_nodes_are_common_prefixes_of_adjacent_suffixes(suffixes):
    tree = build_subtree(np.array(suffixes, np.int32).reshape(-1, 4))
    labels = {}
    for suffix, node in zip(suffixes, tree.leaf_parents):
        while node:
            label = suffix[: tree.depths[node]]
            assert labels.setdefault(node, label) == label
            node = tree.parents[node]
    ordered = sorted(suffixes)
    expected = {commonprefix(pair) for pair in zip(ordered, ordered[1:])} - {()}
    assert (
        sorted(labels.values()) == sorted(expected)
        and len(tree.depths) == len(expected) + 1
    )


def test_prefixes_extend_only_until_groups_fit_size_limit(spark):
    texts = [
        *(f"the {n % 3} {n} x" for n in range(90)),
        "a b c d",
        "a c c d",
        *["h o t !"] * 11,
    ]
    passages = make_df(
        spark,
        PASSAGE_SCHEMA,
        [(n, 0, 0, 4, f"{text} ") for n, text in enumerate(texts)],
    )
    oversized = overfull_prefixes(passages, window=4, limit=10)
    assert {length: len(hashes) for length, hashes in oversized.items()} == {
        1: 2,
        2: 4,
        4: 1,
    }
    assert list(overfull_prefixes(passages, window=4, limit=30)) == [1]


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(1, 10**5), (7, 800), (20, 800)]
)
def test_matches_reference_on_edge_case_long_and_skewed_documents(
    spark, window, group_suffixes
):
    rng = random.Random(window)
    hot_passage = random_words(rng, 60)
    long_doc = random_words(rng, 150_000)
    tokenized = [
        rng.choices(["a", "A", "é"], [9, 1, 1], k=rng.randrange(60)) for _ in range(200)
    ]
    tokenized += [
        [f"own{i}", *hot_passage[i % 17 : 60 - i % 19], "end"] for i in range(300)
    ]
    tokenized += [
        long_doc + hot_passage + long_doc[500:900],
        long_doc[-100:],
        *[hot_passage] * 250,
    ]
    separators = [" ", " ", "\n", "\t\r "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choice(separators) + word for word in doc) for doc in tokenized),
    ]
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    result = sorted_tuples(remove_repeated_passages(docs, window, group_suffixes))
    assert [words(text) for _, text, _ in result] == reference_substring_dedup(
        texts, window
    )
    for original, (_, text, num_removed) in zip(texts, result):
        assert num_removed == len(words(original)) - len(words(text))
        assert num_removed or text == original


@pytest.fixture
def grouped_suffixes(monkeypatch) -> list[int]:
    """Record how many suffixes each run shuffles into prefix groups."""
    counts = []

    def spy_overfull_prefixes(passages, window, limit):
        spans = sorted_tuples(passages.select("start", "end"))
        counts.append(sum(end - start - window + 1 for start, end in spans))
        return overfull_prefixes(passages, window, limit)

    monkeypatch.setattr(suffix_trees, "overfull_prefixes", spy_overfull_prefixes)
    return counts


def test_near_duplicates_avoid_per_suffix_shuffle(spark, as_if_large, grouped_suffixes):
    rng = random.Random(1)
    originals = [random_words(rng, 400) for _ in range(40)]
    tokenized = [
        doc[span]
        for span in (slice(None), slice(20, None), slice(-20))
        for doc in originals
    ]
    texts = list(map(" ".join, tokenized))
    result = sorted_tuples(remove_repeated_passages(documents(spark, enumerate(texts))))
    assert [words(text) for _, text, _ in result] == reference_substring_dedup(
        texts, 20
    )
    assert grouped_suffixes[0] < sum(map(len, tokenized)) / 5


def test_finds_cross_batch_duplicates_among_edge_case_rows(
    spark, as_if_large, grouped_suffixes
):
    rng = random.Random(2)
    long_doc = random_words(rng, 3000)
    excerpts = [long_doc[i : i + rng.randrange(15, 90)] for i in range(0, 3000, 25)]
    texts = [*EDGE_CASE_TEXTS, *map(" ".join, [long_doc, *excerpts])]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *enumerate(texts), (None, " ".join(long_doc))]
    result = sorted_tuples(remove_repeated_passages(documents(spark, rows)))
    expected = [
        tokens for tokens in reference_substring_dedup(texts, 20) for _ in range(2)
    ]
    assert [words(text) for _, text, _ in result] == [*expected, long_doc]
    assert grouped_suffixes[0] > len(long_doc)


def test_preserves_whitespace_extra_columns_duplicate_rows_and_null_ids(spark):
    rows = [
        *[(1, "a b c"), (2, " x\na b\tc  y\n\nz")] * 2,
        (3, " a b c\n"),
        (None, "a b c"),
    ]
    result = remove_repeated_passages(documents(spark, rows, clashing=True), window=3)
    expected = [
        *[(1, "a b c", 0)] * 2,
        *[(2, " x\ny\n\nz", 3)] * 2,
        (3, "", 3),
        (None, "a b c", 0),
    ]
    assert sorted_tuples(result) == [
        (doc_id, text, *CONFLICTING_COLUMN_NAMES, num_removed)
        for doc_id, text, num_removed in expected
    ]


@pytest.mark.parametrize(
    ("rows", "spans"), [([], []), ([(1, "x a b c"), (1, "y a b c")], [(1, 4)])]
)
def test_duplicate_spans_for_empty_input_and_texts_sharing_an_id(spark, rows, spans):
    assert (
        sorted_tuples(
            find_duplicate_spans(documents(spark, rows), window=2).select(
                "start", "end"
            )
        )
        == spans
    )


def test_report_matches_reference_sql(spark, sample):
    assert_same_rows(
        deduplicated_words(spark, sample),
        run_corpus_sql(sample, DEDUPLICATED_WORDS_SQL),
    )
