"""Check text statistics against a Python reference and learned rules against held-out labels."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from mostrador.llm.decision_list import Condition, DecisionList, learn_decision_list
from mostrador.llm.quality_rules import apply_rules, learn_rules
from mostrador.llm.queries import (
    read_corpus_table,
    is_held_out,
    rule_verdicts,
    read_training_labels,
)
from tests.compare import sorted_tuples
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_sample_column,
    words,
)
from tests.made_up import make_df

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_figures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_statistics_match_reference_on_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(1)
    parts = ["a", "b", "é#", "<|>", " ", " ", "\n", "\n", "\r", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(250))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(random_words(rng, 300_000)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = documents(spark, rows, clashing=True).withColumn("KEPT", F.lit("replaced"))
    result = apply_rules(docs, DecisionList((), True))
    assert Counter(
        sorted_tuples(result.select("doc_id", *BASE_COLUMNS, ~F.col("kept")))
    ) == Counter(
        (doc_id, *base_figures(text), base_figures(text)[-1]) for doc_id, text in rows
    )
    assert (
        result.columns[2 : 2 + len(CONFLICTING_COLUMN_NAMES)]
        == CONFLICTING_COLUMN_NAMES
    )


def test_report_covers_every_document(spark, sample):
    report = rule_verdicts(spark, sample)
    texts = read_sample_column(sample, "documents", "text")
    rows = sorted_tuples(report.select("doc_id", *BASE_COLUMNS, "kept"))
    assert [row[1:-1] for row in rows] == list(map(base_figures, texts))
    assert not any(failed and kept for *_, failed, kept in rows)


def test_rules_generalize_to_held_out_labels(spark, large_sample):
    docs = read_corpus_table(spark, large_sample, "documents")
    rules = learn_rules(
        docs, read_training_labels(spark, large_sample), max_examples=2000
    )
    held_out = docs.join(
        read_corpus_table(spark, large_sample, "labels").filter(is_held_out()), "doc_id"
    )
    result = apply_rules(held_out, rules).filter("NOT base_failed")
    confusion_matrix = Counter(sorted_tuples(result.select("quality", "kept")))
    assert 0 < len(rules.rules) <= 8
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_recovers_conjunction_and_prunes_noise(spark):
    rng = np.random.default_rng(0)
    x, y, z, noise = rng.random((4, 6000))
    is_low_quality = ((x > 0.7) & (y <= 0.4)) | (z > 0.9)
    train_features = {"x": x[:4000], "y": y[:4000], "z": z[:4000]}
    model = learn_decision_list(
        train_features, (is_low_quality == (noise < 0.03))[:4000]
    )
    held_out = make_df(spark, "x double, y double, z double", list(zip(x, y, z))[4000:])
    predictions = held_out.select(model.verdict(F.struct("x", "y", "z"))).collect()
    assert (np.ravel(predictions) == is_low_quality[4000:]).mean() < 0.02
    assert sum(map(len, model.rules)) <= 16


def test_rejection_reason_is_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("n_words", True, 2), Condition("symbols_per_word", False, 0)),
            (Condition("n_words", True, 1),),
        ),
        True,
    )
    docs = documents(spark, enumerate(["a", "a b c", "a b #"]))
    result = apply_rules(docs, rules, min_words=1)
    assert sorted_tuples(result.select("doc_id", "kept", "rejected_by")) == [
        (0, True, None),
        (1, False, "n_words > 2 AND symbols_per_word <= 0"),
        (2, False, "n_words > 1"),
    ]


def test_learns_no_rules_without_usable_labels(spark):
    labels = make_df(spark, "doc_id long, quality int", [(1, None), (None, 0), (9, 0)])
    for rows in ([], [(1, "some text"), (None, "more")]):
        docs = documents(spark, rows, clashing=True)
        assert (rules := learn_rules(docs, labels)) == DecisionList((), True)
        assert apply_rules(docs, rules).count() == len(rows)
