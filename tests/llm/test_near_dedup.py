"""The Chosen Path join yields the same clusters as an all-pairs comparison of shingle sets."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mostrador.llm.chosen_paths import descend_trees, compute_num_trees
from mostrador.llm.minhash import minhash_signature
from mostrador.llm.near_dedup import (
    MAX_DEPTH,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from mostrador.llm.queries import document_classes
from mostrador.llm.statements import DOCUMENT_CLASSES_SQL
from tests.compare import assert_same_rows, sorted_tuples
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    run_corpus_sql,
    documents,
    random_words,
    min_node_per_component,
    words,
)


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    tokenized = map(words, texts)
    shingles = [
        {tuple(doc[i : i + 5]) for i in range(max(len(doc) - 4, 1))}
        for doc in tokenized
    ]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingles)), 2)
        if 100 * len(shingles[i] & shingles[j]) >= 80 * len(shingles[i] | shingles[j])
    ]
    cluster_ids = min_node_per_component(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in sorted(cluster_ids.items())
    ]


@pytest.mark.parametrize("leaf_size", [4, 64])
def test_matches_brute_force_on_skewed_clusters_chains_and_threshold_pairs(
    spark, leaf_size
):
    rng = random.Random(leaf_size)

    def mutate(original: list[str], num_edits: int) -> list[str]:
        changes = dict(
            zip(
                rng.sample(range(len(original)), num_edits),
                random_words(rng, num_edits),
            )
        )
        return [changes.get(i, word) for i, word in enumerate(original)]

    hot_base, sparse_base, passage, chain = (
        random_words(rng, count) for count in (150, 100, 40, 300)
    )
    tokenized = [mutate(hot_base, rng.choice([0, 1, 1, 2, 5])) for _ in range(250)]
    tokenized += [mutate(sparse_base, 2) for _ in range(30)]
    tokenized += [passage + random_words(rng, 25) for _ in range(100)]
    tokenized += [chain[i : i + 100] for i in range(0, 200, 8)]
    for prefix_length in [84, 83] * 20:
        tokenized += [full_doc := random_words(rng, 104), full_doc[:prefix_length]]
    texts = [" ".join(doc) for doc in rng.sample(tokenized, len(tokenized))]
    clusters = cluster_near_duplicates(
        documents(spark, enumerate(texts)), leaf_size=leaf_size
    )
    assert sorted_tuples(clusters) == brute_force_clusters(texts)


def test_trees_reach_target_recall_at_max_depth(spark):
    rng = random.Random(0)
    full_docs = [random_words(rng, 100) for _ in range(1000)]
    rows = [
        (doc_id, " ".join(doc[:size]))
        for doc_id, doc in enumerate(full_docs)
        for size in (80, 100)
    ]
    roots = F.sequence(F.lit(1), F.lit(compute_num_trees(0.8, MAX_DEPTH, 0.999))).alias(
        "nodes"
    )
    tokens = minhash_signature("text", 1).tokens.alias("tokens")
    leaves = descend_trees(
        documents(spark, rows).select("doc_id", roots, tokens), 0.8, MAX_DEPTH
    )
    collisions = (
        leaves.groupBy("doc_id", "node").count().filter("count > 1").select("doc_id")
    )
    assert collisions.distinct().count() >= 990


def test_clusters_short_edge_case_and_very_long_texts(spark):
    long_doc = random_words(random.Random(0), 200_000)
    texts = [
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        " ".join(long_doc),
        " ".join(long_doc[9:]),
    ]
    docs = documents(
        spark, [*enumerate(texts), (3, "A b"), (None, "a b")], clashing=True
    )
    assert sorted_tuples(cluster_near_duplicates(docs)) == [
        *((doc_id, 0, doc_id, True) for doc_id in range(3)),
        *[(3, 1, 3, True)] * 2,
        (4, 1, 3, False),
        *((doc_id, 1, doc_id, True) for doc_id in (5, 6, 7)),
        (8, 199_996, 8, True),
        (9, 199_987, 8, False),
        (None, 1, None, True),
    ]


def test_keeps_one_row_per_cluster(spark):
    rows = [(2, "a b"), (1, "A b"), (1, "A b"), (3, None), (None, "a b"), (None, "a b")]
    deduplicated = drop_near_duplicates(documents(spark, rows, clashing=True))
    assert sorted_tuples(deduplicated) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in rows[2:]
    ]


def test_empty_input_yields_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, sample):
    assert_same_rows(
        document_classes(spark, sample), run_corpus_sql(sample, DOCUMENT_CLASSES_SQL)
    )
