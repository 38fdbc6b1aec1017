"""The classifier is accurate and calibrated on held-out labels, which never leak into training."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mostrador.llm import word_vectors
from mostrador.llm.network import fit_network, fit_temperature
from mostrador.llm.quality_classifier import train_classifier
from mostrador.llm.queries import read_corpus_table, quality_scores
from tests.compare import assert_same_rows, sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, read_sample_column
from tests.made_up import make_df

LABEL_SCHEMA = "doc_id long, quality int"


def pooled(
    spark, vectors: word_vectors.WordVectors, texts: list[str | None]
) -> np.ndarray:
    table = (
        vectors.pooled(documents(spark, enumerate(texts))).toArrow().sort_by("doc_id")
    )
    return np.stack(table["features"].to_numpy())


def test_held_out_accuracy_and_calibration(spark, large_sample):
    labels = read_corpus_table(spark, large_sample, "labels")
    scores = (
        quality_scores(spark, large_sample).join(labels, "doc_id", "left").toPandas()
    )
    assert len(scores) == read_corpus_table(spark, large_sample, "documents").count()
    assert scores.held_out.eq(
        [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores.doc_id]
    ).all()
    assert (
        scores.score.between(0, 1).all()
        and scores.predicted.eq(scores.score >= 0.7).all()
    )
    held_out = scores[scores.held_out].dropna()
    assert (
        held_out.predicted.eq(held_out.quality).groupby(held_out.quality).mean().min()
        > 0.95
    )
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.01


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    shutil.copyfile(f"{sample}/documents.parquet", tmp_path / "documents.parquet")
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    for label in labels:
        label["quality"] ^= zlib.crc32(b"%d" % label["doc_id"]) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels[::-1]), tmp_path / "labels.parquet")
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, sample).toArrow()
    )


def test_scores_edge_case_rows_and_preserves_columns(spark):
    # The all-caps text is a synthetic low-quality example.
    labelled = [
        (doc_id, "A plain sentence." if doc_id % 2 else "BUY!! BUY!!")
        for doc_id in range(60)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "A plain sentence."),
        labelled[1],
    ]
    docs = documents(
        spark, [*labelled, *edge_cases, (200, "A plain sentence. " * 100_000)], True
    )
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [*((doc_id, doc_id % 2) for doc_id in range(60)), (None, 0), (100, None)],
    )
    classifier = train_classifier(docs, labels)
    scores = dict(sorted_tuples(classifier.scored(docs.select("doc_id", "text"))))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[100] == scores[101] == scores[102] == 0
    assert scores[0] < 0.3 and 0.7 < scores[1] == pytest.approx(scores[None])
    accepted = classifier.accepted(docs)
    assert accepted.columns == docs.columns
    assert accepted.where("doc_id IN (0, 1) OR doc_id IS NULL").count() == 3


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.5), ([(1, "a b"), (2, "c")], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, rows, expected):
    classifier = train_classifier(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, [(1, 1), (2, 1)])
    )
    (score,) = (
        classifier.scored(documents(spark, [(1, "anything")])).select("score").first()
    )
    assert score == pytest.approx(expected)


def test_words_with_same_context_get_same_vector(spark, monkeypatch):
    texts = ["the cat sleeps", "the dog sleeps", "one stone falls", "we see things"]
    vectors = word_vectors.learn_word_vectors(documents(spark, enumerate(texts)))
    word_dims = slice(word_vectors.DIMENSIONS, 2 * word_vectors.DIMENSIONS)
    cat, dog, stone = pooled(spark, vectors, ["Cat", "dog", "stone"])[:, word_dims]
    assert cat @ dog == pytest.approx(1, abs=1e-5) and cat @ stone < 0.5

    baseline = pooled(spark, vectors, [" ".join(texts)])
    monkeypatch.setattr(word_vectors, "POOLED_AT_ONCE", 5)
    assert pooled(spark, vectors, [" ".join(texts)]) == pytest.approx(
        baseline, abs=1e-5
    )


def test_rare_words_in_large_vocabulary_keep_their_own_contexts(spark):
    texts = [f"{('the', 'one')[i % 2]} w{i}" for i in range(60_000)]
    vectors = word_vectors.learn_word_vectors(documents(spark, enumerate(texts)))
    word_dims = slice(word_vectors.DIMENSIONS, 2 * word_vectors.DIMENSIONS)
    embeddings = pooled(spark, vectors, [f"w{i}" for i in range(60_100)])[:, word_dims]
    in_vocab = embeddings[:60_000]
    out_of_vocab = embeddings[60_000:]
    assert (in_vocab[::2] == in_vocab[0]).all() and (
        in_vocab[1::2] == in_vocab[1]
    ).all()
    assert (
        in_vocab[0] @ in_vocab[0] == pytest.approx(1, abs=1e-5)
        and in_vocab[0] @ in_vocab[1] < 0.5
    )
    assert not out_of_vocab.any()


def test_features_are_independent_of_block_size_and_partition_count(
    spark, sample, monkeypatch
):
    texts = [*read_sample_column(sample, "documents", "text")[:200], *EDGE_CASE_TEXTS]
    docs = documents(spark, enumerate(texts))
    baseline = pooled(spark, word_vectors.learn_word_vectors(docs), texts)
    monkeypatch.setattr(word_vectors, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(word_vectors, "shuffle_partitions", lambda _: 3)
    vectors = word_vectors.learn_word_vectors(docs)
    assert (pooled(spark, vectors, texts) == baseline).all()
    assert not pooled(spark, vectors, [None, " "]).any()


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = points.prod(1) > 0
    network = fit_network(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
