"""Document quality classifier: a small neural network over pooled random-indexing word vectors."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.labelled import (
    MAX_EXAMPLES,
    collect_feature_matrix,
    sample_labelled_documents,
)
from mostrador.llm.network import Network, fit_network
from mostrador.llm.rows import hint_shuffle_hash, unwrap_rows, wrap_rows
from mostrador.llm.word_vectors import DIMENSIONS, WordVectors, learn_word_vectors
from mostrador.session import stage, temporary_staging

MIN_SCORE = 0.7


class QualityClassifier(NamedTuple):
    vectors: WordVectors
    network: Network

    def scored(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `score`, the predicted probability that the text is high quality.

        The score uses all words in the text and no other input. Null texts and texts with no
        words score 0. Other columns are handled as in `WordVectors.pooled`.
        """
        network = self.network
        num_features = self.vectors.pooled_width

        def kernel(pooled_vectors: pa.Array) -> pa.Array:
            features = pooled_vectors.flatten().to_numpy().reshape(-1, num_features)
            return pa.array(network.probabilities(features) * features.any(1))

        # Mark the UDF nondeterministic so the optimizer does not evaluate it once per reference.
        score = F.arrow_udf(kernel, "double").asNondeterministic()("features")
        return self.vectors.pooled(docs).withColumn("score", score).drop("features")

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows whose text scores at least `min_score`, unchanged.

        Rows are scored independently, so duplicates, null ids and other columns have no effect.
        """
        join_key = F.xxhash64("doc_id", "text")
        scores = self.scored(docs.select("doc_id", "text", join_key.alias("key")))
        accepted_keys = hint_shuffle_hash(
            scores.filter(F.col("score") >= min_score).select("key")
        )
        return unwrap_rows(
            wrap_rows(docs, key=join_key).join(accepted_keys, "key", "left_semi")
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityClassifier:
    """Train word vectors on all `docs` and the network on at most `max_examples` of them.

    `labels` maps `doc_id` to a `quality` of 1 or 0. The word vectors are a staged table with
    `dimensions` values for each term in the corpus. If either class is missing from the labels,
    all texts with words get the same score: the smoothed positive rate.
    """
    vectors = learn_word_vectors(docs, dimensions)
    with temporary_staging():
        pooled_sample = vectors.pooled(
            stage(sample_labelled_documents(docs, labels, max_examples))
        )
        features, targets = collect_feature_matrix(pooled_sample, vectors.pooled_width)
    return QualityClassifier(vectors, fit_network(features, targets))
