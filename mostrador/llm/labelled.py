"""Bounded sampling of labelled documents for training the quality models."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 20_000


def collect_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    features: Column,
    num_features: int,
    max_examples: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and boolean labels for at most `max_examples` labelled documents.

    `labels` has `doc_id` and `quality` (1 for good, 0 for poor). Other values and ids missing from
    `docs` are ignored; conflicting labels resolve to 0. `features` is an array of `num_features`
    numbers computed from `text`. The ids with the lowest hashes are selected and sorted by hash,
    so the sample is shuffled and independent of the input's row order and partitioning.
    """
    sample = sample_labelled_documents(docs, labels, max_examples)
    return collect_feature_matrix(
        sample.select("doc_id", "quality", features.alias("features")), num_features
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `quality` for a deterministic sample of labelled documents."""
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def collect_feature_matrix(
    sample: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a sample's `features` (one row per id) and boolean labels to the driver."""
    table = (
        sample.groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .select(F.xxhash64("doc_id").alias("lot"), "quality", "features")
        .toArrow()
        .sort_by("lot")
    )
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return matrix, table["quality"].to_numpy() == 1
