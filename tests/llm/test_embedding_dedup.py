"""Tests that the range join finds exactly the same pairs as a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mostrador.llm.embedding_dedup import find_near_duplicate_vectors, assign_tiles
from mostrador.llm.queries import vector_classes
from mostrador.llm.statements import VECTOR_CLASSES_SQL
from tests.compare import assert_same_rows, sorted_tuples
from tests.llm.made_up import run_corpus_sql, min_node_per_component
from tests.made_up import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(("dimensions", "min_cosine"), [(3, 0.99), (6, 0.95)])
def test_finds_near_duplicates_across_cells_and_blocks_with_skew(
    spark, dimensions, min_cosine
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(1200, dimensions)) * rng.uniform(0.1, 9, (1200, 1))
    vectors[:400] = vectors[0]
    vectors[400:600] = vectors[400] * rng.normal(1, 0.05, (200, dimensions))
    vectors = rng.permutation(vectors).astype(np.float32).astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    min_ids = min_node_per_component(range(1200), np.argwhere(adjacency).tolist())

    df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    assert sorted_tuples(
        find_near_duplicate_vectors(df, min_cosine, block_rows=60)
    ) == [
        (vec_id, adjacency[vec_id].sum() - 1, min_id, vec_id == min_id)
        for vec_id, min_id in sorted(min_ids.items())
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (21, [3e38, -0.0]),
        (22, [1e-44, 0.0]),
        (22, [1e-44, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *valid_rows,
        (23, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = make_df(spark, VECTOR_SCHEMA, rows).withColumns(
        {"point": F.lit(1), "n_links": F.lit(2)}
    )
    assert sorted_tuples(find_near_duplicate_vectors(vectors)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in valid_rows),
        (23, 0, 23, True),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, [])).isEmpty()


def test_only_vectors_near_a_boundary_are_replicated(spark):
    rows = [
        (0, [1.0, 0.1, 0.0]),
        (1, [0.0, 1.0, 0.1]),
        (2, [0.0, 0.0, 1.0]),
        (3, [1.0, 0.9, 0.0]),
    ]
    points = make_df(spark, VECTOR_SCHEMA, rows).withColumnRenamed("vec_id", "point")
    assignments = (
        assign_tiles(points, np.eye(3), radius=0.3, block_rows=10)
        .select("point")
        .collect()
    )
    assert Counter(row.point for row in assignments) == {0: 1, 1: 1, 2: 1, 3: 2}


def test_vector_classes_match_reference_sql(spark, sample):
    assert_same_rows(
        vector_classes(spark, sample), run_corpus_sql(sample, VECTOR_CLASSES_SQL)
    )
