"""Near-duplicate vector detection using an exact range join in a metric space.

Based on Jacox and Samet, "Metric space similarity joins" (2008). For unit vectors, a cosine
similarity threshold is equivalent to a distance radius. Pivots partition the vectors into cells.
A vector is replicated to another cell only if the triangle inequality cannot rule out a match
there. Cells are split into blocks of bounded size. Each tile (one block paired with itself, or the
boundary points of two blocks) is joined by matrix multiplication. Each pair is compared in at most
one tile.

The join has no false negatives. Pruning efficiency depends on the data: clustered vectors stay in
their own cells, while uniformly distributed high-dimensional vectors lie near every boundary.
"""

from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.classes import merge_components, find_connected_components
from mostrador.llm.kernels import (
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    struct_array,
)
from mostrador.llm.rows import array_literal
from mostrador.operators.joins import join_group_aggregates
from mostrador.session import stage, stage_measured, stage_final_result

MIN_COSINE = 0.95
BLOCK_ROWS = 4096

# Limit the data collected to the driver. Larger inputs get more blocks per cell, which does not
# affect the result.
MAX_PIVOTS = 1024
SAMPLES_PER_PIVOT = 16
PIVOT_PASSES = 5

STRIP_ROWS = 256

# Tolerance larger than any rounding error in a distance or cosine similarity.
MARGIN = 1e-6

TILE_RESULT_SCHEMA = "point long, vec_id long, n_links long, leader long"


def find_near_duplicate_vectors(
    vectors_df: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Match rows whose `embedding` values have a cosine similarity of at least `min_cosine`.

    Returns each row's `vec_id`, `n_links` (the number of other rows it matches), `component_id`
    (the smallest id in its connected component) and `kept` (whether that id equals `vec_id`).

    Vectors that are null, empty, all zero, or contain a null or non-finite value never match, nor
    do vectors of different dimensions. Rows with a null id are kept, have no component and never
    match. Duplicate rows count as separate vectors. Other columns are ignored.
    """
    input_df = vectors_df.select(F.col("vec_id").cast("long"), "embedding")
    is_valid = F.coalesce(
        F.isnotnull("vec_id") & _is_finite_nonzero("embedding"), F.lit(False)
    )
    embedding = F.transform("embedding", lambda x: x + 0).alias("embedding")
    valid_df = input_df.filter(is_valid).select("vec_id", embedding)

    def build_result() -> DataFrame:
        # Deduplicate identical vectors into a single point that represents all of their rows.
        distinct_df = valid_df.groupBy("embedding").agg(
            F.count("*").alias("n_rows"), F.min("vec_id").alias("first_id")
        )
        indexed_df = distinct_df.withColumn("point", F.monotonically_increasing_id())
        points_df, metrics = stage_measured(indexed_df, count=F.count("*"))
        pivots = _fit_pivots(
            points_df, min(ceil(metrics["count"] / block_rows), MAX_PIVOTS)
        )

        def join_tile(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, min_cosine)

        tiles_df = assign_tiles(
            points_df, pivots, sqrt(max(2 - 2 * min_cosine, 0)), block_rows
        )
        matches_df = stage(
            tiles_df.groupBy("low", "high", "length").applyInArrow(
                join_tile, TILE_RESULT_SCHEMA
            )
        )
        members_df = join_group_aggregates(
            valid_df, points_df, "embedding", spread=["vec_id"]
        )
        members_df = stage(members_df.drop("embedding"))

        edges_df = matches_df.select("vec_id", "leader").union(
            members_df.select("vec_id", "first_id")
        )
        degrees_df = matches_df.groupBy("point").agg(F.sum("n_links").alias("n_links"))
        sizes_df = points_df.select("point", "n_rows").join(degrees_df, "point", "left")
        link_counts_df = join_group_aggregates(
            members_df.drop("n_rows"), sizes_df, "point", spread=["vec_id"]
        ).select(
            "vec_id",
            (F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"),
        )
        components_df = find_connected_components(edges_df.toDF("a", "b")).toDF(
            "vec_id", "component_id"
        )
        component_id = F.coalesce("component_id", "vec_id")
        return (
            link_counts_df.union(input_df.filter(~is_valid).select("vec_id", F.lit(0)))
            .join(components_df, "vec_id", "left")
            .withColumns(
                {
                    "component_id": component_id,
                    "kept": component_id.eqNullSafe(F.col("vec_id")),
                }
            )
        )

    return stage_final_result(vectors_df.sparkSession, build_result)


def assign_tiles(
    points_df: DataFrame, pivots: np.ndarray, radius: float, block_rows: int
) -> DataFrame:
    """Replicate each point to every tile, a block pair (`low`, `high`), that may contain a match."""

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        chunks = (
            embeddings[start : start + STRIP_ROWS]
            for start in range(0, len(embeddings), STRIP_ROWS)
        )
        return pa.concat_arrays(
            [_assign_cells(chunk, pivots, radius) for chunk in chunks]
        )

    cells = F.arrow_udf(assign_cells, "struct<own: long, near: array<long>>")(
        "embedding"
    )
    assigned_df = stage(points_df.withColumn("cells", cells))
    cell_sizes = dict(assigned_df.groupBy("cells.own").count().collect())
    block_counts = [
        ceil(cell_sizes.get(cell, 0) / block_rows) for cell in range(len(pivots))
    ]
    block_offsets = lengths_to_offsets(np.array(block_counts)).tolist()
    blocks_by_cell = array_literal(
        [list(range(*bounds)) for bounds in pairwise(block_offsets)], "array<int>"
    )
    own_blocks = blocks_by_cell[F.col("cells.own")]
    near_blocks = F.flatten(
        F.transform("cells.near", lambda cell: blocks_by_cell[cell])
    )
    return (
        assigned_df.withColumn(
            "block", own_blocks[F.pmod(F.hash("point"), F.size(own_blocks))]
        )
        .withColumn("other", F.explode(near_blocks))
        .select(
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            F.size("embedding").alias("length"),
            "block",
            *points_df.columns,
        )
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    return F.forall(vector_col, is_finite) & F.exists(vector_col, lambda x: x != 0)


def _fit_pivots(points_df: DataFrame, num_pivots: int) -> np.ndarray:
    """Fit pivots by running a few k-means iterations on a sample of the vectors."""
    if not num_pivots:
        return np.ones((1, 1))
    sample_df = points_df.orderBy(F.xxhash64("embedding")).limit(
        num_pivots * SAMPLES_PER_PIVOT
    )
    embeddings = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    sample = _normalize_embeddings(
        embeddings, np.bincount(embeddings.value_lengths()).argmax()
    )
    pivots = sample[:num_pivots].copy()
    for _ in range(PIVOT_PASSES):
        chunks = np.array_split(sample, SAMPLES_PER_PIVOT)
        nearest = np.concatenate(
            [_pairwise_distances(chunk, pivots).argmin(1) for chunk in chunks]
        )
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(0)
    return pivots


def _assign_cells(embeddings: pa.Array, pivots: np.ndarray, radius: float) -> pa.Array:
    """Return each vector's `own` cell and the `near` cells that may hold a match, including `own`.

    By the triangle inequality, a vector's distance to another cell is at least half the difference
    between its distances to the two pivots. The distance to their bisecting hyperplane tightens
    this lower bound.
    """
    distances = _pairwise_distances(
        _normalize_embeddings(embeddings, pivots.shape[1]), pivots
    )
    own_cells = distances.argmin(1)
    min_distances = distances.min(1, keepdims=True)
    triangle_bound = (distances - min_distances) / 2
    plane_bound = (distances**2 - min_distances**2) / (
        2 * _pairwise_distances(pivots[own_cells], pivots) + MARGIN
    )
    is_near = np.maximum(triangle_bound, plane_bound) <= radius + MARGIN
    return struct_array(
        own=own_cells,
        near=list_array(is_near.nonzero()[1], lengths_to_offsets(is_near.sum(1))),
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each matched point with its matching row count and its component's representative id.

    Pairs are counted rather than emitted, so even a fully connected tile returns one row per point.
    """
    tile = tile.sort_by("block")
    unit_vectors = _normalize_embeddings(
        tile["embedding"].combine_chunks(), tile["length"][0].as_py()
    )
    row_counts = tile["n_rows"].to_numpy()
    ids = tile["first_id"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    low_rows = np.searchsorted(tile["block"].to_numpy(), low, "right")
    n_links = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for start in range(0, low_rows, STRIP_ROWS):
        col_start = start if low == high else low_rows
        is_match = (
            unit_vectors[start : min(start + STRIP_ROWS, low_rows)]
            @ unit_vectors[col_start:].T
            >= min_cosine
        )
        if low == high:
            is_match = np.triu(is_match, 1)
        for row in np.flatnonzero(is_match.any(1)):
            point = start + row
            neighbours = col_start + np.flatnonzero(is_match[row])
            n_links[point] += row_counts[neighbours].sum()
            n_links[neighbours] += row_counts[point]
            merge_components(labels, point, neighbours)
    columns = {
        "point": tile["point"],
        "vec_id": ids,
        "n_links": n_links,
        "leader": ids[labels],
    }
    return pa.table(columns).filter(n_links > 0)


def _normalize_embeddings(embeddings: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad to `dim`. Resizing never increases distances."""
    lengths = embeddings.value_lengths().to_numpy()
    rows = lengths_to_segment_ids(lengths)
    cols = concat_ranges(0, lengths)
    starts = lengths_to_offsets(lengths)[:-1]
    values = embeddings.flatten().to_numpy().astype(np.float64)
    # Scaling by a power of two is lossless and prevents overflow when squaring.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), starts))[1][rows]
    )
    values /= np.sqrt(np.add.reduceat(values**2, starts))[rows]
    matrix = np.zeros((len(lengths), dim))
    in_bounds = cols < dim
    matrix[rows[in_bounds], cols[in_bounds]] = values[in_bounds]
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
