"""Random trees for a chosen-path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each node
uses its hash to sample 1 / similarity token positions on average. A document in the node is routed
to one child per sampled position, keyed by its token at that position. A pair at the threshold thus
shares one child per common node in expectation, while less similar pairs diverge in a few levels.
"""

from collections.abc import Iterator
from itertools import count
from math import comb, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mostrador.llm.kernels import (
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    get_string_buffers,
)
from mostrador.llm.minhash import TOKEN_TYPE, SIGNATURE_LENGTH
from mostrador.operators.tasks import rechunk_batches, map_batches

ROWS_PER_BATCH = 2048


def compute_num_trees(similarity: float, depth: int, recall: float) -> int:
    """Return the number of independent trees needed to reach `recall` at the given `depth`.

    Recall is computed for pairs at the similarity threshold. All trees sample the same tokens, so
    the miss probability is averaged over the number of tokens on which such a pair may match.
    """
    num_matches = np.arange(SIGNATURE_LENGTH + 1)
    binom_coeffs = np.array([comb(SIGNATURE_LENGTH, k) for k in num_matches], float)
    match_probs = (
        binom_coeffs
        * similarity**num_matches
        * (1 - similarity) ** (SIGNATURE_LENGTH - num_matches)
    )
    min_children = floor(1 / similarity)
    extra_child_prob, survival_probs = 1 / similarity - min_children, np.ones(
        SIGNATURE_LENGTH + 1
    )
    for _ in range(depth):
        miss_probs = 1 - num_matches / SIGNATURE_LENGTH * survival_probs
        survival_probs = 1 - miss_probs**min_children * (
            1 - extra_child_prob + extra_child_prob * miss_probs
        )
    return next(
        n for n in count(1) if match_probs @ (1 - survival_probs) ** n <= 1 - recall
    )


def descend_trees(members_df: DataFrame, similarity: float, levels: int) -> DataFrame:
    """Route each row down `levels` levels from its `nodes` array, branching on its `tokens`.

    Returns one row per `node` reached, with the remaining columns passed through.
    """
    passthrough_df = members_df.drop("nodes", "tokens")
    passthrough_cols = passthrough_df.columns

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, ROWS_PER_BATCH):
            tokens = get_string_buffers(
                chunk["tokens"].combine_chunks().cast(pa.binary())
            )[0]
            tokens = tokens.view(TOKEN_TYPE).reshape(-1, SIGNATURE_LENGTH)
            start_nodes = chunk["nodes"].combine_chunks()
            row_indices = lengths_to_segment_ids(start_nodes.value_lengths().to_numpy())
            nodes = start_nodes.flatten().to_numpy().astype(np.uint64)
            for _ in range(levels):
                row_indices, nodes = _expand_child_nodes(
                    row_indices, nodes, tokens, similarity
                )
            expanded = chunk.select(passthrough_cols).take(row_indices)
            yield from expanded.append_column(
                "node", pa.array(nodes.view(np.int64))
            ).to_batches()

    return map_batches(
        members_df, kernel, f"{passthrough_df.schema.toNullable().toDDL()}, node long"
    )


def _expand_child_nodes(
    row_indices: np.ndarray, nodes: np.ndarray, tokens: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    node_hashes = mix64(nodes)
    child_counts = (1 / similarity + (node_hashes >> np.uint64(32)) / 2**32).astype(
        np.int64
    )
    branch_hashes = mix64(
        np.repeat(node_hashes, child_counts)
        + concat_ranges(0, child_counts).astype(np.uint64)
    )
    row_indices = np.repeat(row_indices, child_counts)
    return row_indices, mix64(
        branch_hashes ^ tokens[row_indices, branch_hashes % np.uint64(SIGNATURE_LENGTH)]
    )
