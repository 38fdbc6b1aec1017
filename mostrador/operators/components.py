"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration merges every node into the lowest-hashed node it is known to be connected to, and
drops self-loops. In expectation this removes a constant fraction of the nodes, so even a long path
takes a logarithmic number of iterations, and finished components cost nothing in later ones.

Each task resolves transitive connections within each batch of links, not just direct neighbours.
This saves iterations, especially the final ones, when few links remain.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.joins import lookup, skewed_lookup
from mostrador.operators.salting import hot_keys
from mostrador.operators.tasks import rechunk_batches, map_batches
from mostrador.session import stage, stage_measured

LINKS_PER_BATCH = 1_000_000


def connected_components(
    links: DataFrame, links_per_batch: int = LINKS_PER_BATCH
) -> DataFrame:
    """Find the connected components of an undirected edge list (non-null integers `a` and `b`).

    Returns `node` and `component`, the id of a representative node. Nodes with only self-loops are
    omitted. To handle skew, links are partitioned by both endpoints, neighbours are aggregated
    without building adjacency lists, and joins salt high-degree nodes and giant components. Each
    iteration is staged in the shared directory.
    """
    label_updates: list[DataFrame] = []
    links, num_links = _deduplicate_links(links)
    while num_links or not label_updates:
        coalesced_links = links.coalesce(ceil(max(num_links, 1) / links_per_batch))
        label_updates.append(
            stage(
                _compute_label_updates(
                    coalesced_links, len(label_updates), links_per_batch
                )
            )
        )
        links, num_links = _deduplicate_links(_relabel_links(links, label_updates[-1]))

    labels = label_updates.pop().withColumnRenamed("leader", "component")
    for update in reversed(label_updates):
        joined = skewed_lookup(
            update, labels.withColumnRenamed("node", "leader"), "leader"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _deduplicate_links(links: DataFrame) -> tuple[DataFrame, int]:
    canonical_links = links.selectExpr(
        "bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b"
    )
    distinct_links, metrics = stage_measured(
        canonical_links.filter("a != b").distinct(), links=F.count("*")
    )
    return distinct_links, metrics["links"]


def _compute_label_updates(
    links: DataFrame, seed: int, links_per_batch: int
) -> DataFrame:
    def find_candidate_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, links_per_batch):
            yield _find_local_leaders(*(column.to_numpy() for column in chunk.columns))

    ranked_links = links.select(
        "a", "b", *(F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab")
    )
    best_leader = F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader")
    return (
        map_batches(ranked_links, find_candidate_leaders, "node long, leader long")
        .groupBy("node")
        .agg(best_leader)
    )


def _find_local_leaders(
    a: np.ndarray, b: np.ndarray, rank_a: np.ndarray, rank_b: np.ndarray
) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its component within this batch of links."""
    nodes, first_indices, inverse = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(np.concatenate([rank_a, rank_b])[first_indices])
    nodes, (left, right) = nodes[rank_order], np.argsort(rank_order)[inverse].reshape(
        2, -1
    )
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return pa.record_batch({"node": nodes, "leader": nodes[parent]})


def _relabel_links(links: DataFrame, label_updates: DataFrame) -> DataFrame:
    hot_nodes = hot_keys(
        links.select(F.explode(F.array("a", "b")).alias("node")), "node"
    )
    for endpoint in "ab":
        joined = lookup(
            links,
            label_updates.withColumnRenamed("node", endpoint),
            endpoint,
            how="inner",
            hot=hot_nodes,
        )
        links = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return links
