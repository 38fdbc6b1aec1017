"""Near-duplicate document clustering using a Chosen Path similarity join on MinHash tokens.

Identical shingle sets are deduplicated before the trees are built. A node with few documents is a
leaf whose members are compared pairwise; larger nodes are split further. Every edge is verified on
the full sets, so there are no false positives, and enough trees are built to reach the target recall.

Only connected components are needed, so documents already in the same component are not compared
again. This keeps the cost linear for a very large group of near duplicates: each member is first
compared with one central document, and after that a node counts as small if it has few minority
documents, meaning those outside its largest component (counted in the `strays` column).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.chosen_paths import descend_trees, compute_num_trees
from mostrador.llm.classes import merge_components, find_connected_components
from mostrador.llm.kernels import clean_text, lengths_to_offsets, segment_sums
from mostrador.llm.minhash import (
    passes_sketch_filter,
    compute_shingle_sets,
    minhash_signature,
)
from mostrador.llm.rows import hint_shuffle_hash, unwrap_rows, wrap_rows
from mostrador.operators.joins import join_group_aggregates
from mostrador.operators.tasks import map_batches
from mostrador.session import stage, stage_measured, stage_final_result

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RECALL = 0.999
LEAF_SIZE = 64

# Node sizes are checked every few levels. At the maximum depth, even large nodes become leaves.
LEVELS_PER_STEP = 4
MAX_DEPTH = 12

# Large leaves are compared in blocks whose average size stays within these limits.
BLOCK_LEAVES = 4
BLOCK_SHINGLES = 250_000

# A document's `centrality` is the number of nodes that it shares with others after the first step.
MEMBER_COLUMNS = ["doc_id", "component", "n_shingles", "sketch", "centrality"]


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `min_similarity`.

    Returns each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `kept` (whether that id is its own). A pair exactly at the threshold is found
    with a probability of about `recall` in the deepest nodes; it is higher for all other pairs.

    Null texts and texts with no words never match. A row with a null id is kept, has no component
    and never matches. Rows with the same id are treated as one document, which matches if any of
    its texts does. Other columns are ignored.
    """
    if not 0 < min_similarity <= 1 or not 0 < recall < 1:
        raise ValueError("the similarity must lie in (0, 1] and the recall in (0, 1)")
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def build_result() -> DataFrame:
        signatures = texts.select(
            "doc_id", minhash_signature("text", shingle_words).alias("signature")
        )
        signatures = stage(signatures.select("doc_id", "signature.*"))
        valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = stage(
            valid_signatures.groupBy("digest", "n_shingles", "tokens", "sketch").agg(
                F.count("*").alias("n_rows"), F.min("doc_id").alias("doc_id")
            )
        )
        representatives = distinct_sets.filter("n_rows > 1").selectExpr(
            "digest", "n_rows", "doc_id AS b"
        )
        doc_digests = valid_signatures.selectExpr("digest", "doc_id AS a")
        exact_matches = join_group_aggregates(
            doc_digests, representatives, "digest", spread=["a"]
        )
        similarity_join = _ChosenPathJoin(
            distinct_sets, texts, shingle_words, min_similarity, leaf_size
        )
        edges = similarity_join.links(recall).union(exact_matches.select("a", "b"))
        components = _relabel_components(
            signatures.select("doc_id", "n_shingles"), edges
        )
        is_representative = F.col("component").eqNullSafe(F.col("doc_id"))
        return components.withColumn("kept", is_representative).withColumnRenamed(
            "component", "component_id"
        )

    return stage_final_result(docs.sparkSession, build_result)


def drop_near_duplicates(docs: DataFrame, **cluster_options) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each cluster from `cluster_near_duplicates`.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    representatives = cluster_near_duplicates(docs, **cluster_options).filter("kept")
    rows = wrap_rows(docs, doc_id=F.col("doc_id").cast("long"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    representative_rows = rows.join(
        hint_shuffle_hash(representatives), "doc_id", "left_semi"
    )
    deduplicated = representative_rows.withColumn("copy", row_number).filter("copy = 1")
    return unwrap_rows(
        deduplicated.select("row").union(rows.filter("doc_id IS NULL").select("row"))
    )


def _relabel_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Set each row's `component` to the smallest id reachable from its `doc_id` via `edges`."""
    labels = find_connected_components(edges).toDF("doc_id", "smallest")
    joined = rows.join(labels, "doc_id", "left")
    return joined.withColumn("component", F.coalesce("smallest", "doc_id")).drop(
        "smallest"
    )


class _ChosenPathJoin:
    """Similarity self-join over distinct shingle `sets`, each with a representative `doc_id`."""

    def __init__(
        self,
        sets: DataFrame,
        texts: DataFrame,
        shingle_words: int,
        similarity: float,
        leaf_size: int,
    ):
        self.sets = sets
        self.texts = texts
        self.width = shingle_words
        self.similarity = similarity
        self.leaf_size = leaf_size

    def links(self, recall: float) -> DataFrame:
        assignments = stage(
            self._in_shared_nodes(compute_num_trees(self.similarity, MAX_DEPTH, recall))
        )
        candidate_docs = self.texts.join(
            hint_shuffle_hash(assignments), "doc_id", "left_semi"
        )
        texts = stage(
            candidate_docs.select("doc_id", clean_text("text").alias("text")).distinct()
        )

        central_edges = stage(self._confirmed(self._central_pairs(assignments), texts))
        leaves = self._leaves(stage(_relabel_components(assignments, central_edges)))
        return central_edges.union(
            self._confirmed(self._tiles(_merge_leaves(leaves)), texts)
        )

    def _in_shared_nodes(self, num_trees: int) -> DataFrame:
        """Return the sets that share a node after the first step, with those nodes in `places`."""
        roots = F.sequence(F.lit(1), F.lit(num_trees)).alias("nodes")
        paths = self._descend(self.sets.select("doc_id", "tokens", roots))
        shared_nodes = (
            paths.groupBy("node").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
        )
        return (
            join_group_aggregates(paths, shared_nodes, "node", spread=["doc_id"])
            .groupBy("doc_id")
            .agg(F.collect_set(F.struct("node", "n_rows")).alias("places"))
            .join(self.sets, "doc_id")
            .withColumns({"component": F.col("doc_id"), "centrality": F.size("places")})
            .select(*MEMBER_COLUMNS, "tokens", "places")
        )

    def _descend(self, rows: DataFrame) -> DataFrame:
        return descend_trees(rows, self.similarity, LEVELS_PER_STEP)

    def _central_pairs(self, assignments: DataFrame) -> DataFrame:
        """Pair each member of a large node with that node's most central member."""
        members = assignments.select(*MEMBER_COLUMNS, F.inline("places"))
        large_node_members = members.filter(F.col("n_rows") > self.leaf_size).drop(
            "n_rows"
        )
        centre = F.max_by(
            F.struct(*MEMBER_COLUMNS), F.struct("centrality", "doc_id")
        ).alias("centre")
        centres = large_node_members.groupBy("node").agg(
            F.count("*").alias("n_rows"), centre
        )
        pairs = join_group_aggregates(
            large_node_members, centres, "node", spread=["doc_id"]
        )
        return pairs.select(
            F.array(F.struct(*MEMBER_COLUMNS), "centre").alias("members")
        )

    def _leaves(self, assignments: DataFrame) -> DataFrame:
        """Split nodes with many minority documents into leaves, dropping single-component nodes."""
        members = assignments.select(
            *MEMBER_COLUMNS, F.explode("places.node").alias("node")
        )
        leaves = []
        for depth in range(LEVELS_PER_STEP, MAX_DEPTH + 1, LEVELS_PER_STEP):
            is_leaf = (F.col("strays") <= self.leaf_size) | F.lit(depth == MAX_DEPTH)
            unresolved, metrics = stage_measured(
                _filter_unresolved_nodes(members), branching=F.count_if(~is_leaf)
            )
            leaves.append(unresolved.filter(is_leaf))
            if not metrics["branching"]:
                break
            parents = unresolved.filter(~is_leaf).groupBy(*MEMBER_COLUMNS)
            parents = parents.agg(F.collect_list("node").alias("nodes"))
            tokens = assignments.select("doc_id", "sketch", "tokens")
            members = stage(self._descend(parents.join(tokens, ["doc_id", "sketch"])))
        return reduce(DataFrame.unionByName, leaves)

    def _tiles(self, leaves: DataFrame) -> DataFrame:
        """Build bounded `members` arrays that pair each minority document with the rest of its leaf.

        A tile combines a minority block with a later block, so a typical small leaf is one tile.
        """

        def count_blocks(num_docs: Column, shingle_count_col: str) -> Column:
            blocks_by_size = F.least(
                F.col(shingle_count_col) / BLOCK_SHINGLES, num_docs
            )
            return F.ceil(
                F.greatest(num_docs / (BLOCK_LEAVES * self.leaf_size), blocks_by_size)
            )

        minority_blocks = count_blocks(F.col("strays"), "stray_shingles")
        majority_blocks = count_blocks(
            F.col("n_rows") - F.col("strays"), "largest.shingles"
        )
        is_minority = F.col("component") != F.col("largest.component")
        doc_hash = F.xxhash64("doc_id")
        majority_block_id = minority_blocks + F.pmod(doc_hash, majority_blocks)
        block_id = F.when(is_minority, F.pmod(doc_hash, minority_blocks)).otherwise(
            majority_block_id
        )
        blocks_to_compare = F.when(
            is_minority, minority_blocks + majority_blocks
        ).otherwise(minority_blocks)
        return (
            leaves.withColumn("block", block_id)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks_to_compare - 1)))
            .filter("other != block")
            .groupBy("node", F.least("block", "other"), F.greatest("block", "other"))
            .agg(F.collect_list(F.struct(*MEMBER_COLUMNS)).alias("members"))
        )

    def _confirmed(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return verified edges that connect the similar documents within each `members` array.

        All pairs are prefiltered by sketch. Texts are fetched only for members with a candidate
        match, and only once for tiles that occur in several trees.
        """

        def has_candidate(member: Column) -> Column:
            def is_candidate(other: Column) -> Column:
                is_close = passes_sketch_filter(
                    member.sketch, other.sketch, self.similarity
                )
                return (member.component != other.component) & is_close

            return F.exists("members", is_candidate)

        def to_member_key(member: Column) -> Column:
            return F.struct(
                member.doc_id.alias("doc_id"), member.component.alias("component")
            )

        candidate_keys = F.sort_array(
            F.transform(F.filter("members", has_candidate), to_member_key)
        )
        distinct_tiles = tiles.select(candidate_keys.alias("suspects")).distinct()
        candidates = stage(
            distinct_tiles.select(
                F.xxhash64("suspects").alias("tile"), F.inline("suspects")
            )
        )
        doc_counts = candidates.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
        tiles_with_text = (
            join_group_aggregates(
                candidates, doc_counts.join(texts, "doc_id"), "doc_id", spread=["tile"]
            )
            .groupBy("tile")
            .agg(F.collect_list(F.struct("component", "text")).alias("members"))
        )
        shingle_words = self.width
        threshold = Fraction(self.similarity).limit_denominator(10**6)

        def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = [
                    _find_tile_edges(tile.values, shingle_words, threshold)
                    for tile in batch["members"]
                ]
                if edges:
                    yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])

        return map_batches(tiles_with_text.select("members"), kernel, "a long, b long")


def _filter_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Keep members of multi-component nodes, adding the `largest` component and minority totals."""
    component_stats = members.groupBy("node", "component").agg(
        F.count("*").alias("documents"),
        F.sum("n_shingles").alias("shingles"),
        F.max(F.struct("centrality", "doc_id")).alias("centre"),
    )
    largest = F.max(F.struct("documents", "shingles", "component"))
    node_stats = component_stats.groupBy("node").agg(
        F.sum("documents").alias("n_rows"),
        largest.alias("largest"),
        (F.sum("documents") - largest.documents).alias("strays"),
        (F.sum("shingles") - largest.shingles).alias("stray_shingles"),
        F.max("centre").doc_id.alias("centre"),
    )
    return join_group_aggregates(
        members, node_stats.filter("strays > 0"), "node", spread=["doc_id"]
    )


def _merge_leaves(leaves: DataFrame) -> DataFrame:
    """Merge leaves with the same central document, since their members mostly overlap."""
    return _filter_unresolved_nodes(
        stage(leaves.select(*MEMBER_COLUMNS, F.col("centre").alias("node")).distinct())
    )


def _find_tile_edges(
    members: pa.StructArray, shingle_words: int, threshold: Fraction
) -> np.ndarray:
    """Compute exact Jaccard similarities within a tile and return an edge per merged component."""
    components = members.field("component").to_numpy()
    shingle_sets = compute_shingle_sets(
        members.field("text").cast(pa.string()), shingle_words
    )
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    shingle_ids = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    labels = components.copy()
    for member in range(1, len(shingle_sets)):
        if sizes[member] and (labels[:member] != labels[member]).any():
            in_member_set = np.zeros(len(shingle_ids), bool)
            in_member_set[shingle_ids[offsets[member] : offsets[member + 1]]] = True
            intersection = segment_sums(
                in_member_set[shingle_ids[: offsets[member]]], offsets[: member + 1]
            )
            union = sizes[:member] + sizes[member] - intersection
            is_similar = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            merge_components(labels, member, np.flatnonzero(is_similar))
    return np.stack([components, labels])[:, components != labels]
