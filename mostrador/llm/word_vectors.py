"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Every term has a fixed, sparse index vector with a few random +1/-1 entries. A term's context vector
is the sum of its neighbours' index vectors over all its occurrences in the corpus. Each word yields
two terms: its lowercase form and its word shape, such as `Aa,` for "However,". The shape gives
rare and out-of-vocabulary words a meaningful vector.

Each term is identified by 63 bits of its hash and has its own vector. The vector table grows with
the vocabulary, so it stays in Spark, partitioned into hash buckets. Each block of documents looks
up only its distinct terms, so no process holds the whole table.
"""

import struct
from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.kernels import (
    Words,
    binary_array,
    clean_text,
    limit_arrow_batch_size,
    list_array,
    mix64,
    lengths_to_offsets,
    get_string_buffers,
    hash_strings,
    iter_value_slices,
)
from mostrador.operators.tasks import map_batches
from mostrador.session import shuffle_partitions, stage_final_result

DIMENSIONS = 32
NONZEROS_PER_INDEX_VECTOR = 4

# Number of words pooled per chunk. Bounds memory usage for very long documents.
POOLED_AT_ONCE = 1 << 14

# Approximate text size of a block. A task holds the vectors for one block at a time.
BLOCK_BYTES = 8 << 20

# Maximum number of sequential pooling waves. Only one wave's shuffle files are on disk at a time.
NUM_WAVES = 4


class WordVectors(NamedTuple):
    """Sorted `terms` and context `sums` per `bucket`, plus the mean unit vector per term type."""

    table: DataFrame
    buckets: int
    centres: np.ndarray

    @property
    def pooled_width(self) -> int:
        return 2 * (self.centres.shape[1] + 2) + 1

    def pooled(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `features`, an array of `pooled_width` floats pooled over its words.

        For both lowercase forms and shapes, the features are the mean vector, its L2 norm, and the
        mean cosine similarity of adjacent words. The last feature is the log word count. Unknown
        terms and documents without words map to zeros. `docs` must not have a `block` column.
        """
        spark = docs.sparkSession
        size_df = docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 4 * self.pooled_width)
        )
        num_blocks = ceil((size_df.first()[0] or 1) / BLOCK_BYTES)
        num_waves = min(
            NUM_WAVES, ceil(num_blocks / spark.sparkContext.defaultParallelism)
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        rows = docs.withColumn("block", block_id).withColumn("text", clean_text("text"))
        wave_results = [
            stage_final_result(
                spark,
                partial(
                    _pool_documents,
                    self,
                    rows.filter(F.col("block") % num_waves == wave),
                ),
            )
            for wave in range(num_waves)
        ]
        return reduce(DataFrame.unionByName, wave_results)


def learn_word_vectors(docs: DataFrame, dimensions: int = DIMENSIONS) -> WordVectors:
    """Learn unsupervised word vectors by summing each term's contexts across all documents.

    Each block pre-aggregates its integer sums before the shuffle, so a frequent word costs no
    more than a rare one, and the sums do not depend on how the rows are partitioned.
    """
    spark = docs.sparkSession
    num_buckets = shuffle_partitions(spark)
    limit_arrow_batch_size(spark)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for texts in iter_value_slices(
                batch["text"].cast(pa.string()), BLOCK_BYTES
            ):
                terms, sums = _compute_context_vectors(Words.of(texts), dimensions)
                rows = [
                    {
                        "bucket": bucket,
                        "terms": terms[span].tobytes(),
                        "sums": _compress_sums(sums[span]),
                    }
                    for bucket, span in _split_by_bucket(terms, num_buckets)
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        terms, sums = _sum_by_term(partial_sums, dimensions)
        unit_vectors = _l2_normalize(sums)
        term_types = terms & np.uint64(1)
        return pa.table(
            {
                "bucket": partial_sums["bucket"][:1],
                "terms": [terms.tobytes()],
                "sums": [_compress_sums(sums)],
                "directions": [
                    [
                        unit_vectors[term_types == term_type].sum(0).tolist()
                        for term_type in (0, 1)
                    ]
                ],
                "n_seen": [
                    [
                        int(sums[term_types == term_type].any(1).sum())
                        for term_type in (0, 1)
                    ]
                ],
            }
        )

    def build_vector_table() -> DataFrame:
        schema = "bucket long, terms binary, sums binary"
        partial_sums = map_batches(
            docs.select(clean_text("text").alias("text")), compute_partial_sums, schema
        )
        output_schema = f"{schema}, directions array<array<double>>, n_seen array<long>"
        return partial_sums.groupBy("bucket").applyInArrow(
            merge_partial_sums, output_schema
        )

    table = stage_final_result(spark, build_vector_table)
    directions = np.zeros((2, dimensions))
    n_seen = np.zeros(2)
    for row in sorted(table.select("bucket", "directions", "n_seen").collect()):
        directions += row.directions
        n_seen += row.n_seen
    centres = (directions / np.maximum(n_seen, 1)[:, None]).astype(np.float32)
    return WordVectors(table.select("bucket", "terms", "sums"), num_buckets, centres)


def _pool_documents(vectors: WordVectors, rows: DataFrame) -> DataFrame:
    """Look up the context sums for each block's terms and pool them into document features."""
    table, num_buckets, centres = vectors
    dimensions = centres.shape[1]

    def tokenize_block(block: pa.Table) -> Words:
        return Words.of(block["text"].cast(pa.string()).combine_chunks())

    def build_requests(block: pa.Table) -> pa.Table:
        terms, _ = _factorize_terms(_hash_terms(tokenize_block(block).vocabulary))
        bucket_spans = _split_by_bucket(terms, num_buckets)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(bucket_spans)),
                "bucket": pa.array([bucket for bucket, _ in bucket_spans], pa.int64()),
                "terms": pa.array(
                    [terms[span].tobytes() for _, span in bucket_spans], pa.binary()
                ),
            }
        )

    def lookup_sums(requests: pa.Table, bucket_rows: pa.Table) -> pa.Table:
        terms, sums = _sum_by_term(bucket_rows, dimensions)
        responses = []
        for requested_terms in _decode_term_arrays(requests):
            indices = np.searchsorted(terms, requested_terms)
            is_known = np.searchsorted(terms, requested_terms, "right") > indices
            requested_sums = np.zeros((len(requested_terms), dimensions), np.int64)
            requested_sums[is_known] = sums[indices[is_known]]
            responses.append(_compress_sums(requested_sums))
        return requests.select(["block", "bucket"]).append_column(
            "sums", pa.array(responses, pa.binary())
        )

    def pool_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        words = tokenize_block(block)
        terms, term_indices = _factorize_terms(_hash_terms(words.vocabulary))
        term_vectors = np.zeros((len(terms), dimensions), np.float32)
        compressed_sums = dict(
            zip(responses["bucket"].to_pylist(), responses["sums"].to_pylist())
        )
        for bucket, span in _split_by_bucket(terms, num_buckets):
            sums = _decompress_sums(compressed_sums[bucket], dimensions).astype(
                np.float32
            )
            # Frequent neighbours bias every vector; mean-centre to keep the discriminative part.
            centred = _l2_normalize(sums) - centres[terms[span] & np.uint64(1)]
            term_vectors[span] = _l2_normalize(centred) * sums.any(1, keepdims=True)
        features = _pool_word_vectors(words, term_indices.T[words.codes], term_vectors)
        column = list_array(
            features.ravel(), np.arange(len(block) + 1) * features.shape[1]
        )
        return block.drop_columns(["block", "text"]).append_column("features", column)

    blocks = rows.groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, "block long, bucket long, terms binary"
    )
    cogrouped = requests.groupBy("bucket").cogroup(table.groupBy("bucket"))
    responses = cogrouped.applyInArrow(
        lookup_sums, "block long, bucket long, sums binary"
    )
    output_template = rows.drop("block", "text").withColumn(
        "features", F.lit(None).cast("array<float>")
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        pool_block, output_template.schema
    )


def _pool_word_vectors(words: Words, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    counts = words.counts()[:, None]
    sums = np.zeros((len(counts), 2, table.shape[1]))
    cosine_sums = np.zeros((len(counts), 2))
    for doc_index, (start, end) in enumerate(zip(words.offsets, words.offsets[1:])):
        for chunk_start in range(start, end, POOLED_AT_ONCE):
            vectors = table.take(
                rows[chunk_start : min(chunk_start + POOLED_AT_ONCE + 1, end)], 0
            )
            sums[doc_index] += vectors[:POOLED_AT_ONCE].sum(0)
            cosine_sums[doc_index] += np.einsum("wtd,wtd->t", vectors[1:], vectors[:-1])
    means = sums / np.maximum(counts, 1)[:, None]
    features = [
        means.reshape(len(counts), 2 * table.shape[1]),
        np.linalg.norm(means, axis=2),
        cosine_sums / np.maximum(counts - 1, 1),
        np.log1p(counts),
    ]
    return np.hstack(features).astype(np.float32)


def _compute_context_vectors(
    words: Words, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms and the sum of each term's neighbouring index vectors.

    Left and right neighbours use separate index vectors.
    """
    doc_indices = words.owners()
    bigram_starts = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
    left = words.codes[bigram_starts]
    right = words.codes[bigram_starts + 1]
    hashes = _hash_terms(words.vocabulary)
    terms, term_indices = _factorize_terms(hashes)
    sums = np.zeros((len(terms), dimensions), np.int64)
    for hash_states, rows in zip(hashes, term_indices):
        for word, neighbour in ((left, right), (right, left)):
            row_offsets = (rows * dimensions)[word]
            for sign in (1, -1) * (NONZEROS_PER_INDEX_VECTOR // 2):
                hash_states = mix64(hash_states)
                dim_indices = (hash_states % np.uint64(dimensions)).astype(np.int16)
                np.add.at(sums.reshape(-1), row_offsets + dim_indices[neighbour], sign)
    return terms, sums


def _sum_by_term(
    partial_sums: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge rows of `terms` and `sums` into sorted distinct terms and their totals."""
    term_arrays = _decode_term_arrays(partial_sums)
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *term_arrays]))
    sums = np.zeros((len(terms), dimensions), np.int64)
    for row_terms, compressed in zip(term_arrays, partial_sums["sums"]):
        sums[np.searchsorted(terms, row_terms)] += _decompress_sums(
            compressed.as_py(), dimensions
        )
    return terms, sums


def _hash_terms(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape (row 0) and lowercase form (row 1)."""
    shapes = _word_shapes(vocabulary).dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]
    return np.stack([shape_hashes, hash_strings(pc.utf8_lower(vocabulary))])


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Map uppercase to `A`, digits to `0`, lowercase and non-ASCII to `a`, then collapse runs."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last in (b"AZ", b"az", b"09"):
        char_classes[first : last + 1] = first
    char_classes[128:] = ord("a")
    data, offsets = get_string_buffers(vocabulary)
    shapes = char_classes[data]
    is_run_start = np.diff(shapes, prepend=np.uint8(0)) != 0
    is_run_start[offsets[:-1]] = True
    return binary_array(shapes[is_run_start], lengths_to_offsets(is_run_start)[offsets])


def _factorize_terms(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct terms and the index of each hash among them.

    The lowest bit encodes the term type: 0 for shapes and 1 for lowercase forms.
    """
    tagged_hashes = hashes & ~np.uint64(1) | np.array([[0], [1]], np.uint64)
    terms, term_indices = np.unique(tagged_hashes.ravel(), return_inverse=True)
    return terms, term_indices.reshape(hashes.shape)


def _split_by_bucket(terms: np.ndarray, num_buckets: int) -> list[tuple[int, slice]]:
    """Split sorted terms into equal-width hash ranges, omitting empty buckets."""
    shift = np.uint64(32)
    bucket_ids, starts = np.unique(
        (terms >> shift) * np.uint64(num_buckets) >> shift, return_index=True
    )
    return list(zip(bucket_ids.tolist(), map(slice, starts, [*starts[1:], len(terms)])))


def _decode_term_arrays(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(terms, np.uint64) for terms in rows["terms"].to_pylist()]


def _compress_sums(sums: np.ndarray) -> bytes:
    """Losslessly compress mostly small integers with zigzag encoding, byte shuffling and zstd."""
    zigzag = ((sums << 1) ^ (sums >> 63)).ravel()
    width = np.min_scalar_type(zigzag.max()).itemsize
    byte_planes = (
        zigzag.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    )
    return struct.pack("<qq", len(byte_planes), width) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_sums(compressed: bytes, dimensions: int) -> np.ndarray:
    size, width = struct.unpack_from("<qq", compressed)
    byte_planes = np.frombuffer(
        pa.decompress(compressed[16:], size, "zstd"), np.uint8
    ).reshape(width, -1)
    zigzag = np.stack(list(byte_planes), axis=1).view(f"<u{width}").astype(np.int64)
    return ((zigzag >> 1) ^ -(zigzag & 1)).reshape(-1, dimensions)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
