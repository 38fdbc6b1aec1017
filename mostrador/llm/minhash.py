"""Word shingling, MinHash signatures and 1-bit MinHash sketches."""

from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.llm.kernels import Words, binary_array, map_texts, mix64, struct_array

SIGNATURE_LENGTH = 256
TOKEN_TYPE = np.dtype("<u2")
SKETCH_WORDS = [f"bits{word}" for word in range(SIGNATURE_LENGTH // 64)]

# Standard deviations allowed above the expected Hamming distance at the similarity threshold.
SKETCH_TOLERANCE = 5

SHINGLES_PER_BATCH = 1024


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `shingle_words` words.

    ASCII letters are lowercased first. A text with fewer words yields one shingle, and a text
    with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.window_hashes(shingle_words)
    shingle_sets = []
    for start, count in zip(words.offsets.tolist(), words.counts().tolist()):
        shingles = np.sort(
            hashes[start : start + max(count - shingle_words + 1, min(count, 1))]
        )
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        shingle_sets.append(shingles[is_first])
    return shingle_sets


def minhash_signature(text: Column | str, shingle_words: int) -> Column:
    """Return a struct column with the MinHash signature of the full text's shingle set.

    `n_shingles` is the set's size and `digest` is its 128-bit hash. `tokens` holds 16 bits of each
    of the `SIGNATURE_LENGTH` MinHash values, and `sketch` holds one more bit of each. The
    probability that two sets share a MinHash value equals their Jaccard similarity.
    """
    multipliers = (
        mix64(np.arange(SIGNATURE_LENGTH, dtype=np.uint64)).astype(np.uint32) | 1
    )

    def kernel(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        signatures = np.full(
            (len(shingle_sets), SIGNATURE_LENGTH), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), SHINGLES_PER_BATCH):
                permuted = np.outer(
                    multipliers, odd_hashes[start : start + SHINGLES_PER_BATCH]
                )
                np.minimum(signature, permuted.min(1), out=signature)
        mixed_hashes = mix64(signatures.astype(np.uint64))
        tokens = mixed_hashes.astype(TOKEN_TYPE)
        sketch_bits = np.packbits(mixed_hashes.view(np.int64) < 0, axis=1).view(
            np.int64
        )
        return struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            tokens=binary_array(
                tokens, np.arange(len(shingle_sets) + 1) * SIGNATURE_LENGTH
            ),
            sketch=struct_array(**dict(zip(SKETCH_WORDS, sketch_bits.T))),
        )

    sketch_fields = ", ".join(f"{word}: long" for word in SKETCH_WORDS)
    fields = f"n_shingles: long, digest: binary, tokens: binary, sketch: struct<{sketch_fields}>"
    return map_texts(text, kernel, f"struct<{fields}>")


def passes_sketch_filter(left: Column, right: Column, similarity: float) -> Column:
    """Check whether the sketches' Hamming distance is within the bound for Jaccard `similarity`."""
    p_mismatch = (1 - similarity) / 2
    max_distance = (
        SIGNATURE_LENGTH * p_mismatch
        + SKETCH_TOLERANCE * sqrt(SIGNATURE_LENGTH * p_mismatch * (1 - p_mismatch))
        + 1
    )
    word_distances = (
        F.bit_count(left[word].bitwiseXOR(right[word])) for word in SKETCH_WORDS
    )
    return sum(word_distances) <= int(max_distance)
