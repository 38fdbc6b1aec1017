"""Shared utilities for NumPy kernels: size-bounded text batches, word splitting and hashing."""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20

# Spark defaults to 64 MB Arrow batches, and the JVM and Python each hold several off-heap copies.
ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_MAX_BYTES = 6 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Pickle kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `kernel` to size-bounded slices of `clean_text(text)`, giving a `return_type` column."""
    limit_arrow_batch_size(SparkSession.active())

    def apply_kernel(texts: pa.Array) -> pa.Array:
        slices = iter_value_slices(texts.cast(pa.string()), batch_bytes)
        return pa.concat_arrays([kernel(chunk) for chunk in slices])

    # Mark the UDF nondeterministic so the optimizer does not duplicate it for each use of its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(clean_text(text))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a conservative Arrow batch size limit unless the session already configures one."""
    spark.conf.set(
        ARROW_MAX_BYTES_KEY,
        spark.conf.get(ARROW_MAX_BYTES_KEY, str(DEFAULT_ARROW_MAX_BYTES)),
    )


def clean_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_value_slices(
    values: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole strings that exceed `batch_bytes` by at most one string."""
    return (values[row_slice] for row_slice in _slice_by_bytes(values, batch_bytes))


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the byte size of `column`, as in `iter_value_slices`."""
    for batch in filter(len, batches):
        yield from (
            batch[row_slice]
            for row_slice in _slice_by_bytes(batch[column], BATCH_BYTES)
        )


def _slice_by_bytes(values: pa.Array, batch_bytes: int) -> Iterator[slice]:
    batch_ids = (
        lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1] // batch_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(values)]
    return map(slice, boundaries, boundaries[1:])


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, split on ASCII whitespace.

    The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i+1]]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts())

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.codes)) + self.owners() * width
        size = len(self.codes) + len(self.offsets) * width
        padded = np.zeros(size + width, np.uint64)
        padded[positions] = hash_strings(self.vocabulary)[self.codes]
        hashes = np.zeros(size, np.uint64)
        for shift in range(width):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + size]
        return mix64(hashes[positions])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by mixing and summing its 8-byte blocks."""
    data, offsets = get_string_buffers(strings)
    lengths = np.diff(offsets)
    block_counts = (lengths + 7) // 8
    string_ids = lengths_to_segment_ids(block_counts)
    byte_offsets = 8 * concat_ranges(0, block_counts)
    unaligned_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    excess_bits = 8 * np.maximum(byte_offsets + 8 - lengths[string_ids], 0)
    values = unaligned_view[offsets[string_ids] + byte_offsets] << excess_bits.astype(
        np.uint64
    )
    position_hashes = mix64(
        (lengths[string_ids].astype(np.int64) << 32 | byte_offsets).view(np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(mix64(values ^ position_hashes)))
    return np.diff(prefix_sums[lengths_to_offsets(block_counts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values with SplitMix64, a bijection where each output bit depends on all input bits."""
    values = values + GOLDEN_GAMMA
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + lengths[i])` for every `i`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment defined by `offsets`."""
    return np.diff(lengths_to_offsets(values)[offsets])


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's data buffer and the string offsets into that view."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment defined by `offsets`."""
    offsets = pa.array(offsets.astype(np.int64) * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
