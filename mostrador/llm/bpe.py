"""Byte-level BPE encoding and decoding on padded matrices.

Text is pre-tokenized into pieces with `SPLIT_PATTERN`. The distinct pieces in a batch are bucketed
by length, and each bucket becomes a padded matrix with one piece per row. Each pass merges the
leftmost lowest-rank pair in every row, shifts the remaining tokens left and removes finished rows.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the layout that
training code memory-maps. Read them with `numpy.frombuffer(ids, "<u4")`.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.llm.kernels import (
    DEFAULT_ARROW_MAX_BYTES,
    binary_array,
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
    iter_value_slices,
)
from mostrador.llm.vocabulary import NO_MERGE, Vocabulary

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
PAD = -1

MAX_MATRIX_CELLS = 1 << 17
LONG_PIECE = 1024


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids without a shuffle. Null or empty text yields an empty value.

    Special token strings are encoded as ordinary text. The result depends only on the text, so
    duplicate rows get the same ids regardless of other columns.
    """
    return map_texts(
        text,
        lambda texts: encode_texts(texts, vocabulary),
        "binary",
        DEFAULT_ARROW_MAX_BYTES,
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null yields an empty value, and unknown ids are skipped.

    A complete id sequence decodes to the UTF-8 text. A partial sequence may end mid-character.
    """

    def decode_batch(values: pa.Array) -> pa.Array:
        slices = iter_value_slices(values.cast(pa.binary()))
        return pa.concat_arrays([decode_ids(chunk, vocabulary) for chunk in slices])

    return F.arrow_udf(decode_batch, "binary")(F.coalesce(ids, F.lit(b"")))


def token_count(ids: Column | str) -> Column:
    return F.floor(F.octet_length(ids) / ID_BYTES)


def decode_ids(values: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = get_string_buffers(values)
    ids = data.view(ID_TYPE)
    tokens = vocabulary.tokens.take(pa.array(ids, mask=ids >= len(vocabulary.tokens)))
    token_bytes, token_offsets = get_string_buffers(pc.fill_null(tokens, b""))
    return binary_array(token_bytes, token_offsets[offsets // ID_BYTES])


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode a batch, splitting and merging each distinct space-delimited segment only once.

    Under the split pattern, a space followed by non-whitespace always starts a piece, and the
    pieces on either side are independent. Texts can therefore be split there up front.
    """
    data, offsets = get_string_buffers(texts)
    is_boundary = _piece_boundary_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = binary_array(data, boundaries).dictionary_encode()
    ids = _encode_segments(segments.dictionary, vocabulary).take(segments.indices)
    text_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    return binary_array(ids.values.to_numpy().astype(ID_TYPE), text_offsets)


def _piece_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces guaranteed to precede non-whitespace. The mask has an extra entry for the end."""
    is_non_whitespace = np.arange(256) > ord(" ")
    is_non_whitespace[MULTIBYTE_SPACE_LEAD_BYTES] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = is_non_whitespace[data[spaces + 1]]
    return is_boundary


def _encode_segments(segments: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each segment.

    A segment that starts a piece in any context is split in the same regex call as its predecessor.
    """
    data, offsets = get_string_buffers(segments)
    can_concat = _piece_boundary_mask(data)[offsets] & (
        np.diff(offsets, append=len(data)) > 1
    )
    runs = binary_array(data, np.union1d([0], offsets[~can_concat]))
    matches = map(
        regex.compile(SPLIT_PATTERN).findall, runs.cast(pa.string()).to_pylist()
    )
    pieces = pa.array(chain.from_iterable(matches), pa.string())
    dict_pieces = pieces.dictionary_encode()
    ids = encode_pieces(dict_pieces.dictionary, vocabulary).take(dict_pieces.indices)
    first_pieces = np.searchsorted(get_string_buffers(pieces)[1], offsets)
    return list_array(ids.values, ids.offsets.to_numpy()[first_pieces])


def encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the list of token ids for each piece. Pieces must be non-empty."""
    data, offsets = get_string_buffers(pieces)
    ids = vocabulary.byte_ids[data]
    lengths = np.diff(offsets)
    buckets = np.ceil(3 * np.log2(lengths)).astype(int)
    for bucket in np.flatnonzero(np.bincount(buckets)):
        piece_indices = np.flatnonzero(buckets == bucket)
        width = lengths[piece_indices].max()
        is_long = width > LONG_PIECE
        height = 1 if is_long else MAX_MATRIX_CELLS // width
        for rows in np.split(piece_indices, range(height, len(piece_indices), height)):
            token_mask = np.arange(width + 1) < lengths[rows, None]
            positions = concat_ranges(offsets[rows], lengths[rows])
            matrix = np.full(token_mask.shape, PAD, np.int32)
            matrix[token_mask] = ids[positions]
            ids[positions] = (_merge_long_row if is_long else _merge_rows)(
                matrix, vocabulary
            )[token_mask]
    return list_array(ids[ids != PAD], lengths_to_offsets(ids != PAD)[offsets])


def _merge_rows(tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to every row until none remain.

    The last column must be padding, since it wraps around as the first column's left neighbour.
    """
    result = np.full_like(tokens, PAD)
    ranks = vocabulary.pairs.ranks(tokens, np.roll(tokens, -1, axis=1))
    row_ids = np.arange(len(tokens))
    while len(row_ids):
        merge_pos = ranks.argmin(1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        done = min_ranks == NO_MERGE
        if done.any():
            result[row_ids[done], : tokens.shape[1]] = tokens[done]
            active_rows = np.flatnonzero(~done)
            tokens, ranks, row_ids, merge_pos, min_ranks = (
                array.take(active_rows, 0)
                for array in (tokens, ranks, row_ids, merge_pos, min_ranks)
            )
        shift_mask = np.arange(tokens.shape[1] - 1) > merge_pos[:, None]
        tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
        ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
        rows = np.arange(len(merge_pos))
        merged = vocabulary.merged[min_ranks]
        tokens[rows, merge_pos] = merged
        ranks[rows, merge_pos] = vocabulary.pairs.ranks(
            merged, tokens[rows, merge_pos + 1]
        )
        ranks[rows, merge_pos - 1] = vocabulary.pairs.ranks(
            tokens[rows, merge_pos - 1], merged
        )
    return result


def _merge_long_row(matrix: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to one very long row, batching merges of the same rank into a single step.

    `_merge_rows` would merge the pairs of that rank from left to right until a merge creates a
    lower-rank pair. Each batched step stops at the same position.
    """
    tokens = matrix[0].copy()
    get_ranks = vocabulary.pairs.ranks
    ranks = get_ranks(tokens, np.roll(tokens, -1))
    while (min_rank := ranks.min()) != NO_MERGE:
        merge_pos = np.flatnonzero(ranks == min_rank)
        run_start = np.maximum.accumulate(
            np.where(np.diff(merge_pos, prepend=-2) > 1, merge_pos, 0)
        )
        merge_pos = merge_pos[(merge_pos - run_start) % 2 == 0]
        merged = np.full(len(merge_pos), vocabulary.merged[min_rank])
        left = get_ranks(
            np.where(
                np.diff(merge_pos, prepend=-3) == 2, merged, tokens[merge_pos - 1]
            ),
            merged,
        )
        right = get_ranks(merged, tokens[merge_pos + 2])
        num_merges = (
            np.append(np.minimum(left, right)[:-1] < min_rank, True).argmax() + 1
        )
        merge_pos = merge_pos[:num_merges]
        tokens[merge_pos], ranks[merge_pos] = merged[0], right[:num_merges]
        ranks[
            np.where(np.diff(merge_pos, prepend=-3) == 2, merge_pos - 2, merge_pos - 1)
        ] = left[:num_merges]
        tokens = np.delete(tokens, merge_pos + 1)
        ranks = np.delete(ranks, merge_pos + 1)
    return np.pad(tokens, (0, matrix.size - len(tokens)), constant_values=PAD)[None]
