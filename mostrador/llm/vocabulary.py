"""Byte-level BPE vocabularies, with merges stored in a hash table for vectorised NumPy lookups."""

import base64
import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mostrador.llm.kernels import GOLDEN_GAMMA

NO_MERGE = np.iinfo(np.int32).max
EMPTY_SLOT = np.iinfo(np.int64).max


class PairTable:
    """Maps pairs of token ids to merge ranks, using open addressing with linear probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, EMPTY_SLOT)
        self._ranks = np.full(1 << self._bits, NO_MERGE, np.int32)
        keys, slots = self._home(left, right)
        while len(keys):
            is_empty = self._keys[slots] == EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or `NO_MERGE` if it has none or either id is negative."""
        keys, slots = self._home(left.ravel(), right.ravel())
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != EMPTY_SLOT))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) & (len(self._keys) - 1)
            stored_keys = self._keys[next_slots]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != EMPTY_SLOT)
            ]
        return self._ranks[slots].reshape(left.shape)

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).view(np.int64)


class Vocabulary(NamedTuple):
    """BPE lookup tables: id to bytes, byte to id, pair to merge rank, and rank to merged id."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: PairTable
    merged: np.ndarray

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a `.tiktoken` file. A pair merges at the rank of its concatenation, if it has one."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        token_ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (token_ids[token[:split_at]], token_ids[token[split_at:]], rank)
            for token, rank in token_ids.items()
            for split_at in range(1, len(token))
            if token[:split_at] in token_ids and token[split_at:] in token_ids
        ]
        return cls._build(token_ids, merges, range(max(token_ids.values()) + 1))

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE model in `tokenizers` format, using only its listed merges."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_plain
            or pre_tokenizer.get("add_prefix_space")
            or tokenizer.get("normalizer")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = tokenizer["model"]["vocab"]
        raw_merges = tokenizer["model"]["merges"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        ]
        byte_decoder = _build_byte_alphabet()
        return cls._build(
            {
                token.translate(byte_decoder).encode("latin-1"): token_id
                for token, token_id in vocab.items()
            },
            [
                (vocab[left], vocab[right], rank)
                for rank, (left, right) in enumerate(pairs)
            ],
            [vocab[left + right] for left, right in pairs],
        )

    @classmethod
    def _build(
        cls, token_ids: dict[bytes, int], merges: list[tuple], merged_ids
    ) -> "Vocabulary":
        id_to_token = {token_id: token for token, token_id in token_ids.items()}
        return cls(
            pa.array(
                [
                    id_to_token.get(token_id, b"")
                    for token_id in range(max(id_to_token) + 1)
                ],
                pa.binary(),
            ),
            np.array([token_ids[bytes([byte])] for byte in range(256)], np.int32),
            PairTable(*np.array(merges, np.int32).reshape(-1, 3).T),
            np.array(merged_ids, np.int32),
        )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 up to the space and non-printable Latin-1 bytes they encode."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 0x100))
