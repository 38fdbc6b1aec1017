"""Packed sequences contain every token exactly once, with little padding and balanced steps."""

import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mostrador.llm.packing import assemble_sequences, pack_documents
from mostrador.llm.queries import TOKENIZER_FILE, packed_pieces
from mostrador.llm.tiers import pack_tiers, group_into_steps
from mostrador.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.compare import sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, read_sample_column


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_contiguous(pieces: pd.DataFrame, group_col: str, offset_col: str) -> None:
    ordered = pieces.sort_values([group_col, offset_col])
    assert (
        (ordered.groupby(group_col).length.cumsum() - ordered.length)
        .eq(ordered[offset_col])
        .all()
    )


def test_report_covers_documents_and_sequences_without_gaps_or_overlaps(
    spark, sample, token_ids
):
    pieces = packed_pieces(spark, sample).toPandas()
    ids = [
        np.array(token_ids(text), "<u4")
        for text in read_sample_column(sample, "documents", "text")
    ]
    assert list(pieces.groupby("doc_id").length.sum()) == list(map(len, ids))
    for piece in pieces.itertuples():
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert_contiguous(pieces, "doc_id", "start")
    assert_contiguous(pieces, "sequence_id", "offset")

    sequences = pieces.groupby(["sequence_id", "tier"], as_index=False).length.sum()
    assert (
        set(sequences.tier) == {512, 1024, 2048}
        and sequences.length.le(sequences.tier).all()
    )
    assert sequences.length.sum() > 0.99 * sequences.tier.sum()
    assert len(pieces) < 1.2 * sum(-(-len(tokens) // 2048) for tokens in ids)
    assert pieces.groupby("step").tier.nunique().eq(1).all()


def test_packing_edge_case_rows_is_independent_of_partitioning(spark, token_ids):
    vocabulary = Vocabulary.from_tokenizer_json(resolve_tokenizer_path(TOKENIZER_FILE))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "no id"), (9, "again")] * 9,
        (10, "long one " * 9000),
    ]
    docs = documents(spark, rows, clashing=True)
    pieces, repartitioned_pieces, empty_pieces = (
        pack_documents(df, vocabulary, 1, tiers=[8, 32], slack=0, pool_documents=9)
        for df in (docs, docs.repartition(5), docs.limit(0))
    )
    assert (
        sorted_tuples(pieces) == sorted_tuples(repartitioned_pieces)
        and empty_pieces.isEmpty()
    )

    token_counts = Counter()
    for sequence in assemble_sequences(pieces, pad_id=99_999).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        num_tokens = sum(sequence.lengths)
        assert ids[num_tokens:] == [99_999] * (sequence.tier - num_tokens)
        token_counts.update(ids[:num_tokens])
    assert token_counts == Counter(
        token for _, text in rows for token in token_ids(text)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 32), max_size=80), st.integers(0, 3))
def test_at_most_one_window_is_underfilled(lengths, slack):
    windows = pack_tiers(lengths, [8, 16, 32], slack)
    pieces = [piece for window in windows for piece in window.pieces]
    tokens = [
        (piece.source, piece.skipped + i)
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(tokens) == [
        (row, i) for row, size in enumerate(lengths) for i in range(size)
    ]
    assert all(piece.length for piece in pieces) and all(
        window.gap >= 0 for window in windows
    )
    assert sum(window.gap > slack * (window.size == 32) for window in windows) <= 1


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    windows = pack_tiers([27, 5, 8, 10, 6], [8, 16, 32], 0)
    layout = [
        (window.size, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert layout == [(32, [27, 5]), (16, [10, 6]), (8, [8])]


def test_steps_balance_attention_cost_across_devices():
    rng = random.Random(0)
    lengths = [min(2048, 1 + int(rng.lognormvariate(6, 1))) for _ in range(3000)]
    steps = group_into_steps(pack_tiers(lengths, [512, 1024, 2048], 8), 4, 2048)
    costs = np.array(
        [[sum(w.attention_cost() for w in batch) for batch in step] for step in steps]
    )
    assert costs.max(1).sum() < 1.03 * costs.mean(1).sum()
