"""Tests that word splitting and hashing depend only on the text, regardless of batching."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mostrador.llm.kernels import Words, hash_strings, iter_value_slices
from tests.llm.made_up import words

TEXTS_STRATEGY = st.lists(st.text("ab\x00é \n\x0b\x1c\xa0", max_size=30), max_size=12)


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS_STRATEGY)
def test_hashes_match_iff_strings_are_equal(texts):
    hashes = hash_strings(pa.array(["skipped", *texts])[1:]).tolist()
    assert hashes == [hash_strings(pa.array([text]))[0] for text in texts]
    assert len(set(hashes)) == len(set(texts))


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS_STRATEGY)
def test_hashes_match_iff_windows_are_equal(texts):
    slices = iter_value_slices(pa.array(texts, pa.string()), batch_bytes=40)
    hashes = [
        value for batch in slices for value in Words.of(batch).window_hashes(3).tolist()
    ]
    windows = [
        tuple(tokens[i : i + 3])
        for tokens in map(words, texts)
        for i in range(len(tokens))
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )
