"""Tests that BPE encoding matches the reference tokenizers and that decoding round-trips."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mostrador.llm import bpe
from mostrador.llm.queries import RANKS_FILE, TOKENIZER_FILE, token_digests
from mostrador.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.compare import sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, read_sample_column
from tests.made_up import make_df

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\x85\x1c 　'é1!«😀",
    " ",
    "s",
    "ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join) | st.text()
)


def load_tiktoken_encoding(path) -> tiktoken.Encoding:
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        path.stem, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> list[list[int]]:
    encoded = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert bpe.decode_ids(encoded, vocabulary).to_pylist() == [
        text.encode() for text in texts
    ]
    return [np.frombuffer(value, "<u4").tolist() for value in encoded.to_pylist()]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(resolve_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return load_tiktoken_encoding(resolve_tokenizer_path(RANKS_FILE))


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, max_size=8))
@example(["  ", " ", "0"])
def test_matches_tiktoken_on_arbitrary_batches(vocabulary, library, texts):
    assert encode_texts(texts, vocabulary) == list(map(library.encode_ordinary, texts))


def test_matches_tiktoken_on_long_pieces(vocabulary, library):
    letters = "".join(random.Random(0).choices("abcdeht", k=9000))
    texts = [
        "a" * 20_001,
        " " * 3000 + "x",
        "ab" * 2000,
        "-" * 4097,
        letters,
        letters[:1000],
    ]
    assert encode_texts(texts, vocabulary) == list(map(library.encode_ordinary, texts))


@pytest.mark.parametrize("seed", range(8))
def test_matches_tiktoken_with_non_monotonic_merge_ranks(tmp_path, monkeypatch, seed):
    rng = random.Random(seed)
    merged_tokens = {
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))): 0 for _ in range(40)
    }
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    path = tmp_path / "made_up.tiktoken"
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    path.write_bytes(b"".join(lines))
    monkeypatch.setattr(bpe, "LONG_PIECE", 20)
    texts = ["".join(rng.choices("aab", k=length)) for length in range(1, 80)]
    expected = list(map(load_tiktoken_encoding(path).encode_ordinary, texts))
    assert encode_texts(texts, Vocabulary.from_ranks(path)) == expected


def test_tokenizer_json_matches_hugging_face_tokenizer(sample):
    path = resolve_tokenizer_path(TOKENIZER_FILE)
    rng = random.Random(0)
    texts = read_sample_column(sample, "documents", "text")[:100]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=12)) for _ in range(500)]
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(texts, Vocabulary.from_tokenizer_json(path)) == expected
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_digests_match_reference_for_every_document(spark, sample, library):
    def compute_digests(text: str) -> tuple:
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = map(compute_digests, read_sample_column(sample, "documents", "text"))
    assert [row[1:] for row in sorted_tuples(token_digests(spark, sample))] == list(
        expected
    )


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "twice", "twice", "long text " * 700_000]]
)
def test_edge_case_texts_round_trip(spark, vocabulary, texts):
    docs = documents(spark, ((None, text) for text in texts), clashing=True)
    decoded = docs.select(bpe.decode(bpe.encode("text", vocabulary), vocabulary))
    assert sorted_tuples(decoded) == sorted(((text or "").encode(),) for text in texts)


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, vocabulary):
    ids = make_df(
        spark, "ids binary", [(None,), (np.array([64, 10**9, 65], "<u4").tobytes(),)]
    )
    assert sorted_tuples(ids.select(bpe.decode("ids", vocabulary))) == [
        (b"",),
        (b"ab",),
    ]
