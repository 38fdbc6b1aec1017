"""Each pipeline stage removes its injected defect and leaves clean documents unchanged."""

import random
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mostrador.llm.queries import TOKENIZER_FILE, read_corpus_table
from mostrador.llm.vocabulary import resolve_tokenizer_path
from mostrador.session import stage
from tests.compare import sorted_tuples
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, documents, words

JUNK, COPY, NEAR_COPY, QUOTING, NULL_TEXT = range(1000, 1005)
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa"]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    def random_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    return " ".join(
        f"{' '.join(random_word() for _ in range(9)).capitalize()}."
        for _ in range(num_sentences)
    )


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write a synthetic corpus of clean prose, low-quality text and one test case per stage."""
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: "\n".join(random_prose(rng, 8) for _ in range(3))
        for doc_id in range(120)
    }
    texts |= {
        doc_id: random_prose(rng, 9).upper().replace(" ", "!! ")
        for doc_id in [*range(120, 180), JUNK]
    }
    texts[COPY] = texts[0]
    texts[NEAR_COPY] = texts[1].replace("\n", " Changed. ")
    texts[QUOTING] = (
        f"{random_prose(rng, 9)} {' '.join(words(texts[2])[9:63])} {random_prose(rng, 9)}"
    )
    texts[NULL_TEXT] = None
    rows = [
        {"doc_id": doc_id, "text": texts[doc_id], "n_chars": len(texts[doc_id] or "")}
        for doc_id in texts
    ]
    rows += [rows[3], {"doc_id": None, "text": random_prose(rng, 24), "n_chars": None}]
    pq.write_table(pa.Table.from_pylist(rows), corpus_dir / "documents.parquet")
    labels = pa.table({"doc_id": range(180), "quality": [1] * 120 + [0] * 60})
    pq.write_table(labels, corpus_dir / "labels.parquet")
    return str(corpus_dir), texts


def test_every_stage_takes_effect(spark, corpus):
    corpus_dir, texts = corpus
    extra_cols = [
        F.lit(name).alias(name)
        for name in [*CONFLICTING_COLUMN_NAMES, "n_removed", "kept"]
    ]
    docs = input_docs = read_corpus_table(spark, corpus_dir, "documents").select(
        "*", *extra_cols
    )
    remaining_ids = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        rows = {row.doc_id: row for row in docs.collect()}
        assert (
            all(rows[doc_id].text == texts[doc_id] for doc_id in range(120))
            and None in rows
        )
        remaining_ids.append(rows.keys() - {*range(120), None})
    assert remaining_ids == [
        {COPY, NEAR_COPY, QUOTING},
        {NEAR_COPY, QUOTING},
        {QUOTING},
        {QUOTING},
    ]
    assert len(words(rows[QUOTING].text)) == 2 * 81
    assert rows[QUOTING].n_chars == len(rows[QUOTING].text)

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    packed = {}
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
        .orderBy("start")
        .collect()
    ):
        packed.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in packed.items()}
    assert decoded == {doc_id: row.text or "" for doc_id, row in rows.items()}


def test_drops_single_repeated_line(spark, tmp_path):
    # The notice is synthetic test data.
    notice = "All rights reserved."
    texts = [f"a\n{notice}\nb", f"c\n{notice}\nd", notice]
    docs = documents(spark, enumerate(texts))
    deduplicated = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    assert sorted_tuples(deduplicated) == [(0, texts[0]), (1, "c\nd")]


def test_empty_corpus_yields_no_sequences(spark, corpus, tmp_path):
    shutil.copyfile(f"{corpus[0]}/labels.parquet", tmp_path / "labels.parquet")
    empty_table = pq.read_table(f"{corpus[0]}/documents.parquet")[:0]
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in pieces.columns and pieces.isEmpty()
