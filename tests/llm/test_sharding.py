"""Shards contain every record exactly once, with contiguous slots and balanced byte sizes."""

import random
import zlib
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from mostrador.llm.queries import shard_placements
from mostrador.llm.sharding import RANGES_PER_SHARD, shard_records, write_shards
from mostrador.session import stage
from tests.compare import largest_task_share, sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, read_sample_column


def assert_balanced_and_contiguous(assignments: pd.DataFrame, num_shards: int) -> None:
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    sizes = (
        assignments.groupby("shard")["size"]
        .sum()
        .reindex(range(num_shards), fill_value=0)
    )
    assert sizes.sum() == assignments["size"].sum()
    tolerance = max(2 * sizes.mean() / RANGES_PER_SHARD, assignments["size"].max())
    assert (sizes - sizes.mean()).abs().max() <= tolerance


def test_report_assigns_every_document_without_python_udfs(spark, sample, capsys):
    report = shard_placements(spark, sample)
    assignments = report.toPandas().sort_values("doc_id")
    texts = [text.encode() for text in read_sample_column(sample, "documents", "text")]
    assert list(assignments["size"]) == [len(text) + 16 for text in texts]
    assert list(assignments.text_crc32) == list(map(zlib.crc32, texts))
    assert_balanced_and_contiguous(assignments, 40)
    report.explain()
    assert "Python" not in capsys.readouterr().out


def test_hot_key_is_split_across_shards(spark, as_if_large, tmp_path):
    rng = random.Random(0)
    texts = [f"{i // 2} " * (1 + i // 2 % 9) for i in range(6000)] + ["same" * 9] * 3000
    rng.shuffle(texts)
    sharded = shard_records(stage(documents(spark, enumerate(texts))), 7)
    assignments = sharded.toPandas()
    assert_balanced_and_contiguous(assignments, 7)
    assert largest_task_share(sharded) < 0.25
    assert Counter(assignments.groupby("text").shard.nunique() > 1) == {
        False: 3000,
        True: 1,
    }

    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == list(
        assignments[assignments.shard == 3].sort_values("slot").doc_id
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate(EDGE_CASE_TEXTS),
            *[(None, "x"), (7, "y")] * 9,
            (2**63 - 1, "z" * 10**6),
        ],
    ],
)
def test_preserves_edge_case_rows_and_extra_columns(spark, rows):
    docs = documents(spark, rows, clashing=True)
    sharded = shard_records(docs, 40)
    assert sorted_tuples(sharded.drop("size", "shard", "slot")) == sorted_tuples(docs)
    assert_balanced_and_contiguous(sharded.toPandas(), 40)
