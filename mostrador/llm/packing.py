"""Packing tokenized documents into training sequences of several lengths.

Documents are chunked to the maximum sequence length and hash-partitioned into pools of bounded
size in the job's only shuffle. Each pool is an unbiased sample of the corpus, packed independently.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.bpe import ID_BYTES, encode, token_count
from mostrador.llm.tiers import pack_tiers, group_into_steps
from mostrador.llm.vocabulary import Vocabulary

TIERS = (512, 1024, 2048)

# The number of pools is chosen to keep the average pool within both limits.
POOL_DOCUMENTS = 2048
POOL_TEXT_BYTES = 8 << 20

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, tier long, step long, device long"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    slack: int = 8,
    num_devices: int = 8,
    pool_documents: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    A document is the token ids of its full text followed by `eos_id`, `doc_tokens` in total. A
    piece holds `length` of them in `ids`, beginning at `start`, and is placed at `offset` in
    sequence `sequence_id`. That sequence has a capacity of `tier` tokens and is assigned to
    `device` in training step `step`. Every token belongs to exactly one piece. Sequences are
    completely filled, except for one per pool and up to `slack` unused tokens in those of the
    longest tier. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just `eos_id`. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    tiers = sorted(set(tiers))
    max_length = tiers[-1]
    num_docs, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    num_pools = max(
        1, ceil(num_docs / pool_documents), ceil((text_bytes or 0) / POOL_TEXT_BYTES)
    )

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, tiers, slack, num_devices)

    token_ids = F.concat(
        encode("text", vocabulary), F.lit(eos_id.to_bytes(ID_BYTES, "little"))
    )
    chunk_starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(max_length))
    return (
        docs.select(F.col("doc_id").cast("long"), token_ids.alias("ids"))
        .withColumn("doc_tokens", token_count("ids"))
        .withColumn("start", F.explode(chunk_starts))
        .withColumn(
            "ids",
            F.substring("ids", F.col("start") * ID_BYTES + 1, max_length * ID_BYTES),
        )
        .withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_pools))
        )
        .groupBy("pool")
        .applyInArrow(pack, PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with `ids` padded to its tier and the `lengths` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id", "tier", "step", "device").agg(
        sorted_pieces.alias("parts")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded_ids = F.rpad(token_ids, (F.col("tier") * ID_BYTES).cast("int"), padding)
    return sequences.withColumns(
        {"ids": padded_ids, "lengths": F.col("parts.length")}
    ).drop("parts")


def _pack_pool(
    pool: pa.Table, tiers: Sequence[int], slack: int, num_devices: int
) -> pa.Table:
    # Sort so that task retries produce the same sequences.
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    chunks = pool["ids"].to_pylist()
    windows = pack_tiers([len(chunk) // ID_BYTES for chunk in chunks], tiers, slack)

    placements = []
    base_id = pool["pool"][0].as_py() << 32
    sequence_id = base_id
    for step, device_batches in enumerate(
        group_into_steps(windows, num_devices, tiers[-1]), base_id
    ):
        for device, batch in enumerate(device_batches):
            for window in batch:
                offset = 0
                for piece in window.pieces:
                    placements.append(
                        (*piece, sequence_id, offset, window.size, step, device)
                    )
                    offset += piece.length
                sequence_id += 1

    lengths, source_rows, chunk_offsets, *placement_columns = np.array(
        placements, np.int64
    ).T
    byte_ranges = zip(
        source_rows, chunk_offsets * ID_BYTES, (chunk_offsets + lengths) * ID_BYTES
    )
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(source_rows),
            "start": pool["start"].to_numpy()[source_rows] + chunk_offsets,
            "length": lengths,
            "ids": pa.array(
                [chunks[row][start:end] for row, start, end in byte_ranges], pa.binary()
            ),
            "doc_tokens": pool["doc_tokens"].take(source_rows),
            **dict(
                zip(
                    ("sequence_id", "offset", "tier", "step", "device"),
                    placement_columns,
                )
            ),
        }
    )
