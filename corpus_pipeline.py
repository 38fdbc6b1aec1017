"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages but the last preserve their input
columns; the last returns sequence segments with their token ids. Handling of nulls, duplicate rows
and extra columns follows each stage's underlying operator. Empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.line_dedup import remove_repeated_lines
from mostrador.llm.near_dedup import drop_near_duplicates
from mostrador.llm.packing import pack_documents
from mostrador.llm.quality_classifier import train_classifier
from mostrador.llm.queries import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILE,
    read_corpus_table,
    read_training_labels,
)
from mostrador.llm.rows import unwrap_rows, wrap_rows
from mostrador.llm.substring_dedup import remove_repeated_passages
from mostrador.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from mostrador.session import stage_final_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table in `sf_dir`."""
    return train_classifier(docs, read_training_labels(spark, sf_dir)).accepted(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    return _apply_text_removal(docs, remove_repeated_lines)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents that become blank."""
    return _apply_text_removal(docs, remove_repeated_passages)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    vocabulary = Vocabulary.from_tokenizer_json(resolve_tokenizer_path(TOKENIZER_FILE))
    return pack_documents(docs, vocabulary, END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", keep_one_per_class),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_final_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs


def _apply_text_removal(
    docs: DataFrame, removal_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `removal_fn`, update `n_chars` for changed documents and drop any that become blank."""
    cleaned_df = removal_fn(wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text")))
    is_unchanged = F.col("n_removed") == 0
    column_updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(text_length)
    return unwrap_rows(
        cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S")), **column_updates
    )
