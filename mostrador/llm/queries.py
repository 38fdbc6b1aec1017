"""Queries that run each operator with production settings on a full table in a corpus directory.

The directory contains `documents`, `labels`, `pages` and `embeddings` as Parquet. The queries
return counts and digests instead of texts and tokens, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm import bpe
from mostrador.llm.embedding_dedup import find_near_duplicate_vectors
from mostrador.llm.html_extraction import main_text
from mostrador.llm.line_dedup import remove_repeated_lines
from mostrador.llm.near_dedup import cluster_near_duplicates
from mostrador.llm.packing import pack_documents
from mostrador.llm.quality_classifier import MIN_SCORE, train_classifier
from mostrador.llm.quality_rules import apply_rules, learn_rules
from mostrador.llm.sharding import shard_records
from mostrador.llm.substring_dedup import remove_repeated_passages, normalize_whitespace
from mostrador.llm.vocabulary import Vocabulary, resolve_tokenizer_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out from the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "labels").filter(~is_held_out())


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's base counts and whether it passes the fixed and learned rules."""
    docs = read_corpus_table(spark, source, "documents")
    rules = learn_rules(docs, read_corpus_table(spark, source, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rule_results = apply_rules(docs.select("doc_id", "text"), rules)
    return rule_results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def shard_placements(
    spark: SparkSession, source: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by size in bytes."""
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return shard_records(docs, num_shards).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, source, "documents")
    classifier = train_classifier(docs, read_training_labels(spark, source))
    scores = classifier.scored(docs.select("doc_id", "text"))
    scores_with_split = scores.select(
        "doc_id", is_held_out().alias("held_out"), "score"
    )
    return scores_with_split.withColumn(
        "predicted", (F.col("score") >= MIN_SCORE).cast("int")
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, keeping first occurrences."""
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def token_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_ranks(
        resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)
    )
    docs = read_corpus_table(spark, source, "documents")
    return docs.select("doc_id", bpe.encode("text", vocabulary).alias("ids")).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_corpus_table(spark, source, "pages")
    extracted = pages.select("page_id", "url", main_text("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    vocabulary = Vocabulary.from_tokenizer_json(
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    pieces = pack_documents(
        read_corpus_table(spark, source, "documents"), vocabulary, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def vector_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's edge count and cluster at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_corpus_table(spark, source, "embeddings"))


def document_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster at a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_corpus_table(spark, source, "documents")
    return cluster_near_duplicates(docs, shingle_words=3, min_similarity=0.85)


def deduplicated_words(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a digest of the kept text."""
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs).withColumn(
        "kept", normalize_whitespace("text")
    )
    n_bytes = F.octet_length("kept")
    n_spaces = n_bytes - F.octet_length(F.replace("kept", F.lit(" ")))
    n_words = F.when(n_bytes > 0, n_spaces + 1).otherwise(0) + F.col("n_removed")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", n_words.alias("n_words"), "n_removed", digest)
