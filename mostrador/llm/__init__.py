"""Text corpus preprocessing for language model training.

Covers web page extraction, quality filtering, four deduplication methods, tokenization, packing and
sharding. Documents are rows with an integer `doc_id` and a `text` column. Nothing else in the
library depends on this package.
"""
