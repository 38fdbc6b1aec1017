"""Per-text counts and ratios used by quality filtering rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.llm.kernels import (
    Words,
    map_texts,
    segment_sums,
    concat_ranges,
    struct_array,
)

SYMBOL = "[#*$%&|<>]"
SENTENCE_END = "[.!?…。！？][\"'”»)]*$"
REPEAT_WINDOW = 3

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": f"characters of {SYMBOL}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_upper_words": "words all in capitals",
    "n_letter_words": "words with a letter",
    "n_sentence_ends": "words that end a sentence",
}

# Maps each ratio to its (numerator, denominator). The unique word ratio is omitted because it
# decreases with length, so a rule based on it would reject long, high-quality texts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "sentence_end_share": ("n_sentence_ends", "n_words"),
}


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `COUNTS` and `RATIOS` for the full text; all are 0 if it has no words."""
    fields = [
        *(f"{name}: long" for name in COUNTS),
        *(f"{name}: double" for name in RATIOS),
    ]
    return map_texts(text, _compute_statistics, f"struct<{', '.join(fields)}>")


def statistics_vector(text: Column | str, names: list[str]) -> Column:
    """Return the named text statistics as an array of doubles."""

    def to_vector(statistics: Column) -> Column:
        return F.array(*(statistics[name].cast("double") for name in names))

    return F.transform(F.array(text_statistics(text)), to_vector)[0]


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    vocabulary = words.vocabulary

    def sum_per_text(values: pa.Array) -> np.ndarray:
        return segment_sums(
            values.to_numpy(zero_copy_only=False)[words.codes], words.offsets
        )

    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": words.counts(),
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, SYMBOL)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(_repeated_window_mask(words), words.offsets),
        "n_lines": n_lines,
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_sentence_ends": sum_per_text(
            pc.match_substring_regex(vocabulary, SENTENCE_END)
        ),
    }
    ratios = {
        name: counts[numerator] / np.maximum(counts[denominator], 1)
        for name, (numerator, denominator) in RATIOS.items()
    }
    return struct_array(**counts, **ratios)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    codes = lines.dictionary_encode().indices.to_numpy()
    is_first = _is_first_occurrence(
        _factorize_pairs(line_lists.value_parent_indices().to_numpy(), codes)
    )
    return segment_sums(has_word, offsets), segment_sums(has_word & is_first, offsets)


def _repeated_window_mask(words: Words) -> np.ndarray:
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts() - REPEAT_WINDOW + 1, 0)
    )
    window_codes = words.owners()[starts]
    for shift in range(REPEAT_WINDOW):
        window_codes = _factorize_pairs(window_codes, words.codes[starts + shift])
        is_repeated = np.bincount(window_codes)[window_codes] > 1
        starts = starts[is_repeated]
        window_codes = window_codes[is_repeated]
    mask = np.zeros(len(words.codes), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode distinct pairs as 0-based integer codes, in order of first appearance."""
    pairs = left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def _is_first_occurrence(pair_codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(pair_codes), prepend=-1) > 0
