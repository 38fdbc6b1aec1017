"""Main content extraction from web pages using tag-path ratios.

Based on Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013). Article blocks share a few
tag paths and contain long, punctuated text, unlike the menus and notices found on other paths.
Text length and punctuation are aggregated per path, smoothed over related paths and combined into
one score. Blocks on paths that score close to the page's maximum are selected as content.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from mostrador.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    TagPath,
    parse_blocks,
)
from mostrador.llm.kernels import map_texts

# Sentence and clause punctuation in Latin, CJK, Arabic and Devanagari scripts.
PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")

CONTENT_THRESHOLD = 0.3

# Add one implicit punctuation mark per this many characters, so unpunctuated text scores above zero.
CHARS_PER_IMPLICIT_PUNCTUATION = 200

# Fraction of a container's feature values that propagates to its parent.
PARENT_PROPAGATION_WEIGHT = 0.1

# Weight of text outside the article, on pages that mark one explicitly.
OUTSIDE_ARTICLE_WEIGHT = 0.02

# A path with multiple blocks and at least this link density is treated as a link list.
LINK_DENSITY_THRESHOLD = 0.8


def main_text(html: Column | str, threshold: float = CONTENT_THRESHOLD) -> Column:
    """Extract a page's content blocks in document order, joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    A path counts as content if it scores at least `threshold` times the highest score. Null, empty
    and contentless pages yield an empty string, and malformed HTML is parsed on a best-effort
    basis. Pages are processed independently without a shuffle, so duplicate rows and other columns
    do not affect the result.
    """

    def kernel(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, threshold) for page in pages.to_pylist()],
            pa.string(),
        )

    return map_texts(html, kernel, "string")


def extract_main_text(html: str, threshold: float = CONTENT_THRESHOLD) -> str:
    blocks, paths = parse_blocks(html)
    features = _compute_path_features(blocks, paths)
    scores = _smooth_path_features(features, paths).prod(1) ** (
        1 / features.shape[1]
    ) * features.any(1)
    is_content = (scores > 0) & (scores >= threshold * scores.max())

    # Headings are too short to score well on their own, so keep those that precede a content block.
    texts, precedes_content = [], False
    for block in reversed(
        [candidate for candidate in blocks if scores[candidate.path]]
    ):
        is_heading = paths[block.path].tag in HEADING_TAGS
        if precedes_content := is_content[block.path] or (
            is_heading and precedes_content
        ):
            texts.append(block.text)
    return "\n".join(reversed(texts))


def _compute_path_features(blocks: list[Block], paths: list[TagPath]) -> np.ndarray:
    """Compute weighted non-link text length and punctuation per path, as totals and block means."""
    sums = np.zeros((len(paths), 4))
    for block in blocks:
        punct_count = len(PUNCTUATION.findall(block.text))
        sums[block.path] += (1, len(block.text), block.link_chars, punct_count)
    block_count, chars, link_chars, punct_count = sums.T
    text_length = chars - link_chars + 1
    totals = np.column_stack(
        [text_length, punct_count + text_length / CHARS_PER_IMPLICIT_PUNCTUATION]
    )

    is_link_list = (block_count > 1) & (link_chars >= LINK_DENSITY_THRESHOLD * chars)
    is_candidate = (
        (block_count > 0)
        & ~is_link_list
        & [not _is_boilerplate(path) for path in paths]
    )
    in_article = is_candidate & [path.in_article for path in paths]
    weights = is_candidate * np.where(
        in_article | ~in_article.any(), 1, OUTSIDE_ARTICLE_WEIGHT
    )
    return (
        np.hstack([totals, totals / np.maximum(block_count, 1)[:, None]])
        * weights[:, None]
    )


def _is_boilerplate(path: TagPath) -> bool:
    return path.furniture or (
        path.in_header and not (path.in_article and path.tag in HEADING_TAGS)
    )


def _smooth_path_features(features: np.ndarray, paths: list[TagPath]) -> np.ndarray:
    """Smooth each path's features with those of its enclosing containers.

    A container aggregates the features of the paths that end in it, plus a small fraction of its
    nested containers' totals (or the full totals within a marked article). Short list items and
    quotes in an article therefore score like its paragraphs, while an adjacent sidebar does not.
    """
    smoothed = features.copy()
    for index in range(len(paths) - 1, 0, -1):
        path = paths[index]
        leaves_container = (
            path.tag in CONTAINER_TAGS and not paths[path.parent].in_article
        )
        smoothed[path.parent] += smoothed[index] * (
            PARENT_PROPAGATION_WEIGHT if leaves_container else 1
        )

    # The body contains the entire page, so top-level containers do not inherit its features.
    for index, path in enumerate(paths):
        if path.parent or path.tag not in CONTAINER_TAGS:
            smoothed[index] = np.maximum(smoothed[index], smoothed[path.parent])
    return smoothed
