"""Tests for main text extraction with and without semantic markup. All pages here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mostrador.llm.html_extraction import extract_main_text, main_text
from mostrador.llm.queries import page_texts
from tests.compare import sorted_tuples
from tests.llm.made_up import documents, read_sample_column

FIRST_PARAGRAPH = "The river rose at night, and by dawn the lower town was under water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers say the old wall, built in haste, had been failing for years; few listened."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS = "<ul>" + '<li><a href="/x">Another story, worth a look.</a></li>' * 9 + "</ul>"
COMMENT = f"<p>I saw it, too. {FIRST_PARAGRAPH * 3}</p>"

PAGES = {
    "no hints at all": (
        f"<div>{LINKS}</div><div><div>{BODY}</div><div>Buy boots</div></div><div>(c) Paper</div>",
        EXPECTED_TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}Log in<td>{BODY}<tr><td>Imprint</table>",
        EXPECTED_TEXT,
    ),
    "bare body": (f"<h1>Flood</h1>{BODY}<div>Imprint</div>", f"Flood\n{EXPECTED_TEXT}"),
    "heading beside the text": (
        f"<div><h2>Menu</h2><div>Home</div></div><div><h1>Flood</h1><div>{BODY}</div></div>",
        f"Flood\n{EXPECTED_TEXT}",
    ),
    "short blocks within": (
        f"<div>{BODY}<h2>Needs</h2><ul><li>Sand<li>Pumps</ul><blockquote>Why?</blockquote></div>",
        f"{EXPECTED_TEXT}\nNeeds\nSand\nPumps\nWhy?",
    ),
    "comments longer than the article": (
        f'<div>{BODY}</div><section id="comments"><article>{COMMENT * 5}</article></section>',
        EXPECTED_TEXT,
    ),
    "furniture inside the article": (
        f"<header><h1>Paper</h1></header><article><header><h1>Flood</h1></header>{BODY}"
        f'<div class="adSlot">{FIRST_PARAGRAPH}</div><aside>{FIRST_PARAGRAPH}</aside><form><p>{FIRST_PARAGRAPH}</form>'
        f'<p hidden>{FIRST_PARAGRAPH}<p style="display: none">{FIRST_PARAGRAPH}<footer>Tags</footer></article>',
        f"Flood\n{EXPECTED_TEXT}",
    ),
    "tiny article": (
        f"<div>{FIRST_PARAGRAPH}</div><article><p>Closed today.</article>",
        "Closed today.",
    ),
    "layout class": (
        f'<div class="has-sidebar">{BODY}<div class="sidebar">{FIRST_PARAGRAPH}</div></div>',
        EXPECTED_TEXT,
    ),
    "inline markup and references": (
        '<p>Fish &amp; ch<b>ip</b>s,\n\t cost &#163;5&nbsp; <a href="/">here</a> &lt;now&gt;.',
        "Fish & chips, cost £5 here <now>.",
    ),
    "scripts and unclosed tags": (
        '<title>T</title><script>var t="</p><p>no";</script>'
        f"<p><b>{FIRST_PARAGRAPH}<br><!-- x --><p>{SECOND_PARAGRAPH}",
        EXPECTED_TEXT,
    ),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{FIRST_PARAGRAPH}</footer>", ""),
    "deep nesting": ("<div><span>" * 5000 + BODY, EXPECTED_TEXT),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    page, expected = PAGES[name]
    assert extract_main_text(page) == expected


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("< </ > <![ <!-- & &# p li td a b div script x . ' =".split())
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n"))


def test_page_texts_extracts_article_from_every_sample_page(spark, sample):
    def extract_article(page: str) -> tuple[str, int]:
        parts = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (html.unescape(re.sub("<[^>]*>", "", part)).split() for part in parts)
        text = "\n".join(" ".join(block) for block in blocks if block)
        return text, len(text)

    expected = map(extract_article, read_sample_column(sample, "pages", "html"))
    assert [row[2:] for row in sorted_tuples(page_texts(spark, sample))] == list(
        expected
    )


def test_handles_null_empty_duplicate_and_long_pages(spark):
    rows = [(1, None), (2, ""), (3, BODY), (3, BODY), (None, BODY * 10_000)]
    pages = documents(spark, rows, clashing=True)
    expected = [
        (1, ""),
        (2, ""),
        (3, EXPECTED_TEXT),
        (3, EXPECTED_TEXT),
        (None, "\n".join([EXPECTED_TEXT] * 10_000)),
    ]
    assert sorted_tuples(pages.select("doc_id", main_text("text"))) == expected
    assert pages.limit(0).select(main_text("text")).isEmpty()
