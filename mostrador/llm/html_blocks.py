"""Parse an HTML page into text blocks and their tag paths."""

import re
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements by category. Unlisted elements are treated as inline and do not extend a tag path.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = {"article", "div", "main", "section", "td"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open blocks that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"},
}

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# Words indicating that a name describes a layout or a topic, as in "has-sidebar" or "tag-cookies".
MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}


class TagPath(NamedTuple):
    """The last element of a tag path, with its parent path index and flags derived from the markup.

    An element is identified by its tag and its class, id and role `names`. Unnamed containers that
    hold other blocks are treated as layout regions and distinguished by `position`. The `furniture`
    flag marks boilerplate.
    """

    parent: int
    tag: str
    names: str = ""
    furniture: bool = False
    in_header: bool = False
    in_article: bool = False
    position: int = 0


class Block(NamedTuple):
    path: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    hidden: bool = False
    in_link: bool = False


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the text blocks in document order, along with the tag paths.

    Path 0 is the body, and parent paths precede their children.
    """
    parser = _BlockParser()
    # HTML treats marked sections as comments, but HTMLParser rejects those it does not recognize.
    parser.feed(html.replace("<![", "<!?["))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.paths


class _BlockParser(HTMLParser):
    """Streaming parser that tracks open elements instead of building a DOM.

    Missing end tags are inferred, and unmatched end tags are ignored.
    """

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.paths = [TagPath(0, "body")]
        self._path_indexes: dict[TagPath, int] = {}
        self._open = [_OpenElement("body")]
        self._open_paths = [0]
        self._open_counts: dict[str, int] = {}
        self._texts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        ).strip()
        hidden = tag in SKIPPED_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS:
            self._start_block(tag, names)
        elif self.paths[self._open_paths[-1]].tag != "pre":
            hidden = hidden or _has_boilerplate_name(names)
        parent = self._open[-1]
        is_link = tag == "a" and "href" in attributes
        self._open.append(
            _OpenElement(tag, parent.hidden or hidden, parent.in_link or is_link)
        )
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_counts.get(tag):
            current = self._open[-1]
            if current.tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and not (current.hidden or current.in_link):
                    return
                self.end_block()
                self._open_paths.pop()
            self._open_counts[self._open.pop().tag] -= 1
            if current.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._texts.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._open[-1].in_link else 0
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(Block(self._open_paths[-1], text, self._link_chars))
        self._texts, self._link_chars = [], 0

    def _start_block(self, tag: str, names: str) -> None:
        tags_to_close = {"p", *HEADING_TAGS, *IMPLIED_END_TAGS.get(tag, ())}
        while (parent := self.paths[self._open_paths[-1]]).tag in tags_to_close:
            self.handle_endtag(parent.tag)
        if parent.tag in CONTAINER_TAGS and not parent.names and not parent.position:
            self._open_paths[-1] = len(self.paths)
            self.paths.append(parent._replace(position=len(self.paths)))
        self.end_block()
        self._open_paths.append(self._extended(self._open_paths[-1], tag, names))

    def _extended(self, parent_index: int, tag: str, names: str) -> int:
        parent = self.paths[parent_index]
        is_boilerplate = (
            parent.furniture or tag in BOILERPLATE_TAGS or _has_boilerplate_name(names)
        )
        path = TagPath(
            parent_index,
            tag,
            re.sub(r"\d+", "", names),
            is_boilerplate and tag != "main",
            parent.in_header
            or tag == "header"
            or "header" in _extract_marker_words(names),
            parent.in_article or tag in ("article", "main"),
        )
        if path not in self._path_indexes:
            self._path_indexes[path] = len(self.paths)
            self.paths.append(path)
        return self._path_indexes[path]


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _has_boilerplate_name(names: str) -> bool:
    return not BOILERPLATE_WORDS.isdisjoint(_extract_marker_words(names))


def _extract_marker_words(names: str) -> set[str]:
    marker_words: set[str] = set()
    for name in names.split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if MODIFIER_WORDS.isdisjoint(words):
            marker_words |= words
    return marker_words
