"""Parse a web page into flat text blocks, annotated with hints from the surrounding markup.

No DOM tree is built, and malformed markup never raises: unclosed elements end with their parent or
with the page. Only text that a browser would not render is dropped here. Hints do not filter text,
since a class such as ``content-sidebar-wrap`` or ``related-work`` may well contain the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Content marks, ordered by how strongly the markup identifies an element as main content.
HIDDEN, UNMARKED, MAIN, ARTICLE = range(-1, 3)

# Types of hint that an element may be boilerplate.
NO_HINT, HEADER, FORM, EVERYDAY_WORD, LAYOUT_WORD, COMMENT_WORD, ASIDE = range(7)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by their role in a page.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark "
    "nobr noscript picture q rp rt ruby s samp small source span strike strong sub sup time tt u "
    "var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())
_AUTO_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Keywords in class names, ids and roles: boilerplate hints, main content indicators, and generic
# layout words that only describe a component or position, as in "ad-slot" or "top-menu".
HINT_WORDS = {
    HEADER: "header".split(),
    EVERYDAY_WORD: "advertising alert banner complementary consent cookie cookies copyright menu "
    "modal navigation notice related share sharing social sponsor".split(),
    LAYOUT_WORD: "ad ads advert adverts advertisement breadcrumb breadcrumbs contentinfo footer "
    "masthead nav navbar newsletter pagination popup promo sidebar sponsored subscribe toolbar "
    "widget".split(),
    COMMENT_WORD: "comment comments replies reply respond".split(),
}
CONTENT_WORDS = frozenset("article content entry main post story".split())
LAYOUT_WORDS = CONTENT_WORDS | frozenset(
    "area articles bar block body bottom box buttons container form global icons inner item items "
    "left links list page panel posts primary reader right section site slot stories text thread "
    "title top unit user wrap wrapper".split()
)

_WORD_HINTS = {word: hint for hint, words in HINT_WORDS.items() for word in words}
_TAG_HINTS = {"header": HEADER, "form": FORM} | dict.fromkeys(_ASIDE_TAGS, ASIDE)


class Block(NamedTuple):
    """A text block with its ``tag``, content ``mark`` and innermost container index (``box``)."""

    text: str
    words: int
    link_density: float
    tag: str
    mark: int
    box: int


class Container(NamedTuple):
    """An element with a boilerplate ``hint``.

    ``parent`` is the index of the enclosing container, and ``outer_mark`` is the content mark of
    the parent element. ``purity`` is the fraction of words in the element's name that are hint or
    layout words, or 1 if the hint comes from the tag. ``topic`` holds the remaining words, and
    ``is_anchor`` is true if the name is the element's id.
    """

    parent: int
    purity: float
    hint: int
    topic: list[str]
    is_anchor: bool
    outer_mark: int


class Page(NamedTuple):
    """Text blocks and containers (``boxes``) in document order. Container 0 is the whole page."""

    blocks: list[Block]
    boxes: list[Container]


class _Element(NamedTuple):
    tag: str
    block_tag: str
    mark: int
    box: int
    in_link: bool


def parse_page(html: str) -> Page:
    """Split the visible text into blocks at block-level tags, treating line breaks as spaces."""
    page = Page([], [Container(0, 0.0, NO_HINT, [], False, UNMARKED)])
    for fragments in _iter_text_runs(html, page.boxes):
        if words := "".join([text for text, _ in fragments]).split():
            fragment_sizes = [
                (len(text.strip()), element) for text, element in fragments
            ]
            link_chars = sum(
                size for size, element in fragment_sizes if element.in_link
            )
            _, dominant_element = max(fragment_sizes)
            link_density = link_chars / sum(size for size, _ in fragment_sizes)
            context = (
                dominant_element.block_tag,
                dominant_element.mark,
                dominant_element.box,
            )
            page.blocks.append(
                Block(" ".join(words), len(words), link_density, *context)
            )
    return page


def name_words(name: str) -> list[str]:
    """Split a delimited or camelCase name into lowercase words."""
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _iter_text_runs(
    html: str, containers: list[Container]
) -> Iterator[list[tuple[str, _Element]]]:
    """Yield each block's (decoded text, element) pairs, appending to ``containers`` in place."""
    stack = [_Element("", "", UNMARKED, 0, False)]
    open_tags = Counter()
    fragments, offset = [], 0

    def close_tag(tag: str) -> None:
        target_count = max(open_tags[tag] - 1, 0)
        while open_tags[tag] > target_count:
            open_tags[stack.pop().tag] -= 1

    for markup in _MARKUP_PATTERN.finditer(html):
        current = stack[-1]
        if markup.start() > offset and current.mark != HIDDEN:
            fragments.append((unescape(html[offset : markup.start()]), current))
        offset = markup.end()
        if not markup["tag"]:
            continue
        tag, attributes = markup["tag"].lower(), markup["attributes"]
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and current.mark != HIDDEN
        )
        if is_block and fragments:
            yield fragments
            fragments = []
        if tag == "br":
            fragments.append((" ", current))
        elif markup["closing"]:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            if tag == "a" or (tag == current.block_tag and tag in _AUTO_CLOSED_TAGS):
                close_tag(tag)
            elif current.block_tag == "p" and (is_block or tag == "p"):
                close_tag("p")
            stack.append(_open_element(tag, attributes, stack[-1], containers))
            open_tags[tag] += 1
    if stack[-1].mark != HIDDEN:
        fragments.append((unescape(html[offset:]), stack[-1]))
    yield fragments


def _open_element(
    tag: str, raw_attributes: str, parent: _Element, containers: list[Container]
) -> _Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    names = (
        _tokenize_names(attributes)
        if attributes and tag not in ("html", "body")
        else []
    )
    container_idx = parent.box
    if hints := _extract_hints(tag, names, name_words(attributes.get("id", ""))):
        container_idx = len(containers)
        containers.append(Container(parent.box, *max(hints), parent.mark))
    block_tag = parent.block_tag if tag in _INLINE_TAGS else tag
    in_link = parent.in_link or (tag == "a" and "href" in attributes)
    return _Element(
        tag,
        block_tag,
        _get_content_mark(tag, attributes, names, parent.mark),
        container_idx,
        in_link,
    )


def _tokenize_names(attributes: dict[str, str]) -> list[list[str]]:
    """Split each class name, id and role into words."""
    names = " ".join(
        [attributes.get(name, "") for name in ("class", "id", "role")]
    ).split()
    return list(map(name_words, names))


def _extract_hints(
    tag: str, names: list[list[str]], id_words: list[str]
) -> list[tuple]:
    """Return an element's boilerplate hints as ``(purity, hint, topic, is_anchor)`` tuples."""
    hints = [(1.0, _TAG_HINTS[tag], [], False)] if tag in _TAG_HINTS else []
    for words in names:
        if word_hints := [_WORD_HINTS[word] for word in words if word in _WORD_HINTS]:
            topic = [
                word
                for word in words
                if word not in _WORD_HINTS and word not in LAYOUT_WORDS
            ]
            hints.append(
                (
                    (len(words) - len(topic)) / len(words),
                    max(word_hints),
                    topic,
                    words == id_words,
                )
            )
    return hints


def _get_content_mark(
    tag: str, attributes: dict[str, str], names: list[list[str]], parent_mark: int
) -> int:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    # Treat html and body as visible: scripts often hide the whole page until it has loaded.
    if (
        parent_mark == HIDDEN
        or tag in _NON_TEXT_TAGS
        or (is_hidden and tag not in ("html", "body"))
    ):
        return HIDDEN
    if tag == "article":
        return ARTICLE
    is_main = tag == "main" or not all(map(CONTENT_WORDS.isdisjoint, names))
    return max(parent_mark, MAIN if is_main else UNMARKED)
