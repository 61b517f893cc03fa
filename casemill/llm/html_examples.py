"""Synthetic training data covering common page layouts, for users without labelled pages.

The decision tree only uses counts and markup, so pages are filled with numbered placeholder words.
Layouts range from fully semantic markup, through descriptive class names, to plain ``div``
elements. As on real sites, many names are misleading: layouts are named after their sidebar,
articles after their state or topic, and whole pages are wrapped in a form. Articles can be much
shorter than the surrounding comments and notices, and boilerplate can have its own title, prose
and teasers.
"""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# (tag, minimum words, maximum words) for each kind of paragraph.
_PARAGRAPH_SPECS = (
    ("p", 1, 6),
    ("p", 5, 30),
    ("p", 15, 80),
    ("p", 40, 200),
    ("div", 20, 150),
)

# Maps each boilerplate type to its semantic tag, followed by alternative class names.
_BOILERPLATE_NAMES = {
    "masthead": ("header", "header", "site-header", "masthead", "banner"),
    "menu": ("nav", "menu", "main-nav", "navbar", "mega-menu", "breadcrumbs"),
    "notice": (
        "dialog",
        "notice",
        "cookie-banner",
        "gdpr-consent",
        "cookie-law-bar",
        "popup",
    ),
    "ad": (
        "aside",
        "ad",
        "ad-slot",
        "sponsored-content",
        "ad-rect-wide",
        "promo",
        "sponsor",
    ),
    "related": (
        "aside",
        "related",
        "related-posts",
        "related-reading",
        "share-this",
        "social",
    ),
    "sidebar": ("aside", "sidebar", "widget-area", "sidebar-secondary", "widget"),
    "newsletter": ("form", "newsletter", "subscribe-box", "newsletter-signup"),
    "footer": ("footer", "footer", "site-footer", "copyright", "footer-legal"),
}
_CONTENT_TAGS = (
    *["article"] * 5,
    "main",
    *[f'div class="{name}"' for name in ("content", "post")],
)
_COMMENT_CLASSES = (
    "comments",
    "comment-list",
    "latest-comments",
    "live-comments-area",
    "replies",
)

# Names for boilerplate inside an article, and names that indicate boilerplate only as classes.
_IN_ARTICLE_BOILERPLATE_CLASSES = (
    "ad",
    "sponsored-content",
    "theme-promo",
    "newsletter-signup",
    "live-comments",
)
_BOILERPLATE_CLASSES = (
    "notice",
    "cookie-banner",
    "ad-rect-wide",
    "my-theme-ad-rect",
    "comment-thread",
)

# Misleading markup on the article's wrappers, on the article element, and on its sections.
_WRAPPER_TAGS = (
    *["form", "form", "form", 'div class="header-wrapper"', 'div id="menu-page"'],
    *[
        f'div class="{name}"'
        for name in ("sidebar-right", "main-sidebar-container", "nav-open")
    ],
    *[
        f'div class="{name}"'
        for name in ("has-sidebar", "ad-free", "modal-root", "menu-closed")
    ],
    *[
        f'div class="{name}"'
        for name in ("layout-with-sidebar", "two-columns-one-sidebar")
    ],
    *[
        f'div class="{name}"'
        for name in ("page-sidebar-wrapper", "sidebar-left", "widget-wrap")
    ],
)
_STATE_CLASSES = (
    "has-comments",
    "comments-closed",
    "category-social",
    "tag-cookies",
    "no-ads",
    "widget",
)
_TOPIC_SLUGS = (
    *[
        "social-life",
        "related-species",
        "informed-consent",
        "market-share",
        "modal-verbs",
    ],
    *[
        "copyright-law",
        "the-cookie-dough",
        "navigation-at-sea",
        "notice-of-appeal",
        "tasting-menu",
    ],
    "packet-header",
)

# Names that indicate an article section only as ids, and names that also need a matching heading.
_ANCHOR_IDS = (
    "ad-hoc-networks",
    "comments-on-a-proof",
    "cookies",
    "copyright",
    "consent",
    "sharing",
)
_TITLED_TOPIC_SLUGS = (
    "closing-comments",
    "reply-to-critics",
    "the-ad-industry",
    "widget-theory",
)

# The wrapper that a page builder adds around every paragraph.
_PAGE_BUILDER_TAG = 'div class="builder-widget-box"'


def generate_example_pages(
    spark: SparkSession, pages: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of synthetic ``html`` pages and their expected ``main_text``."""
    rng = Random(seed)
    rows = [
        _PageGenerator(rng, marked=(1.0, 1.0, 0.7, 0.0)[i % 4]).row()
        for i in range(pages)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _PageGenerator:
    """Generates one page, giving each component descriptive markup with probability ``marked``."""

    def __init__(self, rng: Random, marked: float):
        self._random, self._marked = rng, marked
        self._clutter = rng.choice((0.0, 0.3, 0.7, 1.0, 1.0, 1.0))
        self._is_brief = self._chance(0.25 * marked)
        self._texts = 0
        self._main: list[str] = []

    def row(self) -> dict[str, str]:
        parts = self._terse() if self._chance(0.01) else self._laid_out()
        return {
            "html": _wrap_in_tag("body", *parts),
            "main_text": "\n\n".join(self._main),
        }

    def _terse(self) -> list[str]:
        """Generate a minimal page: a stub such as "Loading", or an article repeating a word or two."""
        text = self._text(1, 2)
        if self._marked < 1:
            return [_wrap_in_tag("div", text)]
        self._main += [text] * 3
        return [_wrap_in_tag("article", _wrap_in_tag("p", text) * 3)]

    def _laid_out(self) -> list[str]:
        site_name = self._link(1, 3) if self._chance(0.6) else self._text(1, 4)
        masthead = _wrap_in_tag(
            self._random.choice(("div", "h1")), site_name
        ) + _wrap_in_tag("p", self._text(0, 4))
        parts = [
            self._part("masthead", 0.6, masthead),
            self._part("menu", 0.8, self._links(1, 2)),
            self._part("notice", 0.4, f"{self._text(6, 25)} {self._link(1, 3)}"),
            self._part("ad", 0.5, self._text(2, 12)),
            self._sidebar(0.2),
            self._long_box(0.3),
            self._content() if self._is_brief or self._chance(0.96) else "",
            self._comments(0.5 if self._is_brief else 0.3),
            self._long_box(0.3),
            self._sidebar(0.5),
            self._part("newsletter", 0.3, f"{self._text(3, 10)} <input>"),
            self._part("footer", 0.7, f"{self._text(3, 16)} {self._link(0, 3)}"),
        ]
        if self._main and self._chance(0.4):
            wrapped = slice(
                self._random.choice((0, 4, 5)), self._random.choice((6, 8, 10))
            )
            parts[wrapped] = [
                _wrap_in_tag(self._random.choice(_WRAPPER_TAGS), *parts[wrapped])
            ]
        return parts

    def _content(self) -> str:
        is_marked = self._chance((0.7 if self._is_brief else 0.9) * self._marked)
        tag = self._random.choice(_CONTENT_TAGS) if is_marked else "div"
        blocks = []
        outer_headline = ""
        uses_page_builder = self._chance(0.06)
        if self._chance(0.06):
            outer_headline = self._kept("h1", 1, 16)
        elif self._is_brief or self._chance(0.7):
            title = self._kept("h1" if self._chance(0.85) else "h2", 1, 16)
            title += self._kept("p", 8, 50) if self._chance(0.2) else ""
            blocks.append(
                _wrap_in_tag("header", title)
                if tag != "div" and self._chance(0.3)
                else title
            )
        for _ in range(
            self._random.choice((1, 2) if self._is_brief else (1, 1, 2, 3, 5, 8))
        ):
            paragraph = self._kept(*self._random.choice(_PARAGRAPH_SPECS))
            blocks.append(
                _wrap_in_tag(_PAGE_BUILDER_TAG, paragraph)
                if uses_page_builder
                else paragraph
            )
            blocks.append("" if uses_page_builder or self._is_brief else self._insert())
        blocks.append(self._links(1, 4) if self._chance(0.2) else "")
        blocks += [self._related(0.4), self._comments(0.1)]
        if " " not in tag and self._chance(0.15):
            tag += f' class="post {self._random.choice(_STATE_CLASSES)}"'
        return outer_headline + _wrap_in_tag(tag, *blocks) + self._related(0.1)

    def _insert(self) -> str:
        """Optionally generate more article content or in-article boilerplate after a paragraph."""
        draw = self._random.random()
        if draw < 0.05:
            return self._section("div")
        if draw < 0.1:
            heading = self._kept(
                f'h2 id="{self._random.choice(_TOPIC_SLUGS + _ANCHOR_IDS * 2)}"', 1, 4
            )
            return heading + self._kept("p", 10, 120)
        if draw < 0.28:
            tag = self._random.choice(("section", "section", "div"))
            topics = self._random.choice(
                (
                    _TOPIC_SLUGS,
                    _TOPIC_SLUGS,
                    _ANCHOR_IDS,
                    _ANCHOR_IDS,
                    _TITLED_TOPIC_SLUGS,
                )
            )
            topic = self._random.choice(topics)
            attribute = (
                "class" if topic in _TOPIC_SLUGS and self._chance(0.35) else "id"
            )
            is_titled = topic in _TITLED_TOPIC_SLUGS or self._chance(0.3)
            return self._section(
                f'{tag} {attribute}="{topic}"', topic if is_titled else ""
            )
        if draw < 0.34:
            return _wrap_in_tag("ul", *[self._kept("li", 1, 20) for _ in range(3)])
        if draw < 0.48:
            return self._interruption()
        return _wrap_in_tag("div", self._link(1, 8)) if draw < 0.51 else ""

    def _interruption(self) -> str:
        """Generate boilerplate that differs from an article section only in its markup."""
        if self._chance(0.1):
            return _wrap_in_tag('div id="ad-rect-wide"', self._text(1, 8))
        blocks = [self._title(1, 8)] if self._chance(0.4) else []
        for _ in range(self._random.choice((1, 1, 2, 3))):
            text = self._text(1, self._random.choice((6, 70, 120)))
            blocks.append(_wrap_in_tag(self._random.choice(("p", "p", "div")), text))
        name = self._random.choice(
            _IN_ARTICLE_BOILERPLATE_CLASSES + _BOILERPLATE_CLASSES
        )
        attribute = (
            "id"
            if name in _IN_ARTICLE_BOILERPLATE_CLASSES and self._chance(0.5)
            else "class"
        )
        named_div = f'div {attribute}="{name}"'
        return _wrap_in_tag(
            self._random.choice(("aside", "form", "footer", *[named_div] * 4)), *blocks
        )

    def _section(self, tag: str, topic: str = "") -> str:
        """Generate an article section, with ``topic`` in its heading if given."""
        if topic:
            self._main.append(f"{topic.replace('-', ' ')} {self._text(0, 2)}".strip())
            blocks = [_wrap_in_tag("h2", self._main[-1])]
        else:
            blocks = [self._kept("h2", 1, 8)] if self._chance(0.7) else []
        blocks += [self._kept("p", 10, 120) for _ in range(self._random.randint(1, 3))]
        if self._chance(0.25):
            blocks.append(
                _wrap_in_tag("ul", *[self._kept("li", 1, 12) for _ in range(3)])
            )
        return _wrap_in_tag(tag, *blocks)

    def _comments(self, probability: float) -> str:
        """Generate a comment section, which only its markup distinguishes from article prose."""
        if not (self._main and self._chance(probability)):
            return ""
        tag = self._random.choice(
            ("div", "article", 'div class="comment"', 'li class="reply"')
        )
        count = self._random.choice((1, 2, 4, 10))
        comments = [
            _wrap_in_tag(tag, _wrap_in_tag("p", self._text(3, 120)))
            for _ in range(count)
        ]
        name = self._random.choice(_COMMENT_CLASSES)
        title = _wrap_in_tag("h2", name) if self._chance(0.2) else self._title(0, 2)
        return _wrap_in_tag(f"section {self._named(name)}", title, *comments)

    def _related(self, probability: float) -> str:
        """Generate related-article links, which may have teasers if the markup identifies them."""
        if not self._chance(0.45 * probability * self._marked):
            return self._part(
                "related", probability, self._title(0, 2) + self._links(1, 8)
            )
        tag = self._random.choice(("article", "div"))
        heading_tag = self._random.choice(("h3", "div"))
        teasers = [
            _wrap_in_tag(
                tag,
                _wrap_in_tag(heading_tag, self._link(2, 9)),
                _wrap_in_tag("p", self._text(8, 40)),
            )
            for _ in range(self._random.randint(2, 4))
        ]
        opening_tag = self._random.choice(("aside", *['div class="related-posts"'] * 3))
        return _wrap_in_tag(opening_tag, self._title(0, 3), *teasers)

    def _long_box(self, probability: float) -> str:
        """Generate marked boilerplate that can be longer than the short article next to it."""
        if not (self._is_brief and self._chance(probability)):
            return ""
        part_type = self._random.choice(
            ("notice", "notice", "sidebar", "newsletter", "footer")
        )
        paragraphs = [
            _wrap_in_tag("p", self._text(4, 90))
            for _ in range(self._random.randint(1, 3))
        ]
        return self._marked_part(part_type, "".join([self._title(0, 2), *paragraphs]))

    def _sidebar(self, probability: float) -> str:
        return self._part("sidebar", probability, self._title(1, 3) + self._links(2, 8))

    def _title(self, fewest: int, most: int) -> str:
        return _wrap_in_tag(
            self._random.choice(("h1", "h2", "h3", "h3")), self._text(fewest, most)
        )

    def _part(self, part_type: str, probability: float, content: str) -> str:
        """Generate boilerplate. If it is marked, prose may be added to or replace ``content``."""
        if not self._chance(probability * self._clutter):
            return ""
        if not self._chance(self._marked):
            return _wrap_in_tag("div", content)
        if part_type in ("notice", "ad", "sidebar", "footer") and self._chance(0.35):
            paragraph = _wrap_in_tag(
                self._random.choice(("p", "p", "div", "article")), self._text(10, 90)
            )
            title = self._title(1, 6) if self._chance(0.4) else ""
            content = (
                title
                + paragraph
                + self._random.choice(("", _wrap_in_tag("div", content)))
            )
        return self._marked_part(part_type, content)

    def _marked_part(self, part_type: str, content: str) -> str:
        tag, *names = _BOILERPLATE_NAMES[part_type]
        name = self._random.choice(names)
        if self._chance(0.3 if part_type == "related" else 0.05):
            content = _wrap_in_tag("h3", name) + _wrap_in_tag("div", content)
        return _wrap_in_tag(
            tag if self._chance(0.35) else f"div {self._named(name)}", content
        )

    def _named(self, name: str) -> str:
        """Return an ``id`` or ``class`` attribute for a boilerplate element."""
        attribute = "id" if self._chance(0.3) else "class"
        prefix = "theme-" if self._chance(0.12) else ""
        return f'{attribute}="{prefix}{name}"'

    def _kept(self, tag: str, fewest: int, most: int) -> str:
        """Generate an article block and record it as main text.

        Some blocks end in a link, and a few short ones contain only a link.
        """
        draw = self._random.random()
        plain_text = (
            ""
            if draw < 0.05 and most <= 16 and tag != "li"
            else self._text(fewest, most)
        )
        link_text = self._text(1, 6) if draw < 0.2 else ""
        self._main.append(f"{plain_text} {link_text}".strip())
        return _wrap_in_tag(
            tag, f"{plain_text} ", _wrap_in_tag('a href="/"', link_text)
        )

    def _links(self, fewest: int, most: int) -> str:
        list_tag, item_tag = self._random.choice(
            (("ul", "li"), ("ul", "li"), ("div", "p"))
        )
        count = self._random.randint(2, 4)
        return _wrap_in_tag(
            list_tag,
            *[_wrap_in_tag(item_tag, self._link(fewest, most)) for _ in range(count)],
        )

    def _link(self, fewest: int, most: int) -> str:
        return _wrap_in_tag('a href="/"', self._text(fewest, most))

    def _text(self, fewest: int, most: int) -> str:
        self._texts += 1
        return " ".join([f"w{self._texts}"] * self._random.randint(fewest, most))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _wrap_in_tag(opening_tag: str, *content: str) -> str:
    """Wrap ``content`` in an HTML element. ``opening_tag`` is the tag name plus any attributes."""
    return f"<{opening_tag}>{''.join(content)}</{opening_tag.split()[0]}>"
