"""Tests for main-text extraction on hand-written synthetic pages and held-out layouts."""

from fractions import Fraction
from itertools import pairwise, product
from xml.etree import ElementTree

import numpy as np
import pytest

from casemill.llm.decision_tree import Split, classify, fit_tree
from casemill.llm.html_blocks import FORM, name_words, parse_page
from casemill.llm.html_examples import generate_example_pages
from casemill.llm.html_extraction import MainTextExtractor
from casemill.llm.html_features import BOX_TITLE_WEIGHT, compute_block_features
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import evaluate_on_texts
from tests.llm.web_pages import (
    COUNCIL_PARAGRAPH,
    FARMERS_PARAGRAPH,
    MENU_HTML,
    ARTICLE_HTML,
    TEMPLATES,
    html_and_article,
)

LONG_PARAGRAPH = " ".join(
    ["The river rose again overnight and closed the old bridge."] * 5
)
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))


@pytest.fixture(scope="module")
def extractor(spark) -> MainTextExtractor:
    return MainTextExtractor.fit(generate_example_pages(spark))


def test_extracts_only_article_from_full_page(spark, extractor):
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style>
        <script>var end = "</p><p>no";</script></head><body class="with-sidebar">
        <header><h1>Site name</h1></header><NAV><ul>{NAV_LINKS_HTML}</ul></NAV>
        <div id=cookieBanner>{LONG_PARAGRAPH}</div><!-- <p>no</p> -->
        <main><article class="post tag-social"><header><h1>Fish &amp; chips</h1></header>
        <p>Short.<p title="a > b">One<br>two\n  <b>thr</b>ee &#x1F9CA; &lt;p&gt; 1 < 2
        <div class="ad-slot">{LONG_PARAGRAPH}</div><p>{LONG_PARAGRAPH} <a href="/x">More</a></p>
        <p hidden>no</p><form><label>Your mail</label><button>Send</button></form>
        <ul><li>Item<li>Other</ul><footer>Posted today</footer>
        <section class="comments"><article><p>{LONG_PARAGRAPH}</p></article></section></article>
        <aside><p>{LONG_PARAGRAPH}</p></aside></main><div>Unmarked notice</div><footer>&copy; Site"""
    blocks = [
        "Fish & chips",
        "Short.",
        "One two three 🧊 <p> 1 < 2",
        f"{LONG_PARAGRAPH} More",
    ]
    blocks += ["Item", "Other"]
    assert (
        evaluate_on_texts(spark, [page, page], extractor.main_text)
        == ["\n\n".join(blocks)] * 2
    )


def test_uses_word_counts_and_link_density_without_semantic_markup(spark, extractor):
    page = f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div><h1>Flood</h1><p>{LONG_PARAGRAPH}</p><p>It fell.</p>
        <div>{LONG_PARAGRAPH}</div></div><div><ul>{NAV_LINKS_HTML}</ul></div><div>Site <a href="/">Terms</a></div>"""
    expected = "\n\n".join(["Flood", LONG_PARAGRAPH, "It fell.", LONG_PARAGRAPH])
    assert evaluate_on_texts(spark, [page], extractor.main_text) == [expected]


def test_extracts_article_despite_wrappers_teasers_and_missing_markup(spark, extractor):
    pages = [
        f"<form><nav>{NAV_LINKS_HTML}</nav><article><p>{LONG_PARAGRAPH}</article></form>",
        f'<div class="sidebar-layout"><main><p>{LONG_PARAGRAPH}</main></div>',
        f'<div class="story"><p>{LONG_PARAGRAPH}</div><article><a href="/">A teaser</a></article>',
        f"<ul>{NAV_LINKS_HTML}</ul><p>{LONG_PARAGRAPH}",
        LONG_PARAGRAPH,
    ]
    assert evaluate_on_texts(spark, pages, extractor.main_text) == [
        LONG_PARAGRAPH
    ] * len(pages)


def test_extracts_full_article_despite_misleading_element_names(spark, extractor):
    pages, articles = zip(*map(html_and_article, TEMPLATES.values()))
    actual = evaluate_on_texts(spark, pages, extractor.main_text)
    assert dict(zip(TEMPLATES, actual)) == dict(zip(TEMPLATES, articles))


def test_keeps_sections_and_drops_boilerplate_with_same_structure(spark, extractor):
    topics = [
        "social-history",
        "related-work",
        "data-sharing",
        "header-format",
        "cookie-recipes",
    ]
    boilerplate_tags = [
        "form",
        "aside",
        "footer",
        'div class="inline-promo"',
        'div id="user-comments"',
    ]
    heading = "<h2>«What happened»</h2>"
    paragraph = f"<p>«{COUNCIL_PARAGRAPH}»</p>"
    boxes = [f'<div id="final-comments"><h2>«Final comments»</h2>{paragraph}</div>']
    for content in (paragraph, heading + paragraph, heading + paragraph * 2):
        boxes += [f'<section id="{topic}">{content}</section>' for topic in topics]
        boxes += [
            f"<{tag}>{html_and_article(content)[0]}</{tag.split()[0]}>"
            for tag in boilerplate_tags
        ]
    templates = [
        f"<nav><ul>{MENU_HTML}</ul></nav><{outer_tag}>{ARTICLE_HTML}{box}{f'<p>«{FARMERS_PARAGRAPH}»</p>' * n_trailing}"
        for box, outer_tag, n_trailing in product(
            boxes, ("article", "main", "div id=content"), (0, 1, 6)
        )
    ]
    pages, articles = zip(*map(html_and_article, templates))
    assert evaluate_on_texts(spark, pages, extractor.main_text) == list(articles)


def test_precision_and_recall_on_held_out_layouts(spark, extractor):
    pages = generate_example_pages(spark, pages=200, seed=1)
    text_pairs = collect_tuples(pages.select("main_text", extractor.main_text("html")))
    expected, actual = (
        [set(text.split()) for text in column] for column in zip(*text_pairs)
    )
    overlap = sum(len(a & b) for a, b in zip(expected, actual))
    assert overlap >= 0.98 * max(sum(map(len, expected)), sum(map(len, actual)))


def test_handles_empty_malformed_and_very_long_pages(spark, extractor):
    long_page = "<article>" + "<p><b>word<br>" * 30_000
    pages = [None, "", "<", "<nav>menu", "<script>never closed <p>", long_page]
    actual = evaluate_on_texts(spark, pages, extractor.main_text)
    assert actual == ["", "", "", "", "", "\n\n".join(["word"] * 30_000)]
    assert evaluate_on_texts(spark, [], extractor.main_text) == []


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<div>", "</div>", "<script ", "<a =", "&"]
)
def test_malformed_markup_parses_in_linear_time(piece):
    assert parse_page(f"<p>text</p>{piece * 100_000}").blocks[0].text == "text"


def test_deeply_nested_boxes_take_linear_time():
    assert (
        len(compute_block_features(parse_page('<div class="ad">word' * 30_000)))
        == 30_000
    )


def test_training_labels_determine_extracted_blocks(spark):
    page = f"<p>{LONG_PARAGRAPH}</p><div><a href='/'>A link</a></div>"
    labelled_df = make_df(
        spark, "html string, main_text string", [(page, "A link")] * 20 + [(None, "")]
    )
    assert evaluate_on_texts(
        spark, [page], MainTextExtractor.fit(labelled_df).main_text
    ) == ["A link"]
    assert MainTextExtractor.fit(labelled_df.limit(0)).tree is True


def test_tree_learns_two_feature_rule():
    features = np.random.default_rng(5).random((2000, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.8)
    tree = fit_tree(features[:1000], labels[:1000], max_depth=2, min_leaf=5)
    assert (classify(tree, features[1000:]) == labels[1000:]).mean() > 0.99


def fit_tree_brute_force(rows: list[tuple], depth: int, leaf_cost: int) -> tuple:
    """Fit a tree to ``(*features, label)`` rows by trying every split; return it and its cost."""

    def impurity(subset: list[tuple]) -> Fraction:
        positives = sum(row[-1] for row in subset)
        return Fraction(positives * (len(subset) - positives), len(subset))

    majority = 2 * sum(row[-1] for row in rows) >= len(rows)
    leaf = (majority, sum(row[-1] != majority for row in rows) + leaf_cost)
    splits = []
    for feature in range(len(rows[0]) - 1 if depth else 0):
        for lower, upper in pairwise(sorted({row[feature] for row in rows})):
            subsets = [
                [row for row in rows if (row[feature] > lower) == is_above]
                for is_above in (0, 1)
            ]
            if min(map(len, subsets)) >= 10:
                splits.append(
                    (sum(map(impurity, subsets)), feature, (lower + upper) / 2, subsets)
                )
    if not splits:
        return leaf
    _, feature, threshold, subsets = min(splits)
    subtrees, costs = zip(
        *[fit_tree_brute_force(subset, depth - 1, leaf_cost) for subset in subsets]
    )
    return (
        (Split(feature, threshold, *subtrees), sum(costs))
        if sum(costs) < leaf[1]
        else leaf
    )


@pytest.mark.parametrize("leaf_cost", [0, 3])
def test_tree_matches_brute_force(leaf_cost):
    rng = np.random.default_rng(6)
    features = rng.integers(0, 12, (500, 4))
    labels = (
        features[:, 0] * features[:, 1] + rng.normal(0, 15, 500) > 5 * features[:, 3]
    )
    rows = [(*row, label) for row, label in zip(features.tolist(), labels.tolist())]
    expected, _ = fit_tree_brute_force(rows, 4, leaf_cost)
    assert fit_tree(features, labels, 4, 10, leaf_cost) == expected


def reference_features(html: str) -> list[tuple]:
    """Compute features by definition. The page must be well-formed, with no inline tags but links."""
    root = ElementTree.fromstring(html.replace("<input>", ""))
    parents = {child: parent for parent in root.iter() for child in parent}

    def parse_in_isolation(element):
        start_tag = " ".join(
            [element.tag, *[f'{k}="{v}"' for k, v in element.attrib.items()]]
        )
        return parse_page(f"<{start_tag}>text")

    def path_to_root(element) -> list:
        return (
            [element, *path_to_root(parents[element])]
            if element in parents
            else [element]
        )

    def max_mark(elements) -> int:
        return max(
            [parse_in_isolation(element).blocks[0].mark for element in elements],
            default=0,
        )

    text_stats = {}
    for element in root.iter():
        plain_text = "".join(
            filter(None, [element.text, *[child.tail for child in element]])
        ).strip()
        link_text = (element.findtext("a") or "").strip()
        if element.tag != "a" and (words := f"{plain_text} {link_text}".split()):
            text_stats[element] = len(words), len(link_text) / len(
                plain_text + link_text
            )
    blocks = list(text_stats)
    padded_stats = [(0, 0), *text_stats.values(), (0, 0)]

    def count_non_link_words(subset) -> float:
        return sum(
            text_stats[block][0] * (1 - text_stats[block][1]) for block in subset
        )

    boxes = {element: parse_in_isolation(element).boxes[-1] for element in root.iter()}
    boxes = {
        element: box for element, box in boxes.items() if box.hint or element is root
    }
    box_kinds = {element: (box.hint, box.purity) for element, box in boxes.items()}
    box_blocks = {
        box: [block for block in blocks if box in path_to_root(block)] for box in boxes
    }
    word_shares = {
        box: count_non_link_words(box_blocks[box]) / (count_non_link_words(blocks) + 1)
        for box in boxes
    }
    boilerplate_scores = {
        box: boxes[box].purity * (1 - word_shares[box]) for box in boxes
    }
    enclosing_boxes = {
        block: [element for element in path_to_root(block) if element in boxes]
        for block in blocks
    }
    marks = {block: max_mark(path_to_root(block)) for block in blocks}

    def headline_weight(h1) -> float:
        pure_boxes = [
            box
            for box in enclosing_boxes[h1]
            if boxes[box].purity == 1 and boxes[box].hint > FORM
        ]
        return (
            BOX_TITLE_WEIGHT
            if any(max_mark(path_to_root(box)[1:]) == marks[h1] for box in pure_boxes)
            else 1
        )

    h1_indices = [i for i, block in enumerate(blocks) if block.tag == "h1"]
    h1_scores = {
        a: count_non_link_words(blocks[a:b]) * headline_weight(blocks[a])
        for a, b in pairwise([*h1_indices, None])
    }
    headline = blocks[max(h1_scores, key=h1_scores.get)] if h1_indices else None
    box_weights = {
        box: 1 if headline in box_blocks[box] else 1 - boxes[box].purity
        for box in boxes
    }
    weighted_words = {
        block: count_non_link_words([block])
        * min(map(box_weights.get, enclosing_boxes[block]))
        for block in blocks
    }

    features = []
    for i, block in enumerate(blocks):
        box, block_mark = (
            max(enclosing_boxes[block], key=boilerplate_scores.get),
            marks[block],
        )
        words = sum(text_stats[other][0] for other in box_blocks[box])
        higher_mark_words = sum(
            weighted_words[other] for other in blocks if marks[other] > block_mark
        )
        row = [
            *padded_stats[i + 1],
            *padded_stats[i],
            *padded_stats[i + 2],
            block.tag == "p",
        ]
        row += [
            block.tag[1:].isdigit(),
            bool(h1_indices) * (1 if headline in blocks[: i + 1] else -1),
        ]
        row += [
            block_mark,
            marks.get(headline, 0) > block_mark,
            higher_mark_words / (sum(weighted_words.values()) + 1),
        ]
        row += [
            boxes[box].hint,
            boxes[box].purity,
            boilerplate_scores[box],
            word_shares[box],
        ]
        row += [
            headline in box_blocks[box],
            1 - count_non_link_words(box_blocks[box]) / words,
            words / len(box_blocks[box]),
        ]
        row += [
            count_non_link_words(blocks[: blocks.index(box_blocks[box][0])]),
            block_mark > max_mark(path_to_root(box)[1:]),
        ]
        same_kind_blocks = [
            other
            for other in blocks
            if box_kinds[enclosing_boxes[other][0]] == box_kinds[box]
        ]
        has_heading = box_blocks[box][0].tag[1:].isdigit()
        title = " ".join(box_blocks[box][0].itertext())
        row += [has_heading, boxes[box].is_anchor]
        row += [has_heading and bool({*name_words(title)} & {*boxes[box].topic})]
        row += [
            count_non_link_words(same_kind_blocks) / (count_non_link_words(blocks) + 1)
        ]
        features.append(pytest.approx(tuple(map(float, row))))
    return features


def test_block_features_match_element_tree_reference(spark):
    for (html,) in collect_tuples(
        generate_example_pages(spark, pages=100, seed=2).select("html")
    ):
        actual = [
            tuple(map(float, row)) for row in compute_block_features(parse_page(html))
        ]
        assert actual == reference_features(html)
