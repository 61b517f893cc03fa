"""Text block features for the main text decision tree.

The first features are the shallow text features of Kohlschütter, Fankhauser and Nejdl (WSDM 2010):
the word count and link density of the block and its two neighbours. The rest describe the
surrounding markup with enough context for the tree to learn when a boilerplate hint is reliable.
For example, a "sidebar" that contains the headline and nearly all the prose is a layout wrapper,
whereas one next to them is a real sidebar.

"Prose" means words outside links. The headline is the ``h1`` followed by the most prose before the
next ``h1``. That prose is down-weighted if the ``h1`` is only the title of a boilerplate container,
such as the comment section.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, pairwise

from casemill.llm.html_blocks import ARTICLE, FORM, HIDDEN, UNMARKED, Page, name_words

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_paragraph",
    "is_heading",
    # -1 before the headline, 1 at or after it, and 0 if the page has no headline.
    "headline_side",
    # The block's content mark, whether the headline has a stronger mark, and the share of prose
    # with a stronger mark, discounting likely boilerplate.
    "content_mark",
    "is_outranked_by_headline",
    "outranking_share",
    # Features of the enclosing container with the highest boilerplate score, or of the whole page.
    "box_hint",
    "box_purity",
    "box_suspicion",
    "box_prose_share",
    "box_has_headline",
    "box_link_density",
    "box_words_per_block",
    "prose_before_box",
    "box_declares_content",
    "box_opens_with_heading",
    # Article sections are usually named by an id, often based on the heading, e.g. "related-work".
    "box_is_anchor",
    "box_topic_in_heading",
    # The share of prose directly inside containers with the same hint and purity.
    "like_boxes_share",
)

# Weight of the prose after a boilerplate container's title when selecting the headline.
BOX_TITLE_WEIGHT = 0.02

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class _ContainerStats:
    """Aggregate statistics for a container, including its nested containers."""

    first_block: int
    blocks: int = 0
    words: int = 0
    prose: float = 0.0
    has_headline: bool = False

    def add(self, other: _ContainerStats) -> None:
        self.first_block = min(self.first_block, other.first_block)
        self.blocks += other.blocks
        self.words += other.words
        self.prose += other.prose
        self.has_headline |= other.has_headline


def compute_block_features(page: Page) -> list[tuple[float, ...]]:
    """Compute ``FEATURES`` for each block, in time linear in the page size."""
    blocks, containers = page
    prose_counts = [block.words * (1 - block.link_density) for block in blocks]
    cumulative_prose = list(accumulate(prose_counts, initial=0.0))
    headline_idx = _find_headline(page, cumulative_prose)
    container_stats = _compute_container_stats(page, prose_counts, headline_idx)

    # A container's boilerplate score is its name purity times the share of prose outside it.
    prose_shares = [
        stats.prose / (cumulative_prose[-1] + 1) for stats in container_stats
    ]
    boilerplate_scores = [
        container.purity * (1 - share)
        for container, share in zip(containers, prose_shares)
    ]
    max_score_indices, content_weights = [0], [1.0]
    for i, (container, stats) in enumerate(zip(containers[1:], container_stats[1:]), 1):
        max_score_indices.append(
            max(
                i,
                max_score_indices[container.parent],
                key=boilerplate_scores.__getitem__,
            )
        )
        content_weights.append(
            min(
                content_weights[container.parent],
                1.0 if stats.has_headline else 1 - container.purity,
            )
        )
    prose_by_mark = [0.0] * (ARTICLE + 1)
    share_by_hint_purity = Counter()
    for block, prose in zip(blocks, prose_counts):
        prose_by_mark[block.mark] += prose * content_weights[block.box]
        share_by_hint_purity[
            containers[block.box].hint, containers[block.box].purity
        ] += prose / (cumulative_prose[-1] + 1)

    headline_mark = UNMARKED if headline_idx is None else blocks[headline_idx].mark
    mark_features = [
        (
            mark,
            headline_mark > mark,
            sum(prose_by_mark[mark + 1 :]) / (sum(prose_by_mark) + 1),
        )
        for mark in range(ARTICLE + 1)
    ]

    heading_words = {
        i: set(name_words(b.text))
        for i, b in enumerate(blocks)
        if b.tag in _HEADING_TAGS
    }
    topic_in_heading = [
        not heading_words.get(stats.first_block, set()).isdisjoint(container.topic)
        for container, stats in zip(containers, container_stats)
    ]

    def get_container_features(idx: int, mark: int) -> tuple[float, ...]:
        container = containers[idx]
        stats = container_stats[idx]
        return (
            *(
                container.hint,
                container.purity,
                boilerplate_scores[idx],
                prose_shares[idx],
                stats.has_headline,
            ),
            *(
                1 - stats.prose / stats.words,
                stats.words / stats.blocks,
                cumulative_prose[stats.first_block],
            ),
            *(mark > container.outer_mark, stats.first_block in heading_words),
            *(container.is_anchor, topic_in_heading[idx]),
            share_by_hint_purity[container.hint, container.purity],
        )

    shallow_features = [
        (0, 0.0),
        *[(block.words, block.link_density) for block in blocks],
        (0, 0.0),
    ]
    return [
        (
            *(*shallow_features[i + 1], *shallow_features[i], *shallow_features[i + 2]),
            *(block.tag == "p", block.tag in _HEADING_TAGS),
            0 if headline_idx is None else -1 if i < headline_idx else 1,
            *mark_features[block.mark],
            *get_container_features(max_score_indices[block.box], block.mark),
        )
        for i, block in enumerate(blocks)
    ]


def _find_headline(page: Page, cumulative_prose: list[float]) -> int | None:
    """Return the block index of the headline, or ``None`` if the page has no ``h1``.

    An ``h1`` is down-weighted as a container title if it is inside a pure boilerplate container
    and no element in between changes the content mark.
    """
    title_marks = [HIDDEN]
    for container in page.boxes[1:]:
        is_boilerplate = container.purity == 1 and container.hint > FORM
        title_marks.append(
            container.outer_mark if is_boilerplate else title_marks[container.parent]
        )
    h1_indices = [i for i, block in enumerate(page.blocks) if block.tag == "h1"]
    scores = {}
    for start, end in pairwise([*h1_indices, len(page.blocks)]):
        is_title = page.blocks[start].mark == title_marks[page.blocks[start].box]
        scores[start] = (cumulative_prose[end] - cumulative_prose[start]) * (
            BOX_TITLE_WEIGHT if is_title else 1
        )
    return max(scores, key=scores.get, default=None)


def _compute_container_stats(
    page: Page, prose_counts: list[float], headline_idx: int | None
) -> list[_ContainerStats]:
    stats = [_ContainerStats(len(page.blocks)) for _ in page.boxes]
    for i, block in enumerate(page.blocks):
        stats[block.box].add(
            _ContainerStats(i, 1, block.words, prose_counts[i], i == headline_idx)
        )
    for container_idx in reversed(range(1, len(stats))):
        stats[page.boxes[container_idx].parent].add(stats[container_idx])
    return stats
