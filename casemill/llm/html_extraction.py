"""Extract the main text of web pages by classifying each text block with a decision tree.

Character references are decoded, whitespace within a block is collapsed, and the selected blocks
are joined in document order, separated by a blank line. Null, empty and boilerplate-only pages
produce an empty string, and long pages are not truncated. Extraction is a column expression, so
every row, including duplicates, gets its own result and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from casemill.llm.batches import map_texts
from casemill.llm.decision_tree import Split, classify, fit_tree
from casemill.llm.html_blocks import parse_page
from casemill.llm.html_features import FEATURES, compute_block_features

BLOCK_SEPARATOR = "\n\n"

_EXAMPLE_SCHEMA = pa.schema(
    [("features", pa.list_(pa.float64())), ("is_main", pa.bool_())]
)


@dataclass(frozen=True)
class MainTextExtractor:
    """Classifies blocks as main text or boilerplate using a tree over ``html_features.FEATURES``."""

    tree: Split | bool

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_blocks: int = 100_000,
        max_depth: int = 18,
        min_leaf: int = 4,
        leaf_cost: float = 2,
    ) -> MainTextExtractor:
        """Train an extractor on pages with ``html`` and expected ``main_text`` columns.

        At most ``max_blocks`` blocks are sampled by hash and collected to the driver to fit the
        tree. Rows with a null in either column are ignored. If there are no training blocks, the
        tree classifies every block as main text.
        """
        pages_df = labelled_df.select("html", "main_text").dropna()
        blocks_df = pages_df.mapInArrow(
            _label_blocks, "features array<double>, is_main boolean"
        )
        sample = (
            blocks_df.orderBy(xxhash64("features", "is_main"))
            .limit(max_blocks)
            .toArrow()
        )
        features = sample["features"].combine_chunks().flatten().to_numpy()
        features = features.reshape(-1, len(FEATURES))
        labels = sample["is_main"].to_numpy()
        return cls(fit_tree(features, labels, max_depth, min_leaf, leaf_cost))

    def main_text(self, html: Column | str) -> Column:
        return map_texts(html, partial(_extract_main_texts, self.tree), "string")


def _extract_main_texts(tree: Split | bool, html: pa.Array) -> pa.Array:
    pages = [parse_page(page_html) for page_html in html.to_pylist()]
    features = np.array(
        [row for page in pages for row in compute_block_features(page)], float
    )
    is_main = iter(classify(tree, features.reshape(-1, len(FEATURES))).tolist())
    main_blocks = [
        compress(blocks, list(islice(is_main, len(blocks)))) for blocks, _ in pages
    ]
    texts = [
        BLOCK_SEPARATOR.join(block.text for block in blocks) for blocks in main_blocks
    ]
    return pa.array(texts, html.type)


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, labels = [], []
        for row in batch.to_pylist():
            page, expected_texts = parse_page(row["html"]), set(
                row["main_text"].split(BLOCK_SEPARATOR)
            )
            features += [
                list(map(float, values)) for values in compute_block_features(page)
            ]
            labels += [block.text in expected_texts for block in page.blocks]
        yield pa.record_batch([features, labels], schema=_EXAMPLE_SCHEMA)
