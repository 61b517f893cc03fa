"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into passages and weighted by corpus-wide TF-IDF. A randomized SVD
gives a shared latent space, in which the item passages are clustered into index cells. Each corpus
passage is compared by cosine similarity with the passages in its nearest cells, and ``item_search``
verifies the candidates by common subsequence and answer.

The benchmark is the query set and is processed in blocks of bounded size; a typical benchmark fits
in one. Each block takes two passes over the corpus, one to fit and one to search. No text is
shuffled.

Items of any length are searched for. Whether a match counts depends on how rare its words are: an
item such as "the" is reported as undecided wherever it occurs and never removes a document.

Null texts and texts without words match nothing, on either side, and long texts are not truncated.
Duplicate items count once. Every corpus row gets the verdict for its text, and ties between items
go to the lowest id. An empty benchmark leaves all documents clean, and an empty corpus produces no
rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    min_by,
    octet_length,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from casemill.llm.batches import CHUNK_BYTES, map_texts
from casemill.llm.cell_index import CellIndex, find_nearest_cells, normalize_rows
from casemill.llm.documents import KEY_COLUMNS, key_columns, exclude_documents
from casemill.llm.item_search import MATCH_TYPE, QUOTE_WORDS, ItemIndex, MatchThresholds
from casemill.llm.latent_space import LatentSpace, Vocabulary, latent_directions
from casemill.llm.passages import PassageFrequencies, cut_passages
from casemill.llm.phrase_index import PhraseIndex, PhraseHashes
from casemill.llm.prefix_sums import add_running_totals
from casemill.operators.joins import join_null_safe
from casemill.storage import materialize

log = logging.getLogger(__name__)

# Per-item overhead counted toward the block size, in addition to the item's text.
_ITEM_BYTES = 64

# Random directions added per doubling of a block's passage count, to keep false candidates rare.
_EXTRA_DIRECTIONS = 12

# Corpus bytes per index cell in a search batch, so that each cell is probed by many passages.
_BYTES_PER_CELL = 200


@dataclass(frozen=True)
class Decontamination:
    """Search a corpus for the items in ``benchmark``, with an integer ``item_id`` and a ``text``.

    ``answer`` names the optional answer column. Each block holds ``block_bytes`` of items; its
    index is about twenty times that size and is sent to every task. The block's latent space has
    ``rank`` singular vectors, fitted on its own passages and those of all documents. Set
    ``sample_documents`` for a faster fit on roughly that many documents. All documents are
    searched, with ``probes`` cells probed per passage; higher values improve recall.
    """

    benchmark: DataFrame
    answer: str | None = None
    thresholds: MatchThresholds = MatchThresholds()
    rank: int = 96
    block_bytes: int = 16 << 20
    sample_documents: int | None = None
    probes: int = 192

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return the best verified passage match for each (document, item) pair.

        The columns are the document key, ``item_id``, ``overlap``, the TF-IDF ``cosine``,
        ``has_answer`` and ``near_word``, the position of the passage in the document.
        """
        return (
            _union_matches(self._searches(docs)).where("is_decided").drop("is_decided")
        )

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each input row.

        ``n_undecided`` counts the items that occur in the text but could be chance matches.
        """
        block_results = self._searches(docs)
        is_decided = col("is_decided")
        match_struct = struct(
            *[name for name in MATCH_TYPE.names if name != "is_decided"]
        )
        sort_key = when(is_decided, struct(-col("overlap"), match_struct))
        summary_df = (
            _union_matches(block_results)
            .groupBy(*KEY_COLUMNS)
            .agg(
                count_if(is_decided).alias("n_items"),
                min_by(match_struct, sort_key).alias("best"),
                count_if(~is_decided).alias("n_undecided"),
            )
        )
        return join_null_safe(
            block_results[0].select(*KEY_COLUMNS), summary_df, KEY_COLUMNS, "left"
        ).select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.*",
            zeroifnull("n_undecided").alias("n_undecided"),
        )

    def item_report(self, docs: DataFrame) -> DataFrame:
        """Return the number of contaminated and undecided documents for each ``item_id``."""
        per_item = _union_matches(self._searches(docs)).groupBy("item_id")
        conditions = {
            "n_documents": col("is_decided"),
            "n_undecided": ~col("is_decided"),
        }
        per_item = per_item.agg(
            *[count_if(cond).alias(name) for name, cond in conditions.items()]
        )
        items_df = self.benchmark.select("item_id").distinct()
        return join_null_safe(items_df, per_item, ["item_id"], "left").fillna(
            0, list(conditions)
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the uncontaminated rows of ``docs``, preserving all columns."""
        return exclude_documents(docs, self.matches(docs))

    def indexes(self, docs: DataFrame) -> Iterator[ItemIndex]:
        """Yield the index of each block, with words weighted by their frequency in ``docs``."""
        frequencies = PassageFrequencies.of(docs)
        corpus_df, sample_modulus = docs.select("text"), 1
        if self.sample_documents is not None:
            sample_modulus = docs.count() // self.sample_documents + 1
            sample_df = docs.where(
                xxhash64("doc_id", "text") % sample_modulus == 0
            ).select("text")
            corpus_df = materialize(sample_df, "sample")
        for block in self._blocks():
            yield self._indexed(
                block, frequencies, corpus_df, frequencies.passages / sample_modulus
            )

    def _searches(self, docs: DataFrame) -> list[DataFrame]:
        """Return one DataFrame per block, with the key and ``matches`` of every input row."""
        block_results = []
        return_type = from_arrow_type(pa.list_(MATCH_TYPE)).simpleString()
        for index in self.indexes(docs):
            chunk_bytes = max(
                _BYTES_PER_CELL * len(index.cells.centres), CHUNK_BYTES // 2
            )
            matches_col = map_texts(
                "text", index.search, return_type, chunk_bytes
            ).alias("matches")
            block_results.append(
                materialize(docs.select(*key_columns(), matches_col), "matches")
            )
        return block_results

    def _blocks(self) -> list[DataFrame]:
        """Split distinct items into one or more blocks of at most ``block_bytes`` plus one item."""
        answer = col(self.answer) if self.answer else lit(None)
        items_df = self.benchmark.select(
            "item_id", "text", answer.cast("string").alias("answer")
        )
        size = octet_length(concat_ws(" ", "text", "answer")) + _ITEM_BYTES
        totals_df = add_running_totals(
            items_df.distinct(), items_df.columns, {"end": size}
        )
        offsets_df = materialize(
            totals_df.withColumn("start", col("end") - size), "items"
        )
        block_id = floor(col("start") / self.block_bytes)
        max_block_id = offsets_df.agg(zeroifnull(F.max(block_id))).first()[0]
        return [offsets_df.where(block_id == i) for i in range(max_block_id + 1)]

    def _indexed(
        self,
        block: DataFrame,
        frequencies: PassageFrequencies,
        corpus_df: DataFrame,
        corpus_passages: float,
    ) -> ItemIndex:
        item_table = block.toArrow().sort_by("start")
        texts = [item_table[name].combine_chunks() for name in ("text", "answer")]
        items, answers = map(cut_passages, texts)
        bits = np.stack([frequencies.bits(column) for column in texts])
        if len(
            common_ids := item_table["item_id"].filter(
                bits.sum(axis=0) < self.thresholds.bits
            )
        ):
            example_ids = common_ids[:20].to_pylist()
            log.warning(
                "%d items are too common to decide on, such as %s",
                len(common_ids),
                example_ids,
            )

        # Downweight the corpus so that its total weight does not exceed the block's.
        weight = min(1.0, len(items.owners) / max(corpus_passages, 1))
        weighted_df = block.select("text", lit(1.0).alias("weight")).union(
            corpus_df.withColumn("weight", lit(weight))
        )
        vocabulary = Vocabulary.of(items, frequencies.idf())
        directions = latent_directions(weighted_df, vocabulary, self.rank)
        extra_dims = _EXTRA_DIRECTIONS * max(len(items.owners).bit_length(), 1)
        space = LatentSpace.around(vocabulary, directions, extra_dims)

        queries = np.flatnonzero(
            np.diff(items.word_bounds)[items.owners] >= self.thresholds.words
        )
        vectors = normalize_rows(space.project(items.only(queries)))
        return ItemIndex(
            item_ids=item_table["item_id"].to_pylist(),
            items=items,
            answers=answers,
            bits=bits,
            answer_hashes=PhraseHashes.of(answers).whole_texts(),
            phrases=PhraseIndex.of(items, QUOTE_WORDS),
            space=space,
            cells=CellIndex.fit(
                vectors, self.probes, partial(_assign_centroids, block, space, queries)
            ),
            queries=queries,
            norms=vocabulary.norms(items.terms()),
            thresholds=self.thresholds,
        )


def _assign_centroids(
    block: DataFrame, space: LatentSpace, queries: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the nearest centroid for each passage in ``queries``, computed on the executors."""

    def assign_batch(texts: pa.Array) -> pa.Array:
        passages = cut_passages(texts)
        cell_ids = (
            find_nearest_cells(centres, space.project(passages), 1)
            .ravel()
            .astype(np.int32)
        )
        offsets = passages.bounds - np.arange(len(passages.bounds))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), cell_ids)

    assignments = block.select(
        "start", map_texts("text", assign_batch, "array<int>").alias("homes")
    ).toArrow()
    return (
        assignments.sort_by("start")["homes"]
        .combine_chunks()
        .flatten()
        .to_numpy()[queries]
    )


def _union_matches(block_results: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, block_results)
        .select(*KEY_COLUMNS, inline("matches"))
        .distinct()
    )
