"""Hard negative mining for contrastive training, using threshold joins.

An anchor's positives are the top-scoring other rows with the same label. A positive's hard
negatives are the top-scoring rows with a different label in a score window just below its own:
similar enough to be informative, but not so similar that they are likely mislabeled positives.

Both searches are exact. Anchors are hash-partitioned by id into blocks, and all rows into shards,
so neither a frequent label nor many duplicate vectors cause skew. A tile joins one block with one
shard at a high threshold, then lowers it for anchors whose windows are not yet full. Each tile
emits only the top k rows per window, and Spark merges them. Nothing is broadcast or collected. The
cost is O(anchors * rows), less the pairs pruned by the bounds in ``threshold_join``.

Scores are integer inner products, and shorter vectors are zero-padded. Results are ranked by
descending score, with ties going to the smaller id. Rows with a null id, label or vector are
dropped. Rows are deduplicated by id, keeping the first by label and vector. A positive with a
negative score has an empty window. If there are no rows or no anchors, the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from casemill.errors import ConfigError
from casemill.llm.batches import iter_slices
from casemill.llm.threshold_join import (
    Vectors,
    sort_dimensions_by_energy,
    threshold_join,
)
from casemill.llm.vectors import as_matrix
from casemill.operators.groups import first_row_per_key, top_per_key
from casemill.storage import materialize

# Vectors whose squared norm may reach this are rejected, since their scores could overflow.
MAX_SCORE = 1 << 62

# Threshold decrement as a fraction of the threshold, and its minimum as a fraction of the highest
# possible score.
_STEP, _LEAST_STEP = 0.35, 1 / 16

# Number of partial scores a task holds in memory at once.
_ACCUMULATORS = 1 << 19

# Cap on the partition count; with more tiles than this, a task processes several sequentially.
_MAX_TASKS = 100_000

_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["anchor_id", "positive_id", "positive_score", "found_id", "score"], pa.int64()
    )
)


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mine up to ``negatives`` hard negatives for each of an anchor's top ``positives``.

    A negative scores between ``low_percent`` and ``high_percent`` of its positive, inclusive. A
    tile holds about ``tile_rows`` anchors and as many rows, at roughly 50 bytes per component.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    tile_rows: int = 16_384

    def mine(self, vectors_df: DataFrame, is_anchor: Column) -> DataFrame:
        """Return training triplets from rows with ``vec_id``, ``label`` and an integer ``vector``.

        The output columns are ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``,
        ``negative_id``, ``positive_score`` and ``negative_score``.
        """
        vec_id = col("vec_id").cast("long")
        df = vectors_df.select(vec_id, "label", "vector", is_anchor.alias("is_anchor"))
        df = df.dropna(subset=["vec_id", "label", "vector"])
        df = materialize(first_row_per_key(df, ["vec_id"], *df.columns[1:]), "vectors")
        tiling = _Tiling.of(df, self.tile_rows)
        anchors_df = df.where("is_anchor")

        unbounded_window = _window_struct(
            lit(0), lit(0), lit(-MAX_SCORE), lit(MAX_SCORE)
        )
        unbounded_df = anchors_df.withColumn("windows", array(unbounded_window))
        positives_df = tiling.search(unbounded_df, self.positives, same_label=True)

        score = col("score").cast("decimal(19)")
        low = ceil(score * self.low_percent / 100)
        high = F.floor(score * self.high_percent / 100)
        windows_df = positives_df.groupBy(col("anchor_id").alias("vec_id")).agg(
            collect_list(_window_struct(col("found_id"), score, low, high)).alias(
                "windows"
            )
        )
        bounded_df = anchors_df.join(windows_df.hint("shuffle_hash"), "vec_id")
        return tiling.search(bounded_df, self.negatives, same_label=False).select(
            "anchor_id",
            "positive_id",
            "rank",
            col("found_id").alias("negative_id"),
            "positive_score",
            col("score").alias("negative_score"),
        )


@dataclass(frozen=True)
class _Tiling:
    """Materialized ``rows`` split into ``shards``, each joined with all anchor ``blocks``."""

    rows: DataFrame
    shards: int
    blocks: int

    @classmethod
    def of(cls, df: DataFrame, tile_rows: int) -> _Tiling:
        squared_extremes = [F.pow(fn("vector"), 2) for fn in (array_min, array_max)]
        score_bound = zeroifnull(F.max(greatest(*squared_extremes) * size("vector")))
        *counts, score_bound = df.agg(
            F.count("*"), count_if("is_anchor"), score_bound
        ).first()
        if score_bound >= MAX_SCORE:
            raise ConfigError("Scores could overflow 64 bits; scale the vectors down")
        return cls(df, *[max(math.ceil(count / tile_rows), 1) for count in counts])

    def search(self, anchors_df: DataFrame, limit: int, same_label: bool) -> DataFrame:
        """Return the top ``limit`` rows in each anchor's ``windows``, with their ``rank``."""
        salted_dfs = [
            self.rows.withColumns(
                {"shard": _hash_salt(self.shards), "block": _explode_salts(self.blocks)}
            ),
            anchors_df.withColumns(
                {"shard": _explode_salts(self.shards), "block": _hash_salt(self.blocks)}
            ),
        ]

        def search_tile(tile: pa.Table) -> pa.Table:
            columns = np.hstack(
                [
                    np.zeros((len(_CANDIDATE_SCHEMA), 0), int),
                    *_search_tile(tile, limit, same_label),
                ]
            )
            return pa.table(list(columns), schema=_CANDIDATE_SCHEMA)

        candidates_df = (
            DataFrame.unionByName(*salted_dfs, allowMissingColumns=True)
            .repartition(min(self.shards * self.blocks, _MAX_TASKS), "shard", "block")
            .groupBy("shard", "block")
            .applyInArrow(
                search_tile,
                ", ".join(f"{name} long" for name in _CANDIDATE_SCHEMA.names),
            )
        )
        order_by = [desc("score"), "found_id"]
        return top_per_key(
            candidates_df, ["anchor_id", "positive_id"], order_by, limit, "rank"
        )


def _window_struct(*values: Column) -> Column:
    names = ("positive_id", "positive_score", "low", "high")
    return struct(
        *[value.cast("long").alias(name) for name, value in zip(names, values)]
    )


def _hash_salt(num_salts: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_salts)).cast("int")


def _explode_salts(num_salts: int) -> Column:
    return explode(sequence(lit(0), lit(num_salts - 1)))


@dataclass
class _ScoreWindow:
    """An inclusive score range from ``low`` to ``high``, with capacity for ``room`` more rows."""

    positive_id: int
    positive_score: int
    low: int
    high: int
    room: int


def _search_tile(tile: pa.Table, limit: int, same_label: bool) -> Iterator[np.ndarray]:
    """Yield the ``_CANDIDATE_SCHEMA`` columns for the tile's top ``limit`` rows in each window."""
    tile = tile.sort_by("vec_id")
    is_anchor = tile["windows"].is_valid().to_numpy()
    labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    matrix = sort_dimensions_by_energy(as_matrix(tile["vector"].combine_chunks()))
    ids = tile["vec_id"].to_numpy()
    rows = Vectors.of(matrix[~is_anchor])
    row_ids = ids[~is_anchor]
    row_labels = labels[~is_anchor]

    anchor_indices = np.flatnonzero(is_anchor)
    for chunk in iter_slices(
        len(anchor_indices), _ACCUMULATORS // (len(row_ids) + 1) + 1
    ):
        batch = anchor_indices[chunk]
        is_eligible = (labels[batch, None] == row_labels) == same_label
        is_eligible &= ids[batch, None] != row_ids
        capacities = np.minimum(is_eligible.sum(axis=1), limit).tolist()
        windows = [
            [_ScoreWindow(**window, room=capacity) for window in anchor_windows]
            for anchor_windows, capacity in zip(
                tile["windows"].take(batch).to_pylist(), capacities
            )
        ]
        for anchor, window, matches, scores in _fill(
            matrix[batch], windows, rows, is_eligible
        ):
            window_fields = (
                ids[batch[anchor]],
                window.positive_id,
                window.positive_score,
            )
            yield np.stack(
                np.broadcast_arrays(*window_fields, row_ids[matches], scores)
            )


def _fill(
    anchors: np.ndarray,
    windows: list[list[_ScoreWindow]],
    rows: Vectors,
    is_eligible: np.ndarray,
) -> Iterator[tuple[int, _ScoreWindow, np.ndarray, np.ndarray]]:
    """Yield matches, lowering each anchor's threshold until its windows are full or exhausted.

    Each join covers only scores below the previous threshold, so no pair is matched twice.
    """
    score_bounds = np.ceil(Vectors.of(anchors).reach(rows)).astype(np.int64).tolist()
    max_unsearched_by_anchor = dict(enumerate(score_bounds))
    while ranges := {
        anchor: score_range
        for anchor, max_unsearched in max_unsearched_by_anchor.items()
        if (
            score_range := _next_score_range(
                windows[anchor], max_unsearched, score_bounds[anchor]
            )
        )
    }:
        max_unsearched_by_anchor = {
            anchor: threshold - 1 for anchor, (threshold, _) in ranges.items()
        }
        pending, (thresholds, ceilings) = (
            list(ranges),
            np.array(list(ranges.values())).T,
        )
        queries = Vectors.of(anchors[pending])
        joined = threshold_join(
            queries, rows, thresholds, ceilings, is_eligible[pending]
        )
        for query, matches, scores in joined:
            for window in windows[pending[query]]:
                in_window = np.flatnonzero(
                    (scores >= window.low) & (scores <= window.high)
                )
                if len(selected := in_window[: window.room]):
                    window.room -= len(selected)
                    yield pending[query], window, matches[selected], scores[selected]


def _next_score_range(
    windows: list[_ScoreWindow], max_unsearched: int, score_bound: int
) -> tuple[int, int] | None:
    """Return the threshold and ceiling of an anchor's next join, or ``None`` if it is finished."""
    ranges = [
        (max(w.low, -score_bound), min(w.high, max_unsearched))
        for w in windows
        if w.room
    ]
    if not (ranges := [(low, high) for low, high in ranges if low <= high]):
        return None
    floor = min(low for low, _ in ranges)
    ceiling = max(high for _, high in ranges)
    return (
        max(ceiling - int(max(_STEP * abs(ceiling), _LEAST_STEP * score_bound)), floor),
        ceiling,
    )
