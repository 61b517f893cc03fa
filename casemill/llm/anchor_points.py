"""Hamming-distance similarity join on 64-bit values, using the anchor points algorithm.

The algorithm is from Afrati et al. (ICDE 2012). The anchors are the codewords of a covering code.
Each value is indexed under its nearest anchor (``home``) and probes every anchor within the
covering radius plus the threshold, so by the triangle inequality it finds all its neighbours.
A bucket's indexed values are in the ``residents`` column and its probe values in ``visitors``.

A code over all 64 bits would need thousands of probes per value. It is applied to each half
instead: if two values differ in at most ``d`` bits, their low halves differ in at most ``d // 2``
or their high halves in at most ``(d - 1) // 2``. A half's first 31 bits are covered by the perfect
Hamming code, which has radius 1 and 2**26 codewords. At ``d = 4`` a value makes about 86 probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from casemill.errors import ConfigError
from casemill.llm.batches import iter_slices
from casemill.llm.forest import UnionFind
from casemill.operators.groups import join_broadcast_or_salted
from casemill.storage import materialize

# Beyond this distance the broadcast table of probe masks would exceed 73,000 rows.
MAX_DISTANCE = 7

# Skewed anchors are salted so that a bucket has about this many indexed values and probe values.
TILE_RESIDENTS = 256
LANE_VISITORS = 4096

# A task flushes and resets its union-find forest at this many edges, to bound memory usage.
FOREST_LINKS = 1 << 20

# Number of (probe value, indexed value) pairs compared at once.
_PAIRS = 1 << 16

_CODE_BITS = 31
_CHECK_BITS = 5
_MEETING = ["anchor", "tile", "lane"]


def build_spanning_edges(values: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connectivity as all pairs within ``max_distance``.

    ``values`` must be a materialized DataFrame with one column of distinct, non-null longs. Each
    task merges its matching pairs into a union-find forest, so it emits fewer edges than the
    number of values it has seen.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ConfigError(f"The bit distance must be between 0 and {MAX_DISTANCE}")
    masks_df = broadcast(_build_probe_masks(values.sparkSession, max_distance))
    halves_df = values.toDF("value").select(
        "value", explode(_split_halves("value")).alias("half")
    )

    skewed_df = materialize(_find_skewed_anchors(halves_df, masks_df), "crowded")
    skewed_count = skewed_df.count()

    def with_salt_counts(df: DataFrame) -> DataFrame:
        df = df.select("anchor", "value")
        joined_df = join_broadcast_or_salted(
            df, skewed_df, skewed_count, "anchor", "value", "left"
        )
        return joined_df.fillna(1, ["tiles", "lanes"])

    indexed_df = (
        with_salt_counts(halves_df.withColumn("anchor", _nearest_codeword("half")))
        .withColumns({"tile": _hash_salt("tiles"), "lane": _explode_salts("lanes")})
        .groupBy(*_MEETING)
        .agg(collect_list("value").alias("residents"))
    )
    probes_df = (
        with_salt_counts(_expand_probes(halves_df, masks_df))
        .withColumns({"tile": _explode_salts("tiles"), "lane": _hash_salt("lanes")})
        .select(*_MEETING, "value")
    )

    # Most probes hit an empty bucket, so drop them with a semi join before aggregating.
    buckets_df = (
        probes_df.join(indexed_df, _MEETING, "left_semi")
        .groupBy(*_MEETING)
        .agg(collect_list("value").alias("visitors"))
        .join(indexed_df, _MEETING)
        .select("visitors", "residents")
        .where((F.size("residents") > 1) | (col("visitors") != col("residents")))
    )
    return buckets_df.mapInArrow(
        partial(_compute_forest_edges, max_distance), "a long, b long"
    )


def _compute_forest_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forest = UnionFind()
    for batch in batches:
        sizes = batch["residents"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            _link_bucket_matches(batch.filter(sizes == size), max_distance, forest)
        if len(forest) >= FOREST_LINKS:
            yield pa.record_batch(dict(zip("ab", forest.links())))
            forest = UnionFind()
    yield pa.record_batch(dict(zip("ab", forest.links())))


def _link_bucket_matches(
    buckets: pa.RecordBatch, max_distance: int, forest: UnionFind
) -> None:
    """Union each probe value with the indexed values in its bucket within ``max_distance``.

    All buckets must have the same number of indexed values.
    """
    indexed_values = buckets["residents"].flatten().to_numpy().reshape(len(buckets), -1)
    probe_values = buckets["visitors"].flatten().to_numpy()
    bucket_ids = np.repeat(np.arange(len(buckets)), buckets["visitors"].value_lengths())
    for chunk in iter_slices(len(probe_values), _PAIRS // indexed_values.shape[1] + 1):
        first, last = bucket_ids[chunk][[0, -1]]
        probe_roots = forest.roots(probe_values[chunk])
        indexed_roots = forest.roots(indexed_values[first : last + 1])[
            bucket_ids[chunk] - first
        ]
        diff_bits = probe_values[chunk, None] ^ indexed_values[bucket_ids[chunk]]
        is_match = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        rows, cols = np.nonzero(is_match & (probe_roots[:, None] != indexed_roots))
        forest.unite(probe_roots[rows], indexed_roots[rows, cols])


def _split_halves(value: str) -> Column:
    """Return the covered bits of each half, tagged with the half's index in the next higher bit."""
    mask = (1 << _CODE_BITS) - 1
    return array(
        *[
            shiftright(value, 32 * n).bitwiseAND(mask).bitwiseOR(n << _CODE_BITS)
            for n in (0, 1)
        ]
    )


def _syndrome(half_col: str) -> Column:
    """Return the 1-based position of the bit that differs from the nearest codeword, or 0."""
    parities = []
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1
        )
        parities.append(
            bit_count(col(half_col).bitwiseAND(parity_mask)) % 2 * (1 << check_bit)
        )
    return reduce(add, parities)


def _nearest_codeword(half_col: str) -> Column:
    error_masks = lit([0, *[1 << bit for bit in range(_CODE_BITS)]])
    return col(half_col).bitwiseXOR(get(error_masks, _syndrome(half_col)))


def _build_probe_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the XOR masks (``flip``) that give the anchors to probe for each side and syndrome."""
    masks = [
        {
            "side": side,
            "syndrome": reduce(xor, (bit + 1 for bit in bits), 0),
            "flip": sum(1 << bit for bit in bits),
        }
        for side, threshold in enumerate((max_distance // 2, (max_distance - 1) // 2))
        if threshold >= 0
        for num_flips in range(threshold + 2)
        for bits in combinations(range(_CODE_BITS), num_flips)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(masks))


def _expand_probes(halves_df: DataFrame, masks_df: DataFrame) -> DataFrame:
    """Expand each half into one row per ``anchor`` to probe.

    A pair only needs to be found once, so anchors less than the half's ``home`` are skipped.
    """
    side = shiftright("half", _CODE_BITS)
    syndrome = _syndrome("half")
    keyed_df = halves_df.withColumns(
        {"side": side, "syndrome": syndrome, "home": _nearest_codeword("half")}
    )
    anchor = col("half").bitwiseXOR(col("flip"))
    probes_df = keyed_df.join(masks_df, ["side", "syndrome"]).withColumn(
        "anchor", anchor
    )
    return probes_df.where(col("anchor") >= col("home"))


def _find_skewed_anchors(halves_df: DataFrame, masks_df: DataFrame) -> DataFrame:
    """Return the anchors that need salting, with their salt counts.

    ``tiles`` is the salt count for indexed values and ``lanes`` for probe values. Halves that
    occur once are not counted, since only a bounded number of them can be near any anchor.
    """
    duplicates_df = halves_df.groupBy("half").count().where(col("count") > 1)
    indexed_count = when(col("anchor") == col("home"), col("count")).otherwise(0)
    salt_counts_df = (
        _expand_probes(duplicates_df, masks_df)
        .groupBy("anchor")
        .agg(
            (floor(F.sum(indexed_count) / TILE_RESIDENTS) + 1)
            .cast("int")
            .alias("tiles"),
            (floor(F.sum("count") / LANE_VISITORS) + 1).cast("int").alias("lanes"),
        )
    )
    return salt_counts_df.where(greatest("tiles", "lanes") > 1)


def _hash_salt(parts: str) -> Column:
    return pmod(xxhash64("value"), col(parts)).cast("int")


def _explode_salts(parts: str) -> Column:
    return explode(sequence(lit(0), col(parts) - 1))
