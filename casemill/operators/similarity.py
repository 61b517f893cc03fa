"""Fuzzy string matching with equi-joins instead of all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from casemill.storage import materialize


def find_nearest_spelling(
    spellings_df: DataFrame, vocabulary_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the nearest ``suggestion`` and its ``distance`` for each ``spelling`` with a match.

    Both inputs have a single string column. Matches are within a Levenshtein distance of
    ``max_distance``; ties go to the lexicographically smallest suggestion.

    Two strings within distance d become equal after deleting at most d characters from each.
    Joining on these deletion variants therefore finds every match, with few false positives.
    """
    vocabulary_df = vocabulary_df.toDF("suggestion").dropna().distinct()
    length = F.length("suggestion")
    candidate_lengths_df = vocabulary_df.select(
        explode(sequence(length - max_distance, length + max_distance)).alias("_length")
    )
    length_filtered_df = spellings_df.toDF("spelling").join(
        candidate_lengths_df, F.length("spelling") == col("_length"), "left_semi"
    )
    # Materialize, because Spark cannot estimate the variant count when choosing a join strategy.
    vocabulary_hashes_df = _deletion_neighborhood_hashes(
        vocabulary_df, "suggestion", max_distance
    ).distinct()
    candidates_df = _deletion_neighborhood_hashes(
        length_filtered_df, "spelling", max_distance
    ).join(materialize(vocabulary_hashes_df, "known-forms"), "_form")
    return (
        candidates_df.withColumn(
            "distance", levenshtein("spelling", "suggestion", max_distance)
        )
        .where(col("distance") >= 0)
        .groupBy("spelling")
        .agg(F.min(struct("distance", "suggestion")).alias("_best"))
        .select("spelling", "_best.suggestion", "_best.distance")
    )


def _deletion_neighborhood_hashes(
    df: DataFrame, column: str, max_deletions: int
) -> DataFrame:
    """Hash each string's variants with up to ``max_deletions`` deletions, applied left to right."""
    variants_df = df.withColumns({"_form": col(column), "_at": lit(1)})
    for _ in range(max_deletions):
        # The position just past the end yields the unchanged string.
        positions = sequence("_at", F.length("_form") + 1)
        variants_df = variants_df.withColumn("_at", explode(positions)).withColumn(
            "_form", overlay("_form", lit(""), "_at", 1)
        )
    return variants_df.select(column, xxhash64("_form").alias("_form"))


def explode_typos(df: DataFrame, column: str) -> DataFrame:
    """Return one row per typo of the code in ``column``, with the mistyped code in ``slipped``.

    ``slip`` holds the typo type: ``swapped`` adjacent characters, a ``dropped`` character, a digit
    ``off_by_one`` or any other ``wrong_digit``. Typos are generated in one direction only, so a
    join on ``slipped`` matches each pair of codes from one side, and a code has at most eleven
    typos per character.
    """
    position = col("_at")
    char = substring(column, position, 1)
    next_char = substring(column, position + 1, 1)

    def build_typo(
        typo_type: Column | str, condition: Column, replacement: Column, width: int
    ) -> Column:
        mistyped_code = when(condition, overlay(column, replacement, position, width))
        return struct(lit(typo_type).alias("slip"), mistyped_code.alias("slipped"))

    def build_lower_digit_typo(digit: str) -> Column:
        typo_type = when(char == chr(ord(digit) + 1), "off_by_one").otherwise(
            "wrong_digit"
        )
        return build_typo(typo_type, (char > digit) & (char <= "9"), lit(digit), 1)

    typos = array(
        build_typo("swapped", char < next_char, concat(next_char, char), 2),
        build_typo("dropped", char != next_char, lit(""), 1),
        *map(build_lower_digit_typo, "012345678"),
    )
    return (
        df.where(F.length(column) > 0)
        .withColumn("_at", explode(sequence(lit(1), F.length(column))))
        .select(*df.columns, inline(typos))
        .dropna(subset=["slipped"])
    )


def join_similar_codes(df: DataFrame, column: str) -> DataFrame:
    """Self-join rows whose codes are one typo apart, in the same direction as ``explode_typos``.

    Right-side columns are prefixed with ``other_``, and ``edit`` is ``lowered``, ``swapped`` or
    ``dropped``. A deletion from a run of equal characters yields the pair once per character in
    the run.

    The join key is the hash of the code with at most one character deleted. A row is therefore
    shuffled once per character regardless of how many pairs it is in, and a filter on the pairs
    is applied before any are materialized.
    """
    # The position just past the end yields the unchanged code.
    positions = explode(sequence(lit(1), F.length(column) + 1))
    position = col("_at")
    deleted_char = col("_gone")
    char_code = when(
        position <= F.length(column), F.ascii(substring(column, position, 1))
    ).otherwise(-1)
    left_df = df.withColumn("_at", positions).withColumn("_gone", char_code)
    right_df = left_df.toDF(*[f"other_{name}" for name in left_df.columns])
    other_code, other_position, other_deleted_char = (
        col(f"other_{name}") for name in (column, "_at", "_gone")
    )

    def hash_variant(code: Column, delete_at: Column) -> Column:
        return xxhash64(overlay(code, lit(""), delete_at, 1))

    edit_type = (
        when((other_deleted_char < 0) & (deleted_char >= 0), "dropped")
        .when(
            (position == other_position)
            & (deleted_char > other_deleted_char)
            & (deleted_char <= ord("9")),
            "lowered",
        )
        .when(
            (position + 1 == other_position)
            & (deleted_char == other_deleted_char)
            & (col(column) < other_code),
            "swapped",
        )
    )
    # Hint a sort-merge join, because Spark cannot estimate the variant count at planning time.
    pairs_df = left_df.join(
        right_df.hint("merge"),
        hash_variant(col(column), position) == hash_variant(other_code, other_position),
    )
    temp_columns = ("_at", "_gone", "other__at", "other__gone")
    return (
        pairs_df.withColumn("edit", edit_type)
        .where(isnotnull("edit"))
        .drop(*temp_columns)
    )
