"""Test that the separator scan recovers exact document lengths from synthetic token files."""

import random

import numpy as np
import pytest

from casemill.errors import ConfigError
from casemill.llm.__main__ import main
from casemill.llm.token_counts import TokenFileFormat
from tests.helpers import assert_same_rows, make_df

# Some of the other tokens share a byte with the separator, to catch partial matches.
SEPARATOR = 0x0102
OTHERS = [0, 0x0201, 0x0100, 0x0002, 0xFFFF]


def make_file_listing_df(spark, rows):
    return make_df(
        spark, "path string, size_bytes bigint, first string, ends string", rows
    )


def write(path, tokens, token_bytes: int = 2, stray: bytes = b"") -> tuple[str, int]:
    return f"file:{path}", path.write_bytes(
        np.array(tokens, f"<u{token_bytes}").tobytes() + stray
    )


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 64), (2, 1 << 23)]
)
def test_document_lengths_are_independent_of_block_size(
    spark, tmp_path, token_bytes, block_tokens
):
    rng, files, expected = random.Random(11), [], []
    for name in ("a b.bin", "_second"):
        tokens = []
        for index, size in enumerate(rng.choices([0, 1, 6, 7, 13, 300], k=25)):
            expected.append((f"file:{tmp_path / name}", index, len(tokens), size, True))
            tokens += [*rng.choices(OTHERS, k=size), SEPARATOR]
        files.append(write(tmp_path / name, tokens, token_bytes))
    file_format = TokenFileFormat(SEPARATOR, token_bytes, block_tokens)
    assert_same_rows(
        file_format.documents(make_file_listing_df(spark, files)), expected
    )


def test_handles_truncated_empty_and_duplicate_files(spark, tmp_path):
    truncated = write(tmp_path / "cut", [5, SEPARATOR, *[6] * 6], stray=b"\x01")
    unterminated = write(tmp_path / "endless", [7] * 9)
    empty = write(tmp_path / "empty", [])
    files_df = make_file_listing_df(
        spark,
        [truncated, truncated, unterminated, empty, (None, 4), (truncated[0], None)],
    )
    expected = [
        (truncated[0], 0, 0, 1, True),
        (truncated[0], 1, 2, 6, False),
        (unterminated[0], 0, 0, 9, False),
    ]
    assert_same_rows(
        TokenFileFormat(SEPARATOR, block_tokens=4).documents(files_df), expected
    )
    assert (
        TokenFileFormat(SEPARATOR).documents(make_file_listing_df(spark, [])).isEmpty()
    )


def test_file_shorter_than_listed_or_out_of_range_separator_raises(spark, tmp_path):
    path, size = write(tmp_path / "shrunk", [1, SEPARATOR])
    with pytest.raises(Exception, match="shorter than its listed size"):
        TokenFileFormat(SEPARATOR).documents(
            make_file_listing_df(spark, [(path, size + 2)])
        )
    with pytest.raises(ConfigError):
        TokenFileFormat(70_000)


def test_cli_counts_tokens_in_files_matching_glob(spark, tmp_path):
    write(tmp_path / "a.bin", [70_000, 9, 9], token_bytes=4)
    paths = [f"{tmp_path}/*.bin", f"{tmp_path}/counts"]
    main(["token_counts", *paths, "--separator", "9", "--token-bytes", "4"])
    assert_same_rows(
        spark.read.parquet(paths[1]).select("doc_index", "n_tokens"), [(0, 1), (1, 0)]
    )
