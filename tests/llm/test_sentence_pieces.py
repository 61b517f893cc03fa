"""Test BPE merging against a naive reference, and encoding and decoding against sentencepiece."""

import hashlib
import random
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from casemill.errors import ConfigError, MissingInputError
from casemill.llm import queries, sentence_pieces
from casemill.llm.pair_agenda import NO_PIECE, PairTable, merge_pairs
from casemill.llm.sentence_pieces import Codec, SentencePieceTokenizer
from tests.helpers import assert_same_rows, read_records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_on_texts,
    with_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [
    *[" " * count + "a" + " " * count for count in range(36)],
    *["<s>", "</s> <unk> <0x41>", "▁", "a▁▁b ▁", "\r\n\t", "=" * 77, "12345.678", "�﻿"],
    *[
        "漢字仮名交じり文、한국어",
        "é ﬁ Ａ",
        "👩‍🔬\U0010ffff",
        "antidisestablishmentarianism",
    ],
]


@pytest.fixture(scope="module")
def model() -> bytes:
    return queries.resolve_tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model) -> Codec:
    return Codec(model, checked=False)


def reference_bpe_merge(text: str, ranks: dict[str, int]) -> list[str]:
    symbols = list(text)
    while True:
        pairs = [left + right for left, right in pairwise(symbols)]
        if not (
            candidates := [
                (ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks
            ]
        ):
            return symbols
        _, i = min(candidates)
        symbols[i : i + 2] = [pairs[i]]


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    rng = random.Random(0)
    for _ in range(500):
        pieces = ["".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)]
        ranks = {piece: rng.randrange(5) for piece in pieces}
        rows = np.reshape(rng.choices(range(3), k=3 * rng.randint(1, 30)), (3, -1))
        vocab = [*"abc", *ranks]
        table = PairTable.of({piece: n for n, piece in enumerate(vocab)}, ranks)
        for row, merged in zip(rows, table.merge_rows(rows)):
            text = "".join(vocab[n] for n in row)
            vectorized_pieces = [vocab[n] for n in merged if n != NO_PIECE]
            assert (
                merge_pairs(text, ranks)
                == vectorized_pieces
                == reference_bpe_merge(text, ranks)
            )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.text("the ▁.\n=é漢"), min_size=1, max_size=5), st.booleans()
)
def test_encode_matches_library_and_round_trips(codec, library, texts, add_ends):
    ids = codec.encode(pa.array(texts), add_ends)
    assert ids.to_pylist() == library.encode(texts, add_bos=add_ends, add_eos=add_ends)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encode_matches_library_for_entire_vocabulary(codec, library):
    texts = library.id_to_piece(list(range(library.get_piece_size())))
    assert codec.encode(pa.array(texts), add_ends=False).to_pylist() == library.encode(
        texts
    )


def test_decode_matches_library_for_random_ids(codec, library):
    """Random ids cover control tokens at any position and invalid UTF-8 byte sequences."""
    rng = random.Random(1)
    edge_case_ids = library.piece_to_id(
        "<unk> <s> </s> ▁ ▁▁ ▁a b <0x20> <0xC3> <0xA9> <0xFF>".split()
    )
    pools = [edge_case_ids, range(300), range(library.get_piece_size())]
    id_lists = [
        rng.choices(pool, k=rng.randrange(7)) for pool in pools for _ in range(700)
    ]
    decoded = codec.decode(
        pa.array([*id_lists, None], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [*map(library.decode, id_lists), ""]


@pytest.mark.parametrize("short", [0, 100])
def test_both_merge_implementations_match_library(codec, library, monkeypatch, short):
    monkeypatch.setattr(sentence_pieces, "SHORT_SEGMENT", short)
    assert codec.encode(
        pa.array(TOKENIZER_EDGE_CASES), add_ends=False
    ).to_pylist() == library.encode(TOKENIZER_EDGE_CASES)


def test_encode_raises_on_mismatch_with_library(model, monkeypatch):
    monkeypatch.setattr(PairTable, "merge_rows", lambda table, characters: characters)
    with pytest.raises(ValueError, match="encodes a batch differently"):
        Codec(model).encode(pa.array(["unmerged"]))


def test_job_handles_sample_edge_case_and_duplicate_rows(
    spark, sample_folder, tmp_path, library, capsys
):
    texts = [doc["text"] for doc in read_records(sample_folder, "documents")]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, "ab" * 100_000]),
        *[(None, "twice")] * 2,
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *[hashlib.sha256(data).hexdigest() for data in payloads])
        )
    result_df = queries.sentence_pieces(spark, str(tmp_path))
    assert_same_rows(result_df, expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("with_codec(") == plan.count("EvalPython") == 1
        and "Exchange" not in plan
    )


def test_encode_and_decode_columns_match_library(spark, model, library):
    tokenizer = SentencePieceTokenizer(model, checked=False)
    texts = [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES]
    ids = [library.encode(text or "", add_bos=True, add_eos=True) for text in texts]
    assert evaluate_on_texts(spark, texts, tokenizer.encode) == ids
    decoded = evaluate_on_texts(
        spark, texts, lambda text: tokenizer.decode(tokenizer.encode(text))
    )
    assert decoded == library.decode(ids)


def test_encode_handles_empty_input_and_invalid_utf8(spark, model, library):
    tokenizer = SentencePieceTokenizer(model)
    assert evaluate_on_texts(spark, [], tokenizer.encode) == []
    # These bytes are intentionally invalid UTF-8.
    encoded_df = spark.range(1).select(
        tokenizer.encode(lit(b"a\xffb").cast("string"), add_ends=False)
    )
    assert collect_tuples(encoded_df.toDF("ids")) == [(library.encode("a�b"),)]


def test_missing_or_unsupported_model_raises(model, monkeypatch, tmp_path):
    # An appended normalizer field overrides the earlier one; this one disables the leading space.
    for model_bytes in (b"no model", model + b"\x1a\x02\x18\x00"):
        with pytest.raises(ConfigError):
            SentencePieceTokenizer(model_bytes)
    with pytest.raises(MissingInputError):
        queries.resolve_tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE, str(tmp_path))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigError, match="TOKENIZER_DIR"):
        queries.resolve_tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE)
