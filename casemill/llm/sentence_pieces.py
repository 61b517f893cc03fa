"""Encode and decode text with a SentencePiece BPE vocabulary.

A merge can only join two characters that are adjacent in some vocabulary piece. Each Arrow batch
is therefore split at all other character boundaries. The segments are deduplicated and merged by
``pair_agenda``, and their ids are gathered back into the original order. Out-of-vocabulary
characters fall back to byte ids.

By default, every batch is validated against the sentencepiece library and any mismatch fails the
job, because a tokenization mismatch between training and serving degrades a model silently.

Null text is encoded as the empty string, which yields only the BOS and EOS ids. Texts are never
truncated; invalid UTF-8 is first repaired with replacement characters. Null ids decode to the
empty string. Encoding and decoding are column expressions, so every row, including duplicates,
gets its own result and no shuffle is needed.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from casemill.errors import ConfigError
from casemill.llm.batches import BATCH_BYTES, iter_chunks
from casemill.llm.pair_agenda import NO_PIECE, PairTable, merge_pairs

# Placeholders for a space inside a piece and for an unknown piece in decoded text.
SPACE_MARK = "▁"
UNKNOWN_MARK = " ⁇ "

# Segments of up to this many characters are merged in vectorised batches, longer ones individually.
SHORT_SEGMENT = 24

# Sentinel bytes that never occur in valid UTF-8. During decoding, 0xFF marks a control piece and
# 0xFE substitutes for the actual 0xFF byte piece.
_CONTROL, _NOT_CONTROL = b"\xff", b"\xfe"
_STRAY_BYTE = re.compile("[\udc80-\udcfe]")

# Any case, width or whitespace normalisation in the model would change this string.
_PROBE = "  Ａb\tﬁ  é\n"


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """Tokenizer for a serialised ``model``; ``checked`` validates batches against the library.

    The model must use byte fallback, add a leading space and apply no other normalisation.
    """

    model: bytes = field(repr=False)
    checked: bool = True

    def __post_init__(self) -> None:
        try:
            processor = SentencePieceProcessor(model_proto=self.model)
            preserves_text = processor.normalize(_PROBE) == _marked(_PROBE)
        except (RuntimeError, OSError) as error:
            raise ConfigError("This is no SentencePiece model") from error
        if not (preserves_text and processor.is_byte(processor.piece_to_id("<0x00>"))):
            raise ConfigError(
                "The model must have byte fallback and must not normalise its texts"
            )

    def encode(self, text: Column | str, add_ends: bool = True) -> Column:
        """Encode text as token ids, adding the BOS and EOS ids if ``add_ends`` is set."""

        def encode_batch(codec: Codec, texts: pa.Array) -> pa.Array:
            chunks = iter_chunks(texts, BATCH_BYTES)
            return pa.concat_arrays([codec.encode(chunk, add_ends) for chunk in chunks])

        return self._per_batch(encode_batch, "array<int>")(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        return self._per_batch(Codec.decode, "string")(ids)

    def round_trip(
        self,
        text: Column | str,
        summarize: Callable[[pa.Array, pa.Array], pa.Array],
        return_type: str,
    ) -> Column:
        """Apply ``summarize`` to each batch's token ids (with BOS and EOS) and decoded texts.

        Unlike chaining ``encode`` and ``decode``, this avoids sending either back to the JVM.
        """

        def round_trip_batch(codec: Codec, texts: pa.Array) -> pa.Array:
            encoded = map(codec.encode, iter_chunks(texts, BATCH_BYTES))
            return pa.concat_arrays(
                [summarize(ids, codec.decode(ids)) for ids in encoded]
            )

        return self._per_batch(round_trip_batch, return_type)(make_valid_utf8(text))

    def _per_batch(
        self, batch_fn: Callable[[Codec, pa.Array], pa.Array], return_type: str
    ) -> Callable[[Column | str], Column]:
        model, checked = self.model, self.checked

        def with_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = None
            for batch in batches:
                codec = codec or Codec(model, checked)
                yield batch_fn(codec, batch)

        # Mark as nondeterministic so the optimiser does not duplicate the UDF call at each use.
        return arrow_udf(with_codec, return_type).asNondeterministic()


class Codec:
    """Per-task encoder and decoder that reuses its lookup tables across batches."""

    def __init__(self, model: bytes, checked: bool = True):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._checked = checked
        piece_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(piece_ids)
        self._byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )

        special_surfaces = {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        special_surfaces[self._byte_ids[_CONTROL[0]]] = _NOT_CONTROL
        special_surfaces[processor.unk_id()] = UNKNOWN_MARK.encode()
        self._is_control = np.array(processor.is_control(piece_ids))
        special_surfaces |= dict.fromkeys(
            np.flatnonzero(self._is_control).tolist(), _CONTROL
        )
        surfaces = [piece.replace(SPACE_MARK, " ").encode() for piece in pieces]
        self._surfaces = pa.array(
            map(special_surfaces.get, piece_ids, surfaces), pa.large_binary()
        )
        self._opens_word = np.array([piece.startswith(SPACE_MARK) for piece in pieces])

        self._ids = {
            piece: i for i, piece in enumerate(pieces) if i not in special_surfaces
        }
        ranks = np.unique(
            np.negative(processor.get_score(piece_ids)), return_inverse=True
        )[1].tolist()
        self._ranks = {piece: ranks[i] for piece, i in self._ids.items()}

    def encode(self, texts: pa.Array, add_ends: bool = True) -> pa.Array:
        """Encode each text as a list of token ids. Texts must be non-null."""
        strings = texts.to_pylist()
        segments, first_segments = self._segments([_marked(text) for text in strings])
        distinct = segments.dictionary_encode()
        offsets, data = _get_buffers(
            self._packed_ids(distinct.dictionary).take(distinct.indices)
        )
        ids = data.view(np.int32)
        bounds = offsets[first_segments] // 4
        if add_ends:
            bos_eos_ids = np.tile(
                [self._library.bos_id(), self._library.eos_id()], len(strings)
            )
            ids = np.insert(ids, np.repeat(bounds, 2)[1:-1], bos_eos_ids)
            bounds += 2 * np.arange(len(bounds))
        id_lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
        if self._checked:
            options = {"add_bos": add_ends, "add_eos": add_ends, "num_threads": 1}
            _require_equal(
                id_lists, self._library.encode_as_numpy(strings, **options), "encodes"
            )
        return id_lists

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        rows = _rows(id_lists)
        texts = pa.array(map(self._text, rows), pa.string())
        if self._checked:
            _require_equal(
                texts, [self._library.decode(ids) for ids in rows], "decodes"
            )
        return texts

    def _segments(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments that can be merged independently.

        Return the segments and the index of each text's first segment, plus a final end offset.
        """
        joined = "".join(texts)
        alphabet_index, can_merge = self._neighbours
        char_indices = alphabet_index.take(_to_code_points(joined))
        text_starts = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(char_indices) + 1, bool)
        is_boundary[1:-1] = ~can_merge[char_indices[:-1], char_indices[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        data = joined.encode()
        offsets = _character_offsets(np.frombuffer(data, np.uint8))[boundaries]
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        segments = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        return segments, np.searchsorted(boundaries, text_starts)

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as a binary value of packed 32-bit integers."""
        offsets, data = _get_buffers(segments)
        text = data.tobytes().decode()
        char_offsets = _character_offsets(data)
        char_ids = self._character_ids.take(_to_code_points(text))
        # Index ids by byte offset: one at a piece's first byte, one per byte of an unknown character.
        is_unknown = np.repeat(char_ids == NO_PIECE, np.diff(char_offsets))
        ids = np.full(len(data), NO_PIECE, np.int32)
        ids[char_offsets[:-1]] = self._merged(
            text, char_ids, char_offsets.searchsorted(offsets)
        )
        ids[is_unknown] = np.take(self._byte_ids, data[is_unknown])
        token_offsets = np.flatnonzero(ids != NO_PIECE)
        buffers = map(
            pa.py_buffer, [4 * token_offsets.searchsorted(offsets), ids[token_offsets]]
        )
        return pa.Array.from_buffers(pa.large_binary(), len(segments), [None, *buffers])

    def _merged(
        self, text: str, char_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges per segment and return the id of the piece starting at each character."""
        ids = np.full_like(char_ids, NO_PIECE)
        lengths = np.diff(bounds)
        for length in np.unique(lengths[lengths <= SHORT_SEGMENT]):
            positions = bounds[:-1][lengths == length, None] + np.arange(length)
            ids[positions] = self._pairs.merge_rows(char_ids[positions])
        for segment in np.flatnonzero(lengths > SHORT_SEGMENT):
            pos, end = bounds[segment : segment + 2].tolist()
            for symbol in merge_pairs(text[pos:end], self._ranks):
                ids[pos] = self._ids.get(symbol, NO_PIECE)
                pos += len(symbol)
        return ids

    @cached_property
    def _pairs(self) -> PairTable:
        return PairTable.of(self._ids, self._ranks)

    @cached_property
    def _character_ids(self) -> np.ndarray:
        single_char_ids = {
            ord(piece): i for piece, i in self._ids.items() if len(piece) == 1
        }
        ids = np.full(sys.maxunicode + 1, NO_PIECE, np.int32)
        ids[list(single_char_ids)] = list(single_char_ids.values())
        return ids

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Each code point's alphabet index, and a matrix of index pairs adjacent in any piece."""
        pairs = {pair for piece in self._ids for pair in pairwise(piece)}
        code_points = _to_code_points("".join(map("".join, pairs)))
        alphabet, char_indices = np.unique(code_points, return_inverse=True)
        alphabet_index = np.full(sys.maxunicode + 1, len(alphabet), np.int32)
        alphabet_index[alphabet] = np.arange(len(alphabet))
        can_merge = np.zeros((len(alphabet) + 1,) * 2, bool)
        can_merge[char_indices[::2], char_indices[1::2]] = True
        return alphabet_index, can_merge

    def _text(self, ids: np.ndarray) -> str:
        if self._is_control[ids].all():
            return ""
        data = _get_buffers(self._surfaces.take(ids))[1].tobytes().strip(_CONTROL)
        if self._opens_word[ids[self._is_control[ids].argmin()]]:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            runs = [
                run.decode(errors="surrogateescape") for run in data.split(_CONTROL)
            ]
            return _STRAY_BYTE.sub("�", "".join(runs))


def _marked(text: str) -> str:
    return text and SPACE_MARK + text.replace(" ", SPACE_MARK)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _character_offsets(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset."""
    return np.flatnonzero(np.append(utf8_bytes >> 6 != 0b10, True))


def _get_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a newly built (unsliced) large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return offsets, np.frombuffer(data or b"", np.uint8, offsets[-1])


def _rows(id_lists: pa.Array) -> list[np.ndarray]:
    ids = id_lists.flatten().to_numpy()
    bounds = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
    return [ids[start:end] for start, end in pairwise(bounds)]


def _require_equal(actual: pa.Array, expected: list, operation: str) -> None:
    if not actual.equals(pa.array(expected, actual.type)):
        raise ValueError(f"The sentencepiece library {operation} a batch differently")
