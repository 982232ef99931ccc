"""Encoding and decoding with SentencePiece BPE models.

The encoder produces the same ids as the library without replaying its merges. An Aho-Corasick automaton finds the
longest piece at every position. Scanning left to right, the encoder picks the longest piece compatible with the
previous one, and backtracks when there is none. A bitset marks the positions with no valid continuation,
so none is retried and encoding runs in linear time. The library is used only to read the model file.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.merges import TokenCompatibility, BoundedCache, create_word_cache
from vaultloom.llm.texts import (
    as_list,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    text_bytes,
    with_computed_columns,
)

_SPACE_MARK = "▁"
_SPACE = ord(" ")
# Matches the surrogates that the "surrogateescape" error handler emits, one per invalid UTF-8 byte.
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model_path: str, *, add_begin: bool = False, add_end: bool = True
) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, adding BOS and EOS ids if requested.

    Null and empty texts get only those special ids. Rows are encoded independently without a shuffle, so document ids,
    ties and duplicates have no effect. Empty input returns no rows. Memory use is linear in the longest text.
    """
    model = docs.sparkSession.sparkContext.broadcast(_read_validated_model(model_path))
    encoder = _TaskEncoder(model)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {"ids": encoder.encode(texts, add_begin, add_end)}

    return with_computed_columns(docs, text_bytes(), encode_batch, "ids array<int>")


def decode(df: DataFrame, model_path: str, column: str = "ids") -> DataFrame:
    """Decode the token ids in ``column`` into a ``decoded`` text column.

    BOS and EOS ids are skipped, and each byte piece that is not part of a valid character decodes to U+FFFD. A null or
    empty array decodes to an empty string. A null or out-of-vocabulary id fails the job.
    """
    model = df.sparkSession.sparkContext.broadcast(_read_validated_model(model_path))

    def decode_batch(ids: pa.Array) -> dict[str, list[str]]:
        return {"decoded": _vocabulary(model.value).decode(ids)}

    return with_computed_columns(
        df,
        F.coalesce(column, F.array()).cast("array<int>"),
        decode_batch,
        "decoded string",
        2**19,
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in a single Python worker per task. Chaining ``encode`` and ``decode`` would use two."""
    model = docs.sparkSession.sparkContext.broadcast(_read_validated_model(model_path))
    encoder = _TaskEncoder(model)

    def round_trip_batch(texts: pa.Array) -> dict[str, pa.Array | list[str]]:
        ids = encoder.encode(texts, add_begin=False, add_end=True)
        return {"ids": ids, "decoded": _vocabulary(model.value).decode(ids)}

    return with_computed_columns(
        docs, text_bytes(), round_trip_batch, "ids array<int>, decoded string"
    )


@dataclass
class _TaskEncoder:
    """An encoder serialized with each task, so its word cache is released when the task ends."""

    model: Broadcast

    @cached_property
    def encode(self) -> Callable[..., pa.Array]:
        codec = _get_codec(self.model.value)
        return partial(codec.encode, create_word_cache(codec.encode_word))


class _Vocabulary:
    """A model's pieces, with the SentencePiece space marker replaced by a regular space."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin = processor.bos_id()
        self.end = processor.eos_id()
        self.ids: dict[str, int] = {}
        self.ranks: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self.ids[piece], self.ranks[piece] = piece_id, -processor.get_score(
                    piece_id
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_word = np.zeros(len(processor), bool)
        self._opens_word[
            [piece_id for piece, piece_id in self.ids.items() if piece[0] == " "]
        ] = True

    def decode(self, ids: pa.Array) -> list[str]:
        flat_ids = ids.flatten().to_numpy()
        data, piece_offsets = flatten_bytes(self._surfaces.take(flat_ids))
        offsets = piece_offsets[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        # Strip the leading space added by the encoder from the first non-empty piece of each text.
        first_pieces = np.searchsorted(piece_offsets, offsets[:-1], "right") - 1
        starts = (
            offsets[:-1] + np.append(self._opens_word[flat_ids], False)[first_pieces]
        )
        # Bytes separated by a control id must not combine into one character.
        control_offsets = piece_offsets[:-1][np.diff(piece_offsets) == 0].tolist()
        raw, texts = data.tobytes(), []
        for start, end in zip(starts.tolist(), offsets[1:].tolist()):
            boundaries = [
                start,
                *control_offsets[
                    bisect_right(control_offsets, start) : bisect_left(
                        control_offsets, end
                    )
                ],
                end,
            ]
            texts.append(
                "".join(
                    _decode_utf8(raw[left:right])
                    for left, right in pairwise(boundaries)
                )
            )
        return texts


class _Codec:
    """Backtracking BPE encoder, built once per worker."""

    def __init__(self, vocabulary: _Vocabulary) -> None:
        self._vocabulary = vocabulary
        pieces, ranks = vocabulary.ids, vocabulary.ranks
        self._automaton = ahocorasick.Automaton()
        entries = {piece: (piece, len(piece)) for piece in pieces}
        # A single character always matches, so the automaton need not report it.
        self._alone = {piece: (entries[piece],) for piece in pieces if len(piece) == 1}
        for piece in pieces:
            if len(piece) > 1:
                prefixes = tuple(
                    entries[piece[:n]]
                    for n in range(len(piece), 0, -1)
                    if piece[:n] in entries
                )
                self._automaton.add_word(piece, (len(piece) - 1, prefixes))
        self._automaton.make_automaton()
        self._fits = TokenCompatibility(
            list, lambda left, right: ranks.get(left + right, math.inf)
        )
        self._alphabet = set(self._alone)
        self._foreign = re.compile(
            f"([^{re.escape(''.join(sorted(self._alphabet)))}]+)"
        )
        self._packed = {
            piece: np.int32(piece_id).tobytes() for piece, piece_id in pieces.items()
        }

    def encode(
        self, word_cache: BoundedCache, texts: pa.Array, add_begin: bool, add_end: bool
    ) -> pa.Array:
        """Encode texts word by word using the task's ``word_cache``. This is safe because no piece spans two words."""
        data, offsets = flatten_bytes(
            pc.replace_substring(texts, _SPACE_MARK.encode(), b" ")
        )
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + np.concatenate(([0], np.cumsum(is_nonempty)))

        is_word_boundary = np.zeros(len(data) + 1, bool)
        is_word_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_word_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_word_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encodings = pa.array(
            map(word_cache.__getitem__, as_list(words.dictionary)), pa.large_binary()
        )

        packed_ids, packed_offsets = flatten_bytes(encodings.take(words.indices))
        ids = packed_ids.view(np.int32)
        offsets = packed_offsets[np.searchsorted(word_offsets, offsets)] // 4
        if add_end:
            ids = np.insert(ids, offsets[1:], self._vocabulary.end)
            offsets = offsets + np.arange(len(offsets))
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self._vocabulary.begin)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def encode_word(self, word: bytes) -> bytes:
        """Return the word's ids packed as int32 values. Out-of-vocabulary characters fall back to byte pieces."""
        text = _decode_utf8(word)
        if self._alphabet.issuperset(text):
            return self._backtrack(text)
        byte_ids = self._vocabulary.byte_ids
        return b"".join(
            (
                np.array(
                    [byte_ids[byte] for byte in segment.encode()], np.int32
                ).tobytes()
                if i % 2
                else self._backtrack(segment)
            )
            for i, segment in enumerate(self._foreign.split(text))
        )

    def _backtrack(self, text: str) -> bytes:
        # Matches are ordered by end position, so the longest match at each start position is written last.
        candidates = list(map(self._alone.__getitem__, text))
        for match_end, (distance_to_start, prefixes) in self._automaton.iter(text):
            candidates[match_end - distance_to_start] = prefixes

        compatibility = self._fits
        failed_positions = bytearray(len(text) // 8 + 1)
        piece_stack, position, length = [""], 0, len(text)
        while position < length:
            is_compatible = compatibility[piece_stack[-1]]
            for piece, size in candidates[position]:
                end = position + size
                if is_compatible[piece] and not failed_positions[end >> 3] & 1 << (
                    end & 7
                ):
                    piece_stack.append(piece)
                    position = end
                    break
            else:
                failed_positions[position >> 3] |= 1 << (position & 7)
                position -= len(piece_stack.pop())
        return b"".join(map(self._packed.__getitem__, piece_stack[1:]))


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> _Vocabulary:
    return _Vocabulary(model)


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> _Codec:
    return _Codec(_vocabulary(model))


def _read_validated_model(model_path: str) -> bytes:
    """Read the model file, raising ``ValueError`` if this module cannot reproduce its encoding exactly."""
    model = Path(model_path).read_bytes()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = _vocabulary(model)
    sample = " Ａ ﬁne  day\t"
    requirements = {
        "be of the merge type": all(
            rank.is_integer() for rank in vocabulary.ranks.values()
        ),
        "fall back to bytes": len(vocabulary.byte_ids) == 256,
        "only put a space before a text": processor.normalize(sample)
        == f" {sample}".replace(" ", _SPACE_MARK),
        "have no piece that spans two words": all(
            " " not in piece.lstrip(" ") for piece in vocabulary.ids
        ),
        "have a piece for each character of its pieces": vocabulary.ids.keys()
        >= set("".join(vocabulary.ids)),
    }
    if unmet := [requirement for requirement, met in requirements.items() if not met]:
        raise ValueError(f"{model_path} must {' and '.join(unmet)}")
    return model
