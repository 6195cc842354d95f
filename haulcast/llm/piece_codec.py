"""Exact backtracking BPE encoder, with a matching decoder.

A sequence of pieces is the BPE encoding of its text if and only if re-encoding each adjacent pair
yields that same pair. This avoids a priority queue of merges: greedily take the longest piece that
is compatible with the previous one, and backtrack when there is none.
"""

import re
from array import array
from collections.abc import Callable
from functools import partial
from itertools import accumulate, pairwise
from string import punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulcast.llm.arrays import lengths_to_offsets
from haulcast.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

# Per-worker cache limits for words (about 70 MB), pieces and the successors of each piece.
WORD_CACHE_SIZE = 2**19
_PIECE_CACHE_SIZE = 2**12
_SUCCESSOR_CACHE_SIZE = 2**10
_MAX_CACHED_LENGTH = 48

_TRAILING_CHARS = punctuation + "\n"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encoder and decoder that matches SentencePiece's output for the same model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        vocab = [text.replace(SPACE_MARK, " ") for text in model.texts]
        self._id_of = {
            text: i for i, text in enumerate(vocab) if model.types[i] == NORMAL
        }
        self._score_of = {text: model.scores[i] for text, i in self._id_of.items()}
        id_to_byte = {
            i: int(vocab[i][1:-1], 16) for i, t in enumerate(model.types) if t == BYTE
        }
        self._id_of_byte = {byte: i for i, byte in id_to_byte.items()}

        # A piece that BPE does not produce from its own text cannot appear in any encoding.
        reachable = {text for text in self._id_of if self.merge(text) == [text]}
        self._next_shorter = {
            text: max(
                [text[0], *reachable.intersection(accumulate(text[:-1]))], key=len
            )
            for text in reachable
            if len(text) > 1
        }
        self._automaton = ahocorasick.Automaton()
        for text in self._next_shorter:
            self._automaton.add_word(text, (len(text) - 1, text))
        self._automaton.make_automaton()
        self._fits = _Memory(self._followers_of, _PIECE_CACHE_SIZE)
        self._piece_ids = _Memory(self._ids_of_piece, 2 * len(vocab))
        self._word_ids = _Memory(self._ids_of_word, WORD_CACHE_SIZE)

        # Pieces never span words, so each word is encoded separately with its leading spaces.
        # Trailing punctuation is split off too, except after characters that precede it in a piece.
        mergeable = {
            a for text in self._id_of for a, b in pairwise(text) if b in _TRAILING_CHARS
        }
        trailing = re.escape(_TRAILING_CHARS)
        mergeable = re.escape("".join(mergeable))
        self._word = re.compile(f" *+[^ {trailing}]++(?<![ {mergeable}])| *+[^ ]++| +")

        special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
        surfaces = [
            (
                bytes([id_to_byte[i]])
                if kind == BYTE
                else special_surfaces.get(kind, vocab[i]).encode()
            )
            for i, kind in enumerate(model.types)
        ]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._types = np.array(model.types, np.int8)

    def merge(self, text: str) -> list[str]:
        """Run standard BPE: repeatedly merge the highest-scoring adjacent pair, leftmost on ties."""
        parts = list(text)
        get_score = self._score_of.get
        neg_inf = float("-inf")
        scores = [
            get_score(left + right, neg_inf) for left, right in zip(parts, parts[1:])
        ]
        while scores and (best_score := max(scores)) > neg_inf:
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], neg_inf)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], neg_inf)
        return parts

    def backtrack(self, word: str) -> list[str]:
        """Return the same pieces as ``merge``, in time linear in the word length."""
        longest_match = list(word)
        # Matches are ordered by end position, so the last one for a given start is the longest.
        for end, (end_offset, piece) in self._automaton.iter(word):
            longest_match[end - end_offset] = piece

        # Each prefix has only one valid encoding, so a failed position never needs to be retried.
        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces, position, piece = [], 0, longest_match[0]
        compatible = self._fits
        next_shorter = self._next_shorter.get
        while True:
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not pieces or compatible[pieces[-1]][piece]
            ):
                pieces.append(piece)
                if end == len(word):
                    return pieces
                position, piece = end, longest_match[end]
                continue
            while (piece := next_shorter(piece)) is None:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        prefix = " " * self._model.adds_prefix
        split_words = self._word.findall
        encode_word = self._word_ids.__getitem__
        encoded = [
            b"".join(
                map(
                    encode_word,
                    split_words(text and prefix + text.replace(SPACE_MARK, " ")),
                )
            )
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in encoded]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Null lists yield empty strings; out-of-range ids raise."""
        ids = id_lists.flatten()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        surfaces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        types, texts = self._types[ids.to_numpy()], []
        for row, row_bytes in enumerate(pc.binary_join(surfaces, b"").to_pylist()):
            row_types = types[offsets[row] : offsets[row + 1]]
            segments = [row_bytes]
            if CONTROL in row_types:
                # Control tokens decode to nothing, but a UTF-8 sequence must not span one.
                parts = np.array(surfaces[row].as_py(), object)
                segments = map(
                    b"".join, np.split(parts, np.flatnonzero(row_types == CONTROL))
                )
                row_types = row_types[row_types != CONTROL]
            text = "".join(map(_decode_utf8, segments))
            has_prefix = self._model.adds_prefix and text and row_types[0] == NORMAL
            texts.append(text.removeprefix(" ") if has_prefix else text)
        return pa.array(texts, pa.string())

    def _followers_of(self, left: str) -> "_Memory":
        return _Memory(partial(self._merges_into_itself, left), _SUCCESSOR_CACHE_SIZE)

    def _merges_into_itself(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def _ids_of_word(self, word: str) -> bytes:
        return b"".join(map(self._piece_ids.__getitem__, self.backtrack(word)))

    def _ids_of_piece(self, piece: str) -> bytes:
        """Return packed int32 ids, using byte fallback for out-of-vocabulary characters."""
        if piece in self._id_of:
            return array("i", [self._id_of[piece]]).tobytes()
        return array("i", [self._id_of_byte[byte] for byte in piece.encode()]).tobytes()


class _Memory(dict):
    """Bounded memoisation cache. Unlike with ``lru_cache``, a hit costs only one dict lookup."""

    __slots__ = ("_function", "_limit")

    def __init__(self, function: Callable[[str], object], max_size: int) -> None:
        self._function, self._limit = function, max_size

    def __missing__(self, key: str) -> object:
        result = self._function(key)
        if len(self) >= self._limit:
            # Frequent keys tend to be inserted early, so evict the newer half.
            for _ in range(self._limit // 2):
                self.popitem()
        if len(key) <= _MAX_CACHED_LENGTH:
            self[key] = result
        return result


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))
