"""SentencePiece BPE encoding with backtracking, and decoding.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is the BPE encoding of its own
text (Berglund and van der Merwe, 2023). The encoder therefore never runs merges over a whole text. It takes the
longest matching piece, shortens it until it is compatible with the previous piece, and backtracks from dead ends,
which are memoized. This runs in linear time, even on very long words.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from operator import add
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import RaggedArray, map_batches, concat_ranges
from tillhouse.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SIGN,
    UNKNOWN,
    PieceModel,
    parse_model,
)
from tillhouse.llm.tokenizing import ID_TYPE, WordCache
from tillhouse.llm.words import Words, as_strings

_NO_PIECE = -1
_NO_MERGE = float("-inf")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(
    documents: DataFrame, tokenizer: PieceTokenizer, add_bos_eos: bool = True
) -> DataFrame:
    """Tokenize ``text`` row by row, without a shuffle, and return ``doc_id`` and ``ids``.

    Null text is treated as empty. Null and duplicate document ids are passed through; other columns are dropped.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = tokenizer.encode(batch["text"])
        if add_bos_eos:
            ids = ids.preceded_by(tokenizer.model.begin_id).followed_by(
                tokenizer.model.end_id
            )
        return {"doc_id": batch["doc_id"], "ids": ids.to_binary()}

    return map_batches(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"),
        encode_batch,
        "doc_id long, ids binary",
    )


def decode_documents(encoded_df: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Decode token ids and return ``doc_id``, ``ids`` and ``text``. Null ``ids`` decode to an empty string.

    Control ids are skipped, out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        texts = tokenizer.decode(RaggedArray.from_binary(batch["ids"], ID_TYPE))
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": texts}

    ids_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "ids")
    return map_batches(ids_df, decode_batch, "doc_id long, ids binary, text string")


@dataclass(frozen=True)
class PieceTokenizer:
    """Tokenizer whose output matches the ``sentencepiece`` library for the same model file."""

    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | Path) -> PieceTokenizer:
        """Read and validate the model file on the driver. Its content is serialized to the executors with the job."""
        content = Path(path).read_bytes()
        _model(content)
        return cls(content)

    @property
    def model(self) -> PieceModel:
        return _model(self.content)

    @property
    def vocabulary_size(self) -> int:
        return len(self.model.pieces)

    def encode(self, texts: pa.Array) -> RaggedArray:
        pretokens = _pretokenize(
            texts, _get_boundary_table(self.content), self.model.adds_leading_space
        )
        return _get_word_cache(self.content).encode(pretokens)

    def decode(self, ids: RaggedArray) -> pa.Array:
        return _get_decoder(self.content)(ids)


@lru_cache(maxsize=2)
def _model(content: bytes) -> PieceModel:
    return parse_model(content)


@lru_cache(maxsize=2)
def _get_word_cache(content: bytes) -> WordCache:
    return WordCache(_BacktrackingEncoder(_model(content)))


@lru_cache(maxsize=2)
def _get_decoder(content: bytes) -> _Decoder:
    return _Decoder(_model(content))


@lru_cache(maxsize=2)
def _get_boundary_table(content: bytes) -> np.ndarray:
    """Return a lookup table of the byte pairs that are safe to split because no piece or character spans them."""
    model = _model(content)
    can_split = np.ones((256, 256), bool)
    for piece in (
        piece.encode()
        for piece, kind in zip(model.pieces, model.kinds, strict=True)
        if kind == NORMAL
    ):
        can_split[list(piece[:-1]), list(piece[1:])] = False
    can_split[:, 0x80:0xC0] = False
    return can_split.ravel()


def _pretokenize(
    texts: pa.Array, boundary_table: np.ndarray, add_leading_space: bool
) -> Words:
    """Split the texts at every boundary that no merge can cross, which includes word boundaries."""
    text = RaggedArray.from_binary(pc.replace_substring_regex(texts, SPACE_SIGN, " "))
    nonempty = text.lengths > 0
    if add_leading_space:
        text = RaggedArray.of_lengths(
            np.insert(text.values, text.offsets[:-1][nonempty], 0x20),
            text.lengths + nonempty,
        )
    is_start = boundary_table.take(
        np.roll(text.values, 1).astype(np.uint16) << 8 | text.values
    )
    is_start[text.offsets[:-1][nonempty]] = True
    bounds = np.append(np.flatnonzero(is_start), len(is_start))
    return Words(
        text.values, bounds[:-1], bounds[1:], np.searchsorted(bounds, text.offsets)
    )


class _BacktrackingEncoder:
    def __init__(self, model: PieceModel) -> None:
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if model.kinds[piece_id] == NORMAL
        }
        self._pieces = model.pieces
        self._lengths = [len(piece) for piece in model.pieces]
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in vocab.items()
        }
        self._first_byte_id = model.kinds.index(BYTE)
        self._next_shorter = [
            next(
                (
                    vocab[piece[:end]]
                    for end in range(len(piece) - 1, 0, -1)
                    if piece[:end] in vocab
                ),
                _NO_PIECE,
            )
            for piece in model.pieces
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, piece_id in vocab.items():
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._compatible = lru_cache(maxsize=1 << 18)(self._merges_back)

    def __call__(self, pretokens: RaggedArray) -> RaggedArray:
        words = as_strings(pretokens)
        longest_matches = self._longest_matches(words)
        starts = longest_matches.offsets.tolist()
        matches = longest_matches.values.tolist()
        encoded = [
            self._encode(word, matches[start : start + len(word)])
            for word, start in zip(words, starts)
        ]
        return RaggedArray.of_rows(encoded, ID_TYPE)

    def _longest_matches(self, words: list[str]) -> RaggedArray:
        """Find the longest piece starting at each character of each word, in a single Aho-Corasick pass."""
        text = "".join(words)
        matches = RaggedArray.of_lengths(
            np.full(len(text), _NO_PIECE), [len(word) for word in words]
        )
        last_pos, piece_ids = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        first_pos = last_pos + 1 - np.array(self._lengths)[piece_ids]
        max_end = np.full(len(text), -1)
        np.maximum.at(
            max_end,
            first_pos,
            np.where(
                matches.owners[first_pos] == matches.owners[last_pos], last_pos, -1
            ),
        )
        is_longest = max_end[first_pos] == last_pos
        matches.values[first_pos[is_longest]] = piece_ids[is_longest]
        return matches

    def _encode(self, word: str, matches: list[int]) -> list[int]:
        """Encode a word, using byte fallback for out-of-vocabulary characters. Merges never cross such a character."""
        if _NO_PIECE not in matches:
            return self._backtrack(matches)
        ids, start = [], 0
        for position, piece_id in enumerate(matches):
            if piece_id == _NO_PIECE:
                ids += self._backtrack(matches[start:position])
                ids += [self._first_byte_id + byte for byte in word[position].encode()]
                start = position + 1
        return ids + self._backtrack(matches[start:])

    def _backtrack(self, matches: list[int]) -> list[int]:
        if not matches:
            return []
        lengths = self._lengths
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        size = len(matches)
        failed_bitset = bytearray(size // 8 + 1)
        stack = [_NO_PIECE]
        position = 0
        piece_id = matches[0]
        while True:
            if piece_id == _NO_PIECE:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                popped_id = stack.pop()
                position = position - lengths[popped_id]
                piece_id = next_shorter[popped_id]
                continue
            end = position + lengths[piece_id]
            if failed_bitset[end >> 3] >> (end & 7) & 1 or not is_compatible(
                stack[-1], piece_id
            ):
                piece_id = next_shorter[piece_id]
                continue
            stack.append(piece_id)
            if end == size:
                return stack[1:]
            position, piece_id = end, matches[end]

    def _merges_back(self, left_id: int, right_id: int) -> bool:
        """Check that BPE reproduces two pieces from their characters, merging by best score and leftmost on ties."""
        pair = (
            [self._pieces[right_id]]
            if left_id == _NO_PIECE
            else [self._pieces[left_id], self._pieces[right_id]]
        )
        get_score = self._scores.get
        symbols = list("".join(pair))
        merge_scores = [
            get_score(merged, _NO_MERGE) for merged in map(add, symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > _NO_MERGE:
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], _NO_MERGE
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], _NO_MERGE
                )
        return symbols == pair


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return {CONTROL: "", UNKNOWN: model.unknown_text}.get(kind, piece).encode()

        self._kinds = np.array(model.kinds, np.uint8)
        self._surfaces = RaggedArray.from_binary(
            pa.array(map(decode_piece, model.pieces, model.kinds), pa.binary())
        )
        self._unknown_id = model.kinds.index(UNKNOWN)
        starts_with_space = np.array([piece.startswith(" ") for piece in model.pieces])
        self._has_added_space = (
            starts_with_space & (self._kinds == NORMAL) & model.adds_leading_space
        )

    def __call__(self, encoded: RaggedArray) -> pa.Array:
        ids = np.where(
            encoded.values < len(self._kinds), encoded.values, self._unknown_id
        ).astype(np.int64)
        starts = self._surfaces.offsets[ids]
        lengths = self._surfaces.lengths[ids]
        is_control = self._kinds[ids] == CONTROL

        non_control = RaggedArray(np.arange(len(ids)), encoded.offsets).where(
            ~is_control
        )
        first_indices = non_control.values[
            non_control.offsets[:-1][non_control.lengths > 0]
        ]
        starts[first_indices] += self._has_added_space[ids[first_indices]]
        lengths[first_indices] -= self._has_added_space[ids[first_indices]]
        pieces = RaggedArray.of_lengths(
            self._surfaces.values[concat_ranges(starts, lengths)], lengths
        )

        # A control id breaks up a multi-byte character, so invalidate any continuation byte that directly follows it.
        after_control = pieces.offsets[1:][is_control]
        after_control = after_control[after_control < len(pieces.values)]
        pieces.values[after_control[pieces.values[after_control] >> 6 == 0b10]] = 0xFF
        return _decode_utf8_lossy(
            RaggedArray(pieces.values, pieces.offsets[encoded.offsets]).to_binary()
        )


def _decode_utf8_lossy(texts: pa.Array) -> pa.Array:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(_ESCAPED_BYTE.sub("\ufffd", text) for text in escaped)
