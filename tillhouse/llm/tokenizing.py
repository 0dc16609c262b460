"""Tokenize batches of texts, encoding each distinct word once rather than at every occurrence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.arrays import RaggedArray, concat_ranges
from tillhouse.llm.words import Words, as_strings, split_words

# Token ids are passed between operators as binary columns of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The pipeline of a lowercasing BPE tokenizer with an end-of-word suffix, where a word's ids do not depend on context.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Punctuation that this pipeline splits from a preceding letter, and plain words that it only lowercases.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;=?@[]^_{}~'))
_MAX_TRAILING_PUNCTUATION = 4
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_WORDS_PER_CALL = 256
# In UTF-8, all characters with this lead byte are letters, except the division and multiplication signs.
_LATIN_LEAD, _DIVISION_TRAIL = "÷".encode()


class Encoder(Protocol):
    """The tokenizer interface used by the operators. Instances are pickled and sent to the executors."""

    @property
    def vocabulary_size(self) -> int: ...

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without BOS or EOS tokens. Null text is treated as empty."""


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of file ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class WordCache:
    """A fixed-size, direct-mapped cache of token ids keyed by word hash. A slot collision evicts the older entry."""

    def __init__(
        self, encode_words: Callable[[RaggedArray], RaggedArray], slots: int = 1 << 22
    ) -> None:
        self._encode_words = encode_words
        self._hashes = np.zeros(slots, np.uint64)
        self._starts = np.zeros(slots, np.int32)
        self._lengths = np.zeros(slots, np.int32)
        self._ids = np.empty(4 * slots, ID_TYPE)
        self._used = 0

    def encode(self, words: Words) -> RaggedArray:
        self._make_room(len(words.data))
        hashes = words.hashes().values
        slots = (hashes & np.uint64(len(self._hashes) - 1)).view(np.int64)
        starts = self._starts[slots]
        lengths = self._lengths[slots]

        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        encoded = self._encode_words(words.take(unique_misses))
        starts[misses], lengths[misses] = (
            self._store(encoded)[inverse],
            encoded.lengths[inverse],
        )
        target_slots, first_per_slot = np.unique(
            slots[unique_misses], return_index=True
        )
        for table, values in (
            (self._hashes, hashes),
            (self._starts, starts),
            (self._lengths, lengths),
        ):
            table[target_slots] = values[unique_misses[first_per_slot]]

        ids_by_word = RaggedArray.of_lengths(
            self._ids[concat_ranges(starts, lengths)], lengths
        )
        return RaggedArray(ids_by_word.values, ids_by_word.offsets[words.offsets])

    def _make_room(self, expected_tokens: int) -> None:
        if self._used + expected_tokens > len(self._ids):
            self._hashes[:], self._used = 0, 0

    def _store(self, encoded: RaggedArray) -> np.ndarray:
        start, self._used = self._used, self._used + len(encoded.values)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = encoded.values
        return start + encoded.offsets[:-1]


@dataclass(frozen=True)
class JsonTokenizer:
    """An encoder whose output matches the ``tokenizers`` library with ``add_special_tokens=False``."""

    definition: str = field(repr=False)

    @classmethod
    def from_file(cls, path: str | Path) -> JsonTokenizer:
        """Load the definition on the driver. It is serialized with the job, so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def vocabulary_size(self) -> int:
        return _load_hf_tokenizer(self.definition).get_vocab_size()

    def encode(self, texts: pa.Array) -> RaggedArray:
        if cache := _get_word_cache(self.definition):
            return cache.encode(_normalize_words(split_words(texts)))
        return _encode_each(
            _load_hf_tokenizer(self.definition), texts.fill_null("").to_pylist()
        )


@lru_cache(maxsize=4)
def _load_hf_tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def _get_word_cache(definition: str) -> WordCache | None:
    """Return this worker's cache for the tokenizer, or None unless it is known to encode words independently."""
    tokenizer = _load_hf_tokenizer(definition)

    def get_steps(component, key: str) -> list[dict] | None:
        return (
            None if component is None else json.loads(component.__getstate__()).get(key)
        )

    is_cacheable = (
        get_steps(tokenizer.normalizer, "normalizers") == _WORD_NORMALIZERS
        and get_steps(tokenizer.pre_tokenizer, "pretokenizers") == _WORD_SPLITTERS
        and getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            re.fullmatch(r"<\S+>", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return WordCache(_WordEncoder(tokenizer)) if is_cacheable else None


def _normalize_words(words: Words) -> Words:
    """Lowercase initial capitals and split off trailing punctuation, giving fewer distinct words with the same ids."""
    data = np.pad(words.data, (0, 1))
    starts = words.starts
    ends = words.ends
    # A byte >= 0xCC may start a combining mark, which composes differently with lowercase and uppercase letters.
    data[
        starts[(data[starts] - np.uint8(ord("A")) < 26) & (data[starts + 1] < 0xCC)]
    ] |= 0x20
    punctuated = np.flatnonzero(_IS_PUNCTUATION[data[ends - 1]])
    splits = ends[punctuated] - 1
    for _ in range(_MAX_TRAILING_PUNCTUATION - 1):
        splits -= _IS_PUNCTUATION[data[splits - 1]]
    last_byte = data[splits - 1] | 0x20
    lead_byte = data[splits - 2]
    is_letter = (last_byte - np.uint8(ord("a")) < 26) | (
        (lead_byte == _LATIN_LEAD) & (last_byte != _DIVISION_TRAIL)
    )
    punctuated, splits = (
        indices[is_letter & (splits > starts[punctuated])]
        for indices in (punctuated, splits)
    )
    offsets = words.offsets + np.searchsorted(punctuated, words.offsets)
    return Words(
        data,
        np.insert(starts, punctuated + 1, splits),
        np.insert(ends, punctuated, splits),
        offsets,
    )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return RaggedArray.of_rows([encoding.ids for encoding in encodings], ID_TYPE)


class _WordEncoder:
    """Encodes individual words. Plain words run only the BPE merges, which take a quarter of the library's time."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merges_only = Tokenizer(tokenizer.model)
        self._merges_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._closes = np.array(
            [token.endswith(tokenizer.model.end_of_word_suffix) for token in tokens]
        )
        # Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
        unprintable = [
            byte
            for byte in range(256)
            if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
        ]
        self._spelling = {
            chr(byte): chr(256 + index)
            for index, byte in enumerate(unprintable)
            if byte > 0x7F
        }

    def __call__(self, words: RaggedArray) -> RaggedArray:
        matches = pc.match_substring_regex(
            words.to_binary().view(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_plain = matches.to_numpy(zero_copy_only=False)
        plain = self._encode_plain(
            words.take(np.flatnonzero(is_plain)).followed_by(ord(" "))
        )
        other = _encode_each(
            self._tokenizer, as_strings(words.take(np.flatnonzero(~is_plain)))
        )
        ids = RaggedArray.of_lengths(
            np.append(plain.values, other.values),
            np.append(plain.lengths, other.lengths),
        )
        return ids.take(
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )

    def _encode_plain(self, delimited_words: RaggedArray) -> RaggedArray:
        delimited_words.values[
            delimited_words.offsets[_WORDS_PER_CALL::_WORDS_PER_CALL] - 1
        ] = ord("\n")
        byte_level_text = (
            delimited_words.values.tobytes().decode().lower().encode().decode("latin-1")
        )
        for character, replacement in self._spelling.items():
            byte_level_text = byte_level_text.replace(character, replacement)
        ids = _encode_each(self._merges_only, byte_level_text.split("\n")).values
        return RaggedArray(ids, np.append(0, np.flatnonzero(self._closes[ids]) + 1))
