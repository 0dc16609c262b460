"""Split batches of texts into words and shingles. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64, concat_ranges

# Word delimiters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans of a batch. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text. Words are read in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix64(u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )

        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offset = 8 * concat_ranges(1, extra_chunks)
        chunks = (
            u64_view[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks + offset.view(np.uint64) * GOLDEN_RATIO_64),
            np.cumsum(extra_chunks) - extra_chunks,
        )
        return RaggedArray(mix64(hashes), self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the bytes of the words at ``indices``."""
        lengths = self.ends[indices] - self.starts[indices]
        return RaggedArray.of_lengths(
            self.data[concat_ranges(self.starts[indices], lengths)], lengths
        )


def as_strings(words: RaggedArray) -> list[str]:
    return [
        word.decode(errors="replace")
        for word in words.to_binary().to_numpy(zero_copy_only=False)
    ]


def split_words(texts: pa.Array) -> Words:
    """Split each text into words. A null text has no words."""
    text_bytes = RaggedArray.from_binary(texts)
    in_word = (text_bytes.values != 0x20) & (text_bytes.values - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bytes.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        text_bytes.values, starts, ends, np.searchsorted(starts, text_bytes.offsets)
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash each text's words after lowercasing ASCII letters."""
    return split_words(pc.ascii_lower(texts)).hashes()


def ngram_hashes(sequences: RaggedArray, ngram_size: int, seed: int = 0) -> RaggedArray:
    """Hash every window of ``ngram_size`` consecutive values in each row. Shorter rows produce no hashes."""
    hashes = sequences.values.astype(np.uint64, copy=False)
    span = 1
    while span < ngram_size:
        step = min(span, ngram_size - span)
        hashes = mix64(hashes[:-step] + np.uint64(seed + span)) + hashes[step:]
        span = span + step
    lengths = np.maximum(sequences.lengths - ngram_size + 1, 0)
    return RaggedArray.of_lengths(
        hashes[concat_ranges(sequences.offsets[:-1], lengths)], lengths
    )
