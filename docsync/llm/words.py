"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docsync.llm.batches import to_byte_buffer, sizes_to_offsets, strings_from_buffer

NEWLINE = ord("\n")

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to unsigned 64-bit integers."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a mask of the bytes in the range `[low, high]`."""
    return data - np.uint8(low) <= high - low


def byte_mask(data: np.ndarray, targets: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of `targets`."""
    mask = np.zeros(len(data), bool)
    for byte in targets:
        mask |= data == byte
    return mask


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~between(data, 0x09, 0x0D)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of the newline-terminated texts and their offsets."""
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return to_byte_buffer(pc.binary_join_element_wise(texts, empty, newline))


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values over each segment between consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


class TokenizedTexts:
    """A chunk of texts split into maximal runs of word bytes, indexed across the whole chunk.

    Word `i` starts at `data[starts[i]]` and equals `vocabulary[codes[i]]`. Text `t` starts at
    `data[text_starts[t]]` and contains the words in `[offsets[t], offsets[t + 1])`.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_visible,
    ):
        self.data, self.text_starts = to_newline_terminated_bytes(texts)
        word_mask = is_word_byte(self.data)
        self.starts, ends = find_true_runs(word_mask)
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        encoded = strings_from_buffer(
            self.data[word_mask], sizes_to_offsets(ends - self.starts)
        ).dictionary_encode()
        self.codes: np.ndarray = encoded.indices.to_numpy().astype(np.intp)
        self.vocabulary: pa.Array = encoded.dictionary

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def each(self, vocab_values: pa.Array) -> np.ndarray:
        """Look up each word's value, given one value per vocabulary entry."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.codes]


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine each window of `ngram_size` consecutive word hashes into an n-gram hash."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:num_ngrams]
    for shift in range(1, ngram_size):
        combined = mix_hash64(combined) + hashes[shift : shift + num_ngrams]
    return combined
