"""Batch tokenization with a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from docsync.llm.batches import to_byte_buffer, sizes_to_offsets, strings_from_buffer
from docsync.llm.words import byte_mask, between

CHUNK_BYTES = 4 << 20
REMEMBERED_BYTES = 24 << 20

_SPAN_BATCH_SIZE = 4096
_PROBE_TEXT = (
    "It's a probe,  with 12 words.\n\n Déjà vu?! \t(x) <y> 'll do; 中文 é: end \n"
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`.

    The directory must be available on every node.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split offsets: before a word's leading space and before punctuation.

    Bytes that may begin Unicode whitespace or a special token are not treated as word starts.
    """
    is_word_start = (
        between(data, 0x21, 0x7E) | between(data, 0xC3, 0xE0) | (data >= 0xE4)
    )
    is_word_start &= data != ord("<")
    is_letter = between(data | np.uint8(0x20), ord("a"), ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_word_start[1:]
    is_boundary[1:-1] |= is_letter[:-1] & byte_mask(data[1:], b".,;:!?")
    return is_boundary


class Encoder:
    """Caching encoder with the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Texts are split into spans at word boundaries, and only uncached spans are tokenized. When the
    cache exceeds `REMEMBERED_BYTES`, the least frequently used spans are evicted. If a probe text
    shows that tokens can cross word boundaries, whole texts are tokenized instead.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spans = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))
        self._uses = np.zeros(0, np.int32)
        self._by_words = True
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_words = (
            self.encode(pa.array([_PROBE_TEXT]), 0)[0][:-1].tolist() == expected
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text offsets."""
        data, text_starts = to_byte_buffer(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_starts] = True
        span_offsets = np.flatnonzero(is_boundary)
        spans = strings_from_buffer(data, span_offsets).dictionary_encode()
        ids = self._ids_of(spans.dictionary).take(spans.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(span_offsets, text_starts)]
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    def _ids_of(self, spans: pa.Array) -> pa.Array:
        span_indices = pc.index_in(self._spans, spans).fill_null(-1).to_numpy()
        hits = np.flatnonzero(span_indices >= 0)
        cache_indices = np.full(len(spans), -1)
        cache_indices[span_indices[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._spans) + np.arange(len(misses))
        new_spans = spans.take(misses)
        batches = (
            new_spans.slice(start, _SPAN_BATCH_SIZE)
            for start in range(0, len(new_spans), _SPAN_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._spans = pa.concat_arrays([self._spans, new_spans])
        self._uses = np.append(self._uses, np.ones(len(new_spans), np.int32))
        ids = self._ids.take(cache_indices)
        while self._spans.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        return ids

    def _tokenize(self, spans: pa.Array) -> pa.Array:
        strings = spans.to_numpy(zero_copy_only=False).tolist()
        ids = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.fromiter(map(len, ids), np.int64)),
            np.fromiter(chain.from_iterable(ids), np.int32),
        )

    def _forget(self) -> None:
        keep_indices = np.sort(
            np.argsort(self._uses, kind="stable")[len(self._uses) // 4 + 1 :]
        )
        self._spans, self._ids = self._spans.take(keep_indices), self._ids.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return this worker's cached encoder, single-threaded because each Spark task gets one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
