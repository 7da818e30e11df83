"""Text deobfuscation using a noisy-channel model.

A span such as `1d10t`, `i d i o t` or `idiooot` becomes a lattice with one slot per character or
run, holding candidate replacements and their channel costs. Viterbi decoding finds the path with
the lowest combined cost under the channel and a character language model trained on the corpus.
Unobfuscated words have only one path and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.batches import (
    Columns,
    add_columns,
    iter_chunks,
    map_batches,
    sanitize_text,
)
from docsync.llm.words import (
    byte_mask,
    between,
    find_true_runs,
    to_newline_terminated_bytes,
)

# Candidate letters for leetspeak digits and symbols. An asterisk maps to a vowel or is dropped.
GLYPH_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": (*"aeiou", ""),
}
SEPARATORS = " ._-"

# Channel model costs: the negative log probability of each character edit.
SUBSTITUTION_COST = 1.5
LITERAL_COST = 6.0
DOUBLING_COST = 6.0
DROPPED_SEPARATOR_COST = 0.3
KEPT_SEPARATOR_COST = 1.5

# The model's alphabet is the word boundary, a to z, and one symbol for all other letters.
BOUNDARY, OTHER_LETTER, SYMBOLS = 0, 27, 28
ORDER = 4

_NUM_CONTEXTS = SYMBOLS ** (ORDER - 1)
_SPAN_CACHE_SIZE = 50_000
_SURPRISAL_THRESHOLD = 7.0

LatticeSlot = tuple[tuple[str, float], ...]


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII letters and non-ASCII bytes in lowercase UTF-8 data."""
    return between(data, ord("a"), ord("z")) | (data >= 0x80)


@lru_cache(maxsize=4096)
def _symbols(text: str) -> tuple[int, ...]:
    return tuple(
        ord(c) - ord("a") + 1 if "a" <= c <= "z" else OTHER_LETTER * c.isalpha()
        for c in text
    )


def _bytes_to_symbols(data: np.ndarray) -> np.ndarray:
    lowercased = data | np.uint8(0x20)
    symbols = between(lowercased, ord("a"), ord("z")) * (
        lowercased - np.uint8(ord("a") - 1)
    )
    symbols[data >= 0x80] = OTHER_LETTER
    return symbols


def _encode_ngrams(history: list[np.ndarray]) -> np.ndarray:
    """Encode n-gram ids from symbols in reverse order, truncating context at word boundaries."""
    ngrams = history[0].astype(np.int32)
    in_word = True
    for lag, symbols in enumerate(history[1:], start=1):
        in_word = in_word & (symbols != BOUNDARY)
        ngrams += (symbols * in_word).astype(np.int32) * SYMBOLS**lag
    return ngrams


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for chunk in iter_chunks(batches, "text"):
        data = to_newline_terminated_bytes(chunk["text"])[0]
        symbols = _bytes_to_symbols(data[~between(data, 0x80, 0xBF)])
        ngrams = _encode_ngrams([np.roll(symbols, lag) for lag in range(ORDER)])
        counts += np.bincount(ngrams, minlength=len(counts))
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield {"ngram": observed_ngrams, "count": counts[observed_ngrams]}


def build_lattice(span: str) -> list[LatticeSlot]:
    """Return candidate replacements and costs for each character or run in a lowercase span."""
    slots: list[LatticeSlot] = []
    runs = [(char, len(list(run))) for char, run in groupby(span)]
    all_doubled = all(length > 1 for _, length in runs)
    for index, (char, length) in enumerate(runs):
        if char in SEPARATORS:
            slots.append((("", DROPPED_SEPARATOR_COST), (char, KEPT_SEPARATOR_COST)))
            continue
        if length > 2 or all_doubled:
            length_costs = {1: 0.0, 2: 0.0}
        else:
            length_costs = {1: DOUBLING_COST} | {length: 0.0}
        is_trailing_emphasis = index == len(runs) - 1 and (length > 2 or char == "!")
        if char.isalpha():
            slots.append(tuple((char * n, cost) for n, cost in length_costs.items()))
        elif char not in GLYPH_SUBSTITUTIONS or is_trailing_emphasis:
            slots.append(((char * length, 0.0),))
        else:
            substitutions = product(GLYPH_SUBSTITUTIONS[char], length_costs.items())
            candidates = [
                (c * n, SUBSTITUTION_COST + cost) for c, (n, cost) in substitutions
            ]
            slots.append((*candidates, (char * length, LITERAL_COST)))
    return slots


def _find_candidate_spans(
    data: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of potentially obfuscated spans.

    Matches three or more spaced characters, and words with leetspeak glyphs, elongated letters,
    or a doubled letter that is unlikely according to the n-gram `costs`.
    """
    letter_mask = is_letter(data)
    glyph_mask = byte_mask(data, "".join(GLYPH_SUBSTITUTIONS).encode())
    starts, ends = find_true_runs(letter_mask | glyph_mask)
    is_repeat = (data[1:] == data[:-1]) & letter_mask[1:]
    is_suspicious = (
        letter_mask[1:] & glyph_mask[:-1] | glyph_mask[1:] & letter_mask[:-1]
    )
    is_suspicious[1:] |= is_repeat[1:] & is_repeat[:-1]
    is_suspicious[4:] |= is_repeat[4:] & is_repeat[2:-2] & is_repeat[:-4]
    repeat_indices = np.flatnonzero(is_repeat)
    history = [
        _bytes_to_symbols(data.take(repeat_indices + 1 - n, mode="wrap"))
        for n in range(ORDER)
    ]
    is_suspicious[repeat_indices] |= (
        costs[_encode_ngrams(history)] > _SURPRISAL_THRESHOLD
    )
    candidate_words = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_suspicious), "right") - 1
    )

    single_chars = np.flatnonzero(
        ends - starts == 1 + between(data[starts], 0xC2, 0xDF)
    )
    gaps = ends[single_chars[:-1]]
    first, last = find_true_runs(
        (starts[single_chars[1:]] == gaps + 1)
        & byte_mask(data[gaps], SEPARATORS.encode())
    )
    letter_cumsum = np.append(0, np.cumsum(letter_mask[starts[single_chars]]))
    is_spaced = (last - first >= 2) & (letter_cumsum[last + 1] > letter_cumsum[first])
    return (
        np.sort(
            np.append(starts[candidate_words], starts[single_chars[first[is_spaced]]])
        ),
        np.sort(np.append(ends[candidate_words], ends[single_chars[last[is_spaced]]])),
    )


class CharacterModel:
    """A within-word character n-gram model with Witten-Bell smoothing.

    The alphabet is fixed, so the model has `SYMBOLS ** ORDER` entries regardless of corpus size.
    """

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape((SYMBOLS,) * ORDER)
        probabilities = np.full(SYMBOLS, 1 / SYMBOLS)
        for backoff_level in range(ORDER - 1, -1, -1):
            ngram_counts = counts.sum(axis=tuple(range(backoff_level)))
            num_types = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            total = ngram_counts.sum(axis=-1, keepdims=True)
            probabilities = (ngram_counts + num_types * probabilities) / (
                total + num_types
            )
        self._costs = -np.log(probabilities).astype(np.float32).ravel()
        self._costs[BOUNDARY] = 0
        self._restored: dict[bytes, bytes] = {}

    @classmethod
    def train(cls, docs: DataFrame, text_col: str = "text") -> CharacterModel:
        """Train on every document's full text, aggregating counts per task before the shuffle."""
        texts = docs.select(sanitize_text(text_col).alias("text"))
        partial_counts = map_batches(texts, _count_ngrams, "ngram int, count long")
        totals = (
            partial_counts.groupBy("ngram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(SYMBOLS**ORDER)
        counts[totals["ngram"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def extend(self, context: int, text: str) -> tuple[int, float]:
        """Return the context after consuming `text`, and the text's negative log probability."""
        cost = 0.0
        for symbol in _symbols(text):
            ngram = context * SYMBOLS + symbol
            cost += self._costs.item(ngram)
            context = ngram % _NUM_CONTEXTS if symbol != BOUNDARY else BOUNDARY
        return context, cost

    def decode(self, slots: list[LatticeSlot]) -> str:
        """Viterbi-decode the lowest-cost path through a lattice. Ties go to the first path."""
        paths: dict[int, tuple[float, tuple | None]] = {BOUNDARY: (0.0, None)}
        for slot in [*slots, ((" ", 0.0),)]:
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for candidate, channel_cost in slot:
                    next_context, model_cost = self.extend(context, candidate)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (backpointer, candidate)
            paths = next_paths
        parts, (backpointer, _) = [], paths[BOUNDARY][1]
        while backpointer:
            backpointer, candidate = backpointer
            parts.append(candidate)
        return "".join(reversed(parts))

    def _restore_span(self, span: bytes) -> bytes:
        if span not in self._restored:
            if len(self._restored) >= _SPAN_CACHE_SIZE:
                self._restored.clear()
            slots = build_lattice(span.decode())
            is_ambiguous = any(len(slot) > 1 for slot in slots)
            self._restored[span] = self.decode(slots).encode() if is_ambiguous else span
        return self._restored[span]

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and restore obfuscated words."""
        data, offsets = to_newline_terminated_bytes(pc.utf8_lower(texts))
        starts, ends = _find_candidate_spans(data, self._costs)
        spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
        span_offsets = np.searchsorted(starts, offsets)
        source, restored = data.tobytes(), []
        for index in range(len(texts)):
            parts, position = [], offsets[index]
            for start, end in spans[span_offsets[index] : span_offsets[index + 1]]:
                parts += source[position:start], self._restore_span(source[start:end])
                position = end
            restored.append(
                b"".join([*parts, source[position : offsets[index + 1] - 1]])
            )
        return pa.array(restored, pa.string())


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `restored_text` with the full text, lowercased and deobfuscated.

    Null text is treated as an empty string.
    """

    def restore(texts: pa.Array) -> Columns:
        return {"restored_text": model.restore(texts)}

    return add_columns(docs, text_col, restore, "restored_text string")
