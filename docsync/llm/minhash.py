"""Word n-gram shingling, MinHash LSH banding and vectorized exact set intersection sizes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from docsync.llm.words import TokenizedTexts, mix_hash64, hash_ngrams

_NGRAM_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Shingling:
    """Converts a text to a set of 64-bit word n-gram hashes, where n is `words`.

    A shorter text produces a single n-gram of all its words. A text with no words produces none.
    """

    words: int = 5
    fold_case: bool = True

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct n-gram hashes of each text."""
        tokens = TokenizedTexts(texts)
        vocabulary = (
            pc.utf8_lower(tokens.vocabulary) if self.fold_case else tokens.vocabulary
        )
        encoded = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)[
            tokens.codes
        ]
        ngrams = hash_ngrams(hashes, self.words)

        def get_distinct_ngrams(start: int, end: int) -> np.ndarray:
            if end - start < self.words:
                return hash_ngrams(hashes[start:end], max(end - start, 1))
            sorted_ngrams = np.sort(ngrams[start : end - self.words + 1])
            return sorted_ngrams[
                np.append(True, sorted_ngrams[1:] != sorted_ngrams[:-1])
            ]

        return [
            get_distinct_ngrams(start, end)
            for start, end in pairwise(tokens.offsets.tolist())
        ]


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are candidates if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one hash per set and band. Hashes from different bands collide only by chance."""
        seeds = mix_hash64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        permutations = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        signatures = np.full(
            (len(shingle_sets), len(seeds)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, ngrams in zip(signatures, shingle_sets, strict=True):
            values = (ngrams.astype(np.uint32) | np.uint32(1))[:, None]
            for start in range(0, len(values), _NGRAM_BATCH_SIZE):
                permuted = values[start : start + _NGRAM_BATCH_SIZE] * permutations
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return (
            (signatures * seeds)
            .reshape(-1, self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )


def compute_intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each `left` and `right` set pair (not valid for self-pairs).

    N-grams that occur in only one set cannot contribute and are skipped. The rest form the columns
    of a binary incidence matrix, which is multiplied by its transpose in column batches.
    """
    ngrams = np.concatenate(shingle_sets)
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    set_ids = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))[
        order
    ]
    is_duplicate = np.append(False, ngrams[1:] == ngrams[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    sizes = np.zeros((len(left), len(right)), np.int64)
    num_columns = columns[-1] + 1 if len(columns) else 0
    for offset in range(0, num_columns, _COLUMN_BATCH_SIZE):
        start, end = np.searchsorted(columns, [offset, offset + _COLUMN_BATCH_SIZE])
        incidence = np.zeros(
            (len(shingle_sets), min(_COLUMN_BATCH_SIZE, num_columns - offset)),
            np.float32,
        )
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
