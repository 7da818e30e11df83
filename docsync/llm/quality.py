"""Quality filtering based on word counts, repetition and line-level boilerplate detection.

A linear-chain conditional random field labels each non-blank line as content or boilerplate.
A document is kept if it passes the base rules and enough of its characters are in content lines.
Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.batches import (
    Columns,
    add_columns,
    sizes_to_offsets,
    strings_from_buffer,
)
from docsync.llm.corpus import sample_labelled_examples
from docsync.llm.crf import ChainCrf
from docsync.llm.words import (
    NEWLINE,
    TokenizedTexts,
    mix_hash64,
    sums_between,
    hash_ngrams,
)

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)]*$"""

# Words that are typical of legal notices and website boilerplate.
NOTICE_WORDS = (
    "©|copyright|reserved|license|licence|licensed|cookie|cookies|privacy|javascript"
    "|subscribe|unsubscribe|newsletter|login|advertisement"
)

# Line features and their weights before training. Positive weights indicate boilerplate.
PRIOR_WEIGHTS = {
    "constant": -0.5,
    "length": -2.0,
    "is_fragment": 1.0,
    "ends_sentence": -1.5,
    "symbol_share": 10.0,
    "letterless_share": 3.0,
    "stutter_share": 10.0,
    "repeat_share": 1.0,
    "is_duplicate": 5.0,
    "notice_density": 6.0,
}
UNTRAINED_MODEL = ChainCrf(np.array(list(PRIOR_WEIGHTS.values())), 0.5 * np.eye(2))

_LABEL_BIAS = 1.5
_PRIOR_STRENGTH = 10.0
_TRAINING_PASSES = 2

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in the same text."""
    text_idx = words.text_numbers()
    hashes = hash_ngrams(
        mix_hash64((text_idx << 32 | words.codes).view(np.uint64)), REPEAT_WINDOW
    )
    order = np.argsort(hashes)
    duplicate_idx = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = np.append(order[duplicate_idx], order[duplicate_idx + 1])
    mask = np.zeros(len(text_idx), bool)
    for shift in range(REPEAT_WINDOW):
        mask[starts + shift] = True
    return mask


class _Lines:
    """Statistics for the non-blank lines in a chunk. Lines of text `t` start at `offsets[t]`."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts)
        bounds = np.append(0, np.flatnonzero(words.data == NEWLINE) + 1)
        first_words = np.searchsorted(words.starts, bounds)
        lines = np.flatnonzero(np.diff(first_words))
        first_lines = np.searchsorted(bounds, words.text_starts)
        self.offsets = np.searchsorted(lines, first_lines)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.numbers = lines - first_lines[text_idx]

        self._words = words
        self._bounds = np.append(first_words[lines], len(words.codes))
        self.n_words = np.diff(self._bounds)
        self.word_chars = self._sum(words.each(pc.utf8_length(words.vocabulary)))
        self._symbols = words.each(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        )
        self.n_symbols = self._sum(self._symbols)
        self.n_repeat_words = self._sum(_repeated_window_mask(words))

        codes = (
            strings_from_buffer(words.data, bounds)
            .dictionary_encode()
            .indices.to_numpy()[lines]
        )
        self.is_duplicate = np.ones(len(lines), bool)
        self.is_duplicate[np.unique(text_idx << 32 | codes, return_index=True)[1]] = (
            False
        )

    def _sum(self, per_word: np.ndarray) -> np.ndarray:
        return sums_between(per_word, self._bounds)

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per line, with columns in `PRIOR_WEIGHTS` order."""
        words, n_words = self._words, self.n_words

        def match_share(pattern: str) -> np.ndarray:
            matches = pc.match_substring_regex(words.vocabulary, pattern)
            return self._sum(words.each(matches)) / n_words

        repeats_previous = np.diff(words.codes, prepend=-1) == 0
        repeats_previous[self._bounds[:-1]] = False
        last_words = words.vocabulary.take(words.codes[self._bounds[1:] - 1])
        columns = {
            "constant": np.ones(len(n_words)),
            "length": np.minimum(np.log2(n_words) / 5, 1),
            "is_fragment": n_words <= 3,
            "ends_sentence": np.asarray(
                pc.match_substring_regex(last_words, SENTENCE_END_PATTERN)
            ),
            "symbol_share": self._sum(self._symbols > 0) / n_words,
            "letterless_share": 1 - match_share(r"\pL"),
            "stutter_share": self._sum(repeats_previous) / (n_words + 2),
            "repeat_share": self.n_repeat_words / n_words,
            "is_duplicate": self.is_duplicate,
            "notice_density": np.minimum(
                8 * match_share(rf"(?i)^\W*({NOTICE_WORDS})\W*$"), 1
            ),
        }
        return np.column_stack([columns[name] for name in PRIOR_WEIGHTS])


def _extract_line_features(texts: pa.Array) -> Columns:
    lines = _Lines(texts)
    offsets = lines.offsets * len(PRIOR_WEIGHTS)
    return {"features": pa.ListArray.from_arrays(offsets, lines.features().ravel())}


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    examples_per_label: int = 1000,
    max_lines: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ChainCrf:
    """Train the line classifier from documents that `labels` marks as good (1) or bad (0).

    Line labels are latent, since good documents contain some boilerplate and bad ones some content.
    Training alternates between decoding them, biased by the document label, and refitting the
    model. It samples at most `examples_per_label` documents per label, then drops those with more
    than `max_lines` lines. If no examples remain, the model stays untrained.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, (0, 1), examples_per_label, id_col, text_col
    ).filter(F.regexp_count("text", F.lit("\n")) < max_lines)
    featurized = add_columns(
        examples, "text", _extract_line_features, "features array<double>"
    )
    rows = sorted(featurized.select("id", "label", "features").collect())
    features = np.array([value for row in rows for value in row.features])
    features = features.reshape(-1, len(PRIOR_WEIGHTS))
    line_counts = np.array(
        [len(row.features) // len(PRIOR_WEIGHTS) for row in rows], np.int64
    )
    biases = np.repeat(
        [-_LABEL_BIAS if row.label else _LABEL_BIAS for row in rows], line_counts
    )

    model = UNTRAINED_MODEL
    offsets = sizes_to_offsets(line_counts)
    for _ in range(_TRAINING_PASSES):
        is_boilerplate = model.decode(features, offsets, biases)
        model = UNTRAINED_MODEL.fit(features, offsets, is_boilerplate, _PRIOR_STRENGTH)
    return model


def _evaluate_texts(model: ChainCrf, rules: QualityRules, texts: pa.Array) -> Columns:
    lines = _Lines(texts)
    doc_sum = partial(sums_between, offsets=lines.offsets)
    is_boilerplate = model.decode(lines.features(), lines.offsets)
    n_words, chars, repeats = map(
        doc_sum, (lines.n_words, lines.word_chars, lines.n_repeat_words)
    )
    base_failed = (n_words < rules.min_words) | (
        100 * repeats > rules.max_repeat_percent * n_words
    )
    content_share = doc_sum(lines.word_chars * ~is_boilerplate) / np.maximum(chars, 1)
    return {
        "n_words": n_words,
        "word_chars": chars,
        "n_symbols": doc_sum(lines.n_symbols),
        "n_dup_lines": doc_sum(lines.is_duplicate),
        "n_repeat_words": repeats,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": pa.ListArray.from_arrays(
            sizes_to_offsets(doc_sum(is_boilerplate)),
            lines.numbers[is_boilerplate].astype(np.int32),
        ),
    }


def evaluate_quality(
    docs: DataFrame,
    model: ChainCrf,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Evaluate the quality of each full text, without a shuffle. Adds or replaces the columns:

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: the number of characters matching `SYMBOL_PATTERN`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words in 5-grams that occur more than once in the text;
    - `base_failed`: whether the text has too few words, or too many repeated words;
    - `boilerplate_lines`: the zero-based indices of lines classified as boilerplate;
    - `content_share`: the fraction of `word_chars` in content lines;
    - `kept`: whether the base rules pass and `content_share` meets the threshold.

    A null, empty or blank text gets zero counts and a zero share, and fails. Lines with tied scores
    are classified as content. Rows are evaluated independently, so duplicates get the same result
    and nulls in other columns have no effect. Empty input returns an empty DataFrame.
    """
    return add_columns(
        docs, text_col, partial(_evaluate_texts, model, rules), _VERDICT_SCHEMA
    )
