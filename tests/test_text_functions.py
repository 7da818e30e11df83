"""Tests for tokenizers, stemmers and the analyzer on known and generated inputs."""

import random
from collections import namedtuple

import pytest
from pyspark.sql import functions as F
from docsync.functions.text import tidy_whitespace, tokens
from docsync.operators.analysis import Analyzer, tokenize_unicode_words
from docsync.session import create_small_df
from tests.brute_force import tokenize
from tests.support import assert_same_rows, physical_plan, collect_rows


def make_texts_df(spark, texts):
    return create_small_df(spark, enumerate(texts), "id int, text string")


def apply(spark, column_fn, texts):
    rows = (
        make_texts_df(spark, texts)
        .repartition(4)
        .select("id", column_fn(F.col("text")))
        .collect()
    )
    return [value for _, value in sorted(rows)]


def test_tokens_match_reference_tokenizer(spark):
    choices = random.Random(3).choices
    texts = ["".join(choices("aЯ7½夜𝐀'’.. -_,\u0301🎬\n", k=12)) for _ in range(3000)]
    texts += ["", "a." * 50_000, "x" * 100_000]
    assert apply(spark, tokens, texts) == [tokenize(text) for text in texts]


def test_whitespace_normalization_is_idempotent(spark):
    texts = [" a\t\r\n b\u00a0", "\u00a0\n", "", None, "a\u2003b"]
    normalized = apply(spark, tidy_whitespace, texts)
    assert normalized == ["a b", None, None, None, "a\u2003b"]
    assert apply(spark, tidy_whitespace, normalized) == normalized


def test_analyzer_preserves_position_gaps_and_stems_before_stripping_possessives(spark):
    texts_df = make_texts_df(
        spark, ["The running wars", "Войны и книги", "ACTOR'S", "", None]
    )
    assert_same_rows(
        Analyzer(["the"], ["и"]).analyze(texts_df).drop("form"),
        [
            (0, 1, "run"),
            (0, 2, "war"),
            (1, 0, "войн"),
            (1, 2, "книг"),
            (2, 0, "actor'"),
        ],
    )


def test_incomplete_dictionary_does_not_change_analyzer_output(spark):
    analyzer = Analyzer(["the", "of"], ["и"])
    primed_analyzer = analyzer.primed(make_texts_df(spark, ["the wars и"]), min_bytes=0)
    texts_df = make_texts_df(spark, ["The wars of ponies и книги", "running" * 10])
    assert "BroadcastHashJoin" in physical_plan(primed_analyzer.analyze(texts_df))
    assert_same_rows(
        primed_analyzer.analyze(texts_df), collect_rows(analyzer.analyze(texts_df))
    )


def test_analyzer_works_without_stop_words(spark):
    assert collect_rows(
        Analyzer([], []).analyze(make_texts_df(spark, ["The"])), "term"
    ) == [("the",)]


WORD_BREAK_CASES = {
    "The 2 QUICK Brown-Foxes' dog's bone.": "The:A 2:N QUICK:A Brown:A Foxes:A dog's:A bone:A",
    "snake_case _x_ __ 1_000": "snake_case:A _x_:A 1_000:N",
    "1,200.50 3.x a.1 v2.0 7up": "1,200.50:N 3:N x:A a:A 1:N v2.0:A 7up:A",
    "end.Next a:b a..b a@b.example": "end.Next:A a:b:A a:A b:A a:A b.example:A",
    "cafe\u0301 O’Neil Войны,книги ½": "cafe\u0301:A O’Neil:A Войны:A книги:A",
    "夜行のカタカナ 한국어 ภาษา": "夜:I 行:I の:HI カタカナ:K 한국어:HA ภาษา:S",
    "a🎬🎬 👩\u200d💻 🇳🇴": "a:A 🎬:E 🎬:E 👩\u200d💻:E 🇳🇴:E",
    'צה"ל': 'צה"ל:A',
}
TOKEN_TYPES = {
    "A": "<ALPHANUM>",
    "N": "<NUM>",
    "I": "<IDEOGRAPHIC>",
    "HI": "<HIRAGANA>",
    "K": "<KATAKANA>",
    "HA": "<HANGUL>",
    "S": "<SOUTHEAST_ASIAN>",
    "E": "<EMOJI>",
}
UNDERSCORES = "_" * 100_000 + " end"

Word = namedtuple("Word", "token token_type start_offset end_offset")


@pytest.fixture(scope="module")
def broken_words(spark):
    texts = [*WORD_BREAK_CASES, "🎬 ab", "x" * 600, "", None, UNDERSCORES]
    words_by_text = {text: [] for text in texts}
    for row in (
        tokenize_unicode_words(make_texts_df(spark, texts)).orderBy("pos").collect()
    ):
        assert row.pos == len(words_by_text[texts[row.id]])
        words_by_text[texts[row.id]].append(Word(*row[2:]))
    return words_by_text


@pytest.mark.parametrize("text", WORD_BREAK_CASES)
def test_word_tokens_follow_unicode_boundaries(broken_words, text):
    expected = [item.rsplit(":", 1) for item in WORD_BREAK_CASES[text].split()]
    actual = [(word.token, word.token_type) for word in broken_words[text]]
    assert actual == [(token, TOKEN_TYPES[code]) for token, code in expected]


def test_word_token_offsets_use_utf16_code_units_and_long_words_are_split(broken_words):
    assert [word[2:] for word in broken_words["🎬 ab"]] == [(0, 2), (3, 5)]
    assert [word[2:] for word in broken_words["x" * 600]] == [
        (0, 255),
        (255, 510),
        (510, 600),
    ]
    assert not broken_words[""] and not broken_words[None]


def test_word_tokenizer_avoids_python_udfs_and_skips_long_underscore_runs(
    spark, broken_words
):
    assert broken_words[UNDERSCORES] == [("end", "<ALPHANUM>", 100_001, 100_004)]
    assert "Python" not in physical_plan(
        tokenize_unicode_words(make_texts_df(spark, ["a"]))
    )
