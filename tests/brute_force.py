"""A naive reference analyzer based on the published algorithms, used to check the optimized one."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from functools import cache

from tests.support import query


def tokenize(text: str | None) -> list[str]:
    text = text or ""
    is_word_char = [unicodedata.category(char)[0] in "LN" for char in text] + [False]
    tokens, token = [], ""
    for i, char in enumerate(text):
        if is_word_char[i] or (char in "'’." and token and is_word_char[i + 1]):
            token += char
        elif token:
            tokens.append(token)
            token = ""
    return tokens + [token] * bool(token)


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel in the word to "v" and each consonant to "c"."""
    pattern = ""
    for char in word:
        pattern += (
            "v" if char in "aeiou" or (char == "y" and pattern[-1:] == "c") else "c"
        )
    return pattern


def _porter_measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _apply_suffix_rules(word: str, rules: str, measure_threshold: int) -> str:
    pairs = [rule.split(">") for rule in rules.split()]
    for suffix, replacement in sorted(pairs, key=lambda pair: -len(pair[0])):
        if word.endswith(suffix):
            stem = word.removesuffix(suffix)
            rule_applies = _porter_measure(stem) > measure_threshold and (
                suffix != "ion" or stem.endswith(("s", "t"))
            )
            return stem + replacement if rule_applies else word
    return word


def porter(word: str) -> str:
    if len(word) <= 2:
        return word
    word = _apply_suffix_rules(word, "sses>ss ies>i ss>ss s>", -1)
    if word.endswith("eed"):
        word = _apply_suffix_rules(word, "eed>ee", 0)
    elif (
        stem := _apply_suffix_rules(word, "ed> ing>", -1)
    ) != word and "v" in _consonant_vowel_pattern(stem):
        if stem.endswith(("at", "bl", "iz")):
            word = stem + "e"
        elif stem[-2:] == stem[-1] * 2 and _consonant_vowel_pattern(stem)[-1] == "c":
            word = stem if stem[-1] in "lsz" else stem[:-1]
        else:
            word = stem + "e" * (_porter_measure(stem) == 1 and _ends_with_cvc(stem))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _apply_suffix_rules(
        word,
        "ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e"
        " ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous"
        " aliti>al iviti>ive biliti>ble logi>log",
        0,
    )
    word = _apply_suffix_rules(
        word, "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>", 0
    )
    word = _apply_suffix_rules(
        word,
        "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous>"
        " ive> ize>",
        1,
    )
    stem = word[:-1]
    if word.endswith("e") and _porter_measure(stem) > _ends_with_cvc(stem):
        word = stem
    return word[:-1] if word.endswith("ll") and _porter_measure(word) > 1 else word


def _strip_longest_suffix(
    region: str, suffixes: str, suffixes_after_a: str = ""
) -> str | None:
    """Strip the longest matching suffix. Return None if none matches or its condition fails."""
    matches = [
        suffix
        for suffix in f"{suffixes} {suffixes_after_a}".split()
        if region.endswith(suffix)
    ]
    if not matches:
        return None
    suffix = max(matches, key=len)
    stem = region.removesuffix(suffix)
    return stem if suffix in suffixes.split() or stem.endswith(("а", "я")) else None


def _first_not_none(*values: str | None) -> str:
    return next(value for value in values if value is not None)


def snowball(word: str) -> str:
    pattern = "".join("v" if char in "аеиоуыэюя" else "c" for char in word)
    if "v" not in pattern:
        return word
    rv_start = pattern.index("v") + 1
    syllable_ends = [i + 2 for i in range(len(word)) if pattern[i : i + 2] == "vc"]
    r2_start = syllable_ends[1] if len(syllable_ends) > 1 else len(word)
    prefix, rv = word[:rv_start], word[rv_start:]

    if (
        stripped := _strip_longest_suffix(
            rv, "ив ивши ившись ыв ывши ывшись", "в вши вшись"
        )
    ) is not None:
        rv = stripped
    else:
        rv = _first_not_none(_strip_longest_suffix(rv, "ся сь"), rv)
        adjective_stem = _strip_longest_suffix(
            rv,
            "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею",
        )
        rv = _first_not_none(
            _strip_longest_suffix(adjective_stem or "", "ивш ывш ующ", "ем нн вш ющ щ"),
            adjective_stem,
            _strip_longest_suffix(
                rv,
                "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит"
                " ыт ены ить ыть ишь ую ю",
                "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
            ),
            _strip_longest_suffix(
                rv,
                "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах"
                " иях ях ы ь ию ью ю ия ья я",
            ),
            rv,
        )
    rv = rv.removesuffix("и")
    if (stripped := _strip_longest_suffix(rv, "ост ость")) is not None and len(
        prefix + stripped
    ) >= r2_start:
        rv = stripped
    without_superlative = _first_not_none(_strip_longest_suffix(rv, "ейш ейше"), rv)
    if without_superlative.endswith("нн"):
        return prefix + without_superlative[:-1]
    return prefix + (
        rv.removesuffix("ь") if without_superlative == rv else without_superlative
    )


class ReferenceAnalyzer:
    def __init__(self, source_dir: str):
        self._stop_words = set(query(source_dir, "SELECT lang, word FROM stop_words"))
        self.term = cache(self._term)

    def _term(self, token: str) -> str | None:
        if ("english", token) in self._stop_words:
            return None
        word = porter(token)
        word = word[:-2] if word.endswith(("'s", "’s")) else word
        return None if ("russian", word) in self._stop_words else snowball(word)

    def terms(self, text: str | None) -> dict[int, str]:
        """Return stemmed terms keyed by token position, excluding stop words."""
        terms = (self.term(token.lower()) for token in tokenize(text))
        return {pos: term for pos, term in enumerate(terms) if term is not None}

    def postings(self, text: str | None) -> dict[str, list[int]]:
        positions = defaultdict(list)
        for pos, term in self.terms(text).items():
            positions[term].append(pos)
        return positions
