"""Tokenize text using the Unicode word boundary rules (UAX #29), as search servers do.

Java regexes lack the Word_Break property, so its classes are built from categories and scripts,
as defined in UAX #29. Spark's regex functions do not return match offsets, so the gaps between
tokens are matched too, and offsets are computed from cumulative segment lengths.
"""

from __future__ import annotations

import sys
from functools import cache

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TOKEN_LENGTH = 255

# UAX #29 character classes.
MARKS = r"[\p{M}\p{Cf}\uFF9E\uFF9F\x{1F3FB}-\x{1F3FF}&&[^\u200B]]"
KATAKANA = r"[\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70]"
SOUTHEAST_ASIAN = (
    r"[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}"
    r"\p{IsTai_Viet}\p{IsAhom}&&[\p{L}\p{M}]]"
)
_NON_LETTER_CLASSES = (
    rf"\p{{IsIdeographic}}\p{{IsHiragana}}{KATAKANA}{SOUTHEAST_ASIAN}{MARKS}"
)
LETTER = rf"[\p{{IsAlphabetic}}&&[^{_NON_LETTER_CLASSES}]]"
HEBREW_LETTER = r"[\p{Lo}&&\p{IsHebrew}]"
NUMERIC = r"[\p{Nd}\u066B]"
CONNECTOR = r"[\p{Pc}\u202F]"
MID_LETTER = r"[:\u00B7\u0387\u055F\u05F4\u2027\uFE13\uFE55\uFF1A]"
MID_NUMBER = r"[,;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE50\uFE54\uFF0C\uFF1B]"
MID_EITHER = r"['.\u2018\u2019\u2024\uFE52\uFF07\uFF0E]"
REGIONAL_INDICATOR = r"[\x{1F1E6}-\x{1F1FF}]"

_PLAIN_WORD = "[A-Za-zЁА-яё]++"
_PLAIN_SEPARATOR = "[ .,]++"


def _build_emoji_ranges() -> str:
    """Build a character class of emoji code point ranges, as Java 17 lacks emoji properties."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    runs = regex.findall(r"[\p{Extended_Pictographic}\p{Emoji_Modifier}]+", all_chars)
    return "[" + "".join(f"{run[0]}-{run[-1]}" for run in runs) + "]"


def _char_with_marks(char_class: str) -> str:
    # WB4: marks, format characters and joiners attach to the preceding character.
    return f"(?:[{char_class}]{MARKS}*+)"


@cache
def _build_token_patterns() -> dict[str, str]:
    """Build a regex per token type, in precedence order. WB numbers refer to UAX #29 rules."""
    letter = _char_with_marks(LETTER)
    hebrew = _char_with_marks(HEBREW_LETTER)
    digit = _char_with_marks(NUMERIC)
    katakana = _char_with_marks(KATAKANA)
    connector = _char_with_marks(CONNECTOR)
    mid_letter = _char_with_marks(MID_LETTER + MID_EITHER)
    mid_number = _char_with_marks(MID_NUMBER + MID_EITHER)

    def lookbehind(char_class: str) -> str:
        return f"(?<={char_class}{MARKS}{{0,4}})"

    # WB5 to WB7c, then WB8, WB11 and WB12.
    quoted_hebrew = hebrew + _char_with_marks('"') + f"(?={hebrew})"
    letters = f"(?:{quoted_hebrew}|{letter}(?:{mid_letter}(?={letter}))?)"
    digits = f"(?:{digit}(?:{mid_number}(?={digit}))?)"

    def with_connectors(run: str) -> str:
        # WB13a and WB13b: connectors such as underscores join runs of any type.
        return f"{connector}*+{run}(?:{connector}++{run})*+{connector}*+"

    word_end = f"(?!{letter}|{digit}|{connector}|{lookbehind(CONNECTOR)}{katakana})"
    hangul = _char_with_marks(r"\p{L}&&\p{IsHangul}")
    # WB9, WB10 and WB13: letters and digits can share a run; katakana forms separate runs.
    alphanum = with_connectors(f"(?:(?:{letters}|{digits})++|{katakana}++)")
    emoji = _char_with_marks(_build_emoji_ranges())
    apostrophe = _char_with_marks("'")
    return {
        "<EMOJI>": rf"{emoji}(?:(?<=\u200D){emoji})*+|[#*0-9]\uFE0F?\u20E3"
        f"|{_char_with_marks(REGIONAL_INDICATOR)}{{2}}",
        "<NUM>": with_connectors(f"{digits}++") + word_end,
        "<HANGUL>": f"{hangul}++{word_end}(?!{mid_letter}{letter})",
        "<KATAKANA>": f"{katakana}++(?!{connector})",
        "<ALPHANUM>": f"{alphanum}(?:{lookbehind(HEBREW_LETTER)}{apostrophe})?",
        "<SOUTHEAST_ASIAN>": _char_with_marks(SOUTHEAST_ASIAN) + "++",
        "<IDEOGRAPHIC>": _char_with_marks(r"\p{IsHan}"),
        "<HIRAGANA>": _char_with_marks(r"\p{IsHiragana}"),
    }


def segment_text(text: Column | str, max_length: int = MAX_TOKEN_LENGTH) -> Column:
    """Split text into token and gap segments that concatenate to the original text.

    Segments longer than `max_length` characters are split into chunks of that length and rescanned.
    A run of connectors not attached to a word is matched as one gap to keep scanning linear.
    """
    # Fast path: plain words and separators are by far the most common, so try them first.
    fast_paths = _PLAIN_SEPARATOR, rf"{_PLAIN_WORD}(?=[.,]?(?: |\z))"
    patterns = (
        *fast_paths,
        *_build_token_patterns().values(),
        f"{_char_with_marks(CONNECTOR)}++",
        "(?s:.)",
    )

    def scan(value: Column | str, pattern: str = "|".join(patterns)) -> Column:
        return F.regexp_extract_all(value, F.lit(pattern), 0)

    def split_long_segment(segment: Column) -> Column:
        chunks = scan(segment, f"(?s).{{1,{max_length}}}")
        rescanned = F.flatten(F.transform(chunks, lambda chunk: scan(chunk)))
        return F.when(F.length(segment) > max_length, rescanned).otherwise(
            F.array(segment)
        )

    return F.flatten(F.transform(scan(text), split_long_segment))


def token_type(segment: Column) -> Column:
    """Return the token type of a segment from `segment_text`, or null if it is a gap."""
    type_expr = F.when(segment.rlike(rf"\A{_PLAIN_SEPARATOR}"), None)
    for name, pattern in (
        ("<ALPHANUM>", _PLAIN_WORD),
        *_build_token_patterns().items(),
    ):
        type_expr = type_expr.when(segment.rlike(rf"\A(?:{pattern})\z"), name)
    return type_expr
