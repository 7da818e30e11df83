"""Tokenization, lowercasing, possessive stripping and whitespace normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match alphanumeric runs, optionally joined by a single apostrophe or period.
# Possessive quantifiers keep matching linear and free of recursion on very long tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:['’.][\p{L}\p{N}]++)*+"


def tokens(text: Column | str) -> Column:
    """Tokenize text, preserving case. A token's position is its array index."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def lowercase_tokens(text: Column | str) -> Column:
    """Tokenize text and lowercase each token.

    Tokenization runs first because lowercasing can produce combining marks that split a token.
    """
    return F.transform(tokens(text), lambda token: F.lower(token))


def without_possessive(term: Column) -> Column:
    """Strip one trailing 's or ’s from a lowercase term."""
    is_possessive = term.endswith("'s") | term.endswith("’s")
    return F.when(is_possessive, F.left(term, F.length(term) - 2)).otherwise(term)


def tidy_whitespace(text: Column | str) -> Column:
    """Collapse and trim whitespace, including non-breaking spaces. Blank text becomes null."""
    collapsed = F.regexp_replace(text, r"[ \t\r\n\u00A0]+", " ")
    return F.nullif(F.trim(collapsed), F.lit(""))
