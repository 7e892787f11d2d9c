"""Matching and normalizing names."""

import json
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# No letter at or above this code point decomposes into A-Z plus accents.
_END_OF_ACCENTED_LATIN = 0x2200

# Lowercase variants (micro sign, long s, final sigma) and their case-folded equivalents.
_SECOND_FORMS, _USUAL_FORMS = "µſς", "μsσ"


def contains_pattern(
    text: Column | str, pattern: str, ignore_case: bool = True, if_null: bool = False
) -> Column:
    """Return whether a regex matches anywhere in ``text``, or ``if_null`` for null input.

    ``ignore_case`` applies to all Unicode letters. Accents and whitespace are always significant.
    """
    flags = "(?iU)" if ignore_case else "(?U)"
    return F.coalesce(F.regexp_like(text, F.lit(flags + pattern)), F.lit(if_null))


def fold_case(text: Column | str) -> Column:
    """Case-fold ``text`` for case-insensitive comparison, preserving accents."""
    return F.translate(F.lower(text), _SECOND_FORMS, _USUAL_FORMS)


def fold(text: Column | str) -> Column:
    """Normalize ``text``: uppercase, strip accents and join A-Z/0-9 tokens with single spaces."""
    return F.array_join(_alphanumeric_tokens(text), " ")


def words(text: Column | str) -> Column:
    """Return the distinct tokens of the normalized ``text``."""
    return F.array_distinct(_alphanumeric_tokens(text))


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array. Unlike ``lit``, this uses one expression for any length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def quoted(name: str) -> str:
    """Quote and escape a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _alphanumeric_tokens(text: Column | str) -> Column:
    uppercased = F.upper(text)
    is_ascii = F.octet_length(text) == F.length(text)
    unaccented = F.regexp_replace(
        F.translate(uppercased, *_build_accent_translation()), r"\p{M}+", ""
    )
    normalized = F.when(is_ascii, uppercased).otherwise(unaccented)
    return F.regexp_extract_all(normalized, F.lit("[A-Z0-9]+"), 0)


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Map precomposed uppercase letters to base letters, as Spark has no Unicode normalization."""
    base_letters = {
        letter: base
        for letter in map(chr, range(0x80, _END_OF_ACCENTED_LATIN))
        if "A" <= (base := unicodedata.normalize("NFD", letter)[0]) <= "Z"
    }
    return "".join(base_letters), "".join(base_letters.values())
