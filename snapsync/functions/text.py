"""Column expressions for case folding, accent folding and word tokenization."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"

# No character beyond the first three Unicode planes has a canonical decomposition.
_DECOMPOSABLE_CODE_POINTS = range(0x80, 0x30000)

# Hangul syllables decompose algorithmically into a leading consonant, a vowel and an optional trailing consonant.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_HANGUL_INITIALS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_FINALS = " " + "".join(map(chr, range(0x11A8, 0x11C3)))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the characters that decompose into one base character plus combining marks, and their base characters."""
    base_by_char = {}
    for character in map(chr, _DECOMPOSABLE_CODE_POINTS):
        if unicodedata.decomposition(character):
            decomposed = unicodedata.normalize("NFD", character)
            base = "".join(
                part
                for part in decomposed
                if not unicodedata.category(part).startswith("M")
            )
            if len(base) == 1 and base != character:
                base_by_char[character] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul(character: Column) -> Column:
    index = F.ascii(character) - _HANGUL_SYLLABLES.start
    jamo_tables = (
        (_HANGUL_INITIALS, len(_HANGUL_VOWELS) * len(_HANGUL_FINALS)),
        (_HANGUL_VOWELS, len(_HANGUL_FINALS)),
        (_HANGUL_FINALS, 1),
    )
    jamo = (
        F.substring(F.lit(text), F.floor(index / stride) % len(text) + 1, 1)
        for text, stride in jamo_tables
    )
    return F.when(
        index.between(0, len(_HANGUL_SYLLABLES) - 1), F.rtrim(F.concat(*jamo))
    ).otherwise(character)


def fold(text: Column | str) -> Column:
    """Normalize text by applying canonical decomposition (NFD), removing combining marks and lowercasing.

    Spark's accent-insensitive collations are too aggressive: they also ignore control characters and equate
    no-break spaces and full-width forms with plain ones, which would merge distinct names.
    """
    unaccented = F.regexp_replace(
        F.translate(text, *_build_accent_mapping()), r"\p{M}", ""
    )
    decomposed = F.array_join(
        F.transform(F.split(unaccented, ""), _decompose_hangul), ""
    )
    return (
        F.when(F.octet_length(text) == F.length(text), F.lower(text))
        .when(F.rlike(text, F.lit(r"\p{InHangulSyllables}")), F.lower(decomposed))
        .otherwise(F.lower(unaccented))
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def has_words(text: Column | str) -> Column:
    """Check whether text contains a letter or a decimal digit. Null yields false."""
    return F.coalesce(F.rlike(text, F.lit(_WORD_PATTERN)), F.lit(False))
