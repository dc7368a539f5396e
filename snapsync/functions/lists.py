"""Column expressions for parsing comma-separated lists and JSON string arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapsync.functions.cells import NULL_MARKER

# JSON grammar for an array of strings and nulls. Possessive quantifiers avoid regex stack overflows on long values.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_ELEMENT = rf"(?:{_JSON_STRING}|null){_JSON_WHITESPACE}"
_JSON_STRING_ARRAY = rf"\A{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}(?:{_JSON_ELEMENT}(?:,{_JSON_WHITESPACE}{_JSON_ELEMENT})*+)?+\]{_JSON_WHITESPACE}\z"


def split_list(cell: Column | str, max_tokens: int | None = None) -> Column:
    """Strip null markers, split on commas and return the first `max_tokens` entries, untrimmed and possibly empty."""
    entries = F.split(F.replace(cell, F.lit(NULL_MARKER)), ",")
    return entries if max_tokens is None else F.slice(entries, 1, max_tokens)


def tokenize_list(cell: Column | str, max_tokens: int | None = None) -> Column:
    """Trim and deduplicate the first `max_tokens` comma-separated entries, dropping empty ones and preserving order."""
    trimmed = F.transform(split_list(cell, max_tokens), lambda entry: F.trim(entry))
    return F.array_distinct(F.array_remove(trimmed, ""))


def json_strings(cell: Column | str) -> Column:
    """Parse a well-formed JSON array of strings and nulls. Any other input yields null.

    `from_json` alone is too lenient: it accepts single quotes, numbers, nested values and trailing text.
    """
    return F.when(
        F.rlike(cell, F.lit(_JSON_STRING_ARRAY)), F.from_json(cell, "array<string>")
    )
