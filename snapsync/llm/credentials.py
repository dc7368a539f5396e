"""Secret scanning that links the parts of a credential.

A credential has up to three roles: an *identifier*, a *secret* and an *endpoint*. Strong patterns are specific enough
to be reported on their own. Weak ones, such as a username, a host or a short password, are reported only when an
interval join finds a complementary match nearby in the same scope. A scope is a paragraph or a section of a
configuration file, so the join is local to each document and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from snapsync.llm.batches import iter_strings, replace_spans
from snapsync.llm.frames import text_column, unique_column_name, with_edited_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200
MASK = "[REDACTED]"

_MIN_ENTROPY_BITS = 4.0
_SCOPE_START = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]*\][ \t\r]*\n|---)")


@dataclass(frozen=True)
class Rule:
    """A detection rule. Matches are leftmost and non-overlapping; values that fail `accepts` are dropped.

    The value is the pattern's `value` group, or the whole match if there is none. Patterns must use syntax supported by
    both RE2 and Python. Character classes and case folding are ASCII-only.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    accepts: Callable[[str], bool] = bool


def _is_high_entropy(value: str) -> bool:
    entropy = -sum(
        n * math.log2(n / len(value)) for n in Counter(value).values()
    ) / len(value)
    has_all_classes = all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return has_all_classes and entropy >= _MIN_ENTROPY_BITS


def _is_literal(value: str) -> bool:
    """Return False for a placeholder or a mask, such as ${NAME}, <your key> or ****."""
    return value[0] not in "$<[{*%"


def _build_assignment_pattern(key_pattern: str, value: str) -> str:
    return rf"""(?i:{key_pattern})["']? *[:=] *["']?(?P<value>{value})"""


_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::\d{1,5})?"

RULES = (
    Rule(
        "assign",
        SECRET,
        _build_assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        strong=True,
        accepts=lambda value: len(value) >= 6,
    ),
    Rule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    Rule("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    Rule(
        "password",
        SECRET,
        _build_assignment_pattern(
            r"pass(?:word|wd|phrase)?|pwd|\bpin|secret(?:_?(?:access_?)?key)?|token",
            r"""[^\s"',;]{3,}""",
        ),
        accepts=_is_literal,
    ),
    Rule(
        "url_user",
        IDENTIFIER,
        r"://(?P<value>[^\s/:@]+):[^\s/@]+@",
        accepts=_is_literal,
    ),
    Rule(
        "url_password",
        SECRET,
        r"://[^\s/:@]+:(?P<value>[^\s/@]+)@",
        accepts=_is_literal,
    ),
    Rule("random_key", SECRET, "[A-Za-z0-9+/_-]{30,}", accepts=_is_high_entropy),
    Rule(
        "account",
        IDENTIFIER,
        _build_assignment_pattern(
            r"user(?:_?name)?|login|\buid|account(?:_?name)?|(?:user|client|app|key)_?id",
            r"[\w.@+-]{2,}",
        ),
    ),
    Rule("session_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b"),
    Rule(
        "host",
        ENDPOINT,
        _build_assignment_pattern(
            "host(?:_?name)?|server|endpoint", f"(?:[a-z]+://)?{_HOST_PATTERN}"
        ),
    ),
    Rule("url_host", ENDPOINT, rf"://(?:[^\s/@]+@)?(?P<value>{_HOST_PATTERN})"),
    Rule("ip_address", ENDPOINT, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b"),
)

_FINDING_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("role", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("value_start", pa.int64()),
        ("value_end", pa.int64()),
        ("strong", pa.bool_()),
        ("credential", pa.int32()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("findings", pa.list_(_FINDING_TYPE)), ("masked", pa.string())]
)


class _Candidate(NamedTuple):
    """A potential finding: the offsets of its value and the span of the enclosing `match`."""

    start: int
    end: int
    match: tuple[int, int]
    rule: Rule


class _Finding(NamedTuple):
    kind: str
    role: str
    start: int
    end: int
    value_start: int
    value_end: int
    strong: bool
    credential: int | None


def _find_rule_matches(text: str, rule: Rule) -> Iterator[_Candidate]:
    pattern = re.compile(rule.pattern, re.ASCII)
    group = pattern.groupindex.get("value", 0)
    accepted = (match for match in pattern.finditer(text) if rule.accepts(match[group]))
    return (_Candidate(*match.span(group), match.span(), rule) for match in accepted)


def _find_candidates(text: str, rules: Sequence[Rule]) -> list[_Candidate]:
    """Return candidates ordered by start, then rule, dropping weak ones inside an earlier one with the same role."""
    candidates, max_end_by_role = [], Counter()
    for candidate in sorted(
        (c for rule in rules for c in _find_rule_matches(text, rule)),
        key=lambda c: c.start,
    ):
        if (
            candidate.rule.strong
            or candidate.end > max_end_by_role[candidate.rule.role]
        ):
            candidates.append(candidate)
            max_end_by_role[candidate.rule.role] = max(
                candidate.end, max_end_by_role[candidate.rule.role]
            )
    return candidates


def _interval_join(
    candidates: list[_Candidate], scope_ends: list[int], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of a secret and a non-overlapping non-secret at most `max_distance` apart in the same scope."""
    starts = [candidate.start for candidate in candidates]
    for i, candidate in enumerate(candidates):
        max_start = min(
            candidate.end + max_distance,
            scope_ends[bisect_left(scope_ends, candidate.start)],
        )
        for j in range(
            bisect_left(starts, candidate.end), bisect_right(starts, max_start)
        ):
            if (candidate.rule.role == SECRET) != (candidates[j].rule.role == SECRET):
                yield i, j


def _assign_credential_ids(links: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Map each linked candidate to its connected component using union-find. Ids start at 0 and follow text order."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in links:
        left_root = find_root(left)
        parent[find_root(right)] = left_root
    component_ids: dict[int, int] = {}
    return {
        node: component_ids.setdefault(find_root(node), len(component_ids))
        for node in sorted(parent)
    }


def _scan_text(text: str, rules: Sequence[Rule], max_distance: int) -> list[_Finding]:
    candidates = _find_candidates(text, rules)
    scope_ends = [*(match.start() for match in _SCOPE_START.finditer(text)), len(text)]
    credential_ids = _assign_credential_ids(
        _interval_join(candidates, scope_ends, max_distance)
    )
    findings = (
        _Finding(
            rule.kind, rule.role, *match, start, end, rule.strong, credential_ids.get(i)
        )
        for i, (start, end, match, rule) in enumerate(candidates)
        if rule.strong or i in credential_ids
    )
    kinds = [rule.kind for rule in rules]
    return sorted(
        findings, key=lambda finding: (finding.start, kinds.index(finding.kind))
    )


def _scan(
    text: Column, rules: Sequence[Rule], max_distance: int, mask: str | None
) -> Column:
    # Every finding requires a strong match or a secret, so an RE2 prefilter can skip most texts without decoding them.
    patterns = (
        rule.pattern.replace("(?P<value>", "(?:")
        for rule in rules
        if rule.strong or rule.role == SECRET
    )
    prefilter = "|".join(f"(?:{pattern})" for pattern in patterns)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_secrets(texts: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        matched_indices = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
        for i, doc_text in zip(
            matched_indices.to_pylist(),
            iter_strings(texts.take(matched_indices)),
            strict=True,
        ):
            if findings := _scan_text(doc_text, rules, max_distance):
                spans = [
                    (finding.value_start, finding.value_end) for finding in findings
                ]
                results[i] = findings, (
                    None if mask is None else replace_spans(doc_text, spans, mask)
                )
        return pa.array(results, _SCAN_RESULT_TYPE)

    return scan_secrets(text)


def find_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE,
    text: str = "text",
) -> DataFrame:
    """Scan each text in full and add a `secrets` column of findings, sorted by start offset and then rule order.

    Each finding has a `kind` and `role`; the `start` and `end` of the full match, including any setting name; the
    `value_start` and `value_end` of its value (0-based code point offsets, end-exclusive); whether its rule is `strong`;
    and the id of the `credential` it belongs to, if any. A secret is linked to an identifier or endpoint in the same
    scope if their values do not overlap and are at most `max_distance` characters apart. Values are not returned.

    A null or empty text produces an empty list, duplicate rows get identical results, and empty input returns no rows.
    """
    return docs.withColumn(
        "secrets", _scan(text_column(text), rules, max_distance, None)["findings"]
    )


def redact_secrets(
    docs: DataFrame,
    *,
    mask: str = MASK,
    rules: Sequence[Rule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE,
    text: str = "text",
    length: str | None = "n_chars",
) -> DataFrame:
    """Replace every value that `find_secrets` reports with `mask`; overlapping or adjacent values share one mask.

    All rows and columns are preserved, and null texts and texts without findings are unchanged. The `length` column,
    if present, is updated to the new character count.
    """
    masked_col = unique_column_name(docs, "masked")
    scanned_df = docs.withColumn(
        masked_col, _scan(text_column(text), rules, max_distance, mask)["masked"]
    )
    return with_edited_text(scanned_df, F.col(masked_col), text, length).drop(
        masked_col
    )
