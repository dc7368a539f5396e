"""License detection for a file tree, using only built-in Spark expressions.

A file's *passages* are its leading comment block, each paragraph's lines that contain legal keywords and, for a license
file, its full text. Each distinct passage is encoded as a sparse TF-IDF vector and joined to the templates by term.
A file without a license of its own inherits one from the license file in its nearest ancestor directory.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.llm.frames import column, materialize_lookup, text_column
from snapsync.llm.license_templates import PROPRIETARY, TEMPLATES
from snapsync.operators.joins import adaptive_skew_join
from snapsync.scratch import materialize, save

MIN_SIMILARITY = 0.6
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:\w+-)?(?:licen[sc]e|copying|unlicense)(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser|lib))?$"
_LEGAL_KEYWORDS_PATTERN = (
    r"(?i)licen[sc]|copyright|rights reserved|permi(?:ssion|tted)|warrant|redistribut|public domain|free software"
    r"|creative commons"
)
_LEADING_COMMENTS_PATTERN = (
    r"\A(?:\s*+(?:(?s:/\*.*?\*/|<!--.*?-->)|(?:#|//|--|;|%)[^\n]*+))++"
)
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;%-]*+\n"
# Copyright holders and years do not identify the license, and their high IDF would outweigh the terms that do.
_COPYRIGHT_PATTERN = r"(?i)copyright\s*+(?:\(c\)|©|\d{4}).{0,200}?(?=all rights|licen[sc]|released|\r|\n|$)"
_TERM_PATTERN = r"\p{L}+|\d+(?:\.[1-9]\d*)?"


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    def extract_legal_lines(paragraph: Column) -> Column:
        return F.array_join(
            F.filter(
                F.split(paragraph, "\n"),
                lambda line: line.rlike(_LEGAL_KEYWORDS_PATTERN),
            ),
            "\n",
        )

    notices = F.transform(F.split(text, _PARAGRAPH_BREAK_PATTERN), extract_legal_lines)
    header = F.filter(
        F.array(F.regexp_extract(text, _LEADING_COMMENTS_PATTERN, 0)),
        lambda block: block.rlike(_LEGAL_KEYWORDS_PATTERN),
    )
    passages = F.concat(notices, header, F.array(F.when(is_license_file, text)))
    return F.transform(
        F.filter(passages, lambda p: p != ""),
        lambda p: F.lower(F.regexp_replace(p, _COPYRIGHT_PATTERN, "")),
    )


def _passage_key(passage: str) -> Column:
    return F.unhex(F.sha2(passage, 256)).alias("key")


def _create_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    templates_json = json.dumps(
        [{"license": name, "passage": text.lower()} for name, text in templates]
    )
    return spark.range(1).select(
        F.inline(
            F.from_json(
                F.lit(templates_json), "array<struct<license:string,passage:string>>"
            )
        )
    )


def _compute_tfidf_vectors(passages: DataFrame) -> DataFrame:
    """Return an L2-normalized TF-IDF vector for each distinct passage, as (`key`, `term`, `weight`) rows.

    Document frequencies count distinct passages, so a heavily duplicated license does not lower the IDF of its terms.
    """
    distinct = save(passages.distinct())
    normalized = F.regexp_replace(
        F.regexp_replace("passage", "licen[sc]e[ds]?", "license"), r"(?<=\d)\.0\b", ""
    )
    terms = distinct.rows.select(
        _passage_key("passage"),
        F.regexp_extract_all(normalized, F.lit(_TERM_PATTERN), 0).alias("terms"),
    )
    counts = materialize(
        terms.select("key", F.explode("terms").alias("term"))
        .groupBy("key", "term")
        .count()
    )
    idf = counts.groupBy("term").agg(
        (1 + F.ln((1 + distinct.n_rows) / (1 + F.count("*")))).alias("idf")
    )
    weights = adaptive_skew_join(counts, idf, "term").selectExpr(
        "key", "term", "(1 + ln(count)) * idf AS weight"
    )
    l2_norm = "sqrt(sum(weight * weight) OVER (PARTITION BY key))"
    return materialize(
        weights.selectExpr("key", "term", f"weight / {l2_norm} AS weight")
    )


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best `match` struct for each passage `key` that matches a template. Better matches sort first."""
    template_rows = _create_templates_df(passages.sparkSession, templates)
    vectors = _compute_tfidf_vectors(passages.union(template_rows.select("passage")))
    template_vectors = vectors.join(
        F.broadcast(
            template_rows.select(_passage_key("passage"), "license").distinct()
        ),
        "key",
    )
    index = materialize_lookup(
        template_vectors.selectExpr(
            "term", "key AS template", "license", "weight AS template_weight"
        )
    ).rows
    cosine = F.round(F.sum(F.col("weight") * F.col("template_weight")), 9)
    scored = (
        vectors.join(index, "term")
        .groupBy("key", "template", "license")
        .agg(cosine.alias("similarity"))
    )
    # Many licenses begin with "All rights reserved", so use the proprietary match only as a fallback.
    match = F.expr(
        f"struct(license = '{PROPRIETARY}' AS reserved, -similarity AS remoteness, license)"
    )
    return (
        scored.filter(F.col("similarity") >= min_similarity)
        .groupBy("key")
        .agg(F.min(match).alias("match"))
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the nearest license file's match and path (`inherited`) for each `directory` with one in or above it."""
    unrecognised = F.expr(
        f"struct(true AS reserved, 0D AS remoteness, '{UNRECOGNISED}' AS license)"
    )
    candidate = F.struct(F.coalesce("match", unrecognised).alias("match"), "path")
    by_directory = files.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    license_files = by_directory.agg(F.min(candidate).alias("file"))
    ancestors = F.expr(
        "explode(transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth)))"
    )
    directory_ancestors = (
        files.select("directory")
        .distinct()
        .select("directory", ancestors.alias("ancestor"))
    )
    ancestor_licenses = adaptive_skew_join(
        directory_ancestors, license_files, "ancestor"
    )
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by("file", F.size("ancestor")).alias("inherited")
    )


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    id_column: str = "doc_id",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Detect each file's license and return its id, path, `license`, `similarity`, `origin` and `license_file`.

    `origin` is `own` if a passage of the file has a cosine similarity of at least `min_similarity` with one of the
    (license, text) `templates`. Otherwise it is `inherited` from `license_file`, the best-matching license file in the
    nearest directory that has one, or `none`, with nulls in the other result columns. A license file that matches no
    template is `NOASSERTION` and overrides those in parent directories. Ties are broken by license, then by path.

    Paths should start with the repository name. They are split on `/`, ignoring empty and `.` segments. A null path
    inherits nothing, and a null or empty text has no passages. Texts are never truncated. Duplicate rows get identical
    results, and empty input returns no rows.
    """
    is_license_file = F.coalesce(
        text_column(path).rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    directory_parts = F.split(F.regexp_extract(text_column(path), "(?s)^(.*)/", 1), "/")
    scanned = materialize(
        files.select(
            F.monotonically_increasing_id().alias("number"),
            column(id_column).alias("id"),
            text_column(path).alias("path"),
            F.filter(directory_parts, lambda part: ~part.isin("", ".")).alias(
                "directory"
            ),
            is_license_file.alias("is_license_file"),
            _extract_passages(text_column(text), is_license_file).alias("passages"),
        )
    )
    passages = scanned.select("number", F.explode("passages").alias("passage"))
    matches = _match_templates(passages.select("passage"), templates, min_similarity)
    passage_matches = adaptive_skew_join(
        passages.select("number", _passage_key("passage")), matches, "key"
    )
    best_matches = passage_matches.groupBy("number").agg(F.min("match").alias("match"))
    file_matches = materialize(
        scanned.drop("passages").join(best_matches, "number", "left")
    )
    resolved = adaptive_skew_join(
        file_matches, _find_nearest_license_files(file_matches), "directory", "left"
    )
    return resolved.select(
        F.col("id").alias(id_column),
        F.col("path").alias(path),
        F.expr("coalesce(match, inherited.match).license AS license"),
        F.expr("abs(coalesce(match, inherited.match).remoteness) AS similarity"),
        F.expr("nvl2(match, 'own', nvl2(inherited, 'inherited', 'none')) AS origin"),
        F.expr("if(match IS NULL, inherited.path, NULL) AS license_file"),
    )
