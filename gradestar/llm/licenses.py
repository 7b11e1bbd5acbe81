"""Licence detection by hashing canonicalised text, using only built-in Spark functions.

The canonical form ignores case, whitespace, punctuation, list markers, copyright lines and spelling variants, broadly
following the SPDX matching guidelines. Each document is matched as a whole, by paragraph and by line.
A passage must match a known text in full, so an added "not" or a modified clause prevents a match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.expressions import (
    nested_literal,
    evaluate_once,
    create_small_df,
)
from gradestar.llm import license_texts
from gradestar.llm.corpus import document_key, sanitize_text
from gradestar.operators.joins import broadcast_if_small

# Maps spelling variants found in licence texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Match a copyright statement (up to "all rights reserved", if present) or a list marker at the start of a line, after
# any comment markers. Requiring a symbol, year or placeholder excludes wrapped lines that just start with "copyright".
_COPYRIGHT_PATTERN = r"(?:©|\(c\)\h*+\d|copyright(?=\h*+[(©<\[{]|.{0,80}\b\d{4}\b)).{0,200}?(?=all rights reserved|$)"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z])[.)](?=\h)"
_IGNORED_PATTERN = (
    rf"(?m)^[\h#*/;%!<>-]*+(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})"
)


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return one row per document with ``doc_id``, the sorted ``licenses`` found in it, and ``is_license_text``.

    ``is_license_text`` is true if the entire document matches a known text. ``catalogue`` has ``license_id`` and
    ``text`` columns and defaults to :func:`known_licenses`. Null and empty texts have no licences. Rows are
    deduplicated on id and text, and null ids are kept. Only ``doc_id`` and ``text`` are read.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    canonical_licenses = _with_canonical_lines(
        catalogue.filter(F.col("license_id").isNotNull()), F.col("license_id")
    )
    digests = (
        canonical_licenses.filter(F.col("lines").rlike(r"[^\n]"))
        .select(_digest("lines"), "license_id")
        .distinct()
    )

    lines = F.col("lines")
    paragraphs = F.when(lines.contains("\n\n"), F.split(lines, r"\n\n+")).otherwise(
        F.array()
    )
    passages = F.posexplode(
        F.concat(F.array(lines), paragraphs, F.split(lines, "\n"))
    ).alias("place", "passage")
    candidates = _with_canonical_lines(docs, document_key().alias("document")).select(
        "document", passages
    )
    # Keep the shuffle small: only matching passages and one whole-document row per document reach the aggregation.
    joined = candidates.withColumn("digest", _digest("passage")).join(
        broadcast_if_small(digests), "digest", "left"
    )
    matches_by_doc = joined.filter("place = 0 OR license_id IS NOT NULL").groupBy(
        "document"
    )
    return matches_by_doc.agg(
        F.array_sort(F.collect_set("license_id")).alias("licenses"),
        F.bool_or(F.expr("place = 0 AND license_id IS NOT NULL")).alias(
            "is_license_text"
        ),
    ).select("document.doc_id", "licenses", "is_license_text")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of short licences, standard headers, one-sentence notices and SPDX tags."""
    schema = "license_id string, text string"
    aliases = license_texts.get_license_aliases()
    spdx_tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in dict(aliases)
    ]
    notice_prefix = F.explode(
        nested_literal(license_texts.get_notice_prefixes(), "array<string>")
    )
    notices = create_small_df(spark, aliases, schema).withColumn(
        "opening", notice_prefix
    )
    texts_and_tags = create_small_df(
        spark, license_texts.get_license_texts() + spdx_tags, schema
    )
    return texts_and_tags.union(
        notices.select("license_id", F.concat("opening", "text"))
    )


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one ``<license id>.txt`` file per licence (the SPDX License List layout)."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license_id"), F.col("value").alias("text"))


def _with_canonical_lines(df: DataFrame, key_col: Column) -> DataFrame:
    """Select ``key_col`` and the canonicalised ``text`` as ``lines``, keeping only letters, digits and line breaks."""
    text = F.regexp_replace(F.lower(sanitize_text()), _IGNORED_PATTERN, "")
    # Run the literal replacements first: they are much cheaper than the regex and leave it few matches.
    text = _replace_all(text, {" ": "", "&": "and", "\r\n": "\n", "\r": "\n"})
    text = _replace_all(
        F.regexp_replace(text, r"[^a-z\n\p{L}\p{N}]+", ""), EQUIVALENT_SPELLINGS
    )
    return df.select(key_col, evaluate_once(text).alias("lines"))


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, old: F.replace(acc, F.lit(old), F.lit(replacements[old])),
        replacements,
        text,
    )


def _digest(col_name: str) -> Column:
    return F.sha2(F.replace(col_name, F.lit("\n")), 256).alias("digest")
