"""Detect licenses by the digest of their canonical text, using native Spark functions."""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from fillflow.functions.columns import prevent_pushdown
from fillflow.joins import skew_join
from fillflow.llm.documents import select_id_and_text
from fillflow.llm.license_texts import DIGESTS, known_texts

BROADCAST_DIGESTS = 500_000

# Maps spelling variants to their canonical form, following the SPDX matching guidelines.
_EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Comment markers may precede a copyright line or a clause number.
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\h*+\d{4})[^\n]*+"
    rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved\.?)?"
)
_CLAUSE_NUMBER_PATTERN = r"\(?(?:\d{1,2}[.)]|[a-z]\))\h"
_IGNORED_TEXT_PATTERN = (
    rf"\n{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_CLAUSE_NUMBER_PATTERN})"
)


def canonical_lines(text: Column) -> Column:
    """Normalise each line to lowercase letters and digits only.

    Copyright lines are blanked, clause numbers are stripped, and ``&`` is replaced with ``and``.
    """
    lines = concat(lit("\n"), replace(lower(text), lit("&"), lit("and")))
    return regexp_replace(
        replace(regexp_replace(lines, _IGNORED_TEXT_PATTERN, "\n"), lit(" ")),
        r"[^\n\p{L}\p{N}]++",
        "",
    )


def _digest(lines: Column) -> Column:
    """Compute the SHA-256 of canonical lines, ignoring line wrapping and spelling variants."""
    replacements = ((lit(old), lit(new)) for old, new in _EQUIVALENT_SPELLINGS.items())
    unwrapped = replace(lines, lit("\n"))
    return sha2(
        reduce(lambda text, pair: replace(text, *pair), replacements, unwrapped), 256
    )


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return common licenses: short ones, notices and statements as ``text``, long ones as digests."""
    rows = [{"license": name, "text": text} for name, text in known_texts()]
    rows += [{"license": name, "canonical_sha256": digest} for name, digest in DIGESTS]
    schema = "array<struct<license: string, text: string, canonical_sha256: string>>"
    entries = from_json(lit(json.dumps(rows)), schema)
    return spark.range(1, numPartitions=1).select(inline(entries))


def _known_digests(catalogue: DataFrame) -> DataFrame:
    """Build a lookup table from each distinct catalogue ``digest`` to its license (``match``)."""
    text, provided_digest = (
        col(name) if name in catalogue.columns else lit(None).cast("string")
        for name in ("text", "canonical_sha256")
    )
    lines = col("lines")
    digest = coalesce(lower("stated"), when(lines.rlike("[^\n]"), _digest(lines)))
    canonical_text = prevent_pushdown(canonical_lines(text))
    return (
        catalogue.select(
            "license", provided_digest.alias("stated"), canonical_text.alias("lines")
        )
        .groupBy(digest.alias("digest"))
        .agg(F.min("license").alias("match"))
    )


def scan_licenses(
    documents_df: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against known license texts.

    Both sides are normalised with :func:`canonical_lines` and joined on digest, so only exact
    matches of the canonical text are found. Each ``catalogue`` row has a ``license`` and either its
    ``text`` or the ``canonical_sha256`` that a scan reports for that text; a row with neither
    matches nothing. The default is :func:`builtin_catalogue`. If two licenses share a text, the
    identifier that sorts first is reported.

    Returns ``doc_id``, ``canonical_sha256``, ``license`` (the full-text match, or null) and
    ``licenses`` (the sorted matches for the full text or any part of it). Rows are deduplicated by
    id, including null ids, and canonical text. Null texts are treated as empty and match nothing.
    Other columns are ignored, and empty input returns no rows.
    """
    if catalogue is None:
        catalogue = builtin_catalogue(documents_df.sparkSession)
    lookup_df = _known_digests(catalogue)
    if catalogue.count() <= BROADCAST_DIGESTS:
        lookup_df = broadcast(lookup_df)

    lines = col("lines")
    paragraphs = F.filter(
        split(lines, "\n\n+"), lambda part: part.contains("\n") & (part != lines)
    )
    parts = array_distinct(concat(array(lines), paragraphs, split(lines, "\n")))
    canonical_text = prevent_pushdown(btrim(canonical_lines(col("text")), lit("\n")))
    is_full_text = col("place") == 0
    digests_df = (
        select_id_and_text(documents_df)
        .select("doc_id", canonical_text.alias("lines"))
        .withColumn("canonical_sha256", prevent_pushdown(_digest(lines)))
        .select("doc_id", "canonical_sha256", posexplode(parts).alias("place", "part"))
        .withColumn(
            "digest",
            when(is_full_text, col("canonical_sha256")).otherwise(_digest(col("part"))),
        )
    )
    return (
        skew_join(digests_df, lookup_df, ["digest"], "left")
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.min(when(is_full_text, col("match"))).alias("license"),
            sort_array(collect_set("match")).alias("licenses"),
        )
    )
