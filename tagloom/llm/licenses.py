"""Detect the licence of every file in a directory tree, using only built-in DataFrame functions.

Each file is split into passages: its full text, leading comment, paragraphs and sentences. Passages
are compared with the licence templates by cosine similarity of sparse TF-IDF vectors. A term's
weight is the square root of its count times its IDF across the templates; out-of-vocabulary terms
get the highest IDF. Related licences differ by only a word or two, so a passage must also have the
template's version and qualifiers, and must mention a licence if the template does. A file with no
direct match inherits from the nearest licence file in its own or an ancestor directory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from tagloom.functions.arrays import constant_array
from tagloom.llm.columns import ensure_parallelism, flatten_structs
from tagloom.llm.joins import salted_left_join
from tagloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tagloom.runtime.scratch import materialize

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.75
MAX_TEMPLATE_CHARS = 16 << 20

# Matches a word in any script (excluding general punctuation) or a number such as a version.
_TERM = r"[a-z\xC0-\u1FFF\u2070-\uD7FF]+|[0-9]+(?:\.[0-9]+)?"
_PARAGRAPH_END = r"\n[\x20\t\r#*/;-]*+\n"
_SENTENCE_END = r"\n|[.!?]\s"
_LEADING_COMMENT = (
    r"(?s)\A\s*+(?:/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|(#|//|--|;).*?(?:\n(?!\1)|\z))"
)
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
# Patterns that distinguish closely related licences, applied to a passage's space-joined terms.
_VERSIONS = (r"(?:^| )(?:version|v) ([0-9.]+)", r"([0-9]+\.[0-9]+)")
_QUALIFIERS = (
    r"\b(?:lesser|library general|lgpl)\b",
    r"\b(?:affero|agpl)\b",
    r"\b(?:non ?commercial|nc)\b",
    r"\b(?:no ?deriv[a-z]+|nd)\b",
    r"\b(?:share ?alike|sa)\b",
)
_POSTINGS_SCHEMA = (
    "term string, idf double, postings array<struct<template: int, weight: double>>"
)


def _extract_variant(terms: Column) -> Column:
    """Extract a passage's first ``version`` (or ''), ``qualifiers`` and ``says_license`` flag."""
    text = array_join(terms, " ")
    prefixed, bare = (regexp_extract(text, pattern, 1) for pattern in _VERSIONS)
    version = regexp_replace(
        when(prefixed != "", prefixed).otherwise(bare), r"\.0$", ""
    )
    qualifiers = sum(
        text.rlike(regex).cast("int") * (1 << i) for i, regex in enumerate(_QUALIFIERS)
    )
    mentions_license = text.rlike("licen[cs]").alias("says_license")
    return struct(
        version.alias("version"), qualifiers.alias("qualifiers"), mentions_license
    )


class _TemplateIndex:
    """Inverted index of the templates' L2-normalized TF-IDF vectors, keyed by term."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        texts = [(name, text) for name in sorted(templates) for text in templates[name]]
        if sum(len(text) for _, text in texts) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"templates are limited to {MAX_TEMPLATE_CHARS} characters"
            )
        self.licenses = [name for name, _ in texts]
        self.terms = [re.findall(_TERM, text.lower()) for _, text in texts]
        term_counts = list(map(Counter, self.terms))
        doc_freqs = Counter(term for counts in term_counts for term in counts)
        self.unseen_idf = 1 + math.log(1 + len(texts))
        self.idf = {
            term: self.unseen_idf - math.log(1 + n) for term, n in doc_freqs.items()
        }
        self.postings = {term: {} for term in doc_freqs}
        for template_id, counts in enumerate(term_counts):
            weights = {
                term: math.sqrt(n) * self.idf[term] for term, n in counts.items()
            }
            norm = math.hypot(*weights.values())
            for term, weight in weights.items():
                self.postings[term][template_id] = weight / norm

    def telling_terms(self, min_similarity: float) -> list[str]:
        """Return the prefilter terms: every matching passage contains at least one of them.

        The remaining terms carry too little weight in any template to reach ``min_similarity``.
        """
        skipped_mass, filter_terms = Counter(), []
        for term in sorted(self.postings, key=lambda term: (len(term), term)):
            squared_weights = {
                i: weight**2 for i, weight in self.postings[term].items()
            }
            if all(
                skipped_mass[i] + x < min_similarity**2
                for i, x in squared_weights.items()
            ):
                skipped_mass.update(squared_weights)
            else:
                filter_terms.append(term)
        return filter_terms

    def could_match(self, terms: Column, min_similarity: float) -> Column:
        """Build a prefilter that rejects only passages below ``min_similarity`` for all templates.

        Out-of-vocabulary terms have the highest IDF, so cosine similarity is bounded by the square
        root of the fraction of in-vocabulary terms.
        """
        filter_terms = self.telling_terms(min_similarity)
        n_known = array_size(F.filter(terms, lambda term: term.isin(*self.postings)))
        return exists(terms, lambda term: term.isin(filter_terms)) & (
            n_known >= array_size(terms) * min_similarity**2
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the index as a DataFrame with one row per term."""
        rows = [
            {
                "term": term,
                "idf": self.idf[term],
                "postings": [
                    {"template": i, "weight": weight} for i, weight in postings.items()
                ],
            }
            for term, postings in self.postings.items()
        ]
        entries = constant_array(rows, StructType.fromDDL(_POSTINGS_SCHEMA))
        return spark.range(1, numPartitions=1).select(inline(entries))

    def variants(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``template``, with the variant a passage must have to match it."""
        exploded = posexplode(constant_array(self.terms, ArrayType(StringType())))
        templates = spark.range(1, numPartitions=1).select(
            exploded.alias("template", "terms")
        )
        return templates.select(
            "template", _extract_variant(col("terms")).alias("wanted")
        )


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Split each ``text`` into passages, returning one (``text_hash``, ``terms``) row for each."""

    def tokenize(passage: Column) -> Column:
        return regexp_extract_all(passage, lit(_TERM), 0)

    def tokenize_sentences(paragraph: Column) -> Column:
        return transform(split(paragraph, _SENTENCE_END), tokenize)

    lowercased = texts.select("text_hash", lower("text").alias("text"))
    tokenized = lowercased.select(
        "text_hash",
        tokenize(regexp_extract("text", _LEADING_COMMENT, 0)).alias("comment"),
        transform(split("text", _PARAGRAPH_END), tokenize_sentences).alias(
            "paragraphs"
        ),
    )
    passages = concat(
        array("comment", flatten(flatten("paragraphs"))),
        transform("paragraphs", lambda paragraph: flatten(paragraph)),
        flatten("paragraphs"),
    )
    return tokenized.select("text_hash", explode(passages).alias("terms"))


def _find_best_matches(
    texts: DataFrame, index: _TemplateIndex, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` for each ``text_hash`` that has one. Better matches sort first."""
    candidates = _extract_passages(texts).filter(
        index.could_match(col("terms"), min_similarity)
    )
    passage = _extract_variant(col("terms")).withField("hash", xxhash64("terms"))
    terms = candidates.distinct().withColumn("passage", passage)
    terms = terms.select("text_hash", "passage", explode("terms").alias("term"))
    terms = terms.groupBy("text_hash", "passage", "term").count()
    terms = terms.join(broadcast(index.table(texts.sparkSession)), "term", "left")
    weight = sqrt("count") * coalesce("idf", lit(index.unseen_idf))
    products = transform(
        "postings", lambda p: p.withField("weight", p["weight"] * weight)
    )
    vectors = terms.groupBy("text_hash", "passage").agg(
        sqrt(F.sum(weight * weight)).alias("norm"),
        flatten(collect_list(products)).alias("products"),
    )
    similarities = (
        vectors.select("text_hash", "passage", "norm", inline("products"))
        .groupBy("text_hash", "passage", "template")
        .agg(F.round(F.sum(col("weight") / col("norm")), 9).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .join(broadcast(index.variants(texts.sparkSession)), "template")
        .filter(
            "wanted.qualifiers = passage.qualifiers AND wanted.version IN (passage.version, '')"
        )
        .filter("passage.says_license OR NOT wanted.says_license")
    )
    license_name = constant_array(index.licenses, StringType())[col("template")]
    match = struct(
        (license_name == ALL_RIGHTS_RESERVED).cast("int").alias("standing"),
        (-col("similarity")).alias("distance"),
        license_name.alias("license"),
    )
    return similarities.groupBy("text_hash").agg(F.min(match).alias("match"))


def _match_or_unknown(match: Column) -> Column:
    """Return ``match``, defaulting to a lowest-priority ``unknown`` for unmatched licence files."""
    unknown = expr(f"(2 AS standing, double(NULL) AS distance, '{UNKNOWN}' AS license)")
    return coalesce(match, when(col("path").rlike(_LICENSE_FILE), unknown))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the nearest licence file's match as ``inherited`` for each ``folder`` that has one."""
    declared = files.filter(col("path").rlike(_LICENSE_FILE))
    declared = declared.groupBy(col("folder").alias("ancestor"))
    declared = declared.agg(F.min(struct("match", "path")).alias("declared"))
    depths = explode(sequence(lit(0), array_size("folder"))).alias("depth")
    ancestors = files.select("folder").distinct().select("folder", depths)
    ancestors = ancestors.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    candidates = salted_left_join(ancestors, declared, "ancestor", spread_by="folder")
    candidates = candidates.filter(isnotnull("declared"))
    return candidates.groupBy("folder").agg(
        max_by("declared", "depth").alias("inherited")
    )


def scan_licenses(
    files: DataFrame,
    path_col: str = "path",
    text_col: str = "text",
    keep: Sequence[str] = (),
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the ``keep`` columns, path and detected licence for each row of ``files``.

    ``license`` and ``similarity`` come from the best match scoring at least ``min_similarity``.
    ``origin`` is ``own``, ``inherited`` or ``none``, and ``declared_in`` is the path of the matched
    file. Licence files are named LICENSE, LICENCE, UNLICENSE, COPYING or COPYRIGHT. If one matches
    no template, it and all files inheriting from it are ``unknown``, with a null similarity.
    Within a file or folder, any licence grant takes precedence over a bare "all rights reserved",
    and both take precedence over ``unknown``. Ties are broken by licence name, then by path.

    Paths are slash-separated, and empty segments are ignored. A null or empty text never matches
    but can inherit. Files with a null path take no part in inheritance. Duplicate rows each get a
    result, and identical texts are matched only once. Empty input returns no rows.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    segments = array_remove(
        split(regexp_replace(path_col, "(?:^|/)[^/]*+$", ""), "/"), ""
    )
    rows = files.select(
        struct(*keep, path_col).alias("kept"),
        col(path_col).alias("path"),
        segments.alias("folder"),
        xxhash64(text_col).alias("text_hash"),
        col(text_col).alias("text"),
    )
    texts = ensure_parallelism(rows.select("text_hash", "text"))
    matches = _find_best_matches(texts, _TemplateIndex(templates), min_similarity)
    file_metadata = materialize(rows.drop("text"), "files")
    matched = salted_left_join(file_metadata, matches, "text_hash", "path")
    matched = materialize(
        matched.withColumn("match", _match_or_unknown(col("match"))), "matched-files"
    )
    resolved = salted_left_join(
        matched, _resolve_inherited_licenses(matched), "folder", spread_by="path"
    )

    has_match = isnotnull("match")
    source = when(has_match, struct("match", "path")).otherwise(col("inherited"))
    origin = (
        when(has_match, "own")
        .when(isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    license_info = struct(
        source["match"]["license"].alias("license"),
        (-source["match"]["distance"]).alias("similarity"),
        origin.alias("origin"),
        source["path"].alias("declared_in"),
    )
    return flatten_structs(resolved, "kept", license_info)
