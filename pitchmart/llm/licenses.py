"""Detect each file's license from its own notices, falling back to the nearest license file up the directory tree.

Notices and license files are matched to templates by cosine similarity of sparse TF-IDF vectors over word unigrams and
bigrams. IDF is computed across the licenses in the templates, so scores do not depend on which other files are
scanned. Everything runs in the JVM. The texts are read once, and only notices are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pitchmart.llm.expressions import let
from pitchmart.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from pitchmart.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"
MAX_TEMPLATE_BYTES = 8 << 20
# Patterns for keywords that mark a sentence as part of a notice, and for license file names.
LICENSE_KEYWORD_PATTERN = "(?=[lcrpwfuLCRPWFU])(?i:licen[sc]|copyright|rights reserved|redistribut|released under|permission|warrant|"
LICENSE_KEYWORD_PATTERN += "public domain|free software|the terms of)"
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[sc]e|copying)([-_.](?!(py|js|ts|go|rs|c|h|java)$)[^/]*)?$"
)
# Copyright holders and stop words are removed because they do not help identify the license.
COPYRIGHT_HOLDER_PATTERN = r"copyright\s+(\(c\)\s*|©\s*)?[0-9]{4}[^\n]{0,100}?(?=\.\s|\n|$|all rights|licen|released)"
STOP_WORDS = (
    "a",
    "an",
    "the",
    "this",
    "is",
    "of",
    "v",
    "version",
    "work",
    "file",
    "project",
    "code",
)
# Maximum number of consecutive sentences or lines without a keyword within one notice.
NOTICE_GAP = 4


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect each file's ``license`` from the ``text`` column and return it with ``doc_id``, ``repository`` and ``path``.

    ``origin`` is ``own`` or ``inherited``, ``license_path`` is the file that declares the license, and ``similarity``
    is the cosine similarity. These and ``license`` are null if no license applies. A license file that matches no
    template yields ``NOASSERTION`` and overrides those in parent directories. A license takes precedence over a bare
    "all rights reserved"; matches are then ranked by descending similarity and ascending license name.

    A null or empty text has no notice but can inherit a license. A null path is placed at the repository root, and null
    repositories are grouped together. Every row is returned, including those with null or duplicate IDs. Other columns
    are ignored, regardless of name, and empty input returns no rows.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    path_parts = (
        "filter(split(coalesce(string(path), ''), '/'), part -> part NOT IN ('', '.'))"
    )
    is_license_file = coalesce(
        expr(f"try_element_at({path_parts}, -1)").rlike(LICENSE_FILE_PATTERN),
        lit(False),
    )
    parsed_files = materialize(
        files.select(
            monotonically_increasing_id().alias("row"),
            *("doc_id", "repository", "path"),
            expr(
                f"slice({path_parts}, 1, greatest(size({path_parts}) - 1, 0)) AS directory"
            ),
            is_license_file.alias("is_license_file"),
            array_compact(
                array_append(extract_license_notices(text), when(is_license_file, text))
            ).alias("passages"),
        )
    )
    passages = parsed_files.selectExpr("row", "explode(passages) AS text").withColumn(
        "passage", xxhash64("text")
    )
    scores = template_similarities(
        passages.select("passage", "text").distinct(), templates
    )
    rank_key = f"struct(license = '{RIGHTS_RESERVED}' AS last_resort, -similarity AS distance, license)"
    best_matches = (
        scores.filter(col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(expr(f"min({rank_key}) AS own"))
    )
    file_matches = materialize(
        passages.join(materialize(best_matches), "passage")
        .groupBy("row")
        .agg(F.min("own").alias("own"))
    )

    fallback_match = f"struct(true AS last_resort, double(NULL) AS distance, '{UNRECOGNISED}' AS license)"
    own_license = expr(f"coalesce(own, if(is_license_file, {fallback_match}, NULL))")
    classified = parsed_files.join(file_matches, "row", "left").withColumn(
        "own", own_license
    )
    inherited = materialize(
        _nearest_license_files(parsed_files, classified.filter("is_license_file"))
    )
    return classified.join(
        inherited,
        expr("repository <=> its_repository AND directory = its_directory"),
        "left",
    ).selectExpr(
        *("doc_id", "repository", "path"),
        "coalesce(own, above.own).license AS license",
        "CASE WHEN own IS NOT NULL THEN 'own' WHEN above IS NOT NULL THEN 'inherited' END AS origin",
        "nvl2(own, path, above.path) AS license_path",
        "-coalesce(own, above.own).distance AS similarity",
    )


def extract_license_notices(text: Column) -> Column:
    """Extract candidate license notices from anywhere in a text.

    Candidates are the sentences or lines with a license keyword: alone, with their neighbors, and merged into runs.
    """

    def build_passages(sentences: Column, keyword_flags: Column) -> Column:
        def keep_if_in_notice(sentence: Column, i: Column) -> Column:
            before = F.slice(
                keyword_flags,
                greatest(i + 1 - NOTICE_GAP, lit(1)),
                least(i, lit(NOTICE_GAP)) + 1,
            )
            after = F.slice(keyword_flags, i + 1, NOTICE_GAP + 1)
            return when(
                array_contains(before, True) & array_contains(after, True), sentence
            ).otherwise("")

        runs = split(
            btrim(array_join(transform(sentences, keep_if_in_notice), "\n"), lit("\n")),
            "\n\n+",
        )
        positions = F.filter(
            sequence(lit(1), size(sentences)), lambda i: element_at(keyword_flags, i)
        )
        keyword_sentences = transform(positions, lambda i: element_at(sentences, i))
        windows = transform(
            positions,
            lambda i: concat_ws("\n", *[get(sentences, i - lag) for lag in (2, 1, 0)]),
        )
        return array_distinct(concat(runs, keyword_sentences, windows))

    def extract_from_sentences(sentences: Column) -> Column:
        return let(
            transform(sentences, lambda s: s.rlike(LICENSE_KEYWORD_PATTERN)),
            lambda flags: build_passages(sentences, flags),
        )

    sentences = split(text, r"\n\s*|(?<=[.!?])(?<!\bv\.)\s+")
    return when(
        text.rlike(LICENSE_KEYWORD_PATTERN), let(sentences, extract_from_sentences)
    ).otherwise(array().cast("array<string>"))


def template_similarities(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the cosine ``similarity`` of each ``passage`` to each template that shares a term with its ``text``.

    Templates are (``license``, text) pairs. Their total size is limited because they are broadcast.
    """
    templates_json = json.dumps(
        [{"license": spdx, "text": text} for spdx, text in templates]
    )
    if len(templates_json) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"The templates exceed {MAX_TEMPLATE_BYTES} bytes")
    template_array = from_json(
        lit(templates_json), "array<struct<license: string, text: string>>"
    )
    templates_df = passages.sparkSession.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "it")
    )
    terms = _term_frequencies(
        templates_df.select("template", "it.*"), "template", "license"
    )

    num_licenses = len({spdx for spdx, _ in templates})
    tf_idf = expr(
        f"(1 + ln(count)) * ln(1 + {num_licenses} / coalesce(licenses_with_term, 1)) AS weight"
    )
    doc_freqs = terms.groupBy("term").agg(
        expr("size(collect_set(license)) AS licenses_with_term")
    )
    template_vectors = materialize(
        terms.join(broadcast(doc_freqs), "term").select("*", tf_idf).coalesce(1)
    )
    template_norms = template_vectors.groupBy("template", "license").agg(
        expr("sqrt(sum(weight * weight)) AS template_norm")
    )

    doc_freq_lookup = broadcast(
        template_vectors.select("term", "licenses_with_term").distinct()
    )
    passage_vectors = (
        _term_frequencies(passages, "passage")
        .join(doc_freq_lookup, "term", "left")
        .select("passage", "term", tf_idf)
    )
    passage_norms = passage_vectors.groupBy("passage").agg(
        expr("sqrt(sum(weight * weight)) AS norm")
    )
    return (
        passage_vectors.join(
            broadcast(
                template_vectors.selectExpr(
                    "term", "template", "weight AS template_weight"
                )
            ),
            "term",
        )
        .groupBy("passage", "template")
        .agg(expr("sum(weight * template_weight) AS product"))
        .join(broadcast(template_norms), "template")
        .join(passage_norms, "passage")
        .selectExpr(
            "passage",
            "license",
            "round(product / (norm * template_norm), 9) AS similarity",
        )
    )


def _term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    normalized = regexp_replace(
        lower("text"), rf"{COPYRIGHT_HOLDER_PATTERN}|v(?=[0-9])|(?<=[0-9])\.0\b", " "
    )
    normalized = replace(normalized, lit("licence"), lit("license"))
    tokens = regexp_extract_all(normalized, lit(r"\p{L}+|[0-9]+(\.[0-9]+)?"), 0)
    words = F.filter(tokens, lambda word: ~word.isin(*STOP_WORDS))

    def append_bigrams(arr: Column) -> Column:
        return concat(
            arr,
            zip_with(
                arr, F.slice(arr, 2, size(arr)), lambda a, b: concat(a, lit(" "), b)
            ),
        )

    terms = df.select(
        *keys, explode(array_compact(let(words, append_bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").count()


def _nearest_license_files(files: DataFrame, license_files: DataFrame) -> DataFrame:
    """Join each directory and its ancestors to the directories with a license file, and keep the deepest match."""
    candidates = license_files.selectExpr(
        "repository AS home", "directory AS ancestor", "struct(own, path) AS offer"
    )
    prefixes = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    ancestors = (
        files.select("repository", "directory")
        .distinct()
        .selectExpr("*", f"explode({prefixes}) AS start")
    )
    return (
        ancestors.join(
            materialize(
                candidates.groupBy("home", "ancestor").agg(
                    F.min("offer").alias("offer")
                )
            ),
            expr("repository <=> home AND start = ancestor"),
        )
        .groupBy(
            col("repository").alias("its_repository"),
            col("directory").alias("its_directory"),
        )
        .agg(expr("max_by(offer, size(ancestor)) AS above"))
    )
