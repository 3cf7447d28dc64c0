"""Detects credentials using regexes for known formats and randomness tests for unknown ones.

A generated key is sampled uniformly from the alphabet of its encoding, while words, identifiers and counters are not.
Every long token that mixes letters and digits is therefore a candidate secret unless the tests show it is non-random.
The whole scan is one column expression: it needs no shuffle or Python UDF, and it works on streaming DataFrames.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    btrim,
    call_function,
    cbrt,
    coalesce,
    col,
    concat,
    exp,
    get,
    greatest,
    length,
    lit,
    log,
    pi,
    position,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from pitchmart.llm.corpus import with_text
from pitchmart.llm.expressions import let, replace_spans, prefix_scan

# Known credential formats: an assignment to a sensitive name, a cloud access key id and a long hexadecimal string.
# The JVM matches an enumerated character class with one table lookup, several times faster than testing ranges.
ASSIGNMENT_KEY_PATTERN = r"""(?=[pstaPSTA])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGNMENT_VALUE_PATTERN = r"[A-Za-z0-9+/_.=-]"
PATTERNS = {
    "assign": f"{ASSIGNMENT_KEY_PATTERN}{ASSIGNMENT_VALUE_PATTERN}+",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0123456789abcdef]{24,}",
}
MIN_VALUE_LENGTH = 6

RANDOM_KIND = "random"
KINDS = (*PATTERNS, RANDOM_KIND)
MIN_TOKEN_LENGTH = 20
TOKEN_PATTERN = rf"[{ascii_letters}{digits}+/_-]{{{MIN_TOKEN_LENGTH},}}={{0,2}}"
# No encoding uses both separator pairs. Inside a token with both, such as a URL path, a key uses one pair or neither.
MIXED_TOKEN_START_PATTERN = (
    rf"(?<![\w+/-])(?={TOKEN_PATTERN})(?=[\w-]*+[+/])(?=[A-Za-z0-9+/]*+[_-])"
)
SEPARATORS = ("+/", "_-", "+/_-")
# Alphabets of common encodings, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits, ascii_uppercase, ascii_lowercase, "+/"),
    "base64url": (digits, ascii_uppercase, ascii_lowercase, "-_"),
}
FALSE_DISCOVERY_RATE = 0.02


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and the :func:`secret_spans` of each row.

    Rows are scanned in full and independently, so null and duplicate ids pass through. Null and empty texts have no
    spans. Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    return documents.select(
        "doc_id", secret_spans(col("text"), false_discovery_rate).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each secret with ``placeholder``. Rows without secrets, including null texts, are returned unchanged."""
    text = col("text").cast("string")
    spans = secret_spans(text, false_discovery_rate)
    return with_text(documents, replace_spans(text, spans, lambda _: lit(placeholder)))


def secret_spans(
    text: Column, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Return an array of ``(kind, start, end)`` spans in code points, sorted by start and then in ``KINDS`` order.

    Each pattern's matches are leftmost and non-overlapping. A token that the randomness tests do not rule out gets the
    kind ``random``, unless a pattern match already covers it.
    """
    text = coalesce(text.cast("string"), lit(""))
    matches = {
        kind: _regex_matches(text, pattern) for kind, pattern in PATTERNS.items()
    }
    min_length_pattern = (
        f"^{ASSIGNMENT_KEY_PATTERN}{ASSIGNMENT_VALUE_PATTERN}{{{MIN_VALUE_LENGTH}}}"
    )
    matches["assign"] = F.filter(
        matches["assign"], lambda match: match.token.rlike(min_length_pattern)
    )
    matches[RANDOM_KIND] = _filter_candidates_by_fdr(
        _candidate_tokens(text), false_discovery_rate
    )

    def build_spans(kind: str) -> Column:
        rank = lit(KINDS.index(kind)).alias("rank")
        name = lit(kind).alias("kind")
        return transform(
            matches[kind],
            lambda match: struct(
                match.start.alias("start"), rank, name, match.end.alias("end")
            ),
        )

    def null_if_covered(span: Column, max_end: Column) -> Column:
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return when((span.kind != RANDOM_KIND) | (span.end > max_end), struct(*fields))

    def drop_covered(spans: Column) -> Column:
        return array_compact(
            zip_with(
                spans,
                prefix_scan(spans.end, lambda a, b: greatest(a, b)),
                null_if_covered,
            )
        )

    return let(sort_array(concat(*map(build_spans, KINDS))), drop_covered)


def randomness_p_value(token: Column) -> Column:
    """Return the p-value for a token being uniformly random over the smallest matching alphabet; null if none matches.

    Combines four tests: chi-squared tests over the alphabet's symbols and over its character classes, a runs test over
    its lower and upper halves, and a serial correlation test. The last two are dependent, so Fisher's statistic uses
    Brown's correction and is treated as 4/3 times a chi-squared variable with six degrees of freedom.
    """
    encodings = array(*[array(*map(lit, classes)) for classes in ENCODINGS.values()])

    def run_tests(symbols: Column, classes: Column, alphabet: Column) -> Column:
        mean = (length(alphabet) + 1) / 2
        stddev = sqrt((length(alphabet) ** 2 - 1) / 12)
        scores = transform(
            split(symbols, ""),
            lambda symbol: (position(symbol, alphabet) - mean) / stddev,
        )
        log_p_sum = (
            log(_uniformity_p_value(symbols, split(alphabet, ""), alphabet))
            + log(_uniformity_p_value(symbols, classes, alphabet))
            + let(
                let(scores, _neighbour_products),
                lambda products: log(_runs_p_value(products))
                + log(_correlation_p_value(products)),
            )
        )
        return let(
            -0.75 * log_p_sum,
            lambda half_chi2: exp(-half_chi2)
            * (1 + half_chi2 + half_chi2 * half_chi2 / 2),
        )

    def infer_encoding_and_test(symbols: Column) -> Column:
        matching_encodings = F.filter(
            encodings, lambda classes: btrim(symbols, array_join(classes, "")) == ""
        )
        return let(
            get(matching_encodings, 0),
            lambda classes: when(
                classes.isNotNull() & (length(symbols) > 1),
                let(
                    array_join(classes, ""),
                    lambda alphabet: run_tests(symbols, classes, alphabet),
                ),
            ),
        )

    return let(rtrim(token, lit("=")), infer_encoding_and_test)


def _regex_matches(text: Column, pattern: str) -> Column:
    """Return ``(token, start, end)`` for every match.

    Offsets are derived from the gaps between matches, found by splitting on the same pattern.
    """

    def attach_offsets(tokens: Column, steps: Column) -> Column:
        ends = zip_with(
            prefix_scan(steps, lambda a, b: a + b),
            steps,
            lambda prev_end, step: prev_end + step,
        )
        return zip_with(
            tokens,
            ends,
            lambda token, end: struct(
                token.alias("token"),
                (end - length(token)).alias("start"),
                end.alias("end"),
            ),
        )

    def locate_tokens(tokens: Column) -> Column:
        gaps = when(
            size(tokens) > 0, F.slice(split(text, pattern), 1, size(tokens))
        ).otherwise(tokens)
        steps = zip_with(gaps, tokens, lambda gap, token: length(gap) + length(token))
        return let(steps, lambda lengths: attach_offsets(tokens, lengths))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_tokens)


def _candidate_tokens(text: Column) -> Column:
    """Return ``TOKEN_PATTERN`` matches, replacing any that fit no alphabet with their sufficiently long parts."""

    def split_at(separators: str) -> Column:
        # Replace each separator in a mixed token with a space to preserve offsets.
        up_to_separator = (
            rf"(?:\G(?!\A)|{MIXED_TOKEN_START_PATTERN})([\w+/-]*?)[{separators}]"
        )
        return _regex_matches(
            regexp_replace(text, up_to_separator, "$1 "), TOKEN_PATTERN
        )

    def deduplicate(sorted_matches: Column) -> Column:
        return F.filter(
            sorted_matches,
            lambda match, i: ~match.eqNullSafe(get(sorted_matches, i - 1)),
        )

    parts = let(sort_array(concat(*map(split_at, SEPARATORS))), deduplicate)
    return when(text.rlike(MIXED_TOKEN_START_PATTERN), parts).otherwise(
        _regex_matches(text, TOKEN_PATTERN)
    )


def _filter_candidates_by_fdr(matches: Column, false_discovery_rate: float) -> Column:
    """Keep the candidates that a per-document weighted Benjamini-Hochberg procedure does not reject as non-random.

    A discovery is a non-random token, so the rate bounds the expected fraction of real keys among dismissed candidates.
    Weights start at 1 and fall with the square of the length: the tests have low power on short tokens, where weak
    evidence has to suffice, while a long token with any structure fails them by a wide margin.
    """
    candidates = F.filter(
        matches,
        lambda match: match.token.rlike("[0-9]") & match.token.rlike("[A-Za-z]"),
    )

    def with_weighted_p_value(match: Column) -> Column:
        return match.withField(
            "p",
            randomness_p_value(match.token)
            * (length(match.token) / MIN_TOKEN_LENGTH) ** 2,
        )

    def apply_step_up(scored: Column) -> Column:
        significant = F.filter(
            sort_array(scored.p),
            lambda p, i: p <= (i + 1) * false_discovery_rate / size(scored),
        )
        cutoff = coalesce(array_max(significant), lit(-1.0))
        return let(
            cutoff,
            lambda threshold: F.filter(scored, lambda match: match.p > threshold),
        )

    return let(
        F.filter(
            transform(candidates, with_weighted_p_value),
            lambda match: match.p.isNotNull(),
        ),
        apply_step_up,
    )


def _uniformity_p_value(
    symbols: Column, categories: Column, alphabet: Column
) -> Column:
    """Return the p-value of Pearson's chi-squared test over ``categories``, which partition the alphabet.

    The tail probability uses the Wilson-Hilferty approximation.
    """

    def add_chi2_term(acc: Column, category: Column) -> Column:
        observed = length(symbols) - length(
            call_function("translate", symbols, category, lit(""))
        )
        expected = length(category) / length(alphabet) * length(symbols)
        return acc + (observed - expected) ** 2 / expected

    dof = size(categories) - 1
    variance = 2 / (9 * dof)
    return _normal_tail(
        (cbrt(aggregate(categories, lit(0.0), add_chi2_term) / dof) - 1 + variance)
        / sqrt(variance)
    )


def _neighbour_products(scores: Column) -> Column:
    return transform(
        F.slice(scores, 2, size(scores)),
        lambda score, prev_index: score * get(scores, prev_index),
    )


def _runs_p_value(products: Column) -> Column:
    """Return the two-sided p-value of the runs test.

    A run ends where adjacent symbols are in different halves of the alphabet, with probability 1/2 in a random token.
    """
    sign_changes = size(F.filter(products, lambda product: product < 0))
    return 2 * _normal_tail(
        F.abs(2 * sign_changes - size(products)) / sqrt(size(products))
    )


def _correlation_p_value(products: Column) -> Column:
    total = aggregate(products, lit(0.0), lambda a, b: a + b)
    return 2 * _normal_tail(F.abs(total) / sqrt(size(products)))


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function at ``z`` with the Borjesson-Sundberg formula; never returns 0."""

    def approximate_tail(x: Column) -> Column:
        upper_tail = (
            exp(-x * x / 2)
            / sqrt(2 * pi())
            / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        )
        return when(x < 0, 1 - upper_tail).otherwise(greatest(upper_tail, lit(1e-300)))

    return let(z, approximate_tail)
