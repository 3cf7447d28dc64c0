"""Parse and validate raw CSV lines.

The feeds do not support quoting: a line is split at every comma, fields are mapped by position, nothing is trimmed, and
an empty field is null. All functions take rows with the columns of :data:`pitchmart.sources.feeds.LINE_COLUMNS`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.functions.conversion import TYPE_PATTERNS, safe_cast, cast_failure_sql
from pitchmart.sources.feeds import FEEDS, FILE_KEY, Feed

IS_BLANK = "line_text IN ('', chr(13))"
IS_KNOWN_FEED = f"feed IN ({', '.join(repr(feed.name) for feed in FEEDS)})"
DIAGNOSTIC_COLUMNS = ("blank", "field_count", "column_name", "reason")
ERROR_PREFIX = "Error occurred: "


def parse_text_rows(lines: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Parse data lines with the feed's expected field count into staged rows, leaving the fields as strings."""
    split = _with_fields(
        lines.filter(f"feed = '{feed.name}' AND line_no != 1 AND NOT {IS_BLANK}")
    )
    exprs = [
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(feed.fields)
    ]
    return split.filter(f"size(fields) = {len(feed.fields)}").selectExpr(
        "line_id", "load_date", *exprs, *extra_columns
    )


def cast_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Cast string fields to their declared types; invalid values become null."""
    return rows.withColumns(
        {name: safe_cast(name, data_type) for name, data_type in feed.fields.items()}
    )


def parse_typed_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's valid lines into typed staged rows. Malformed lines are dropped without affecting other lines."""
    failures = [
        cast_failure_sql(name, data_type)
        for name, data_type in feed.fields.items()
        if data_type != "string"
    ]
    return cast_columns(
        parse_text_rows(lines, feed).filter(f"NOT ({' OR '.join(failures)})"), feed
    )


def with_diagnostics(lines: DataFrame) -> DataFrame:
    """Add ``DIAGNOSTIC_COLUMNS`` to lines from any feeds in one pass; ``reason`` says why a line is not valid data."""

    def case_sql(get_items: Callable[[Feed], Iterable[str]]) -> str:
        return (
            "CASE feed "
            + " ".join(
                f"WHEN '{feed.name}' THEN array{tuple(get_items(feed))}"
                for feed in FEEDS
            )
            + " END"
        )

    # Loop over the fields with one check per type. One check per field would be too much code for the JVM to optimise.
    names = case_sql(lambda feed: feed.fields)
    types = case_sql(lambda feed: feed.fields.values())
    type_checks = " ".join(
        f"WHEN '{dtype}' THEN {cast_failure_sql('field', dtype)}"
        for dtype in TYPE_PATTERNS
    )
    failures = f"zip_with(fields, {types}, (field, kind) -> field != '' AND CASE kind {type_checks} END)"
    complete = f"size(fields) = size({types})"
    bad_col = f"get({names}, int(array_position({failures}, true)) - 1)"
    checked = _with_fields(lines).selectExpr(
        "*", f"{IS_BLANK} AS blank", f"if({complete}, {bad_col}, NULL) column_name"
    )
    reason = f"CASE WHEN NOT (blank OR {complete}) THEN 'field_count' WHEN column_name IS NOT NULL THEN 'bad_value' END"
    return checked.selectExpr(
        *lines.columns,
        "blank",
        "size(fields) AS field_count",
        "column_name",
        f"{reason} reason",
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Filter archived lines to the known feeds and add diagnostic columns."""
    return with_diagnostics(
        lines.filter(IS_KNOWN_FEED).selectExpr("*", "'' AS file_name")
    )


def get_malformed_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the non-header lines that failed validation, with their original text and the failure reason."""
    return validated_lines.filter("reason IS NOT NULL AND line_no != 1")


def summarize_file_outcomes(validated_lines: DataFrame) -> DataFrame:
    """Aggregate validated lines into one row per file with its load status and first error, if any."""
    error_sql = "if(reason = 'field_count', concat('has ', field_count, ' fields'), concat('has a bad ', column_name))"
    file_stats = (
        validated_lines.groupBy(
            *FILE_KEY, expr(f"if(line_no = 1, NULL, {error_sql}) AS fault")
        )
        .agg(
            expr("count_if(line_no != 1 AND NOT blank) AS lines"),
            expr("min(line_no) AS line_no"),
        )
        .groupBy(*FILE_KEY)
        .agg(
            expr("sum(lines) AS data_lines"),
            expr("sum(if(fault IS NULL, 0, lines)) AS bad_lines"),
            expr(
                "min(struct(line_no, fault)) FILTER (WHERE fault IS NOT NULL) AS earliest"
            ),
        )
    )
    return file_stats.selectExpr(
        *FILE_KEY,
        "data_lines",
        "bad_lines",
        "earliest.line_no AS first_bad_line",
        "if(bad_lines = 0, 'succeeded', 'failed') AS status",
        "if(bad_lines = 0, concat('Load completed successfully: ', data_lines, ' lines.'), "
        f"concat('{ERROR_PREFIX}line ', earliest.line_no, ' ', earliest.fault, '.')) AS message",
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    text = "if(endswith(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text)"
    # Using explode prevents the optimizer from inlining the split into every filter on a field.
    return lines.selectExpr("*", f"explode(array(split({text}, ',', -1))) AS fields")
