"""Helpers for array expressions that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sqrt,
    substr,
    substring,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Used directly in a lambda, it is re-evaluated per element."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan of an integer array, starting from 0, such as running sums or maxima.

    Appending to an array copies it, so the input is processed in blocks of about sqrt(n) elements.
    """

    def scan(items: Column, initial: Column) -> Column:
        totals = aggregate(
            items,
            array(initial).cast("array<int>"),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )
        return F.slice(totals, 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        block_size = sqrt(size(items)).cast("int") + 1
        return transform(
            sequence(lit(0), size(items), block_size),
            lambda i: F.slice(items, i + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        return flatten(
            zip_with(blocks, let(totals, lambda items: scan(items, lit(0))), scan)
        )

    return let(let(values, split_into_blocks), scan_blocks)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def replace_spans(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span with a placeholder. Spans use code point offsets and must be sorted by ``start``.

    Overlapping spans share the first span's placeholder. Text without spans, including null, is returned unchanged.
    """

    def rewrite(span_array: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The leading space prevents the decoder from stripping a byte-order mark.
            encoded = concat(
                encode(lit(" "), "UTF-32"),
                substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return substr(decode(encoded, "UTF-32"), lit(2))

        def build_segment(span: Column, prev_end: Column) -> Column:
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), placeholder(span)),
            )

        segments = zip_with(
            span_array,
            prefix_scan(span_array.end, lambda a, b: greatest(a, b)),
            build_segment,
        )
        return concat(
            array_join(segments, ""), substr(text, array_max(span_array.end) + 1)
        )

    # UTF-32 uses four bytes per code point, so a substring can be extracted without scanning the preceding text.
    return let(
        spans,
        lambda span_array: when(
            size(span_array) > 0,
            let(encode(text, "UTF-32"), lambda utf32: rewrite(span_array, utf32)),
        ).otherwise(text),
    )
