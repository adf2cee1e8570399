"""Helpers for array expressions that run in near-linear time in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_PAGE_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute `value` once for `body`. Spark would recompute it at each use inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Compute an inclusive prefix scan (a cumulative sum by default) in O(log n) passes."""

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(values: Column) -> Column:
        max_exponent = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), values, apply_pass)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost matches as (start, end, value). `pattern` must not produce empty matches."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(
            matches,
            prefix_scan(lengths),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def split_into_pages(text: Column) -> Column:
    """Split text into pages for `paged_substring`, as Spark finds characters by linear scan."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Extract the zero-based code point range [`start`, `end`) from `split_into_pages` output."""
    first, last = ((offset / _PAGE_CHARS).cast("int") for offset in (start, end))
    page_text = array_join(
        transform(sequence(first, last), lambda i: get(pages, i)), ""
    )
    return substring(page_text, start % _PAGE_CHARS + 1, end - start)
