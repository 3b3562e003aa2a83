"""Column expressions for spans: arrays of ``kind``, ``start`` and ``end``, sorted by start.

Positions are zero-based code point offsets, and the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    concat,
    element_at,
    format_string,
    get,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
)

from featuretide.functions.columns import record


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans,
        lambda span: format_string(
            "%s:%d:%d", span["kind"], span["start"], span["end"]
        ),
    )
    return array_join(entries, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlapping spans under the first one's kind.

    With starts and ends sorted separately, the unmasked text lies exactly between an end and the
    next start, so a single pass handles any nesting.
    """

    def build_masked_text(parts: Column) -> Column:
        characters = parts["characters"]
        ends = parts["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = get(ends, index)
            placeholder = format_string("[%s]", upper(span["kind"]))
            is_disjoint = span["start"] >= previous_end
            return when(
                is_disjoint,
                concat(slice_text(previous_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(ends, -1), size(characters))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    ends = array_prepend(sort_array(spans["end"]), 0)
    masked_text = _bind_once(
        record(characters=split(text, ""), ends=ends), build_masked_text
    )
    return when(size(spans) > 0, masked_text).otherwise(text)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``func`` references it for every element of an array."""
    return transform(array(value), func)[0]
