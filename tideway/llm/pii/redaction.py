"""Detect and redact PII spans in text.

Everything runs as a single projection with no Python UDFs or shuffles, so ids, duplicate rows and
empty tables need no special handling. Null or empty text has no spans and is left unchanged. Long
texts are scanned in full, in time that scales with text length and as O(n log n) in match count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    element_at,
    format_string,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tideway.llm.core.expressions import let, prefix_scan
from tideway.llm.pii.matching import find_matches
from tideway.llm.pii.model import SpanModel
from tideway.llm.pii.patterns import BASE_PATTERNS, CANDIDATE_PATTERNS

# Seeking to an offset in UTF-8 requires a scan from the start, so split texts into pages first.
_PAGE_SIZE = 512


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``: structs of ``kind``, ``start``, ``stop``, ``probability`` and ``base``.

    Offsets are zero-based code points, and ``stop`` is exclusive. Every valid match of a base
    pattern is a span with probability 1. Candidates accepted by the model are added unless they
    are nested in another span; if two have the same offsets, the more probable one is kept. Spans
    are sorted by ``start``.
    """
    return docs.withColumn("spans", _detect_spans(coalesce("text", lit("")), model))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Spans are detected as in ``find_personal_data``. Overlapping spans are merged into one
    placeholder that uses the kind of the first.
    """
    text = col("text")

    def redact_spans(spans: Column) -> Column:
        return when(size(spans) > 0, _replace(text, spans)).otherwise(text)

    return docs.withColumn("text", let(_detect_spans(text, model), redact_spans))


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def is_valid(match: Column) -> Column:
        checks = (
            when(match["kind"] == pattern.kind, validator(match["value"]))
            for pattern, validator in BASE_PATTERNS.items()
        )
        return coalesce(*checks)

    def meets_threshold(span: Column) -> Column:
        return span["probability"] >= model.threshold(span["kind"])

    def build_span(match: Column, probability: Column, is_base: bool) -> Column:
        fields = (match[name].alias(name) for name in ("kind", "start", "stop"))
        return struct(
            *fields, probability.alias("probability"), lit(is_base).alias("base")
        )

    valid_matches = F.filter(find_matches(text, BASE_PATTERNS), is_valid)
    candidates = find_matches(text, CANDIDATE_PATTERNS)
    base_spans = transform(
        valid_matches, lambda match: build_span(match, lit(1.0), True)
    )
    scored_spans = transform(
        candidates, lambda match: build_span(match, model.probability(match), False)
    )
    return let(
        _sort_outermost_first(
            concat(base_spans, F.filter(scored_spans, meets_threshold))
        ),
        _drop_nested_spans,
    )


def _sort_outermost_first(spans: Column) -> Column:
    keyed_spans = transform(
        spans,
        lambda s: struct(
            s["start"], -s["stop"], ~s["base"], -s["probability"], s.alias("span")
        ),
    )
    return sort_array(keyed_spans)["span"]


def _running_max_stop(spans: Column) -> Column:
    """Return the maximum ``stop`` seen before each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["stop"], 0), greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_stops: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["base"] | (span["stop"] > max_stops[i])
        )

    return let(_running_max_stop(spans), filter_spans)


def _replace(text: Column, spans: Column) -> Column:
    def build_redacted_text(pages: Column, max_stops: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            start = max_stops[i]
            length = span["start"] - max_stops[i]
            gap_pages = F.slice(
                pages,
                (start / _PAGE_SIZE).cast("int") + 1,
                (length / _PAGE_SIZE).cast("int") + 2,
            )
            gap = substring(array_join(gap_pages, ""), start % _PAGE_SIZE + 1, length)
            return when(length >= 0, concat(gap, format_string("<%S>", span["kind"])))

        trailing_text = substr(text, element_at(max_stops, -1) + 1)
        return concat(array_join(transform(spans, render_segment), ""), trailing_text)

    pages_expr = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
    return let(
        pages_expr,
        lambda pages: let(
            _running_max_stop(spans),
            lambda max_stops: build_redacted_text(pages, max_stops),
        ),
    )
