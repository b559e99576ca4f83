"""Find regex matches in text, along with their offsets and surrounding context."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    flatten,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    struct,
    transform,
    when,
)

from tideway.llm.core.expressions import let, prefix_scan
from tideway.llm.pii.patterns import Pattern

_BEFORE, _AFTER = 32, 16


def find_matches(text: Column, patterns: Iterable[Pattern]) -> Column:
    """Return the leftmost non-overlapping matches of each pattern.

    Each match has a ``kind``, ``start`` and ``stop`` offsets in code points, a ``value``, and the
    context ``before`` and ``after`` it, truncated at adjacent matches of the same pattern.
    """

    def split_by_each_pattern(has_digit: Column) -> Column:
        return array(
            *(_split_on_matches(text, pattern, has_digit) for pattern in patterns)
        )

    splits = F.filter(let(text.rlike(r"\d"), split_by_each_pattern), isnotnull)
    return flatten(transform(splits, _locate_matches))


def _split_on_matches(text: Column, pattern: Pattern, has_digit: Column) -> Column:
    """Split text into matches and the gaps around them, or return null if nothing matches."""

    def attach_gaps(values: Column) -> Column:
        gaps = F.split(text, pattern.regex).alias("gaps")
        split = struct(lit(pattern.kind).alias("kind"), values.alias("values"), gaps)
        return when(size(values) > 0, split)

    passes_prefilter = reduce(
        operator.or_, [*map(text.contains, pattern.clues)] or [has_digit]
    )
    return when(
        passes_prefilter,
        let(regexp_extract_all(text, lit(pattern.regex), 0), attach_gaps),
    )


def _locate_matches(cut: Column) -> Column:
    """Derive all match offsets from match and gap lengths, as Spark has no built-in for this."""
    values, gaps = cut["values"], cut["gaps"]

    def build_match(stop: Column, i: Column) -> Column:
        return struct(
            cut["kind"].alias("kind"),
            (stop - length(values[i])).alias("start"),
            stop.alias("stop"),
            values[i].alias("value"),
            right(gaps[i], lit(_BEFORE)).alias("before"),
            left(gaps[i + 1], lit(_AFTER)).alias("after"),
        )

    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )
    return transform(prefix_scan(segment_lengths, operator.add), build_match)
