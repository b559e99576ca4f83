"""Column expressions that operate on arrays within a row."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    from_json,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def nested_literal(value: object, schema: str) -> Column:
    """Encode nested lists and dicts as a single literal, regardless of their size."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it runs per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n); repeated appending would be O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def build_steps(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(values, lambda array: aggregate(build_steps(array), array, scan_step))


def covered_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping [``start``, ``stop``) spans."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["stop"] - span["start"])
