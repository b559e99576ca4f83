"""Approximate aggregates whose size is bounded regardless of cardinality."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, hll_sketch_agg, lit, xxhash64

# 2**14 registers: at most 16 KB, and a standard error of 0.8%.
_HLL_BITS = 14
# The error of a frequent-items sketch with m counters is at most this factor times total / m.
_FREQUENT_ITEMS_ERROR = 3.5


def distinct_sketch(col: Column | str) -> Column:
    """Aggregate the distinct values into a HyperLogLog sketch. Values must not be null.

    Values are hashed first because the sketch would ignore empty strings.
    """
    return hll_sketch_agg(xxhash64(col), _HLL_BITS)


def frequent_items(col: Column | str, k: int, error: float) -> Column:
    """Aggregate the ``k`` most frequent values into an array of ``item`` and ``count`` structs.

    Each count is accurate to within ``error`` times the number of rows.
    """
    max_items_tracked = max(k, math.ceil(_FREQUENT_ITEMS_ERROR / error))
    return call_function("approx_top_k", col, lit(k), lit(max_items_tracked))
