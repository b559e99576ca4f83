"""Deterministic hash-based sampling, independent of batching, row order and retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_NUM_HASH_BUCKETS = 1_000_000


def is_sampled(fraction: float, *key_cols: Column | str) -> Column:
    """Return a predicate that is true for about ``fraction`` of the values of ``key_cols``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share to sample must be between 0 and 1, not {fraction}")
    return pmod(xxhash64(*key_cols), lit(_NUM_HASH_BUCKETS)) < round(
        fraction * _NUM_HASH_BUCKETS
    )
