"""Deduplication for streams with at-least-once delivery."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame

from tideway.operators.windows import with_watermark


def deduplicate(
    df: DataFrame,
    time_col: str,
    watermark: timedelta | None,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Drop duplicate rows within and across batches.

    Rows are compared on ``time_col`` and ``id_cols`` if ``id_cols`` is given, otherwise on all
    columns. A stream keeps these keys in state until the watermark on ``time_col`` passes them,
    and drops any rows that arrive later.
    """
    dedup_cols = [time_col, *id_cols] if id_cols else df.columns
    if not df.isStreaming:
        return df.dropDuplicates(dedup_cols)

    # On a stream, Spark shuffles before deduplicating, so a burst of duplicates would land in one
    # task. Map-side deduplication first reduces them to one copy per Arrow batch.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    locally_deduped_df = df.mapInArrow(deduplicate_batches, df.schema.toNullable())
    return with_watermark(locally_deduped_df, time_col, watermark).dropDuplicates(
        dedup_cols
    )
