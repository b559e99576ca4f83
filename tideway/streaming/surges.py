"""Streaming alerts for periods in which a key's traffic spikes above its recent baseline."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tideway.functions.clock import HOUR, time_bucket_index, slot_start
from tideway.streaming.job import Job, Trigger
from tideway.streaming.sinks import start_foreach_batch
from tideway.streaming.tables import PartitionedTable, make_sum_merge, cached


@dataclass(frozen=True)
class SurgeRule:
    """Thresholds for surge detection.

    A key surges when its row count in a ``period`` is at least ``min_count`` and exceeds ``factor``
    times its total count over the previous ``lookback`` periods.
    """

    period: timedelta
    lookback: int
    min_count: int
    factor: float


def start_surge_alerts(
    df: DataFrame,
    time_col: str,
    key_col: str,
    rule: SurgeRule,
    folder: str,
    trigger: Trigger,
) -> Job:
    """Maintain one row per surge: ``period_start``, key, ``count`` and ``previous_count``.

    Each batch merges its per-period counts into a table, so the query is stateless and never drops
    late rows. An alert is written as soon as a surge is detected, and is updated or retracted if
    later rows change the counts. The first ``lookback`` periods have an incomplete baseline, so
    their alerts are filtered out on read. Rows with a null key never raise alerts, but are used to
    determine the stream's first period.
    """
    spark = df.sparkSession
    group_cols = ["period_start", key_col]
    periods_df = df.dropna(subset=time_col).select(
        slot_start(time_col, rule.period).alias(group_cols[0]), key_col
    )
    partition_expr = time_bucket_index(
        "period_start", max(HOUR, rule.lookback * rule.period)
    )
    schema = f"{periods_df.schema.toDDL()}, count bigint"
    counts_table = PartitionedTable(spark, f"{folder}/counts", schema, partition_expr)
    alerts_table = PartitionedTable(
        spark, f"{folder}/data", f"{schema}, previous_count bigint", partition_expr
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.groupBy(*group_cols).count()) as batch_counts_df:
            updated_partitions = counts_table.sections_of(batch_counts_df)
            counts_table.merge(batch_counts_df, batch_id, make_sum_merge(group_cols))
        affected_partitions = updated_partitions | {p + 1 for p in updated_partitions}
        surges_df = _detect_surges(
            counts_table.read(
                affected_partitions | {p - 1 for p in updated_partitions}
            ),
            key_col,
            rule,
        )
        alerts_table.replace(
            surges_df.filter(partition_expr.isin(affected_partitions)),
            batch_id,
            affected_partitions,
        )

    def read_alerts() -> DataFrame:
        period_idx = time_bucket_index("period_start", rule.period)
        first_period_idx = (
            counts_table.read(counts_table.sections[:1]).agg(F.min(period_idx)).scalar()
        )
        return alerts_table.read().filter(
            period_idx >= first_period_idx + rule.lookback
        )

    return Job(
        [start_foreach_batch(periods_df, process_batch, folder, trigger)], read_alerts
    )


def _detect_surges(counts_df: DataFrame, key_col: str, rule: SurgeRule) -> DataFrame:
    window_spec = Window.partitionBy(key_col).orderBy(
        time_bucket_index("period_start", rule.period)
    )
    lookback_count = F.sum("count").over(window_spec.rangeBetween(-rule.lookback, -1))
    count = col("count")
    return (
        counts_df.filter(col(key_col).isNotNull())
        .withColumn("previous_count", coalesce(lookback_count, lit(0)))
        .filter(
            (count >= rule.min_count) & (count > rule.factor * col("previous_count"))
        )
    )
