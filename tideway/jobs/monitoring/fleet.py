"""Metrics derived from the progress reports of a fleet of streaming queries.

Each function takes a DataFrame with the ``schemas.PROGRESS_REPORTS`` schema, such as one written by
a ``ProgressRecorder``. Duplicate reports are counted once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tideway.functions.clock import HOUR, time_bucket_index
from tideway.operators.quantiles import median, with_ranks
from tideway.operators.sequences import Sequences
from tideway.streaming.job import TRIGGER_INTERVAL

PHASES = ("get_offset", "wal_commit", "get_batch", "query_planning", "add_batch")

_MILLISECOND = timedelta(milliseconds=1)


def summarize_runs(
    reports: DataFrame, interval: timedelta = TRIGGER_INTERVAL
) -> DataFrame:
    """Summarize each run's batch count, durations, throughput and trigger interval ``overruns``."""
    histogram = (
        _deduplicate_reports(reports, "num_input_rows", _batch_duration_ms())
        .groupBy("run_id", "batch_ms")
        .agg(
            count("*").alias("reports"),
            count("batch_ms").alias("batches"),
            F.sum(expr("IF(batch_ms IS NULL, 0, num_input_rows)")).alias("input_rows"),
        )
    )
    batches = col("batches")
    batch_ms = col("batch_ms")
    is_overrun = batch_ms > interval / _MILLISECOND
    total_ms = F.sum(batches * batch_ms)
    return (
        with_ranks(histogram, ["run_id"], "batch_ms", "batches")
        .groupBy("run_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("reports", "batches", "input_rows")),
            F.sum(when(is_overrun, batches).otherwise(0)).alias("overruns"),
            median("batch_ms").alias("median_ms"),
            F.max(batch_ms).alias("max_ms"),
            when(total_ms > 0, 1000.0 * F.sum("input_rows") / total_ms).alias(
                "rows_per_second"
            ),
        )
    )


def summarize_phase_durations(reports: DataFrame) -> DataFrame:
    """Return ``total_ms``, ``max_ms`` and ``share`` of total time per query and batch ``phase``.

    This shows whether a query needs more executors ("add_batch") or is dominated by fixed overhead.
    An unreported phase counts as zero, and "other" is the time not attributed to any phase.
    """
    durations = {phase: zeroifnull(col("duration_ms")[phase]) for phase in PHASES}
    durations["other"] = col("batch_ms") - sum(durations.values())
    per_phase = (
        struct(
            lit(phase).alias("phase"),
            F.sum(ms).alias("total_ms"),
            F.max(ms).alias("max_ms"),
            try_divide(F.sum(ms), F.sum("batch_ms")).alias("share"),
        )
        for phase, ms in durations.items()
    )
    return (
        _deduplicate_reports(reports, "query_id", "duration_ms", _batch_duration_ms())
        .dropna(subset="batch_ms")
        .groupBy("query_id")
        .agg(array(*per_phase).alias("phases"))
        .select("query_id", inline("phases"))
    )


def find_watermark_stalls(reports: DataFrame, min_reports: int = 4) -> DataFrame:
    """Find periods in which a run's watermark is unchanged for at least ``min_reports`` reports."""
    watermark = col("event_time.watermark_time").alias("watermark")
    watermarks = _deduplicate_reports(reports, "num_input_rows", watermark).dropna(
        subset="watermark"
    )
    streaks = _order_by_trigger_time("run_id").runs(
        watermarks, "watermark", input_rows="num_input_rows"
    )
    return streaks.filter(col("length") >= min_reports).select(
        "run_id",
        col("first").alias("first_trigger"),
        col("last").alias("last_trigger"),
        "watermark",
        col("length").alias("reports"),
        "input_rows",
    )


def find_offset_discontinuities(reports: DataFrame) -> DataFrame:
    """Find reports where a source's start offset differs from its previous end offset.

    A forward jump is labelled "gap" and a backward jump "replay".
    """
    source_offsets = _deduplicate_reports(
        _explode_with_position(reports, "sources", "source_no"),
        "query_id",
        "source_no",
        "entry.start_offset",
        "entry.end_offset",
    )
    by_source = Sequences(
        ["query_id", "source_no"],
        ["trigger_time", "run_id"],
        time_bucket_index("trigger_time", HOUR),
    )
    offset_delta = col("start_offset") - col("previous.end_offset")
    return (
        by_source.with_previous(source_offsets, "end_offset")
        .filter(offset_delta != 0)
        .select(
            "query_id",
            "run_id",
            "trigger_time",
            "source_no",
            when(offset_delta > 0, "gap").otherwise("replay").alias("kind"),
            F.abs(offset_delta).alias("offsets"),
            (col("run_id") != col("previous.run_id")).alias("after_restart"),
        )
    )


def summarize_state_growth(reports: DataFrame) -> DataFrame:
    """Summarize state size per run and stateful operator; ``only_grows`` flags monotonic growth."""
    state_metrics = _deduplicate_reports(
        _explode_with_position(reports, "state_operators", "operator_no"),
        "operator_no",
        col("entry.num_rows_total").alias("rows"),
        "entry.memory_used_bytes",
    ).dropna(subset="rows")
    first_rows = min_by("rows", "trigger_time")
    last_rows = max_by("rows", "trigger_time")
    is_non_decreasing = count_if(col("rows") < col("previous.rows")) == 0
    return (
        _order_by_trigger_time("run_id", "operator_no")
        .with_previous(state_metrics, "rows")
        .groupBy("run_id", "operator_no")
        .agg(
            count("*").alias("reports"),
            first_rows.alias("first_rows"),
            last_rows.alias("last_rows"),
            F.max("rows").alias("peak_rows"),
            F.max("memory_used_bytes").alias("peak_bytes"),
            ((last_rows > first_rows) & is_non_decreasing).alias("only_grows"),
        )
    )


def fit_batch_costs(
    reports: DataFrame, interval: timedelta = TRIGGER_INTERVAL
) -> DataFrame:
    """Fit a least-squares regression of batch duration on input rows for each query.

    ``capacity_rows`` is the input size at which a batch would take the whole ``interval``. Sums use
    exact decimals, so rounding can't turn a zero slope into a tiny one with a huge capacity.
    """
    x = col("num_input_rows").cast("decimal(19)")
    y = col("batch_ms").cast("decimal(19)")
    n = count("*")
    stats = (
        _deduplicate_reports(
            reports, "query_id", "num_input_rows", _batch_duration_ms()
        )
        .dropna(subset="batch_ms")
        .groupBy("query_id")
        .agg(
            n.alias("batches"),
            (F.sum(x).cast("double") / n).alias("mean_rows"),
            (F.sum(y).cast("double") / n).alias("mean_ms"),
            (n * F.sum(x * x) - F.sum(x) * F.sum(x)).cast("double").alias("variation"),
            (n * F.sum(x * y) - F.sum(x) * F.sum(y))
            .cast("double")
            .alias("covariation"),
        )
    )
    slope = col("covariation") / col("variation")
    intercept = col("mean_ms") - slope * col("mean_rows")
    return stats.filter("variation > 0").select(
        "query_id",
        "batches",
        intercept.alias("fixed_ms"),
        slope.alias("ms_per_row"),
        when(slope > 0, (interval / _MILLISECOND - intercept) / slope).alias(
            "capacity_rows"
        ),
    )


def _deduplicate_reports(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Select and deduplicate the report key and ``columns``, so no others are read or shuffled."""
    return reports.select("run_id", "trigger_time", *columns).distinct()


def _batch_duration_ms() -> Column:
    """Return the batch duration, or null for a trigger with no input."""
    duration = col("duration_ms.trigger_execution")
    return when(col("num_input_rows") > 0, duration).alias("batch_ms")


def _explode_with_position(
    reports: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    """Explode an array into one row per ``entry``, with its 1-based position."""
    exploded_df = reports.select(
        "*", posexplode(array_col).alias(position_col, "entry")
    )
    return exploded_df.withColumn(position_col, col(position_col) + 1)


def _order_by_trigger_time(*keys: str) -> Sequences:
    return Sequences(keys, ["trigger_time"], time_bucket_index("trigger_time", HOUR))
