"""A streaming leaderboard of the most frequent keys in each window."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tideway.functions.clock import HOUR, time_bucket_index
from tideway.streaming.job import Job, Trigger
from tideway.streaming.sinks import upsert_to_table
from tideway.streaming.tables import upsert


def start_leaderboard(
    counts_df: DataFrame,
    key_col: str,
    top_n: int,
    folder: str,
    trigger: Trigger,
    section: timedelta = HOUR,
) -> Job:
    """Maintain each window's ``top_n`` keys as ``window_start``, ``place``, key and ``count``.

    Ties are broken by ascending key, nulls first. Counts only increase, so the new top N always
    comes from the previous top N and the updated counts, and only the top N needs to be stored.
    Spark limits each task to ``top_n`` rows per window before the shuffle for ranking.
    """
    rank_window = Window.partitionBy("window_start").orderBy(desc("count"), key_col)
    upsert_counts = upsert(["window_start", key_col])

    def rerank(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        ranked_df = upsert_counts(current_df, updates_df).withColumn(
            "place", row_number().over(rank_window)
        )
        return ranked_df.filter(col("place") <= top_n)

    unranked_df = counts_df.select(
        "window_start", lit(None).cast("int").alias("place"), key_col, "count"
    )
    return upsert_to_table(
        unranked_df,
        folder,
        trigger,
        combine=rerank,
        section=time_bucket_index("window_start", section),
    )
