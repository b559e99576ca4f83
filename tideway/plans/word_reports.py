"""Word frequency, bigram, trend, vocabulary and topic reports for the text stream."""

from pyspark.sql import DataFrame, SparkSession

from tideway.jobs.words import counts, vocabulary
from tideway.jobs.words.topics import topic_shares
from tideway.plans.sql_parts import WORDS_CTE, slot, windowed
from tideway.session import new_run_folder
from tideway.sources.recorded import read_table, stream_table
from tideway.streaming.job import AVAILABLE_NOW


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent words per minute."""
    lines = stream_table(spark, data_dir, "text_lines")
    folder = new_run_folder(spark, "top-words")
    return counts.start_top_words(lines, folder, AVAILABLE_NOW).wait()


TOP_WORDS_SQL = f"""
WITH {WORDS_CTE},
counts AS (
    SELECT {slot("line_time", 60)} AS minute_start, word, count(*) AS count FROM words GROUP BY ALL
)
SELECT minute_start,
       (row_number() OVER (PARTITION BY minute_start ORDER BY count DESC, word))::INT AS place,
       word, count
FROM counts QUALIFY place <= 25
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose count more than tripled from the previous five-minute window."""
    lines = stream_table(spark, data_dir, "text_lines")
    folder = new_run_folder(spark, "trends")
    return counts.start_trending_words(lines, folder, AVAILABLE_NOW).wait()


TRENDING_WORDS_SQL = f"""
WITH {WORDS_CTE},
counts AS (
    SELECT {slot("line_time", 300)} AS window_start, word, count(*) AS count FROM words GROUP BY ALL
)
SELECT now.*, coalesce(earlier.count, 0) AS previous_count
FROM counts now LEFT JOIN counts earlier
  ON earlier.word = now.word AND earlier.window_start = now.window_start - INTERVAL 5 MINUTE
WHERE now.count >= 10 AND now.count > 3 * previous_count
  AND now.window_start > (SELECT min(line_time) FROM lines)
"""


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring bigrams per ten-minute window."""
    lines = stream_table(spark, data_dir, "text_lines")
    folder = new_run_folder(spark, "pairs")
    return counts.start_pair_counts(lines, folder, AVAILABLE_NOW).wait()


PAIR_COUNTS_SQL = f"""
WITH {WORDS_CTE}
SELECT {slot("line_time", 600)} AS window_start, first_word, second_word, count(*) AS count
FROM pairs GROUP BY ALL HAVING count(*) >= 2
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of new words and the cumulative vocabulary size per minute."""
    lines = stream_table(spark, data_dir, "text_lines")
    folder = new_run_folder(spark, "new-words")
    return vocabulary.start_vocabulary_growth(lines, folder, AVAILABLE_NOW).wait()


VOCABULARY_GROWTH_SQL = f"""
WITH {WORDS_CTE},
sightings AS (SELECT DISTINCT {slot("line_time", 60)} AS minute_start, word FROM words),
firsts AS (
    SELECT *, minute_start = min(minute_start) OVER (PARTITION BY word) AS is_new FROM sightings
),
counts AS (SELECT minute_start, count(*) FILTER (is_new) AS new_words FROM firsts GROUP BY ALL)
SELECT *, (sum(new_words) OVER (ORDER BY minute_start))::BIGINT AS known_words FROM counts
"""


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct word count per ten-minute sliding window."""
    lines = stream_table(spark, data_dir, "text_lines")
    folder = new_run_folder(spark, "vocabulary")
    return vocabulary.start_vocabulary_size(lines, folder, AVAILABLE_NOW).wait()


EXACT_VOCABULARY_SIZE_SQL = f"""
WITH {WORDS_CTE}
SELECT window_start, window_end, count(*) AS words, count(DISTINCT word) AS distinct_words
FROM {windowed("words", "line_time", 600, 300)} GROUP BY ALL
"""


def dominant_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find heavy hitters: words that make up at least 0.5% of an hour's total."""
    return vocabulary.find_heavy_hitters(read_table(spark, data_dir, "text_lines"))


HOURLY_WORD_COUNTS_SQL = f"""
WITH {WORDS_CTE},
counts AS (
    SELECT {slot("line_time", 3600)} AS hour_start, word, count(*) AS count FROM words GROUP BY ALL
)
SELECT hour_start, word, (sum(count) OVER (PARTITION BY hour_start))::BIGINT AS total_words, count
FROM counts
"""


def central_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by TextRank centrality in the graph of adjacent words."""
    return vocabulary.compute_textrank(read_table(spark, data_dir, "text_lines"))


NEIGHBOURING_WORDS_SQL = f"""
WITH {WORDS_CTE} SELECT DISTINCT first_word, second_word FROM pairs WHERE first_word <> second_word
"""


def themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each topic's words and share per five-minute window."""
    return topic_shares(read_table(spark, data_dir, "text_lines"))
