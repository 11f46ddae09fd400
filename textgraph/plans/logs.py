"""Named queries over the ``log_lines`` table (``log_id, host, logged_at, received_at, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgraph.operators import log_times, logs, words
from textgraph.plans.sql_common import MESSAGE_SQL, TAB_SQL, count_words_sql, top_k_sql
from textgraph.sources.tables import read_table, write_quarantine

# Messages of lines starting with this prefix are searched for this substring.
PREFIX = "I"
NEEDLE = "Spark"


def _logs(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines", columns or None)


def extract_messages(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """``log_id, message`` of every I-prefixed line with a message field; the others go to the quarantine."""
    extracted = logs.extract_messages(_logs(spark, tables_dir, "log_id", "line"), PREFIX)
    write_quarantine(extracted.quarantine, quarantine_path, "log-lines")
    return extracted.messages


def count_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of extracted messages containing ``Spark``."""
    messages = logs.extract_messages(_logs(spark, tables_dir, "log_id", "line"), PREFIX, keep=()).messages
    return logs.count_matches(messages, NEEDLE)


def log_message_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word in the message fields of all lines."""
    tokens = logs.message_words(_logs(spark, tables_dir, "line"))
    return tokens.groupBy("word").count().withColumnRenamed("count", "n")


def log_top_message_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent message words."""
    return words.top_words(log_message_word_count(spark, tables_dir), k)


def log_matches_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: selected lines, those with a message, and messages containing ``Spark``."""
    counts = logs.match_counts(_logs(spark, tables_dir, "host", "line"), PREFIX, NEEDLE, by=["host"])
    return counts.select("host", "n_selected", "n_messages", "n_matches")


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per leading field (the text before the first tab)."""
    return logs.level_counts(_logs(spark, tables_dir, "line"))


def log_error_codes(
    spark: SparkSession, tables_dir: str, prefix: str = "ERROR", separator: str = "\t", field: int = 2
) -> DataFrame:
    """Lines starting with a prefix per code, the field that a separator and a number (from 0) name."""
    return logs.field_counts(_logs(spark, tables_dir, "line"), prefix, field, separator, "code")


def log_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of each kind, where those that differ only in words with digits are of one kind."""
    return logs.message_patterns(_logs(spark, tables_dir, "line"))


def log_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record identity, re-deliveries removed."""
    return logs.distinct_records(_logs(spark, tables_dir))


def log_last_error_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every record, the latest earlier error of its host, which may explain it."""
    return log_times.last_errors(_logs(spark, tables_dir, "log_id", "host", "logged_at", "line"))


def log_sessions_job(spark: SparkSession, tables_dir: str, pause: str = log_times.PAUSE) -> DataFrame:
    """The sessions of activity of every host, parted by pauses of half an hour or more."""
    return log_times.log_sessions(_logs(spark, tables_dir, "host", "logged_at"), pause)


def log_volume_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines by host, level and hour, with all subtotals and the grand total."""
    return log_times.log_volumes(_logs(spark, tables_dir, "host", "logged_at", "line"))


# -- expected-result SQL -----------------------------------------------------------------------

SELECTED_SQL = "starts_with(line, 'I')"
HAS_TAB_SQL = f"strpos(line, {TAB_SQL}) > 0"

I_MESSAGES_SQL = f"SELECT log_id, {MESSAGE_SQL} AS message FROM log_lines WHERE {SELECTED_SQL} AND {HAS_TAB_SQL}"

SPARK_MESSAGE_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM ({I_MESSAGES_SQL}) WHERE contains(message, 'Spark')"

MESSAGE_WORD_COUNT_SQL = count_words_sql(
    f"SELECT unnest(string_split({MESSAGE_SQL}, ' ')) AS word FROM log_lines WHERE {HAS_TAB_SQL}"
)

TOP_10_MESSAGE_WORDS_SQL = top_k_sql(MESSAGE_WORD_COUNT_SQL, 10)

MATCHES_PER_HOST_SQL = f"""
SELECT host, count(*)::BIGINT AS n_selected,
       count_if({HAS_TAB_SQL})::BIGINT AS n_messages,
       count_if({HAS_TAB_SQL} AND contains({MESSAGE_SQL}, 'Spark'))::BIGINT AS n_matches
FROM log_lines WHERE {SELECTED_SQL} GROUP BY host
"""

LEVEL_COUNTS_SQL = f"""
SELECT CASE WHEN {HAS_TAB_SQL} THEN split_part(line, {TAB_SQL}, 1) END AS level, count(*)::BIGINT AS n
FROM log_lines GROUP BY 1
"""

ERROR_CODE_COUNTS_SQL = f"""
SELECT string_split(line, {TAB_SQL})[3] AS code, count(*)::BIGINT AS n
FROM log_lines WHERE starts_with(line, 'ERROR') GROUP BY 1
"""

MESSAGE_PATTERN_COUNTS_SQL = f"""
SELECT array_to_string(list_transform(string_split(message, ' '),
                                      lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '#' ELSE w END), ' ') AS pattern,
       count(*)::BIGINT AS n
FROM (SELECT {MESSAGE_SQL} AS message FROM log_lines) WHERE message IS NOT NULL GROUP BY 1
"""

DISTINCT_RECORDS_SQL = "SELECT DISTINCT ON (log_id) log_id, host, logged_at, received_at, line FROM log_lines"

MESSAGE_SEARCH_COUNTS_SQL = f"""
SELECT count(*)::BIGINT AS n_selected,
       count_if(NOT {HAS_TAB_SQL})::BIGINT AS n_quarantined,
       count_if({HAS_TAB_SQL})::BIGINT AS n_messages,
       count_if({HAS_TAB_SQL} AND contains({MESSAGE_SQL}, 'Spark'))::BIGINT AS n_matches
FROM log_lines WHERE {SELECTED_SQL}
"""

LEVEL_SQL = f"CASE WHEN {HAS_TAB_SQL} THEN split_part(line, {TAB_SQL}, 1) END"

LAST_ERRORS_SQL = f"""
WITH errors AS (
  SELECT host, logged_at, max(log_id) AS id FROM log_lines
  WHERE {LEVEL_SQL} = 'ERROR' AND host IS NOT NULL AND logged_at IS NOT NULL GROUP BY ALL
)
SELECT r.log_id, e.id AS error_id, e.logged_at AS error_at
FROM ({DISTINCT_RECORDS_SQL}) AS r ASOF LEFT JOIN errors AS e ON r.host = e.host AND r.logged_at > e.logged_at
"""

LOG_SESSIONS_SQL = """
WITH marked AS (
  SELECT host, logged_at,
         coalesce(logged_at >= lag(logged_at) OVER (PARTITION BY host ORDER BY logged_at) + INTERVAL 30 MINUTE, true) AS begins
  FROM log_lines WHERE host IS NOT NULL AND logged_at IS NOT NULL
), numbered AS (
  SELECT host, logged_at, count_if(begins) OVER (PARTITION BY host ORDER BY logged_at) AS session FROM marked
)
SELECT host, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*)::BIGINT AS n
FROM numbered GROUP BY host, session
"""

LOG_VOLUMES_SQL = f"""
SELECT host, level, hour, grouping(host) = 1 AS all_hosts, grouping(level) = 1 AS all_levels, grouping(hour) = 1 AS all_hours,
       count(*)::BIGINT AS n
FROM (SELECT host, {LEVEL_SQL} AS level, date_trunc('hour', logged_at) AS hour FROM log_lines) GROUP BY CUBE (host, level, hour)
"""
