import pytest
from pyspark.errors import PySparkException

from textgraph.operators import logs

# Made-up log lines for the tests.
LINES = ["INFO\tdisk full\tn7", "INFO\tok\tdisk", "WARN\tdisk slow", "Idle\tDisk idle", "no tab", "info\tdisk lower", "It has no tab", ""]


def logs_df(spark, lines):
    return spark.createDataFrame([(i, "h", line) for i, line in enumerate(lines)], "log_id long, host string, line string")


def test_messages_of_i_prefixed_lines_and_quarantine(spark):
    extracted = logs.extract_messages(logs_df(spark, LINES), "I")
    assert sorted(r["message"] for r in extracted.messages.collect()) == ["Disk idle", "disk full", "ok"]
    assert [r["line"] for r in extracted.quarantine.collect()] == ["It has no tab"]


def test_count_matches_counts_messages_not_occurrences(spark):
    messages = spark.createDataFrame([("disk disk",), ("Disk",), ("a disk",)], "message string")
    assert logs.count_matches(messages, "disk").first()["n"] == 2


def test_strict_mode_fails_on_a_line_without_a_message(spark):
    extracted = logs.extract_messages(logs_df(spark, LINES), "I", strict=True)
    with pytest.raises(PySparkException):
        extracted.messages.collect()


def test_match_counts_per_host(spark):
    row = logs.match_counts(logs_df(spark, LINES), "I", "disk").first()
    assert (row["n_selected"], row["n_quarantined"], row["n_messages"], row["n_matches"]) == (4, 1, 3, 1)


def test_level_counts_null_level_for_lines_without_tab(spark):
    got = {r["level"]: r["n"] for r in logs.level_counts(logs_df(spark, LINES)).collect()}
    assert got == {"INFO": 2, "WARN": 1, "Idle": 1, "info": 1, None: 3}


def test_message_words_skip_later_fields(spark):
    words = sorted(r["word"] for r in logs.message_words(logs_df(spark, ["A\tx y\tz w", "B\t", "C"])).collect())
    assert words == ["", "x", "y"]


def test_distinct_records_keeps_one_copy(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "log_id long, line string")
    assert sorted(tuple(r) for r in logs.distinct_records(df).collect()) == [(1, "a"), (2, None)]
