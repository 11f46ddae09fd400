"""Errors that a later record of the same host recovers. All log records here are made up."""

import random
from datetime import datetime, timedelta

from textgraph.streaming.jobs import ErrorRecoveries, read_error_recoveries

SCHEMA = "log_id long, host string, logged_at timestamp_ntz, received_at timestamp_ntz, line string"
HOUR = timedelta(hours=1)


def expected(rows):
    valid = [r for r in rows if r[1] is not None and r[2] is not None and r[3] - timedelta(days=4) <= r[2] <= r[3]]
    found = {}
    for id, host, at, _, line in valid:
        later = [r[2] for r in valid if line.startswith("ERROR\t") and r[4].startswith("INFO\t") and r[1] == host and at < r[2] <= at + HOUR]
        if later:
            found[id] = (id, host, at, min(later))
    return sorted(found.values())


def stored(spark, path):
    return sorted(tuple(row) for row in read_error_recoveries(spark, path).collect())


def test_batches_in_any_cut_give_what_a_search_over_all_records_gives(spark, workdir):
    pick, start = random.Random(3), datetime(2026, 3, 1)
    rows = []
    for id in range(720):
        received = start + timedelta(minutes=15 * id)
        delay = timedelta(minutes=pick.choice([0, 10, 30, 60, 300, 60 * 24 * 3, 60 * 24 * 4, 60 * 24 * 4 + 10, -10]))
        line = pick.choice(["ERROR\tx", "INFO\ty", "INFO\ty", "WARN\tz", "ERROR", "INFOX\t"])
        rows.append((id, pick.choice(["a", "a", "b", None]), received - delay if id % 17 else None, received, line))
    rows += rows[50:60]  # delivered twice
    rows.sort(key=lambda row: row[3])
    sink = ErrorRecoveries(f"{workdir}/found", 4)
    for epoch, (first, last) in enumerate([(0, 300), (300, 300), (300, 301), (301, 600), (600, 730)]):
        batch = spark.createDataFrame(rows[first:last], SCHEMA)
        sink(batch, epoch)
        if epoch == 3:  # a batch is given again after a restart
            sink = ErrorRecoveries(f"{workdir}/found", 4)
            sink(batch, epoch)
    want = expected(rows)
    assert len(want) > 10
    assert stored(spark, f"{workdir}/found") == want


def test_an_hour_later_counts_and_the_same_moment_does_not(spark, workdir):
    at = datetime(2026, 3, 1, 23, 59, 59, 999999)
    rows = [
        (1, "a", at, at, "ERROR\t"), (2, "a", at, at, "INFO\t"), (3, "b", at, at, "ERROR\t"),
        (4, "a", at + HOUR, at + HOUR, "INFO\t"), (5, "b", at + HOUR + timedelta(microseconds=1), at + 2 * HOUR, "INFO\t"),
    ]
    sink = ErrorRecoveries(f"{workdir}/found", 4)
    sink(spark.createDataFrame(rows[:3], SCHEMA), 0)
    sink(spark.createDataFrame(rows[3:], SCHEMA), 1)
    assert stored(spark, f"{workdir}/found") == [(1, "a", at, at + HOUR)]
