"""Sessions and incident pairs on small made-up rows."""

import datetime
import random

from textgraph.operators.log_times import log_sessions
from textgraph.operators.social import nearby_incidents
from textgraph.streaming.jobs import join_sessions

START = datetime.datetime(2026, 3, 1, 23, 10)


def test_batches_in_any_order_give_the_same_sessions(spark):
    source = random.Random(2)
    minutes = [0, 30, 59, 89, 118, 200, 200] + [source.randrange(3000) for _ in range(80)]
    rows = [(source.choice("ab") if i > 6 else "c", START + datetime.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows += [(None, START), ("a", None)]
    logs = spark.createDataFrame([(i % 3, *row) for i, row in enumerate(rows)], "part int, host string, logged_at timestamp_ntz")
    whole = sorted(map(tuple, log_sessions(logs).collect()))
    assert [row[3] for row in whole if row[0] == "c"] == [1, 2, 2, 2]
    assert sum(row[3] for row in whole) == len(minutes)
    merge = join_sessions("30 MINUTES")
    parts = [log_sessions(logs.where(f"part = {part}")) for part in (2, 0, 1)]
    assert sorted(map(tuple, merge(merge(parts[0], parts[1]), parts[2]).collect())) == whole


def test_incidents_near_each_other(spark):
    source = random.Random(4)
    rows = [(i, source.choice("XY"), datetime.date(1969, 11, 1) + datetime.timedelta(days=source.randrange(200))) for i in range(60)]
    rows += [(60, "X", None), (61, None, rows[0][2])]
    found = nearby_incidents(spark.createDataFrame(rows, "line_id long, city string, incident_date date"), 30).collect()
    pairs = [(a, b) for a in rows[:60] for b in rows[:60] if a[0] < b[0] and a[1] == b[1] and abs((a[2] - b[2]).days) <= 30]
    assert sorted(map(tuple, found)) == sorted((a[0], b[0], a[1], abs((a[2] - b[2]).days)) for a, b in pairs)
