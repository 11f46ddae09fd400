import os
import time

from pyspark.sql import functions as F

from textgraph.operators import words
from textgraph.sources.store import SnapshotTable
from textgraph.streaming import jobs
from textgraph.streaming.sinks import add_values, replace_rows
from textgraph.streaming.sources import file_stream


def test_snapshot_upsert_is_idempotent(spark, workdir):
    table = SnapshotTable(spark, f"{workdir}/counts")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n long")
    batch = spark.createDataFrame([("b", 3), ("c", 1)], "word string, n long")
    assert table.upsert(first, "one", words.add_counts)
    assert table.upsert(batch, "two", words.add_counts)
    assert not table.upsert(batch, "two", words.add_counts)
    assert {r["word"]: r["n"] for r in table.read().collect()} == {"a": 1, "b": 5, "c": 1}
    assert table.version() == 2


def test_merges_treat_null_keys_as_one_group(spark):
    stored = spark.createDataFrame([(None, 1), ("x", 2)], "level string, n long")
    batch = spark.createDataFrame([(None, 5)], "level string, n long")
    added = {r["level"]: r["n"] for r in add_values(["level"], ["n"])(stored, batch).collect()}
    replaced = {r["level"]: r["n"] for r in replace_rows(["level"])(stored, batch).collect()}
    assert added == {None: 6, "x": 2}
    assert replaced == {None: 5, "x": 2}


def _drop_file(spark, df, folder, index):
    """Write one Parquet file of ``df`` into ``folder`` with an increasing modification time."""
    staging = f"{folder}-staging-{index}"
    df.coalesce(1).write.parquet(staging)
    name = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"part-{index:05d}.parquet")
    os.replace(os.path.join(staging, name), target)
    stamp = time.time() - 1000 + index
    os.utime(target, (stamp, stamp))


def test_stream_word_count_survives_a_restart(spark, workdir):
    schema = "line_id long, text string"
    inbox = f"{workdir}/inbox"
    batches = [["a b", "a"], ["", "b b"], ["c"]]
    _drop_file(spark, spark.createDataFrame([(0, t) for t in batches[0]], schema), inbox, 0)
    lines = file_stream(spark, inbox, schema)
    jobs.start_word_count(lines, f"{workdir}/counts", f"{workdir}/ckpt", available_now=True).awaitTermination()
    for i, texts in enumerate(batches[1:], start=1):
        _drop_file(spark, spark.createDataFrame([(i, t) for t in texts], schema), inbox, i)
    # A second run with the same checkpoint takes only the files it has not seen.
    jobs.start_word_count(lines, f"{workdir}/counts", f"{workdir}/ckpt", available_now=True).awaitTermination()
    jobs.start_word_count(lines, f"{workdir}/counts", f"{workdir}/ckpt", available_now=True).awaitTermination()
    got = {r["word"]: r["n"] for r in SnapshotTable(spark, f"{workdir}/counts").read().collect()}
    assert got == {"a": 2, "b": 3, "": 1, "c": 1}


def test_stream_dedup_and_late_drop(spark, workdir):
    schema = "log_id long, host string, logged_at timestamp_ntz, received_at timestamp_ntz, line string"
    rows = spark.createDataFrame(
        [
            (1, "h", "2026-03-01 10:00:00", "2026-03-01 10:00:01", "INFO\ta"),
            (1, "h", "2026-03-01 10:00:00", "2026-03-01 10:00:01", "INFO\ta"),
            (2, "h", "2026-03-01 13:30:00", "2026-03-01 13:30:01", "WARN\tb"),
        ],
        "log_id long, host string, logged_at string, received_at string, line string",
    ).select(
        "log_id", "host", F.col("logged_at").cast("timestamp_ntz").alias("logged_at"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"), "line",
    )
    # Made-up late record: logged hours before the newest event time already seen.
    late = rows.limit(0).unionByName(
        spark.createDataFrame([(3, "h", "2026-03-01 10:30:00", "2026-03-01 13:31:00", "INFO\tc")],
                              "log_id long, host string, logged_at string, received_at string, line string").select(
            "log_id", "host", F.col("logged_at").cast("timestamp_ntz").alias("logged_at"),
            F.col("received_at").cast("timestamp_ntz").alias("received_at"), "line")
    )
    inbox = f"{workdir}/logs"
    _drop_file(spark, rows, inbox, 0)
    _drop_file(spark, late, inbox, 1)
    stream = file_stream(spark, inbox, schema)
    jobs.start_log_dedup(stream, f"{workdir}/records", f"{workdir}/ckpt-dedup", available_now=True).awaitTermination()
    assert sorted(r["log_id"] for r in jobs.read_unique_records(spark, f"{workdir}/records").collect()) == [1, 2, 3]
    # A record received hours before the newest one is new all the same, and its copy is not.
    old = rows.where("log_id = 1").withColumn("log_id", F.lit(4).cast("long"))
    _drop_file(spark, old, inbox, 2)
    jobs.start_log_dedup(stream, f"{workdir}/records", f"{workdir}/ckpt-dedup", available_now=True).awaitTermination()
    _drop_file(spark, old, inbox, 3)
    jobs.start_log_dedup(stream, f"{workdir}/records", f"{workdir}/ckpt-dedup", available_now=True).awaitTermination()
    assert sorted(r["log_id"] for r in jobs.read_unique_records(spark, f"{workdir}/records").collect()) == [1, 2, 3, 4]
    jobs.start_late_log_drop(stream, f"{workdir}/windows", f"{workdir}/ckpt-late", available_now=True).awaitTermination()
    got = {(str(r["window_start"]), r["level"]): r["n"] for r in SnapshotTable(spark, f"{workdir}/windows/counts").read().collect()}
    assert got == {("2026-03-01 10:00:00", "INFO"): 2, ("2026-03-01 13:00:00", "WARN"): 1}
    closed = {(str(r["window_start"]), r["level"]): r["n"] for r in SnapshotTable(spark, f"{workdir}/windows/closed").read().collect()}
    assert closed == {("2026-03-01 10:00:00", "INFO"): 2}


def test_stream_at_risk_counts_edges_flagged_after_they_arrived(spark, workdir):
    schema = "line_id long, line string"
    friends, incidents = f"{workdir}/friends", f"{workdir}/incidents"
    # Made-up names: a's friends arrive first, their incident records later.
    _drop_file(spark, spark.createDataFrame([(0, "a b"), (1, "a c"), (2, "d b")], schema), friends, 0)
    _drop_file(spark, spark.createDataFrame([(0, "x 1/1/2000 Town NULL")], schema), incidents, 0)
    friend_stream, incident_stream = file_stream(spark, friends, schema), file_stream(spark, incidents, schema)

    def run():
        jobs.start_at_risk(
            friend_stream, incident_stream, f"{workdir}/tables", f"{workdir}/ckpt", available_now=True
        ).awaitTermination()

    def at_risk():
        return sorted(r["id"] for r in SnapshotTable(spark, f"{workdir}/tables/at_risk").read().collect())

    run()
    assert at_risk() == []
    _drop_file(spark, spark.createDataFrame([(1, "b 2/2/2001 Town c theft")], schema), incidents, 1)
    run()
    assert at_risk() == ["a", "d"]
    _drop_file(spark, spark.createDataFrame([(3, "a e"), (4, "a f")], schema), friends, 1)
    run()
    assert at_risk() == ["d"]
    shares = {r["id"]: (r["degree"], r["flagged"]) for r in SnapshotTable(spark, f"{workdir}/tables/shares").read().collect()}
    assert shares == {"a": (4, 2), "d": (1, 1)}


def test_snapshot_table_keeps_only_recent_snapshots_it_wrote(spark, workdir):
    table = SnapshotTable(spark, f"{workdir}/counts", keep=2)
    for i in range(5):
        batch = spark.createDataFrame([("a", 1)], "word string, n long")
        table.upsert(batch, f"b{i}", words.add_counts)
    assert sorted(os.listdir(f"{workdir}/counts")) == ["v00000004", "v00000005"]
    assert table.read().first()["n"] == 5
    # A new table object (another run) never removes what the first one wrote.
    other = SnapshotTable(spark, f"{workdir}/counts", keep=1)
    other.upsert(spark.createDataFrame([("a", 1)], "word string, n long"), "b5", words.add_counts)
    assert sorted(os.listdir(f"{workdir}/counts")) == ["v00000004", "v00000005", "v00000006"]
