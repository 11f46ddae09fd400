"""Structured Streaming versions of the incremental jobs.

Every ``start_*`` function takes a streaming DataFrame with the columns of the
stored table it mirrors, the folders for its outputs and its checkpoint, and
returns the started ``StreamingQuery`` objects. Progress lives in the checkpoint
folder, so a stopped query restarted with the same folders neither loses nor
repeats rows: file sinks commit each batch once, and the ``foreachBatch`` sinks
merge each epoch into a snapshot table that ignores an epoch it already holds.

Counting jobs aggregate each micro-batch first and add the per-key totals to the
stored table, so no per-key state is kept in the state store and late rows are
simply counted where they belong. The late-row drop keeps its watermark in a table of
its own; only the duplicate filter keeps watermarked state in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textgraph.functions.fields import leading_field
from textgraph.operators import log_times, logs, social, words
from textgraph.operators.sampling import hit_rate, in_unit_circle
from textgraph.session import delete_path, list_children
from textgraph.sources import parsers
from textgraph.sources.store import SnapshotTable
from textgraph.streaming.sinks import UpsertSink, add_values, replace_all


def as_instant(column: str):
    """A TIMESTAMP_NTZ column as TIMESTAMP, which watermarks require.

    The conversion reads the local time in the session time zone; with the
    recommended UTC session it keeps the value unchanged.
    """
    return F.col(column).cast("timestamp")


def _start(stream: DataFrame, sink, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _start_files(stream: DataFrame, path: str, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- words -----------------------------------------------------------------------------


def start_word_count(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``word, n`` current in a snapshot table while book lines stream in."""
    spark = lines.sparkSession
    table = SnapshotTable(spark, table_path)
    sink = UpsertSink(table, lambda batch: words.word_count(batch), add_values(["word"], ["n"]))
    return _start(lines.select("text"), sink, checkpoint, "word_count", available_now)


def start_top_words(
    lines: DataFrame, counts_path: str, top_path: str, checkpoint: str, k: int = 5, available_now: bool = False
) -> StreamingQuery:
    """Keep word counts and, after every batch, the current top ``k`` in a second table."""
    spark = lines.sparkSession
    top = SnapshotTable(spark, top_path)

    def refresh(counts: SnapshotTable, batch_id: str) -> None:
        top.upsert(words.top_words(counts.read(), k), batch_id, replace_all)

    sink = UpsertSink(
        SnapshotTable(spark, counts_path), lambda b: words.word_count(b), add_values(["word"], ["n"]), after=refresh
    )
    return _start(lines.select("text"), sink, checkpoint, "top_words", available_now)


# -- logs ------------------------------------------------------------------------------


def start_log_match_count(
    log_lines: DataFrame, table_path: str, checkpoint: str, prefix: str = "I", needle: str = "Spark",
    available_now: bool = False,
) -> StreamingQuery:
    """Running ``n_selected, n_messages, n_matches`` over a log stream (one-row table)."""
    table = SnapshotTable(log_lines.sparkSession, table_path)

    def prepare(batch: DataFrame) -> DataFrame:
        counts = logs.match_counts(batch, prefix, needle)
        return counts.select(F.lit(0).alias("key"), "n_selected", "n_messages", "n_matches")

    sink = UpsertSink(table, prepare, add_values(["key"], ["n_selected", "n_messages", "n_matches"]))
    return _start(log_lines.select("line"), sink, checkpoint, "log_match_count", available_now)


def hourly_level_counts(batch: DataFrame) -> DataFrame:
    """``window_start, level, n`` of one batch: rows per event-time hour and leading field."""
    dated = batch.where(F.col("logged_at").isNotNull())
    return dated.groupBy(
        F.window("logged_at", "1 hour")["start"].alias("window_start"),
        leading_field(F.col("line")).alias("level"),
    ).agg(F.count(F.lit(1)).alias("n"))


def start_log_window_counts(
    log_lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Hourly event-time counts per level; late rows are added to their hour, never dropped."""
    table = SnapshotTable(log_lines.sparkSession, table_path)
    sink = UpsertSink(table, hourly_level_counts, add_values(["window_start", "level"], ["n"]))
    return _start(log_lines.select("logged_at", "line"), sink, checkpoint, "log_window_counts", available_now)


def start_late_log_drop(
    log_lines: DataFrame, folder: str, checkpoint: str, lateness_hours: int = 1, available_now: bool = False
) -> StreamingQuery:
    """Hourly per-level counts that drop rows more than ``lateness_hours`` behind the watermark.

    The watermark trails the largest ``logged_at`` of the earlier batches. It is kept
    in a one-row table beside the counts, so each micro-batch is filtered against
    the watermark of the batches before it, exactly, and the counts need no state
    store. Tables under ``folder``: ``counts`` (every window seen, open ones
    included), ``closed`` (each window once, when the watermark passes its end, with
    its final count) and ``watermark``.
    """
    spark = log_lines.sparkSession
    counts = SnapshotTable(spark, f"{folder}/counts")
    closed = SnapshotTable(spark, f"{folder}/closed")
    marks = SnapshotTable(spark, f"{folder}/watermark")
    lateness = F.expr(f"INTERVAL {int(lateness_hours)} HOURS")

    def fold(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"epoch-{epoch_id}"
        dated = batch.where(F.col("logged_at").isNotNull())
        seen = marks.read() if marks.version() is not None else None
        if not counts.has_batch(batch_id):
            kept = dated
            if seen is not None:
                kept = dated.crossJoin(F.broadcast(seen)).where(
                    F.col("max_seen").isNull() | (F.col("logged_at") >= F.col("max_seen") - lateness)
                ).drop("max_seen")
            counts.upsert(hourly_level_counts(kept), batch_id, add_values(["window_start", "level"], ["n"]))
        if marks.has_batch(batch_id):
            return
        newest = dated.agg(F.max("logged_at").alias("max_seen"))
        if seen is not None:
            newest = newest.unionByName(seen).agg(F.max("max_seen").alias("max_seen"))
        watermark = newest.select((F.col("max_seen") - lateness).alias("_watermark"))
        final = (
            counts.read()
            .crossJoin(F.broadcast(watermark))
            .where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.col("_watermark"))
            .drop("_watermark")
        )
        closed.upsert(final, batch_id, insert_new_windows)
        marks.upsert(newest, batch_id, replace_all)

    return _start(log_lines.select("logged_at", "line"), fold, checkpoint, "late_log_drop", available_now)


def insert_new_windows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep windows already closed; add the newly closed ones."""
    keys = ["window_start", "level"]
    fresh = batch.join(stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys]),
                       F.col("window_start").eqNullSafe(F.col("_s_window_start"))
                       & F.col("level").eqNullSafe(F.col("_s_level")), "left_anti")
    return stored.unionByName(fresh)


def join_sessions(pause: str):
    """Merge that adds a batch's sessions to the stored ones and joins those that less than ``pause`` parts."""

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return log_times.merge_sessions(stored.unionByName(batch), pause=pause)

    return merge


def start_log_sessions(
    log_lines: DataFrame, table_path: str, checkpoint: str, pause: str = log_times.PAUSE, available_now: bool = False
) -> StreamingQuery:
    """Keep ``host, session_start, session_end, n`` current; a late row can lengthen sessions or join two into one."""
    table = SnapshotTable(log_lines.sparkSession, table_path)
    sink = UpsertSink(table, lambda batch: log_times.log_sessions(batch, pause), join_sessions(pause))
    return _start(log_lines.select("host", "logged_at"), sink, checkpoint, "log_sessions", available_now)


class ErrorRecoveries:
    """``foreachBatch`` target that finds the errors which the records of a batch recover, or which recover at once.

    Under ``path`` each batch has a folder in ``records``, with its errors and recoveries by
    day, and one in ``recoveries``, with what it adds to the result; a replay writes both
    again. Of earlier records only those of days that a record of the batch can match are
    read. Records so old that no later one can match them are never read again, and those
    that this object stored are deleted.
    """

    def __init__(self, path: str, lateness_days: int):
        self.path, self.lateness = path, F.expr(f"INTERVAL {int(lateness_days)} DAYS")
        self._last_days: dict[int, str] = {}

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, hour = batch.sparkSession, F.expr("INTERVAL 1 HOUR")
        delay_allowed = F.col("logged_at").between(F.col("received_at") - self.lateness, F.col("received_at"))
        rows = batch.select("log_id", "host", "logged_at", "received_at", leading_field(F.col("line")).alias("level"))
        rows = rows.where(F.col("host").isNotNull() & delay_allowed & F.col("level").isin("ERROR", "INFO"))
        new = f"{self.path}/records/batch={epoch_id}"
        rows.withColumn("day", _day(F.col("logged_at"))).write.mode("overwrite").partitionBy("day").parquet(new)
        written = spark.read.schema(TIMED_RECORDS).parquet(new)
        # One row for each day of the batch.
        near = F.array(_day(F.col("logged_at") - hour), _day(F.col("logged_at") + hour))
        days = [row[0] for row in written.select(F.explode(near)).distinct().collect()]
        stored = spark.read.schema(f"{TIMED_RECORDS}, batch long").parquet(f"{self.path}/records")
        known = stored.where(F.col("day").isin(days) & (F.col("batch") <= epoch_id))
        found = log_times.recoveries(known.withColumn("is_new", F.col("batch") == epoch_id))
        found.write.mode("overwrite").parquet(f"{self.path}/recoveries/batch={epoch_id}")
        self._forget(written, epoch_id)

    def _forget(self, written: DataFrame, epoch_id: int) -> None:
        oldest_match = _day(F.max("received_at") - self.lateness - F.expr("INTERVAL 1 HOUR"))
        last_day, oldest = written.agg(F.max("day"), oldest_match).first()
        if last_day is None:
            return
        self._last_days[epoch_id] = last_day
        for epoch in [epoch for epoch, day in self._last_days.items() if day < oldest]:
            delete_path(written.sparkSession, f"{self.path}/records/batch={epoch}")
            del self._last_days[epoch]


TIMED_RECORDS = "log_id long, host string, logged_at timestamp_ntz, received_at timestamp_ntz, level string, day string"


def _day(at):
    return F.date_format(at, "yyyy-MM-dd")


def start_error_recoveries(
    log_lines: DataFrame, folder: str, checkpoint: str, lateness_days: int = 4, available_now: bool = False
) -> StreamingQuery:
    """Find the ERROR records that an INFO record of the same host follows within an hour; ``read_error_recoveries`` reads them.

    Records have to arrive in order of ``received_at``. Left out are those without host or
    time, and those logged after they were received or more than ``lateness_days`` before.
    """
    columns = log_lines.select("log_id", "host", "logged_at", "received_at", "line")
    return _start(columns, ErrorRecoveries(folder, lateness_days), checkpoint, "error_recoveries", available_now)


def read_error_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """``error_id, host, error_at, info_at``: each recovered error once, with the earliest recovery known so far."""
    found = spark.read.parquet(f"{folder}/recoveries").groupBy("error_id")
    return found.agg(F.first("host").alias("host"), F.first("error_at").alias("error_at"), F.min("info_at").alias("info_at"))


class NewLogRecords:
    """``foreachBatch`` target that stores the records of a batch which no earlier batch had.

    Copies of a record share their arrival time, so a batch is compared only with what is
    stored for the same hours of arrival, however late it comes. Each batch has a folder
    of its own, which a replay writes again.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["log_id", "received_at"]).withColumn("arrival_hour", F.date_format("received_at", "yyyy-MM-dd-HH"))
        if list_children(spark, self.path):
            stored = spark.read.schema(f"{RECORD_KEYS}, arrival_hour string, batch long").parquet(self.path)
            earlier = stored.filter(F.col("batch") < epoch_id).drop("batch")
            fresh = fresh.join(earlier, ["log_id", "received_at", "arrival_hour"], "left_anti")
        fresh.write.mode("overwrite").partitionBy("arrival_hour").parquet(f"{self.path}/batch={epoch_id}")


RECORD_KEYS = "log_id long, received_at timestamp_ntz"


def start_log_dedup(log_lines: DataFrame, output_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Pass each log record on once, whenever it arrives; ``read_unique_records`` reads the result."""
    return _start(log_lines, NewLogRecords(output_path), checkpoint, "log_dedup", available_now)


def read_unique_records(spark: SparkSession, path: str) -> DataFrame:
    """The records stored by ``start_log_dedup``."""
    return spark.read.parquet(path).drop("batch", "arrival_hour")


def start_extract_messages(
    log_lines: DataFrame,
    output_path: str,
    quarantine_path: str,
    checkpoint: str,
    prefix: str = "I",
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Append ``log_id, message`` of selected lines to one folder and the selected lines
    without a message field to a quarantine folder (two file-sink queries)."""
    extracted = logs.extract_messages(log_lines, prefix)
    return [
        _start_files(extracted.messages, output_path, f"{checkpoint}/messages", "messages", available_now),
        _start_files(
            extracted.quarantine.select("log_id", "line"),
            quarantine_path,
            f"{checkpoint}/quarantine",
            "message_quarantine",
            available_now,
        ),
    ]


# -- people ----------------------------------------------------------------------------


def start_flagged_people(
    incident_lines: DataFrame, output_path: str, quarantine_path: str, checkpoint: str, available_now: bool = False
) -> list[StreamingQuery]:
    """Append every newly seen flagged name once; quarantine invalid incident lines.

    The duplicate filter remembers the names seen so far; that state is the flagged
    set itself.
    """
    parsed = parsers.parse_incidents(incident_lines)
    names = social.named_people(parsed.rows).dropDuplicates(["name"])
    return [
        _start_files(names, output_path, f"{checkpoint}/names", "flagged_people", available_now),
        _start_files(parsed.quarantine, quarantine_path, f"{checkpoint}/quarantine", "incident_quarantine", available_now),
    ]


def start_at_risk(
    friend_lines: DataFrame,
    incident_lines: DataFrame,
    folder: str,
    checkpoint: str,
    threshold: float = 0.5,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the at-risk list current while friendship and incident lines both stream in.

    Both streams are tagged and unioned into one query, so one writer owns the
    tables under ``folder``: ``shares`` (id, degree, flagged), ``edges`` (src, dst, n),
    ``flagged`` (name) and ``at_risk`` (id).

    Each micro-batch updates the shares incrementally: its own edges add to their
    source's degree (and to its flagged count when the target is flagged by now),
    and stored edges whose target the batch flags for the first time add to their
    source's flagged count. Only those stored edges are read, never the whole
    edge table's aggregate. The shares are merged first and the edges and names
    after, so a replayed batch always sees the tables as they were before it.
    """
    spark = friend_lines.sparkSession
    shares = SnapshotTable(spark, f"{folder}/shares")
    edges = SnapshotTable(spark, f"{folder}/edges")
    flagged = SnapshotTable(spark, f"{folder}/flagged")
    risky = SnapshotTable(spark, f"{folder}/at_risk")
    tagged = friend_lines.select(F.lit("friend").alias("kind"), "line_id", "line").unionByName(
        incident_lines.select(F.lit("incident").alias("kind"), "line_id", "line")
    )
    empty_edges = spark.createDataFrame([], "src string, dst string, n bigint")
    empty_names = spark.createDataFrame([], "name string")

    def fold(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"epoch-{epoch_id}"
        batch = batch.persist()
        try:
            pairs = parsers.parse_friend_edges(batch.where(F.col("kind") == "friend")).rows
            pair_counts = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
            names = social.flagged_people(parsers.parse_incidents(batch.where(F.col("kind") == "incident")).rows)
            stored_edges = edges.read() if edges.version() is not None else empty_edges
            stored_names = flagged.read() if flagged.version() is not None else empty_names
            if not shares.has_batch(batch_id):
                new_names = names.join(stored_names, "name", "left_anti")
                known = stored_names.unionByName(new_names)
                from_new_edges = social.weighted_neighbour_share(pair_counts, known).select("id", "degree", "flagged")
                newly_flagged = stored_edges.join(
                    new_names.withColumnRenamed("name", "dst"), "dst", "left_semi"
                ).groupBy(F.col("src").alias("id")).agg(
                    F.lit(0).cast("bigint").alias("degree"), F.sum("n").cast("bigint").alias("flagged")
                )
                delta = from_new_edges.unionByName(newly_flagged).groupBy("id").agg(
                    F.sum("degree").alias("degree"), F.sum("flagged").alias("flagged")
                )
                shares.upsert(delta, batch_id, add_values(["id"], ["degree", "flagged"]))
            edges.upsert(pair_counts, batch_id, add_values(["src", "dst"], ["n"]))
            flagged.upsert(names, batch_id, social.insert_new_names)
        finally:
            batch.unpersist()
        current = shares.read().where(F.col("degree") > 0)
        risky.upsert(social.at_risk(current.withColumn("share", F.col("flagged") / F.col("degree")), threshold),
                     batch_id, replace_all)

    return _start(tagged, fold, checkpoint, "at_risk", available_now)


# -- draws -----------------------------------------------------------------------------


def start_hit_rate(draws: DataFrame, table_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running ``n, hits`` of unit-circle draws (the estimate is derived on read)."""
    table = SnapshotTable(draws.sparkSession, table_path)

    def prepare(batch: DataFrame) -> DataFrame:
        counts = hit_rate(batch, in_unit_circle(), 4.0)
        return counts.select(F.lit(0).alias("key"), "n", "hits")

    sink = UpsertSink(table, prepare, add_values(["key"], ["n", "hits"]))
    return _start(draws.select("x", "y"), sink, checkpoint, "hit_rate", available_now)


def read_hit_rate(table: SnapshotTable, scale: float = 4.0) -> DataFrame:
    """``n, hits, estimate`` from the table kept by ``start_hit_rate``."""
    return table.read().select(
        "n", "hits", F.try_divide(F.lit(scale) * F.col("hits"), F.col("n")).alias("estimate")
    )
