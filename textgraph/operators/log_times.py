"""What happened when on each host: the last error before a record, sessions of activity, and volumes.

A host may send a large part of all records, so work that follows the order of time is
done for each hour of a host on its own. What one hour passes on to later ones is a single
row, and only those rows come together per host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.functions.fields import leading_field
from textgraph.functions.times import hour_start

PAUSE = "30 MINUTES"


def latest_earlier(records: DataFrame, marked: Column, host: str = "host", at: str = "logged_at", id: str = "log_id") -> DataFrame:
    """``<id>, mark_id, mark_at``: for each record, the latest marked one of its host strictly before it.

    Of marked records with the same time the largest id counts. Records without a host or
    time have none and are none. Copies of a record, equal in all columns, count once.
    """
    mark = F.when(marked, F.struct(F.col(at).alias("at"), F.col(id).alias("id")))
    rows = records.select(F.col(host).alias("host"), F.col(at).alias("at"), F.col(id).alias("id"), mark.alias("mark"))
    placed = (F.col("host").isNotNull() & F.col("at").isNotNull())
    timed = rows.where(placed).withColumn("hour", hour_start("at"))
    # Copies stand next to each other in this order, and the next window can use it too.
    before = F.lag("id").over(Window.partitionBy("host", "hour").orderBy("at", "id"))
    single = timed.withColumn("copy", before.eqNullSafe(F.col("id"))).where("NOT copy")
    within = single.withColumn(
        "near",
        F.expr(
            "max(mark) OVER (PARTITION BY host, hour ORDER BY at"
            " RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
        ),
    )
    hours = timed.groupBy("host", "hour").agg(F.max("mark").alias("last"))
    earlier_hours = Window.partitionBy("host").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("host", "hour", F.max("last").over(earlier_hours).alias("far"))
    found = within.join(carried, ["host", "hour"]).select("id", F.coalesce("near", "far").alias("mark"))
    others = rows.where(~placed).select("id").distinct().withColumn("mark", F.lit(None).cast(found.schema["mark"].dataType))
    return found.unionByName(others).select(F.col("id").alias(id), F.col("mark.id").alias("mark_id"), F.col("mark.at").alias("mark_at"))


def last_errors(logs: DataFrame, level: str = "ERROR") -> DataFrame:
    """``log_id, error_id, error_at``: the latest earlier record of the same host whose first field is ``level``."""
    is_error = F.coalesce(leading_field(F.col("line")) == level, F.lit(False))
    found = latest_earlier(logs, is_error)
    return found.withColumnsRenamed({"mark_id": "error_id", "mark_at": "error_at"})


def recoveries(records: DataFrame, error: str = "ERROR", recovered: str = "INFO") -> DataFrame:
    """``error_id, host, error_at, info_at``: errors that a ``recovered`` record of the same host follows within an hour, with the earliest.

    ``records`` are ``log_id, host, logged_at, level, is_new``, without nulls in host or
    time. Of errors and recoveries that are both old nothing is said, so that a later call
    with more records adds only what these bring.
    """
    found = F.when(F.col("level") == recovered, F.struct(F.col("logged_at").alias("at"), "is_new"))
    rows = records.select("*", hour_start("logged_at").alias("hour"), found.alias("found"))
    # Backwards in time, so that a row's frame grows from that of the row before.
    later = F.expr(
        "min(found) OVER (PARTITION BY host, hour ORDER BY logged_at DESC"
        " RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    )
    next_hour = rows.groupBy("host", (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("hour")).agg(F.min("found").alias("next"))
    errors = rows.withColumn("later", later).where(F.col("level") == error).join(next_hour, ["host", "hour"], "left")
    errors = errors.withColumn("found", F.coalesce("later", "next"))
    in_time = F.col("found.at") <= F.col("logged_at") + F.expr("INTERVAL 1 HOUR")
    told = errors.where(in_time & (F.col("is_new") | F.col("found.is_new")))
    return told.select(F.col("log_id").alias("error_id"), "host", F.col("logged_at").alias("error_at"), F.col("found.at").alias("info_at"))


def merge_sessions(sessions: DataFrame, keys: Sequence[str] = ("host",), pause: str = PAUSE) -> DataFrame:
    """``sessions`` (``keys``, session_start, session_end, n) with those joined that less than ``pause`` parts."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    last_end = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = last_end.isNull() | (F.col("session_start") >= last_end + F.expr(f"INTERVAL {pause}"))
    marked = sessions.withColumn("_begins", begins.cast("long"))
    numbered = marked.withColumn("_session", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n").alias("n")
    )
    return merged.drop("_session")


def hourly_sessions(logs: DataFrame, pause: str = PAUSE) -> DataFrame:
    """The sessions within each hour of a host, as input for ``merge_sessions``; rows without host or time are left out."""
    placed = logs.where(F.col("host").isNotNull() & F.col("logged_at").isNotNull())
    moments = placed.groupBy("host", hour_start("logged_at").alias("hour"), F.col("logged_at").alias("session_start")).agg(F.count(F.lit(1)).alias("n"))
    moments = moments.withColumn("session_end", F.col("session_start"))
    return merge_sessions(moments, ["host", "hour"], pause).drop("hour")


def log_sessions(logs: DataFrame, pause: str = PAUSE) -> DataFrame:
    """``host, session_start, session_end, n``: the runs of rows of each host that no ``pause`` or longer parts."""
    return merge_sessions(hourly_sessions(logs, pause), pause=pause)


def log_volumes(logs: DataFrame) -> DataFrame:
    """``n`` rows by host, level and hour, with the subtotals of every combination and the grand total.

    ``all_hosts``, ``all_levels`` and ``all_hours`` tell a total from an unknown value, as
    both are null. Rows are counted once and the totals added up from those counts.
    """
    keys = {"host": "all_hosts", "level": "all_levels", "hour": "all_hours"}
    level, hour = leading_field(F.col("line")).alias("level"), hour_start("logged_at").alias("hour")
    counts = logs.groupBy("host", level, hour).agg(F.count(F.lit(1)).alias("rows"))
    flags = [F.grouping(key).cast("boolean").alias(flag) for key, flag in keys.items()]
    return counts.cube(*keys).agg(*flags, F.sum("rows").alias("n"))
