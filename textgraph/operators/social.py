"""Friendship graphs and incident records: flagged people and who is at risk through friends."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.session import cut_lineage, delete_path, scratch_path


def friend_lists(edges: DataFrame) -> DataFrame:
    """``src, dsts``: every person's friends, repeats kept, sorted by code point.

    A list is bounded by its owner's out-degree; the per-task partial lists are merged
    by the aggregation.
    """
    return edges.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("dsts"))


def named_people(incidents: DataFrame) -> DataFrame:
    """``name`` for the offender and every accomplice of each record, repeats kept."""
    people = F.concat(F.array(F.col("name")), F.col("accomplices"))
    return incidents.select(F.explode(people).alias("name"))


def flagged_people(incidents: DataFrame) -> DataFrame:
    """``name``: everyone named in a record as offender or accomplice, once."""
    return named_people(incidents).distinct()


def named_together(incidents: DataFrame) -> DataFrame:
    """``a, b, n``: pairs of different people, ``a`` first by code point, with the number of records naming both.

    A name that a record gives twice counts once.
    """
    people = incidents.select(F.array_distinct(F.concat(F.array("name"), "accomplices")).alias("people"))
    first = people.select("people", F.posexplode("people").alias("at", "one"))
    pairs = first.select("one", F.explode(F.slice("people", F.col("at") + 2, F.size("people"))).alias("other"))
    ordered = pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))
    return ordered.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def common_friends(edges: DataFrame) -> DataFrame:
    """``a, b, n_common``: every two friends, ``a`` first by code point, and how many friends they share.

    People are friends when an edge leads either way; repeats and self-pairs do not count.
    Each friendship is directed from the person with fewer friends to the one with more,
    so nobody has more than the square root of twice the friendships going out, however
    popular. Two that go out from one person and whose ends are friends close a triangle,
    which adds one common friend to each of its three sides.
    """
    different = edges.where(F.col("src") != F.col("dst"))
    pairs = cut_lineage(different.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degree = pairs.select(F.explode(F.array("a", "b")).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("d"))
    known = pairs.join(degree.select(F.col("name").alias("a"), F.col("d").alias("a_d")), "a")
    known = known.join(degree.select(F.col("name").alias("b"), F.col("d").alias("b_d")), "b")
    a_first = F.col("a_d") <= F.col("b_d")
    fewer, more = F.when(a_first, F.col("a")).otherwise(F.col("b")), F.when(a_first, F.col("b")).otherwise(F.col("a"))
    out = cut_lineage(known.select(fewer.alias("p"), more.alias("q")))
    forks = out.select("p", F.col("q").alias("a")).join(out.select("p", F.col("q").alias("b")), "p").where("a < b")
    triangles = forks.join(pairs, ["a", "b"])
    ordered = [F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")) for x, y in ("ab", "pa", "pb")]
    sides = triangles.select(F.explode(F.array(*ordered)).alias("side"))
    shared = sides.groupBy("side.a", "side.b").agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(shared, ["a", "b"], "left").select("a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("n_common"))


def friendships(edges: DataFrame) -> DataFrame:
    """``id, friend``: every two different people that an edge links, once from each side."""
    ways = [F.struct(F.col(a).alias("id"), F.col(b).alias("friend")) for a, b in (("src", "dst"), ("dst", "src"))]
    return edges.where(F.col("src") != F.col("dst")).select(F.inline(F.array(*ways))).distinct()


def _core_reached(n: str) -> Column:
    """For a row of people's friends counted by ``value``: the largest k up to it for which k friends have k or more."""
    return F.least("value", F.sum(n).over(Window.partitionBy("id").orderBy(F.desc("value"))))


def friend_cores(edges: DataFrame) -> DataFrame:
    """``id, n_friends, core``: the largest k for which a person is in a set where all have k friends within it.

    Everyone starts from their number of friends. Each round lowers a person's value to
    the largest k for which k friends have values of k or more, until no value changes.
    How many friends have each value is kept as a sum of changes: only people whose value
    fell tell their friends, and only those who heard of a change count anew. So a round
    moves few rows once most values have settled, and no friend list is gathered. Values
    settle after a few rounds in common networks; a long chain of people takes as many
    rounds as half its length.
    """
    spark = edges.sparkSession
    folder = scratch_path(spark, "friend-cores")
    friendships(edges).write.parquet(f"{folder}/friendships")
    known = spark.read.parquet(f"{folder}/friendships")
    known.groupBy("id").agg(F.count(F.lit(1)).alias("value")).withColumn("old", F.lit(None).cast("long")).write.parquet(f"{folder}/fallen/0")
    for turn in count():
        fallen = spark.read.schema("id string, value long, old long").parquet(f"{folder}/fallen/{turn}")
        if turn and fallen.isEmpty():
            break
        heard = known.join(fallen.withColumnRenamed("id", "friend"), "friend")
        changes = F.array(F.struct("value", F.lit(1).alias("n")), F.struct(F.col("old").alias("value"), F.lit(-1).alias("n")))
        changed = heard.select("id", F.inline(changes)).where(F.col("value").isNotNull()).groupBy("id", "value").agg(F.sum("n").alias("n"))
        changed.write.parquet(f"{folder}/changes/turn={turn}")
        counts = spark.read.schema("id string, value long, n long, turn int").parquet(f"{folder}/changes")
        # Read by itself, a round's table is known to be small and is copied to where the counts lie.
        told = spark.read.schema("id string").parquet(f"{folder}/changes/turn={turn}")
        asked = counts.join(told, "id", "left_semi").repartition("id")
        before = F.sum(F.when(F.col("turn") < turn, F.col("n")).otherwise(0))
        summed = asked.groupBy("id", "value").agg(F.sum("n").alias("n"), before.alias("before"))
        reached = summed.select("id", "n", _core_reached("n").alias("value"), _core_reached("before").alias("old"))
        # Nobody has counted before the first round, when values are numbers of friends.
        old = F.max("old") if turn else F.sum("n")
        cores = reached.groupBy("id").agg(F.max("value").alias("value"), old.alias("old"))
        cores.where("value < old").write.parquet(f"{folder}/fallen/{turn + 1}")
    summed = counts.repartition("id").groupBy("id", "value").agg(F.sum("n").alias("n"))
    reached = summed.select("id", "n", _core_reached("n").alias("core"))
    cores = cut_lineage(reached.groupBy("id").agg(F.sum("n").alias("n_friends"), F.max("core").alias("core")))
    delete_path(spark, folder)
    return cores


def nearby_incidents(incidents: DataFrame, days: int = 30) -> DataFrame:
    """``a_id, b_id, city, days``: pairs of incidents in one city whose dates lie at most ``days`` apart.

    Dates fall into spans of ``days``, so the two of a pair are in the same span or in
    neighbouring ones, and the pairs come from a join on city and span.
    """
    dated = incidents.where(F.col("incident_date").isNotNull() & F.col("city").isNotNull())
    span = F.floor(F.unix_date("incident_date") / max(1, days))
    first = dated.select("city", span.alias("span"), F.col("incident_date").alias("a_date"), F.col("line_id").alias("a"))
    later = dated.select("city", F.explode(F.array(span, span - 1)).alias("span"), F.col("incident_date").alias("b_date"), F.col("line_id").alias("b"))
    apart = F.datediff("b_date", "a_date")
    pairs = first.join(later, ["city", "span"]).where(apart.between(0, days) & ((apart > 0) | (F.col("a") < F.col("b"))))
    return pairs.select(F.least("a", "b").alias("a_id"), F.greatest("a", "b").alias("b_id"), "city", apart.alias("days"))


def neighbour_share(edges: DataFrame, flagged: DataFrame) -> DataFrame:
    """``id, degree, flagged, share`` for every source with at least one edge.

    ``degree`` counts the source's edges (repeats each time), ``flagged`` those whose
    target is in ``flagged`` (a table of distinct names), ``share`` their ratio.

    The edges meet the flagged names in one left join on the target. Adaptive
    execution broadcasts the name table when it measures small and otherwise splits
    partitions of very popular targets (skew join); the per-source aggregation then
    combines map-side.
    """
    marks = flagged.select(F.col("name").alias("_flagged_name")).withColumn("_is_flagged", F.lit(1))
    joined = edges.join(marks, edges["dst"] == marks["_flagged_name"], "left")
    counted = joined.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("degree"), F.count("_is_flagged").alias("flagged")
    )
    return counted.withColumn("share", F.col("flagged") / F.col("degree"))


def weighted_neighbour_share(pairs: DataFrame, flagged: DataFrame) -> DataFrame:
    """``neighbour_share`` over pre-counted edges ``src, dst, n`` (n lines per pair)."""
    marks = flagged.select(F.col("name").alias("_flagged_name")).withColumn("_is_flagged", F.lit(1))
    joined = pairs.join(marks, pairs["dst"] == marks["_flagged_name"], "left")
    counted = joined.groupBy(F.col("src").alias("id")).agg(
        F.sum("n").cast("bigint").alias("degree"),
        F.coalesce(F.sum(F.when(F.col("_is_flagged").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("flagged"),
    )
    return counted.withColumn("share", F.col("flagged") / F.col("degree"))


def at_risk(shares: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``id`` of every source whose share is strictly above ``threshold``."""
    return shares.where(F.col("share") > F.lit(threshold)).select("id")


def at_risk_unflagged(shares: DataFrame, flagged: DataFrame, threshold: float = 0.5) -> DataFrame:
    """At-risk sources that are not flagged themselves, with their counts and share."""
    risky = shares.where(F.col("share") > F.lit(threshold))
    return risky.join(flagged, risky["id"] == flagged["name"], "left_anti")


def incident_counts(incidents: DataFrame) -> DataFrame:
    """Per offender: ``n_records``, ``n_dated`` (readable dates), ``first_date``, ``last_date``."""
    return incidents.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("incident_date").alias("n_dated"),
        F.min("incident_date").alias("first_date"),
        F.max("incident_date").alias("last_date"),
    )


def bad_dates(incidents: DataFrame) -> DataFrame:
    """``line_id, name, date_text`` of records whose date is not a real calendar day."""
    return incidents.where(F.col("incident_date").isNull()).select("line_id", "name", "date_text")


def one_way_pairs(edges: DataFrame) -> DataFrame:
    """``src, dst, n``: distinct pairs whose reverse edge is missing, with their line count.

    Self-pairs are their own reverse and never appear.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    reverse = pairs.select(F.col("dst").alias("_r_src"), F.col("src").alias("_r_dst"))
    return pairs.join(
        reverse, (pairs["src"] == reverse["_r_src"]) & (pairs["dst"] == reverse["_r_dst"]), "left_anti"
    ).where(F.col("src") != F.col("dst"))


def insert_new_names(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert merge for a set of names: keep the stored rows, add batch rows with unseen names."""
    fresh = batch.join(stored.select("name"), "name", "left_anti")
    return stored.unionByName(fresh)
