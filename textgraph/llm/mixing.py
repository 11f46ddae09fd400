"""Mixing sources to target sizes by pivotal dependent rounding, in DataFrame operations alone.

A source with target t and size s wants t / s copies of each of its documents. The whole
part is given to all; the fraction is a copy probability. Rounding pairs a document with
the pool of those after it and moves probability mass between them, one way or the other
at random so that every expectation is kept, until the document or the pool holds whole
copies only. Mass is measured in words, so the words taken do not change on the way.
Documents are dealt into groups of bounded size; what is left fractional in a group is
one document, and these residuals are grouped again until each source has one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textgraph.session import cut_lineage
from textgraph.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
GROUP = 64
_ITEM = "struct<size: bigint, id: bigint, p: double>"


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Sources weigh ``weights`` in turn, by code point with null last, and share ``share``
    times the total. No target exceeds ``most`` times its source; the excess is shared
    again by weight. The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")
    ranked = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their caps in the order of cap over weight. The level at which the rest
    # share is right once no source below it is left uncapped.
    by_level = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
    levels = ranked.withColumn("_level", F.when(level * F.col("_weight") <= F.col("_cap"), level))
    shared = F.max("_level").over(Window.partitionBy())
    target = F.coalesce(F.least(shared * F.col("_weight"), F.col("_cap")), F.col("_cap"))
    return levels.select("source", "source_size", target.alias("target"))


def _uniform(*parts: Column | str | int) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*(F.lit(p) if isinstance(p, int) else p for p in parts)), 11) / F.lit(float(1 << 53))


def _round_group(items: Column, seed: int) -> Column:
    """Round the items of one array, largest first; each gets p = 0 or 1, but for one that may stay between.

    The pool after the current item started with ``mass`` words' worth of probability and
    ``size`` words. Taking from it or giving to it scales all its probabilities alike, so
    p becomes scale * p + shift for each.
    """

    def step(state: Column, item: Column) -> Column:
        size = item["size"].cast("double")
        p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), state["scale"] * item["p"] + state["shift"]))
        pool_size = F.greatest(F.lit(0.0), state["size"] - size)
        mass = F.least(pool_size, F.greatest(F.lit(0.0), state["mass"] - p * size))
        room = pool_size - mass
        up, down = F.least((1 - p) * size, mass), F.least(p * size, room)
        rises = _uniform(item["id"], item["size"], seed) * (up + down) < down
        moved = F.when(rises, up).otherwise(-down)
        # Within a millionth of a word the last of an item or pool counts as moved.
        new_p = p + moved / size
        new_p = F.when(new_p * size < 1e-6, 0.0).when((1 - new_p) * size < 1e-6, 1.0).otherwise(new_p)
        pool_part = F.when(rises, up / F.when(mass > 0, mass)).otherwise(down / F.when(room > 0, room))
        factor = 1 - F.coalesce(pool_part, F.lit(0.0))
        return F.struct(
            F.array_append(state["done"], F.struct(item["size"].alias("size"), item["id"].alias("id"), new_p.alias("p"))).alias("done"),
            (state["scale"] * factor).alias("scale"),
            (state["shift"] * factor + F.when(rises, 0.0).otherwise(1 - factor)).alias("shift"),
            pool_size.alias("size"),
            (mass - moved).alias("mass"),
        )

    def total(value) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + value(x))

    start = F.struct(
        F.array().cast(f"array<{_ITEM}>").alias("done"),
        F.lit(1.0).alias("scale"),
        F.lit(0.0).alias("shift"),
        total(lambda x: x["size"].cast("double")).alias("size"),
        total(lambda x: x["size"] * x["p"]).alias("mass"),
    )
    return F.aggregate(items, start, step, lambda state: state["done"])


def _rounded(items: DataFrame, largest_source: int) -> DataFrame:
    """``items`` (source, id, size, p, groups) with p rounded to 0 or 1."""
    done, level = None, 0
    while True:
        group = F.pmod(F.xxhash64("id", "size", F.lit(level)), "groups")
        grouped = items.groupBy("source", "groups", group.alias("group")).agg(
            F.sort_array(F.collect_list(F.struct("size", "id", "p")), asc=False).alias("items")
        )
        rounded = grouped.select("source", "groups", F.explode(_round_group(F.col("items"), level)).alias("item"))
        rounded = cut_lineage(rounded.select("source", "groups", "item.size", "item.id", "item.p"))
        groups = math.ceil(largest_source / GROUP)
        if groups <= 1:  # one residual a source at most: to the nearer whole copy
            last = rounded.withColumn("p", F.round("p"))
            return (last if done is None else done.unionByName(last)).select("source", "id", "size", "p")
        whole = rounded.filter(F.col("p").isin(0.0, 1.0))
        done = whole if done is None else done.unionByName(whole)
        items = rounded.filter(~F.col("p").isin(0.0, 1.0)).withColumn("groups", F.ceil(F.col("groups") / GROUP))
        largest_source, level = groups, level + 1


def mix_sources(
    docs: DataFrame, share: float = 1.5, most: float = 2.0, id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """Each document's id and source with its ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    The words taken from a source, size times copies over its documents, miss its target
    by less than half of one document, commonly a small one. Rows that repeat an id within
    a source get the same copies. Null texts have size 0; documents without words get no
    copies. Null sources form a source of their own. An empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sized = cut_lineage(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), size.alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("_documents"))
    targets = source_targets(sources.select("source", "source_size"), share, most)
    targets = cut_lineage(
        targets.alias("t").join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", "s._documents")
    )
    targets = targets.withColumn("_rate", F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")))
    with_target = (
        sized.alias("d")
        .join(targets.withColumnRenamed("source", "_source").alias("t"), F.col("d.source").eqNullSafe(F.col("_source")))
        .drop("_source")
    )
    items = (
        with_target.filter("size > 0")
        .groupBy("source", "id", "_rate", "_documents")
        .agg(F.sum("size").alias("size"))
        .select("source", "id", "size", (F.col("_rate") - F.floor("_rate")).alias("p"), F.ceil(F.col("_documents") / GROUP).alias("groups"))
    )
    largest = targets.agg(F.max("_documents")).first()[0] or 0
    extra = _rounded(items, largest).select(F.col("source").alias("_source"), F.col("id").alias("_id"), F.col("p").alias("_extra"))
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("id").eqNullSafe(F.col("_id"))
    copies = F.when(F.col("size") > 0, F.floor("_rate") + F.col("_extra")).otherwise(0).cast("long")
    return with_target.join(extra, same, "left").select(
        F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", copies.alias("copies")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that holds 150% of all words, with sources weighing 5, 2, 1 in turn."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", taken)
