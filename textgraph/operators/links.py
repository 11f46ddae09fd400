"""Degrees and profile of a link graph given as ``src, targets`` rows (one per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.session import cut_lineage

# Rounds after which the tables of reached pages are stored as one.
MERGE_ROUNDS = 16


def link_edges(link_rows: DataFrame) -> DataFrame:
    """``src, dst``: one row per target occurrence of every line."""
    return link_rows.select("src", F.explode("targets").alias("dst"))


def degrees(link_rows: DataFrame) -> DataFrame:
    """``id, has_line, out_degree, in_degree, self_links`` for every source or target.

    Out-degree and self-links come from the line rows grouped by source; in-degree
    from the target occurrences grouped by target, combined map-side so that very
    popular targets do not skew the shuffle. The two one-row-per-node tables are then
    joined on the node.
    """
    own = F.filter("targets", lambda t: t == F.col("src"))
    out = link_rows.groupBy(F.col("src").alias("id")).agg(
        F.sum(F.size("targets")).alias("out_degree"), F.sum(F.size(own)).alias("self_links")
    )
    incoming = link_edges(link_rows).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    joined = out.join(incoming, "id", "full_outer")
    return joined.select(
        "id",
        F.col("out_degree").isNotNull().alias("has_line"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("self_links", F.lit(0)).cast("bigint").alias("self_links"),
    )


def graph_summary(link_rows: DataFrame) -> DataFrame:
    """One row: ``n_lines, n_sources, n_links, n_dangling, n_self_links, n_repeated_links,
    n_no_inlink, n_missing_targets``.

    Three single-row aggregates (lines, node degrees, distinct links) are combined;
    joining single rows moves nothing that grows with the graph.
    """
    per_node = degrees(link_rows).agg(
        F.count_if("has_line").alias("n_sources"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).alias("n_links"),
        F.count_if(F.col("has_line") & (F.col("out_degree") == 0)).alias("n_dangling"),
        F.coalesce(F.sum("self_links"), F.lit(0)).alias("n_self_links"),
        F.count_if(F.col("has_line") & (F.col("in_degree") == 0)).alias("n_no_inlink"),
        F.count_if(~F.col("has_line")).alias("n_missing_targets"),
    )
    lines = link_rows.agg(F.count(F.lit(1)).alias("n_lines"))
    distinct_links = link_edges(link_rows).distinct().agg(F.count(F.lit(1)).alias("n_distinct_links"))
    row = lines.crossJoin(per_node).crossJoin(distinct_links)
    return row.select(
        "n_lines",
        "n_sources",
        "n_links",
        "n_dangling",
        "n_self_links",
        (F.col("n_links") - F.col("n_distinct_links")).alias("n_repeated_links"),
        "n_no_inlink",
        "n_missing_targets",
    )


def link_distances(link_rows: DataFrame, start: str) -> DataFrame:
    """``id, distance``: every page that links lead to from ``start``, with the fewest links that do.

    The start page has distance 0; there are no rows if it is neither a source nor a target.
    Each round follows the links of the pages found in the round before. The lines stay
    partitioned by source, so only the pages move.
    """
    lines = link_rows.select("src", F.array_distinct("targets").alias("targets")).repartition("src").persist()
    try:
        known = lines.where((F.col("src") == start) | F.array_contains("targets", start)).limit(1)
        reached = newest = cut_lineage(known.select(F.lit(start).alias("id"), F.lit(0).cast("long").alias("distance")))
        distance = 0
        while not newest.isEmpty():
            distance += 1
            followed = lines.join(newest.select(F.col("id").alias("src")), "src", "left_semi")
            found = followed.select(F.explode("targets").alias("id")).distinct().join(reached, "id", "left_anti")
            newest = cut_lineage(found.withColumn("distance", F.lit(distance).cast("long")))
            reached = reached.unionByName(newest)
            if distance % MERGE_ROUNDS == 0:
                reached = cut_lineage(reached.repartition("id"))
        return reached
    finally:
        lines.unpersist()


def _within_cycles(edges: DataFrame) -> DataFrame:
    """``edges`` without those of pages that no link leads to or from, taken away until all have both."""
    count = None
    while True:
        last, count = count, edges.count()
        if count in (0, last):
            return edges
        kept = edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        edges = cut_lineage(kept.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"))


def _first_above(edges: DataFrame) -> DataFrame:
    """``id, first``: for each page, the first page by code point that leads to it, itself included."""
    pages = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = newest = cut_lineage(pages.withColumn("first", F.col("id")))
    while not newest.isEmpty():
        passed = edges.join(newest.select(F.col("id").alias("src"), "first"), "src").groupBy("dst").agg(F.min("first").alias("passed"))
        compared = labels.join(passed.withColumnRenamed("dst", "id"), "id", "left")
        changed = F.coalesce(F.col("passed") < F.col("first"), F.lit(False))
        compared = cut_lineage(compared.select("id", F.least("first", "passed").alias("first"), changed.alias("changed")))
        labels, newest = compared.drop("changed"), compared.where("changed").drop("changed")
    return labels


def link_groups(link_rows: DataFrame) -> DataFrame:
    """``id, group_id, n_pages``: the groups of pages that can all reach one another over links.

    A group is named after its first page by code point. Pages that cannot lie on a cycle
    are taken away first. Then each page learns the first page that leads to it. Where
    that is the page itself, the group is what leads back to it among the pages with the
    same first one. Links that are left within such a part are gone through again.
    """
    links = link_edges(link_rows)
    pages = links.select(F.col("dst").alias("id")).unionByName(link_rows.select(F.col("src").alias("id"))).distinct()
    edges, groups = cut_lineage(links.where(F.col("src") != F.col("dst")).distinct()), None
    while not (edges := _within_cycles(edges)).isEmpty():
        labels = _first_above(edges)
        first_of = {end: labels.select(F.col("id").alias(end), F.col("first").alias(f"{end}_first")) for end in ("src", "dst")}
        inside = edges.join(first_of["src"], "src").join(first_of["dst"], "dst").where("src_first = dst_first")
        inside = cut_lineage(inside.select("src", "dst", F.col("src_first").alias("first")))
        members = newest = cut_lineage(labels.where("id = first"))
        while not newest.isEmpty():
            leading = inside.join(newest.select(F.col("id").alias("dst")), "dst", "left_semi").select(F.col("src").alias("id"), "first").distinct()
            newest = cut_lineage(leading.join(members, "id", "left_anti"))
            members = cut_lineage(members.unionByName(newest))
        groups = members if groups is None else groups.unionByName(members)
        done = members.select("id")
        rest = inside.join(done.withColumnRenamed("id", "src"), "src", "left_anti").join(done.withColumnRenamed("id", "dst"), "dst", "left_anti")
        edges = cut_lineage(rest.select("src", "dst"))
    if groups is None:
        return pages.select("id", F.col("id").alias("group_id"), F.lit(1).cast("long").alias("n_pages"))
    sizes = groups.groupBy("first").agg(F.count(F.lit(1)).alias("n"))
    named = groups.join(sizes, "first").select("id", "first", "n")
    return pages.join(named, "id", "left").select(
        "id", F.coalesce("first", "id").alias("group_id"), F.coalesce("n", F.lit(1)).cast("long").alias("n_pages")
    )
