"""Positions in a total order, computed without moving a table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.session import cut_lineage

# monotonically_increasing_id() puts the partition index in the upper 31 bits and the
# record number within the partition in the lower 33 bits.
_RECORD_BITS = 33
_RECORD_MASK = (1 << _RECORD_BITS) - 1


def with_position(df: DataFrame, order: Sequence[Column], name: str = "place") -> DataFrame:
    """Add a 1-based position in ``order`` running from 1 to the row count without gaps.

    ``order`` must be a total order (for example count, then a unique key). The table
    is range-partitioned and sorted, every row is tagged with its partition and its
    number inside the partition, and the tagged table is checkpointed so that both
    of its uses below see the same rows. Per-partition row counts (one row per
    partition) give each partition its offset; that small table is broadcast.
    Nothing larger than one range partition is held by a task.
    """
    tag = "_position_tag"
    tagged = cut_lineage(df.orderBy(*order).withColumn(tag, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(tag), _RECORD_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        name, F.col("_offset") + F.col(tag).bitwiseAND(F.lit(_RECORD_MASK)) + F.lit(1)
    )
    return positioned.drop(tag, "_part", "_offset")


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "place") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based place as an INT.

    Planned as a bounded top-k (each task keeps k rows); the place is then numbered
    over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], name: str = "place"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their place in the group.

    Spark limits each group to k rows before the shuffle (a partial window group
    limit), so a large group does not travel whole to one task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(window))
    return ranked.where(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))
