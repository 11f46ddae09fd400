"""Idempotent micro-batch sinks for ``foreachBatch``.

A micro-batch that is replayed after a restart carries the same epoch id, and the
snapshot table ignores a batch id it has already merged, so every input row counts
exactly once even when the job stops between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.sources.store import SnapshotTable

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def replace_rows(keys: list[str]) -> Merge:
    """Merge that replaces stored rows by batch rows with the same key and inserts new keys.

    Keys are compared null-safely.
    """

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        fresh = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys])
        on = None
        for key in keys:
            cond = F.col(key).eqNullSafe(F.col(f"_b_{key}"))
            on = cond if on is None else on & cond
        return stored.join(fresh, on, "left_anti").unionByName(batch)

    return merge


def add_values(keys: list[str], values: list[str]) -> Merge:
    """Merge that adds the batch's values to stored rows with the same key, inserting new keys.

    Keys are compared null-safely, so a null key (such as the level of a line
    without a tab) is one group.
    """

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        s, b = stored.withColumn("_stored", F.lit(True)).alias("s"), batch.alias("b")
        on = None
        for key in keys:
            cond = F.col(f"s.{key}").eqNullSafe(F.col(f"b.{key}"))
            on = cond if on is None else on & cond
        joined = s.join(b, on, "full_outer")
        present = F.col("s._stored").isNotNull()
        out = [F.when(present, F.col(f"s.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in keys]
        out += [(F.coalesce(F.col(f"s.{v}"), F.lit(0)) + F.coalesce(F.col(f"b.{v}"), F.lit(0))).alias(v) for v in values]
        return joined.select(*out)

    return merge


def replace_all(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge that makes the batch the whole new table."""
    return batch


class UpsertSink:
    """``foreachBatch`` target that folds each micro-batch into a snapshot table.

    ``prepare`` turns the raw micro-batch into the rows to merge (typically a
    per-batch aggregation, so only one row per key reaches the merge).
    ``after`` runs once the batch is merged, with the table, for derived outputs.
    """

    def __init__(
        self,
        table: SnapshotTable,
        prepare: Callable[[DataFrame], DataFrame],
        merge: Merge,
        name: str = "epoch",
        after: Callable[[SnapshotTable, str], None] | None = None,
    ):
        self.table = table
        self.prepare = prepare
        self.merge = merge
        self.name = name
        self.after = after

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"{self.name}-{epoch_id}"
        self.table.upsert(self.prepare(batch), batch_id, self.merge)
        if self.after is not None:
            self.after(self.table, batch_id)
