"""A stored Parquet table that takes idempotent, whole-batch upserts.

Plain Parquet has no MERGE, so the table is kept as numbered snapshots:

    <path>/v00000001/data/      the rows (Parquet)
    <path>/v00000001/batches/   ids of every batch merged so far (Parquet)

A snapshot counts once its ``batches`` folder is complete (Spark writes ``_SUCCESS``
last), so a job that stops half-way leaves the previous snapshot current. Merging a
batch id that the current snapshot already lists does nothing, which makes a retried
or repeated merge safe. One writer at a time is assumed. With a table format that
supports MERGE the same upserts are a single statement.

Each merge writes a whole new snapshot. To keep a long-running job from piling them
up, a table object deletes the snapshots it wrote itself once they are more than
``keep`` versions behind; snapshots written by earlier runs are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textgraph.session import delete_path, list_children, path_exists

_SNAPSHOT = re.compile(r"^v(\d{8})$")


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, keep: int = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep = keep
        self._written: list[int] = []
        self._ids: set[str] = set()
        self._ids_version: int | None = None

    def _snapshot_path(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def version(self) -> int | None:
        """Number of the newest complete snapshot, or None for a table not yet written."""
        versions = sorted(
            (int(m.group(1)) for m in map(_SNAPSHOT.match, list_children(self.spark, self.path)) if m),
            reverse=True,
        )
        for version in versions:
            if path_exists(self.spark, f"{self._snapshot_path(version)}/batches/_SUCCESS"):
                return version
        return None

    def read(self) -> DataFrame:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no complete snapshot under {self.path}")
        return self.spark.read.parquet(f"{self._snapshot_path(version)}/data")

    def merged_batches(self) -> DataFrame:
        version = self.version()
        if version is None:
            return self.spark.createDataFrame([], "batch_id string")
        return self.spark.read.parquet(f"{self._snapshot_path(version)}/batches")

    def has_batch(self, batch_id: str) -> bool:
        version = self.version()
        if version is None:
            return False
        if self._ids_version != version:
            # One row per merged batch: small enough to hold on the driver.
            self._ids = {row[0] for row in self.merged_batches().collect()}
            self._ids_version = version
        return batch_id in self._ids

    def _commit(self, data: DataFrame, batch_ids: DataFrame, version: int) -> None:
        target = self._snapshot_path(version)
        self._written.append(version)
        data.write.mode("errorifexists").parquet(f"{target}/data")
        batch_ids.coalesce(1).write.mode("errorifexists").parquet(f"{target}/batches")
        self._drop_old_own_snapshots()

    def _drop_old_own_snapshots(self) -> None:
        while len(self._written) > self.keep:
            delete_path(self.spark, self._snapshot_path(self._written.pop(0)))

    def upsert(self, batch: DataFrame, batch_id: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Merge ``batch`` into the table as batch ``batch_id``; returns False if it was merged before.

        ``merge(stored, batch)`` returns the new table. The first batch creates the table
        and is stored as given.
        """
        version = self.version()
        ids = self.spark.createDataFrame([(batch_id,)], "batch_id string")
        if version is None:
            self._commit(batch, ids, self._next_free(1))
            return True
        if self.has_batch(batch_id):
            return False
        merged = merge(self.read(), batch)
        self._commit(merged, self.merged_batches().unionByName(ids), self._next_free(version + 1))
        return True

    def _next_free(self, version: int) -> int:
        # A stopped merge can leave an incomplete folder behind; never write into it.
        while path_exists(self.spark, self._snapshot_path(version)):
            version += 1
        return version
