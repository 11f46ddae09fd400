"""Approximate quantiles from stored summaries, one for each batch of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.session import path_exists

# Size of a KLL sketch: ranks are off by about a third of a percent, merged or not.
SKETCH_SIZE = 1024


def batch_summaries(rows: DataFrame, columns: Sequence[str], batch: str = "batch") -> DataFrame:
    """``batch`` and, for each column, a sketch of its values and their number (``<column>_n``).

    Null and NaN are left out, each column for itself.
    """
    values = {name: F.when(~F.isnan(name), F.col(name).cast("double")) for name in columns}
    sketches = [F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias(name) for name, value in values.items()]
    return rows.groupBy(batch).agg(*sketches, *(F.count(value).alias(f"{name}_n") for name, value in values.items()))


def add_batches(rows: DataFrame, columns: Sequence[str], path: str, batch: str = "batch") -> DataFrame:
    """Summarise the batches that the table at ``path`` lacks, append them to it, and return the table."""
    spark: SparkSession = rows.sparkSession
    if path_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(batch), batch, "left_anti")
    batch_summaries(rows, columns, batch).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def quantiles(summaries: DataFrame, columns: Sequence[str], at: Sequence[float], batch: str = "batch") -> DataFrame:
    """``batch, q`` and a value of each column near its q-quantile, per batch and, with a null batch, for all together.

    Only the summaries are read. A column without values gives null.
    """
    merged = [F.kll_merge_agg_double(name).alias(name) for name in columns]
    counts = [F.sum(f"{name}_n").alias(f"{name}_n") for name in columns]
    together = summaries.agg(*merged, *counts).select(F.lit(None).cast(summaries.schema[batch].dataType).alias(batch), "*")
    groups = summaries.unionByName(together)

    def row(q: float) -> Column:
        values = [F.when(F.col(f"{name}_n") > 0, F.kll_sketch_get_quantile_double(name, F.lit(q))).alias(name) for name in columns]
        return F.struct(F.lit(q).alias("q"), *values)

    found = groups.select(batch, F.explode(F.array(*(row(float(q)) for q in at))).alias("found"))
    return found.select(batch, "found.*")
