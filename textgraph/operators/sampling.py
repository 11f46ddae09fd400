"""Hit rates: the scaled share of a table's rows that satisfy a predicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_unit_circle(x: str = "x", y: str = "y") -> Column:
    """x*x + y*y < 1, strictly; null when x or y is null."""
    return F.col(x) * F.col(x) + F.col(y) * F.col(y) < F.lit(1.0)


def hit_rate(df: DataFrame, predicate: Column, scale: float = 1.0, by: Sequence[str] = ()) -> DataFrame:
    """``[by...,] n, hits, estimate``: rows, rows where ``predicate`` holds, ``scale * hits / n``.

    A row whose predicate is null is no hit but counts in ``n``. The estimate is a
    double, null when ``n`` is 0. One aggregation with a map-side partial step.
    """
    counted = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(predicate, F.lit(False))).alias("hits")
    )
    return counted.withColumn("estimate", F.try_divide(F.lit(float(scale)) * F.col("hits"), F.col("n")))


def sampled_hit_rate(
    df: DataFrame, predicate: Column, fraction: float, scale: float = 1.0, seed: int | None = None
) -> DataFrame:
    """The hit rate of a Bernoulli sample: each row is kept independently with ``fraction``."""
    return hit_rate(df.sample(withReplacement=False, fraction=fraction, seed=seed), predicate, scale)
