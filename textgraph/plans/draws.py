"""Named queries over the ``draws`` table (``draw_id, batch, drawn_at, x, y``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgraph.operators.sampling import hit_rate as scaled_hit_rate
from textgraph.operators.sampling import in_unit_circle
from textgraph.operators.sampling import sampled_hit_rate as scaled_sampled_hit_rate
from textgraph.sources.tables import read_table

# Four times the share of unit-square points inside the unit circle estimates pi.
SCALE = 4.0


def _draws(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "draws", columns or ("x", "y"))


def hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, unit-circle hits and four times their share."""
    return scaled_hit_rate(_draws(spark, tables_dir), in_unit_circle(), SCALE)


def hit_rate_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, hits and scaled share within each run of draws."""
    return scaled_hit_rate(_draws(spark, tables_dir, "batch", "x", "y"), in_unit_circle(), SCALE, by=["batch"])


def sampled_hit_rate(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """The scaled hit rate of a one-in-ten Bernoulli sample of the draws."""
    return scaled_sampled_hit_rate(_draws(spark, tables_dir), in_unit_circle(), fraction, SCALE, seed)


# -- expected-result SQL -----------------------------------------------------------------------

UNIT_CIRCLE_HIT_RATE_SQL = """
SELECT n, hits, CASE WHEN n > 0 THEN 4.0::DOUBLE * hits / n END AS estimate FROM (
  SELECT count(*)::BIGINT AS n, count_if(coalesce(x * x + y * y < 1, false))::BIGINT AS hits FROM draws
)
"""

UNIT_CIRCLE_HIT_RATE_PER_BATCH_SQL = """
SELECT batch, n, hits, CASE WHEN n > 0 THEN 4.0::DOUBLE * hits / n END AS estimate FROM (
  SELECT batch, count(*)::BIGINT AS n, count_if(coalesce(x * x + y * y < 1, false))::BIGINT AS hits
  FROM draws GROUP BY batch
)
"""
