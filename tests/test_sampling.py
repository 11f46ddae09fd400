import math

from textgraph.operators.sampling import hit_rate, in_unit_circle, sampled_hit_rate


def test_hit_rate_strict_and_nulls_count(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.5, 0.5), (1.0, 0.0), (0.9, 0.9), (None, 0.1)], "x double, y double")
    row = hit_rate(df, in_unit_circle(), 4.0).first()
    assert (row["n"], row["hits"]) == (5, 2)
    assert math.isclose(row["estimate"], 1.6)


def test_hit_rate_of_empty_input_has_null_estimate(spark):
    df = spark.createDataFrame([], "x double, y double")
    row = hit_rate(df, in_unit_circle(), 4.0).first()
    assert (row["n"], row["hits"], row["estimate"]) == (0, 0, None)


def test_hit_rate_by_group(spark):
    df = spark.createDataFrame([(1, 0.1, 0.1), (1, 0.9, 0.9), (2, 0.2, 0.2)], "batch long, x double, y double")
    got = {r["batch"]: (r["n"], r["hits"]) for r in hit_rate(df, in_unit_circle(), 4.0, by=["batch"]).collect()}
    assert got == {1: (2, 1), 2: (1, 1)}


def test_sampled_hit_rate_stays_within_bounds(spark):
    n_rows = 20000
    df = spark.range(n_rows).selectExpr("rand(7) AS x", "rand(11) AS y")
    exact = hit_rate(df, in_unit_circle(), 4.0).first()["estimate"]
    row = sampled_hit_rate(df, in_unit_circle(), 0.1, 4.0, seed=3).first()
    assert abs(row["n"] - 0.1 * n_rows) <= 1.5 * math.sqrt(n_rows) + 3
    assert abs(row["estimate"] - exact) <= 8 / math.sqrt(row["n"])
