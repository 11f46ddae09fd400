import random

from textgraph.operators.quantiles import add_batches, quantiles

AT = [0.05, 0.25, 0.5, 0.75, 0.95]


def test_quantiles_of_each_batch_and_overall(spark, workdir):
    source = random.Random(3)
    rows = [(i % 7, source.random() ** 3, None) for i in range(30_000)] + [(0, None, 0.5), (0, float("nan"), 0.25), (9, None, float("nan"))]
    table, path = spark.createDataFrame(rows, "batch long, x double, y double"), f"{workdir}/summaries"
    add_batches(table.where("batch < 4"), ["x", "y"], path)
    # What is stored of the first batches stands, whatever their rows are now.
    changed = table.selectExpr("batch", "CASE WHEN batch < 4 THEN x + 9 ELSE x END AS x", "y")
    summaries = add_batches(changed, ["x", "y"], path)
    assert summaries.count() == 8
    found = {(r.batch, r.q): r for r in quantiles(summaries, ["x", "y"], AT).collect()}
    assert len(found) == 9 * len(AT)
    for batch in [*range(7), None]:
        values = [x for b, x, _ in rows if x is not None and x == x and batch in (b, None)]
        for q in AT:
            value, size = found[batch, q].x, len(values)
            assert sum(x < value for x in values) <= (q + 0.01) * size
            assert sum(x <= value for x in values) >= (q - 0.01) * size
        assert [found[batch, q].x for q in AT] == sorted(found[batch, q].x for q in AT)
    assert found[0, 0.5].y in (0.25, 0.5) and found[9, 0.5].x is None and found[9, 0.5].y is None and found[3, 0.5].y is None
