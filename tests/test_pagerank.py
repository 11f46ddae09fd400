import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textgraph.functions.ordering import top_k, with_position
from textgraph.operators import links
from textgraph.plans.jobs import run_pagerank
from textgraph.sources.parsers import adjacency_lists, parse_link_lines
from textgraph.sources.rank_text import format_rank_lines, python_float_text, write_rank_lines

GRAPH = ["1 2", "2 3", "3 2 4", "4"]


def link_rows(spark, lines):
    return parse_link_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))


def ranks(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def brute_force(lines, rounds, teleport=False, beta=0.8):
    """The rank rules applied with plain Python dictionaries."""
    targets = {}
    for line in lines:
        parts = line.split(" ")
        targets.setdefault(parts[0], []).extend(parts[1:])
    rank = {src: 1.0 for src in targets}
    n = len(targets)
    for _ in range(rounds):
        received = {}
        for src, value in rank.items():
            outs = targets.get(src, [])
            for dst in outs:
                received[dst] = received.get(dst, 0.0) + value / len(outs)
        if teleport:
            total = sum(rank.values())
            rank = {
                v: beta * (0.15 + 0.85 * s) + (1 - beta) * (0.15 + 0.85 * total / n)
                for v, s in received.items()
                if v in targets
            }
        else:
            rank = {v: 0.15 + 0.85 * s for v, s in received.items()}
    return rank


# Made-up link lines with repeats, self-links, empty targets, dangling pages and a
# source split over two lines.
ODD_GRAPH = ["1 2 2 3", "2 1", "3 3 ", "4", "5 1 6", "1 5", "6 2 7", " 1"]


def brute_force_profile(lines):
    """Degrees and the one-row profile, counted with plain Python."""
    targets = {}
    for line in lines:
        parts = line.split(" ")
        targets.setdefault(parts[0], []).extend(parts[1:])
    nodes = set(targets) | {t for ts in targets.values() for t in ts}
    incoming = Counter(t for ts in targets.values() for t in ts)
    degrees = {
        v: (v in targets, len(targets.get(v, [])), incoming[v], targets.get(v, []).count(v)) for v in nodes
    }
    pairs = {(s, t) for s, ts in targets.items() for t in ts}
    summary = {
        "n_lines": len(lines),
        "n_sources": len(targets),
        "n_links": sum(len(ts) for ts in targets.values()),
        "n_dangling": sum(1 for ts in targets.values() if not ts),
        "n_self_links": sum(ts.count(s) for s, ts in targets.items()),
        "n_repeated_links": sum(len(ts) for ts in targets.values()) - len(pairs),
        "n_no_inlink": sum(1 for s in targets if incoming[s] == 0),
        "n_missing_targets": len(nodes - set(targets)),
    }
    return degrees, summary


def test_degrees_and_summary(spark):
    rows = link_rows(spark, ODD_GRAPH)
    want_degrees, want_summary = brute_force_profile(ODD_GRAPH)
    assert {r["id"]: tuple(r)[1:] for r in links.degrees(rows).collect()} == want_degrees
    assert links.graph_summary(rows).first().asDict() == want_summary


def test_adjacency_merges_lines(spark):
    got = {r["src"]: (r["dsts"], r["n_lines"]) for r in adjacency_lists(link_rows(spark, ODD_GRAPH)).collect()}
    assert got["1"] == (["2", "2", "3", "5"], 2)
    assert got["3"] == (["", "3"], 1)
    assert got["4"] == ([], 1)


@settings(max_examples=60, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e300, max_value=1e300))
def test_float_text_reads_back_like_python(spark, value):
    text = spark.createDataFrame([(value,)], "v double").select(python_float_text("v").alias("t")).first()["t"]
    assert float(text) == value
    assert ("e" in text) == ("e" in repr(value))
    if "e" not in text:
        assert "." in text


def test_float_text_examples(spark):
    values = [0.15, 1.0, 0.4125, 123456789.0, 1e16, 1.5e-05, 0.0001, 1e22, 12345678.9]
    got = [r["t"] for r in spark.createDataFrame([(v,) for v in values], "v double").select(python_float_text("v").alias("t")).collect()]
    assert got == [repr(v) for v in values]


def test_rank_lines_and_refusal_to_overwrite(spark, workdir):
    df = spark.createDataFrame([("17", 0.4125), ("", 1.0)], "id string, rank double")
    assert sorted(r["line"] for r in format_rank_lines(df).collect()) == ["('', 1.0)", "('17', 0.4125)"]
    write_rank_lines(df, f"{workdir}/out")
    with pytest.raises(Exception):
        write_rank_lines(df, f"{workdir}/out")


def test_top_k_is_a_prefix_of_the_full_order(spark):
    df = spark.createDataFrame([(f"p{i % 7}", float(i % 5)) for i in range(40)], "id string, rank double").distinct()
    order = (F.col("rank").desc(), F.col("id").asc())
    head = [r["id"] for r in top_k(df, 5, order).orderBy("place").collect()]
    full = [r["id"] for r in with_position(df, order).orderBy("place").collect()]
    assert head == full[:5]
