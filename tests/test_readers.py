import os

from textgraph.sources import (
    read_adjacency,
    read_edges,
    read_incidents,
    read_lines,
    read_matrix_entries,
    write_rank_lines,
)


def write_text(folder, name, lines, bom=False):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="\n") as f:
        f.write(("﻿" if bom else "") + "\n".join(lines) + "\n")
    return folder


def test_read_lines_keeps_blank_lines_and_strips_on_request(spark, workdir):
    folder = write_text(f"{workdir}/book", "b.txt", ["  Hello world\t", "", "end "], bom=True)
    plain = [r["line"] for r in read_lines(spark, folder).collect()]
    stripped = [r["line"] for r in read_lines(spark, folder, strip=True).collect()]
    assert plain == ["  Hello world\t", "", "end "]
    assert stripped == ["Hello world", "", "end"]


def test_text_readers_parse_and_quarantine(spark, workdir):
    # Made-up friendship, incident, link and matrix lines.
    edges = read_edges(spark, write_text(f"{workdir}/friends", "f.txt", ["a b", "a", "b a"]))
    assert sorted((r["src"], r["dst"]) for r in edges.rows.collect()) == [("a", "b"), ("b", "a")]
    assert [r["line"] for r in edges.quarantine.collect()] == ["a"]
    incidents = read_incidents(spark, write_text(f"{workdir}/inc", "i.txt", ["b 1/2/2003 Town c,z theft", "short"]))
    assert [r["accomplices"] for r in incidents.rows.collect()] == [["c", "z"]]
    adjacency = read_adjacency(spark, write_text(f"{workdir}/links", "l.txt", ["1 2 3", "2", "1 4"]))
    assert {r["src"]: r["dsts"] for r in adjacency.collect()} == {"1": ["2", "3", "4"], "2": []}
    entries = read_matrix_entries(spark, write_text(f"{workdir}/matrix", "m.txt", ["A 0 0 1", "A 1 x 1"]))
    assert entries.rows.count() == 1 and entries.quarantine.count() == 1


def test_rank_lines_round_trip_through_text(spark, workdir):
    ranks = spark.createDataFrame([("1", 0.15), ("2", 1.2125)], "id string, rank double")
    write_rank_lines(ranks, f"{workdir}/ranks")
    lines = sorted(r["line"] for r in read_lines(spark, f"{workdir}/ranks").collect())
    assert lines == ["('1', 0.15)", "('2', 1.2125)"]
