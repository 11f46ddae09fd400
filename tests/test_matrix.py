import numpy as np
import pytest

from textgraph.operators import matrix
from textgraph.sources.parsers import parse_matrix_entries

# Made-up matrix entry lines, valid and malformed.
GOOD = ["A 0 0 1", "A 6 4 2", "A 3 7 0", "B 9 9 1", " A 3 8 -1.5e-03 \t", "a 1 1 1"]
BAD = ["A 1 1 n/a", "A 12.0 3 1", "A 1 2", "A 1 2 3 4", "A 1  2 3", "A -1 2 3", "A 99999999999999999999 1 1", "A 12\r 3 1"]


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_parser_splits_valid_and_quarantined_lines(spark):
    parsed = parse_matrix_entries(lines_df(spark, GOOD + BAD))
    rows = {r["line_id"]: (r["matrix"], r["i"], r["j"], r["value"]) for r in parsed.rows.collect()}
    assert rows[4] == ("A", 3, 8, pytest.approx(-0.0015))
    assert rows[5] == ("a", 1, 1, 1.0)
    assert sorted(rows) == list(range(len(GOOD)))
    bad = {r["line_id"]: r["n_fields"] for r in parsed.quarantine.collect()}
    assert sorted(bad) == list(range(len(GOOD), len(GOOD) + len(BAD)))
    assert bad[len(GOOD) + 2] == 3 and bad[len(GOOD) + 3] == 5


def test_shape_counts_zeros_and_stored_rows(spark):
    entries = parse_matrix_entries(lines_df(spark, GOOD[:4])).rows
    row = matrix.matrix_shape(entries, "A").first()
    assert (row["n_rows"], row["n_cols"], row["n_stored_rows"]) == (7, 8, 3)
    empty = matrix.matrix_shape(entries, "Z").first()
    assert tuple(empty) == (0, 0, 0)


def test_row_form_adds_repeated_cells_and_sorts_columns(spark):
    entries = parse_matrix_entries(lines_df(spark, ["A 0 5 1", "A 0 1 2", "A 0 5 -1", "A 2 0 0"])).rows
    rows = {r["i"]: [(e["j"], e["value"]) for e in r["entries"]] for r in matrix.matrix_rows(entries, "A").collect()}
    assert rows == {0: [(1, 2.0), (5, 0.0)], 2: [(0, 0.0)]}


def test_duplicate_cells(spark):
    entries = parse_matrix_entries(lines_df(spark, ["A 0 5 1", "A 0 5 1", "A 0 5 2", "A 1 1 1"])).rows
    got = [tuple(r) for r in matrix.duplicate_cells(entries).collect()]
    assert got == [("A", 0, 5, 3, 2, 4.0)]


def test_shape_per_tag(spark):
    entries = parse_matrix_entries(lines_df(spark, GOOD)).rows
    got = {r["matrix"]: tuple(r)[1:] for r in matrix.matrix_shape_per_tag(entries).collect()}
    assert got == {"A": (7, 9, 3, 4), "B": (10, 10, 1, 1), "a": (2, 2, 1, 1)}


def test_size_beyond_a_bigint_is_null(spark):
    entries = parse_matrix_entries(lines_df(spark, ["A 9223372036854775807 3 1"])).rows
    assert tuple(matrix.matrix_shape(entries, "A").first()) == (None, 4, 1)


def checked_patterns(table, cells, k):
    """The singular values of ``table`` after checking it against the dense matrix of ``cells`` {(i, j): value}."""
    rows, columns = sorted({i for i, _ in cells}), sorted({j for _, j in cells})
    dense = np.zeros((len(rows), len(columns)))
    for (i, j), value in cells.items():
        dense[rows.index(i), columns.index(j)] = value
    found = {}
    for place, value, side, index, weight in table.collect():
        found.setdefault((place, value), {}).setdefault(side, {})[index] = weight
    expected = np.linalg.svd(dense, compute_uv=False)[:k]
    expected = expected[expected > 1e-6 * max(expected, default=0)]
    places = sorted(found)
    assert [place for place, _ in places] == list(range(1, len(expected) + 1))
    np.testing.assert_allclose([value for _, value in places], expected, rtol=1e-3)
    u = np.array([[found[place]["row"][i] for i in rows] for place in places])
    v = np.array([[found[place]["column"][j] for j in columns] for place in places])
    for vectors in (u, v):
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(places)), atol=1e-3)
    for (_, value), left, right in zip(places, u, v):
        assert np.linalg.norm(dense @ right - value * left) <= 0.01 * value
        assert np.linalg.norm(dense.T @ left - value * right) <= 0.01 * value
    return expected


def test_singular_vectors_of_a_noisy_matrix(spark):
    random = np.random.default_rng(5)
    cells = {(int(i) * 10**12, int(j)): float(v) for i, j, v in zip(random.integers(0, 90, 900), random.integers(0, 60, 900), random.normal(0, 1, 900))}
    entries = [("A", i, j, value / 2) for (i, j), value in cells.items()] * 2 + [("B", 1, 1, 99.0)]
    table = matrix.singular_vectors(spark.createDataFrame(entries, "matrix string, i long, j long, value double"), "A")
    assert len(checked_patterns(table, cells, 5)) == 5


def test_singular_vectors_of_matrices_of_low_rank(spark):
    def patterns(cells):
        entries = [("A", i, j, float(value)) for (i, j), value in cells.items()]
        return matrix.singular_vectors(spark.createDataFrame(entries, "matrix string, i long, j long, value double"), "A")

    for cells in ({(1, 1): 3, (2, 2): 3, (9, 4): 0}, {(0, 0): 1e-4, (1, 1): 5}, {(i, j): i * j for i in range(4) for j in range(9)}):
        checked_patterns(patterns(cells), cells, 5)
    assert patterns({(1, 1): 0}).count() == 0
    assert patterns({}).count() == 0
