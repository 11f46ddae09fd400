"""Named queries over the ``matrix_lines`` table (``line_id, line`` with ``tag i j value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgraph.operators import matrix
from textgraph.sources import parsers
from textgraph.plans.sql_common import WHITESPACE_SQL
from textgraph.sources.tables import read_table, write_quarantine

TAG = "A"


def _entries(spark: SparkSession, tables_dir: str) -> parsers.Parsed:
    return parsers.parse_matrix_entries(read_table(spark, tables_dir, "matrix_lines", ["line_id", "line"]))


def parse_matrix_entries(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed ``line_id, matrix, i, j, value`` entries of the valid lines; the others go to the quarantine."""
    parsed = _entries(spark, tables_dir)
    write_quarantine(parsed.quarantine, quarantine_path, "matrix-lines")
    return parsed.rows


def quarantine_matrix_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines with their id and field count."""
    return _entries(spark, tables_dir).quarantine


def matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate extent and stored-row count of matrix A."""
    return matrix.matrix_shape(_entries(spark, tables_dir).rows, TAG)


def matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row form of matrix A, cells added and ordered by column."""
    return matrix.matrix_rows(_entries(spark, tables_dir).rows, TAG)


def matrix_shape_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extent, stored rows and entry count of every tagged matrix."""
    return matrix.matrix_shape_per_tag(_entries(spark, tables_dir).rows)


def matrix_duplicate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells given by more than one valid line."""
    return matrix.duplicate_cells(_entries(spark, tables_dir).rows)


# -- expected-result SQL -----------------------------------------------------------------------

CHECKED_MATRIX_LINES_SQL = f"""
SELECT line_id, line, f, len(f) AS n_fields,
       coalesce(len(f) = 4
         AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
         AND regexp_full_match(f[4], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         AND try_cast(f[2] AS BIGINT) IS NOT NULL AND try_cast(f[3] AS BIGINT) IS NOT NULL, false) AS ok
FROM (SELECT line_id, line, string_split(trim(line, {WHITESPACE_SQL}), ' ') AS f FROM matrix_lines)
"""

MATRIX_ENTRIES_SQL = f"""
SELECT line_id, f[1] AS matrix, f[2]::BIGINT AS i, f[3]::BIGINT AS j, f[4]::DOUBLE AS value
FROM ({CHECKED_MATRIX_LINES_SQL}) WHERE ok
"""

INVALID_MATRIX_LINES_SQL = f"SELECT line_id, line, n_fields::INTEGER AS n_fields FROM ({CHECKED_MATRIX_LINES_SQL}) WHERE NOT ok"

MATRIX_A_SHAPE_SQL = f"""
SELECT coalesce(max(i) + 1, 0)::BIGINT AS n_rows, coalesce(max(j) + 1, 0)::BIGINT AS n_cols,
       count(DISTINCT i)::BIGINT AS n_stored_rows
FROM ({MATRIX_ENTRIES_SQL}) WHERE matrix = 'A'
"""

MATRIX_A_SHAPE_BOTH_FORMS_SQL = f"SELECT n_rows, n_cols, n_stored_rows, n_cols AS row_form_cols FROM ({MATRIX_A_SHAPE_SQL})"

MATRIX_A_ROWS_SQL = f"""
SELECT i, list({{'j': j, 'value': value}} ORDER BY j) AS entries FROM (
  SELECT i, j, sum(value) AS value FROM ({MATRIX_ENTRIES_SQL}) WHERE matrix = 'A' GROUP BY i, j
) GROUP BY i
"""

MATRIX_SHAPE_PER_TAG_SQL = f"""
SELECT matrix, (max(i) + 1)::BIGINT AS n_rows, (max(j) + 1)::BIGINT AS n_cols,
       count(DISTINCT i)::BIGINT AS n_stored_rows, count(*)::BIGINT AS n_entries
FROM ({MATRIX_ENTRIES_SQL}) GROUP BY matrix
"""

DUPLICATE_MATRIX_CELLS_SQL = f"""
SELECT matrix, i, j, count(*)::BIGINT AS n_lines, count(DISTINCT value)::BIGINT AS n_values, sum(value) AS total
FROM ({MATRIX_ENTRIES_SQL}) GROUP BY matrix, i, j HAVING count(*) >= 2
"""
