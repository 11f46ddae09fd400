"""Parsers for the raw line formats.

Each parser returns the typed rows of the well-formed lines together with a
quarantine of the malformed ones, so a bad line never fails a job and is never
silently lost. Both halves are lazy DataFrames over the same input; every input line
lands in exactly one of them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.text import split_fields, strip_whitespace
from textgraph.sources.tables import read_numbered_lines

# The patterns cover the whole field: $ would let a final line end pass.
# A decimal number with optional sign, fraction and exponent, e.g. -1, 0.25, 1.234e-03.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS = r"\A[0-9]+\z"
# Month and day of one or two digits and a four-digit year, as in 7/18/2024.
MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# The accomplice field that means "none" (compared exactly; lower-case null is a name).
NO_ACCOMPLICES = "NULL"


class Parsed(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def _quarantine(lines: DataFrame, bad: Column, n_fields: Column, id_col: str, line_col: str) -> DataFrame:
    return lines.where(bad).select(
        F.col(id_col).alias("line_id"), F.col(line_col).alias("line"), n_fields.cast("int").alias("n_fields")
    )


def parse_friend_edges(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> Parsed:
    """``person friend`` lines into directed edges ``line_id, src, dst``.

    A line is valid when splitting at single spaces gives exactly two non-empty
    fields. Names are kept exactly (no trimming or case folding); repeated lines give
    repeated edges and self-pairs are kept.
    """
    fields = split_fields(F.col(line_col), " ")
    n = F.size(fields)
    valid = (n == 2) & (F.get(fields, 0) != "") & (F.get(fields, 1) != "")
    rows = lines.where(valid).select(
        F.col(id_col).alias("line_id"), F.get(fields, 0).alias("src"), F.get(fields, 1).alias("dst")
    )
    return Parsed(rows, _quarantine(lines, ~valid, n, id_col, line_col))


def incident_date(date_text: Column) -> Column:
    """``M/d/yyyy`` text as a DATE; null unless it names a real calendar day."""
    return F.when(date_text.rlike(MONTH_DAY_YEAR), F.try_to_date(date_text, "M/d/yyyy"))


def parse_incidents(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> Parsed:
    """``name M/d/yyyy city accomplices [offence]`` lines into typed incident records.

    Lines with 4 or 5 space-separated fields are valid. The accomplice field is split
    at commas in written order (empty pieces kept), or is an empty list when it is
    exactly ``NULL``. A bad date becomes null and the record is kept; ``date_text``
    holds the field as written.
    """
    fields = split_fields(F.col(line_col), " ")
    n = F.size(fields)
    valid = n.isin(4, 5)
    accomplice_field = F.get(fields, 3)
    rows = lines.where(valid).select(
        F.col(id_col).alias("line_id"),
        F.get(fields, 0).alias("name"),
        incident_date(F.get(fields, 1)).alias("incident_date"),
        F.get(fields, 2).alias("city"),
        F.when(accomplice_field == NO_ACCOMPLICES, F.array().cast("array<string>"))
        .otherwise(split_fields(accomplice_field, ","))
        .alias("accomplices"),
        F.get(fields, 4).alias("offence"),
        F.get(fields, 1).alias("date_text"),
    )
    return Parsed(rows, _quarantine(lines, ~valid, n, id_col, line_col))


def parse_link_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``page target target ...`` lines into ``line_id, src, targets``.

    The first space-separated piece is the source and the rest its targets, empty
    pieces included. Ids stay text. Every line is well formed, so there is no
    quarantine.
    """
    fields = split_fields(F.col(line_col), " ")
    return lines.select(
        F.col(id_col).alias("line_id"),
        F.get(fields, 0).alias("src"),
        F.slice(fields, 2, F.size(fields) - 1).alias("targets"),
    )


def adjacency_lists(link_rows: DataFrame) -> DataFrame:
    """One row per source: ``src``, all targets of its lines sorted (``dsts``) and ``n_lines``.

    Lines repeating a source are merged; repeated targets and self-links are kept.
    A source's list is bounded by its out-degree.
    """
    return link_rows.groupBy("src").agg(
        F.array_sort(F.flatten(F.collect_list("targets"))).alias("dsts"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def parse_matrix_entries(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> Parsed:
    """``tag i j value`` lines into ``line_id, matrix, i, j, value``.

    The line is trimmed of surrounding whitespace and must then split at single
    spaces into exactly four fields: a tag (kept exactly, so ``a`` and ``A`` differ),
    two indices of decimal digits that fit a 64-bit integer, and a decimal value with
    optional sign, fraction and exponent. Anything else (``n/a``, ``12.0`` as an index,
    three or five fields) goes to the quarantine with its field count.
    """
    fields = split_fields(strip_whitespace(F.col(line_col)), " ")
    n = F.size(fields)
    i_text, j_text, value_text = F.get(fields, 1), F.get(fields, 2), F.get(fields, 3)
    i, j = i_text.try_cast("bigint"), j_text.try_cast("bigint")
    valid = (
        (n == 4)
        & i_text.rlike(DIGITS)
        & j_text.rlike(DIGITS)
        & value_text.rlike(DECIMAL_NUMBER)
        & i.isNotNull()
        & j.isNotNull()
    )
    valid = F.coalesce(valid, F.lit(False))
    rows = lines.where(valid).select(
        F.col(id_col).alias("line_id"),
        F.get(fields, 0).alias("matrix"),
        i.alias("i"),
        j.alias("j"),
        value_text.cast("double").alias("value"),
    )
    return Parsed(rows, _quarantine(lines, ~valid, n, id_col, line_col))


def read_edges(spark: SparkSession, path: str) -> Parsed:
    """Friendship edges from ``person friend`` text files."""
    return parse_friend_edges(read_numbered_lines(spark, path))


def read_incidents(spark: SparkSession, path: str) -> Parsed:
    """Incident records from ``name M/d/yyyy city accomplices [offence]`` text files."""
    return parse_incidents(read_numbered_lines(spark, path))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """One adjacency row per source from ``page target ...`` text files."""
    return adjacency_lists(parse_link_lines(read_numbered_lines(spark, path)))


def read_matrix_entries(spark: SparkSession, path: str) -> Parsed:
    """Validated matrix entries from ``tag i j value`` text files."""
    return parse_matrix_entries(read_numbered_lines(spark, path))
