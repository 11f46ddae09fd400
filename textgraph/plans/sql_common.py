"""Shared pieces of the expected-result SQL (DuckDB dialect) that the query tests compare with.

The expected-result SQL states what a query returns in plain SQL over the stored tables,
registered as views under their table names.
"""

from __future__ import annotations

from textgraph.functions.text import WHITESPACE

# The trimmed characters as a DuckDB string expression, e.g. chr(9) || chr(10) || ...
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

TAB_SQL = "chr(9)"

# Pieces between single spaces of book_lines.text, one row per occurrence.
BOOK_WORDS_SQL = "SELECT unnest(string_split(text, ' ')) AS word FROM book_lines"

# book_lines.text without an opening byte-order mark on line 1, then trimmed.
STRIPPED_TEXT_SQL = (
    "trim(CASE WHEN line_no = 1 AND starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END, "
    + WHITESPACE_SQL
    + ")"
)

# The message field of a log line: between the first and second tab; null without a tab.
MESSAGE_SQL = f"CASE WHEN strpos(line, {TAB_SQL}) > 0 THEN split_part(line, {TAB_SQL}, 2) END"


def top_k_sql(counts_sql: str, k: int, place_type: str = "INTEGER") -> str:
    """The k rows of a ``word, n`` query with the highest n, ties by word, with their place."""
    return f"""
SELECT place, word, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, word)::{place_type} AS place, word, n FROM ({counts_sql})
) WHERE place <= {k}
"""


def count_words_sql(words_sql: str) -> str:
    """``word, n`` from a query yielding one ``word`` row per occurrence."""
    return f"SELECT word, count(*)::BIGINT AS n FROM ({words_sql}) GROUP BY word"
