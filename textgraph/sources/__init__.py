"""Readers, parsers with quarantine, the rank-line sink and the snapshot table."""

from textgraph.sources.parsers import (
    Parsed,
    adjacency_lists,
    parse_friend_edges,
    parse_incidents,
    parse_link_lines,
    parse_matrix_entries,
    read_adjacency,
    read_edges,
    read_incidents,
    read_matrix_entries,
)
from textgraph.sources.rank_text import format_rank_lines, rank_line, write_rank_lines
from textgraph.sources.store import SnapshotTable
from textgraph.sources.tables import read_lines, read_numbered_lines, read_table, table_path

__all__ = [
    "Parsed",
    "SnapshotTable",
    "adjacency_lists",
    "parse_friend_edges",
    "parse_incidents",
    "parse_link_lines",
    "parse_matrix_entries",
    "rank_line",
    "read_adjacency",
    "read_edges",
    "read_incidents",
    "read_lines",
    "read_matrix_entries",
    "read_numbered_lines",
    "read_table",
    "table_path",
    "write_rank_lines",
]
