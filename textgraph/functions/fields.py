"""Column expressions for tab-separated log records."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from textgraph.functions.text import col_of

TAB = "\t"


def has_field_separator(line: Column | str, sep: str = TAB) -> Column:
    return F.instr(col_of(line), sep) > 0


def leading_field(line: Column | str, sep: str = TAB) -> Column:
    """Text before the first separator; null for a line without one."""
    line = col_of(line)
    return F.when(has_field_separator(line, sep), F.substring_index(line, sep, 1))


def second_field(line: Column | str, sep: str = TAB) -> Column:
    """Text between the first and second separator, or after the first when there is one.

    Null for a line without a separator. Later fields are not part of it.
    """
    line = col_of(line)
    return F.when(
        has_field_separator(line, sep),
        F.substring_index(F.substring_index(line, sep, 2), sep, -1),
    )


def field_at(line: Column | str, number: int, sep: str = TAB) -> Column:
    """The field with the given number, counted from 0, empty ones included; null for a line with too few."""
    return F.get(F.split(col_of(line), re.escape(sep), number + 2), F.lit(number))
