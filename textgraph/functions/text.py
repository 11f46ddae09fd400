"""Column expressions for raw text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: U+0009 to U+000D, U+001C to U+001F,
# U+0020, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F
# and U+3000. The byte-order mark U+FEFF is not among them.
WHITESPACE = "".join(
    chr(code)
    for code in [
        *range(0x09, 0x0E),
        *range(0x1C, 0x20),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ]
)

BYTE_ORDER_MARK = "\ufeff"

# Words are the pieces between single spaces. Spark's split takes a regular
# expression; a lone space has no special meaning in one.
WORD_SEPARATOR = " "


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace as ``str.strip()`` does (tabs included)."""
    return F.btrim(col_of(text), F.lit(WHITESPACE))


def drop_byte_order_mark(text: Column | str, at_file_start: Column) -> Column:
    """Drop a U+FEFF that opens a file; ``at_file_start`` marks the first line of each file."""
    text = col_of(text)
    return F.when(at_file_start & text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(text)


def split_words(text: Column | str) -> Column:
    """Array of the pieces between single spaces; a line with k spaces gives k+1 words.

    Empty pieces are kept, so a blank line, a trailing space and a doubled space each
    yield an empty word. Case, punctuation and Unicode form are left as they are.
    """
    return F.split(col_of(text), WORD_SEPARATOR, -1)


def count_char(text: Column | str, char: str) -> Column:
    """Number of occurrences of one character in the text."""
    text = col_of(text)
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def word_occurrences(text: Column | str) -> Column:
    """Number of words in a line: its spaces plus one."""
    return count_char(text, WORD_SEPARATOR) + F.lit(1)


def split_fields(text: Column | str, sep: str = " ") -> Column:
    """Array of the fields between single occurrences of ``sep``, empty fields kept."""
    return F.split(col_of(text), re.escape(sep), -1)
