"""Joining large tables with tables that are commonly small, and thinning tables before a sample is taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Up to so many rows with so many bytes in all a table is copied to every executor.
BROADCAST_ROWS, BROADCAST_BYTES = 200_000, 32 << 20


def _width(field: T.StructField) -> Column:
    """About how many bytes a value takes."""
    if isinstance(field.dataType, T.ArrayType):
        return 8 * F.size(field.name)
    return F.octet_length(field.name) if isinstance(field.dataType, (T.StringType, T.BinaryType)) else F.lit(8)


def broadcast_if_small(table: DataFrame, most: int = BROADCAST_ROWS, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``most`` rows and ``most_bytes`` bytes, otherwise as it is.

    Give a stored or checkpointed table of plain values, text or arrays of numbers: it is read again to measure it.
    """
    if table.limit(most + 1).count() > most:
        return table
    widths = [F.coalesce(_width(field), F.lit(0)) for field in table.schema]
    size = table.agg(F.sum(sum(widths, F.lit(0)))).first()[0] or 0
    return F.broadcast(table) if size <= most_bytes else table


def in_hashed_share(text: Column, share: Column) -> Column:
    """Whether a text is among about a ``share`` of all texts, chosen by hash, so that copies go together and reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(text), 11) / F.lit(float(1 << 53)) < share
