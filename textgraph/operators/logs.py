"""Search and counting over tab-separated log records (``LEVEL<TAB>message[<TAB>...]``)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.functions.fields import TAB, field_at, has_field_separator, leading_field, second_field
from textgraph.functions.text import split_words


class Extracted(NamedTuple):
    messages: DataFrame
    quarantine: DataFrame


def selected(line: Column, prefix: str) -> Column:
    """Case-sensitive character prefix test (``I`` matches ``INFO``, ``It`` and ``Idle``)."""
    return line.startswith(prefix)


def extract_messages(
    logs: DataFrame,
    prefix: str = "I",
    line_col: str = "line",
    keep: Sequence[str] = ("log_id",),
    strict: bool = False,
    sep: str = TAB,
    field: int = 1,
) -> Extracted:
    """The message field of every line starting with ``prefix``.

    The message is the second tab-separated field, or the one that ``sep`` and ``field``
    (counted from 0) name. A selected line with too few fields has none: it goes to the
    quarantine, or with ``strict`` fails the job.
    """
    line = F.col(line_col)
    chosen = logs.where(selected(line, prefix))
    message = field_at(line, field, sep)
    if strict:
        message = F.coalesce(message, F.raise_error(F.concat(F.lit("log line without a message field: "), line)))
        return Extracted(chosen.select(*keep, message.alias("message")), chosen.limit(0))
    messages = chosen.where(message.isNotNull()).select(*keep, message.alias("message"))
    quarantine = chosen.where(message.isNull())
    return Extracted(messages, quarantine)


def count_matches(messages: DataFrame, needle: str, message_col: str = "message") -> DataFrame:
    """One row ``n``: messages containing ``needle`` (case-sensitive), each counted once."""
    return messages.agg(F.count_if(F.col(message_col).contains(needle)).alias("n"))


def match_counts(
    logs: DataFrame, prefix: str = "I", needle: str = "Spark", by: Sequence[str] = (), line_col: str = "line"
) -> DataFrame:
    """``[by...,] n_selected, n_quarantined, n_messages, n_matches`` in one pass over the lines.

    Selected lines start with ``prefix``; those without a tab are quarantined; the
    rest carry a message, which matches when it contains ``needle``.
    """
    line = F.col(line_col)
    has_tab = has_field_separator(line)
    chosen = logs.where(selected(line, prefix))
    return chosen.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_selected"),
        F.count_if(~has_tab).alias("n_quarantined"),
        F.count_if(has_tab).alias("n_messages"),
        F.count_if(has_tab & second_field(line).contains(needle)).alias("n_matches"),
    )


def level_counts(logs: DataFrame, line_col: str = "line") -> DataFrame:
    """``level, n``: lines per leading field; lines without a tab form the null level."""
    return logs.groupBy(leading_field(F.col(line_col)).alias("level")).agg(F.count(F.lit(1)).alias("n"))


def field_counts(
    logs: DataFrame, prefix: str, field: int, sep: str = TAB, name: str = "value", line_col: str = "line"
) -> DataFrame:
    """``<name>, n``: lines starting with ``prefix`` per value of one field, null for lines with too few fields."""
    chosen = logs.where(selected(F.col(line_col), prefix))
    return chosen.groupBy(field_at(line_col, field, sep).alias(name)).agg(F.count(F.lit(1)).alias("n"))


def message_patterns(logs: DataFrame, line_col: str = "line") -> DataFrame:
    """``pattern, n``: messages that are equal once every word holding a digit is replaced by ``#``.

    Words are the pieces between single spaces. Lines without a message are left out.
    """
    messages = logs.select(second_field(line_col).alias("message")).where("message IS NOT NULL")
    # A match begins only where a word does and never backtracks, so long words take linear time.
    pattern = F.regexp_replace("message", "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "#")
    return messages.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("n"))


def message_words(logs: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per word occurrence (``word``) in the message fields of all lines."""
    messages = logs.select(second_field(F.col(line_col)).alias("message")).where(F.col("message").isNotNull())
    return messages.select(F.explode(split_words("message")).alias("word"))


def distinct_records(logs: DataFrame, key: str = "log_id") -> DataFrame:
    """One row per record identity; re-delivered copies (identical rows) are dropped."""
    return logs.dropDuplicates([key])
