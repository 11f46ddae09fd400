"""The rank output format: one ``('id', rank)`` text line per ranked node."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.functions.text import col_of

# Java prints a double in exponent form below 1e-3 and from 1e7 up, Python below 1e-4
# and from 1e16 up. Both print the shortest digits that read back as the same double.
_JAVA_EXPONENT_FORM = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
_PLAIN_FROM_EXPONENT, _PLAIN_TO_EXPONENT = -4, 16


def python_float_text(value: Column | str) -> Column:
    """A double as Python's ``repr`` writes it: ``0.15``, ``1.0``, ``123456789.0``, ``1e+16``."""
    value = col_of(value)
    text = value.cast("string")
    sign = F.regexp_extract(text, _JAVA_EXPONENT_FORM, 1)
    lead = F.regexp_extract(text, _JAVA_EXPONENT_FORM, 2)
    fraction = F.regexp_replace(F.regexp_extract(text, _JAVA_EXPONENT_FORM, 3), "0+$", "")
    exponent = F.regexp_extract(text, _JAVA_EXPONENT_FORM, 4).try_cast("int")
    digits = F.concat(lead, fraction)
    n_digits = F.length(digits)
    # Plain notation for an exponent e >= 0: the first e+1 digits (padded with zeros)
    # before the point, the rest (or a single 0) after it.
    whole = F.when(n_digits <= exponent + 1, F.rpad(digits, exponent + 1, "0")).otherwise(
        F.substr(digits, F.lit(1), exponent + 1)
    )
    after = F.when(n_digits <= exponent + 1, F.lit("0")).otherwise(F.substr(digits, exponent + 2))
    plain_large = F.concat(sign, whole, F.lit("."), after)
    # Plain notation for a negative exponent: zeros after the point, then the digits.
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    mantissa = F.when(fraction == "", lead).otherwise(F.concat(lead, F.lit("."), fraction))
    exp_sign = F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+"))
    exp_digits = F.abs(exponent).cast("string")
    exp_digits = F.when(F.length(exp_digits) < 2, F.concat(F.lit("0"), exp_digits)).otherwise(exp_digits)
    scientific = F.concat(sign, mantissa, F.lit("e"), exp_sign, exp_digits)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(value), F.lit("nan"))
        .when(value == float("inf"), F.lit("inf"))
        .when(value == float("-inf"), F.lit("-inf"))
        .when(exponent.isNull(), text)
        .when((exponent >= 0) & (exponent < _PLAIN_TO_EXPONENT), plain_large)
        .when((exponent < 0) & (exponent >= _PLAIN_FROM_EXPONENT), plain_small)
        .otherwise(scientific)
    )


def python_str_text(value: Column | str) -> Column:
    """A string as Python's ``repr`` quotes it, for the characters ids are made of.

    Single quotes are used unless the text holds a single quote and no double quote;
    backslashes are doubled.
    """
    value = col_of(value)
    escaped = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    use_double = F.contains(value, F.lit("'")) & ~F.contains(value, F.lit('"'))
    single = F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    return F.when(use_double, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(single)


def rank_line(id_col: Column | str = "id", rank_col: Column | str = "rank") -> Column:
    """``('id', rank)``: the text of a Python ``(id, rank)`` tuple."""
    return F.concat(F.lit("("), python_str_text(id_col), F.lit(", "), python_float_text(rank_col), F.lit(")"))


def format_rank_lines(ranks: DataFrame) -> DataFrame:
    """One ``line`` per ``(id, rank)`` row."""
    return ranks.select(rank_line("id", "rank").alias("line"))


def write_rank_lines(ranks: DataFrame, path: str) -> None:
    """Write the rank lines as text part files into a new folder; fails if ``path`` exists."""
    format_rank_lines(ranks).write.mode("errorifexists").text(path)
