"""Fill-in-the-middle training texts: a stretch from the middle of a text is moved to its end.

A text is cut into units, a word with the white space before it or white space at the
end. Counting them gives the range that two cuts are drawn from. One match of a pattern
made for the row, with a counted group for the units before each cut, then lays the three
parts out in their new order. Its groups are possessive, so a text is gone through once,
however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.sources.tables import read_table

UNIT = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# How each form lays out the parts, as groups of the cutting pattern and of the one that reads it back.
LAYOUTS = {
    "psm": (f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)$", "$1$3$2"),
    "spm": (f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2", f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)$", "$2$3$1"),
}


def _by_form(form: Column, part: int) -> Column:
    return F.when(form == "psm", LAYOUTS["psm"][part]).otherwise(LAYOUTS["spm"][part])


def restore_text(output: Column, form: Column) -> Column:
    """The original text, from a transformed one and its form."""
    return F.when(form == "plain", output).otherwise(F.regexp_replace(output, _by_form(form, 1), _by_form(form, 2)))


def _length_between(output: Column, tag: str, following: str | None) -> Column:
    """Code points from a tag to the following one, or to the end."""
    start = F.instr(output, tag) + len(tag)
    return ((F.instr(output, following) if following else F.char_length(output) + 1) - start).cast("long")


def fill_in_middle(
    docs: DataFrame, seed: int = 42, percent: int = 50, percent_spm: int = 80, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    ``n`` counts the units of the text. ``percent`` of the documents are transformed:
    ``percent_spm`` of those to suffix, prefix, middle, the others to prefix, suffix,
    middle. All draws come from a hash of the seed and the id, so reruns agree and rows
    that share an id are cut alike. Null and empty texts, and those that hold one of the
    three tags, stay ``plain``, with null lengths. A null id draws as an empty one. An
    empty table gives no rows, and input columns that bear the name of a result are
    replaced.
    """
    docs = docs.drop("n", "form", "output", "prefix_chars", "middle_chars", "_text", "_draws", "_first", "_last")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))
    counted = docs.select(
        "*",
        F.coalesce(text, F.lit("")).alias("_text"),
        draws.alias("_draws"),
        F.coalesce(F.regexp_count(text, F.lit(UNIT)), F.lit(0)).cast("long").alias("n"),
    )
    tagged = F.col("_text").contains(PREFIX) | F.col("_text").contains(SUFFIX) | F.col("_text").contains(MIDDLE)
    plain = (F.col("_text") == "") | tagged | (F.col("_draws")[2] % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("_draws")[3] % 100 < percent_spm, "spm").otherwise("psm")
    cuts = [F.col("_draws")[i] % (F.col("n") + 1) for i in range(2)]
    drawn = counted.select("*", form.alias("form"), F.least(*cuts).alias("_first"), F.greatest(*cuts).alias("_last"))
    pattern = F.format_string(f"(?s)^((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)$", "_first", F.col("_last") - F.col("_first"))
    output = F.when(F.col("form") == "plain", F.col("_text")).otherwise(F.regexp_replace("_text", pattern, _by_form(F.col("form"), 0)))
    made = drawn.withColumn("output", output)
    prefix = F.when(F.col("form") == "psm", _length_between(F.col("output"), PREFIX, SUFFIX)).when(
        F.col("form") == "spm", _length_between(F.col("output"), PREFIX, MIDDLE)
    )
    middle = F.when(F.col("form") != "plain", _length_between(F.col("output"), MIDDLE, None))
    return made.select(*docs.columns, "n", "form", "output", prefix.alias("prefix_chars"), middle.alias("middle_chars"))


def documents_with_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut, with the SHA-256 of its transformed text and of the text read back from that."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    restored = restore_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
