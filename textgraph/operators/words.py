"""Word statistics over text lines.

Words are the pieces between single spaces of a line (see ``split_words``). Counting
is a hash aggregation with a map-side partial step, so frequent words are combined
inside each task before the shuffle and a Zipf head does not skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.functions.ordering import top_k, top_k_per_group, with_position
from textgraph.functions.text import drop_byte_order_mark, split_words, strip_whitespace
from textgraph.session import cut_lineage


def by_count_desc() -> tuple:
    """Count descending, then word ascending in code-point order (a total order)."""
    return (F.col("n").desc(), F.col("word").asc())


def by_count_asc() -> tuple:
    """Count ascending, then word ascending in code-point order (a total order)."""
    return (F.col("n").asc(), F.col("word").asc())


def strip_lines(lines: DataFrame, text_col: str = "text", first_line: str = "line_no") -> DataFrame:
    """Drop a byte-order mark opening a book (its line 1) and trim whitespace on every line.

    Lines that become empty are kept; other columns are unchanged.
    """
    text = drop_byte_order_mark(F.col(text_col), F.col(first_line) == 1)
    return lines.withColumn(text_col, strip_whitespace(text))


def tokens(lines: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence (column ``word``), with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(split_words(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """``[by...,] word, n``: occurrences of every word, within each ``by`` group if given."""
    return tokens(lines, text_col, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """``place, word, n``: the k most frequent words, ties settled by word (code-point order)."""
    return top_k(counts, k, by_count_desc()).select("place", "word", "n")


def top_words_per_group(counts: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """``group..., place, word, n``: the k most frequent words of every group."""
    ranked = top_k_per_group(counts, group, k, by_count_desc())
    return ranked.select(*group, "place", "word", "n")


def words_by_frequency(counts: DataFrame, ascending: bool = False) -> DataFrame:
    """``place, word, n``: the whole vocabulary numbered by count, then by word.

    Places run from 1 to the vocabulary size without gaps; see ``with_position`` for
    how this avoids a single-task global window.
    """
    order = by_count_asc() if ascending else by_count_desc()
    return with_position(counts, order).select("place", "word", "n")


def vocabulary_in_both_orders(counts: DataFrame) -> DataFrame:
    """``word, n, place_desc, place_asc``: every word with its place in both count orders.

    Words of equal count stand in the same order in both, so one sort gives both places:
    the ascending one differs by the words with a lower count instead of a higher one.
    """
    placed = with_position(counts, by_count_desc(), "place_desc")
    # One row per distinct count, of which there are at most about the square root of twice the words' occurrences.
    levels = placed.groupBy("n").agg(F.count(F.lit(1)).alias("_same"))
    lower = F.sum("_same").over(Window.orderBy("n")) - F.col("_same")
    higher = F.sum("_same").over(Window.orderBy(F.desc("n"))) - F.col("_same")
    shift = levels.select("n", (lower - higher).alias("_shift"))
    return placed.join(shift, "n").select("word", "n", "place_desc", (F.col("place_desc") + F.col("_shift")).alias("place_asc"))


def keywords(lines: DataFrame, group: str, k: int = 10, text_col: str = "text") -> DataFrame:
    """``<group>, place, word, n, score``: the k words of every group that set it apart from the others.

    The score is n * ln(N / d), rounded to six decimals, for a word that occurs n times in
    the group and in d of N groups; a word of every group scores 0. Empty words are left
    out, and ties are settled by word.
    """
    counts = cut_lineage(word_count(lines, text_col, [group]).where("word <> ''"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_d"))
    groups = lines.agg(F.count_distinct(group).alias("_groups"))
    score = F.round(F.col("n") * F.ln(F.col("_groups") / F.col("_d")), 6)
    scored = counts.join(spread, "word").crossJoin(F.broadcast(groups)).withColumn("score", score)
    ranked = top_k_per_group(scored, [group], k, (F.col("score").desc(), F.col("word").asc()))
    return ranked.select(group, "place", "word", "n", "score")


def successive_words(lines: DataFrame, group: str, block_lines: int = 4096, text_col: str = "text") -> DataFrame:
    """``a, b``: every two successive non-empty words of a group, also from one line to the next.

    Lines are in order of ``line_no``, then ``line_id``. Only the first and last word of a line
    take part in finding its neighbour, within blocks of ``block_lines`` line numbers, and
    one row for each block links it with the next, so a large group needs no single task.
    """
    words = lines.select(group, "line_no", "line_id", F.filter(split_words(text_col), lambda word: word != "").alias("words"))
    words = words.where(F.size("words") > 0)
    others = F.size("words") - 1
    within = F.zip_with(F.slice("words", F.lit(1), others), F.slice("words", F.lit(2), others), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    place = F.struct("line_no", "line_id")
    ends = words.select(group, F.floor(F.col("line_no") / block_lines).alias("block"), place.alias("place"), F.get("words", F.lit(0)).alias("first"), F.element_at("words", -1).alias("a"))
    next_line = F.lead("first").over(Window.partitionBy(group, "block").orderBy("place"))
    blocks = ends.groupBy(group, "block").agg(F.min_by("first", "place").alias("first"), F.max_by("a", "place").alias("a"))
    next_block = F.lead("first").over(Window.partitionBy(group).orderBy("block"))
    across = ends.select("a", next_line.alias("b")).unionByName(blocks.select("a", next_block.alias("b")))
    return words.select(F.inline(within)).unionByName(across.where(F.col("b").isNotNull()))


def phrases(pairs: DataFrame, k: int = 100, least: int = 5) -> DataFrame:
    """``place, a, b, n, score``: the ``k`` pairs whose words stand together far more often than by chance.

    The score is the log-likelihood ratio of the four cells "first word is a or not, second
    word is b or not", rounded to four decimals. Pairs seen fewer than ``least`` times, or
    no more often than chance has it, are left out. Ties are settled by a, then b.
    """
    counts = cut_lineage(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    firsts = counts.groupBy("a").agg(F.sum("n").cast("double").alias("_a"))
    seconds = counts.groupBy("b").agg(F.sum("n").cast("double").alias("_b"))
    total = counts.agg(F.sum("n").cast("double").alias("_all"))
    known = counts.where(F.col("n") >= least).join(firsts, "a").join(seconds, "b").crossJoin(F.broadcast(total))
    n, with_a, with_b, every = (F.col(name) for name in ("n", "_a", "_b", "_all"))

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / (row * column / every))).otherwise(0.0)

    ratio = cell(n, with_a, with_b) + cell(with_a - n, with_a, every - with_b)
    ratio = ratio + cell(with_b - n, every - with_a, with_b) + cell(every - with_a - with_b + n, every - with_a, every - with_b)
    scored = known.where(n > with_a * with_b / every).withColumn("score", F.round(2 * ratio, 4))
    return top_k(scored, k, (F.desc("score"), F.asc("a"), F.asc("b"))).select("place", "a", "b", "n", "score")


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """``file, word, n, first_line``: the words of every file and the number of the first line with each.

    ``lines`` are those of ``read_placed_lines``. They are trimmed, empty words are left
    out, and lines are numbered from 1. Words are counted within each block of a file; the
    lines of the blocks before it are added after that, so a large file needs no single task.
    """
    words = lines.select("file", "block", "row", F.explode(split_words(strip_whitespace("line"))).alias("word"))
    counts = cut_lineage(
        words.groupBy("file", "block", "word").agg(
            F.count(F.lit(1)).alias("n"), F.min("row").alias("first"), F.max("row").alias("last")
        )
    )
    # Every line has a word, if only an empty one, so the rows of a block are all seen.
    blocks = counts.groupBy("file", "block").agg(F.min("first").alias("start"), F.max("last").alias("end"))
    size = F.col("end") - F.col("start") + 1
    until = F.sum(size).over(Window.partitionBy("file").orderBy("block"))
    shifts = blocks.select("file", "block", (until - size + 1 - F.col("start")).alias("shift"))
    numbered = counts.where("word <> ''").join(shifts, ["file", "block"])
    return numbered.groupBy("file", "word").agg(
        F.sum("n").alias("n"), F.min(F.col("first") + F.col("shift")).alias("first_line")
    )


def vocabulary_size(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: ``n_words`` distinct words (the empty word counts once), ``n_tokens`` occurrences."""
    counts = word_count(lines, text_col)
    return counts.agg(F.count(F.lit(1)).alias("n_words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_tokens"))


def vocabulary_size_per_group(lines: DataFrame, group: str, text_col: str = "text") -> DataFrame:
    """Per group: ``n_lines``, ``n_words`` distinct words, ``n_tokens`` occurrences.

    One pass over the lines: every line has exactly one word at position 0, so the
    lines are counted among the word occurrences and no second scan is needed.
    """
    exploded = lines.select(group, F.posexplode(split_words(text_col)).alias("pos", "word"))
    per_word = exploded.groupBy(group, "word").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("pos") == 0).alias("starts")
    )
    return per_word.groupBy(group).agg(
        F.sum("starts").alias("n_lines"), F.count(F.lit(1)).alias("n_words"), F.sum("n").alias("n_tokens")
    )


def approx_vocabulary_size(lines: DataFrame, text_col: str = "text", rsd: float = 0.01) -> DataFrame:
    """One row: ``n_words_est`` from a HyperLogLog++ sketch, and the exact ``n_tokens``.

    Each task keeps one fixed-size sketch, so no per-word state crosses the network.
    ``rsd`` is the relative standard deviation of the estimate.
    """
    words = tokens(lines, text_col)
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_words_est"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def add_counts(stored: DataFrame, batch: DataFrame, key: str = "word", value: str = "n") -> DataFrame:
    """Upsert merge for counts: add the batch's counts to stored keys, insert new keys."""
    s, b = stored.alias("s"), batch.alias("b")
    return s.join(b, F.col(f"s.{key}") == F.col(f"b.{key}"), "full_outer").select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"b.{key}")).alias(key),
        (F.coalesce(F.col(f"s.{value}"), F.lit(0)) + F.coalesce(F.col(f"b.{value}"), F.lit(0))).alias(value),
    )
