from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textgraph.functions.text import WHITESPACE
from textgraph.operators import words
from textgraph.plans import books

LINES = ["red fish blue fish", "red  Fish ", "", "\tfish, red"]


def lines_df(spark, texts, with_numbers=False):
    rows = [(i, "b.txt", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, book string, line_no long, text string")


def as_dict(df):
    return {r["word"]: r["n"] for r in df.collect()}


def test_plain_counts_keep_empty_words_case_and_tabs(spark):
    got = as_dict(words.word_count(lines_df(spark, LINES)))
    assert got == {"": 3, "red": 3, "fish": 2, "\tfish,": 1, "Fish": 1, "blue": 1}


def test_stripped_counts(spark):
    got = as_dict(words.word_count(words.strip_lines(lines_df(spark, LINES))))
    assert got == {"red": 3, "": 2, "fish": 2, "Fish": 1, "blue": 1, "fish,": 1}


def test_byte_order_mark_dropped_only_on_first_line(spark):
    texts = ["﻿Hello world", "﻿again", " 　x "]
    got = [r["text"] for r in words.strip_lines(lines_df(spark, texts)).orderBy("line_id").collect()]
    assert got == ["Hello world", "﻿again", "x"]


def test_strip_matches_python_strip(spark):
    texts = [WHITESPACE + "a b" + WHITESPACE, "﻿ a ", "\x1c\x1dz ", "​q​"]
    got = [r["text"] for r in words.strip_lines(lines_df(spark, ["x"] + texts)).orderBy("line_id").collect()]
    assert got[1:] == [t.strip() for t in texts]


def test_top_words_orders_ties_by_word(spark):
    top = words.top_words(words.word_count(lines_df(spark, LINES)), 3).orderBy("place").collect()
    assert [(r["place"], r["word"], r["n"]) for r in top] == [(1, "", 3), (2, "red", 3), (3, "fish", 2)]


def test_positions_run_without_gaps_in_both_orders(spark):
    counts = words.word_count(lines_df(spark, LINES * 3 + ["z y x w v u t s r q p o n m"]))
    desc = words.words_by_frequency(counts).orderBy("place").collect()
    asc = words.words_by_frequency(counts, ascending=True).orderBy("place").collect()
    expected_desc = sorted(as_dict(counts).items(), key=lambda kv: (-kv[1], kv[0]))
    expected_asc = sorted(as_dict(counts).items(), key=lambda kv: (kv[1], kv[0]))
    assert [(r["word"], r["n"]) for r in desc] == expected_desc
    assert [(r["word"], r["n"]) for r in asc] == expected_asc
    assert [r["place"] for r in desc] == list(range(1, len(expected_desc) + 1))


def test_vocabulary_in_both_orders(spark):
    counts = words.word_count(lines_df(spark, LINES))
    rows = {r["word"]: (r["place_desc"], r["place_asc"]) for r in words.vocabulary_in_both_orders(counts).collect()}
    assert rows["red"] == (2, 6) and rows[""] == (1, 5) and rows["Fish"] == (5, 2) and rows["\tfish,"] == (4, 1)


def test_vocabulary_size_and_tokens(spark):
    row = words.vocabulary_size(lines_df(spark, LINES)).first()
    assert (row["n_words"], row["n_tokens"]) == (6, 11)


def test_vocabulary_per_group(spark):
    df = spark.createDataFrame([("a", "x y"), ("a", "x"), ("b", "")], "book string, text string")
    got = {r["book"]: (r["n_lines"], r["n_words"], r["n_tokens"]) for r in words.vocabulary_size_per_group(df, "book").collect()}
    assert got == {"a": (2, 2, 3), "b": (1, 1, 1)}


def test_top_words_per_group_keeps_small_groups(spark):
    df = spark.createDataFrame([("a", "x y x z z z"), ("b", "")], "book string, text string")
    counts = words.word_count(df, by=["book"])
    got = sorted((r["book"], r["place"], r["word"], r["n"]) for r in words.top_words_per_group(counts, ["book"], 2).collect())
    assert got == [("a", 1, "z", 3), ("a", 2, "x", 2), ("b", 1, "", 1)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ab \t ", max_size=12), min_size=1, max_size=15))
def test_counts_sum_to_spaces_plus_lines(spark, texts):
    got = as_dict(words.word_count(lines_df(spark, texts)))
    assert got == Counter(w for t in texts for w in t.split(" "))
    assert sum(got.values()) == len(texts) + sum(t.count(" ") for t in texts)


def test_approx_top_words_of_a_skewed_table(spark, workdir):
    # Zipf-like made-up words: word i occurs about 2000 / (i + 1) times.
    lines = [f"w{i}" for i in range(300) for _ in range(2000 // (i + 1))]
    lines_df(spark, lines).write.parquet(f"{workdir}/book_lines.parquet")
    top = books.approx_top_words(spark, workdir)
    assert "Python" not in top._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in top.sort("place").collect()] == [(i + 1, f"w{i}", 2000 // (i + 1)) for i in range(5)]


def test_approx_vocabulary_size_is_close(spark):
    df = spark.createDataFrame([(" ".join(f"t{i}_{j}" for j in range(50)),) for i in range(200)], "text string")
    row = words.approx_vocabulary_size(df).first()
    assert abs(row["n_words_est"] - 10000) / 10000 < 0.05
    assert row["n_tokens"] == 10000


def test_add_counts_merges(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n long")
    batch = spark.createDataFrame([("b", 5), ("c", 1)], "word string, n long")
    got = {r["word"]: r["n"] for r in words.add_counts(stored, batch).collect()}
    assert got == {"a": 1, "b": 7, "c": 1}


def test_word_count_plan_stays_in_the_jvm(spark):
    plan = words.top_words(words.word_count(lines_df(spark, LINES)), 3)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "TakeOrderedAndProject" in words.word_count(lines_df(spark, LINES)).orderBy(F.desc("n")).limit(3)._jdf.queryExecution().executedPlan().toString()
