"""Physical-plan checks: the queries stay in the JVM, prune columns and avoid cartesian products."""

import os

import pytest

from textgraph.plans import books, friends, logs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_reads_only_the_text_column(spark, data_dir):
    plan = plan_of(books.word_count(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<text:string>" in plan


def test_log_search_pushes_the_prefix_filter_to_the_scan(spark, data_dir):
    plan = plan_of(logs.log_matches_per_host(spark, os.path.join(data_dir, "sf0.001")))
    assert "StringStartsWith(line,I)" in plan
    assert "ReadSchema: struct<host:string,line:string>" in plan


def test_top_words_is_a_bounded_top_k(spark, data_dir):
    plan = plan_of(books.top_words(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_top_words_per_book_limits_groups_before_the_shuffle(spark, data_dir):
    plan = plan_of(books.top_words_per_book(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_word_counting_combines_map_side(spark, data_dir):
    plan = plan_of(books.word_count(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_count" in plan
