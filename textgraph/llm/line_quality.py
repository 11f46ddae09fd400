"""Quality rules for documents, led by how many documents of a host share a line.

Lines that many documents of a host repeat are navigation, notices and the like, however
large the host is. They are removed, and a document of which little else is left is
rejected. Exact and near copies of a document count once, so copying a good page does not
condemn it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.joins import broadcast_if_small
from textgraph.llm.similarity_join import link_similar
from textgraph.llm.text import RollingHash, WordHasher, slices, text_bytes
from textgraph.session import cut_lineage, delete_path, scratch_path
from textgraph.sources.tables import read_table

# A line is removed if at least so many of the host's documents hold it.
LINE_DOCUMENTS = 20
# A document is rejected if less than this share of its words is left.
WORDS_LEFT = 0.2

WORD = r"[^\x20\x09-\x0D]+"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _line_key(host: str, line: Column) -> Column:
    """A hash of a host's line that ignores case, the amount of white space, and digits' values."""
    return F.xxhash64(host, F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D]+", " "), "[0-9]", "0")))


def _page(host: str, text: str) -> Column:
    """A hash that the exact copies of a document within a host share."""
    return F.xxhash64(host, text)


def _groups(docs: DataFrame, host: str, text: str, pages: DataFrame) -> DataFrame:
    """Each of ``pages`` with its ``group``: the pages that similar five-word shingles link it with."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "pages")
    texts = docs.select(_page(host, text).alias("page"), F.col(text).alias("text")).join(broadcast_if_small(pages), "page", "left_semi")
    # Only copies have to meet, so that one of them is kept; all other texts stay where they are.
    copied = cut_lineage(texts.groupBy("page").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1").select("page"))
    copied = broadcast_if_small(copied)
    kept = texts.join(copied, "page", "left_semi").groupBy("page").agg(F.first("text").alias("text"))
    texts.join(copied, "page", "left_anti").unionByName(kept).write.parquet(path)
    groups = cut_lineage(link_similar(spark.read.parquet(path), "page").select("page", F.col("component_id").alias("group")))
    delete_path(spark, path)
    return groups


def shared_lines(docs: DataFrame, host: str, text: str, least: int = LINE_DOCUMENTS) -> DataFrame:
    """Per ``page`` with such lines: ``lines``, the keys of those that at least ``least`` documents of its host hold.

    Near copies, looked for among the pages that have such a line, count as one document.
    A list is no longer than its page, whatever the size of the host.
    """
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: line.rlike(WORD))
    keys = F.array_distinct(F.transform(lines, lambda line: _line_key(host, line)))
    held = docs.select(_page(host, text).alias("page"), F.explode(keys).alias("line"))
    often = cut_lineage(held.groupBy("line").agg(F.count_distinct("page").alias("pages")).filter(F.col("pages") >= least).select("line"))
    held = cut_lineage(held.join(broadcast_if_small(often), "line", "left_semi").distinct())
    if not held.isEmpty():
        groups = _groups(docs, host, text, cut_lineage(held.select("page").distinct()))
        counts = held.join(broadcast_if_small(groups), "page").groupBy("line").agg(F.count_distinct("group").alias("documents"))
        common = cut_lineage(counts.filter(F.col("documents") >= least).select("line"))
        held = held.join(broadcast_if_small(common), "line", "left_semi")
    return held.groupBy("page").agg(F.collect_list("line").alias("lines"))


def text_statistics(texts: list[bytes], hasher: WordHasher, rolling: RollingHash) -> dict[str, np.ndarray]:
    """The figures named in STATISTICS for each text."""
    data = np.frombuffer(b"".join([t + b" " for t in texts]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    white, symbol = np.zeros(256, bool), np.zeros(256, bool)
    white[[9, 10, 11, 12, 13, 32]] = True
    symbol[list(b"#*$%&|<>")] = True

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[np.concatenate(([0], at))])

    words, bounds = hasher(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    repeated = np.zeros(len(words) + 1, np.int64)
    if len(words) > 2:
        starts = np.flatnonzero(owner[:-2] == owner[2:])
        windows = rolling.spans(words, starts, starts + 3) + owner[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        twice = starts[counts[which] > 1]
        np.add.at(repeated, twice, 1)
        np.add.at(repeated, twice + 3, -1)
    duplicates = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.strip()]
        duplicates.append(len(lines) - len(set(lines)))
    return {
        "n_words": np.diff(bounds),
        "word_chars": per_text(((data & 0xC0) != 0x80) & ~white[data], ends),
        "n_symbols": per_text(symbol[data], ends),
        "n_dup_lines": np.array(duplicates, np.int64),
        "n_repeat_words": per_text(np.cumsum(repeated)[:-1] > 0, bounds[1:]),
    }


def _add_statistics(column: str):
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, rolling = WordHasher(), RollingHash()
        for batch in slices(batches, column):
            found = text_statistics(text_bytes(batch.column(column)), hasher, rolling)
            columns = [*batch.columns, *(pa.array(found[name], pa.int64()) for name in STATISTICS)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *STATISTICS])

    return add


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with the figures of STATISTICS for the text as given, ``clean_text``, ``base_failed`` and ``kept``.

    ``clean_text`` lacks the lines that many documents of the host share. A document
    fails the base rules with under 50 words, or with more than half of them in word
    triples that it repeats. It is kept if it passes and enough of its words are left.
    Null and empty texts have no words and fail. Null hosts are one host. Repeated rows
    are judged alike, an empty table gives no rows, and input columns that bear the name
    of a result are replaced.
    """
    docs = docs.drop(*STATISTICS, "clean_text", "base_failed", "kept", "_page", "_lines")
    shared = cut_lineage(shared_lines(docs, host, text)).select(F.col("page").alias("_page"), F.col("lines").alias("_lines"))
    marked = docs.join(broadcast_if_small(shared), _page(host, text) == F.col("_page"), "left")
    others = F.filter(F.split(F.col(text), "\n"), lambda line: ~F.array_contains(F.col("_lines"), _line_key(host, line)))
    clean = F.when(F.col("_lines").isNull(), F.col(text)).otherwise(F.array_join(others, "\n"))
    cleaned = marked.select(*docs.columns, clean.alias("clean_text"))
    schema = T.StructType(cleaned.schema.fields + [T.StructField(name, T.LongType()) for name in STATISTICS])
    judged = cleaned.mapInArrow(_add_statistics(text), schema)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.when(F.col("clean_text") == F.col(text), F.col("n_words")).otherwise(F.regexp_count("clean_text", F.lit(WORD)))
    judged = judged.withColumn("base_failed", base_failed)
    return judged.withColumn("kept", F.coalesce(~F.col("base_failed") & (left >= WORDS_LEFT * F.col("n_words")), F.lit(False)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality figures and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    return judge_documents(docs).select("doc_id", *STATISTICS, "base_failed", "kept")
