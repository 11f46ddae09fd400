"""Turns raw documents into packed training sequences.

The stages run in order, each over what the one before left: quality rules, near
duplicates, repeated passages, source weights, packing. Every stage is a function of
``(spark, docs, tables_dir)`` and its result is stored as Parquet before the next begins,
so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm.encoders import tokenizer_path
from textgraph.llm.joins import broadcast_if_small
from textgraph.llm.line_quality import judge_documents
from textgraph.llm.mixing import mix_sources
from textgraph.llm.packing import pack_windows
from textgraph.llm.passages import remove_repeated_passages
from textgraph.llm.similarity_join import link_similar
from textgraph.session import cut_lineage, delete_path, scratch_path
from textgraph.sources.tables import read_table


def _with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs``, with the new text and its length where that differs."""
    new = F.col(text)
    n_chars = F.when(new.eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(F.char_length(new).cast("long"))
    columns = {"text": new, "n_chars": n_chars}
    return changed.select(*(columns.get(name, F.col(name)).alias(name) for name in docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass, without the lines that many documents of their source repeat."""
    return _with_text(docs, judge_documents(docs).filter("kept"), "clean_text")


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key`` that tells documents apart: the id, or a hash where an id is null or repeats.

    Of rows that repeat both id and text one stays. Such keys are larger than usual ids.
    """
    unclear = cut_lineage(docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("_id")))
    if unclear.isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    marked = docs.join(broadcast_if_small(unclear.withColumn("_unclear", F.lit(True))), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = marked.select(*docs.columns, F.when(F.col("_unclear"), hashed).otherwise(F.col("doc_id")).alias("_key"))
    return keyed.dropDuplicates(["_key"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of documents linked by similar five-word shingles, the one with the smallest id.

    Rows that repeat both id and text are one document. Different texts that share an id,
    or have none, are documents of their own.
    """
    keyed = _with_keys(docs)
    linked = link_similar(keyed, "_key").filter("component_id < _key").select("_key")
    return keyed.join(broadcast_if_small(cut_lineage(linked)), "_key", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without passages of 50 words that an earlier one has; those left without a word go."""
    cut = remove_repeated_passages(docs).filter("n_removed = 0 OR n_removed < n_words")
    cut = cut.withColumn("_kept", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    return _with_text(docs, cut, "_kept")


def weigh_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """As many copies of each document as the mix of sources takes.

    Null and empty texts have no words to take and go. Rows that share id and source are
    taken equally often; null sources are one source.
    """
    mixed = mix_sources(docs).filter("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies")
    copies = broadcast_if_small(cut_lineage(mixed.distinct()))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    taken = docs.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return taken.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of token ids, each with its place in a training sequence of at most 2,048 tokens.

    Null and empty texts give their closing token, and repeated rows are packed like others.
    """
    return pack_windows(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source weights", weigh_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; a stage's files go once the next has its own."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            delete_path(spark, f"{folder}/{number - 1}")
    return docs
