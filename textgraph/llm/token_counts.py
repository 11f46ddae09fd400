"""Token counts with a cache of the texts counted before.

The cache is a Parquet table of (tokenizer, digest, n_tokens): the SHA-256 of the
tokenizer file, the SHA-256 of the text with null taken as empty, and the text's count.
No other normalisation is safe, as these tokenizers give other counts for other case,
spacing or Unicode forms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm.text import slices
from textgraph.llm.encoders import PieceCounter, read_model, tokenizer_path
from textgraph.session import path_exists, scratch_path
from textgraph.sources.tables import read_table

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def _cached(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """Digest and count of each text the cache holds for one tokenizer; texts counted by two jobs at once stand there twice."""
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path) if path_exists(spark, cache_path) else spark.createDataFrame([], CACHE_SCHEMA)
    return stored.filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _encode(model: bytes):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in slices(batches):
            counts = counter.counts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, model_path: str, cache_path: str, text: str = "text") -> DataFrame:
    """``docs`` with a column ``n_tokens``: the tokens of each whole text, null and empty texts having none.

    Each distinct text that the cache at ``cache_path`` lacks is encoded once, however
    often it occurs, and appended there. Repeated rows keep their rows; an input column
    named ``n_tokens`` is replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    model, version = read_model(model_path)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    texts = docs.select(digest.alias("digest"), content.alias("text")).dropDuplicates(["digest"])
    misses = texts.join(_cached(spark, cache_path, version), "digest", "left_anti")
    counted = misses.mapInArrow(_encode(model), "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)
    counts = _cached(spark, cache_path, version).select(F.col("digest").alias("_digest"), F.col("n_tokens").alias("_count"))
    joined = docs.withColumn("_digest", digest).join(counts, "_digest", "left")
    return joined.withColumn("n_tokens", F.col("_count")).drop("_digest", "_count")


def document_token_counts(
    spark: SparkSession, tables_dir: str, cache_path: str | None = None, tokenizer_dir: str | None = None, limit: int = 4096
) -> DataFrame:
    """Per document: its UTF-8 bytes, its tokens and whether they exceed ``limit``.

    Give ``cache_path`` to keep the counts for later runs; without it the cache starts
    empty in a scratch folder.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, tokenizer_path("piece_bpe_32k.model", tokenizer_dir), cache_path or scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
