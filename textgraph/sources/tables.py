"""Reading stored tables and plain text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.text import strip_whitespace
from textgraph.session import scratch_path


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table of a folder, keeping only ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def write_quarantine(lines: DataFrame, path: str | None, name: str) -> None:
    """Store rejected lines in a new folder: ``path``, or one named after ``name`` among the scratch folders."""
    lines.write.mode("errorifexists").parquet(path or scratch_path(lines.sparkSession, f"quarantine-{name}"))


def read_lines(spark: SparkSession, path: str, with_file: bool = False, strip: bool = False) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``line``); blank lines are kept.

    With ``with_file`` a ``file`` column names the file each line came from. With
    ``strip`` each line loses its surrounding whitespace as ``str.strip()`` removes
    it; Spark's text reader already drops a byte-order mark that opens a file.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if strip:
        df = df.withColumn("line", strip_whitespace(F.col("line")))
    if with_file:
        df = df.withColumn("file", F.input_file_name())
    return df


def read_placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, block, row, line`` for the text files at ``path``.

    ``file`` is the file's name, ``block`` the byte at which the part of it begins that one
    task reads, and ``row`` grows by one from line to line within a block.
    """
    # Spark gives the name as part of a URI, where a plus sign stands for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    place = (name.alias("file"), F.col("_metadata.file_block_start").alias("block"))
    return spark.read.text(path).select(*place, F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))


def read_input(
    spark: SparkSession, path: str, input_format: str = "parquet", line_id: str = "line_id", line: str = "line"
) -> DataFrame:
    """The numbered lines that a job works on, from a stored table or, with ``text``, from plain text files."""
    if input_format == "text":
        return read_numbered_lines(spark, path).select(F.col("line_id").alias(line_id), F.col("line").alias(line))
    return spark.read.format(input_format).load(path).select(line_id, line)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, line`` for the text files at ``path``.

    The id is unique and follows file splits and line order, so quarantined lines
    can be traced; it is not a line number within a file.
    """
    return read_lines(spark, path).select(F.monotonically_increasing_id().alias("line_id"), "line")
