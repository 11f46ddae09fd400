"""End-to-end jobs: read an input table, write quarantines and outputs, report results.

Each ``run_*`` function is the entry point a scheduler calls with input and output
locations. Those that work on lines take ``input_format="text"`` for plain text files in
place of a stored table. The functions named after the jobs take a session and a folder of tables
and return the job's result table, writing side outputs to new folders under the
checkpoint folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import links, logs, matrix, social, words
from textgraph.operators import pagerank as pr
from textgraph.functions.text import strip_whitespace
from textgraph.operators.quantiles import add_batches, quantiles
from textgraph.operators.sampling import hit_rate, in_unit_circle
from textgraph.session import cut_lineage, describe_files, path_exists, scratch_path, stable_path
from textgraph.sources import parsers, rank_text
from textgraph.sources.tables import read_input, read_lines, read_placed_lines, table_path

log = logging.getLogger("textgraph.jobs")


def _write_quarantine(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


# -- words -----------------------------------------------------------------------------


def _book_lines(spark: SparkSession, path: str, input_format: str) -> DataFrame:
    if input_format == "text":
        # The text reader has dropped opening byte-order marks, so no line needs to count as a first one.
        return read_lines(spark, path).select(F.lit(0).alias("line_no"), F.col("line").alias("text"))
    return spark.read.format(input_format).load(path).select("line_no", "text")


def run_word_frequency(spark: SparkSession, input_path: str, k: int = 5, input_format: str = "parquet") -> DataFrame:
    """Count every word of the ``text`` column as stored and return the k most frequent."""
    counts = words.word_count(_book_lines(spark, input_path, input_format))
    return words.top_words(counts, k)


class StrippedFrequencies(NamedTuple):
    preview: list
    top: DataFrame


def run_stripped_word_frequency(
    spark: SparkSession, input_path: str, k: int = 5, input_format: str = "parquet"
) -> StrippedFrequencies:
    """Word counts of trimmed lines (opening byte-order marks dropped).

    Logs five arbitrary counted words as a preview and returns them with the k most
    frequent words.
    """
    lines = words.strip_lines(_book_lines(spark, input_path, input_format))
    counts = cut_lineage(words.word_count(lines))
    preview = [tuple(row) for row in counts.limit(5).collect()]
    log.info("preview of the word counts: %s", preview)
    return StrippedFrequencies(preview, words.top_words(counts, k))


def run_vocabulary_sort(spark: SparkSession, input_path: str, input_format: str = "parquet") -> DataFrame:
    """Word counts of trimmed lines with each word's place in both count orders.

    The vocabulary size is logged; it equals the row count and the largest place.
    """
    lines = _book_lines(spark, input_path, input_format)
    lines = lines.withColumn("text", strip_whitespace(F.col("text")))
    result = words.vocabulary_in_both_orders(words.word_count(lines))
    size = result.agg(F.coalesce(F.max("place_desc"), F.lit(0))).first()[0]
    log.info("vocabulary size: %d", size)
    return result


def run_file_word_count(spark: SparkSession, input_path: str) -> DataFrame:
    """``book, word, n, first_line`` for a folder with one plain text file per book."""
    return words.word_count_per_file(read_placed_lines(spark, input_path)).withColumnRenamed("file", "book")


# -- logs ------------------------------------------------------------------------------


class LogSearch(NamedTuple):
    counts: DataFrame
    messages: DataFrame
    quarantine_path: str


def run_log_message_search(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    prefix: str = "I",
    needle: str = "Spark",
    input_format: str = "parquet",
) -> LogSearch:
    """Select lines starting with ``prefix``, keep their messages cached for further
    searches, quarantine the selected lines without a message field, and count the
    messages containing ``needle``."""
    lines = read_input(spark, input_path, input_format, "log_id")
    extracted = logs.extract_messages(lines, prefix)
    messages = extracted.messages.cache()
    _write_quarantine(extracted.quarantine, quarantine_path)
    quarantined = spark.read.parquet(quarantine_path).agg(F.count(F.lit(1)).alias("n_quarantined"))
    found = messages.agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("message").contains(needle)).alias("n_matches")
    )
    counts = found.crossJoin(quarantined).select(
        (F.col("n_messages") + F.col("n_quarantined")).alias("n_selected"), "n_quarantined", "n_messages", "n_matches"
    )
    return LogSearch(counts, messages, quarantine_path)


# -- draws -----------------------------------------------------------------------------


def run_pi_estimate(spark: SparkSession, input_path: str) -> DataFrame:
    """Four times the share of stored unit-square draws strictly inside the unit circle."""
    return hit_rate(spark.read.parquet(input_path).select("x", "y"), in_unit_circle(), 4.0)


def run_draw_quantiles(
    spark: SparkSession, input_path: str, summaries_path: str, at: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95)
) -> DataFrame:
    """Approximate quantiles of x and y, per batch and overall, from one stored summary for each batch.

    Batches that ``summaries_path`` already has are not read again.
    """
    draws = spark.read.parquet(input_path).select("batch", "x", "y")
    return quantiles(add_batches(draws, ["x", "y"], summaries_path), ["x", "y"], at)


# -- matrices --------------------------------------------------------------------------


def run_matrix_shape(
    spark: SparkSession, input_path: str, quarantine_path: str, tag: str = "A", input_format: str = "parquet"
) -> DataFrame:
    """Validate entry lines (quarantining the rest) and report the shape of matrix ``tag``
    in coordinate form and in row form."""
    parsed = parsers.parse_matrix_entries(read_input(spark, input_path, input_format))
    _write_quarantine(parsed.quarantine, quarantine_path)
    shape = matrix.matrix_shape(parsed.rows, tag)
    return shape.withColumn("row_form_cols", F.col("n_cols"))


def run_matrix_product(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    left: str = "A",
    right: str = "B",
    input_format: str = "parquet",
) -> DataFrame:
    """The product of two tagged matrices of an entry file, invalid lines quarantined."""
    parsed = parsers.parse_matrix_entries(read_input(spark, input_path, input_format))
    _write_quarantine(parsed.quarantine, quarantine_path)
    return matrix.matrix_product(parsed.rows, left, right)


def run_singular_vectors(
    spark: SparkSession, input_path: str, quarantine_path: str, tag: str = "A", k: int = 5, input_format: str = "parquet"
) -> DataFrame:
    """The strongest patterns of matrix ``tag``: its ``k`` largest singular values with their vectors, invalid lines quarantined."""
    parsed = parsers.parse_matrix_entries(read_input(spark, input_path, input_format))
    _write_quarantine(parsed.quarantine, quarantine_path)
    return matrix.singular_vectors(parsed.rows, tag, k)


# -- friends ---------------------------------------------------------------------------


def run_at_risk(
    spark: SparkSession,
    friends_path: str,
    incidents_path: str,
    quarantine_path: str,
    threshold: float = 0.5,
    input_format: str = "parquet",
) -> DataFrame:
    """People of whom strictly more than ``threshold`` of their listed friends are flagged.

    Invalid lines of both files go to ``<quarantine_path>/friend_lines`` and
    ``<quarantine_path>/incident_lines``.
    """
    friends = parsers.parse_friend_edges(read_input(spark, friends_path, input_format))
    incidents = parsers.parse_incidents(read_input(spark, incidents_path, input_format))
    _write_quarantine(friends.quarantine, f"{quarantine_path}/friend_lines")
    _write_quarantine(incidents.quarantine, f"{quarantine_path}/incident_lines")
    shares = social.neighbour_share(friends.rows, social.flagged_people(incidents.rows))
    return social.at_risk(shares, threshold)


def run_common_friends(
    spark: SparkSession, input_path: str, quarantine_path: str, input_format: str = "parquet"
) -> DataFrame:
    """How many friends every two friends share, invalid lines quarantined."""
    parsed = parsers.parse_friend_edges(read_input(spark, input_path, input_format))
    _write_quarantine(parsed.quarantine, quarantine_path)
    return social.common_friends(parsed.rows)


def run_accomplice_pairs(
    spark: SparkSession, input_path: str, quarantine_path: str, input_format: str = "parquet"
) -> DataFrame:
    """Which people incident records name together, and in how many, invalid lines quarantined."""
    parsed = parsers.parse_incidents(read_input(spark, input_path, input_format))
    _write_quarantine(parsed.quarantine, quarantine_path)
    return social.named_together(parsed.rows)


def run_nearby_incidents(
    spark: SparkSession, input_path: str, quarantine_path: str, days: int = 30, input_format: str = "parquet"
) -> DataFrame:
    """Pairs of incidents in one city at most ``days`` apart; lines with the same text are one incident.

    Lines without the right fields go to ``<quarantine_path>/lines`` and those without a
    real date to ``<quarantine_path>/dates``.
    """
    lines = read_input(spark, input_path, input_format)
    parsed = parsers.parse_incidents(lines)
    _write_quarantine(parsed.quarantine, f"{quarantine_path}/lines")
    _write_quarantine(social.bad_dates(parsed.rows), f"{quarantine_path}/dates")
    single = lines.groupBy("line").agg(F.min("line_id").alias("line_id"))
    return social.nearby_incidents(parsers.parse_incidents(single).rows, days)


def run_friend_cores(spark: SparkSession, input_path: str, quarantine_path: str, input_format: str = "parquet") -> DataFrame:
    """How deep in the friendship network everyone sits, invalid lines quarantined."""
    parsed = parsers.parse_friend_edges(read_input(spark, input_path, input_format))
    _write_quarantine(parsed.quarantine, quarantine_path)
    return social.friend_cores(parsed.rows)


# -- link ranks ------------------------------------------------------------------------


def run_pagerank(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rounds: int = 10,
    teleport: bool = False,
    beta: float = pr.BETA,
    work_path: str | None = None,
    input_format: str = "parquet",
    stop_after: int | None = None,
) -> DataFrame:
    """Rank the link file and write one ``('id', rank)`` line per ranked page.

    Refuses to start when ``output_path`` exists. Every finished round is stored under
    ``work_path`` (by default a folder under the checkpoint folder named after the
    input files, their sizes and change times, and the parameters), and a rerun after a
    stop resumes after the last finished round. A changed input starts afresh. Returns the final ``id, rank`` table.

    With ``stop_after`` the job ends after that round without writing rank lines; the
    next run takes it up from there.
    """
    if path_exists(spark, output_path):
        raise FileExistsError(f"output folder already exists: {output_path}")
    key = pr.work_folder_name(describe_files(spark, input_path), rounds, teleport, beta)
    store = pr.FolderRounds(spark, f"{work_path or stable_path(spark, 'pagerank-rounds')}/{key}")
    link_rows = parsers.parse_link_lines(read_input(spark, input_path, input_format))
    last = rounds if stop_after is None else min(rounds, stop_after)
    if teleport:
        ranks = pr.teleport_pagerank(link_rows, last, beta, store=store)
    else:
        ranks = pr.pagerank(link_rows, last, store=store)
    if last == rounds:
        rank_text.write_rank_lines(ranks, output_path)
    return ranks


def run_link_distances(spark: SparkSession, input_path: str, start: str = "1", input_format: str = "parquet") -> DataFrame:
    """The fewest links that lead from the start page to every page within its reach."""
    return links.link_distances(parsers.parse_link_lines(read_input(spark, input_path, input_format)), start)


def run_link_groups(spark: SparkSession, input_path: str, input_format: str = "parquet") -> DataFrame:
    """The groups of pages that can all reach one another by following links."""
    return links.link_groups(parsers.parse_link_lines(read_input(spark, input_path, input_format)))


# -- the jobs over a folder of tables --------------------------------------------------------


def word_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent words of all book lines, taken as stored."""
    return run_word_frequency(spark, table_path(tables_dir, "book_lines"), 5)


def stripped_word_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent words of the trimmed book lines."""
    return run_stripped_word_frequency(spark, table_path(tables_dir, "book_lines"), 5).top


def vocabulary_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary of the trimmed book lines in both count orders."""
    return run_vocabulary_sort(spark, table_path(tables_dir, "book_lines"))


def log_message_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of I-prefixed lines, quarantined lines, messages and messages with Spark."""
    search = run_log_message_search(
        spark, table_path(tables_dir, "log_lines"), scratch_path(spark, "quarantine-log-lines")
    )
    return search.counts


def pi_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four times the unit-circle hit share of the stored draws."""
    return run_pi_estimate(spark, table_path(tables_dir, "draws"))


def matrix_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of matrix A in coordinate and row form, invalid lines quarantined."""
    return run_matrix_shape(
        spark, table_path(tables_dir, "matrix_lines"), scratch_path(spark, "quarantine-matrix-lines")
    )


def matrix_singular_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five strongest patterns of matrix A, invalid lines quarantined."""
    return run_singular_vectors(
        spark, table_path(tables_dir, "matrix_lines"), scratch_path(spark, "quarantine-matrix-lines")
    )


def at_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People at risk through their friends, invalid lines of both files quarantined."""
    return run_at_risk(
        spark,
        table_path(tables_dir, "friend_lines"),
        table_path(tables_dir, "incident_lines"),
        scratch_path(spark, "quarantine-at-risk"),
    )


def nearby_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of incidents in one city within 30 days, invalid lines quarantined."""
    return run_nearby_incidents(
        spark, table_path(tables_dir, "incident_lines"), scratch_path(spark, "quarantine-incident-lines")
    )


def draw_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly the draws are spread: quantiles of x and y per run and overall."""
    return run_draw_quantiles(spark, table_path(tables_dir, "draws"), scratch_path(spark, "draw-summaries"))


def pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten plain rounds over the link file, rank lines written to a new folder."""
    return run_pagerank(spark, table_path(tables_dir, "link_lines"), scratch_path(spark, "ranks"))


def teleport_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten teleport rounds over the link file, rank lines written to a new folder."""
    return run_pagerank(
        spark, table_path(tables_dir, "link_lines"), scratch_path(spark, "teleport-ranks"), teleport=True
    )


def pagerank_job_resume(spark: SparkSession, tables_dir: str, stop_after: int = 4) -> DataFrame:
    """Ranks of a job that ends after a given round and is started again for the remaining ones."""
    path, output, work = table_path(tables_dir, "link_lines"), scratch_path(spark, "ranks"), scratch_path(spark, "rounds")
    run_pagerank(spark, path, output, work_path=work, stop_after=stop_after)
    return run_pagerank(spark, path, output, work_path=work)
