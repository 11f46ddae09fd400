"""Command line for the end-to-end jobs.

    python -m textgraph word-frequency  --input book_lines.parquet --k 5
    python -m textgraph pagerank        --input link_lines.parquet --output ranks/ [--teleport]
    python -m textgraph matrix-shape    --input matrix_lines.parquet --quarantine bad/
    python -m textgraph log-search      --input log_lines.parquet --quarantine bad/
    python -m textgraph at-risk         --friends friend_lines.parquet --incidents incident_lines.parquet --quarantine bad/ --output at_risk/
    python -m textgraph pi-estimate     --input draws.parquet
    python -m textgraph vocabulary-sort --input book_lines.parquet --output vocabulary/
    python -m textgraph matrix-product  --input matrix_lines.parquet --quarantine bad/ --output product/
    python -m textgraph common-friends  --input friend_lines.parquet --quarantine bad/ --output common/
    python -m textgraph accomplices     --input incident_lines.parquet --quarantine bad/ --output pairs/
    python -m textgraph link-distances  --input link_lines.parquet --start 1 --output distances/
    python -m textgraph file-words      --input books/ --output words/

The input is a Parquet table, or with ``--format text`` a folder of plain text files
(always for ``file-words``, never for ``pi-estimate``).

Run it with ``spark-submit`` on a cluster (the session comes from the submit
settings, and ``spark.checkpoint.dir`` must name a shared folder) or with plain
Python for a local session.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from textgraph.plans import jobs
from textgraph.session import RECOMMENDED_CONF


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("textgraph")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="textgraph", description="Run one of the textgraph jobs.")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("word-frequency", help="k most frequent words of the book lines")
    p.add_argument("--input", required=True)
    p.add_argument("--k", type=int, default=5)
    p.add_argument("--strip", action="store_true", help="trim lines and drop opening byte-order marks first")
    p = sub.add_parser("vocabulary-sort", help="every word with its place in both count orders")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("log-search", help="count I-prefixed messages containing a needle")
    p.add_argument("--input", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--prefix", default="I")
    p.add_argument("--needle", default="Spark")
    p = sub.add_parser("pi-estimate", help="four times the unit-circle hit share of stored draws")
    p.add_argument("--input", required=True)
    p = sub.add_parser("matrix-shape", help="shape of one matrix in coordinate and row form")
    p.add_argument("--input", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--tag", default="A")
    p = sub.add_parser("at-risk", help="people most of whose friends are flagged")
    p.add_argument("--friends", required=True)
    p.add_argument("--incidents", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--threshold", type=float, default=0.5)
    p = sub.add_parser("pagerank", help="ten rounds of PageRank written as ('id', rank) lines")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--rounds", type=int, default=10)
    p.add_argument("--teleport", action="store_true")
    p.add_argument("--beta", type=float, default=0.8)
    p = sub.add_parser("matrix-product", help="product of two matrices of an entry file")
    p.add_argument("--input", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--left", default="A")
    p.add_argument("--right", default="B")
    for name, purpose in (
        ("common-friends", "how many friends every two friends share"),
        ("accomplices", "people whom incident records name together"),
    ):
        p = sub.add_parser(name, help=purpose)
        p.add_argument("--input", required=True)
        p.add_argument("--quarantine", required=True)
        p.add_argument("--output", required=True)
    p = sub.add_parser("link-distances", help="fewest links from a start page to every page")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--start", default="1")
    p = sub.add_parser("file-words", help="words of every text file of a folder, with the first line of each")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    for name, p in sub.choices.items():
        if name not in ("pi-estimate", "file-words"):
            p.add_argument("--format", choices=["parquet", "text"], default="parquet", help="what the input is stored as")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = _session()
    if args.job == "word-frequency":
        if args.strip:
            jobs.run_stripped_word_frequency(spark, args.input, args.k, args.format).top.show(args.k, truncate=False)
        else:
            jobs.run_word_frequency(spark, args.input, args.k, args.format).show(args.k, truncate=False)
    elif args.job == "vocabulary-sort":
        jobs.run_vocabulary_sort(spark, args.input, args.format).write.mode("errorifexists").parquet(args.output)
    elif args.job == "log-search":
        search = jobs.run_log_message_search(
            spark, args.input, args.quarantine, args.prefix, args.needle, args.format
        )
        search.counts.show()
    elif args.job == "pi-estimate":
        jobs.run_pi_estimate(spark, args.input).show()
    elif args.job == "matrix-shape":
        jobs.run_matrix_shape(spark, args.input, args.quarantine, args.tag, args.format).show()
    elif args.job == "at-risk":
        ids = jobs.run_at_risk(spark, args.friends, args.incidents, args.quarantine, args.threshold, args.format)
        ids.write.mode("errorifexists").parquet(args.output)
    elif args.job == "pagerank":
        jobs.run_pagerank(
            spark, args.input, args.output, args.rounds, args.teleport, args.beta, input_format=args.format
        )
    elif args.job == "matrix-product":
        product = jobs.run_matrix_product(spark, args.input, args.quarantine, args.left, args.right, args.format)
        product.write.mode("errorifexists").parquet(args.output)
    elif args.job == "common-friends":
        pairs = jobs.run_common_friends(spark, args.input, args.quarantine, args.format)
        pairs.write.mode("errorifexists").parquet(args.output)
    elif args.job == "accomplices":
        pairs = jobs.run_accomplice_pairs(spark, args.input, args.quarantine, args.format)
        pairs.write.mode("errorifexists").parquet(args.output)
    elif args.job == "link-distances":
        pages = jobs.run_link_distances(spark, args.input, args.start, args.format)
        pages.write.mode("errorifexists").parquet(args.output)
    elif args.job == "file-words":
        jobs.run_file_word_count(spark, args.input).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
