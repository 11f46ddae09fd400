"""Named queries over the ``book_lines`` table (``line_id, book, line_no, text``).

Each function takes a session and the folder holding the tables and returns the
result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.ordering import top_k
from textgraph.operators import words
from textgraph.plans.sql_common import BOOK_WORDS_SQL, STRIPPED_TEXT_SQL, WHITESPACE_SQL, count_words_sql, top_k_sql
from textgraph.session import scratch_path
from textgraph.sources.store import SnapshotTable
from textgraph.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines", columns or ("text",))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all book lines, taken as stored."""
    return words.word_count(_lines(spark, tables_dir))


def word_count_stripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences after dropping a book's opening byte-order mark and trimming lines."""
    lines = words.strip_lines(_lines(spark, tables_dir, "line_no", "text"))
    return words.word_count(lines)


def strip_book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every book line with its byte-order mark (line 1) and surrounding whitespace removed."""
    return words.strip_lines(_lines(spark, tables_dir, "line_id", "book", "line_no", "text"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent words of all book lines, with their place."""
    return words.top_words(words.word_count(_lines(spark, tables_dir)), k)


def words_by_frequency_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole vocabulary numbered from most to least frequent."""
    return words.words_by_frequency(words.word_count(_lines(spark, tables_dir)), ascending=False)


def words_by_frequency_asc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole vocabulary numbered from least to most frequent."""
    return words.words_by_frequency(words.word_count(_lines(spark, tables_dir)), ascending=True)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words and word occurrences over all book lines."""
    return words.vocabulary_size(_lines(spark, tables_dir))


def word_count_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word within each book."""
    return words.word_count(_lines(spark, tables_dir, "book", "text"), by=["book"])


def top_words_per_book(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent words of every book, ranked within the book."""
    counts = words.word_count(_lines(spark, tables_dir, "book", "text"), by=["book"])
    return words.top_words_per_group(counts, ["book"], k)


def vocabulary_size_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct words and word occurrences of each book."""
    return words.vocabulary_size_per_group(_lines(spark, tables_dir, "book", "text"), "book")


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++), exact number of occurrences."""
    return words.approx_vocabulary_size(_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Approximate k most frequent words, from sketches that track a bounded number of words."""
    tokens = words.tokens(_lines(spark, tables_dir))
    top = tokens.agg(F.expr(f"approx_top_k(word, {k}, 20000)").alias("top")).select(F.explode("top").alias("x"))
    estimates = top.select(F.col("x.item").alias("item"), F.col("x.count").alias("n_est"))
    ranked = top_k(estimates, k, (F.col("n_est").desc(), F.col("item").asc()))
    return ranked.select("place", F.col("item").alias("word"), "n_est")


def merge_word_counts(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Upsert the counts of newly arrived books into a stored word-count table.

    The stored table starts from the books whose name sorts below ``m``; the other
    books arrive as one batch and are merged twice, the second merge being a no-op.
    """
    lines = _lines(spark, tables_dir, "book", "text")
    early = F.col("book") < F.lit("m")
    table = SnapshotTable(spark, store_path or scratch_path(spark, "word-counts"))
    table.upsert(words.word_count(lines.where(early)), "books-before-m", words.add_counts)
    arrived = words.word_count(lines.where(~early))
    table.upsert(arrived, "books-from-m", words.add_counts)
    table.upsert(arrived, "books-from-m", words.add_counts)
    return table.read()


def book_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each book apart from the rest of the collection."""
    return words.keywords(words.strip_lines(_lines(spark, tables_dir, "book", "line_no", "text")), "book")


def book_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred two-word phrases whose words stand together far more often than by chance."""
    lines = words.strip_lines(_lines(spark, tables_dir, "book", "line_no", "line_id", "text"))
    return words.phrases(words.successive_words(lines, "book"))


# -- expected-result SQL -----------------------------------------------------------------------

WORD_COUNT_SQL = count_words_sql(BOOK_WORDS_SQL)

STRIPPED_WORD_COUNT_SQL = count_words_sql(
    f"SELECT unnest(string_split({STRIPPED_TEXT_SQL}, ' ')) AS word FROM book_lines"
)

STRIPPED_BOOK_LINES_SQL = f"SELECT line_id, book, line_no, {STRIPPED_TEXT_SQL} AS text FROM book_lines"

TOP_3_WORDS_SQL = top_k_sql(WORD_COUNT_SQL, 3)

TOP_5_WORDS_SQL = top_k_sql(WORD_COUNT_SQL, 5)

TOP_5_STRIPPED_WORDS_SQL = top_k_sql(STRIPPED_WORD_COUNT_SQL, 5)

WORDS_BY_FREQUENCY_DESC_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::BIGINT AS place, word, n FROM ({WORD_COUNT_SQL})
"""

WORDS_BY_FREQUENCY_ASC_SQL = f"""
SELECT row_number() OVER (ORDER BY n ASC, word)::BIGINT AS place, word, n FROM ({WORD_COUNT_SQL})
"""

VOCABULARY_SIZE_SQL = f"SELECT count(*)::BIGINT AS n_words, sum(n)::BIGINT AS n_tokens FROM ({WORD_COUNT_SQL})"

WORD_COUNT_PER_BOOK_SQL = """
SELECT book, word, count(*)::BIGINT AS n
FROM (SELECT book, unnest(string_split(text, ' ')) AS word FROM book_lines)
GROUP BY book, word
"""

TOP_5_WORDS_PER_BOOK_SQL = f"""
SELECT book, place, word, n FROM (
  SELECT book, row_number() OVER (PARTITION BY book ORDER BY n DESC, word)::INTEGER AS place, word, n
  FROM ({WORD_COUNT_PER_BOOK_SQL})
) WHERE place <= 5
"""

VOCABULARY_SIZE_PER_BOOK_SQL = f"""
SELECT l.book, l.n_lines, w.n_words, l.n_tokens
FROM (SELECT book, count(*)::BIGINT AS n_lines, sum(len(string_split(text, ' ')))::BIGINT AS n_tokens
      FROM book_lines GROUP BY book) AS l
JOIN (SELECT book, count(*)::BIGINT AS n_words FROM ({WORD_COUNT_PER_BOOK_SQL}) GROUP BY book) AS w USING (book)
"""

TRIMMED_VOCABULARY_BOTH_ORDERS_SQL = f"""
WITH counts AS ({count_words_sql(
    "SELECT unnest(string_split(trim(text, " + WHITESPACE_SQL + "), ' ')) AS word FROM book_lines")})
SELECT word, n,
       row_number() OVER (ORDER BY n DESC, word)::BIGINT AS place_desc,
       row_number() OVER (ORDER BY n ASC, word)::BIGINT AS place_asc
FROM counts
"""

BOOK_KEYWORDS_SQL = f"""
WITH counts AS (
  SELECT book, word, count(*)::BIGINT AS n
  FROM (SELECT book, unnest(string_split({STRIPPED_TEXT_SQL}, ' ')) AS word FROM book_lines) WHERE word <> '' GROUP BY ALL
), scored AS (
  SELECT book, word, n, round(n * ln((SELECT count(DISTINCT book) FROM book_lines) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT book, place, word, n, score
FROM (SELECT *, row_number() OVER (PARTITION BY book ORDER BY score DESC, word)::INTEGER AS place FROM scored) WHERE place <= 10
"""

BOOK_PHRASES_SQL = f"""
WITH words AS (
  SELECT book, line_no, line_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos
  FROM (SELECT *, string_split({STRIPPED_TEXT_SQL}, ' ') AS words FROM book_lines)
), pairs AS (
  SELECT word AS a, lead(word) OVER (PARTITION BY book ORDER BY line_no, line_id, pos) AS b FROM words WHERE word <> ''
), counts AS (
  SELECT a, b, count(*)::BIGINT AS n FROM pairs WHERE b IS NOT NULL GROUP BY ALL
), totals AS (
  SELECT *, sum(n) OVER (PARTITION BY a)::DOUBLE AS r, sum(n) OVER (PARTITION BY b)::DOUBLE AS c, sum(n) OVER ()::DOUBLE AS t FROM counts
), cells AS (
  SELECT a, b, n, unnest([n, r - n, c - n, t - r - c + n]) AS o, unnest([r * c, r * (t - c), (t - r) * c, (t - r) * (t - c)]) / t AS e
  FROM totals WHERE n >= 5 AND n > r * c / t
), scored AS (
  SELECT a, b, n, round(2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END), 4) AS score FROM cells GROUP BY ALL
)
SELECT * FROM (SELECT row_number() OVER (ORDER BY score DESC, a, b)::INTEGER AS place, a, b, n, score FROM scored) WHERE place <= 100
"""
