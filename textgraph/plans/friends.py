"""Named queries over ``friend_lines`` and ``incident_lines`` (both ``line_id, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import pagerank as pr
from textgraph.operators import social
from textgraph.session import scratch_path
from textgraph.sources import parsers
from textgraph.sources.store import SnapshotTable
from textgraph.plans.links import ranks_sql
from textgraph.sources.tables import read_table, write_quarantine

THRESHOLD = 0.5


def _friends(spark: SparkSession, tables_dir: str) -> parsers.Parsed:
    return parsers.parse_friend_edges(read_table(spark, tables_dir, "friend_lines", ["line_id", "line"]))


def _incidents(spark: SparkSession, tables_dir: str) -> parsers.Parsed:
    return parsers.parse_incidents(read_table(spark, tables_dir, "incident_lines", ["line_id", "line"]))


def _shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = social.flagged_people(_incidents(spark, tables_dir).rows)
    return social.neighbour_share(_friends(spark, tables_dir).rows, flagged)


def parse_friend_edges(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Directed ``line_id, src, dst`` edges of the lines holding exactly two names; the others go to the quarantine."""
    parsed = _friends(spark, tables_dir)
    write_quarantine(parsed.quarantine, quarantine_path, "friend-lines")
    return parsed.rows


def quarantine_friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friendship lines that are not exactly two names, with their field count."""
    return _friends(spark, tables_dir).quarantine


def friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's sorted friend list."""
    return social.friend_lists(_friends(spark, tables_dir).rows)


def asymmetric_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs listed in one direction only."""
    return social.one_way_pairs(_friends(spark, tables_dir).rows)


def parse_incidents(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed incident records of the lines with 4 or 5 fields; the others go to the quarantine."""
    parsed = _incidents(spark, tables_dir)
    write_quarantine(parsed.quarantine, quarantine_path, "incident-lines")
    return parsed.rows.drop("date_text")


def incident_bad_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose date field is not a real month/day/year date."""
    return social.bad_dates(_incidents(spark, tables_dir).rows)


def flagged_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone named in a valid incident record, once."""
    return social.flagged_people(_incidents(spark, tables_dir).rows)


def incident_counts_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offender: records, dated records and the span of their dates."""
    return social.incident_counts(_incidents(spark, tables_dir).rows)


def neighbour_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person with friends: degree, flagged friends and their share."""
    return _shares(spark, tables_dir)


def at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People of whom strictly more than half of the listed friends are flagged."""
    return social.at_risk(_shares(spark, tables_dir), THRESHOLD)


def at_risk_unflagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At-risk people who are not flagged themselves."""
    flagged = social.flagged_people(_incidents(spark, tables_dir).rows)
    shares = social.neighbour_share(_friends(spark, tables_dir).rows, flagged)
    return social.at_risk_unflagged(shares, flagged, THRESHOLD)


def friend_graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten plain PageRank rounds over the directed friendship graph."""
    edges = _friends(spark, tables_dir).rows
    link_rows = edges.select("src", F.array("dst").alias("targets"))
    return pr.pagerank(link_rows, rounds=10)


def friend_graph_teleport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten teleport PageRank rounds over the directed friendship graph.

    Everyone who lists friends and is listed by someone gets the uniform teleport
    share on top of the link share; people nobody lists as a friend, and people who
    list nobody, drop out.
    """
    edges = _friends(spark, tables_dir).rows
    link_rows = edges.select("src", F.array("dst").alias("targets"))
    return pr.teleport_pagerank(link_rows, rounds=10)


def upsert_flagged_people(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Add the people of newly arrived records to a stored set of flagged people.

    The stored set starts from the records with an even ``line_id``; the odd ones
    arrive as one batch, merged twice (the second merge is a no-op).
    """
    incidents = _incidents(spark, tables_dir).rows
    even = F.col("line_id") % 2 == 0
    table = SnapshotTable(spark, store_path or scratch_path(spark, "flagged-people"))
    stored = social.flagged_people(incidents.where(even)).withColumn("is_new", F.lit(False))
    table.upsert(stored, "even-lines", social.insert_new_names)
    arrived = social.flagged_people(incidents.where(~even)).withColumn("is_new", F.lit(True))
    table.upsert(arrived, "odd-lines", social.insert_new_names)
    table.upsert(arrived, "odd-lines", social.insert_new_names)
    return table.read()


# -- expected-result SQL -----------------------------------------------------------------------

_FRIEND_FIELDS_SQL = "SELECT line_id, line, string_split(line, ' ') AS p FROM friend_lines"
_VALID_FRIEND_SQL = "coalesce(len(p) = 2 AND p[1] <> '' AND p[2] <> '', false)"

FRIEND_EDGES_SQL = f"SELECT line_id, p[1] AS src, p[2] AS dst FROM ({_FRIEND_FIELDS_SQL}) WHERE {_VALID_FRIEND_SQL}"

INVALID_FRIEND_LINES_SQL = (
    f"SELECT line_id, line, len(p)::INTEGER AS n_fields FROM ({_FRIEND_FIELDS_SQL}) WHERE NOT {_VALID_FRIEND_SQL}"
)

_INCIDENT_FIELDS_SQL = "SELECT line_id, string_split(line, ' ') AS p FROM incident_lines"
_INCIDENT_DATE_SQL = (
    "CASE WHEN regexp_full_match(p[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(p[2], '%m/%d/%Y')::DATE END"
)

INCIDENTS_SQL = f"""
SELECT line_id, p[1] AS name, {_INCIDENT_DATE_SQL} AS incident_date, p[3] AS city,
       CASE WHEN p[4] = 'NULL' THEN []::VARCHAR[] ELSE string_split(p[4], ',') END AS accomplices,
       CASE WHEN len(p) = 5 THEN p[5] END AS offence
FROM ({_INCIDENT_FIELDS_SQL}) WHERE len(p) IN (4, 5)
"""

BAD_INCIDENT_DATES_SQL = f"""
SELECT line_id, p[1] AS name, p[2] AS date_text
FROM ({_INCIDENT_FIELDS_SQL}) WHERE len(p) IN (4, 5) AND ({_INCIDENT_DATE_SQL}) IS NULL
"""

FLAGGED_PEOPLE_SQL = f"SELECT DISTINCT unnest(list_concat([name], accomplices)) AS name FROM ({INCIDENTS_SQL})"

NEIGHBOUR_SHARE_SQL = f"""
SELECT e.src AS id, count(*)::BIGINT AS degree, count(f.name)::BIGINT AS flagged,
       count(f.name)::DOUBLE / count(*) AS share
FROM ({FRIEND_EDGES_SQL}) AS e LEFT JOIN ({FLAGGED_PEOPLE_SQL}) AS f ON e.dst = f.name
GROUP BY e.src
"""

AT_RISK_SQL = f"SELECT id FROM ({NEIGHBOUR_SHARE_SQL}) WHERE share > 0.5"

AT_RISK_UNFLAGGED_SQL = f"""
SELECT s.id, s.degree, s.flagged, s.share FROM ({NEIGHBOUR_SHARE_SQL}) AS s
WHERE s.share > 0.5 AND NOT EXISTS (SELECT 1 FROM ({FLAGGED_PEOPLE_SQL}) AS f WHERE f.name = s.id)
"""

INCIDENT_COUNTS_SQL = f"""
SELECT name, count(*)::BIGINT AS n_records, count(incident_date)::BIGINT AS n_dated,
       min(incident_date) AS first_date, max(incident_date) AS last_date
FROM ({INCIDENTS_SQL}) GROUP BY name
"""

ONE_WAY_PAIRS_SQL = f"""
WITH pairs AS (SELECT src, dst, count(*)::BIGINT AS n FROM ({FRIEND_EDGES_SQL}) GROUP BY src, dst)
SELECT p.src, p.dst, p.n FROM pairs AS p
WHERE p.src <> p.dst AND NOT EXISTS (SELECT 1 FROM pairs AS q WHERE q.src = p.dst AND q.dst = p.src)
"""

FRIEND_LISTS_SQL = f"SELECT src, list(dst ORDER BY dst) AS dsts FROM ({FRIEND_EDGES_SQL}) GROUP BY src"

FLAGGED_PEOPLE_WITH_ARRIVAL_SQL = f"""
SELECT a.name, NOT EXISTS (
  SELECT 1 FROM (SELECT unnest(list_concat([name], accomplices)) AS name FROM ({INCIDENTS_SQL}) WHERE line_id % 2 = 0) AS e
  WHERE e.name = a.name) AS is_new
FROM ({FLAGGED_PEOPLE_SQL}) AS a
"""

FRIEND_GRAPH_PAGERANK_SQL = ranks_sql(f"SELECT src, [dst] AS targets FROM ({FRIEND_EDGES_SQL})")

FRIEND_GRAPH_TELEPORT_PAGERANK_SQL = ranks_sql(
    f"SELECT src, [dst] AS targets FROM ({FRIEND_EDGES_SQL})", teleport=True
)

NEARBY_INCIDENTS_SQL = f"""
WITH single AS (SELECT line, min(line_id) AS line_id FROM incident_lines GROUP BY line),
dated AS (SELECT i.* FROM ({INCIDENTS_SQL}) AS i JOIN single USING (line_id) WHERE incident_date IS NOT NULL)
SELECT a.line_id AS a_id, b.line_id AS b_id, a.city, abs(a.incident_date - b.incident_date)::INTEGER AS days
FROM dated AS a JOIN dated AS b ON a.city = b.city AND a.line_id < b.line_id AND abs(a.incident_date - b.incident_date) <= 30
"""
