import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from textgraph.operators import social
from textgraph.sources.parsers import parse_friend_edges, parse_incidents

# Made-up friendship and incident lines for the tests.
EDGES = ["a b", "a c", "a d", "b a", "b c", "e c", "e c", "e d", "f d", "g", "h  i", "j k "]
INCIDENTS = ["b 1/2/2003 Town c,z theft", "b 3/4/2005 Town NULL", "x 2/30/2011 Town null", "y 13/5/2010 Town , arson",
             "z 2010-05-13 Town NULL", "too short", "w 02/29/2012 Big City q"]


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_friend_edges_and_quarantine(spark):
    parsed = parse_friend_edges(lines_df(spark, EDGES))
    assert parsed.rows.count() == 9
    assert sorted((r["line"], r["n_fields"]) for r in parsed.quarantine.collect()) == [("g", 1), ("h  i", 3), ("j k ", 3)]


def test_incident_parsing(spark):
    parsed = parse_incidents(lines_df(spark, INCIDENTS))
    rows = {r["line_id"]: r for r in parsed.rows.collect()}
    assert rows[0]["accomplices"] == ["c", "z"] and rows[0]["incident_date"] == datetime.date(2003, 1, 2)
    assert rows[1]["accomplices"] == [] and rows[1]["offence"] is None
    assert rows[2]["accomplices"] == ["null"] and rows[2]["incident_date"] is None
    assert rows[3]["accomplices"] == ["", ""] and rows[3]["incident_date"] is None
    assert rows[4]["incident_date"] is None
    assert rows[6]["incident_date"] == datetime.date(2012, 2, 29) and rows[6]["city"] == "Big"
    assert [r["line"] for r in parsed.quarantine.collect()] == ["too short"]


def test_flagged_shares_and_at_risk(spark):
    edges = parse_friend_edges(lines_df(spark, EDGES)).rows
    flagged = social.flagged_people(parse_incidents(lines_df(spark, INCIDENTS[:2])).rows)
    assert sorted(r["name"] for r in flagged.collect()) == ["b", "c", "z"]
    shares = {r["id"]: (r["degree"], r["flagged"]) for r in social.neighbour_share(edges, flagged).collect()}
    assert shares == {"a": (3, 2), "b": (2, 1), "e": (3, 2), "f": (1, 0)}
    risky = sorted(r["id"] for r in social.at_risk(social.neighbour_share(edges, flagged)).collect())
    assert risky == ["a", "e"]
    unflagged = social.at_risk_unflagged(social.neighbour_share(edges, flagged), flagged)
    assert sorted(r["id"] for r in unflagged.collect()) == ["a", "e"]


def test_weighted_share_matches_plain_share(spark):
    edges = parse_friend_edges(lines_df(spark, EDGES)).rows
    flagged = social.flagged_people(parse_incidents(lines_df(spark, INCIDENTS[:2])).rows)
    pairs = edges.groupBy("src", "dst").count().withColumnRenamed("count", "n")
    plain = sorted(tuple(r) for r in social.neighbour_share(edges, flagged).collect())
    weighted = sorted(tuple(r) for r in social.weighted_neighbour_share(pairs, flagged).collect())
    assert plain == weighted


def test_one_way_pairs_and_friend_lists(spark):
    edges = parse_friend_edges(lines_df(spark, EDGES + ["q q"])).rows
    pairs = {(r["src"], r["dst"]): r["n"] for r in social.one_way_pairs(edges).collect()}
    assert pairs == {("a", "c"): 1, ("a", "d"): 1, ("b", "c"): 1, ("e", "c"): 2, ("e", "d"): 1, ("f", "d"): 1}
    lists = {r["src"]: r["dsts"] for r in social.friend_lists(edges).collect()}
    assert lists["e"] == ["c", "c", "d"]


def test_incident_counts(spark):
    incidents = parse_incidents(lines_df(spark, INCIDENTS)).rows
    got = {r["name"]: (r["n_records"], r["n_dated"]) for r in social.incident_counts(incidents).collect()}
    assert got["b"] == (2, 2) and got["x"] == (1, 0)
    bad = sorted(r["date_text"] for r in social.bad_dates(incidents).collect())
    assert bad == ["13/5/2010", "2/30/2011", "2010-05-13"]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from("abcdef"), st.sampled_from("abcdef")), min_size=1, max_size=15),
    st.lists(st.sampled_from("abcdefz"), max_size=4),
)
def test_shares_lie_between_zero_and_one(spark, pairs, names):
    edges = spark.createDataFrame(pairs, "src string, dst string")
    flagged = spark.createDataFrame([(n,) for n in set(names)], "name string")
    rows = social.neighbour_share(edges, flagged).collect()
    assert {r["id"] for r in rows} == {s for s, _ in pairs}
    for r in rows:
        assert 0.0 <= r["share"] <= 1.0 and r["flagged"] <= r["degree"]
