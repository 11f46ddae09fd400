"""Page groups and friendship cores against plain loops over small made-up graphs."""

import random

import pytest

from textgraph.operators import social
from textgraph.operators.links import link_groups
from textgraph.operators.social import friend_cores


def reached(start, ways):
    found, waiting = {start}, [start]
    while waiting:
        for page in ways.get(waiting.pop(), ()):
            if page not in found:
                found.add(page)
                waiting.append(page)
    return found


@pytest.mark.parametrize("seed, pages, links", [(1, 40, 60), (2, 60, 70), (3, 12, 60), (4, 30, 0)])
def test_groups_of_pages_that_reach_one_another(spark, seed, pages, links):
    source = random.Random(seed)
    rows = [(f"{source.randrange(pages):x}", [f"{source.randrange(pages):x}" for _ in range(source.randrange(3))]) for _ in range(links)]
    rows += [("alone", []), ("", ["", "10"]), ("tail", ["alone"])]
    ways = {}
    for page, targets in rows:
        ways.setdefault(page, set()).update(targets)
    every = set(ways) | {page for targets in ways.values() for page in targets}
    reach = {page: reached(page, ways) for page in every}
    mates = {page: {other for other in reach[page] if page in reach[other]} for page in every}
    found = link_groups(spark.createDataFrame(rows, "src string, targets array<string>")).collect()
    assert sorted(map(tuple, found)) == sorted((page, min(group), len(group)) for page, group in mates.items())


def test_cores_by_taking_people_away(spark):
    source = random.Random(5)
    edges = [(f"p{int(40 * source.random() ** 2)}", f"p{source.randrange(40)}") for _ in range(160)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(9)] + [("self", "self"), ("p1", "p2"), ("p2", "p1")]
    friends = {}
    for a, b in edges:
        if a != b:
            friends.setdefault(a, set()).add(b)
            friends.setdefault(b, set()).add(a)
    left, core, k = {a: set(b) for a, b in friends.items()}, {}, 0
    while left:
        person = min(left, key=lambda a: len(left[a]))
        k = max(k, len(left[person]))
        core[person] = k
        for friend in left.pop(person):
            left[friend].discard(person)
    found = friend_cores(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert sorted(map(tuple, found)) == sorted((a, len(friends[a]), core[a]) for a in friends)


def test_rounds_do_not_store_everyone_anew(spark, monkeypatch):
    stored, store = [], social.cut_lineage
    monkeypatch.setattr(social, "cut_lineage", lambda table: stored.append(table) or store(table))
    chain = spark.createDataFrame([(f"c{i}", f"c{i + 1}") for i in range(12)], "src string, dst string")
    assert {row.core for row in friend_cores(chain).collect()} == {1}
    assert len(stored) <= 2


def test_nobody_has_friends(spark):
    assert friend_cores(spark.createDataFrame([("a", "a")], "src string, dst string")).collect() == []
