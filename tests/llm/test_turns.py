import itertools
import random

from textgraph.llm import turns
from textgraph.llm.turns import repair_conversations, repair_pattern


def cheapest_by_trying(pattern: str, most: int) -> tuple[int, str]:
    """Every audit of at most ``most`` edits, tried one by one."""
    best = (10**9, "")
    for length in range(most + 1):
        for audit in itertools.product("DIKR", repeat=length):
            roles, cost, at = "", 0, 0
            for edit in audit:
                if edit != "I":
                    if at == len(pattern):
                        break
                    symbol, at = pattern[at], at + 1
                    if edit != "D" and symbol == "X":
                        break
                    cost += 4 if edit == "D" else 3 * symbol.isupper()
                if edit == "K":
                    roles += symbol.lower()
                elif edit != "D":
                    cost += 3
                    roles += "a" if roles[-1:] == "u" else "u"
            else:
                body = roles.removeprefix("s")
                if at == len(pattern) and body == "ua" * (len(body) // 2) and (body or not roles):
                    best = min(best, (cost, "".join(audit)))
    return best


def test_repairs_are_the_cheapest_and_first():
    for length in range(4):
        for pattern in map("".join, itertools.product("suaoXUS", repeat=length)):
            assert repair_pattern(pattern) == cheapest_by_trying(pattern, length + 2), pattern


def test_long_conversations_are_repaired_like_short_ones():
    source = random.Random(1)
    for length in [*range(12), 30, 60, 64]:
        for _ in range(20):
            pattern = "".join(source.choices("suaoXUAS", [1, 6, 6, 1, 2, 1, 1, 1], k=length))
            assert turns._align_long(pattern) == repair_pattern(pattern), pattern
    assert repair_pattern("ua" * 100_000 + "u") == (3, "K" * 200_001 + "I")


def test_a_conversation_with_each_fault(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello there"),
        (1, 1, "user", "Hello there"),
        (1, 4, "assistant", " \n"),
        (1, 5, "user", "Are you there?"),
        (1, 6, "tool", "Yes. \n"),
        (2, None, None, None),
        (None, 3, "assistant", "Late answer!"),
        (None, 2, "user", "Early question?"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    names = spark.createDataFrame([(1,), (2,), (None,), (9,), (9,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(table, names).collect()}
    first = found[1]
    assert (first.n_turns, first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (6, 2, 1, 1, 1, 2)
    assert (first.cost, first.audit) == (15, "KDDDKR")
    assert [tuple(t) for t in first.repaired] == [("system", "Be brief."), ("user", "Are you there?"), ("assistant", "Yes. \n")]
    assert (found[2].blank, found[2].gaps, found[2].cost, found[2].audit, found[2].repaired) == (1, 0, 4, "D", [])
    assert (found[None].cost, found[None].audit) == (0, "KK")
    assert (found[9].n_turns, found[9].cost, found[9].audit, found[9].repaired) == (0, 0, "", [])
    assert len(found) == 4 and repair_conversations(table.limit(0)).count() == 0
