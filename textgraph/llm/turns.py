"""Repairing the structure of conversations by aligning their turns with a grammar.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. For each such form of a feasible length, a Wagner-Fischer matrix gives the
cheapest edits that turn a conversation into it. Ukkonen's band leaves out cells that no
alignment within the cost already reached can pass, and of equally cheap repairs the one
with the first audit, in ASCII order, is taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# Conversations of more turns are aligned with all lengths at once, as their bands would grow with the square.
LONG = 64
# Alignments that a task remembers, by the pattern of turns.
REMEMBERED = 100_000
_FAR = 1 << 60
_ROLES = {"u": "user", "a": "assistant"}

# A turn's symbol in a pattern: X has to go; else the initial of its role, o for a role that fits
# nowhere, in capitals if its text is cut off.
GONE = "X"


def _match(symbol: str, letter: str) -> tuple[int, str]:
    """The cost and initial of the edit that makes a turn the given letter of the target."""
    if symbol == GONE:
        return _FAR, ""
    cut_off = TRUNCATED if symbol.isupper() else 0
    if symbol.lower() == letter:
        return KEEP + cut_off, "K"
    return (_FAR, "") if letter == "s" else (REROLE + cut_off, "R")


def _align(pattern: str, target: str, most: int) -> tuple[int, str]:
    """The least cost of turning ``pattern`` into ``target`` and the first audit of that cost; no audit beyond ``most``."""
    turns, letters = len(pattern), len(target)
    rows: list[dict[int, int]] = [{} for _ in range(turns + 1)]
    for i in range(turns, -1, -1):
        here, below = rows[i], rows[i + 1] if i < turns else {}
        # A difference in length has to be evened out by inserting or deleting, before this cell and after it.
        even = i + letters - turns
        last = min(letters, i + most // INSERT, even + most // DELETE)
        for j in range(last, max(0, i - most // DELETE, even - most // INSERT) - 1, -1):
            least = 0 if i == turns and j == letters else _FAR
            if i < turns:
                least = below.get(j, _FAR) + DELETE
                if j < letters:
                    least = min(least, below.get(j + 1, _FAR) + _match(pattern[i], target[j])[0])
            if j < letters and target[j] != "s":
                least = min(least, here.get(j + 1, _FAR) + INSERT)
            if least <= most:
                here[j] = least
    cost = rows[0].get(0, _FAR)
    if cost > most:
        return cost, ""
    audit, i, j = [], 0, 0
    while i < turns or j < letters:
        left = rows[i][j]
        if i < turns and rows[i + 1].get(j, _FAR) + DELETE == left:
            audit.append("D")
            i += 1
        elif j < letters and target[j] != "s" and rows[i].get(j + 1, _FAR) + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append(_match(pattern[i], target[j])[1])
            i, j = i + 1, j + 1
    return cost, "".join(audit)


def _align_long(pattern: str) -> tuple[int, str]:
    """``repair_pattern`` for a long conversation, with the letters of all targets counted modulo two.

    Targets of different lengths go on alike from letters of the same kind, so one column
    stands for all user letters and one for all assistant letters. The system letter and
    the user letter after it, where no target ends, have columns of their own.
    """
    after = {"system": "first", "first": "a", "u": "a", "a": "u"}
    costs = [{"system": _FAR, "first": 2 * INSERT, "u": 0, "a": INSERT}]
    for symbol in reversed(pattern):
        below = costs[-1]
        here = {at: min(below[at] + DELETE, below[follows] + _match(symbol, _letter(at))[0]) for at, follows in after.items()}
        inserted = {at: here[after[at]] + INSERT for at in ("u", "a")}
        here |= {at: min(here[at], cost) for at, cost in inserted.items()}
        here["first"] = min(here["first"], here["a"] + INSERT)
        costs.append(here)
    costs.reverse()
    found, least = [], min(costs[0]["u"], costs[0]["system"])
    for at in ("u", "system"):
        if costs[0][at] != least:
            continue
        audit, i = [], 0
        while i < len(pattern) or at != "u":
            left = costs[i][at]
            if i < len(pattern) and costs[i + 1][at] + DELETE == left:
                audit.append("D")
                i += 1
                continue
            if at != "system" and costs[i][after[at]] + INSERT == left:
                audit.append("I")
            else:
                audit.append(_match(pattern[i], _letter(at))[1])
                i += 1
            at = after[at]
        found.append("".join(audit))
    return least, min(found)


def _letter(column: str) -> str:
    return {"system": "s", "first": "u"}.get(column, column)


def repair_pattern(pattern: str) -> tuple[int, str]:
    """The least cost of repairing a conversation with this pattern of turns, and the first audit of that cost."""
    if len(pattern) > LONG:
        return _align_long(pattern)
    staying = sum(symbol != GONE for symbol in pattern)
    # The empty conversation is always in reach.
    best = (DELETE * len(pattern), "D" * len(pattern))
    lengths = sorted(range(2, 2 * len(pattern) + 4), key=lambda length: (abs(length - staying), length))
    for length in lengths:
        if INSERT * (length - staying) > best[0] or DELETE * (len(pattern) - length) > best[0]:
            continue
        target = "s" * (length % 2) + "ua" * (length // 2)
        cost, audit = _align(pattern, target, best[0])
        if cost <= best[0]:
            best = min(best, (cost, audit))
    return best


COUNTS = ("n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = "array<struct<role: string, text: string>>"
_LEGAL = {"su", "ua", "au"}


def _repair():
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repaired(rows: list[tuple], known: dict[str, tuple[int, str]]) -> tuple:
        """The figures of one conversation, given as its rows in order, and its turns after repair."""
        seen, pattern, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in rows:
            bare = text.rstrip(" \t\n\v\f\r")
            if not bare:
                fault = "blank"
            elif (role, text) in seen:
                fault = "duplicate"
            else:
                fault = "" if bare[-1] in ".!?" else "truncated"
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            symbol = role[:1] if role[:1] in ("s", "u", "a") else "o"
            pattern.append(GONE if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol)
        word = "".join(pattern)
        if word not in known:
            if len(known) >= REMEMBERED:
                known.clear()
            known[word] = repair_pattern(word)
        cost, audit = known[word]
        turns, at = [], 0
        for edit in audit:
            role, text = ("", "") if edit == "I" else rows[at][1:]
            if edit in "IR":
                role = _ROLES["a" if turns and turns[-1]["role"][:1] == "u" else "u"]
            if edit != "D":
                turns.append({"role": role, "text": text})
            at += edit != "I"
        numbers = {turn for turn, _, _ in rows if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in _LEGAL for a, b in zip(rows, rows[1:], strict=False))
        return len(rows), gaps, *faults.values(), illegal, cost, audit, turns

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, str]] = {}
        conversations: list[object] = []
        found: list[tuple] = []
        rows: list[tuple] = []
        current = key_type = None

        def results() -> pa.RecordBatch:
            *numbers, audits, turns = zip(*found, strict=True)
            columns = [pa.array(conversations, key_type), *(pa.array(x, pa.int64()) for x in numbers), pa.array(audits, pa.string()), pa.array(turns, turn_type)]
            conversations.clear()
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["conv", *COUNTS, "audit", "repaired"])

        for batch in batches:
            held, key_type = 0, batch.column(0).type
            for conv, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if rows and conv != current:
                    conversations.append(current)
                    found.append(repaired(rows, known))
                    rows = []
                current = conv
                rows.append(tuple(row))
                held += len(row[2])
                if held > 1 << 20 and found:
                    yield results()
                    held = 0
            if found:
                yield results()
        if rows:
            conversations.append(current)
            found.append(repaired(rows, known))
            yield results()

    return repair


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that make it sound, and its ``repaired`` turns.

    Turns are taken in order of their number, null first, then role and text. A turn
    without other characters than white space is ``blank``, one whose role and text came
    before a ``duplicate``, one that ends in none of ``.!?`` is ``truncated``; each counts
    for the first of these. ``gaps`` are missing numbers between the first and last one,
    ``illegal`` neighbours whose roles may not follow each other. ``audit`` has an initial
    for each edit: Keep, Rerole to user or assistant, Delete, Insert an empty turn.

    Null roles and texts count as one space, and rows with a null ``conv`` are one
    conversation. Repeated rows are duplicates. Conversations of ``conversations``
    without a turn have zeros and an empty audit. Other columns are left behind, and an
    empty table gives no rows. A task holds one conversation at a time.
    """
    blank = F.lit(" ")
    rows = turns.select(
        F.col(conv).alias("conv"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), blank).alias("role"),
        F.coalesce(F.col(text), blank).alias("text"),
    )
    in_order = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    schema = T.StructType([rows.schema["conv"], *(T.StructField(name, T.LongType()) for name in COUNTS)])
    schema = schema.add("audit", "string").add("repaired", T.StructType.fromDDL(f"turns {_TURNS}")["turns"].dataType)
    repaired = in_order.mapInArrow(_repair(), schema)
    if conversations is not None:
        every = conversations.select(F.col(conv).alias("_conv")).distinct()
        repaired = every.join(repaired, F.col("conv").eqNullSafe(F.col("_conv")), "left").drop("conv").withColumnRenamed("_conv", "conv")
        empty = dict.fromkeys(COUNTS, F.lit(0)) | {"audit": F.lit(""), "repaired": F.array().cast(_TURNS)}
        repaired = repaired.select("conv", *(F.coalesce(name, value).alias(name) for name, value in empty.items()))
    return repaired.withColumnRenamed("conv", conv)
