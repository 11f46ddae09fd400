"""Removing byte strings that start earlier in a corpus too, by merging Burrows-Wheeler transforms.

Every string of ``size`` bytes has an anchor, the run of bytes in it with the smallest
hash, so equal strings have equal anchors. Neighbouring strings mostly share theirs and
travel together as one stretch. Spark brings the stretches of an anchor together. Copies
of a stretch are repeats as a whole. Where an anchor has stretches that differ, shards of
them get a Burrows-Wheeler transform each, and the transforms are merged: round by round,
the order in which the suffixes of all shards interleave is refined by one more letter,
and suffixes that have been alike so far keep a common group. After the round that
completes ``size`` bytes, each group is an interval of one repeated string. A letter of the
transforms is a block of bytes rather than a single one, which takes fewer rounds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.text import RollingHash, mix, slices, text_bytes
from textgraph.session import cut_lineage
from textgraph.sources.tables import read_table

SIZE = 100
# Texts are searched in pieces of so many bytes, and stretches compared within a task before they leave it.
_PIECE, _HELD = 1 << 19, 500_000
# Bytes that get one transform, and bytes whose transforms are merged at a time.
SHARD_BYTES, MERGED_BYTES = 1 << 18, 1 << 20
# Strings of an anchor with more stretches than this are compared one by one.
STRETCHES = 4096
_LAST = (1 << 63) - 1
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

# A place is one long: 25 bits of the text's checksum, which tells texts with one id apart, 31
# of where in the text the stretch starts, and 7 of how many strings start in it.
_COUNT = 127


def _checksum(text: bytes) -> int:
    return (zlib.crc32(text) & 0x1FFFFFF) << 38


def _anchor_bytes(size: int) -> int:
    return max(1, size // 3, size - _COUNT + 1)


def _block_bytes(size: int) -> int:
    """The largest part of ``size`` that divides it into four letters or more."""
    return max(block for block in range(1, max(1, size // 4) + 1) if size % block == 0)


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring keys."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys, covered = np.minimum(keys[:-step], keys[step:]), covered + step
    return keys


def _find_stretches(size: int):
    anchor_bytes = _anchor_bytes(size)
    low = np.uint64(0xFFFFFFFF)

    def of_piece(data: np.ndarray, owner: np.ndarray, rolling: RollingHash) -> tuple[np.ndarray, ...]:
        """First string, number of strings, anchor and content of the stretches of some bytes."""
        values = _BYTE_VALUES[data]
        at = np.arange(len(data) - anchor_bytes + 1)
        hashes = rolling.spans(values, at, at + anchor_bytes)
        anchors = (_smallest((hashes & ~low) | at.astype(np.uint64), size - anchor_bytes + 1) & low).astype(np.int64)
        inside = np.flatnonzero(owner[: len(anchors)] == owner[size - 1 :])
        chosen, owners = anchors[inside], owner[inside]
        new = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (owners[1:] != owners[:-1]))[: len(chosen) + 1])) if len(inside) else inside
        starts, counts = inside[new], np.diff(np.append(new, len(inside)))
        return starts, counts, hashes[chosen[new]], rolling.spans(values, starts, starts + counts - 1 + size)

    def leave(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """Each stretch once with its anchor and content; the copies that come later have no content."""
        anchors, contents, ids, places = map(np.concatenate, zip(*held, strict=True))
        order = np.lexsort((places, ids, contents))
        anchors, contents, ids, places = anchors[order], contents[order], ids[order], places[order]
        copy = np.concatenate(([False], contents[1:] == contents[:-1]))
        same = copy & np.concatenate(([False], (ids[1:] == ids[:-1]) & (places[1:] == places[:-1])))
        # Copies need no comparing any more, so they travel apart.
        anchors = np.where(copy, mix(anchors + np.arange(len(anchors), dtype=np.uint64)), anchors)
        columns = [pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64), mask=copy), pa.array(ids), pa.array(places)]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "content", "id", "place"]).filter(pa.array(~same))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, held, waiting = RollingHash(), [], 0
        for batch in slices(batches):
            texts = text_bytes(batch.column("text"))
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            data, owner = np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
            ids, before = batch.column("id").to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths
            sums = np.fromiter(map(_checksum, texts), np.int64, len(texts))
            for first in range(0, len(data) - size + 1, _PIECE):
                piece = slice(first, first + _PIECE + size - 1)
                starts, counts, anchors, contents = of_piece(data[piece], owner[piece], rolling)
                of = owner[piece][starts]
                held.append((anchors, contents, ids[of], sums[of] | (first + starts - before[of]) << 7 | counts))
                waiting += len(starts)
                if waiting >= _HELD:
                    yield leave(held)
                    held, waiting = [], 0
        if waiting:
            yield leave(held)

    return find


def _take_out(size: int, text: str):
    """The bytes of the wanted stretches; where an anchor has too many, a row for each of their strings, under its hash."""

    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in slices(batches, text):
            rows: list[tuple[int, int, int, bytes | None]] = []
            texts = text_bytes(batch.column(text))
            for value, id, wanted in zip(texts, batch.column("_id").to_pylist(), batch.column("_wanted").to_pylist(), strict=True):
                checksum = _checksum(value)
                for stretch in wanted:
                    place = stretch["place"]
                    if place >> 38 << 38 != checksum:
                        continue
                    start, count = place >> 7 & 0x7FFFFFFF, place & _COUNT
                    piece = value[start : start + count - 1 + size]
                    if not stretch["many"]:
                        rows.append((stretch["anchor"], id, place, piece))
                        continue
                    at = np.arange(count)
                    hashes = rolling.spans(_BYTE_VALUES[np.frombuffer(piece, np.uint8)], at, at + size).view(np.int64).tolist()
                    rows += [(found, id, (place - count | 1) + (i << 7), None) for i, found in enumerate(hashes)]
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _STRETCH_TYPES, strict=True)], _STRETCH_NAMES)

    return take


_STRETCH_NAMES = ["anchor", "id", "place", "stretch"]
_STRETCH_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def _stable_order(letters: np.ndarray) -> np.ndarray:
    """The order that sorts 48-bit letters and keeps equal ones as they are."""
    order = np.argsort(letters.astype(np.uint16), kind="stable")
    for shift in (16, 32):
        order = order[np.argsort((letters >> np.uint64(shift)).astype(np.uint16)[order], kind="stable")]
    return order


class Transform(NamedTuple):
    """A Burrows-Wheeler transform: for each suffix in order, the letter before it and the rank of the suffix that begins there.

    Letter 0 stands for none. The first ``ends`` suffixes are those without a letter of
    their own. ``source`` tells where each suffix begins in the bytes that were transformed.
    """

    letters: np.ndarray
    back: np.ndarray
    ends: np.ndarray
    source: np.ndarray


def interleave(letters: np.ndarray, back: np.ndarray, ends: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in the order of their first ``rounds`` letters, and the group of each, alike in those letters.

    A round goes through the suffixes in their present order and deals those that are one
    letter longer out by that letter, so they keep the order of what follows it.
    """
    order, groups = np.arange(len(letters)), np.zeros(len(letters), np.int64)
    for _ in range(rounds):
        before = letters[order]
        longer = np.flatnonzero(before)
        longer = longer[_stable_order(before[longer])]
        before, after = before[longer], groups[longer]
        new = np.concatenate(([True], (before[1:] != before[:-1]) | (after[1:] != after[:-1])))[: len(longer)]
        order = np.concatenate((ends, back[order[longer]]))
        groups = np.concatenate((np.zeros(len(ends), np.int64), np.cumsum(new)))
    return order, groups


def transform(stretches: list[bytes], size: int, rolling: RollingHash) -> Transform:
    """The transform of some stretches, each read as blocks from every possible start."""
    block = _block_bytes(size)
    lengths = np.fromiter((len(s) + 1 for s in stretches), np.int64, len(stretches))
    data = np.frombuffer(b"\0".join([*stretches, b""]), np.uint8)
    at, last = np.arange(len(data)), np.repeat(np.cumsum(lengths) - 1, lengths)
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    ends = np.flatnonzero(at + block > last)
    back = np.maximum(at - block, 0)
    letters = rolling.spans(_BYTE_VALUES[data], back, back + np.minimum(block, len(data) - back)) >> np.uint64(16) | np.uint64(1)
    letters = np.where(at - block >= first, letters, np.uint64(0))
    order, _ = interleave(letters, back, ends, size // block)
    rank = np.empty_like(order)
    rank[order] = at
    return Transform(letters[order], rank[back[order]], np.arange(len(ends)), order)


def merge(shards: list[Transform], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of all shards in order and the group of each; a suffix is named by its place in the joined bytes."""
    before = np.cumsum([0, *(len(shard.letters) for shard in shards)])
    moved = [[x + at for x in (shard.back, shard.ends, shard.source)] for shard, at in zip(shards, before.tolist(), strict=False)]
    back, ends, source = map(np.concatenate, zip(*moved, strict=True))
    order, groups = interleave(np.concatenate([shard.letters for shard in shards]), back, ends, size // _block_bytes(size))
    return source[order], groups


def repeated_strings(stretches: list[bytes], ids: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and places of the strings in ``stretches`` that start earlier in another one, neighbours as one."""
    rolling, shards, held, waiting = RollingHash(), [], [], 0
    for stretch in stretches:
        held.append(stretch)
        waiting += len(stretch)
        if waiting >= SHARD_BYTES:
            shards.append(transform(held, size, rolling))
            held, waiting = [], 0
    if held:
        shards.append(transform(held, size, rolling))
    source, groups = merge(shards, size)
    lengths = np.fromiter((len(s) + 1 for s in stretches), np.int64, len(stretches))
    ends = np.cumsum(lengths)
    several = np.bincount(groups)[groups] > 1
    source, groups = source[several], groups[several]
    of = np.searchsorted(ends, source, side="right")
    offset = source - (ends - lengths)[of]
    whole = offset + size < lengths[of]
    groups, of, offset = groups[whole], of[whole], offset[whole]
    at = (places[of] & ~_COUNT) + (offset << 7)
    order = np.lexsort((at, ids[of], groups))
    groups, of, offset, at = groups[order], of[order], offset[order], at[order]
    first = np.maximum.accumulate(np.where(np.concatenate(([True], groups[1:] != groups[:-1]))[: len(groups)], np.arange(len(groups)), 0))
    later = np.flatnonzero((at != at[first]) | (ids[of] != ids[of[first]]))
    if not len(later):
        return ids[:0], places[:0]
    later = later[np.lexsort((offset[later], of[later]))]
    of, offset, at = of[later], offset[later], at[later]
    new = np.flatnonzero(np.concatenate(([True], (of[1:] != of[:-1]) | (offset[1:] != offset[:-1] + 1))))
    return ids[of[new]], at[new] | np.diff(np.append(new, len(of)))


def _merge_anchors(size: int):
    def of_rows(rows: pa.Table) -> pa.RecordBatch:
        stretches, ids, places = rows.column("stretch").to_pylist(), *(rows.column(name).to_numpy() for name in ("id", "place"))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in repeated_strings(stretches, ids, places, size)], ["id", "place"])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The repeated strings among rows in the order of their anchors, ids and places."""
        held = None
        first = (None, None, None)
        for batch in batches:
            single = []
            for row in zip(*(column.to_pylist() for column in batch.filter(batch.column("stretch").is_null()).columns[:3]), strict=True):
                if row[0] != first[0]:
                    first = row
                elif row != first:
                    single.append(row[1:])
            if single:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*single, strict=True)], ["id", "place"])
            rows = pa.Table.from_batches([batch.filter(batch.column("stretch").is_valid())])
            held = pa.concat_tables([held, rows]) if held else rows
            if held.nbytes >= MERGED_BYTES:
                anchors = held.column("anchor").to_numpy()
                done = int(np.searchsorted(anchors, anchors[-1]))
                if done:
                    yield of_rows(held.slice(0, done))
                    held = held.slice(done).combine_chunks()
        if held:
            yield of_rows(held)

    return find


def repeated_places(docs: DataFrame, text: str, size: int) -> DataFrame:
    """Per ``_id`` with repeats: ``_places``, the stretches of strings that start earlier too."""
    rows = docs.select(F.col("_id").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    stretches = rows.mapInArrow(_find_stretches(size), "anchor long, content long, id long, place long").repartition("anchor")
    own, all_of_anchor = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    at = F.struct("id", "place")
    copy = F.col("content").isNull() | (at > F.col("first"))
    judged = stretches.withColumn("first", F.min(at).over(own)).select(
        "id", "place", "anchor", copy.alias("copy"),
        (F.min("content").over(all_of_anchor) < F.max("content").over(all_of_anchor)).alias("differ"),
        (F.count_if(~copy).over(all_of_anchor) > STRETCHES).alias("many"),
    )
    found = cut_lineage(judged.filter("copy OR differ"))
    wanted = found.filter("NOT copy").groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("place", "anchor", "many")).alias("_wanted"))
    taken = docs.join(wanted, "_id").mapInArrow(_take_out(size, text), "anchor long, id long, place long, stretch binary")
    in_order = taken.repartition("anchor").sortWithinPartitions("anchor", "id", "place")
    merged = in_order.mapInArrow(_merge_anchors(size), "id long, place long")
    every = found.filter("copy").select("id", "place").unionByName(merged)
    return every.groupBy(F.col("id").alias("_id")).agg(F.collect_list("place").alias("_places"))


def _cut(size: int, text: str):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            kept, counts, removed, spans = [], [], [], []
            for value, places in zip(text_bytes(batch.column(text)), batch.column("_places"), strict=True):
                counts.append(len(value))
                places = places.values.to_numpy() if places.is_valid else np.zeros(0, np.int64)
                places = places[places >> 38 << 38 == _checksum(value)] if len(places) else places
                starts = places >> 7 & 0x7FFFFFFF
                gone = np.bincount(starts, minlength=len(value) + 1) - np.bincount(starts + (places & _COUNT) - 1 + size, minlength=len(value) + 1)
                edges = np.flatnonzero(np.diff(np.concatenate(([False], np.cumsum(gone) > 0)))).tolist() if len(places) else []
                stay = [0, *edges, len(value)]
                kept.append(b"".join(value[a:b] for a, b in zip(stay[::2], stay[1::2], strict=True)))
                removed.append(len(value) - len(kept[-1]))
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            names = [name for name in batch.schema.names if name not in ("_id", "_places")]
            results = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span_type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *results], [*names, "n_bytes", "n_removed", "removed_spans", "kept_bytes"])

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return cut


def remove_repeated_bytes(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = SIZE) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` of bytes and ``kept_bytes``.

    A byte of the UTF-8 text goes if it lies in a string of ``size`` bytes that also starts
    earlier: in a document with a smaller integer id, or before in the same one. What is
    left is joined and may break a character, so it is binary. Null and empty texts have
    no bytes, and shorter ones than ``size`` stay whole. A null id counts as larger than
    all others. Rows that repeat both id and text are one document; different texts of one
    id are documents of their own, in the order of a checksum. An empty table gives no
    rows, and input columns that bear the name of a result are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "removed_spans", "kept_bytes", "_id", "_places", "_wanted")
    # Both joins with the texts take all columns, so that Spark shuffles the texts once for the two.
    keyed = docs.withColumn("_id", F.coalesce(F.col(id).cast("long"), F.lit(_LAST)))
    marked = keyed.join(repeated_places(keyed, text, size), "_id", "left")
    results = T.StructType.fromDDL("n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary")
    return marked.mapInArrow(_cut(size, text), T.StructType(docs.schema.fields + results.fields))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes each document loses to strings of 100 bytes that start earlier, and the SHA-256 of what is kept."""
    found = remove_repeated_bytes(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    spans = F.size("removed_spans").cast("long").alias("n_spans")
    return found.select("doc_id", "n_bytes", "n_removed", spans, F.sha2("kept_bytes", 256).alias("kept_sha256"))
