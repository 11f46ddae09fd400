"""Removing passages that repeat an earlier document, word window by word window.

Every window of ``size`` consecutive words has a Rabin-Karp hash, and Spark finds the
first document of each. To shuffle only windows that can repeat, each window is first
named by an anchor, the smallest hash among its shorter runs of words: equal windows have
equal anchors, and neighbouring windows mostly share one. Windows whose anchor no other
document has are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.text import RollingHash, WordHasher, slices, text_bytes
from textgraph.session import cut_lineage
from textgraph.sources.tables import read_table

WINDOW = 50
_RUN = 8
_LAST = (1 << 63) - 1
# Windows a task compares among themselves before it hands them on.
_HELD = 500_000


class _Windows:
    """All windows of some texts: which text each lies in, where it starts there, and its anchor."""

    def __init__(self, texts: list[bytes], size: int, hasher: WordHasher, rolling: RollingHash):
        self.words, self.bounds = hasher(texts)
        self._size, self._rolling = size, rolling
        owner = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.starts = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :]) if len(owner) >= size else np.zeros(0, np.int64)
        self.owner = owner[self.starts]
        self.place = self.starts - self.bounds[self.owner]
        run = min(_RUN, size)
        at = np.arange(max(0, len(owner) - run + 1))
        smallest, covered, needed = rolling.spans(self.words, at, at + run), 1, size - run + 1
        while covered < needed:
            step = min(covered, needed - covered)
            smallest, covered = np.minimum(smallest[:-step], smallest[step:]) if len(smallest) > step else smallest[:0], covered + step
        self.anchors = smallest[self.starts]

    def hashes(self, which: np.ndarray) -> np.ndarray:
        return self._rolling.spans(self.words, self.starts[which], self.starts[which] + self._size)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _anchors(size: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each anchor of each text, and one with the hash and number of all its words."""
        hasher, rolling = WordHasher(), RollingHash()
        for batch in slices(batches):
            found = _Windows(text_bytes(batch.column("text")), size, hasher, rolling)
            new = np.ones(len(found.owner), bool)
            new[1:] = (found.anchors[1:] != found.anchors[:-1]) | (found.owner[1:] != found.owner[:-1])
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            whole = rolling.spans(found.words, found.bounds[:-1], found.bounds[1:])
            counts = np.diff(found.bounds)
            yield pa.RecordBatch.from_arrays([pa.array(ids), _signed(whole), pa.array(counts)], ["id", "anchor", "words"])
            none = pa.nulls(int(new.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ids[found.owner[new]]), _signed(found.anchors[new]), none], ["id", "anchor", "words"])

    return find


def _candidates(size: int):
    def first_of(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, ids, places = map(np.concatenate, zip(*held, strict=True))
        order = np.lexsort((ids, hashes))
        hashes, ids, places = hashes[order], ids[order], places[order]
        same = np.concatenate(([False], hashes[1:] == hashes[:-1]))
        first = ids[np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))]
        repeats = ids > first
        # A passage in very many documents leaves the task once; its other windows travel apart.
        spread = np.where(repeats, hashes + np.arange(len(hashes), dtype=np.uint64), hashes)
        return pa.RecordBatch.from_arrays([_signed(spread), pa.array(ids), pa.array(places), pa.array(repeats)], ["hash", "id", "place", "repeats"])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows whose anchor is among the ``shared`` ones of their text."""
        hasher, rolling, held, waiting = WordHasher(), RollingHash(), [], 0
        for batch in slices(batches):
            found = _Windows(text_bytes(batch.column("text")), size, hasher, rolling)
            lists = batch.column("shared")
            salt = np.uint64(0x9E3779B97F4A7C15)
            listed = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            shared = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + listed.astype(np.uint64) * salt
            which = np.flatnonzero(np.isin(found.anchors + found.owner.astype(np.uint64) * salt, shared))
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            held.append((found.hashes(which), ids[found.owner[which]], found.place[which]))
            waiting += len(which)
            if waiting >= _HELD:
                yield first_of(held)
                held, waiting = [], 0
        if waiting:
            yield first_of(held)

    return find


def repeated_windows(docs: DataFrame, id: str, text: str, size: int) -> DataFrame:
    """Per document with repeats: ``places``, the windows that a smaller id has too, or ``copy`` if that goes for the whole text."""
    rows = docs.select(F.coalesce(F.col(id), F.lit(_LAST)).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    anchors = cut_lineage(rows.mapInArrow(_anchors(size), "id long, anchor long, words long"))
    whole = anchors.filter(F.col("words") >= size)
    first = whole.groupBy("anchor", "words").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    copies = whole.join(first, ["anchor", "words"]).filter("id > first").select("id").distinct()
    own = anchors.filter("words IS NULL").join(copies, "id", "left_anti")
    several = own.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    shared = own.join(several.select("anchor"), "anchor").groupBy("id").agg(F.collect_set("anchor").alias("shared"))
    windows = rows.join(shared, "id").mapInArrow(_candidates(size), "hash long, id long, place long, repeats boolean")
    earliest = F.min("id").over(Window.partitionBy("hash"))
    repeats = windows.withColumn("first", earliest).filter(F.col("repeats") | (F.col("id") > F.col("first")))
    places = repeats.groupBy("id").agg(F.collect_list(F.col("place").cast("int")).alias("places"))
    return places.withColumn("copy", F.lit(False)).unionByName(
        copies.select("id", F.array().cast("array<int>").alias("places"), F.lit(True).alias("copy"))
    )


def _cut(size: int, text: str):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            kept, counts, removed, spans = [], [], [], []
            for value, places, copy in zip(text_bytes(batch.column(text)), batch.column("_places"), batch.column("_copy").to_pylist(), strict=True):
                words = value.split()
                gone = np.zeros(len(words) + 1, np.int64)
                if copy:
                    gone[:1], gone[-1] = 1, -1
                elif places.is_valid:
                    starts = np.unique(places.values.to_numpy())
                    starts = starts[starts + size <= len(words)]
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + size, -1)
                covered = np.cumsum(gone)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])))).tolist()
                stay = [0, *edges, len(words)]
                kept.append(b" ".join(b" ".join(words[a:b]) for a, b in zip(stay[::2], stay[1::2], strict=True) if a < b))
                counts.append(len(words))
                removed.append(int(covered.sum()))
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            names = [name for name in batch.schema.names if name not in ("_places", "_copy")]
            results = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, _SPANS), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *results], [*names, "n_words", "n_removed", "removed_spans", "kept_text"])

    return cut


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed``, the maximal ``removed_spans`` of words and ``kept_text``.

    A word goes if it lies in a window of ``size`` words that also starts in a document
    with a smaller id. Repeats within one document stay, as do all in texts shorter than
    a window. ``kept_text`` has the other words, joined by single spaces. Null texts have
    no words. A null id counts as larger than all others. Rows that share an id are taken
    as one document. An empty table gives no rows, and input columns that bear the name
    of a result are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "removed_spans", "kept_text", "_id", "_places", "_copy")
    found = repeated_windows(docs, id, text, size).select(F.col("id").alias("_id"), F.col("places").alias("_places"), F.col("copy").alias("_copy"))
    marked = docs.join(found, F.coalesce(F.col(id), F.lit(_LAST)) == F.col("_id"), "left").drop("_id")
    results = T.StructType.fromDDL("n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>, kept_text string")
    return marked.mapInArrow(_cut(size, text), T.StructType(docs.schema.fields + results.fields))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to passages of earlier ones, and the SHA-256 of what is kept."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
