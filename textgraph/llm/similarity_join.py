"""Joining documents whose sets of word shingles have a high Jaccard similarity, losing no pair.

A set is hashed into a parity sketch: each shingle flips one bit. Bits that differ between
two sketches come from shingles that only one set has, so sketches of similar sets differ
in few bits. For sets of a size band that number has an upper limit d. The sketch is cut
into d + 1 blocks, of which similar sets must agree on one. Blocks are very wide, so that
unlike sets agree on empty ones alone, and each is kept as the XOR of codes of its set
bits. Sets that share a block are compared by a narrow sketch, the clusters that remain are
verified shingle by shingle, and only the links that hold a group together leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm.components import connected_components
from textgraph.llm.joins import broadcast_if_small
from textgraph.llm.text import RollingHash, WordHasher, mix, shingle_hashes, slices, text_bytes
from textgraph.session import cut_lineage
from textgraph.sources.tables import read_table

# Sets of a block, and shingles of a cluster, that one comparison holds. Larger groups are
# cut into chunks and every two chunks meet in a tile.
TILE_SETS, TILE_SHINGLES = 4096, 1_000_000
# Linked sets agree on a third of the blocks or more, give or take a few. From this number
# of blocks on, the chance that all of those are empty is below that of a hash collision,
# and empty blocks, the only ones that unlike sets share, are left out.
MANY_BLOCKS = 64
_LAST = (1 << 63) - 1


class _Limits:
    """What a similarity of at least ``percent`` / 100 implies for sizes and differences."""

    def __init__(self, percent: int):
        self.percent = percent
        self._ratio = max(1.2, (100 / percent) ** 2.5)

    def differ(self, sizes):
        """The most shingles that only one of two linked sets has, from the sum of their sizes."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def band(self, n: int) -> int:
        return int(math.log(n) / math.log(self._ratio) + 1e-9)

    def start(self, band: int) -> int:
        return math.ceil(self._ratio**band - 1e-6)

    def bands(self, n: int) -> list[tuple[int, int]]:
        """The bands a set of n shingles is compared in, with their numbers of blocks.

        A pair meets in the band of its larger set.
        """
        own = self.band(n)
        bands = [own] + [own + 1] * (100 * n >= self.percent * self.start(own + 1))
        return [(band, int(self.differ(2 * self.start(band + 1))) + 1) for band in bands]

    def sketch_bits(self, n: int) -> int:
        """Bits of the folded sketch: enough to tell unlike sets apart, and at most 4,096."""
        return 1 << min(12, max(6, math.ceil(math.log2(8 * self.differ(2 * n) + 1))))


def _shingle_sets(texts: list[bytes], size: int, hasher: WordHasher, rolling: RollingHash) -> list[np.ndarray]:
    words, bounds = hasher(texts)
    return [np.unique(shingle_hashes(words[a:b], size, rolling)) for a, b in zip(bounds, bounds[1:], strict=False)]


def _parity(shingles: np.ndarray, bits: int) -> np.ndarray:
    """The parity sketch with ``bits`` bits, a multiple of 64, as 64-bit words."""
    at = shingles % np.uint64(bits)
    return np.packbits((np.bincount(at.astype(np.int64), minlength=bits) & 1).astype(np.uint8)).view(np.uint64)


def _block_codes(shingles: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` blocks of a parity sketch of 2**64 bits, each as the XOR of its set bits' codes."""
    codes = np.zeros(count, np.uint64)
    np.bitwise_xor.at(codes, (shingles % np.uint64(count)).astype(np.int64), mix(shingles))
    return codes


def _describe(size: int, percent: int, lower: bool):
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's set: its size, an identity that equal sets share, and its folded sketch."""
        hasher, rolling, limits = WordHasher(lower), RollingHash(), _Limits(percent)
        for batch in slices(batches):
            sets = _shingle_sets(text_bytes(batch.column("text")), size, hasher, rolling)
            ids = np.array([np.sum(mix(s)) if len(s) else 0 for s in sets], np.uint64)
            sketches = [_parity(mix(s), limits.sketch_bits(len(s))).tobytes() if len(s) else None for s in sets]
            columns = [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(mix(ids).view(np.int64)), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set_id", "sketch"])

    return describe


def _blocks(size: int, percent: int, lower: bool):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each block of each distinct set's sketches."""
        hasher, rolling, limits = WordHasher(lower), RollingHash(), _Limits(percent)
        for batch in slices(batches):
            keys, owners, seen = [], [], set()
            for s in _shingle_sets(text_bytes(batch.column("text")), size, hasher, rolling):
                if not len(s):
                    continue
                identity = mix(np.array([np.sum(mix(s))], np.uint64))
                if (name := int(identity[0])) in seen:
                    continue
                seen.add(name)
                for band, count in limits.bands(len(s)):
                    codes, salt = _block_codes(s, count), np.arange(1, count + 1, dtype=np.uint64) + np.uint64(band << 40)
                    used = codes != 0 if count >= MANY_BLOCKS else slice(None)
                    keys.append(mix(codes[used] + mix(salt[used])))
                    owners.append(np.broadcast_to(identity, len(keys[-1])))
            if keys:
                both = (pa.array(np.concatenate(x).view(np.int64)) for x in (keys, owners))
                yield pa.RecordBatch.from_arrays(list(both), ["key", "set_id"])

    return cut


def whole_runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """The rows of sorted batches, regrouped so that rows equal in the first ``keys`` columns stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for k in range(keys):
            values = batch.column(k).to_numpy()
            changed[1:] |= values[1:] != values[:-1]
            if held:
                changed[0] |= values[0] != held[-1].column(k)[-1].as_py()
        if not held or not changed.any():
            held.append(batch)
            continue
        last = int(np.flatnonzero(changed)[-1])
        yield pa.concat_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.concat_batches(held)


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and set, the companies of sets that have a key in common.

    Similar sets share many keys, so a company is named by its members and leaves a task
    once. One of more than TILE_SETS keeps its key and is cut into numbered chunks.
    """
    seen: set[int] = set()
    keys = sets = np.zeros(0, np.int64)
    chunks = 0  # of the first key that have gone out already

    def companies(keys: np.ndarray, sets: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        lengths = np.diff(np.append(starts, len(keys)))
        names = mix(np.add.reduceat(mix(sets.view(np.uint64)), starts) + lengths.astype(np.uint64)).view(np.int64)
        new = np.zeros(len(starts), bool)
        for k in np.flatnonzero(lengths > 1).tolist():
            if (name := int(names[k])) not in seen:
                seen.add(name)
                new[k] = True
        if len(seen) > 1_000_000:
            seen.clear()
        rows = np.repeat(new, lengths)
        yield _chunk(np.repeat(names, lengths)[rows], sets[rows], 0)

    for batch in batches:
        keys, sets = (np.append(held, batch.column(k).to_numpy()) for k, held in enumerate((keys, sets)))
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])))[: len(keys)]
        keys, sets = keys[new], sets[new]
        if chunks and len(keys) and keys[0] != keys[-1]:
            end = int(np.searchsorted(keys != keys[0], True))
            yield _chunk(keys[:end], sets[:end], chunks)
            keys, sets, chunks = keys[end:], sets[end:], 0
        last = int(np.flatnonzero(keys[1:] != keys[:-1])[-1]) + 1 if len(keys) and keys[0] != keys[-1] else 0
        if last:
            yield from companies(keys[:last], sets[:last])
            keys, sets = keys[last:], sets[last:]
        while len(keys) > TILE_SETS:
            yield _chunk(keys[:TILE_SETS], sets[:TILE_SETS], chunks)
            keys, sets, chunks = keys[TILE_SETS:], sets[TILE_SETS:], chunks + 1
    if chunks:
        yield _chunk(keys, sets, chunks)
    elif len(keys):
        yield from companies(keys, sets)


def _chunk(keys: np.ndarray, sets: np.ndarray, chunk: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sets), pa.array(np.full(len(keys), chunk))], ["key", "set_id", "chunk"])


def joining_links(count: int, matches: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join whatever ``matches`` joins: it gets an item and later items not yet joined to it."""
    label, links = np.arange(count), []
    for i in range(count - 1):
        later = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
        for j in matches(i, later).tolist() if len(later) else ():
            if label[j] != label[i]:
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links


def _compare_sketches(percent: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between sets of a tile that their sketches do not rule out."""
        limits = _Limits(percent)
        for batch in whole_runs(batches, 2):
            keys, tiles, sets, sizes = (batch.column(k).to_numpy() for k in range(4))
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (tiles[1:] != tiles[:-1])) + 1
            sketches = batch.column(4).to_pylist()
            found: list[tuple[int, int]] = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
                if b - a < 2:
                    continue
                n, width = sizes[a:b], np.array([len(s) // 8 for s in sketches[a:b]])
                folded = {w: np.stack([_fold(np.frombuffer(s, np.uint64), w) for s in sketches[a:b]]) for w in np.unique(width).tolist()}

                def close(i: int, later: np.ndarray, folded=folded, n=n, width=width) -> np.ndarray:
                    """Those of similar size whose sketches, at the width of the narrower, do not differ too much."""
                    later = later[percent * np.maximum(n[later], n[i]) <= 100 * np.minimum(n[later], n[i])]
                    common, near = np.minimum(width[later], width[i]), np.zeros(len(later), bool)
                    for w in np.unique(common).tolist():
                        some = common == w
                        differ = np.bitwise_count(folded[w][later[some]] ^ folded[w][i]).sum(1, dtype=np.int64)
                        near[some] = differ <= limits.differ(n[later[some]] + n[i])
                    return later[near]

                found += [(sets[a + i], sets[a + j]) for i, j in joining_links(b - a, close)]
            if found:
                yield _pairs(found)

    return compare


def _fold(sketch: np.ndarray, width: int) -> np.ndarray:
    """A sketch narrowed to ``width`` words; shingles that fall together cancel out, so differences only shrink.

    A sketch that is narrower already is filled up and not used at that width.
    """
    return np.bitwise_xor.reduce(sketch.reshape(-1, width), axis=0) if len(sketch) >= width else np.resize(sketch, width)


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([int(p[k]) for p in found], pa.int64()) for k in range(2)], ["a", "b"])


def _verify(percent: int):
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between documents of a tile whose sets are as similar as asked, enough to join each group."""
        for batch in whole_runs(batches, 2):
            groups, tiles, ids = (batch.column(k).to_numpy() for k in range(3))
            cuts = np.flatnonzero((groups[1:] != groups[:-1]) | (tiles[1:] != tiles[:-1])) + 1
            lists = batch.column(3)
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            found: list[tuple[int, int]] = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)], strict=True):
                if b - a < 2:
                    continue
                _, numbers = np.unique(values[ends[a] : ends[b]], return_inverse=True)
                sets = np.split(numbers, ends[a + 1 : b] - ends[a])
                order = sorted(range(b - a), key=lambda i: len(sets[i]))
                sets = [sets[i] for i in order]
                n, mark = np.array([len(s) for s in sets]), np.zeros(numbers.max() + 1, bool)

                def similar(i: int, later: np.ndarray, sets=sets, n=n, mark=mark) -> np.ndarray:
                    later = later[percent * n[later] <= 100 * n[i]]
                    if not len(later):
                        return later
                    mark[sets[i]] = True
                    starts = np.cumsum(n[later]) - n[later]
                    common = np.add.reduceat(mark[np.concatenate([sets[j] for j in later])], starts, dtype=np.int64)
                    mark[sets[i]] = False
                    return later[100 * common >= percent * (n[later] + n[i] - common)]

                found += [(ids[a + order[i]], ids[a + order[j]]) for i, j in joining_links(b - a, similar)]
            if found:
                yield _pairs(found)

    return verify


def _shingle_lists(size: int, lower: bool):
    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, rolling = WordHasher(lower), RollingHash()
        for batch in slices(batches):
            sets = _shingle_sets(text_bytes(batch.column("text")), size, hasher, rolling)
            offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("cluster"), batch.column("chunks"), batch.column("id"), lists], ["cluster", "chunks", "id", "shingles"])

    return shingle


def _tiles(chunk: Column, chunks: Column) -> Column:
    """The tiles a chunk takes part in: one with every other chunk, or the single one of an undivided group."""
    others = F.sequence(F.lit(0).cast("long"), chunks - 1)
    both = F.transform(others, lambda other: F.least(chunk, other) * chunks + F.greatest(chunk, other))
    return F.explode(both)


def tile_companies(blocks: DataFrame) -> DataFrame:
    """``key``, ``tile`` and ``set_id``: every two sets that share a key of ``blocks`` (key, set_id) meet in a tile."""
    ordered = blocks.repartition("key").sortWithinPartitions("key", "set_id")
    shared = cut_lineage(ordered.mapInArrow(_shared, "key long, set_id long, chunk long").distinct())
    large = cut_lineage(shared.filter("chunk > 0").groupBy("key").agg((F.max("chunk") + 1).alias("chunks")))
    chunked = shared.join(broadcast_if_small(large), "key", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1).cast("long")))
    return chunked.select("key", _tiles(F.col("chunk"), F.col("chunks")).alias("tile"), "set_id")


def link_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """Per document: ``n_shingles``, the size of its set, and ``component_id``, the smallest id that links lead to.

    A set holds the distinct runs of ``size`` words, or the whole sequence of a shorter
    text. Two documents are linked if their sets have at least ``percent`` / 100 of their
    union in common. ``lower`` takes A-Z as a-z. Null texts and texts without words have an
    empty set and no links. Copies are linked through the smallest id among them; a null
    id counts as larger than all others. An empty table gives no rows, and other columns
    are left behind.
    """
    rows = docs.select(F.coalesce(F.col(id), F.lit(_LAST)).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    described = cut_lineage(rows.mapInArrow(_describe(size, percent, lower), "id long, n long, set_id long, sketch binary"))
    sets = described.filter("n > 0").groupBy("set_id").agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    sets = cut_lineage(sets)

    blocks = rows.mapInArrow(_blocks(size, percent, lower), "key long, set_id long")
    tiled = tile_companies(blocks).join(sets, "set_id")
    tiled = tiled.select("key", "tile", "set_id", "n", "sketch").repartition("key", "tile").sortWithinPartitions("key", "tile", "set_id")
    clusters = connected_components(tiled.mapInArrow(_compare_sketches(percent), "a long, b long"))

    members = clusters.join(sets, F.col("node") == F.col("set_id")).select("component", F.col("first").alias("id"), "n")
    weights = members.groupBy("component").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("chunks"))
    members = cut_lineage(members.join(weights, "component").select("id", F.col("component").alias("cluster"), "chunks"))
    listed = rows.join(broadcast_if_small(members), "id").mapInArrow(_shingle_lists(size, lower), "cluster long, chunks long, id long, shingles array<long>")
    chunk = F.pmod(F.xxhash64("id"), "chunks")
    tiles = listed.select("cluster", _tiles(chunk, F.col("chunks")).alias("tile"), "id", "shingles")
    tiles = tiles.repartition("cluster", "tile").sortWithinPartitions("cluster", "tile", "id")
    components = connected_components(tiles.mapInArrow(_verify(percent), "a long, b long"))

    roots = sets.join(components, F.col("first") == F.col("node"), "left").select("set_id", F.coalesce("component", "first").alias("root"))
    found = described.withColumn("set_id", F.when(F.col("n") > 0, F.col("set_id"))).join(roots, "set_id", "left")
    root = F.coalesce("root", "id")
    return found.select(
        F.when(F.col("id") != _LAST, F.col("id")).alias(id), F.col("n").alias("n_shingles"), F.when(root != _LAST, root).alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of documents whose three-word shingles agree to nine tenths."""
    return link_similar(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), size=3, percent=90)
