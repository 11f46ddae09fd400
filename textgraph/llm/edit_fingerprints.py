"""Document fingerprints that change little when a text is edited little.

A walk over a text's characters stays on a character or moves to the next by a coin that
depends on the step and the character, the same for all texts. Two walks that an edit has
parted soon fall into step again, so texts at a small edit distance see equal characters
at most steps. A fingerprint samples the character seen at some steps, and two
fingerprints are as alike as the share of samples they agree on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.components import connected_components
from textgraph.llm.joins import broadcast_if_small
from textgraph.llm.similarity_join import joining_links, tile_companies, whole_runs
from textgraph.llm.text import slices
from textgraph.session import cut_lineage
from textgraph.sources.tables import read_table

SAMPLES = 128
# Longer texts are walked in blocks of this many characters.
BLOCK = 32_768
_LAST = (1 << 63) - 1
_SEED = 20_240_229


class EditEmbedding:
    """Samples of the shared random walk over each of many texts."""

    def __init__(self, samples: int = SAMPLES, block: int = BLOCK):
        random = np.random.RandomState(_SEED)
        self._samples, self._block = samples, block
        self._coins = (random.randint(0, 1 << 31, 4 * block + 64).astype(np.uint32) << np.uint32(1)) | np.uint32(1)
        # A sample takes the step with the smallest of random ranks among those a walk makes, so walks
        # of like length sample like steps. These are the steps at which a new smallest rank turns up.
        self._taken: dict[int, list[int]] = {}
        for k in range(samples):
            step = 1
            while step <= len(self._coins):
                self._taken.setdefault(step - 1, []).append(k)
                step = max(step + 1, int(np.ceil(step / random.random_sample())))
        self._block_ranks = random.random_sample((4096, samples))

    def __call__(self, texts: list[str]) -> np.ndarray:
        """A row of ``samples`` bytes for each text; empty texts give zeros."""
        parts, owner = [], []
        for i, text in enumerate(texts):
            points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32) + np.uint32(1)
            for at in range(0, len(points), self._block):
                parts.append(points[at : at + self._block])
                owner.append(i)
        result = np.zeros((len(texts), self._samples), np.uint8)
        if not parts:
            return result
        seen = self._walk(parts)
        owner = np.array(owner)
        number = np.arange(len(owner)) - np.searchsorted(owner, owner)
        single = np.bincount(owner, minlength=len(texts))[owner] == 1
        result[owner[single]] = seen[single]
        for i in np.unique(owner[~single]):
            rows = np.flatnonzero(owner == i)
            block = self._block_ranks[number[rows] % len(self._block_ranks)].argmin(0)
            result[i] = seen[rows[block], np.arange(self._samples)]
        return result

    def _walk(self, parts: list[np.ndarray]) -> np.ndarray:
        order = np.argsort([-len(part) for part in parts], kind="stable")
        # A 0 after each part stops its walk there.
        lengths = np.array([len(parts[i]) + 1 for i in order])
        data = np.zeros(int(lengths.sum()), np.uint32)
        at = np.cumsum(lengths) - lengths
        for i, start in zip(order, at.tolist(), strict=True):
            data[start : start + len(parts[i])] = parts[i]
        seen = np.zeros((len(parts), self._samples), np.uint8)
        rows, shift, code = order, np.uint32(31), np.uint32(2_654_435_761)
        for step, coin in enumerate(self._coins):
            here = data[at]
            if step % 32 == 0:
                going = here != 0
                if not going.all():
                    at, rows, here = at[going], rows[going], here[going]
                if not len(at):
                    break
            if (taken := self._taken.get(step)) is not None:
                going = here != 0
                seen[np.ix_(rows[going], taken)] = ((here[going] * code) >> np.uint32(24)).astype(np.uint8)[:, None]
            at = at + ((here * coin) >> shift)
        return seen


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of samples that two fingerprints, or each two rows of them, agree on."""
    return (a == b).mean(-1)


def with_next(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``docs`` (id, text) laid out so that each document's successor by id follows it within a partition.

    Ranges of ids are dealt to partitions. The first document of a range is also placed
    at the end of the range before, marked ``extra``; the very first follows the last.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col(id), F.lit(_LAST)).alias("key"), F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    edges = sorted(set(keyed.select("key").approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts)))
    ranges = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="_key", outputCol="range")
    ranged = ranges.transform(keyed.withColumn("_key", F.col("key").cast("double"))).drop("_key")
    # One row per range, so as many as there are partitions.
    firsts = [tuple(row) for row in ranged.groupBy("range").agg(F.min("key")).sort("range").collect()]
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    again = F.broadcast(spark.createDataFrame(before, "key long, before double"))
    places = F.array(F.struct("range", F.lit(False).alias("extra")), F.struct(F.col("before").alias("range"), F.lit(True).alias("extra")))
    placed = ranged.join(again, "key", "left").withColumn("place", F.explode(F.filter(places, lambda place: place["range"].isNotNull())))
    laid = placed.select("place.range", "place.extra", "key", "id", "text")
    return laid.repartition(parts, "range").sortWithinPartitions("range", "extra", "key", "text")


def _fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    embed = EditEmbedding()
    waiting: list[tuple] = []  # the last row, whose successor is in the next slice
    prints = np.zeros((0, SAMPLES), np.uint8)
    for batch in slices(batches, limit=8 << 20):  # long texts cost steps, which a larger slice shares
        new = list(zip(*(batch.column(name).to_pylist() for name in ("range", "extra", "id", "text")), strict=True))
        rows = waiting + new
        prints = np.concatenate([prints, embed([row[3] for row in new])])
        pairs = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
        edited = []
        for i in pairs:
            own, other = rows[i][3], rows[i + 1][3]
            half = len(own) // 2
            edited.append(own[: len(own) - half] + other[:half])
        edited_prints = embed(edited)
        mine = prints[pairs]
        columns = [
            pa.array([rows[i][2] for i in pairs], pa.int64()),
            pa.array([len(rows[i][3]) for i in pairs], pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
            pa.array([row.tobytes().hex() for row in mine], pa.string()),
            pa.array([row.tobytes().hex() for row in edited_prints], pa.string()),
            pa.array(likeness(mine, edited_prints)),
            pa.array(likeness(mine, prints[[i + 1 for i in pairs]])),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
        waiting, prints = rows[-1:], prints[-1:]


def fingerprint_edits(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint, beside that of an edited text and the next document's.

    The edited text has its last half replaced by the start of the next document by id,
    the first one following the last. Null texts are empty, and empty texts have equal
    fingerprints. A null id comes last; rows that share an id follow by text. A lone
    document follows itself, and an empty table gives no rows. Other columns are left
    behind.
    """
    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, id, text).mapInArrow(_fingerprint, schema).withColumnRenamed("id", id)


def _compare(least: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between the fingerprints of a tile that are alike, enough to join each group."""
        for batch in whole_runs(batches, 2):
            keys, tiles, ids = (batch.column(k).to_numpy() for k in range(3))
            prints = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, SAMPLES)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (tiles[1:] != tiles[:-1])) + 1
            found: list[tuple[int, int]] = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)], strict=True):

                def alike(i: int, later: np.ndarray, group=prints[a:b]) -> np.ndarray:
                    return later[likeness(group[later], group[i]) >= least]

                found += [(a + i, a + j) for i, j in joining_links(b - a, alike)]
            if found:
                first, other = np.array(found).T
                columns = [pa.array(ids[other]), pa.array(ids[first]), pa.array(likeness(prints[other], prints[first]))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "first", "likeness"])

    return compare


def near_by_bands(prints: DataFrame, id: str = "doc_id", bands: int = 26, width: int = 8, least: float = 0.8) -> DataFrame:
    """Pairs (``id``, ``first``, ``likeness``) that join documents whose fingerprints agree on at least ``least`` of their samples.

    ``prints`` has an id and a ``fingerprint``, as bytes or in hex. It is read twice, so give
    a stored or checkpointed table. A band is ``width`` samples drawn over the
    fingerprint; all documents equal in one are compared, but a pair that others already
    join is left out, so a group gives pairs in proportion to its size. Equal fingerprints
    are joined through their smallest id. Rows without an id are in no pair.
    """
    random = np.random.RandomState(_SEED + 1)
    picks = [random.choice(SAMPLES, width, replace=False).tolist() for _ in range(bands)]
    keys = [F.xxhash64(F.lit(i), *(F.substring("fingerprint", k + 1, 1) for k in pick)) for i, pick in enumerate(picks)]
    in_bytes = isinstance(prints.schema["fingerprint"].dataType, T.BinaryType)
    fingerprint = F.col("fingerprint") if in_bytes else F.unhex("fingerprint")
    prints = prints.select(F.col(id).alias("id"), fingerprint.alias("fingerprint")).filter("id IS NOT NULL")
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("set_id"), F.max("id").alias("last")))
    copied = broadcast_if_small(firsts.filter("set_id < last").select("fingerprint", "set_id"))
    copies = prints.join(copied, "fingerprint").filter("set_id < id").select("id", F.col("set_id").alias("first"), F.lit(1.0).alias("likeness"))
    tiled = tile_companies(firsts.select(F.explode(F.array(*keys)).alias("key"), "set_id")).join(firsts, "set_id")
    tiled = tiled.select("key", "tile", "set_id", "fingerprint")
    tiled = tiled.repartition("key", "tile").sortWithinPartitions("key", "tile", "set_id")
    pairs = tiled.mapInArrow(_compare(least), "id long, first long, likeness double").filter("first < id")
    return copies.unionByName(pairs).distinct().withColumnRenamed("id", id)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and ``near_group``, the smallest id among a document's near copies."""
    prints = fingerprint_edits(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    # Hex takes twice the bytes, so it is written out only in the result.
    in_hex = ["edited_sha256", "fingerprint", "edited_fingerprint"]
    prints = cut_lineage(prints.withColumns({name: F.unhex(name) for name in in_hex}))
    groups = connected_components(near_by_bands(prints), "doc_id", "first").toDF("doc_id", "_group")
    found = prints.join(broadcast_if_small(groups), "doc_id", "left").withColumn("near_group", F.coalesce("_group", "doc_id")).drop("_group")
    return found.withColumns({name: F.lower(F.hex(name)) for name in in_hex})
