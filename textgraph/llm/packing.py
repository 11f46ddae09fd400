"""Packing token sequences into windows of one length by multiway number differencing.

Each document's tokens fill whole windows of their own; what is left of it is cut into
pieces of at most ``piece_tokens``. Pieces of neighbouring documents are gathered until
they fill about ``BATCH_WINDOWS`` windows, or number ``BATCH_PIECES``, and then spread over as few windows as hold
them, by the Karmarkar-Karp method. A task works on one such batch at a time, so its
memory is bounded and nothing is shuffled.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.text import slices, text_bytes
from textgraph.llm.encoders import WordEncoder, read_model, tokenizer_path
from textgraph.sources.tables import read_table

BATCH_WINDOWS = 256
# Very short texts would make far more pieces than windows, and differencing keeps a row of windows for each.
BATCH_PIECES = 4096
# Sizes for each part, the smallest ones, that differencing places one by one.
SINGLE = 2
END_OF_TEXT = 1
PIECE_FIELDS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def differencing_partition(sizes: list[int], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each size, and the parts' sums, when ``sizes`` are spread over ``parts`` as evenly as differencing can.

    Every size starts as a partition with all other parts empty. The two partitions
    with the widest gap between their fullest and emptiest parts are merged, the fullest
    of one onto the emptiest of the other, until one is left. Merging the largest sizes
    first gives each a part of its own, until all parts are filled; such partitions are
    made at once, but for those of the smallest sizes, which even out the rest one by one.
    """
    # A partition holds its parts' sums in ascending order and, for each, a node of the merge tree.
    heap: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    all_sizes = np.array(sizes, np.int64)
    falling = np.argsort(-all_sizes, kind="stable")
    single = max(0, len(sizes) // parts - SINGLE) * parts
    for at in range(0, single, parts):
        nodes = falling[at : at + parts][::-1]
        heap.append((int(all_sizes[nodes[0]] - all_sizes[nodes[-1]]), int(nodes[0]), all_sizes[nodes], nodes))
    for i in falling[single:].tolist():
        sums, nodes = np.zeros(parts, np.int64), np.full(parts, -1)
        sums[-1], nodes[-1] = sizes[i], i
        heap.append((-sizes[i], i, sums, nodes))
    heapq.heapify(heap)
    children, base = [], len(sizes)
    while len(heap) > 1:
        _, _, a, a_nodes = heapq.heappop(heap)
        _, _, b, b_nodes = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(sums, kind="stable")
        children.append((a_nodes[order], b_nodes[::-1][order]))
        sums = sums[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), base, sums, np.arange(base, base + parts)))
        base += parts
    _, _, sums, nodes = heap[0]
    part = np.full(base, -1)
    part[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    for step in range(len(children) - 1, -1, -1):
        at = len(sizes) + step * parts
        for side in children[step]:
            part[side[side >= 0]] = part[at : at + parts][side >= 0]
    return part[: len(sizes)], sums


def fewest_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each size, using the smallest number of windows for which differencing keeps all within capacity.

    The search starts from the total over the capacity and adds windows as long as the
    fullest is too full; with as many windows as sizes it always ends.
    """
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        part, sums = differencing_partition(sizes, windows)
        if sums.max() <= capacity:
            return part
        windows = min(len(sizes), windows + max(1, windows // 200))


def _pieces(length: int, window: int, piece_tokens: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """The whole windows of a document and the pieces of its rest, as (start, length)."""
    whole = length // window * window
    rest = length - whole
    count = -(-rest // piece_tokens)
    cuts = [whole + rest * i // count for i in range(count + 1)] if count else []
    return [(at, window) for at in range(0, whole, window)], [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _pack(model: bytes, keep: list[str], window: int, piece_tokens: int, end_id: int, with_ids: bool):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model)
        # Windows are numbered within the task; the high bits are the task's partition.
        state = {"next": (TaskContext.get().partitionId() << 33)}
        full: list[tuple] = []
        rest: list[tuple] = []

        def batch_of(rows: list[tuple], placed: list[tuple[int, int]]) -> pa.RecordBatch:
            columns = [pa.array([r[0][k] for r in rows], types[k]) for k in range(len(keep))]
            sums = [zlib.crc32(r[3]) for r in rows]
            longs = [[r[1] for r in rows], [r[2] for r in rows], sums, [r[4] for r in rows], *zip(*placed, strict=True)]
            columns += [pa.array(x, pa.int64()) for x in longs]
            names = [*keep, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                ends = pa.array(np.concatenate(([0], np.cumsum([r[2] for r in rows]))), pa.int32())
                columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate([r[3] for r in rows]).view(np.int32))))
                names.append("token_ids")
            return pa.RecordBatch.from_arrays(columns, names)

        def flush_full() -> pa.RecordBatch:
            first = state["next"]
            state["next"] += len(full)
            out = batch_of(full, [(first + i, 0) for i in range(len(full))])
            full.clear()
            return out

        def flush_rest() -> pa.RecordBatch:
            part = fewest_windows([r[2] for r in rest], window)
            filled: dict[int, int] = {}
            placed = []
            for p, row in zip(part.tolist(), rest, strict=True):
                placed.append((state["next"] + p, filled.get(p, 0)))
                filled[p] = placed[-1][1] + row[2]
            state["next"] += int(part.max()) + 1
            out = batch_of(rest, placed)
            rest.clear()
            return out

        types, waiting = None, 0
        for batch in slices(batches, "_text"):
            types = [batch.column(name).type for name in keep]
            values = list(zip(*(batch.column(name).to_pylist() for name in keep), strict=True)) if keep else [()] * batch.num_rows
            for row, found in zip(values, encoder.ids(text_bytes(batch.column("_text"))), strict=True):
                ids = np.append(found, np.uint32(end_id)).astype("<u4", copy=False)
                whole, left = _pieces(len(ids), window, piece_tokens)
                full += [(row, at, n, ids[at : at + n], len(ids)) for at, n in whole]
                for at, n in left:
                    rest.append((row, at, n, ids[at : at + n], len(ids)))
                    waiting += n
                if len(full) >= BATCH_WINDOWS:
                    yield flush_full()
                if waiting >= BATCH_WINDOWS * window or len(rest) >= BATCH_PIECES:
                    yield flush_rest()
                    waiting = 0
        if full:
            yield flush_full()
        if rest:
            yield flush_rest()

    return pack


def pack_windows(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    window: int = 2048,
    piece_tokens: int = 512,
    end_id: int = END_OF_TEXT,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: the ``keep`` columns of its document, where it lies there and in which window.

    ``start`` counts the document's tokens before the piece, ``doc_tokens`` all of them
    with the closing ``end_id``; ``offset`` is the piece's place in window
    ``sequence_id``, without gaps from 0. ``ids_crc32`` is the CRC-32 of the piece's token
    ids as little-endian 32-bit numbers; the ids themselves are ``token_ids``, unless
    ``with_ids`` is false. Null and empty texts give the closing token
    alone. Repeated rows are packed like any others, an empty table gives no pieces, and
    input columns outside ``keep`` are left behind.
    """
    model, _ = read_model(model_path)
    rows = docs.select(*keep, F.col(text).alias("_text"))
    fields = [docs.schema[name] for name in keep]
    schema = T.StructType(fields + T.StructType.fromDDL(PIECE_FIELDS + ", token_ids array<int>" * with_ids).fields)
    return rows.mapInArrow(_pack(model, list(keep), window, piece_tokens, end_id, with_ids), schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 2,048 tokens, with a CRC-32 of each piece's token ids."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return pack_windows(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir), with_ids=False)
