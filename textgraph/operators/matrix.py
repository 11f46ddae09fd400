"""Shapes and row form of sparse matrices stored as ``matrix, i, j, value`` entries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.session import cut_lineage


def _size(index: str):
    """One more than the largest index, 0 without entries, and null where that exceeds a BIGINT."""
    return F.when(F.count(index) == 0, F.lit(0)).otherwise(F.try_add(F.max(index), F.lit(1))).cast("bigint")


def _extent(entries: DataFrame):
    return (
        _size("i").alias("n_rows"),
        _size("j").alias("n_cols"),
        F.count_distinct("i").alias("n_stored_rows"),
    )


def matrix_shape(entries: DataFrame, tag: str) -> DataFrame:
    """One row for matrix ``tag``: ``n_rows`` and ``n_cols`` (largest index + 1) and
    ``n_stored_rows`` (distinct row indices, the rows its row form stores).

    Explicit zeros and repeated cells count. All zero when the matrix has no entry.
    """
    return entries.where(F.col("matrix") == tag).agg(*_extent(entries))


def matrix_shape_per_tag(entries: DataFrame) -> DataFrame:
    """Per matrix tag: extent, stored rows and ``n_entries`` (entries, repeats included)."""
    return entries.groupBy("matrix").agg(*_extent(entries), F.count(F.lit(1)).alias("n_entries"))


def matrix_rows(entries: DataFrame, tag: str) -> DataFrame:
    """``i, entries``: the row form of matrix ``tag``.

    Entries of the same cell are added into one; each row lists its ``(j, value)``
    pairs ascending by ``j``, zeros kept. A row holds at most one pair per column, so
    its size is bounded by the matrix width.
    """
    cells = entries.where(F.col("matrix") == tag).groupBy("i", "j").agg(F.sum("value").alias("value"))
    return cells.groupBy("i").agg(
        F.array_sort(F.collect_list(F.struct(F.col("j"), F.col("value")))).alias("entries")
    )


def duplicate_cells(entries: DataFrame) -> DataFrame:
    """Cells given by two or more entries: ``matrix, i, j, n_lines, n_values, total``."""
    grouped = entries.groupBy("matrix", "i", "j").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("value").alias("n_values"),
        F.sum("value").alias("total"),
    )
    return grouped.where(F.col("n_lines") >= 2)


def matrix_product(entries: DataFrame, left: str, right: str) -> DataFrame:
    """``i, j, value``: the product of two tagged matrices, for every cell that a pair of entries meets in.

    Entries of one cell are added up first. Zeros are entries, and cells whose terms
    cancel are kept.
    """
    cells = entries.groupBy("matrix", "i", "j").agg(F.sum("value").alias("value"))
    a = cells.where(F.col("matrix") == left).select("i", F.col("j").alias("k"), F.col("value").alias("a"))
    b = cells.where(F.col("matrix") == right).select(F.col("i").alias("k"), "j", F.col("value").alias("b"))
    return a.join(b, "k").groupBy("i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("value"))


def _applied(cells: DataFrame, block: DataFrame, out: str, along: str) -> DataFrame:
    """The matrix times the columns of ``block`` (id, x0, x1, ...): summed ``along`` one index for each ``out``."""
    joined = cells.join(block.withColumnRenamed("id", along), along)
    sums = (F.sum(F.col("value") * F.col(x)).alias(x) for x in block.columns[1:])
    return cut_lineage(joined.groupBy(F.col(out).alias("id")).agg(*sums))


def _inner_products(block: DataFrame) -> np.ndarray:
    """The inner products of all columns of ``block``: a small square matrix."""
    size = len(block.columns) - 1
    upper = [(a, b) for a in range(size) for b in range(a, size)]
    sums = block.agg(*(F.expr(f"coalesce(sum(x{a} * x{b}), 0D) AS p{at}") for at, (a, b) in enumerate(upper))).first()
    products = np.zeros((size, size))
    for (a, b), value in zip(upper, sums, strict=True):
        products[a, b] = products[b, a] = value
    return products


def _combined(block: DataFrame, weights: np.ndarray) -> DataFrame:
    """New columns, each the sum of the old ones times a column of ``weights``."""
    sums = [" + ".join(f"x{m} * ({weight:.17g}D)" for m, weight in enumerate(column)) for column in weights.T.tolist()]
    return block.select("id", *(F.expr(f"{total} AS x{at}") for at, total in enumerate(sums)))


def _main_axes(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, longest first, and directions of the axes of a block with these inner products."""
    squares, directions = np.linalg.eigh(products)
    kept = np.flatnonzero(squares > squares.max() * 1e-12)[::-1] if squares.max() > 0 else []
    return np.sqrt(squares[kept]), directions[:, kept]


def singular_vectors(entries: DataFrame, tag: str, k: int = 5, spare: int = 11, tolerance: float = 1e-3) -> DataFrame:
    """``place, singular_value, side, id, weight``: the ``k`` largest singular values of matrix ``tag`` with their vectors.

    ``side`` is ``row`` or ``column``, and ``id`` every index of that side with an entry.
    Entries of one cell are added up. Values below a millionth of the largest count as zero
    and have no rows.

    A block of ``k + spare`` random columns is multiplied by the matrix and its transpose in
    turn, and made orthonormal after each. It ends when the matrix takes each vector to its
    partner times their value, both ways, but for ``tolerance`` of that value. The block is a
    table with a row for each index; only the inner products of its columns come to the driver.
    """
    cells = cut_lineage(entries.where(F.col("matrix") == tag).groupBy("i", "j").agg(F.sum("value").alias("value")))
    inner, outer, names = "j", "i", {"i": "row", "j": "column"}
    random = [(F.xxhash64("id", F.lit(at)) / F.lit(2.0**63)).alias(f"x{at}") for at in range(k + spare)]
    block = cells.select(F.col("j").alias("id")).distinct().select("id", *random)
    orthonormal, partners, values = False, None, None
    while True:
        product = _applied(cells, block, outer, inner)
        products = _inner_products(product)
        if partners is not None:
            # The matrix takes each partner to its column of the block times its value; this is what the way back misses.
            missed = np.sqrt(np.maximum(np.diag(products) - values**2, 0))
            if (missed[:k] <= tolerance * values[:k]).all():
                break
        lengths, directions = _main_axes(products)
        if not len(lengths):
            return entries.sparkSession.createDataFrame([], "place int, singular_value double, side string, id long, weight double")
        if orthonormal:
            partners, values = _combined(block, directions), lengths
        block, inner, outer, orthonormal = _combined(product, directions / lengths), outer, inner, True
    found = []
    for side, vectors in ((outer, partners), (inner, block)):
        places = [
            F.struct(F.lit(at + 1).alias("place"), F.lit(float(value)).alias("singular_value"), F.lit(names[side]).alias("side"), "id", F.col(f"x{at}").alias("weight"))
            for at, value in enumerate(values[:k])
        ]
        found.append(vectors.select(F.inline(F.array(*places))))
    return found[0].unionByName(found[1])
