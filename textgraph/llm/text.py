"""Words, word hashes and shingles of many texts at once, as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters (space and
0x09 to 0x0D), which is also what ``bytes.split()`` gives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, so that the arrays made from
# them stay within a task's memory whatever the batch size.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts hold about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(byte_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; null counts as empty."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Each text in UTF-8; null becomes empty."""
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = values ^ (values >> np.uint64(30))
        x = x * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x = x * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    out = np.full(count, np.uint64(base & _MASK))
    if count:
        out[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(out, dtype=np.uint64)


class RollingHash:
    """Polynomial (Rabin-Karp) hashes of any span of a sequence, from prefix sums."""

    def __init__(self, base: int = _BASE):
        self._base, self._inverse = base, pow(base, -1, 1 << 64)
        self._up = self._down = np.ones(0, np.uint64)

    def spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for each pair; equal content gives equal hashes anywhere."""
        if len(self._up) <= len(values):
            size = 1024 + len(values) * 5 // 4
            self._up, self._down = powers(self._base, size), powers(self._inverse, size)
        with np.errstate(over="ignore"):
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(values * self._up[: len(values)], out=sums[1:])
            return mix((sums[ends] - sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


class WordHasher:
    """64-bit hashes of all words of a column of texts."""

    def __init__(self, lower: bool = False):
        table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if lower:  # A-Z only
            table[65:91] = table[97:123]
        self._table, self._rolling = table, RollingHash()
        self._space = np.zeros(256, bool)
        self._space[[9, 10, 11, 12, 13, 32]] = True

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and where each text's words begin and end in them."""
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        space = self._space[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
        starts, ends = edges[::2], edges[1::2]
        hashes = self._rolling.spans(self._table[data], starts, ends)
        return hashes, np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))


def shingle_hashes(words: np.ndarray, size: int, rolling: RollingHash) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; a shorter text gives its whole sequence, an empty one none."""
    if not len(words):
        return words
    starts = np.arange(max(1, len(words) - size + 1))
    return rolling.spans(words, starts, np.minimum(starts + size, len(words)))
