import random

import pytest

from textgraph.llm import repeated_bytes
from textgraph.llm.repeated_bytes import remove_repeated_bytes


def removed_by_hand(rows, size):
    """For each (id, text), which bytes go, by looking up every string in turn."""
    seen, gone = set(), {}
    for key in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0, repeated_bytes._checksum((r[1] or "").encode()))):
        data = (key[1] or "").encode()
        flags = [False] * len(data)
        for at in range(len(data) - size + 1):
            if data[at : at + size] in seen:
                flags[at : at + size] = [True] * size
            seen.add(data[at : at + size])
        gone[key] = flags
    return gone


def made_texts(seed: int, count: int) -> list[str]:
    """Made-up texts that share passages, with small changes, and repeat themselves."""
    source = random.Random(seed)
    passages = ["".join(source.choices("abc ", k=source.randrange(5, 150))) for _ in range(12)]
    texts = []
    for _ in range(count):
        text = "".join(source.choices(passages, k=source.randrange(1, 5)))
        at = source.randrange(len(text))
        texts.append(text[:at] + source.choice(["", "é", "zz", "\U0001f600"]) + text[at:])
    return texts


@pytest.mark.parametrize("size, many, shard", [(10, 4096, 1 << 18), (10, 3, 300), (12, 4096, 200), (7, 10, 1 << 18), (100, 4096, 1000)])
def test_strings_that_start_earlier_go(spark, monkeypatch, size, many, shard):
    monkeypatch.setattr(repeated_bytes, "STRETCHES", many)
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", shard)
    monkeypatch.setattr(repeated_bytes, "MERGED_BYTES", 4 * shard)
    monkeypatch.setattr(repeated_bytes, "_PIECE", 257)
    texts = [None, "", "short", "=" * 500, "ab" * 300, *made_texts(size, 120)]
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [rows[9], rows[9], (9, texts[12]), (None, texts[20]), (None, texts[21] + "!")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, n_bytes string")
    want, found = removed_by_hand(rows, size), remove_repeated_bytes(docs, size=size).collect()
    assert len(found) == len(rows)
    for row in found:
        data, flags = (row.text or "").encode(), want[(row.doc_id, row.text)]
        assert bytes(row.kept_bytes) == bytes(b for b, gone in zip(data, flags) if not gone), row.doc_id
        assert (row.n_bytes, row.n_removed) == (len(data), sum(flags))
        edges = [i for i, (a, b) in enumerate(zip([False, *flags], [*flags, False])) if a != b]
        assert [tuple(span) for span in row.removed_spans] == list(zip(edges[::2], edges[1::2]))
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
