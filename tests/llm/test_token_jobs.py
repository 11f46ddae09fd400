import numpy as np
import pytest

from textgraph.llm.encoders import PieceCounter, WordEncoder, read_model, tokenizer_path
from textgraph.llm.packing import differencing_partition, fewest_windows, pack_windows
from textgraph.llm.token_counts import count_tokens

TEXTS = ["One two, two. three", None, "", "  two  spaces ", "a\tb\n\nc", "<s> <|endoftext|>x é'll İ", "日本語 テスト 🎉", "word " * 3000, "One two, two. three"]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, text, "kept") for i, text in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")


def test_tokens_by_word_equal_tokens_by_text():
    counter = PieceCounter(read_model(tokenizer_path("piece_bpe_32k.model"))[0])
    texts = [text or "" for text in TEXTS]
    assert counter.counts(texts) == [len(x) for x in counter._encoder.encode(texts)]
    encoder = WordEncoder(read_model(tokenizer_path("word_bpe_49k.json"))[0])
    whole = encoder._encoder.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder.ids([text.encode() for text in texts])] == [x.ids for x in whole]


def test_counts_come_from_the_cache_the_second_time(docs, workdir):
    model, cache = tokenizer_path("piece_bpe_32k.model"), f"{workdir}/cache"
    first = {row.doc_id: row.n_tokens for row in count_tokens(docs, model, cache).collect()}
    stored = docs.sparkSession.read.parquet(cache)
    assert stored.count() == 7  # null and "" are one text, and so are the copies
    assert first[1] == first[2] == 0 and first[0] == first[8] > 0
    assert {row.doc_id: row.n_tokens for row in count_tokens(docs, model, cache).collect()} == first
    assert docs.sparkSession.read.parquet(cache).count() == 7
    assert count_tokens(docs.limit(0), model, f"{workdir}/empty").count() == 0


def test_differencing_balances_parts():
    part, sums = differencing_partition([8, 7, 6, 5, 4], 2)
    assert sorted(sums) == [14, 16] and sorted(np.bincount(part, [8, 7, 6, 5, 4])) == [14, 16]
    part = fewest_windows([6, 6, 6, 1], 10)
    assert part.max() == 2 and np.bincount(part, [6, 6, 6, 1]).max() <= 10


def test_packing_keeps_every_token_once(docs):
    rows = pack_windows(docs, tokenizer_path("word_bpe_49k.json"), window=128, piece_tokens=32).collect()
    encoder = WordEncoder(read_model(tokenizer_path("word_bpe_49k.json"))[0])
    for i, ids in enumerate(encoder.ids([(text or "").encode() for text in TEXTS])):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in pieces for x in r.token_ids] == [*ids.tolist(), 1]
        assert all(r.doc_tokens == len(ids) + 1 for r in pieces)
    windows = {}
    for row in rows:
        windows.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in windows.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128
    assert pack_windows(docs.limit(0), tokenizer_path("word_bpe_49k.json")).count() == 0
