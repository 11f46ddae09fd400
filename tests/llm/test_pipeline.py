import random

import pytest

import corpus_pipeline as pipeline
from textgraph.llm.encoders import WordEncoder, read_model, tokenizer_path

NAMES = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> list[str]:
    """Made-up words for the tests."""
    source = random.Random(seed)
    return ["".join(source.choices("abcdefghijklmnop", k=5)) for _ in range(count)]


def ids(docs) -> list[int]:
    """The ids in order, with -1 for null."""
    return sorted(-1 if r.doc_id is None else r.doc_id for r in docs.collect())


@pytest.fixture()
def docs(spark):
    base, passage = words(0, 200), words(1, 60)
    texts = {i: " ".join(words(i + 10, 120)) for i in range(12)}
    texts |= {20 + i: " ".join([*base[:100], f"new{i}", *base[100:]]) for i in range(4)}
    texts |= {30 + i: " ".join(words(i + 40, 80) + passage) for i in range(3)}
    texts |= {40: None, 41: "", 42: "too short"}
    rows = [(i, text, "xx", "ab"[i % 2], len(text or "")) for i, text in texts.items()]
    rows += [rows[0], (1, " ".join(words(90, 100)), "xx", None, 599), (None, " ".join(words(91, 100)), None, "b", 599)]
    return spark.createDataFrame(rows, NAMES)


def test_all_stages_on_odd_rows(spark, docs, workdir):
    docs.write.parquet(f"{workdir}/documents.parquet")
    kept = pipeline.apply_quality_rules(spark, docs, workdir)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([-1, 0, 0, 1, 1, *range(2, 12), 20, 21, 22, 23, 30, 31, 32])

    single = pipeline.drop_near_duplicates(spark, kept, workdir)
    assert single.columns == docs.columns
    assert ids(single) == sorted([-1, 0, 1, 1, *range(2, 12), 20, 30, 31, 32])

    cut = {(r.doc_id, r.source): r for r in pipeline.drop_repeated_passages(spark, single, workdir).collect()}
    assert len(cut) == 18 and len(cut[30, "a"].text.split()) == 140
    assert all(len(cut[i, "ab"[i % 2]].text.split()) == 80 and cut[i, "ab"[i % 2]].n_chars == 479 for i in (31, 32))

    mixed = pipeline.weigh_sources(spark, single, workdir)
    taken = mixed.groupBy("source").count().collect()
    assert mixed.columns == docs.columns and {r.source for r in taken} == {"a", "b", None}
    assert set(mixed.collect()) <= set(single.collect())

    pieces = pipeline.pack_sequences(spark, docs, workdir).collect()
    encoder = WordEncoder(read_model(tokenizer_path("word_bpe_49k.json"))[0])
    expected = sum(len(ids) + 1 for ids in encoder.ids([(r.text or "").encode() for r in docs.collect()]))
    assert sum(r.length for r in pieces) == expected == sum(len(r.token_ids) for r in pieces)

    packed = pipeline.run(spark, workdir)
    assert packed.count() > 0 and {r.doc_id for r in packed.collect()} <= {r.doc_id for r in single.collect()}
