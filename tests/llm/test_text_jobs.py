import base64
import hashlib
import random
import textwrap
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from textgraph.llm.archive import header_field, read_archive, record_bytes, sha1_base32, write_archive
from textgraph.llm.components import connected_components
from textgraph.llm.edit_fingerprints import document_fingerprints, fingerprint_edits, near_by_bands
from textgraph.llm.language import LanguageModel, document_languages, identify_languages, learn_languages
from textgraph.llm import line_quality
from textgraph.llm.line_quality import judge_documents
from textgraph.llm.mixing import mix_sources
from textgraph.llm.passages import remove_repeated_passages
from textgraph.llm.similarity_join import link_similar
from textgraph.session import checkpoint_root


def words(seed: int, count: int) -> list[str]:
    """Made-up words for the tests."""
    source = random.Random(seed)
    return ["".join(source.choices("abcdefghijklmnop", k=5)) for _ in range(count)]


def table(spark, texts, **columns):
    rows = [(i, text, "a", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")


def test_components_take_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(10, 40)] + [(3, 5), (5, 3), (7, 7)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 10) for i in range(10, 41)} | {(3, 3), (5, 3)}


def test_components_of_a_small_graph_take_few_tasks(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 40, 2)] + [(2, 3), (3, 4)], "a long, b long").checkpoint()
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("components", "components of a small graph")
    assert connected_components(edges).count() == 40
    context.setLocalProperty("spark.jobGroup.id", None)
    stages = {stage for job in tracker.getJobIdsForGroup("components") for stage in tracker.getJobInfo(job).stageIds}
    assert 0 < sum(tracker.getStageInfo(stage).numCompletedTasks for stage in stages) <= 40


def test_similar_documents_equal_brute_force(spark):
    base = words(1, 120)
    texts = [" ".join(base), " ".join(base).upper(), None, "", "two words", "Two  words"]
    for seed in range(60):
        copy, source = list(base), random.Random(seed)
        for _ in range(seed % 9):
            copy[source.randrange(120)] = f"x{seed}"
        texts.append(" ".join(copy))
    shingles = [(lambda w: {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())((t or "").lower().split()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(shingles):
            for j, b in enumerate(shingles[:i]):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = link_similar(table(spark, texts), size=3, percent=85).collect()
    assert {tuple(r) for r in found} == {(i, len(s), root[i]) for i, s in enumerate(shingles)}
    assert link_similar(table(spark, texts).limit(0)).count() == 0


def test_passages_go_where_an_earlier_document_has_them(spark):
    shared, own = words(2, 30), words(3, 40)
    texts = [" ".join(own[:5] + shared), " ".join(own[5:20] + shared + own[20:]), " ".join(shared[:9]), None, "", " ".join(own[:5] + shared)]
    found = {r.doc_id: r for r in remove_repeated_passages(table(spark, texts), size=10).collect()}
    assert [found[i].n_removed for i in range(6)] == [0, 30, 0, 0, 0, 35]
    assert found[1].kept_text == " ".join(own[5:]) and [tuple(s) for s in found[1].removed_spans] == [(15, 45)]
    assert found[0].kept_text == texts[0] and found[3].kept_text == ""


def test_only_copies_are_gathered_before_pages_are_grouped(spark, monkeypatch):
    gathered, first = [], line_quality.link_similar
    monkeypatch.setattr(line_quality, "link_similar", lambda pages, id: gathered.append(sorted(r.text for r in pages.collect())) or first(pages, id))
    stored, store = [], line_quality.cut_lineage
    monkeypatch.setattr(line_quality, "cut_lineage", lambda rows: stored.append(store(rows)) or stored[-1])
    texts = [f"Made up for the test\npage {chr(97 + i)} alone" for i in range(21)]
    judge_documents(table(spark, [*texts, texts[0]])).collect()
    assert gathered == [sorted(texts)]
    assert [t.count() for t in stored if t.columns == ["page"]] == [21, 1]


def test_quality_counts_and_shared_lines(spark):
    notice = " ".join(words(4, 60))
    texts = [f"{' '.join(words(i, 80))}\n{notice}" for i in range(10, 35)] + [f"{notice}\nsome few words more", None, "", "#a b a b a b\nx\nx\n"]
    found = {r.doc_id: r for r in judge_documents(table(spark, texts)).collect()}
    assert all(found[i].kept and found[i].clean_text == texts[i].split("\n")[0] for i in range(25))
    assert not found[25].kept and not found[25].base_failed
    assert found[26].base_failed and found[26].n_words == 0
    last = found[28]
    assert (last.n_words, last.word_chars, last.n_symbols, last.n_dup_lines, last.n_repeat_words) == (8, 9, 1, 1, 5)


def test_lines_of_a_tenth_of_a_large_host_go(spark):
    notice = "all rights reserved by the makers"
    texts = [" ".join(words(i, 60)) + f"\n{notice}" * (i % 10 == 0) for i in range(300)]
    found = judge_documents(table(spark, texts)).collect()
    assert all(r.kept and r.clean_text == texts[r.doc_id].split("\n")[0] for r in found)


def test_near_copies_do_not_condemn_their_lines(spark):
    page = [" ".join(words(i, 40)) for i in range(5)]
    texts = ["\n".join([*page, f"copy {' '.join(words(i, 3))}"]) for i in range(100, 130)] + [" ".join(words(i, 60)) for i in range(130, 140)]
    found = judge_documents(table(spark, texts)).collect()
    assert all(r.kept and r.clean_text == texts[r.doc_id] for r in found)


def test_mix_meets_its_targets(spark):
    source = random.Random(5)
    rows = [(i, " ".join(["w"] * source.randrange(1, 400)), source.choice(["a", "b", "c", None])) for i in range(600)] + [(900, None, "a"), (901, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    total = sum(r.size for r in found)
    targets = {r.source: (r.target, r.source_size) for r in found}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for name, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6
        assert abs(sum(r.size * r.copies for r in found if r.source == name) - target) < 100
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs).collect()))


def targets_step_by_step(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """The targets found by sharing the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[at % len(weights)] for at, name in enumerate(names)}
    full, left = {}, share * sum(sizes.values())
    while len(full) < len(names):
        others = [name for name in names if name not in full]
        part = left / sum(weight[name] for name in others)
        above = [name for name in others if part * weight[name] > most * sizes[name]]
        if not above:
            return full | {name: part * weight[name] for name in others}
        full |= {name: most * sizes[name] for name in above}
        left -= sum(most * sizes[name] for name in above)
    return full


def test_sources_come_near_targets_found_step_by_step(spark):
    pick = random.Random(9)
    rows = [(i, "w " * int(pick.paretovariate(1) * 5), pick.choice(["a", "a", "a", "b", "c", "é", None])) for i in range(900)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes, taken, largest = {}, {}, {}
    for row in found:
        sizes[row.source] = sizes.get(row.source, 0) + row["size"]
        taken[row.source] = taken.get(row.source, 0) + row["size"] * row.copies
        largest[row.source] = max(largest.get(row.source, 0), row["size"])
        assert 0 <= row.copies <= 2
    want = targets_step_by_step(sizes)
    for row in found:
        assert row.source_size == sizes[row.source] and abs(row.target - want[row.source]) < 1e-6 * want[row.source]
    assert all(abs(taken[name] - want[name]) <= largest[name] / 2 + 0.01 for name in want)


def test_archive_records_follow_the_format(spark, workdir):
    rows = [(1, "http://a b/\r\nX: 1", "<p>é</p>"), (5, None, "<p>é</p>"), (3, "http://c/", None), (4, "http://d/", "")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{workdir}/archive", date="2026-03-01T00:00:00Z")
    read = read_archive(spark, f"{workdir}/archive")
    assert read.filter("verified").count() == 4
    found = {}
    for (record,) in read.select(record_bytes()).collect():
        head, block = bytes(record).split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert {"WARC-Record-ID", "WARC-Type", "WARC-Date", "WARC-Target-URI", "Content-Length"} <= set(fields)
        assert fields["WARC-Date"] == "2026-03-01T00:00:00Z" and " " not in fields["WARC-Target-URI"]
        assert block == block[: int(fields["Content-Length"])] + b"\r\n\r\n"
        found[fields["WARC-Record-ID"]] = (fields["WARC-Type"], fields.get("WARC-Refers-To"))
    name = "<urn:page:{}>".format
    assert found == {
        name(1): ("revisit", name(5)), name(5): ("response", None), name(3): ("revisit", name(4)), name(4): ("response", None),
    }


def test_archive_gives_records_back(spark, workdir):
    html = ["<p>é</p>", "<p>é</p>", None, "", "other"]
    pages = spark.createDataFrame([(i, f"http://a.test/{i}", text) for i, text in enumerate(html)], "page_id long, url string, html string")
    write_archive(pages, f"{workdir}/archive")
    assert spark.read.parquet(f"{workdir}/archive/payloads").count() == 3
    read = read_archive(spark, f"{workdir}/archive").select(
        header_field("WARC-Type").alias("kind"), header_field("WARC-Target-URI").alias("url"), "payload", "verified", record_bytes().alias("record"), sha1_base32("payload").alias("sha1")
    )
    found = {int(r.url[-1]): r for r in read.collect()}
    assert [found[i].kind for i in range(5)] == ["revisit", "response", "revisit", "response", "response"]
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert found[i].verified and bytes(found[i].payload) == payload
        assert found[i].sha1 == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert bytes(found[4].record).endswith(b"Content-Length: 5\r\n\r\nother\r\n\r\n")


def test_phrases_equal_a_plain_search_for_longest_matches():
    samples = {"x": ["abab abba baab"], "y": ["cdcd dccd ccdd abd"]}
    model = LanguageModel(samples)
    for text in ("abba", "dccd ab", "abc abd zz", "baab abba cd"):
        letters, found = model.phrases([text])
        assert letters[0] == sum(c.isalpha() for c in text)
        for k, lang in enumerate(model.languages):
            sample, count, phrase = samples[lang][0] + " ", 1, ""
            for char in text + " ":
                if phrase + char in sample:
                    phrase += char
                else:
                    count, phrase = count + 1, char if char in sample else ""
            assert found[0][k] == count


def test_scripts_with_thousands_of_letters_keep_tables_small():
    pick = random.Random(4)
    scripts = {lang: [chr(first + pick.randrange(3000)) for _ in range(40_000)] for lang, first in (("one", 0x4E00), ("two", 0x4E00 + 6000))}
    latin = " ".join(words(1, 6000))
    model = LanguageModel({lang: ["".join(letters)] for lang, letters in scripts.items()} | {"latin": [latin]})
    assert sum(table.nbytes for table in model._tables) < 100e6
    texts = ["".join(pick.sample(letters, 50)) for letters in scripts.values()] + [latin[500:700]]
    assert model.predict(texts)[0] == ["one", "two", "latin"]


def test_languages_of_texts_not_learnt_from(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_dir}/sf0.001").join(docs, "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found) > 0
    labelled = spark.createDataFrame([("abab abba baab", "x"), ("cdcd dccd ccdd", "y"), (None, "x"), ("abc", None)], "text string, lang string")
    texts = spark.createDataFrame([(1, "abba"), (2, "DCCD"), (3, None), (4, "12 !"), (5, "")], "id long, text string")
    got = {r.id: r.lang_pred for r in identify_languages(texts, learn_languages(labelled)).collect()}
    assert got == {1: "x", 2: "y", 3: "und", 4: "und", 5: "und"}


def test_a_language_with_little_text_leaves_the_others_alone(data_dir):
    docs = [d for d in pq.read_table(f"{data_dir}/sf0.01/documents.parquet", columns=["text", "lang"]).to_pylist() if d["text"] and d["lang"]]
    samples = {lang: [d["text"][:300] for d in docs[::2] if d["lang"] == lang][:100] for lang in {d["lang"] for d in docs}}
    texts = [d["text"][:80] for d in docs[1::2]]
    # A made-up label with one short text.
    few = LanguageModel(samples | {"xx": ["the quick brown fox jumps over the lazy dog and runs away"]}).predict(texts)[0]
    assert sum(a == b for a, b in zip(few, LanguageModel(samples).predict(texts)[0], strict=True)) >= 0.99 * len(texts)


def test_fingerprints_follow_edits(spark):
    texts = [" ".join(words(i, 200)) for i in range(12)] + [None, "", "x"]
    texts.append(texts[3].replace(texts[3][500:506], "edited", 1))
    found = fingerprint_edits(table(spark, texts)).sort("doc_id").collect()
    for row, text, after in zip(found, texts, texts[1:] + texts[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (after or "")[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert all(row.near_edited > 0.4 > row.near_next for row in found[:11])
    assert found[12].fingerprint == found[13].fingerprint
    pairs = near_by_bands(spark.createDataFrame(found[:12] + found[15:])).collect()
    assert [(r.doc_id, r.first) for r in pairs] == [(15, 3)]


def test_near_copies_beside_an_unlike_document_of_their_band(spark):
    source = random.Random(6)
    base = source.randbytes(128)
    prints = [(1, base[:100] + source.randbytes(28)), (2, base), (3, base[:120] + source.randbytes(8)), (4, base)]
    table = spark.createDataFrame([(i, p.hex()) for i, p in prints], "doc_id long, fingerprint string")
    found = near_by_bands(table, bands=1, width=1).collect()
    assert {(r.doc_id, r.first) for r in found} == {(3, 2), (4, 2)}


def test_fingerprints_are_stored_as_bytes(spark, workdir):
    texts = [" ".join(words(i, 3)) for i in range(2000)]
    table(spark, texts).write.parquet(f"{workdir}/documents.parquet")

    def stored():
        return {path: path.stat().st_size for path in Path(checkpoint_root(spark).removeprefix("file:")).rglob("part-*")}

    before = stored()
    found = document_fingerprints(spark, workdir)
    size = sum(size for path, size in stored().items() if path not in before)
    # Two fingerprints and a digest take 288 bytes, and grouping stores one fingerprint again.
    assert 0 < size < 600 * len(texts)
    kept = ["doc_id", "edited_sha256", "fingerprint", "edited_fingerprint"]
    assert sorted(found.select(kept).collect()) == sorted(fingerprint_edits(table(spark, texts)).select(kept).collect())
