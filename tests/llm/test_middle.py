import hashlib
import re

from pyspark.sql import functions as F

from textgraph.llm.middle import fill_in_middle, restore_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def cut_by_hand(doc_id, text, seed, percent, percent_spm):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(tag in text for tag in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", text, None, None
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < percent_spm:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_texts_are_cut_as_by_hand_and_read_back(spark):
    texts = [None, "", " ", "\n\t", "one", " one  two\nthree ", "has a <S> tag", "$1 \\ $2 <", "a b \U0001f600 \u0085c <<P", "x " * 60_000, "<", "P> <S"]
    rows = [(i, text, "clash") for i, text in enumerate(texts * 8)] + [(3, texts[5], "same id"), (None, "no id here", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_in_middle(docs, seed=7, percent=90, percent_spm=50).withColumn("back", restore_text(F.col("output"), F.col("form")))
    got = sorted(((r.doc_id is None, r.doc_id or 0, r.text or "", r.n, r.form, r.output, r.prefix_chars, r.middle_chars) for r in made.collect()), key=str)
    want = sorted(((i is None, i or 0, text or "", *cut_by_hand(i, text, 7, 90, 50)) for i, text, _ in rows), key=str)
    assert got == want and {row[4] for row in got} == {"plain", "spm", "psm"}
    assert all(r.back == (r.text or "") for r in made.collect())
    assert fill_in_middle(docs.limit(0)).count() == 0
