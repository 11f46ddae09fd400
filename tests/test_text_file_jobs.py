"""Jobs over plain text files. All lines here are made up for the tests."""

import os

from textgraph.__main__ import main
from textgraph.plans import jobs


def text_folder(workdir, name, files):
    folder = f"{workdir}/{name}"
    os.makedirs(folder)
    for file, content in files.items():
        with open(f"{folder}/{file}", "w", encoding="utf-8", newline="") as out:
            out.write(content)
    return folder


def rows(table):
    return sorted(tuple(row) for row in table.collect())


def test_common_friends(spark, workdir):
    folder = text_folder(workdir, "friends", {"f.txt": "a b\nb a\nb c\nc a\na a\nd a\nd b\nd\nx y z\n"})
    found = jobs.run_common_friends(spark, folder, f"{workdir}/bad", input_format="text")
    assert rows(found) == [("a", "b", 2), ("a", "c", 1), ("a", "d", 1), ("b", "c", 1), ("b", "d", 1)]
    assert sorted(row["line"] for row in spark.read.parquet(f"{workdir}/bad").collect()) == ["d", "x y z"]


def test_accomplice_pairs(spark, workdir):
    lines = "b 1/2/2003 Town a,a,c theft\na 1/2/2003 Town b\nz 1/2/2003 Town NULL\nz 1/2/2003 Town\n"
    folder = text_folder(workdir, "incidents", {"i.txt": lines})
    found = jobs.run_accomplice_pairs(spark, folder, f"{workdir}/bad", input_format="text")
    assert rows(found) == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]
    assert [row["line"] for row in spark.read.parquet(f"{workdir}/bad").collect()] == ["z 1/2/2003 Town"]


def test_matrix_product_adds_repeated_entries_and_keeps_zeros(spark, workdir):
    lines = "A 0 1 2\nA 0 1 1\nA 5 1 0\nB 1 7 4\na 0 1 9\nB 2 2 1\nB 1.0 2 1\n"
    folder = text_folder(workdir, "matrix", {"m.txt": lines})
    found = jobs.run_matrix_product(spark, folder, f"{workdir}/bad", input_format="text")
    assert rows(found) == [(0, 7, 12.0), (5, 7, 0.0)]
    assert spark.read.parquet(f"{workdir}/bad").count() == 1


def test_link_distances(spark, workdir):
    chain = "".join(f"c{i} c{i + 1}\n" for i in range(20))
    folder = text_folder(workdir, "links", {"l.txt": "1 2 3 1\n3 4\n2 4 c0\n9 1\n" + chain})
    found = dict(rows(jobs.run_link_distances(spark, folder, "1", "text")))
    assert found == {"1": 0, "2": 1, "3": 1, "4": 2} | {f"c{i}": i + 2 for i in range(21)}
    assert rows(jobs.run_link_distances(spark, folder, "4", "text")) == [("4", 0)]
    assert rows(jobs.run_link_distances(spark, folder, "01", "text")) == []


def test_lines_of_a_file_are_numbered_across_its_blocks(spark, workdir):
    lines = [f"w{i % 97} common" if i % 3 else "" for i in range(400)]
    files = {"long+one é.txt": "\n".join(lines), "b.txt": "\ufeffx\r\n\ry x\n"}
    folder = text_folder(workdir, "books", files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        found = rows(jobs.run_file_word_count(spark, folder))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {("b.txt", "x"): [1, 3], ("b.txt", "y"): [3]}
    for number, line in enumerate(lines, 1):
        for word in line.split():
            expected.setdefault(("long+one é.txt", word), []).append(number)
    assert found == sorted((*key, len(at), at[0]) for key, at in expected.items())


def test_command_line_reads_text(spark, workdir, capsys):
    folder = text_folder(workdir, "book", {"b.txt": "\ufeffa b a\nb a\n"})
    words = jobs.run_word_frequency(spark, folder, 2, "text")
    assert [tuple(row) for row in words.collect()] == [(1, "a", 3), (2, "b", 2)]
    main(["vocabulary-sort", "--input", folder, "--format", "text", "--output", f"{workdir}/out"])
    assert rows(spark.read.parquet(f"{workdir}/out")) == [("a", 3, 1, 2), ("b", 2, 2, 1)]


def test_stopped_job_writes_ranks_only_once_it_has_finished(spark, workdir):
    folder = text_folder(workdir, "graph", {"l.txt": "1 2\n2 1 3\n"})
    out, work = f"{workdir}/ranks", f"{workdir}/rounds"
    jobs.run_pagerank(spark, folder, out, work_path=work, input_format="text", stop_after=4)
    assert not os.path.exists(out)
    (key,) = os.listdir(work)
    assert len(os.listdir(f"{work}/{key}")) == 4
    resumed = rows(jobs.run_pagerank(spark, folder, out, work_path=work, input_format="text"))
    assert len(os.listdir(f"{work}/{key}")) == 10
    assert resumed == rows(jobs.run_pagerank(spark, folder, f"{out}-whole", work_path=f"{work}-whole", input_format="text"))
