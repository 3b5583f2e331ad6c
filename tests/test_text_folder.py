"""Text folders: every file counts, whatever its name and size."""

from __future__ import annotations

from conftest import data_root, rows
from linksearch.plans import file_jobs
from linksearch.sources.text_folder import read_text_folder, write_text_folder

NAMES = ["a b.txt", "_x", ".y", "_x=1", "c+d%20é.txt", "_metadata", ".hidden_long", "100%"]


def test_folder_gives_the_lines_back(spark, tmp_path):
    bad = ["", ".", "..", "a/b", "a:b", "é" * 128, None]
    lines = [(name, 10 * i, f"{name} line {i}") for name in NAMES for i in range(50)]
    table = spark.createDataFrame([*reversed(lines), *((b, 1, "x") for b in bad), ("a b.txt", 900, None)],
                                  "file string, line_no long, line string")
    folder = tmp_path / "files"
    report = write_text_folder(table, str(folder))
    assert {r["file"] for r in report.collect()} == set(bad)
    assert sorted(p.name for p in folder.iterdir()) == sorted(NAMES)
    assert (folder / ".y").read_text() == "".join(f".y line {i}\n" for i in range(50))
    want = sorted([(f, line) for f, _, line in lines] + [("a b.txt", "")], key=repr)
    for size in (7, 100, 2**20):  # ranges that cut lines and files anywhere
        assert rows(read_text_folder(spark, str(folder), size)) == want


def test_line_ends_are_those_of_other_files(spark, tmp_path):
    content = b"a\r\nb\rc\n\nlast \xff"
    for name in ("seen", "_unseen"):
        (tmp_path / name).write_bytes(content)
    got = rows(read_text_folder(spark, str(tmp_path)))
    assert [line for f, line in got if f == "seen"] == [line for f, line in got if f == "_unseen"] and len(got) == 10


def test_counts_from_a_folder_equal_those_of_the_table(spark, tmp_path):
    data = str(data_root() / "sf0.001")
    assert rows(file_jobs.index_text_folder(spark, data)) == rows(file_jobs.term_file_counts(spark, data))
