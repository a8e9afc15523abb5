"""Word counts, routing by length, term frequencies and inverted indexes."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import text as T
from quarry.plans.common import write_routed_text, write_sorted_text
from quarry.sources.text import read_lines, text_scan_by_file

# A published word count example.
HELLO = ["hello hbase", "hello hadoop", "hello hive", "hello kubernetes", "hello java"]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_word_count_small_example(spark):
    got = {r["word"]: r["count"] for r in T.word_count(lines(spark, HELLO)).collect()}
    assert got == {"hello": 5, "hbase": 1, "hadoop": 1, "hive": 1, "kubernetes": 1, "java": 1}


def test_word_count_keeps_empty_tokens_and_case(spark):
    got = {r["word"]: r["count"] for r in T.word_count(lines(spark, ["A a", "a  a", "", "   ", " x"])).collect()}
    assert got == {"A": 1, "a": 3, "": 3, "x": 1}


def test_length_routing(spark):
    routed = T.with_length_bucket(T.word_count(lines(spark, HELLO + ["\U0001d11enot", "😀😀", "abcd"])))
    got = {r["word"]: r["bucket"] for r in routed.collect()}
    assert got["hive"] == 1 and got["java"] == 1 and got["hello"] == 0 and got["kubernetes"] == 0
    assert got["\U0001d11enot"] == 0  # five UTF-16 units, four characters
    assert got["😀😀"] == 1 and got["abcd"] == 1


def test_partial_counts_merge_is_stable(spark):
    df = lines(spark, HELLO * 3)
    once = T.merge_partial_counts(T.word_count(df))
    twice = T.merge_partial_counts(once)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(T.word_count(df).collect())
    # Partial counts from any split of the input merge to the same totals.
    parts = T.word_count(lines(spark, HELLO)).unionByName(T.word_count(lines(spark, HELLO * 2)))
    assert sorted(T.merge_partial_counts(parts).collect()) == sorted(once.collect())


def test_word_count_independent_of_partitioning(spark):
    df = lines(spark, [f"w{i % 7} w{i % 3}  x" for i in range(200)])
    a = sorted(T.word_count(df.repartition(1)).collect())
    b = sorted(T.word_count(df.repartition(13)).collect())
    assert a == b


# A published inverted index example.
INDEX_FILES = {"file_0": "it is what it is", "file_1": "what is it", "file_2": "it is a banana"}


def test_inverted_index_small_example(spark):
    df = spark.createDataFrame(list(INDEX_FILES.items()), "file string, line string")
    tf = T.term_frequency(df)
    assert tf.count() == 10
    assert tf.agg(F.sum("tf")).first()[0] == 12
    index = {r["word"]: [(p["file"], p["tf"]) for p in r["postings"]] for r in T.inverted_index(tf).collect()}
    assert index == {
        "a": [("file_2", 1)],
        "banana": [("file_2", 1)],
        "is": [("file_0", 2), ("file_1", 1), ("file_2", 1)],
        "it": [("file_0", 2), ("file_1", 1), ("file_2", 1)],
        "what": [("file_0", 1), ("file_1", 1)],
    }
    files = {r["word"]: (r["files"], r["file_count"]) for r in T.inverted_index_files(tf).collect()}
    assert files["what"] == (["file_0", "file_1"], 2)
    printed = sorted(r["line"] for r in T.index_lines(T.inverted_index(tf)).collect())
    assert '"what",{[file_0,1],[file_1,1]}' in printed


def test_index_reads_a_folder_tree_by_base_name(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "file_0").write_text("it is\n")
    (tmp_path / "nested" / "file_0").write_text("it\r\nwhat")
    (tmp_path / "b c+d").write_text("it")
    scanned = text_scan_by_file(spark, str(tmp_path))
    tf = {(r["file"], r["word"]): r["tf"] for r in T.term_frequency(scanned).collect()}
    assert tf == {("file_0", "it"): 2, ("file_0", "is"): 1, ("file_0", "what"): 1, ("b c+d", "it"): 1}


def test_term_lookup_filters_before_counting(spark):
    df = spark.createDataFrame(list(INDEX_FILES.items()), "file string, line string")
    got = sorted(tuple(r) for r in T.term_lookup(df, ["is", "absent"]).collect())
    assert got == [("is", "file_0", 2), ("is", "file_1", 1), ("is", "file_2", 1)]


def test_sorted_text_output(spark, tmp_path):
    counts = T.word_count(lines(spark, [f"w{i:03d} w{i % 5:03d}" for i in range(300)]))
    path = str(tmp_path / "out")
    write_sorted_text(counts, F.concat_ws("\t", "word", F.col("count").cast("string")), ["word"], path)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in files)
    words = [line.split("\t")[0] for line in text.splitlines()]
    assert words == sorted(words) and len(words) == 300
    with pytest.raises(Exception):
        write_sorted_text(counts, F.col("word"), ["word"], path)


def test_routed_output_has_one_folder_per_nonempty_bucket(spark, tmp_path):
    routed = T.with_length_bucket(T.word_count(lines(spark, ["tiny words only"])))
    path = str(tmp_path / "routed")
    write_routed_text(routed, F.col("word"), "bucket", ["word"], path)
    folders = sorted(d for d in os.listdir(path) if d.startswith("bucket="))
    assert folders == ["bucket=0", "bucket=1"]
    assert sorted(r["line"] for r in read_lines(spark, os.path.join(path, "bucket=1")).collect()) == ["only", "tiny"]
    short_only = T.with_length_bucket(T.word_count(lines(spark, ["a b"])))
    path2 = str(tmp_path / "routed2")
    write_routed_text(short_only, F.col("word"), "bucket", ["word"], path2)
    assert sorted(d for d in os.listdir(path2) if d.startswith("bucket=")) == ["bucket=1"]
