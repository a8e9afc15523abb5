"""Jobs over folder trees: hidden and nested files, files read in splits, and a watched folder."""

import pytest

from quarry.operators import cells, traffic
from quarry.plans import order_jobs, text_jobs, traffic_jobs
from quarry.streaming import wordcount
from quarry.streaming.sources import text_stream


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def write(root, name, text):
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    (root / name).write_bytes(text.encode())


def test_equal_prices_rank_by_place_in_a_split_file(spark, tmp_path, small_splits):
    root = tmp_path / "orders"
    write(root, "b/large.txt", "".join(f"o{i % 2} g{i:04} 5.0\r\n" for i in range(300)))
    write(root, "_a", "o1 first 5.0\ro2 x\n")
    got = order_jobs.order_top3_folder(spark, str(root))
    assert sorted((r.order_id, r.position, r.line) for r in got.collect()) == [
        ("o0", 1, "o0 g0000 5.0"), ("o0", 2, "o0 g0002 5.0"), ("o0", 3, "o0 g0004 5.0"),
        ("o1", 1, "o1 first 5.0"), ("o1", 2, "o1 g0001 5.0"), ("o1", 3, "o1 g0003 5.0"),
    ]
    assert spark.read.text(str(root / "b")).rdd.getNumPartitions() > 3


def test_every_file_counts_once(spark, tmp_path):
    for name in ("a b+c.txt", ".hidden", "_draft/deep/x", "d/e/f/g"):
        write(tmp_path / "in", name, "one two\n\n two")
    counts = text_jobs.word_count_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {r.word: r["count"] for r in counts} == {"one": 4, "two": 8, "": 8}
    with pytest.raises(Exception, match="exists"):
        text_jobs.word_count_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write(tmp_path / "pairs", "x/.y", "b 2\nb +2\nb 10\nbad\n a 1\n")
    pairs = order_jobs.pair_sort_folder(spark, str(tmp_path / "pairs")).collect()
    assert [(r.word, r.num) for r in sorted(pairs, key=lambda r: r.position)] == [("b", 2), ("b", 10)]


def test_traffic_report_of_a_folder(spark, tmp_path):
    line = "1\t{}\tm\t1.1.1.1\th\tc\t{}\t1\t1\t1\t200\n"
    write(tmp_path, ".n/one", line.format("1351", 5) + "bad\n")
    write(tmp_path, "two", line.format("1351", 2) + line.format("99", 9))
    got = traffic_jobs.traffic_report_folder(spark, str(tmp_path)).collect()
    assert sorted((r.phone, r.up_packets, r.position, r.bucket) for r in got) == [("1351", 7, 2, 0), ("99", 9, 1, 3)]


def test_files_that_land_after_a_stop_are_counted_once(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for text in ("a b\n", "b\nb", ""):
        write(tmp_path / "in", f"file{len(text)}", text)
        wordcount.start_word_totals(text_stream(spark, landing), out, checkpoint).awaitTermination()
    assert {r.word: r["count"] for r in wordcount.read_word_totals(spark, out).collect()} == {"a": 1, "b": 3}


def test_sessions_of_a_phone_in_many_partitions(spark):
    idle = traffic.IDLE_MS
    times = [i * 1000 for i in range(5000)] + [4999000 + idle, 4999000 + 2 * idle + 1]
    rows = spark.createDataFrame([(t, "135", 1, 2, 3, 2**31 - 1) for t in times], ["ts_ms", "phone", *traffic.COUNTERS])
    got = traffic.phone_sessions(rows.repartition(9)).orderBy("start_ms").collect()
    assert [(r.start_ms, r.end_ms, r.records, r.down_bytes) for r in got] == [
        (0, 4999000 + idle, 5001, 5001 * (2**31 - 1)),
        (4999000 + 2 * idle + 1, 4999000 + 2 * idle + 1, 1, 2**31 - 1),
    ]


def test_a_report_turns_one_state_into_the_other(spark):
    key = "table_name string, rowkey string, family string, qualifier string, value string"
    before = spark.createDataFrame([("t", "1", "f", "", "a"), ("t", "2", "f", "", ""), ("t", "3", "f", "q", "c")], key)
    after = spark.createDataFrame([("t", "1", "f", "", "a"), ("t", "2", "f", "", "b"), ("t", "4", "f", "", "")], key)
    report = cells.change_report(before, after)
    assert sorted((r.rowkey, r.change, r.old_value, r.new_value) for r in report.collect()) == [
        ("2", "changed", "", "b"), ("3", "removed", "c", None), ("4", "added", None, ""),
    ]
    assert sorted(cells.apply_report(before, report).collect()) == sorted(after.collect())
