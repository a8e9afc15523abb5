"""Streaming jobs over made-up line files, with stops and restarts between files."""

import io

import pytest
from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.operators import orders as O
from quarry.operators import text as T
from quarry.session import new_output_dir
from quarry.streaming import cells as SC
from quarry.streaming import ingest as SI
from quarry.streaming import orders as SO
from quarry.streaming import wordcount as SW
from quarry.streaming.sources import socket_lines, text_stream

LINE_SCHEMA = "seq long, line string"


def land(spark, folder, rows, schema=LINE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()


def test_running_counts_survive_restarts(spark):
    landing, out, ckpt = (new_output_dir(spark, n) for n in ("land", "out", "ckpt"))
    batches = [[(1, "a a b"), (2, "")], [(3, "b  a")], [(3, "b  a"), (4, "c")]]
    for rows in batches:
        land(spark, landing, rows)
        stream = spark.readStream.schema(LINE_SCHEMA).parquet(landing)
        run(SW.start_running_counts(stream, out, ckpt, snapshot_every=1))
    got = sorted(tuple(r) for r in SW.read_running_counts(spark, out).collect())
    assert got == sorted([
        ("a", 1, 1), ("a", 2, 1), ("b", 1, 1), ("", 1, 2),
        ("b", 2, 3), ("", 2, 3), ("a", 3, 3),
        ("b", 3, 3), ("", 3, 3), ("a", 4, 3), ("c", 1, 4),
    ])


def test_word_totals_count_each_seq_once_across_restarts(spark):
    landing, out, ckpt = (new_output_dir(spark, n) for n in ("land", "out", "ckpt"))
    printed = io.StringIO()
    for rows in [[(1, "x y"), (2, "y")], [(2, "y"), (3, "z y")]]:  # seq 2 is redelivered after a restart
        land(spark, landing, rows)
        stream = spark.readStream.schema(LINE_SCHEMA).parquet(landing)
        run(SW.start_word_totals(stream, out, ckpt, dedupe_key="seq", out=printed, snapshot_every=1))
    totals = {r["word"]: r["count"] for r in SW.read_word_totals(spark, out).collect()}
    assert totals == {"x": 1, "y": 3, "z": 1}
    assert "(y,3)" in printed.getvalue().splitlines()


def test_ingest_lands_each_seq_once(spark):
    landing, out, ckpt = (new_output_dir(spark, n) for n in ("land", "out", "ckpt"))
    for rows in [[(1, "a"), (2, " b ")], [(2, " b "), (3, "c")], [(1, "a")]]:
        land(spark, landing, rows)
        run(SI.start_ingest(spark.readStream.schema(LINE_SCHEMA).parquet(landing), ["seq"], out, ckpt))
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(1, "a"), (2, " b "), (3, "c")]


def test_streamed_changes_equal_batch_apply(spark):
    schema = "change_id long, table_name string, rowkey string, family string, qualifier string, value string, version long, op string"
    cells = spark.createDataFrame([("t:a", "r1", "f", "q", "v0", 1), ("t:a", "r2", "f", "q", "w0", 1)],
                                  "table_name string, rowkey string, family string, qualifier string, value string, version long")
    fams = spark.createDataFrame([("t:a", "f", 1)], "table_name string, family string, max_versions int")
    log = [
        (1, "t:a", "r1", "f", "q", "v2", 2, "put"),
        (2, "t:a", "r2", None, None, None, 5, "delete_row"),
        (3, "t:a", "r1", "f", "q", None, 1, "delete_cell"),
        (4, "t:a", "r3", "g", "q", "x", 1, "put"),
        (5, "t:a", "r2", "f", "q", "w6", 6, "put"),
    ]
    table = SC.StreamedCellTable(new_output_dir(spark, "cells"), snapshot_every=1)
    table.write_base(cells)
    landing, ckpt = new_output_dir(spark, "land"), new_output_dir(spark, "ckpt")
    # The late delete of r1 (version 1) arrives last, with a redelivered copy of change 1.
    for rows in [[log[4], log[0]], [log[1], log[3]], [log[2], log[0]]]:
        land(spark, landing, rows, schema)
        run(SC.start_cell_changes(spark.readStream.schema(schema).parquet(landing), fams, table, ckpt))
    streamed = sorted(tuple(r) for r in table.read_cells(spark).collect())
    batch = sorted(tuple(r) for r in C.apply_changes(cells, spark.createDataFrame(log, schema), fams).collect())
    assert streamed == batch == [("t:a", "r1", "f", "q", "v2", 2), ("t:a", "r2", "f", "q", "w6", 6)]
    assert {r["change_id"]: r["reason"] for r in table.read_rejects(spark).collect()} == {4: "undeclared_family"}


def test_live_top_lines_equal_batch_top_lines(spark):
    schema = "log_file string, line_no long, line string"
    rows = [("a", 1, "o1 g1 5"), ("a", 2, "o1 g2 9"), ("a", 3, "o2 g1 1"), ("a", 4, "o1 g3 n/a"),
            ("b", 1, "o1 g4 9"), ("b", 2, "o1 g5 7"), ("b", 3, "o2 g2 1"), ("b", 4, "o1 g6 9")]
    landing, out, ckpt = (new_output_dir(spark, n) for n in ("land", "out", "ckpt"))
    for part in (rows[4:], rows[:4]):  # later lines first: ties still follow (log_file, line_no)
        land(spark, landing, part, schema)
        run(SO.start_order_top(spark.readStream.schema(schema).parquet(landing), out, ckpt, snapshot_every=1))
    live = sorted(tuple(r) for r in SO.read_order_top(spark, out).collect())
    batch_lines = O.load_order_lines(spark.createDataFrame(rows, schema))
    batch = O.with_order_bucket(O.top_lines_per_order(batch_lines)).select("order_id", "position", "price", "line", "bucket")
    assert live == sorted(tuple(r) for r in batch.collect())
    assert [r[3] for r in sorted(live, key=lambda r: (r[0], r[1]))][:3] == ["o1 g2 9", "o1 g4 9", "o1 g6 9"]
    assert [r["line_no"] for r in SO.LiveTopLines(out).read_rejects(spark).collect()] == [4]


def test_socket_source_builds_a_streaming_plan(spark):
    lines = socket_lines(spark, "localhost", 9999)
    assert lines.isStreaming
    assert SW.word_totals(lines).isStreaming
    assert T.space_split_words(lines).columns == ["word"]
    assert "word" in SW.word_totals(lines).select(F.col("word")).columns


def test_text_file_stream_word_totals(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # A small made-up text with CRLF endings and no final newline.
    text = "red kite\r\nred fox runs\r\n\r\nfox and kite and fox"
    (folder / "animals.txt").write_bytes(text.encode())
    out, ckpt = new_output_dir(spark, "out"), new_output_dir(spark, "ckpt")
    run(SW.start_word_totals(text_stream(spark, str(folder)), out, ckpt))
    totals = {r["word"]: r["count"] for r in SW.read_word_totals(spark, out).collect()}
    assert totals == {"red": 2, "kite": 2, "fox": 3, "runs": 1, "": 1, "and": 2}


def test_snapshots_start_later_reads(spark):
    import os

    from quarry.streaming.sinks import latest_log

    path = new_output_dir(spark, "log")
    log = latest_log(path, ["k"], snapshot_every=2)
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)]]):
        log.write(spark.createDataFrame(rows, "k string, v bigint"), batch_id)
    assert os.path.isdir(os.path.join(path, "_snapshots", "upto=2"))
    assert sorted(tuple(r) for r in log.latest(spark, ["k"], "k string, v bigint").collect()) == [("a", 2), ("b", 5), ("c", 1)]
    before3 = sorted(tuple(r) for r in log.latest(spark, ["k"], "k string, v bigint", before=3).collect())
    assert before3 == [("a", 2), ("b", 1), ("c", 1)]
    before2 = sorted(tuple(r) for r in log.latest(spark, ["k"], "k string, v bigint", before=2).collect())
    assert before2 == [("a", 2), ("b", 1)]


def test_reads_after_a_snapshot_open_no_older_batch(spark):
    from pyspark.errors import AnalysisException

    from quarry.streaming.sinks import latest_log

    path = new_output_dir(spark, "log")
    log = latest_log(path, ["k"], snapshot_every=2)
    for batch_id in range(5):
        log.write(spark.createDataFrame([("a", batch_id)], "k string, v bigint"), batch_id)
    files = log.read(spark, "k string, v bigint", before=4).inputFiles()
    assert {f.split("/log-")[1].split("/", 1)[1].rsplit("/", 1)[0] for f in files} == {"batch_id=3", "_snapshots/upto=2"}
    assert latest_log(new_output_dir(spark, "none"), ["k"]).read(spark, "k string, v bigint").count() == 0
    with pytest.raises(AnalysisException):
        log.read(spark, "k nonsense", before=None)
