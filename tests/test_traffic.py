"""Traffic log: validation, totals without overflow, rankings and prefix routing."""

from pyspark.sql import functions as F

from quarry.session import new_output_dir
from quarry.operators import traffic as TR


def log_line(phone, up_p, down_p, up_b, down_b, status="200"):
    fields = ["1772323260886", phone, "66-72-2D:NETA", "10.0.0.1", "a.test", "video",
              str(up_p), str(down_p), str(up_b), str(down_b), status]
    return "\t".join(fields)


# Made-up log: four phones, one with sums beyond 32 bits.
LINES = [
    log_line("13500000001", 1, 2, 10, 20), log_line("13500000001", 4, 3, 30, 40),
    log_line("13600000002", 5, 1, 7, 8), log_line("13700000003", 9, 9, 90, 99),
    log_line("15900000004", 1, 1, 2000000000, 1), log_line("15900000004", 1, 1, 2000000000, 1),
]


def traffic_log(spark, lines):
    return spark.createDataFrame([("f.log", i + 1, l) for i, l in enumerate(lines)], "log_file string, line_no long, line string")


def totals(spark, lines=LINES):
    return TR.flow_totals(TR.phone_counters(traffic_log(spark, lines)))


def test_totals_are_64_bit_sums(spark):
    got = {r["phone"]: tuple(r[c] for c in TR.COUNTERS) for r in totals(spark).collect()}
    assert got == {
        "13500000001": (5, 5, 40, 60), "13600000002": (5, 1, 7, 8),
        "13700000003": (9, 9, 90, 99), "15900000004": (2, 2, 4000000000, 2),
    }


def test_ranking_keeps_ties_and_drop_ties_keeps_smallest_phone(spark):
    ranked = TR.flow_ranking(totals(spark)).orderBy("position").collect()
    assert [r["phone"] for r in ranked] == ["13700000003", "13500000001", "13600000002", "15900000004"]
    dropped = TR.flow_ranking_drop_ties(totals(spark)).orderBy("position").collect()
    assert [(r["phone"], r["position"]) for r in dropped] == [("13700000003", 1), ("13500000001", 2), ("15900000004", 3)]


def test_prefix_buckets(spark):
    extra = LINES + [log_line("+8613500000001", 1, 1, 1, 1), log_line("13", 1, 1, 1, 1), log_line("", 1, 1, 1, 1)]
    got = {r["phone"]: r["bucket"] for r in TR.with_prefix_bucket(totals(spark, extra)).collect()}
    assert got == {"13500000001": 0, "13600000002": 1, "13700000003": 2, "15900000004": 3,
                   "+8613500000001": 3, "13": 3, "": 3}
    summary = {r["bucket"]: (r["phones"], r["up_bytes"]) for r in TR.bucket_summary(TR.with_prefix_bucket(totals(spark))).collect()}
    assert summary == {0: (1, 40), 1: (1, 7), 2: (1, 90), 3: (1, 4000000000)}


def test_bad_lines_are_set_aside_with_reason(spark):
    # Made-up dirty lines of the kinds the collectors produce.
    bad = [
        "\t".join(log_line("13500000009", 1, 1, 1, 1).split("\t")[:10]),        # no status: still valid
        log_line("13500000009", 1, 1, 1, 1) + "\textra",                        # 12 fields: valid
        log_line("13500000009", " 1", 1, 1, 1),                                 # padded counter
        log_line("13500000009", "-", 1, 1, 1),                                  # dash
        log_line("13500000009", "", 1, 1, 1),                                   # empty counter
        log_line("13500000009", 2147483648, 1, 1, 1),                           # out of 32-bit range
        log_line("13500000009", 1, 1, 1, 1).replace("\t", " "),                 # spaces instead of TABs
        "",                                                                      # blank line
        log_line("13500000009", "+3", "-2", 1, 1),                              # signs are fine
    ]
    rejects = {r["line_no"]: r["reason"] for r in TR.flow_rejects(traffic_log(spark, bad)).collect()}
    assert rejects == {3: "bad_counter", 4: "bad_counter", 5: "bad_counter", 6: "bad_counter",
                       7: "too_few_fields", 8: "too_few_fields"}
    records = TR.load_flow_log(traffic_log(spark, bad)).orderBy("line_no").collect()
    assert [r["line_no"] for r in records] == [1, 2, 9]
    assert records[0]["status"] is None and records[1]["status"] == 200
    assert (records[2]["up_packets"], records[2]["down_packets"]) == (3, -2)
    assert records[0]["ts_ms"] == 1772323260886


def test_summary_text_round_trip(spark):
    t = totals(spark)
    lines = t.select(TR.summary_line())
    back = TR.parse_summary_lines(lines)
    assert sorted(back.collect()) == sorted(t.collect())


def test_top_phones_by_volume(spark):
    top = TR.top_phones_by_volume(totals(spark), 2).orderBy("position").collect()
    assert [(r["position"], r["phone"], r["total_bytes"]) for r in top] == [
        (1, "15900000004", 4000000002), (2, "13700000003", 189)]


def test_ranking_text_is_written_in_rank_order(spark, tmp_path):
    import os

    from quarry.operators.ranking import global_position

    rows = [(f"p{i:04d}", (i * 7919) % 500) for i in range(2000)]
    df = spark.createDataFrame(rows, "phone string, up long")
    ranked = global_position(df, [F.col("up").desc(), F.col("phone").asc()], num_partitions=6)
    path = str(tmp_path / "ranked")
    ranked.select(F.concat_ws("\t", "phone", F.col("up").cast("string")).alias("value")).write.text(path)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    lines = [line for f in parts for line in open(os.path.join(path, f)).read().splitlines()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert lines == [f"{p}\t{u}" for p, u in want]


def test_a_phone_with_a_carriage_return_survives_the_summary(spark):
    from quarry.operators import traffic as TR
    from quarry.sources.text import read_lines

    path = new_output_dir(spark, "summary")
    spark.createDataFrame([("13\r5\t1\t2\t3\t4",)], "value string").write.text(path)
    rows = TR.parse_summary_lines(read_lines(spark, path)).collect()
    assert len(rows) == 1 and rows[0][0] == "13\r5" and None not in tuple(rows[0])
