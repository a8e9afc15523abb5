"""Order lines: parsing, top lines per order with hash buckets, secondary sort, pairs."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import orders as O
from quarry.operators.ranking import global_position, rank_within_groups

# A published example of order lines (single spaces), in input order, with a repeated line and ties.
ORDER_LINES = [
    "order_001 goods_001 100", "order_001 goods_002 200", "order_001 goods_003 230",
    "order_002 goods_001 300", "order_002 goods_002 400", "order_002 goods_004 500",
    "order_002 goods_005 730", "order_002 goods_001 300", "order_002 goods_005 700",
    "order_003 goods_001 800", "order_003 goods_003 100", "order_003 goods_001 800",
    "order_003 goods_002 100", "order_004 goods_003 500", "order_004 goods_002 350",
    "order_004 goods_004 1200", "order_005 goods_002 320", "order_005 goods_003 200",
    "order_005 goods_003 1300", "order_006 goods_001 100", "order_006 goods_002 1100",
    "order_006 goods_003 500",
]

EXPECTED_TOP = {
    "order_001": (["goods_003 230", "goods_002 200", "goods_001 100"], 2),
    "order_002": (["goods_005 730", "goods_005 700", "goods_004 500"], 0),
    "order_003": (["goods_001 800", "goods_001 800", "goods_003 100"], 1),
    "order_004": (["goods_004 1200", "goods_003 500", "goods_002 350"], 2),
    "order_005": (["goods_003 1300", "goods_002 320", "goods_003 200"], 0),
    "order_006": (["goods_002 1100", "goods_003 500", "goods_001 100"], 1),
}


def order_log(spark, lines):
    return spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "log_file string, line_no long, line string")


def test_top_three_lines_and_buckets(spark):
    valid = O.load_order_lines(order_log(spark, ORDER_LINES))
    top = O.with_order_bucket(O.top_lines_per_order(valid)).collect()
    got = {}
    for r in sorted(top, key=lambda r: (r["order_id"], r["position"])):
        lines, _ = got.setdefault(r["order_id"], ([], r["bucket"]))
        lines.append(r["line"].split(" ", 1)[1])
    assert got == EXPECTED_TOP


def test_bad_order_lines_are_set_aside(spark):
    # Made-up dirty lines: padding, missing and malformed prices, extra fields.
    raw = ["o1   g1   5", "o1 g1", "o1 g1 n/a", "o1 g1 12,50,00", "o1 g1 1.759E3", "o1 g1 87.5 extra", "o1 g1 7 ", ""]
    parsed = {r["line_no"]: r["reason"] for r in O.parse_order_lines(order_log(spark, raw)).collect()}
    assert parsed == {1: "bad_price", 2: "too_few_fields", 3: "bad_price", 4: "bad_price", 5: None,
                      6: None, 7: None, 8: "too_few_fields"}
    prices = {r["line_no"]: r["price"] for r in O.load_order_lines(order_log(spark, raw)).collect()}
    assert prices == {5: 1759.0, 6: 87.5, 7: 7.0}


def test_order_lines_sorted_numbers_every_line(spark):
    valid = O.load_order_lines(order_log(spark, ORDER_LINES))
    ranked = O.order_lines_sorted(valid).where("order_id = 'order_002'").orderBy("position").collect()
    assert [r["price"] for r in ranked] == [730, 700, 500, 400, 300, 300]
    assert [r["line_no"] for r in ranked][-2:] == [4, 8]


def test_rank_within_groups_matches_window_on_a_hot_group(spark):
    rng = random.Random(7)
    # One group holds most rows; ties on value are broken by id.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randrange(20)}", rng.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id long")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = rank_within_groups(df, ["g"], order, num_partitions=7)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("id", "position").collect()) == sorted(want.select("id", "position").collect())


def test_global_position_matches_row_number(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(rng.randrange(100), i) for i in range(2000)], "v int, id long")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = global_position(df, order, num_partitions=5)
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.select("v", "id", "position").collect())


def test_pairs_are_distinct_and_sorted(spark):
    raw = ["a 1", "b 2", "a 3", "a 3", "c 2", "c 5", "b 6", "a 10", "a 007", "a 7", "x 3.0", "y +7", "z 4294967296", "b c 9", " 5"]
    df = spark.createDataFrame([("p", l) for l in raw], "log_file string, line string")
    parsed = O.parse_pairs(df)
    ranked = O.sort_distinct_pairs(parsed.where("reason is null")).orderBy("position").collect()
    assert [(r["word"], r["num"], r["position"]) for r in ranked] == [
        ("", 5, 1), ("a", 1, 2), ("a", 3, 3), ("a", 7, 4), ("a", 10, 5), ("b", 2, 6), ("b", 6, 7),
        ("c", 2, 8), ("c", 5, 9), ("y", 7, 10)]
    bad = sorted(r["line"] for r in parsed.where("reason is not null").collect())
    assert bad == ["b c 9", "x 3.0", "z 4294967296"]


def test_running_total_within_groups_matches_window(spark):
    from quarry.operators.ranking import running_total_within_groups

    rng = random.Random(9)
    rows = [("big" if rng.random() < 0.6 else f"d{rng.randrange(9)}", f"n{i:05d}", rng.randrange(1000)) for i in range(2500)]
    df = spark.createDataFrame(rows, "folder string, name string, length long")
    got = running_total_within_groups(df, ["folder"], ["name"], F.col("length"), "upto", num_partitions=6)
    w = Window.partitionBy("folder").orderBy("name").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("upto", F.sum("length").over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_first_per_key_keeps_one_row_without_summing(spark):
    from quarry.operators.ranking import first_per_key

    df = spark.createDataFrame([("p1", 3, "a"), ("p1", 1, "b"), ("p2", 5, "c"), ("p1", 1, "d")], "phone string, v int, tag string")
    got = sorted(tuple(r) for r in first_per_key(df, ["phone"], ["v", "tag"]).collect())
    assert got == [("p1", 1, "b"), ("p2", 5, "c")]
