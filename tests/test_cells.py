"""Wide-column cells: reads, deletes, change-log application and catalog lifecycle."""

import random

import pytest
from pyspark.errors import AnalysisException

from quarry.operators import cells as C
from quarry.operators.catalog import CellTables

# A published student table; only the last row, with a non-ASCII key and a non-numeric id, was added.
STUDENTS = [
    ("Tom", "20210000000001", "1", "75", "82"),
    ("Jerry", "20210000000002", "1", "85", "67"),
    ("Jack", "20210000000003", "2", "80", "80"),
    ("Rose", "20210000000004", "2", "60", "61"),
    ("学生", "G20210000000005", "5", "100", "100"),
]
T = "school:student"


def student_cells(spark):
    rows = []
    for key, sid, cls, und, prog in STUDENTS:
        rows += [(T, key, "info", "student_id", sid, 1), (T, key, "info", "class", cls, 1),
                 (T, key, "score", "understanding", und, 1), (T, key, "score", "programming", prog, 1)]
    rows.append((T, "Tom", "score", "programming", "70", 0))  # an older version
    rows.append((T, "Tom", "info", "class", "1", 1))  # an exact copy
    return spark.createDataFrame(rows, "table_name string, rowkey string, family string, qualifier string, value string, version long")


def test_scan_orders_rows_by_key(spark):
    rows = C.scan(student_cells(spark), T).collect()
    assert len(rows) == 20
    keys = []
    for r in rows:
        if not keys or keys[-1] != r["rowkey"]:
            keys.append(r["rowkey"])
    assert keys == ["Jack", "Jerry", "Rose", "Tom", "学生"]


def test_reads(spark):
    cells = student_cells(spark)
    assert C.scan_column(cells, T, "info", "student_id").count() == 5
    assert sorted(r["rowkey"] for r in C.scan_range(cells, T, "Jack", "Rose").select("rowkey").distinct().collect()) == ["Jack", "Jerry"]
    assert C.scan_range(cells, T, "Jack", "Rose").count() == 8
    selected = C.scan_select(cells, T, ["score"], [("info", "student_id")], None, "Tom")
    assert selected.select("rowkey").distinct().count() == 3 and selected.count() == 9
    assert C.get_rows(cells, T, ["Tom", "Nobody"]).count() == 4
    assert C.get_family(cells, T, "Tom", "score").count() == 2
    assert [tuple(r) for r in C.get_cell(cells, T, "Tom", "score", "programming").collect()] == [("82", 1)]
    assert C.get_cell(cells, T, "Tom", "score", "missing").count() == 0


def test_count_and_delete(spark):
    cells = student_cells(spark)
    fams = spark.createDataFrame([(T, "info", 1), (T, "score", 1), ("school:empty", "d", 1)], "table_name string, family string, max_versions int")
    counts = {r["table_name"]: r["row_count"] for r in C.count_rows(cells, fams).collect()}
    assert counts == {T: 5, "school:empty": 0}
    left = C.delete_rows(cells, T, ["Tom", "Jack", "absent"])
    assert left.select("rowkey").distinct().count() == 3 and left.count() == 12
    assert C.delete_cell(cells, T, "Tom", "score", "programming").count() == 19


def test_numeric_keys_sort_as_text(spark):
    rows = [(T, k, "f", "q", "v", 1) for k in ["2", "10", "1", "19", "100000005"]]
    cells = spark.createDataFrame(rows, "table_name string, rowkey string, family string, qualifier string, value string, version long")
    assert [r["rowkey"] for r in C.scan(cells, T).collect()] == ["1", "10", "100000005", "19", "2"]
    assert [r["rowkey"] for r in C.scan_range(cells, T, "1", "2").collect()] == ["1", "10", "100000005", "19"]


MUT_SCHEMA = "change_id long, table_name string, rowkey string, family string, qualifier string, value string, version long, op string"


def test_change_rules(spark):
    cells = spark.createDataFrame([(T, "r1", "info", "a", "old", 5), (T, "r1", "info", "b", "x", 5), (T, "r2", "info", "a", "y", 5)],
                                  "table_name string, rowkey string, family string, qualifier string, value string, version long")
    fams = spark.createDataFrame([(T, "info", 1)], "table_name string, family string, max_versions int")
    changes = spark.createDataFrame([
        (1, T, "r1", "info", "a", "new", 6, "put"),
        (2, T, "r1", "info", "b", None, 5, "delete_cell"),      # equal version: the delete wins
        (3, T, "r2", None, None, None, 9, "delete_row"),
        (4, T, "r2", "info", "a", "back", 10, "put"),            # a later put brings the row back
        (5, T, "r3", "info", "a", "z", 1, "PUT"),                # unknown op
        (6, T, "r3", "scores", "a", "z", 1, "put"),              # undeclared family
        (7, "other:t", "r3", "info", "a", "z", 1, "put"),        # undeclared table
        (8, T, "r3", "info", None, "z", 1, "put"),               # missing qualifier
        (9, T, "r3", "info", "a", None, 1, "put"),               # missing value
        (10, T, "r4", "info", "", "", 1, "put"),                 # empty qualifier and value are valid
        (10, T, "r4", "info", "", "", 1, "put"),                 # redelivered copy
        (11, T, "r1", "info", "a", "newer", 6, "put"),           # same version: larger value wins
    ], MUT_SCHEMA)
    rejects = {r["change_id"]: r["reason"] for r in C.change_rejects(changes, fams).collect()}
    assert rejects == {5: "unknown_op", 6: "undeclared_family", 7: "undeclared_table", 8: "missing_qualifier", 9: "missing_value"}
    current = {(r["rowkey"], r["qualifier"]): (r["value"], r["version"]) for r in C.apply_changes(cells, changes, fams).collect()}
    assert current == {("r1", "a"): ("newer", 6), ("r2", "a"): ("back", 10), ("r4", ""): ("", 1)}
    snapshot = {(r["rowkey"], r["qualifier"]): r["value"] for r in C.apply_changes(cells, changes, fams, as_of=5).collect()}
    assert snapshot == {("r1", "a"): "old", ("r2", "a"): "y", ("r4", ""): ""}


def brute_force_apply(cells, changes):
    """Direct statement of the rules: filter every put against every delete."""
    valid = {c[0]: c for c in changes if c[7] in ("put", "delete_cell", "delete_row")}.values()
    puts = [(c[0], c[1], c[2], c[3], c[4], c[5]) for c in cells] + [(c[1], c[2], c[3], c[4], c[5], c[6]) for c in valid if c[7] == "put"]
    out = {}
    for t, r, f, q, v, ver in puts:
        hidden = any(c[7] == "delete_cell" and (c[1], c[2], c[3], c[4]) == (t, r, f, q) and ver <= c[6] for c in valid) or \
            any(c[7] == "delete_row" and (c[1], c[2]) == (t, r) and ver <= c[6] for c in valid)
        if not hidden:
            key = (t, r, f, q)
            if key not in out or (ver, v) > out[key]:
                out[key] = (ver, v)
    return {k: (v[1], v[0]) for k, v in out.items()}


def test_apply_changes_matches_brute_force_on_random_log(spark):
    rng = random.Random(11)
    rows = [f"r{i}" for i in range(6)]
    cells = [(T, rng.choice(rows), "info", rng.choice("ab"), rng.choice("xyz"), rng.randrange(10)) for _ in range(40)]
    changes = []
    for i in range(120):
        op = rng.choice(["put", "put", "delete_cell", "delete_row"])
        fam, qual, val = ("info", rng.choice("ab"), rng.choice("xyz")) if op != "delete_row" else (None, None, None)
        if op == "delete_cell":
            val = None
        changes.append((i, T, rng.choice(rows), fam, qual, val, rng.randrange(12), op))
    fams = spark.createDataFrame([(T, "info", 1)], "table_name string, family string, max_versions int")
    got = {(r[0], r[1], r[2], r[3]): (r[4], r[5]) for r in C.apply_changes(
        spark.createDataFrame(cells, "table_name string, rowkey string, family string, qualifier string, value string, version long"),
        spark.createDataFrame(changes, MUT_SCHEMA), fams).collect()}
    assert got == brute_force_apply(cells, changes)


def test_wide_rows_and_customer_cells(spark):
    wide = {r["rowkey"]: (r["cells"], r["cell_count"]) for r in C.wide_rows(student_cells(spark)).collect()}
    assert wide["Tom"] == ({"info:student_id": "20210000000001", "info:class": "1", "score:understanding": "75", "score:programming": "82"}, 4)
    customers = spark.createDataFrame([(1, "Customer#1", 3, 12.345, "BUILDING"), (2, None, None, -5.0, "AUTO"), (3, "C3", 0, 0.005, None)],
                                      "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string")
    got = sorted((r["rowkey"], r["family"], r["qualifier"], r["value"]) for r in C.customer_cells(customers).collect())
    assert got == [("1", "account", "balance", "1235"), ("1", "account", "nation", "3"), ("1", "info", "name", "Customer#1"),
                   ("1", "info", "segment", "BUILDING"), ("2", "info", "segment", "AUTO"), ("3", "account", "balance", "1"),
                   ("3", "account", "nation", "0"), ("3", "info", "name", "C3")]


def test_catalog_lifecycle(spark):
    tables = CellTables(spark)
    tables.create_namespace("school")
    with pytest.raises(AnalysisException):
        tables.create_namespace("school")
    tables.create_table(T, {"info": 1, "score": 3})
    tables.create_table(T, {"other": 1})  # exists: no change
    assert tables.describe(T) == {"info": 1, "score": 3}
    tables.write_cells(T, student_cells(spark))
    assert tables.read(T).count() == 22  # every stored version is kept
    with pytest.raises(AnalysisException):
        tables.drop_namespace("school")
    tables.add_family(T, "extra")
    tables.drop_family(T, "score")
    assert sorted(tables.describe(T)) == ["extra", "info"]
    assert tables.read(T).where("family = 'score'").count() == 0
    tables.truncate(T)
    assert tables.table_exists(T) and tables.read(T).count() == 0
    tables.drop_table(T)
    assert not tables.table_exists(T)
    tables.drop_namespace("school")
    assert tables.list_namespaces() == []
