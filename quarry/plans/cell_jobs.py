"""Wide-column table jobs over ``wide_cells`` (stored cells), ``cell_mutations``
(the change log) and ``cell_families`` (declared families per table).

Parameters default to the campus student table and the device metrics table;
all of them can be passed explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import cells as C
from quarry.operators.catalog import CellTables, declared_families
from quarry.plans.common import materialize, write_rejects
from quarry.sources.tables import read_table

STUDENT = "campus:student"
DEVICE = "metrics:device"


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_cells")


def _mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_mutations")


def _families(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_families")


def cells_scan(spark: SparkSession, data_dir: str, table_name: str = STUDENT) -> DataFrame:
    """Every current cell of a table in (rowkey, family, qualifier) order."""
    return C.scan(_cells(spark, data_dir), table_name)


def cells_scan_column(spark: SparkSession, data_dir: str, table_name: str = STUDENT,
                      family: str = "info", qualifier: str = "student_id") -> DataFrame:
    """One column of a table: the rows holding it with its current value."""
    return C.scan_column(_cells(spark, data_dir), table_name, family, qualifier)


def cells_scan_range(spark: SparkSession, data_dir: str, table_name: str = STUDENT,
                     start: str | None = "1", stop: str | None = "2") -> DataFrame:
    """Current cells of the rows in the half-open key range [start, stop)."""
    return C.scan_range(_cells(spark, data_dir), table_name, start, stop)


def cells_scan_select(spark: SparkSession, data_dir: str, table_name: str = STUDENT,
                      families: Sequence[str] = ("score",),
                      columns: Sequence[tuple[str, str]] = (("info", "student_id"),),
                      stop: str | None = "S000000100") -> DataFrame:
    """Whole families and single columns up to a stop row, with no start row."""
    return C.scan_select(_cells(spark, data_dir), table_name, families, columns, None, stop)


def cells_get_row(spark: SparkSession, data_dir: str, table_name: str = DEVICE,
                  rowkeys: Sequence[str] = ("device#000000", "device#000000007", "device#missing")) -> DataFrame:
    """All current cells of a set of row keys."""
    return C.get_rows(_cells(spark, data_dir), table_name, rowkeys)


def cells_get_family(spark: SparkSession, data_dir: str, table_name: str = STUDENT,
                     rowkey: str = "S000000001", family: str = "score") -> DataFrame:
    """One family of one row."""
    return C.get_family(_cells(spark, data_dir), table_name, rowkey, family)


def cells_get_cell(spark: SparkSession, data_dir: str, table_name: str = STUDENT,
                   rowkey: str = "S000000001", family: str = "score", qualifier: str = "programming") -> DataFrame:
    """The current value and version of one cell."""
    return C.get_cell(_cells(spark, data_dir), table_name, rowkey, family, qualifier)


def cells_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct row keys per declared table."""
    return C.count_rows(_cells(spark, data_dir), _families(spark, data_dir))


def approx_cells_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the row count of each table holding cells."""
    return C.approx_count_rows(_cells(spark, data_dir))


def cells_delete_rows(spark: SparkSession, data_dir: str, table_name: str = STUDENT,
                      rowkeys: Sequence[str] = ("S000000000", "S000000001", "105")) -> DataFrame:
    """The table without whole rows, written as a new version."""
    return materialize(C.delete_rows(_cells(spark, data_dir), table_name, rowkeys), "cells-after-row-delete")


def cells_delete_cell(spark: SparkSession, data_dir: str, table_name: str = STUDENT,
                      rowkey: str = "S000000001", family: str = "score", qualifier: str = "programming") -> DataFrame:
    """The table without one cell, written as a new version."""
    return materialize(
        C.delete_cell(_cells(spark, data_dir), table_name, rowkey, family, qualifier), "cells-after-cell-delete"
    )


def cells_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk upsert of the change log's valid puts into the stored cells, written as a new version."""
    return materialize(
        C.put_cells(_cells(spark, data_dir), _mutations(spark, data_dir), _families(spark, data_dir)), "cells-put"
    )


def cell_mutation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log records that cannot be applied, with the first rule each breaks."""
    return C.change_rejects(_mutations(spark, data_dir), _families(spark, data_dir))


def cells_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of every table after the whole change log; invalid changes
    are written aside with their reason and the result is written as a new version."""
    mutations, families = _mutations(spark, data_dir), _families(spark, data_dir)
    write_rejects(C.change_rejects(mutations, families), "cell-change-rejects")
    return materialize(C.apply_changes(_cells(spark, data_dir), mutations, families), "cells-applied")


def cells_change_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cells the change log adds, changes or removes, with their old and new values."""
    cells = _cells(spark, data_dir)
    after = C.apply_changes(cells, _mutations(spark, data_dir), _families(spark, data_dir))
    return C.change_report(C.current_cells(cells), after)


# 2026-03-05 00:00 UTC in epoch milliseconds.
SNAPSHOT_VERSION = 1772668800000


def cells_snapshot_as_of(spark: SparkSession, data_dir: str, version: int = SNAPSHOT_VERSION) -> DataFrame:
    """Every table's cells as they stood at a version stamp."""
    return C.apply_changes(_cells(spark, data_dir), _mutations(spark, data_dir), _families(spark, data_dir), as_of=version)


def cells_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row as a map of 'family:qualifier' to the current value."""
    return C.wide_rows(_cells(spark, data_dir))


def customer_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records as cells of 'crm:customer', ready for a bulk put."""
    return C.customer_cells(read_table(spark, data_dir, "customer"))


# ---------------------------------------------------------------------------
# Catalog jobs


def _create_declared(tables: CellTables, declared: dict[str, dict[str, int]]) -> None:
    for ns in sorted({t.split(":", 1)[0] for t in declared}):
        tables.create_namespace(ns)
    for table_name, fams in sorted(declared.items()):
        tables.create_table(table_name, fams)


# Name of the folders with cells that a table could not take.
REJECTED_CELLS = "cell-rejects"


def _load(tables: CellTables, cells: DataFrame, table_name: str) -> None:
    """Load a table's stored cells; cells of undeclared families are written aside with the reason."""
    own = cells.where(F.col("table_name") == table_name)
    undeclared = ~F.col("family").isin(list(tables.describe(table_name)))
    write_rejects(own.where(undeclared).withColumn("reason", F.lit("undeclared_family")), REJECTED_CELLS)
    tables.write_cells(table_name, own.where(~undeclared))


def table_lifecycle(spark: SparkSession, data_dir: str, drop: str = "sandbox:tmp") -> DataFrame:
    """Create every declared table (twice: the second time is a no-op), drop one,
    and describe the remaining ones."""
    declared = declared_families(_families(spark, data_dir))
    tables = CellTables(spark)
    _create_declared(tables, declared)
    for table_name, fams in sorted(declared.items()):
        tables.create_table(table_name, fams)
    tables.drop_table(drop)
    try:
        spark.table(tables.ident(drop)).count()
        raise RuntimeError(f"{drop} is still readable after being dropped")
    except AnalysisException:
        pass
    rows = []
    for table_name in tables.list_tables():
        fams = tables.describe(table_name)
        rows.append((table_name, table_name.split(":", 1)[0], sorted(fams), max(fams.values())))
    schema = "table_name string, namespace string, families array<string>, max_versions int"
    return spark.createDataFrame(rows, schema)


def namespace_lifecycle(spark: SparkSession, data_dir: str, drop_table: str = "sandbox:tmp",
                        drop_namespace: str = "sandbox") -> DataFrame:
    """Create each namespace once with its tables, check that a duplicate create
    and a non-empty drop both fail without changes, then drop a table and its
    namespace; list the remaining namespaces with their table counts."""
    declared = declared_families(_families(spark, data_dir))
    tables = CellTables(spark)
    _create_declared(tables, declared)
    before = {ns: len(tables.list_tables(ns)) for ns in tables.list_namespaces()}
    for ns in before:
        try:
            tables.create_namespace(ns)
            raise RuntimeError(f"namespace {ns} was created twice")
        except AnalysisException:
            pass
    try:
        tables.drop_namespace(drop_namespace)
        raise RuntimeError(f"non-empty namespace {drop_namespace} was dropped")
    except AnalysisException:
        pass
    if {ns: len(tables.list_tables(ns)) for ns in tables.list_namespaces()} != before:
        raise RuntimeError("a failed namespace operation changed the catalog")
    tables.drop_table(drop_table)
    tables.drop_namespace(drop_namespace)
    rows = [(ns, len(tables.list_tables(ns))) for ns in tables.list_namespaces()]
    return spark.createDataFrame(rows, "namespace string, tables bigint")


def cells_alter_families(spark: SparkSession, data_dir: str, table_name: str = STUDENT,
                         add: str = "extra", drop: str = "score") -> DataFrame:
    """Add one family and drop another with its stored cells; count the cells left
    in each declared family."""
    declared = declared_families(_families(spark, data_dir))
    tables = CellTables(spark)
    tables.create_namespace(table_name.split(":", 1)[0])
    tables.create_table(table_name, declared[table_name])
    _load(tables, _cells(spark, data_dir), table_name)
    tables.add_family(table_name, add)
    tables.drop_family(table_name, drop)
    families = spark.createDataFrame([(f,) for f in sorted(tables.describe(table_name))], "family string")
    counts = tables.read(table_name).groupBy("family").agg(
        F.count_distinct("rowkey", "qualifier").alias("cells")
    )
    return families.join(counts, "family", "left").select(
        "family", F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells")
    )


def cells_truncate(spark: SparkSession, data_dir: str, table_name: str = "campus:course") -> DataFrame:
    """Empty one table, keeping it and its families; count the declared families
    of every table and its distinct cells (0 for the emptied table)."""
    declared = declared_families(_families(spark, data_dir))
    tables = CellTables(spark)
    _create_declared(tables, declared)
    cells = _cells(spark, data_dir)
    _load(tables, cells, table_name)
    tables.truncate(table_name)
    if not tables.table_exists(table_name) or tables.read(table_name).limit(1).count():
        raise RuntimeError(f"{table_name} should exist and be empty after truncation")
    remaining = cells.where(F.col("table_name") != table_name).unionByName(tables.read(table_name))
    counts = remaining.groupBy("table_name").agg(
        F.count_distinct("rowkey", "family", "qualifier").alias("cells")
    )
    meta = spark.createDataFrame(
        [(name, len(tables.describe(name))) for name in tables.list_tables()], "table_name string, families int"
    )
    return meta.join(counts, "table_name", "left").select(
        "table_name", "families", F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells")
    )


def cell_table_session_job(spark: SparkSession, data_dir: str, table_name: str = STUDENT) -> DataFrame:
    """A session of table operations on one table: create namespace and table, put the
    stored cells, scan, range scan, get a row, count rows, delete rows, count
    again, drop the table and the namespace. Returns one row per step with the
    number of cells or rows it returned."""
    declared = declared_families(_families(spark, data_dir))
    tables = CellTables(spark)
    namespace = table_name.split(":", 1)[0]
    steps: list[tuple[str, int]] = []
    tables.create_namespace(namespace)
    steps.append(("create_namespace", len(tables.list_namespaces())))
    tables.create_table(table_name, declared[table_name])
    steps.append(("create_table", int(tables.table_exists(table_name))))
    _load(tables, _cells(spark, data_dir), table_name)
    stored = tables.read(table_name)
    steps.append(("put", stored.count()))
    steps.append(("scan", C.scan(stored, table_name).count()))
    steps.append(("scan_range", C.scan_range(stored, table_name, "S000000000", "S000000010").count()))
    steps.append(("get_row", C.get_rows(stored, table_name, ["S000000001"]).count()))
    steps.append(("count_rows", stored.select("rowkey").distinct().count()))
    remaining = materialize(C.delete_rows(stored, table_name, ["S000000000", "S000000001"]), "session-after-delete")
    steps.append(("delete_rows", remaining.select("rowkey").distinct().count()))
    tables.drop_table(table_name)
    steps.append(("drop_table", int(tables.table_exists(table_name))))
    tables.drop_namespace(namespace)
    steps.append(("drop_namespace", len(tables.list_namespaces())))
    schema = T.StructType([T.StructField("step", T.StringType()), T.StructField("result", T.LongType())])
    return spark.createDataFrame([(s, int(n)) for s, n in steps], schema)


# The same results stated in SQL (DuckDB dialect); the tests compare the jobs with
# them. These restate each
# result the direct way: rank every stored version, filter every put.

def _current_sql(where: str = "TRUE") -> str:
    return f"""
SELECT table_name, rowkey, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, rowkey, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn
  FROM wide_cells WHERE {where}) WHERE rn = 1
"""


CELLS_SCAN_SQL = (
    "SELECT rowkey, family, qualifier, value, version FROM ("
    + _current_sql("table_name = 'campus:student'") + ")"
)

CELLS_SCAN_COLUMN_SQL = (
    "SELECT rowkey, value, version FROM ("
    + _current_sql("table_name = 'campus:student' AND family = 'info' AND qualifier = 'student_id'") + ")"
)

CELLS_SCAN_RANGE_SQL = (
    "SELECT rowkey, family, qualifier, value, version FROM ("
    + _current_sql("table_name = 'campus:student' AND rowkey >= '1' AND rowkey < '2'") + ")"
)

CELLS_SCAN_SELECT_SQL = (
    "SELECT rowkey, family, qualifier, value, version FROM ("
    + _current_sql("table_name = 'campus:student' AND rowkey < 'S000000100' AND "
                   "(family = 'score' OR (family = 'info' AND qualifier = 'student_id'))") + ")"
)

CELLS_GET_ROW_SQL = (
    "SELECT rowkey, family, qualifier, value, version FROM ("
    + _current_sql("table_name = 'metrics:device' AND rowkey IN ('device#000000', 'device#000000007', 'device#missing')")
    + ")"
)

CELLS_GET_FAMILY_SQL = (
    "SELECT qualifier, value, version FROM ("
    + _current_sql("table_name = 'campus:student' AND rowkey = 'S000000001' AND family = 'score'") + ")"
)

CELLS_GET_CELL_SQL = (
    "SELECT value, version FROM ("
    + _current_sql("table_name = 'campus:student' AND rowkey = 'S000000001' AND family = 'score' "
                   "AND qualifier = 'programming'") + ")"
)

CELLS_COUNT_ROWS_SQL = """
SELECT t.table_name, coalesce(c.n, 0)::BIGINT AS row_count
FROM (SELECT DISTINCT table_name FROM cell_families) t
LEFT JOIN (SELECT table_name, count(DISTINCT rowkey) AS n FROM wide_cells GROUP BY table_name) c USING (table_name)
"""

CELLS_DELETE_ROWS_SQL = (
    "SELECT rowkey, family, qualifier, value, version FROM ("
    + _current_sql("table_name = 'campus:student' AND rowkey NOT IN ('S000000000', 'S000000001', '105')") + ")"
)

CELLS_DELETE_CELL_SQL = (
    "SELECT rowkey, family, qualifier, value, version FROM ("
    + _current_sql("table_name = 'campus:student' AND NOT (rowkey = 'S000000001' AND family = 'score' "
                   "AND qualifier = 'programming')") + ")"
)

_VALIDATED_SQL = """
SELECT m.*, CASE
  WHEN op NOT IN ('put', 'delete_cell', 'delete_row') THEN 'unknown_op'
  WHEN table_name NOT IN (SELECT table_name FROM cell_families) THEN 'undeclared_table'
  WHEN op IN ('put', 'delete_cell') AND NOT EXISTS (
       SELECT 1 FROM cell_families f WHERE f.table_name = m.table_name AND f.family = m.family)
       THEN 'undeclared_family'
  WHEN op IN ('put', 'delete_cell') AND qualifier IS NULL THEN 'missing_qualifier'
  WHEN op = 'put' AND value IS NULL THEN 'missing_value' END AS reason
FROM (SELECT DISTINCT * FROM cell_mutations) m
"""

CELL_MUTATION_VALIDATION_SQL = f"SELECT change_id, reason FROM ({_VALIDATED_SQL}) WHERE reason IS NOT NULL"


def _applied_sql(as_of: int) -> str:
    return f"""
WITH v AS ({_VALIDATED_SQL}),
ok AS (SELECT * FROM v WHERE reason IS NULL AND version <= {as_of}),
puts AS (SELECT table_name, rowkey, family, qualifier, value, version FROM wide_cells WHERE version <= {as_of}
         UNION ALL
         SELECT table_name, rowkey, family, qualifier, value, version FROM ok WHERE op = 'put'),
cdel AS (SELECT table_name, rowkey, family, qualifier, max(version) AS dv FROM ok
         WHERE op = 'delete_cell' GROUP BY table_name, rowkey, family, qualifier),
rdel AS (SELECT table_name, rowkey, max(version) AS rv FROM ok WHERE op = 'delete_row' GROUP BY table_name, rowkey),
vis AS (SELECT p.* FROM puts p
        LEFT JOIN cdel c ON c.table_name = p.table_name AND c.rowkey = p.rowkey
                        AND c.family = p.family AND c.qualifier = p.qualifier
        LEFT JOIN rdel r ON r.table_name = p.table_name AND r.rowkey = p.rowkey
        WHERE (c.dv IS NULL OR p.version > c.dv) AND (r.rv IS NULL OR p.version > r.rv))
SELECT table_name, rowkey, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, rowkey, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn FROM vis) WHERE rn = 1
"""


CELLS_APPLY_CHANGES_SQL = _applied_sql(9223372036854775807)
CELLS_SNAPSHOT_AS_OF_SQL = _applied_sql(SNAPSHOT_VERSION)

CELLS_CHANGE_REPORT_SQL = f"""
SELECT table_name, rowkey, family, qualifier,
       CASE WHEN b.version IS NULL THEN 'added' WHEN a.version IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.value AS old_value, a.value AS new_value
FROM ({_current_sql()}) b FULL JOIN ({CELLS_APPLY_CHANGES_SQL}) a USING (table_name, rowkey, family, qualifier)
WHERE b.value IS DISTINCT FROM a.value
"""

CELLS_PUT_SQL = f"""
SELECT table_name, rowkey, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, rowkey, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn FROM (
    SELECT table_name, rowkey, family, qualifier, value, version FROM wide_cells
    UNION ALL
    SELECT table_name, rowkey, family, qualifier, value, version FROM ({_VALIDATED_SQL})
    WHERE reason IS NULL AND op = 'put')) WHERE rn = 1
"""

CELLS_WIDE_ROWS_SQL = f"""
SELECT table_name, rowkey, map_from_entries(list({{'k': family || ':' || qualifier, 'v': value}})) AS cells,
       count(*)::INTEGER AS cell_count
FROM ({_current_sql()}) GROUP BY table_name, rowkey
"""

CUSTOMER_TO_CELLS_SQL = """
SELECT 'crm:customer' AS table_name, c_custkey::VARCHAR AS rowkey, family, qualifier, value, 0::BIGINT AS version FROM (
  SELECT c_custkey, 'info' AS family, 'name' AS qualifier, c_name AS value FROM customer
  UNION ALL SELECT c_custkey, 'info', 'segment', c_mktsegment FROM customer
  UNION ALL SELECT c_custkey, 'account', 'nation', c_nationkey::VARCHAR FROM customer
  UNION ALL SELECT c_custkey, 'account', 'balance', round(c_acctbal * 100)::BIGINT::VARCHAR FROM customer
            WHERE c_acctbal > 0)
WHERE value IS NOT NULL
"""

CELLS_TRUNCATE_SQL = """
SELECT t.table_name, t.families::INTEGER AS families,
       CASE WHEN t.table_name = 'campus:course' THEN 0 ELSE coalesce(c.n, 0) END::BIGINT AS cells
FROM (SELECT table_name, count(DISTINCT family) AS families FROM cell_families GROUP BY table_name) t
LEFT JOIN (SELECT table_name, count(DISTINCT (rowkey, family, qualifier)) AS n FROM wide_cells GROUP BY table_name) c
USING (table_name)
"""

CELLS_ALTER_FAMILIES_SQL = """
SELECT f.family, coalesce(c.n, 0)::BIGINT AS cells
FROM (SELECT family FROM cell_families WHERE table_name = 'campus:student' AND family <> 'score'
      UNION SELECT 'extra') f
LEFT JOIN (SELECT family, count(DISTINCT (rowkey, qualifier)) AS n FROM wide_cells
           WHERE table_name = 'campus:student' GROUP BY family) c USING (family)
"""

TABLE_LIFECYCLE_SQL = """
SELECT table_name, split_part(table_name, ':', 1) AS namespace, list(DISTINCT family ORDER BY family) AS families,
       max(max_versions)::INTEGER AS max_versions
FROM cell_families WHERE table_name <> 'sandbox:tmp' GROUP BY table_name
"""

NAMESPACE_LIFECYCLE_SQL = """
SELECT split_part(table_name, ':', 1) AS namespace, count(DISTINCT table_name)::BIGINT AS tables
FROM cell_families WHERE split_part(table_name, ':', 1) <> 'sandbox' GROUP BY 1
"""
