"""Sparse wide-column tables stored one row per cell.

A cell is (table_name, rowkey, family, qualifier) with a ``value`` and a
``version`` stamp. Several stored versions of one cell may exist; the current
one is the highest version, ties to the larger value in code-point order, and
exact copies count once. Row keys compare as strings, so ``"10"`` sorts before
``"2"``.

Every operator here is a DataFrame function: filters on the key columns are
applied before the per-cell aggregation and so reach the Parquet scan, and the
per-cell aggregation has a partial step in every map task, so a very wide row
is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["table_name", "rowkey", "family", "qualifier"]
ROW_KEY = ["table_name", "rowkey"]
CELL_COLUMNS = [*CELL_KEY, "value", "version"]
OPS = ["put", "delete_cell", "delete_row"]


def current_cells(cells: DataFrame, key: Sequence[str] = CELL_KEY) -> DataFrame:
    """The current version of every cell: ``key`` columns, ``value``, ``version``."""
    top = cells.groupBy(*key).agg(F.max(F.struct("version", "value")).alias("_top"))
    return top.select(*key, F.col("_top.value").alias("value"), F.col("_top.version").alias("version"))


def _table(cells: DataFrame, table_name: str) -> DataFrame:
    return cells.where(F.col("table_name") == table_name)


def _row_cells(current: DataFrame) -> DataFrame:
    return current.select("rowkey", "family", "qualifier", "value", "version")


def scan(cells: DataFrame, table_name: str) -> DataFrame:
    """Every current cell of a table, ordered by rowkey, family, qualifier."""
    return _row_cells(current_cells(_table(cells, table_name))).orderBy("rowkey", "family", "qualifier")


def scan_column(cells: DataFrame, table_name: str, family: str, qualifier: str) -> DataFrame:
    """``rowkey``, ``value``, ``version`` of the rows holding the column; others are omitted."""
    sel = _table(cells, table_name).where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return current_cells(sel).select("rowkey", "value", "version")


def _key_range(start: str | None, stop: str | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("rowkey") >= start)
    if stop is not None:
        cond = cond & (F.col("rowkey") < stop)
    return cond


def scan_range(cells: DataFrame, table_name: str, start: str | None, stop: str | None) -> DataFrame:
    """Current cells of rows with ``start <= rowkey < stop`` (either bound may be open), in key order."""
    sel = _table(cells, table_name).where(_key_range(start, stop))
    return _row_cells(current_cells(sel)).orderBy("rowkey", "family", "qualifier")


def scan_select(
    cells: DataFrame,
    table_name: str,
    families: Sequence[str] = (),
    columns: Sequence[tuple[str, str]] = (),
    start: str | None = None,
    stop: str | None = None,
) -> DataFrame:
    """Current cells of whole ``families`` and single ``columns`` (family, qualifier)
    within an optional key range."""
    pick = F.col("family").isin(list(families)) if families else F.lit(False)
    for fam, qual in columns:
        pick = pick | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    sel = _table(cells, table_name).where(pick & _key_range(start, stop))
    return _row_cells(current_cells(sel)).orderBy("rowkey", "family", "qualifier")


def get_rows(cells: DataFrame, table_name: str, rowkeys: Sequence[str] | DataFrame) -> DataFrame:
    """All current cells of the given row keys; a key without cells gives nothing.

    A short list becomes an ``IN`` filter pushed to the scan; a DataFrame of
    keys (column ``rowkey``) becomes a semi join.
    """
    sel = _table(cells, table_name)
    if isinstance(rowkeys, DataFrame):
        sel = sel.join(rowkeys.select("rowkey").distinct(), "rowkey", "left_semi")
    else:
        sel = sel.where(F.col("rowkey").isin(list(rowkeys)))
    return _row_cells(current_cells(sel))


def get_family(cells: DataFrame, table_name: str, rowkey: str, family: str) -> DataFrame:
    """``qualifier``, ``value``, ``version`` of one family of one row."""
    sel = _table(cells, table_name).where((F.col("rowkey") == rowkey) & (F.col("family") == family))
    return current_cells(sel).select("qualifier", "value", "version")


def get_cell(cells: DataFrame, table_name: str, rowkey: str, family: str, qualifier: str) -> DataFrame:
    """``value``, ``version`` of one cell; no row when it does not exist."""
    sel = _table(cells, table_name).where(
        (F.col("rowkey") == rowkey) & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    )
    return current_cells(sel).select("value", "version")


def declared_tables(families: DataFrame) -> DataFrame:
    """Distinct ``table_name`` of a declared-families table."""
    return families.select("table_name").distinct()


def count_rows(cells: DataFrame, families: DataFrame) -> DataFrame:
    """``table_name``, ``row_count``: distinct row keys per declared table (0 without cells)."""
    counts = cells.groupBy("table_name").agg(F.count_distinct("rowkey").alias("row_count"))
    return (
        declared_tables(families)
        .join(counts, "table_name", "left")
        .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    )


def approx_count_rows(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``table_name``, ``rows``: HyperLogLog++ estimate of distinct row keys per table."""
    return cells.groupBy("table_name").agg(
        F.approx_count_distinct("rowkey", rsd).cast("double").alias("rows")
    )


def delete_rows(cells: DataFrame, table_name: str, rowkeys: Sequence[str] | DataFrame) -> DataFrame:
    """Current cells of a table without the given rows (all families and versions)."""
    sel = _table(cells, table_name)
    if isinstance(rowkeys, DataFrame):
        sel = sel.join(rowkeys.select("rowkey").distinct(), "rowkey", "left_anti")
    else:
        sel = sel.where(~F.col("rowkey").isin(list(rowkeys)))
    return _row_cells(current_cells(sel))


def delete_cell(cells: DataFrame, table_name: str, rowkey: str, family: str, qualifier: str) -> DataFrame:
    """Current cells of a table without one cell (all its versions)."""
    target = (F.col("rowkey") == rowkey) & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return _row_cells(current_cells(_table(cells, table_name).where(~target)))


def wide_rows(cells: DataFrame) -> DataFrame:
    """One record per (table_name, rowkey): ``cells`` maps 'family:qualifier' to the
    current value; ``cell_count`` is the number of entries."""
    current = current_cells(cells)
    entries = F.struct(F.concat(F.col("family"), F.lit(":"), F.col("qualifier")).alias("k"), F.col("value").alias("v"))
    return (
        current.groupBy(*ROW_KEY)
        .agg(F.map_from_entries(F.collect_list(entries)).alias("cells"))
        .withColumn("cell_count", F.size("cells").cast("int"))
    )


# ---------------------------------------------------------------------------
# Change log: puts and deletes


def dedupe_changes(mutations: DataFrame) -> DataFrame:
    """One record per ``change_id`` (redelivered copies are identical)."""
    return mutations.dropDuplicates(["change_id"])


def validate_changes(mutations: DataFrame, families: DataFrame) -> DataFrame:
    """Every change with ``reason`` = the first rule it breaks, null when valid.

    Rules in order: ``unknown_op`` (op must be exactly put, delete_cell or
    delete_row), ``undeclared_table``, ``undeclared_family`` (put and
    delete_cell), ``missing_qualifier`` (put and delete_cell),
    ``missing_value`` (put).
    """
    fams = families.select("table_name", "family").distinct().withColumn("_fam_ok", F.lit(True))
    tabs = declared_tables(families).withColumn("_tab_ok", F.lit(True))
    joined = mutations.join(tabs, "table_name", "left").join(fams, ["table_name", "family"], "left")
    op = F.col("op")
    cell_op = op.isin("put", "delete_cell")
    reason = (
        F.when(~op.isin(*OPS), F.lit("unknown_op"))
        .when(F.col("_tab_ok").isNull(), F.lit("undeclared_table"))
        .when(cell_op & F.col("_fam_ok").isNull(), F.lit("undeclared_family"))
        .when(cell_op & F.col("qualifier").isNull(), F.lit("missing_qualifier"))
        .when((op == "put") & F.col("value").isNull(), F.lit("missing_value"))
    )
    return joined.withColumn("reason", reason).drop("_tab_ok", "_fam_ok")


def change_rejects(mutations: DataFrame, families: DataFrame) -> DataFrame:
    """``change_id``, ``reason`` of every change that cannot be applied."""
    checked = validate_changes(mutations, families)
    return dedupe_changes(checked.where(F.col("reason").isNotNull())).select("change_id", "reason")


def valid_changes(mutations: DataFrame, families: DataFrame) -> DataFrame:
    """The changes that can be applied. Redelivered copies stay: what follows takes maxima."""
    checked = validate_changes(mutations, families)
    return checked.where(F.col("reason").isNull()).drop("reason")


def put_cells(cells: DataFrame, mutations: DataFrame, families: DataFrame) -> DataFrame:
    """Bulk upsert: stored cells plus the valid put changes, one current version per cell."""
    puts = valid_changes(mutations, families).where(F.col("op") == "put").select(*CELL_COLUMNS)
    return current_cells(cells.select(*CELL_COLUMNS).unionByName(puts))


def cell_state(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Per cell: the highest put ``_put`` = struct(version, value) and the highest
    cell delete version ``_del``. Both are maxima, so merging states of any
    split of the input (or the same input twice) gives the same state."""
    stored = cells.select(*CELL_KEY, F.struct("version", "value").alias("_put"), F.lit(None).cast("bigint").alias("_del"))
    op = F.col("op")
    changed = changes.where(op.isin("put", "delete_cell")).select(
        *CELL_KEY,
        F.when(op == "put", F.struct("version", "value")).alias("_put"),
        F.when(op == "delete_cell", F.col("version")).alias("_del"),
    )
    return merge_cell_state(stored.unionByName(changed))


def merge_cell_state(states: DataFrame) -> DataFrame:
    return states.groupBy(*CELL_KEY).agg(F.max("_put").alias("_put"), F.max("_del").alias("_del"))


def row_deletes(changes: DataFrame) -> DataFrame:
    """Per row: the highest ``delete_row`` version ``_rdel``."""
    return merge_row_deletes(
        changes.where(F.col("op") == "delete_row").select(*ROW_KEY, F.col("version").alias("_rdel"))
    )


def merge_row_deletes(row_dels: DataFrame) -> DataFrame:
    return row_dels.groupBy(*ROW_KEY).agg(F.max("_rdel").alias("_rdel"))


def visible_cells(state: DataFrame, row_dels: DataFrame) -> DataFrame:
    """Cells whose highest put is newer than every delete covering it.

    If the highest put is hidden, every older put is hidden too, so looking at
    the highest put alone is exact. Row deletes are applied with an anti join
    on the row key; adaptive execution broadcasts the delete side when it is
    small and splits the hot rows of the cell side when it is not.
    """
    alive = state.where(
        F.col("_put").isNotNull() & (F.col("_del").isNull() | (F.col("_put.version") > F.col("_del")))
    ).select(*CELL_KEY, F.col("_put.value").alias("value"), F.col("_put.version").alias("version"))
    r = row_dels.alias("r")
    cond = (
        (alive["table_name"] == F.col("r.table_name"))
        & (alive["rowkey"] == F.col("r.rowkey"))
        & (alive["version"] <= F.col("r._rdel"))
    )
    return alive.join(r, cond, "left_anti")


def apply_changes(
    cells: DataFrame, mutations: DataFrame, families: DataFrame, as_of: int | None = None
) -> DataFrame:
    """The current cells after applying the valid changes to the stored cells.

    With ``as_of``, only stored cells and changes with version at most ``as_of``
    are used: the table as it stood at that version stamp.
    """
    changes = valid_changes(mutations, families)
    stored = cells.select(*CELL_COLUMNS)
    if as_of is not None:
        changes = changes.where(F.col("version") <= as_of)
        stored = stored.where(F.col("version") <= as_of)
    return visible_cells(cell_state(stored, changes), row_deletes(changes))


def change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the cells of one state into those of another.

    One row per cell that only one side has or whose value differs: its key, ``change`` (``added``, ``changed`` or ``removed``),
    ``old_value`` and ``new_value``. Both sides have one row per cell.
    """
    sides = [side.select(*CELL_KEY, F.struct("value").alias(name)) for side, name in ((before, "old"), (after, "new"))]
    both = sides[0].join(sides[1], list(CELL_KEY), "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *CELL_KEY, change.alias("change"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value")
    )


def apply_report(before: DataFrame, report: DataFrame) -> DataFrame:
    """Keys and values of the cells that ``before`` becomes by a ``change_report``."""
    kept = before.join(report, list(CELL_KEY), "left_anti").select(*CELL_KEY, "value")
    return kept.unionByName(report.where("change <> 'removed'").select(*CELL_KEY, F.col("new_value").alias("value")))


# ---------------------------------------------------------------------------
# Wide records to cells


def customer_cells(customer: DataFrame, table_name: str = "crm:customer") -> DataFrame:
    """Cells of customer records: info:name, info:segment, account:nation and
    account:balance (whole cents, rounded half away from zero, only when the
    balance is above zero). A null attribute gives no cell."""
    cents = F.round(F.col("c_acctbal") * 100, 0).cast("bigint").cast("string")
    def attr(family: str, qualifier: str, value: Column) -> Column:
        return F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), value.alias("value"))

    attrs = F.array(
        attr("info", "name", F.col("c_name")),
        attr("info", "segment", F.col("c_mktsegment")),
        attr("account", "nation", F.col("c_nationkey").cast("string")),
        attr("account", "balance", F.when(F.col("c_acctbal") > 0, cents)),
    )
    exploded = customer.select(F.col("c_custkey").cast("string").alias("rowkey"), F.inline(attrs))
    return exploded.where(F.col("value").isNotNull()).select(
        F.lit(table_name).alias("table_name"), "rowkey", "family", "qualifier", "value",
        F.lit(0).cast("bigint").alias("version"),
    )
