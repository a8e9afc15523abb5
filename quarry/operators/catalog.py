"""Wide-column tables as Spark catalog tables.

A wide-column name ``namespace:table`` maps to the Spark table
``<prefix>_<namespace>.<table>``: a managed Parquet table partitioned by
``family`` with columns rowkey, qualifier, value, version. Declared families
and their version limits are kept as table properties. Namespaces are Spark
databases whose location lies in the shared working folder.

The prefix keeps the names of one set of tables apart from another in the same
session (for instance two runs of the same job); callers see only the
``namespace:table`` names.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cells import CELL_COLUMNS
from quarry.session import new_output_dir

_FAMILIES_PROP = "quarry.families"
_VERSIONS_PROP = "quarry.max_versions"


class CellTables:
    """Create, describe, load and drop wide-column tables in the Spark catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str | None = None):
        self.spark = spark
        self.root = root or new_output_dir(spark, "cell-tables")
        self.prefix = prefix or f"cells_{uuid.uuid4().hex[:10]}"

    # -- names ------------------------------------------------------------
    def database(self, namespace: str) -> str:
        return f"{self.prefix}_{namespace}"

    def ident(self, table_name: str) -> str:
        namespace, table = table_name.split(":", 1)
        return f"`{self.database(namespace)}`.`{table}`"

    # -- namespaces -------------------------------------------------------
    def create_namespace(self, namespace: str) -> None:
        """Create a namespace; fails when it already exists."""
        self.spark.sql(
            f"CREATE NAMESPACE `{self.database(namespace)}` LOCATION '{self.root}/{namespace}'"
        )

    def list_namespaces(self) -> list[str]:
        head = f"{self.prefix}_"
        names = [r[0] for r in self.spark.sql("SHOW NAMESPACES").collect()]
        return sorted(n[len(head):] for n in names if n.startswith(head))

    def drop_namespace(self, namespace: str) -> None:
        """Drop an empty namespace; fails (changing nothing) when it holds a table."""
        self.spark.sql(f"DROP NAMESPACE `{self.database(namespace)}` RESTRICT")

    # -- tables -----------------------------------------------------------
    def create_table(self, table_name: str, families: Mapping[str, int]) -> None:
        """Create a table with its declared families; a no-op when it exists."""
        fams = sorted(families)
        versions = ",".join(str(int(families[f])) for f in fams)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.ident(table_name)} "
            "(rowkey STRING, qualifier STRING, value STRING, version BIGINT, family STRING) "
            "USING parquet PARTITIONED BY (family) "
            f"TBLPROPERTIES ('{_FAMILIES_PROP}' = '{','.join(fams)}', '{_VERSIONS_PROP}' = '{versions}')"
        )

    def table_exists(self, table_name: str) -> bool:
        namespace, table = table_name.split(":", 1)
        return self.spark.catalog.tableExists(f"`{self.database(namespace)}`.`{table}`")

    def list_tables(self, namespace: str | None = None) -> list[str]:
        spaces = [namespace] if namespace else self.list_namespaces()
        out = []
        for ns in spaces:
            for t in self.spark.catalog.listTables(self.database(ns)):
                out.append(f"{ns}:{t.name}")
        return sorted(out)

    def describe(self, table_name: str) -> dict[str, int]:
        """Declared families of a table and their version limits."""
        props = {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.ident(table_name)}").collect()}
        fams = [f for f in props.get(_FAMILIES_PROP, "").split(",") if f]
        versions = [int(v) for v in props.get(_VERSIONS_PROP, "").split(",") if v]
        return dict(zip(fams, versions))

    def _set_families(self, table_name: str, families: Mapping[str, int]) -> None:
        fams = sorted(families)
        self.spark.sql(
            f"ALTER TABLE {self.ident(table_name)} SET TBLPROPERTIES ("
            f"'{_FAMILIES_PROP}' = '{','.join(fams)}', "
            f"'{_VERSIONS_PROP}' = '{','.join(str(int(families[f])) for f in fams)}')"
        )

    def add_family(self, table_name: str, family: str, max_versions: int = 1) -> None:
        families = self.describe(table_name)
        families[family] = max_versions
        self._set_families(table_name, families)

    def drop_family(self, table_name: str, family: str) -> None:
        """Remove a family from the declaration and delete its stored cells."""
        self.spark.sql(f"ALTER TABLE {self.ident(table_name)} DROP IF EXISTS PARTITION (family = '{family}')")
        families = self.describe(table_name)
        families.pop(family, None)
        self._set_families(table_name, families)

    def truncate(self, table_name: str) -> None:
        """Remove every cell and keep the table with its families."""
        self.spark.sql(f"TRUNCATE TABLE {self.ident(table_name)}")

    def drop_table(self, table_name: str) -> None:
        self.spark.sql(f"DROP TABLE {self.ident(table_name)}")

    # -- data -------------------------------------------------------------
    def write_cells(self, table_name: str, cells: DataFrame) -> None:
        """Append cells (any table_name column is ignored) to a table.

        Cells of a family the table does not declare make the write fail, as a
        put to an undeclared family does.
        """
        declared = list(self.describe(table_name))
        outside = ~F.col("family").isin(declared) if declared else F.lit(True)
        if cells.where(outside).limit(1).count():
            raise AnalysisException(f"cells of undeclared families for {table_name}")
        cells.select("rowkey", "qualifier", "value", "version", "family").write.insertInto(
            self.ident(table_name).replace("`", "")
        )

    def read(self, table_name: str) -> DataFrame:
        """The stored cells of a table with its ``table_name``."""
        return self.spark.table(self.ident(table_name)).select(
            F.lit(table_name).alias("table_name"), *[c for c in CELL_COLUMNS if c != "table_name"]
        )


def declared_families(families: DataFrame) -> dict[str, dict[str, int]]:
    """``{table_name: {family: max_versions}}`` from a declared-families table.

    The table is schema metadata (tables times families), so it is collected.
    """
    out: dict[str, dict[str, int]] = {}
    for r in families.select("table_name", "family", "max_versions").distinct().collect():
        out.setdefault(r["table_name"], {})[r["family"]] = int(r["max_versions"])
    return out
