"""Id-to-name registry jobs over ``name_writes`` (seq, id, name) and
``name_probes`` (probe_id, id, probed_at), and the key/value text sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.lookup import latest_names, lookup_names
from quarry.plans.common import output_dir
from quarry.sources.tables import read_table
from quarry.sources.text import key_value_line, read_lines


def lookup_latest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last name written for every id, with the number of writes."""
    return latest_names(read_table(spark, data_dir, "name_writes"))


def name_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer per probe: the last-written name for its id, or null."""
    return lookup_names(read_table(spark, data_dir, "name_probes"), read_table(spark, data_dir, "name_writes"))


def write_key_values(pairs: DataFrame, path: str, key: str = "key", value: str = "value") -> str:
    """Write ``key<TAB>value`` lines (the key alone for a null value) as plain
    text into ``path``, which must not exist yet."""
    pairs.select(key_value_line(F.col(key), F.col(value)).alias("value")).write.mode("errorifexists").text(path)
    return path


def text_sink_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write every registry write as an ``id<TAB>name`` line and read the lines back."""
    writes = read_table(spark, data_dir, "name_writes")
    pairs = writes.select(F.col("id").cast("string").alias("key"), F.col("name").alias("value"))
    path = write_key_values(pairs, output_dir(spark, "key-value-text", output))
    return read_lines(spark, path)


# The same results stated in SQL (DuckDB dialect); the tests compare the jobs with them.

_LAST_WRITE_SQL = """
SELECT id, name, writes FROM (
  SELECT id, name, count(*) OVER (PARTITION BY id) AS writes,
         row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM name_writes) WHERE rn = 1
"""

LOOKUP_LATEST_NAMES_SQL = f"SELECT id, name, writes::BIGINT AS writes FROM ({_LAST_WRITE_SQL})"

NAME_LOOKUP_SQL = f"""
SELECT p.probe_id, p.id, l.name FROM name_probes p
LEFT JOIN ({_LAST_WRITE_SQL}) l ON p.id = l.id
"""

TEXT_SINK_ROUNDTRIP_SQL = """
SELECT CASE WHEN name IS NULL THEN id::VARCHAR ELSE id::VARCHAR || chr(9) || name END AS line FROM name_writes
"""
