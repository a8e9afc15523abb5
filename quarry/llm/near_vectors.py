"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are normalised and projected on random directions; the quantised projections
make one bucket key per table. Vectors that share a bucket of any table are compared by
their exact cosine. With the default parameters a pair at cosine 0.98 shares a bucket
with probability 0.998, closer pairs more often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected
from quarry.llm.hashing import mix
from quarry.plans.common import materialize
from quarry.session import ship_package
from quarry.sources.tables import read_table

TABLES = 34
PROJECTIONS = 12
# Width of a quantisation step, against a distance of 0.2 at cosine 0.98.
STEP = 1.2
# Buckets with more vectors are compared block by block, each pair of blocks in its own group.
BLOCK = 512


_HASHED = "label string, embedding array<float>, id long, copies long, keys array<long>"


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def bucket_keys(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """One 64-bit bucket key per vector and table."""
    size = vectors.shape[1]
    rng = np.random.default_rng([seed, size])
    directions = rng.standard_normal((size, TABLES * PROJECTIONS))
    cells = np.floor((vectors @ directions) / STEP + rng.random(TABLES * PROJECTIONS)).astype(np.int64)
    cells = cells.astype(np.uint64).reshape(len(vectors), TABLES, PROJECTIONS)
    keys = np.full(cells.shape[:2], size, dtype=np.uint64)
    for i in range(PROJECTIONS):
        keys = mix(keys + cells[:, :, i])
    return keys.astype(np.int64)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(x) for x in batch.column("embedding")], dtype=np.int64)
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            keys = bucket_keys(_matrix(part.column("embedding")))
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, TABLES, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "keys"])


def _links(least: float):
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        side, table = group["block"].to_numpy(), int(group["table"][0].as_py())
        vectors = _matrix(group["embedding"].chunk(0))
        keys = group["keys"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        near = vectors @ vectors.T >= least
        np.fill_diagonal(near, False)
        if (side != side[0]).any():
            near &= side[:, None] != side
        # A pair that met in an earlier table was counted there.
        a, b = np.nonzero(near)
        first = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
        links = np.bincount(a[first], weights=copies[b[first]], minlength=len(ids)).astype(np.int64)
        root = np.arange(len(ids))
        for start in range(len(ids)):
            if root[start] == start and near[start].any():
                reached, size = near[start].copy(), -1
                reached[start] = True
                while size != (size := int(reached.sum())):
                    reached |= near[reached].any(axis=0)
                root[reached] = start
        keep = near.any(axis=1)
        return pa.table({"id": ids[keep], "links": links[keep], "root": ids[root[keep]]})

    return compare


def near_vectors(
    embeddings: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least ``least``.

    One row per row of ``embeddings``: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (whether that is the row's own id).

    Rows with a null label, and vectors that are null, empty, zero, or hold null or non-finite
    components, link with nothing; so do vectors of different length. Equal vectors are
    compared once and counted as often as they occur. An empty table gives an empty
    result; further columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = embeddings.select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<float>").alias("embedding")
    )
    usable = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0)
    )
    valid = rows.where(usable).withColumn("label", F.col("label").cast("string"))
    distinct = valid.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    hashed = materialize(distinct.mapInArrow(_hash, _HASHED), "vectors")

    buckets = hashed.select("id", "label", F.posexplode("keys").alias("table", "bucket"))
    shared = buckets.groupBy("label", "table", "bucket").agg(F.count("id").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (
        buckets.join(materialize(shared, "buckets"), ["label", "table", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", "label", "table", "bucket", "block", F.sort_array(F.array("block", "other")).alias("pair"))
    )
    compared = (
        members.join(hashed.select("id", "copies", "embedding", "keys"), "id")
        .groupBy("label", "table", "bucket", "pair")
        .applyInArrow(_links(least), "id long, links long, root long")
    )
    found = materialize(compared, "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    per_vector = (
        hashed.select("label", "embedding", "id", "copies")
        .join(links, "id", "left")
        .join(connected(found, "id", "root"), F.col("id") == F.col("node"), "left")
        .select(
            "label",
            "embedding",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = valid.join(materialize(per_vector, "vector-components"), ["label", "embedding"])
    single = rows.where(~F.coalesce(usable, F.lit(False)))
    return linked.select("id", "n_links", "component_id").unionByName(
        single.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    ).select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embedding table."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
