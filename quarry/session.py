"""Session construction and the shared working folder.

Jobs that write intermediate or final outputs put them under the folder named by
``spark.checkpoint.dir``: on a cluster that is a shared file system visible to
every executor, so outputs and checkpoints survive the loss of an executor.
When the setting is absent and Spark runs in local mode (tests, notebooks), a
fresh local folder is created and recorded in the session instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each task holds a batch several times, in the executor and in its Python worker.
BATCH_BYTES = "4m"

# Settings every job relies on: adaptive execution re-plans joins and skewed
# partitions from runtime sizes; ANSI mode makes bad casts fail loudly unless a
# try_ function is used on purpose.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen sequence numbers, per-key totals) can outgrow memory;
    # RocksDB keeps it on local disk and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a private temporary folder; a cluster session without it is an
    error, because a machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
        )
    local = tempfile.mkdtemp(prefix="quarry-work-")
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that does not exist yet."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes under the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = os.path.join(work_dir(spark), "rdd-checkpoints")
    sc.setCheckpointDir(target)
    return target


def reliable_checkpoint(df):
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    The result keeps the partitioning and ordering of ``df``; every later use
    reads the same rows in the same partitions, even after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs with Python steps (``mapInPandas``, ``applyInPandasWithState``) run
    functions of this package on executors. The package is zipped into the
    shared folder and registered with ``addPyFile``, which copies it to every
    executor, present and future.

    Unless the session sets ``spark.sql.execution.arrow.maxBytesPerBatch`` itself, it
    is set to a few MB, so that batches of whole texts stay small.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import zipfile

    from pyarrow import fs as pafs

    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{work_dir(spark)}/pyfiles-{uuid.uuid4().hex[:12]}/quarry.zip"
    filesystem, path = pafs.FileSystem.from_uri(target) if "://" in target else (pafs.LocalFileSystem(), target)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
