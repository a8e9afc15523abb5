"""File trees: listing, parallel copy, small-file merging and copy checks.

All file-system work runs on executors inside ``mapInPandas`` / ``applyInPandas``
tasks through ``pyarrow.fs``, which resolves local paths and URIs (HDFS, S3,
...) alike. The driver only coordinates: it never reads file contents.

Unlike Spark's file readers, the listing here includes names starting with
``_`` or ``.`` and empty files, so nothing is silently left out of a copy.
"""

from __future__ import annotations

import codecs
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import running_total_within_groups
from quarry.plans.common import materialize
from quarry.session import ship_package

CHUNK = 8 * 1024 * 1024
ENTRY_SCHEMA = "path string, is_dir boolean, length long"
MANIFEST_SCHEMA = "path string, rel_path string, name string, length long"
# What one task handles: so many bytes of file content, or so many files or folders.
TASK_BYTES = 256 * 1024 * 1024
TASK_ENTRIES = 100


def filesystem(path: str):
    """(pyarrow FileSystem, path inside it) for a local path or a URI.

    Only scheme and authority are read as a URI. The rest is a plain path, in which
    spaces, ``%``, ``+`` and any other character stand for themselves.
    """
    from pyarrow import fs as pafs

    uri = re.match(r"(?s)([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)\Z", path)
    if uri is None:
        return pafs.LocalFileSystem(), path
    scheme, authority, inner = uri.groups()
    if scheme == "file":
        return pafs.LocalFileSystem(), inner
    found, base = pafs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return found, base.rstrip("/") + inner


def spread_files(files: DataFrame, *keys: str, length: str | None = None) -> DataFrame:
    """Deal rows that stand for files or folders out to tasks, together by ``keys``.

    The number of tasks follows the bytes of the files, in column ``length``, and the number of
    rows. Spark itself would size tasks by the bytes of the path strings. An explicit
    number also keeps adaptive execution from merging the tasks again.
    """
    total = F.sum(length) if length else F.lit(0)
    rows, size = files.agg(F.count(F.lit(1)), F.coalesce(total, F.lit(0))).first()
    return files.repartition(max(1, -(-rows // TASK_ENTRIES), -(-size // TASK_BYTES)), *keys)


def _list_dirs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """List the direct entries of each folder in the ``dir`` column."""
    from pyarrow import fs as pafs

    for batch in batches:
        paths, dirs, lengths = [], [], []
        for d in batch["dir"]:
            fsys, inner = filesystem(d)
            prefix = d[: len(d) - len(inner)] if d.endswith(inner) else ""
            for info in fsys.get_file_info(pafs.FileSelector(inner, recursive=False)):
                paths.append(prefix + info.path)
                dirs.append(info.type == pafs.FileType.Directory)
                lengths.append(info.size if info.type == pafs.FileType.File else None)
        yield pd.DataFrame({"path": paths, "is_dir": dirs, "length": pd.array(lengths, dtype="Int64")})


def list_entries(spark: SparkSession, folders: DataFrame) -> DataFrame:
    """Direct entries (path, is_dir, length) of every folder in column ``dir``."""
    ship_package(spark)
    return folders.select("dir").mapInPandas(_list_dirs, ENTRY_SCHEMA)


def _as_manifest(entries: DataFrame, root: str) -> DataFrame:
    root = root.rstrip("/")
    return entries.where(~F.col("is_dir")).select(
        "path",
        F.expr(f"substring(path, {len(root) + 2})").alias("rel_path"),
        F.substring_index("path", "/", -1).alias("name"),
        F.col("length"),
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly inside ``folder``: ``path``, ``name``, ``length`` (no subfolders)."""
    folder = folder.rstrip("/")
    entries = list_entries(spark, spark.createDataFrame([(folder,)], "dir string"))
    return _as_manifest(entries, folder).select("path", "name", "length")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, however deep: ``path``, ``rel_path``, ``name``, ``length``.

    The tree is listed one level at a time until a level has no folders. Each level's
    folders are spread over tasks and listed in parallel, and its entries are written to
    the shared folder so the next level starts from stored rows.
    """
    root = root.rstrip("/")
    level = spark.createDataFrame([(root,)], "dir string")
    found: DataFrame | None = None
    while not level.isEmpty():
        entries = materialize(list_entries(spark, spread_files(level, "dir")), "listing-level")
        files = entries.where(~F.col("is_dir"))
        found = files if found is None else found.unionByName(files)
        level = entries.where(F.col("is_dir")).select(F.col("path").alias("dir"))
    return _as_manifest(found, root)


# ---------------------------------------------------------------------------
# Parallel copy

REPORT_SCHEMA = "rel_path string, status string, bytes long"


def _copy_files(src_root: str, dst_root: str, ignore_failures: bool, staging: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, sizes = [], []
            for rel in batch["rel_path"]:
                try:
                    sizes.append(copy_one(f"{src_root}/{rel}", f"{dst_root}/{rel}", staging))
                    statuses.append("copied")
                except (OSError, ValueError):
                    if not ignore_failures:
                        raise
                    statuses.append("failed")
                    sizes.append(None)
            yield pd.DataFrame({"rel_path": batch["rel_path"], "status": statuses,
                                "bytes": pd.array(sizes, dtype="Int64")})
    return run


def staging_folder(target_root: str) -> str:
    """A new folder beside ``target_root``, on the same file system, for unfinished files."""
    return f"{target_root.rstrip('/')}.partial-{uuid.uuid4().hex[:12]}"


def remove_staging(staging: str) -> None:
    """Remove a folder from ``staging_folder`` with what attempts that died left in it."""
    from pyarrow import fs as pafs

    fsys, inner = filesystem(staging)
    if fsys.get_file_info(inner).type == pafs.FileType.Directory:
        fsys.delete_dir(inner)


def write_through_staging(target: str, staging: str, chunks) -> int:
    """Write ``chunks`` to a new file in ``staging`` and rename it over ``target``.

    Every attempt has a file of its own, so a retry or a speculative copy never touches what
    another attempt is writing, and the target tree holds complete files only.
    """
    dfs, final = filesystem(target)
    _, folder = filesystem(staging)
    dfs.create_dir(folder, recursive=True)
    dfs.create_dir(final.rsplit("/", 1)[0], recursive=True)
    partial = f"{folder}/{uuid.uuid4().hex}"
    written = 0
    with dfs.open_output_stream(partial) as writer:
        for chunk in chunks:
            writer.write(chunk)
            written += len(chunk)
    dfs.move(partial, final)
    return written


def _chunks(fsys, path: str):
    with fsys.open_input_stream(path) as reader:
        while True:
            chunk = reader.read(CHUNK)
            if not chunk:
                break
            yield chunk


def copy_one(src: str, dst: str, staging: str) -> int:
    """Copy one file in chunks by way of ``staging`` (an existing ``dst`` is replaced)."""
    sfs, spath = filesystem(src)
    if sfs.get_file_info(spath).type.name != "File":
        raise FileNotFoundError(src)
    return write_through_staging(dst, staging, _chunks(sfs, spath))


def distributed_copy(
    manifest: DataFrame, src_root: str, dst_root: str, tasks: int = 2, ignore_failures: bool = True
) -> DataFrame:
    """Copy every listed file (``rel_path``) from ``src_root`` to ``dst_root`` in
    ``tasks`` parallel tasks; returns the report (rel_path, status, bytes).

    If the listing has a ``length``, the tasks get equal shares of the bytes. The
    report is written once to the shared folder and read back, so using it
    never copies again. With ``ignore_failures`` off any failure fails the job.
    """
    spark = manifest.sparkSession
    ship_package(spark)
    src_root, dst_root = src_root.rstrip("/"), dst_root.rstrip("/")
    if "length" in manifest.columns:
        size = F.coalesce(F.col("length"), F.lit(0)) + 1
        upto = running_total_within_groups(
            manifest.select("rel_path", "length").withColumn("tree", F.lit(0)), ["tree"], ["rel_path"], size, "upto"
        )
        total = manifest.agg(F.sum(size)).first()[0] or 1
        share = F.floor((F.col("upto") - 1) * tasks / total)
        work = upto.repartitionByRange(tasks, share).select("rel_path")
    else:
        work = manifest.select("rel_path").repartition(tasks, "rel_path")
    staging = staging_folder(dst_root)
    report = materialize(
        work.mapInPandas(_copy_files(src_root, dst_root, ignore_failures, staging), REPORT_SCHEMA), "copy-report"
    )
    remove_staging(staging)
    return report


# ---------------------------------------------------------------------------
# Small-file merging

MERGE_PART_BYTES = 128 * 1024 * 1024


def _merge_parts(out_root: str, staging: str):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_name_key", kind="stable")
        folder, part = group["folder"].iloc[0], int(group["part"].iloc[0])
        digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16]
        target = f"{out_root}/{digest}/part-{part:05d}"

        def chunks():
            for path in group["path"]:
                sfs, spath = filesystem(path)
                yield from _chunks(sfs, spath)

        written = write_through_staging(target, staging, chunks())
        return pd.DataFrame({"folder": [folder], "part": [part], "part_path": [target],
                             "file_count": [len(group)], "bytes": [written]})
    return run


def merge_small_files(
    manifest: DataFrame, out_root: str, prefix: str = "file", part_bytes: int = MERGE_PART_BYTES
) -> DataFrame:
    """Concatenate, per folder, the files directly in it whose names start with
    ``prefix``, in ascending byte order of their names, with nothing added.

    Each folder's run is cut into parts of about ``part_bytes`` (a file is never
    split), written in parallel under ``out_root``; the parts of a folder
    concatenated in part order are its merged file. Returns one row per folder:
    folder, file_count, bytes, parts (paths in order).
    """
    spark = manifest.sparkSession
    ship_package(spark)
    picked = manifest.where(F.col("name").startswith(prefix)).select(
        "path", "length",
        F.regexp_replace("path", "/[^/]*$", "").alias("folder"),
        F.encode("name", "UTF-8").alias("_name_key"),
    )
    # Bytes before each file in its folder; a folder with very many files is
    # spread over tasks by the skew-safe running total.
    upto = running_total_within_groups(picked, ["folder"], ["_name_key"], F.col("length"), "_upto")
    parted = upto.withColumn("part", F.floor((F.col("_upto") - F.col("length")) / part_bytes).cast("int")).drop("_upto")
    staging = staging_folder(out_root)
    parts = spread_files(parted, "folder", "part", length="length").groupBy("folder", "part").applyInPandas(
        _merge_parts(out_root.rstrip("/"), staging),
        "folder string, part int, part_path string, file_count long, bytes long",
    )
    parts = materialize(parts, "merge-parts")
    remove_staging(staging)
    return parts.groupBy("folder").agg(
        F.sum("file_count").alias("file_count"),
        F.sum("bytes").alias("bytes"),
        F.transform(F.sort_array(F.collect_list(F.struct("part", "part_path"))), lambda p: p["part_path"]).alias("parts"),
    )


def read_merged_content(spark: SparkSession, merged: DataFrame, out_root: str) -> DataFrame:
    """``folder`` and ``content``: the bytes of each folder's merged file (its
    parts, read back from ``out_root``, concatenated in order)."""
    part_key = "([^/]+/part-[0-9]+)$"
    parts = merged.select("folder", F.posexplode("parts").alias("part", "part_path")).select(
        "folder", "part", F.regexp_extract("part_path", part_key, 1).alias("_key")
    )
    blobs = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*").load(out_root)
        .select(F.regexp_extract("path", part_key, 1).alias("_key"), "content")
    )
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("part", "content"))), lambda p: p["content"])
    return parts.join(blobs, "_key").groupBy("folder").agg(
        F.aggregate(ordered, F.unhex(F.lit("")), lambda acc, x: F.concat(acc, x)).alias("content")
    )


# ---------------------------------------------------------------------------
# Copy verification


def _digest_files(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests = []
            for rel in batch["rel_path"]:
                fsys, p = filesystem(f"{root}/{rel}")
                h = hashlib.sha256()
                for chunk in _chunks(fsys, p):
                    h.update(chunk)
                digests.append(h.hexdigest())
            yield batch.assign(digest=digests)
    return run


def tree_digests(manifest: DataFrame, root: str) -> DataFrame:
    """``rel_path``, ``length``, ``digest`` (SHA-256 of the bytes) of every listed file."""
    ship_package(manifest.sparkSession)
    return spread_files(manifest.select("rel_path", "length"), "rel_path", length="length").mapInPandas(
        _digest_files(root.rstrip("/")), "rel_path string, length long, digest string"
    )


def compare_trees(spark: SparkSession, src_root: str, dst_root: str) -> DataFrame:
    """Per relative path on either side: source_bytes, target_bytes (null when the
    side lacks the file) and identical (both present with equal bytes)."""
    src = tree_digests(file_manifest(spark, src_root), src_root).alias("s")
    dst = tree_digests(file_manifest(spark, dst_root), dst_root).alias("t")
    joined = src.join(dst, F.col("s.rel_path") == F.col("t.rel_path"), "full_outer")
    return joined.select(
        F.coalesce(F.col("s.rel_path"), F.col("t.rel_path")).alias("rel_path"),
        F.col("s.length").alias("source_bytes"),
        F.col("t.length").alias("target_bytes"),
        F.coalesce(
            (F.col("s.length") == F.col("t.length")) & (F.col("s.digest") == F.col("t.digest")), F.lit(False)
        ).alias("identical"),
    )


# ---------------------------------------------------------------------------
# Lines of every file in a tree


def _is_hidden_rel(rel_path):
    """True for files that Spark's file readers skip, by their own name or a folder's:
    names that start with '.', or with '_' and hold no '=', or end in '._COPYING_'.
    Folders named '_metadata...' or '_common_metadata...' are read nevertheless."""
    def skipped(part):
        return part.startswith(".") | (part.startswith("_") & ~part.contains("=")) | part.endswith("._COPYING_")

    def skipped_folder(part):
        return skipped(part) & ~(part.startswith("_metadata") | part.startswith("_common_metadata"))

    parts = F.split(rel_path, "/")
    return F.exists(F.slice(parts, 1, F.size(parts) - 1), skipped_folder) | skipped(F.element_at(parts, -1))


def split_lines(chunks: Iterator[bytes]) -> Iterator[list[str]]:
    """Lines of a UTF-8 file, split at LF, CR or CRLF like Spark's text reader, chunk by chunk."""
    decoder, rest = codecs.getincrementaldecoder("utf-8")("replace"), ""
    for chunk in chunks:
        text = rest + decoder.decode(chunk)
        # A CR at the end may be the first half of a CRLF.
        held = "\r" if text.endswith("\r") else ""
        *lines, rest = re.split(r"\r\n|\r|\n", text[: len(text) - len(held)])
        rest += held
        yield lines
    *lines, rest = re.split(r"\r\n|\r|\n", rest + decoder.decode(b"", final=True))
    yield [*lines, rest] if rest else lines


def _read_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            place = 0
            for lines in split_lines(_chunks(*filesystem(path))):
                yield pd.DataFrame({"path": [path] * len(lines), "place": range(place, place + len(lines)), "line": lines}, dtype=object)
                place += len(lines)


def text_tree(spark: SparkSession, root: str) -> DataFrame:
    """``path``, ``line`` for every line of every file under ``root``."""
    return _tree_lines(spark, root).select("path", "line")


def text_tree_in_order(spark: SparkSession, root: str) -> DataFrame:
    """``rel_path``, ``block``, ``place``, ``line`` for every line of every file under ``root``.

    Sorted by the first three columns the lines are in input order, also those of a large file that several tasks read in
    splits: ``block`` is where a split starts, and ``place`` grows within it.
    """
    folder = re.sub(r"^[A-Za-z0-9+.-]+:(//[^/]*)?", "", root.rstrip("/")) + "/"
    rel_path = F.substr("path", F.locate(folder, F.col("path")) + len(folder))
    return _tree_lines(spark, root).select(rel_path.alias("rel_path"), "block", "place", "line")


def _tree_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines with their path and order in the file.

    Visible files are read by Spark's splittable text reader; files that it
    skips are found by the full
    listing and read by executor tasks instead, so no file is left out.
    """
    from quarry.sources.text import text_scan

    root = root.rstrip("/")
    visible = text_scan(spark, root, recursive=True, order=True)
    hidden = file_manifest(spark, root).where(_is_hidden_rel(F.col("rel_path")))
    ship_package(spark)
    files = spread_files(hidden, "path", length="length").select("path")
    hidden_lines = files.mapInPandas(_read_lines, "path string, place long, line string")
    return visible.unionByName(hidden_lines.withColumn("block", F.lit(0).cast("long")))
