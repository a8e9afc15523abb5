"""File trees: full listings (hidden and empty files too), copies, merges, comparisons."""

import os

from pyspark.sql import functions as F

from quarry.session import new_output_dir
from quarry.sources import files as FS


def make_tree(root):
    # Made-up tree with the awkward cases: hidden, empty, nested, spaces, non-UTF-8 bytes.
    files = {
        "file1": b"alpha, line\n",
        "dict1/file2": b"beta without end",
        "dict1/dict2/file3": b"\xff\xfe\x00raw",
        "_SUCCESS": b"",
        ".hidden": b"dot",
        "empty.txt": b"",
        "ab": b"xy",
        "dir one/space name.txt": "café".encode("latin-1"),
        "file0": b"zero|",
        "file10": b"ten|",
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return files


def test_manifest_lists_every_file(spark, tmp_path):
    files = make_tree(str(tmp_path))
    manifest = {r["rel_path"]: (r["name"], r["length"]) for r in FS.file_manifest(spark, str(tmp_path)).collect()}
    assert manifest == {rel: (rel.rsplit("/", 1)[-1], len(data)) for rel, data in files.items()}
    flat = {r["name"] for r in FS.list_folder(spark, str(tmp_path)).collect()}
    assert flat == {"file1", "_SUCCESS", ".hidden", "empty.txt", "ab", "file0", "file10"}


def test_copy_is_byte_identical_and_reports_failures(spark, tmp_path):
    src = str(tmp_path / "src")
    files = make_tree(src)
    dst = new_output_dir(spark, "copy")
    listing = spark.createDataFrame([(rel,) for rel in list(files) + ["vanished.log"]], "rel_path string")
    report = {r["rel_path"]: (r["status"], r["bytes"]) for r in FS.distributed_copy(listing, src, dst, tasks=3).collect()}
    assert report["vanished.log"] == ("failed", None)
    assert all(report[rel] == ("copied", len(data)) for rel, data in files.items())
    for rel, data in files.items():
        with open(os.path.join(dst, rel), "rb") as f:
            assert f.read() == data
    leftovers = [n for _, _, names in os.walk(dst) for n in names if n.endswith(".tmp")]
    assert leftovers == []
    compared = {r["rel_path"]: r["identical"] for r in FS.compare_trees(spark, src, dst).collect()}
    assert compared == {rel: True for rel in files}
    with open(os.path.join(dst, "ab"), "wb") as f:
        f.write(b"xz")
    os.remove(os.path.join(dst, "file1"))
    compared = {r["rel_path"]: (r["source_bytes"], r["target_bytes"], r["identical"]) for r in FS.compare_trees(spark, src, dst).collect()}
    assert compared["ab"] == (2, 2, False) and compared["file1"] == (12, None, False)


def test_merge_concatenates_in_name_order(spark, tmp_path):
    src = str(tmp_path / "src")
    make_tree(src)
    out = new_output_dir(spark, "merged")
    merged = FS.merge_small_files(FS.file_manifest(spark, src), out, part_bytes=8)
    content = {r["folder"]: r["content"] for r in FS.read_merged_content(spark, merged, out).collect()}
    counts = {r["folder"]: (r["file_count"], r["bytes"]) for r in merged.collect()}
    assert content[src] == b"zero|" + b"alpha, line\n" + b"ten|"  # names by bytes: file0 < file1 < file10
    assert counts[src] == (3, 21)
    assert content[os.path.join(src, "dict1")] == b"beta without end"


def test_text_tree_reads_hidden_files_too(spark, tmp_path):
    root = tmp_path / "corpus"
    (root / "_logs").mkdir(parents=True)
    (root / "a.txt").write_bytes(b"one two\r\nthree\n\n")
    (root / ".hidden").write_bytes(b"h1\rh2")
    (root / "_logs" / "x").write_bytes(b"inside\n")
    got = sorted((r["path"].rsplit("/", 1)[-1], r["line"]) for r in FS.text_tree(spark, str(root)).collect())
    assert got == [(".hidden", "h1"), (".hidden", "h2"), ("a.txt", ""), ("a.txt", "one two"), ("a.txt", "three"), ("x", "inside")]


def test_copy_leaves_no_partial_file_beside_or_in_the_target(spark, tmp_path):
    src, dst = tmp_path / "src", tmp_path / "dst"
    src.mkdir()
    (src / ("n" * 250)).write_bytes(b"0123456789" * 1000)
    staging = FS.staging_folder(str(dst))
    FS.write_through_staging(str(dst / "other"), staging, iter([b"x"]))
    # What an attempt that died while writing leaves behind.
    os.makedirs(staging, exist_ok=True)
    with open(os.path.join(staging, "dead"), "wb") as f:
        f.write(b"01")
    FS.remove_staging(staging)
    listing = FS.file_manifest(spark, str(src))
    assert [r["status"] for r in FS.distributed_copy(listing, str(src), str(dst)).collect()] == ["copied"]
    assert (dst / ("n" * 250)).read_bytes() == b"0123456789" * 1000
    assert sorted(p.name for p in tmp_path.iterdir()) == ["dst", "src"]


def test_names_that_look_like_uri_escapes_work_under_a_uri_root(spark, tmp_path):
    src = tmp_path / "src"
    names = ["a b", "100%25", "x+y", "漢字", "deep/er/file é"]
    for name in names:
        (src / name).parent.mkdir(parents=True, exist_ok=True)
        (src / name).write_bytes(name.encode())
    root, target, merged = (f"file://{tmp_path}/{n}" for n in ("src", "copy", "merged"))
    listing = FS.file_manifest(spark, root)
    assert {r["rel_path"] for r in listing.collect()} == set(names)
    report = FS.distributed_copy(listing, root, target, tasks=3, ignore_failures=False).collect()
    assert {(r["rel_path"], r["bytes"]) for r in report} == {(n, len(n.encode())) for n in names}
    assert all(r["identical"] for r in FS.compare_trees(spark, root, target).collect())
    parts = FS.merge_small_files(listing, merged, prefix="").collect()
    assert sum(r["bytes"] for r in parts) == sum(len(n.encode()) for n in names)


def test_many_folders_are_listed_and_handled_by_several_tasks(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"d{i:03d}").mkdir()
        (tmp_path / f"d{i:03d}" / "file").write_bytes(b"x" * i)
    listing = FS.file_manifest(spark, str(tmp_path))
    assert listing.count() == 300
    for frame in (
        FS.list_entries(spark, FS.spread_files(listing.select(F.lit(str(tmp_path)).alias("dir"), "path"), "path")),
        FS.tree_digests(listing, str(tmp_path)),
    ):
        tasks = frame.select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks > 1
    merged = FS.merge_small_files(listing, new_output_dir(spark, "merged"))
    assert merged.count() == 300


def test_deep_folders_are_listed(spark, tmp_path):
    deep = tmp_path.joinpath(*["d"] * 12)
    deep.mkdir(parents=True)
    (deep / "leaf").write_bytes(b"1")
    assert [r["rel_path"] for r in FS.file_manifest(spark, str(tmp_path)).collect()] == ["d/" * 12 + "leaf"]


def test_text_tree_reads_each_file_once_whatever_its_name(spark, tmp_path):
    names = ["_k=v", "b._COPYING_", "_metadata", "_common_metadata.x", "_x", ".y", "plain", "_d=1/z", "_e/z", "c._COPYING_/z", "_metadata_x/z"]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(name.encode())
    assert sorted(r["line"] for r in FS.text_tree(spark, str(tmp_path)).collect()) == sorted(names)


def test_lines_are_split_alike_in_any_chunks():
    text = "one\r\ntwo\rthree\n\né\r\n漢".encode()
    for size in range(1, len(text) + 1):
        chunks = (text[i : i + size] for i in range(0, len(text), size))
        assert [x for lines in FS.split_lines(chunks) for x in lines] == ["one", "two", "three", "", "é", "漢"]
