"""Exact Jaccard self-join of documents on their word shingles.

Sets are treated by size. Small sets enumerate the subsets that two similar sets have in
common at least one of. Large sets are cut into segments of the hash range, more of them than
two similar sets can differ in, so that similar sets agree in one segment; inverted
lists from segments to sets bring them together. The boundary between the two is
where enumeration begins to cost more than the lists.

Sets that meet by a key need not be similar: they may share a passage only. Each key therefore carries a sketch of its set,
and the sets of a list are linked only where their sketches allow the similarity asked for. What is linked is
grouped, and the sets of a group are compared by their exact shingles.

At low thresholds segments hold few shingles, and passages that many documents share would bring
together documents with little else in common. Segments then leave common shingles out, which
loses nothing because similar sets have the same ones; sets that consist of them to a good
part are keyed with them as well.

Equal sets are one set throughout, and a task passes on only one set per key, so large
groups of copies don't make large groups of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import combinations
from math import comb, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected
from quarry.llm.dealing import collected, deal, member, sent_if_small, starts_of
from quarry.llm.hashing import Roller, lower_ascii, mix, slices, text_buffer, words
from quarry.plans.common import materialize
from quarry.session import ship_package
from quarry.sources.tables import read_table

# What reading a list entry costs against making a subset.
LIST_COST = 4
KEYS_PER_BUCKET = 1 << 20
# Sets and shingles that a task compares at once; larger groups are compared block by block.
BLOCK_SETS = 500
BLOCK_SHINGLES = 1 << 20
# Shingles count as common if this share of a sample of documents has them.
COMMON = 0.001
COMMON_SAMPLE = 5000
# Sets with at least this share of common shingles are keyed with them.
COMMON_LEAST = 0.3
_SLICE = 1 << 20
_WORD, _RUN = Roller(21), Roller(22)
# One bit of the lowest shingle in each of this many random orders makes a set's sketch.
SKETCH_BITS = 128
# Chance that the sketches of two similar sets differ in more bits than is allowed for.
SKETCH_MISS = 1e-12
_ORDERS = np.random.default_rng(23).integers(0, 1 << 32, (SKETCH_BITS, 2), dtype=np.uint32) | np.array([0, 1], dtype=np.uint32)


class Sizes:
    """How sets of each size are keyed, for a similarity of ``percent`` or more."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        # Below ten shingles in a segment, common ones are left out.
        self.sparse = percent < 90
        # A set similar to one below COMMON_LEAST has at most this share of common shingles.
        self.common_most = COMMON_LEAST * 100 / percent + (100 - percent) / 100 if self.sparse else 0.0
        size = 1
        while self.subsets(size + 1) <= LIST_COST * self._segments(size + 1):
            size += 1
        self.light = size
        firsts = [size + 1]
        while firsts[-1] < 1 << 40:
            firsts.append(max(firsts[-1] + 1, int(firsts[-1] * 1.5)))
        self.firsts = np.array(firsts)
        self.spare = np.array([self._spare(last) for last in self.firsts[1:] - 1] + [0])
        self.parts = np.append(self._differ(self.firsts[1:] - 1), 0) + 1 + self.spare

    @cached_property
    def differing(self) -> int:
        """Bits in which the sketches of two similar sets differ at most."""
        usual = (100 - self.percent) / 200
        for bits in range(int(SKETCH_BITS * usual) + 1, SKETCH_BITS):
            share = bits / SKETCH_BITS
            if SKETCH_BITS * (share * log(share / usual) + (1 - share) * log((1 - share) / (1 - usual))) > -log(SKETCH_MISS):
                return bits
        return SKETCH_BITS

    def missing(self, size: int) -> int:
        """Shingles of a set that a similar one may lack."""
        return size * (100 - self.percent) // 100

    def subsets(self, size: int) -> int:
        return sum(comb(size, k) for k in range(self.missing(size) + 1))

    def _differ(self, size):
        """Shingles that a set and a similar one at least as large can differ in."""
        return size * 100 // self.percent - size

    def _spare(self, size: int) -> int:
        """Segments beyond that, for those that chance leaves empty."""
        short = []
        for spare in range(1, 3 * int(self._differ(size)) + 4 if size < 1 << 20 else 2):
            parts = self._differ(int(size)) + 1 + spare
            empty = parts * exp(-size * (1 - self.common_most / 2) / 1.25 / parts)
            short.append(empty + 2.5 * empty**0.5 - spare)
            if short[-1] <= 0:
                break
        return 1 + short.index(min(short))

    def _segments(self, size: int) -> int:
        return self._differ(size) + 2

    def largest_partner(self, size):
        return size * 100 // self.percent


@lru_cache(4)
def _sizes(percent: int) -> Sizes:
    return Sizes(percent)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (52-bit hashes, ascending) of each text, and where its set starts.

    Texts with fewer than ``width`` words have their whole word sequence as one shingle;
    texts without words have none. Takes at most 4,096 texts at a time.
    """
    data, ends = text_buffer(column)
    data = lower_ascii(data)
    starts, stops, before = words(data, ends)
    hashes = _WORD.runs(_WORD.sums(data), starts, stops)
    count = np.diff(before)
    last = np.repeat(before[1:], count)
    at = np.arange(len(hashes))
    first = at == np.repeat(before[:-1], count)
    keep = (at + width <= last) | first
    at, until = at[keep], np.minimum(at + width, last)[keep]
    shingles = _RUN.runs(_RUN.sums(hashes), at, until)
    text = np.repeat(np.arange(len(count)), count)[keep].astype(np.uint64)
    both = np.unique((text << np.uint64(52)) | (shingles >> np.uint64(12)))
    return both & np.uint64((1 << 52) - 1), np.searchsorted(both >> np.uint64(52), np.arange(len(count) + 1).astype(np.uint64))


def _set_ids(shingles: np.ndarray, before: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    return mix(total[before[1:]] - total[before[:-1]] + np.diff(before).astype(np.uint64)).view(np.int64)


def set_keys(
    shingles: np.ndarray, before: np.ndarray, sizes: Sizes, common: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all sets, and the place of the set of each key.

    Two sets whose similarity reaches the threshold share a key, whatever is in ``common``.
    """
    size = np.diff(before)
    spread = mix(shingles)
    keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero((size > 0) & (size <= sizes.largest_partner(sizes.light))):
        own = spread[before[i] : before[i + 1]].tolist()
        whole = sum(own)
        subsets = [
            (whole - sum(left_out) + (len(own) - k) * 0x51ED270B) & ((1 << 64) - 1)
            for k in range(sizes.missing(len(own)) + 1)
            for left_out in combinations(own, k)
        ]
        keys.append(mix(np.array(subsets, dtype=np.uint64)))
        places.append(np.full(len(subsets), i))
    every = np.ones(len(shingles), dtype=bool)
    if sizes.sparse and common is not None:
        rare = ~member(shingles, common)
        share = 1 - np.diff(np.concatenate([[0], np.cumsum(rare)])[before]) / np.maximum(size, 1)
        families = [(0, rare, share <= sizes.common_most), (1, every, share >= COMMON_LEAST)]
    else:
        families = [(0, every, size > 0)]
    for family, counted, sets in families:
        for key, place in _segment_keys(shingles, np.where(counted, spread, np.uint64(0)), counted, size, sets, sizes):
            keys.append(mix(key + np.uint64(family)))
            places.append(place)
    return np.concatenate(keys), np.concatenate(places)


def _segment_keys(shingles, spread, counted, size, sets, sizes: Sizes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the segments of some ``sets``, made of their ``counted`` shingles."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
    owners = np.repeat(np.arange(len(size)), size)
    home = np.searchsorted(sizes.firsts, size, side="right") - 1
    for back in (0, 1):
        group = home - back
        last = sizes.firsts[np.minimum(group + 1, len(sizes.firsts) - 1)] - 1
        chosen = sets & (group >= 0) & (size <= sizes.largest_partner(last))
        at = np.flatnonzero(chosen[owners] & counted)
        owner = owners[at]
        parts = sizes.parts[group[owner]].astype(np.uint64)
        # Segments are ranges of the hash, so that they are runs of the sorted set.
        segment = (shingles[at] >> np.uint64(20)) * parts >> np.uint64(32)
        run = starts_of(owner.astype(np.uint64) << np.uint64(40) | segment)
        stop = np.append(run[1:], len(at))[: len(run)]
        sums = total[at[stop - 1] + 1] - total[at[run]]
        label = mix((group[owner[run]].astype(np.uint64) << np.uint64(40)) + segment[run] + np.uint64(1))
        yield sums ^ label, owner[run]
        empty = sizes.parts[group] - np.bincount(owner[run], minlength=len(size))
        for i in np.flatnonzero(chosen & (empty > sizes.spare[group])):
            # So many empty segments may be all that two sets agree in: they are keys too.
            missing = np.setdiff1d(np.arange(sizes.parts[group[i]]), segment[run][owner[run] == i].astype(np.int64))
            yield mix((np.uint64(group[i]) << np.uint64(40)) + missing.astype(np.uint64) + np.uint64(1)), np.full(len(missing), i)


def sketches(shingles: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers for each set; each bit of theirs differs with half the chance that two sets' lowest shingles do."""
    some = before[:-1] < before[1:]
    bits = np.zeros((len(some), SKETCH_BITS), dtype=np.uint8)
    if some.any():
        short, starts = (shingles >> np.uint64(12)).astype(np.uint32), before[:-1][some]
        for i, (flip, factor) in enumerate(_ORDERS):
            bits[some, i] = np.minimum.reduceat((short ^ flip) * factor, starts) & np.uint32(1)
    return np.packbits(bits, axis=1).view(np.uint64)


def _pairs(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries come first with their key, and links from others to the first's set."""
    order = np.argsort(keys, kind="stable")
    run = starts_of(keys[order])
    first = np.zeros(len(keys), dtype=bool)
    first[order[run]] = True
    head = np.repeat(ids[order[run]], np.diff(np.append(run, len(keys))))
    return first, _once(ids[order], head)


def _once(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distinct links between different sets."""
    links = np.stack([a, b], axis=1)[a != b]
    _, once = np.unique(mix(links[:, 0].astype(np.uint64)) ^ links[:, 1].astype(np.uint64), return_index=True)
    return links[once]


def _with_sketch(keys: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    return mix(mix(keys.astype(np.uint64) ^ sketch[:, 0]) + sketch[:, 1])


def _near(sketch: np.ndarray, other: np.ndarray, most: int) -> np.ndarray:
    return np.bitwise_count(sketch ^ other).sum(axis=1) <= most


def _groups(sketch: np.ndarray, near_first: np.ndarray, most: int) -> np.ndarray:
    """For each set of a list, one set of its group: sets with near sketches, directly or through others, are a group.

    Sets near the first one are known to be together, so that only the others are compared with all.
    """
    group = np.where(near_first, 0, np.arange(len(sketch)))
    for i in np.flatnonzero(~near_first):
        met = np.unique(group[_near(sketch, sketch[i], most)])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    return group


def _common_shingles(rows: DataFrame, width: int, documents: int) -> np.ndarray:
    """Shingles of at least a share ``COMMON`` of the documents, from a bounded sample.

    They decide how much is compared, not what is found.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            yield pa.RecordBatch.from_pydict({"shingle": shingle_sets(batch.column("text"), width)[0].astype(np.int64)})

    sample = rows.sample(min(1.0, COMMON_SAMPLE / max(documents, 1)), seed=3)
    least = max(3, int(COMMON * min(documents, COMMON_SAMPLE)))
    counted = sample.mapInArrow(explode, "shingle long").groupBy("shingle").count().where(F.col("count") >= least)
    return np.sort(np.array([r.shingle for r in counted.select("shingle").collect()], dtype=np.uint64))


def _meet(width: int, percent: int, buckets: int, common: np.ndarray | None):
    """Keys of all sets, dealt by bucket; sets that meet within a task are linked there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            shingles, before = shingle_sets(batch.column("text"), width)
            ids = _set_ids(shingles, before)
            keys, places = set_keys(shingles, before, _sizes(percent), common)
            sketch = sketches(shingles, before)
            # Of sets with equal sketches one goes on; it stands for the others in every comparison of sketches.
            first, links = _pairs(_with_sketch(keys, sketch[places]), places)
            yield _dealt(keys[first], ids[places[first]], sketch[places[first]], buckets)
            if len(links):
                # Links go along as keys that already have two sets.
                marks = mix(ids[links[:, 0]].astype(np.uint64) ^ mix(ids[links[:, 1]].astype(np.uint64)))
                yield _dealt(np.repeat(marks, 2), ids[links].ravel(), sketch[links.ravel()], buckets)

    return run


def _dealt(keys: np.ndarray, ids: np.ndarray, sketch: np.ndarray, buckets: int) -> pa.RecordBatch:
    return deal(keys, buckets, {"keys": keys.astype(np.uint32), "sets": ids, "sketches": sketch.view("V16").ravel()})


def _match(most: int):
    """Links between the sets of each list that connect all those whose sketches differ in ``most`` bits or fewer."""

    def run(group: pa.Table) -> pa.Table:
        keys, ids = collected(group, "keys", "<u4"), collected(group, "sets", "<i8")
        sketch = collected(group, "sketches", "<u8").reshape(-1, 2)
        first, equal = _pairs(_with_sketch(keys, sketch), ids)
        order = np.flatnonzero(first)
        order = order[np.argsort(keys[order], kind="stable")]
        keys, sets, sketch = keys[order], ids[order], sketch[order]
        start = starts_of(keys)
        size = np.diff(np.append(start, len(keys)))
        to = np.repeat(start, size)
        near = _near(sketch, sketch[to], most)
        to = np.where(near, to, np.arange(len(keys)))
        apart = np.bincount(np.repeat(np.arange(len(start)), size), ~near, len(start)) > 0
        for at in np.flatnonzero(apart & (size > 2)):
            part = slice(start[at], start[at] + size[at])
            to[part] = start[at] + _groups(sketch[part], near[part], most)
        links = np.concatenate([equal, _once(sets, sets[to])])
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return run


def _intersections(shingles: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    _, column, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[column], shared[column]
    place, owner = column[0][column[1]], owner[column[1]]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    total = np.zeros((len(shingles), len(shingles)), dtype=np.float64)
    step = max(1024, (16 << 20) // max(len(shingles), 1) // 4)
    for low in range(0, int(shared.sum()), step):
        part = slice(*np.searchsorted(place, (low, low + step)))
        matrix = np.zeros((len(shingles), step), dtype=np.float32)
        matrix[owner[part], place[part] - low] = 1
        total += matrix @ matrix.T
    return total


def _compare(percent: int):
    def run(group: pa.Table) -> pa.Table:
        # A document that is in the table more than once is compared once.
        _, once = np.unique(group["set"].to_numpy(), return_index=True)
        group = group.take(once)
        ids, copies, block = (group[c].to_numpy() for c in ("set", "copies", "block"))
        sets = [np.frombuffer(x.as_buffer(), dtype="<u8") for chunk in group["shingles"].chunks for x in chunk]
        size = np.array([len(s) for s in sets], dtype=np.float64)
        common = _intersections(sets)
        near = 100 * common >= percent * (size[:, None] + size - common)
        np.fill_diagonal(near, False)
        if (block != block[0]).any():
            near &= block[:, None] != block
        root = np.arange(len(ids))
        for start in range(len(ids)):
            if root[start] == start and near[start].any():
                reached, count = near[start].copy(), -1
                reached[start] = True
                while count != (count := int(reached.sum())):
                    reached |= near[reached].any(axis=0)
                root[reached] = start
        keep = near.any(axis=1)
        return pa.table({"set": ids[keep], "links": (near @ copies)[keep].astype(np.int64), "root": ids[root[keep]]})

    return run


def candidate_links(rows: DataFrame, width: int, percent: int, shingles: int, documents: int) -> DataFrame:
    """Links ``a``, ``b`` between sets that connect all similar ones, and few others, from the column ``text`` of ``rows``.

    ``shingles`` and ``documents`` say how many there are.
    """
    common = _common_shingles(rows, width, documents) if _sizes(percent).sparse else None
    buckets = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        int(shingles * 1.6 * (100 - percent) / percent / KEYS_PER_BUCKET),
    )
    return (
        rows.mapInArrow(_meet(width, percent, buckets, common), "bucket int, keys binary, sets binary, sketches binary")
        .groupBy("bucket")
        .applyInArrow(_match(_sizes(percent).differing), "a long, b long")
    )


def similar_documents(
    documents: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text", numbered: bool = False
) -> DataFrame:
    """Groups of documents that links of at least ``percent`` similarity connect.

    A document's set are its distinct shingles of ``width`` words (runs of characters other
    than ASCII white space, A-Z lower-cased), or its whole word sequence if that is shorter.
    Two documents are linked when ``100 * intersection >= percent * union``.

    Returns ``key``, ``n_shingles``, ``n_links`` (other documents linked directly) and
    ``component_id`` (smallest key reachable by links, itself included) for every row.
    Documents without words, or without text, have no links. Keys are integers; rows with a
    null key count as copies or links of others, and have a null ``component_id`` if
    nothing else is in their group. Every row counts as a document of its own, also with a
    repeated key. An empty table gives an empty result.

    ``numbered`` says that ``documents`` is a written table whose keys are unique and not null. Others are
    written with a number for each row first, by which texts are found again.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    if numbered:
        rows = rows.withColumn("row", F.col("id"))
    else:
        rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            shingles, before = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(np.diff(before)), pa.array(_set_ids(shingles, before))],
                names=["id", "row", "size", "set"],
            )

    measured = materialize(rows.mapInArrow(measure, "id long, row long, size long, set long"), "shingle-sets")
    shingles, count = measured.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    groups = connected(candidate_links(rows, width, percent, shingles, count)).select(F.col("node").alias("set"), F.col("component").alias("group"))

    distinct = measured.where("size > 0").groupBy("set").agg(
        F.min("id").alias("id"), F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.min("size").alias("size")
    )
    distinct = materialize(distinct, "distinct-sets")
    members = materialize(distinct.join(groups, "set"), "set-groups")
    most = F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("set") / BLOCK_SETS)
    blocks = materialize(members.groupBy("group").agg(F.ceil(most).cast("int").alias("blocks")), "group-sizes")
    placed = materialize(members.join(blocks, "group").select("row", "set", "copies", "group", "blocks"), "placed-sets")

    def reread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = ["set", "copies", "group", "blocks"]
        for batch in slices(batches, "text", _SLICE):
            shingles, before = shingle_sets(batch.column("text"), width)
            packed = pa.BinaryArray.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer((before * 8).astype(np.int32)), pa.py_buffer(shingles)]
            )
            found = pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), packed], names=[*kept, "shingles"])
            yield found.filter(pa.array(_set_ids(shingles, before) == batch.column("set").to_numpy()))

    sets = rows.join(sent_if_small(placed), "row").mapInArrow(reread, "set long, copies long, group long, blocks int, shingles binary")
    compared = (
        sets.withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("pair", F.sort_array(F.array("block", "other")))
        .groupBy("group", "pair")
        .applyInArrow(_compare(percent), "set long, links long, root long")
    )
    found = materialize(compared, "shingle-links")

    links = found.groupBy("set").agg(F.sum("links").alias("links"))
    joined = materialize(
        distinct.join(links, "set", "left")
        .join(connected(found, "set", "root"), F.col("set") == F.col("node"), "left")
        .select(
            "set",
            "id",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "set").alias("component"),
        ),
        "set-components",
    )
    names = materialize(joined.groupBy("component").agg(F.min("id").alias("component_id")), "component-names")
    named = materialize(joined.join(names, "component").select("set", "n_links", "component_id"), "named-sets")
    linked = measured.where("size > 0").join(named, "set")
    alone = measured.where("size = 0").withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("id")})
    columns = [F.col("id").alias(key), F.col("size").alias("n_shingles"), "n_links", "component_id"]
    return linked.select(*columns).unionByName(alone.select(*columns))


def document_shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among the documents: three-word shingles, similarity 0.9."""
    found = similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")
