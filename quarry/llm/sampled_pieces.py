"""Sampled SentencePiece segmentations without replacement, and their decoding.

A text's segmentations are the paths of a lattice of vocabulary pieces. Adding Gumbel noise
to the log-probabilities of all paths and taking the ``k`` highest samples ``k`` distinct
segmentations without replacement. The noise of single paths is never drawn: an A-star
search keeps regions of the lattice, each with the highest perturbed score that any of its
paths has, opens the best region, follows one path through it and splits what is left.

Pieces never reach from one word into the next, so the lattice is a chain of word
lattices, which are built once per distinct word. All random numbers are hashes of the
row's key and the place in the text: results don't depend on partitioning or retries.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashing import Roller, mix, slices, text_buffer
from quarry.llm.tokens import gather
from quarry.session import ship_package
from quarry.sources.tables import read_table

SAMPLES = 2
_SLICE = 1 << 19
_LONGEST = 16
_SPACE, _NEWLINE, _MARK = 0x20, 0x0A, 0x2581
_ROLL = Roller(51)
# Added to code points, so that a zero character changes a hash.
_ONE = np.uint64(1)
_loaded: dict[str, "Pieces"] = {}


class Pieces:
    """Vocabulary of a SentencePiece model with a probability for every piece.

    The model ranks its pieces by frequency; probabilities follow Zipf's law over the ranks.
    Characters outside the vocabulary are spelled in byte pieces.
    """

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.byte = model.piece_to_id("<0x00>")
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = np.array([i for i in range(size) if not any(test(i) for test in special)])
        texts = [model.id_to_piece(int(i)).replace(chr(_MARK), " ") for i in ids]
        rank = np.minimum([-model.get_score(int(i)) for i in ids], size)
        weight = 1 / (rank + 1)
        self.log_weight = np.log(weight / weight.sum()).astype(np.float32)
        self.byte_weight = float(self.log_weight.min())
        self.ids = ids.astype(np.int32)
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
        ends = np.cumsum([len(t) for t in texts])
        keys = _ROLL.runs(_ROLL.sums(codes + _ONE), np.concatenate([[0], ends[:-1]]), ends)
        # Three tables by different bits: what finds its slot taken goes to the next one.
        self.tables, left = [], np.arange(len(ids))
        for shift in (0, 20, 40):
            slot = (keys[left] >> np.uint64(shift)) & np.uint64((1 << 18) - 1)
            _, one = np.unique(slot, return_index=True)
            held, place = np.zeros(1 << 18, dtype=np.uint64), np.zeros(1 << 18, dtype=np.int32)
            held[slot[one]], place[slot[one]] = keys[left[one]], left[one]
            self.tables.append((np.uint64(shift), held, place))
            left = np.delete(left, one)
        assert not len(left)
        # Most strings are no pieces; a small table turns most of them away.
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[keys >> np.uint64(44)] = True
        raw = [b"" for _ in range(size)]
        for i, text in zip(ids, texts, strict=True):
            raw[i] = text.encode()
        for i in range(256):
            raw[self.byte + i] = bytes([i])
        self.raw = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.width = np.array([len(r) for r in raw])
        self.place = np.cumsum(self.width) - self.width

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each piece in ``ids``, -1 where there is none."""
        found = np.full(len(keys), -1, dtype=np.int32)
        some = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
        keys = keys[some]
        for shift, held, place in self.tables:
            slot = (keys >> shift) & np.uint64((1 << 18) - 1)
            hit = held[slot] == keys
            found[some[hit]] = place[slot[hit]]
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        """Text of a segmentation; the mark before the first word is no part of it."""
        return gather(self.raw, self.place[ids], self.width[ids]).tobytes()[1:]


class Lattice:
    """Lattices of the distinct words of some texts.

    Nodes are places between characters, numbered by the characters ``left`` up to the word's
    end and then by word, longest first. Edge ``l`` of a node leads ``l + 1`` characters on;
    ``reach[node, l]`` is the probability of an edge up to ``l``, given that the path is at the node.
    """

    def __init__(self, codes: np.ndarray, sums: np.ndarray, starts: np.ndarray, counts: np.ndarray, pieces: Pieces) -> None:
        longest = np.argsort(-counts, kind="stable")
        ends, sizes = (starts + counts)[longest], counts[longest]
        most = int(sizes[0]) if len(sizes) else 0
        # Words of at least each length, which come first in the order.
        self.words = np.searchsorted(-sizes, -np.arange(most + 1), side="right")
        self.base = np.cumsum(self.words) - self.words
        nodes = int(self.words.sum())
        self.left = np.repeat(np.arange(most + 1), self.words)
        place = ends[np.arange(nodes) - self.base[self.left]] - self.left
        self.codes = codes[np.minimum(place, max(len(codes) - 1, 0))]
        self.first = np.empty(len(counts), dtype=np.int64)
        self.first[longest] = self.base[sizes] + np.arange(len(sizes))
        log = np.full((nodes, _LONGEST), -np.inf, dtype=np.float32)
        self.ids = np.full((nodes, _LONGEST), -1, dtype=np.int32)
        for size in range(1, min(most, _LONGEST) + 1):
            low = self.base[size]
            found = pieces.find(_ROLL.runs(sums, place[low:], place[low:] + size))
            hit = np.flatnonzero(found >= 0)
            log[low + hit, size - 1] = pieces.log_weight[found[hit]]
            self.ids[low + hit, size - 1] = pieces.ids[found[hit]]
            if size == 1:
                log[low + np.flatnonzero(found < 0), 0] = pieces.byte_weight
        # Total log-probability of the ways from each node to its word's end.
        onward = np.zeros(nodes)
        for left in range(1, most + 1):
            low, count, steps = self.base[left], self.words[left], min(left, _LONGEST)
            total = np.empty((steps, count))
            for size in range(1, steps + 1):
                after = self.base[left - size]
                np.add(log[low : low + count, size - 1], onward[after : after + count], out=total[size - 1])
            best = total.max(axis=0)
            share = np.cumsum(np.exp((total - best).astype(np.float32)), axis=0)
            onward[low : low + count] = best + np.log(share[-1])
            log[low : low + count, :steps] = (share / share[-1]).T
            log[low : low + count, steps:] = 1
        self.reach = log
        self.reach[:, -1] = 1

    def after(self, nodes, edges):
        """The nodes that edges lead to."""
        left = self.left[nodes]
        return nodes - self.base[left] + self.base[left - edges - 1]

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
        """A random path from each node to its word's end.

        Returns nodes and edges of the paths one after another, the log-probability of each edge,
        and the length of each path.
        """
        active, at, steps = np.arange(len(nodes)), nodes.copy(), []
        active = active[self.left[at] > 0]
        length = np.zeros(len(nodes), dtype=np.int64)
        while len(active):
            here = at[active]
            noise = mix(seeds[active] + self.left[here].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            reach = self.reach.take(here, axis=0)
            # Sixteen truth values are two 64-bit numbers, whose bits are quick to count.
            below = (reach <= _uniform(noise).astype(np.float32)[:, None]).view(np.uint64)
            edge = np.bitwise_count(below).sum(axis=1, dtype=np.int64)
            edge = np.minimum(edge, np.minimum(self.left[here], _LONGEST) - 1)
            row = np.arange(0, reach.size, _LONGEST) + edge
            chance = reach.ravel().take(row).astype(np.float64) - np.where(edge > 0, reach.ravel().take(row - 1), 0)
            steps.append((active, here, edge, np.log(np.maximum(chance, 1e-12))))
            at[active] = self.after(here, edge)
            length[active] += 1
            active = active[self.left[at[active]] > 0]
        before = np.cumsum(length) - length
        path, edges = np.zeros(int(length.sum()), dtype=np.int64), np.zeros(int(length.sum()), dtype=np.int64)
        logs = np.zeros(len(path))
        for i, (who, here, edge, log) in enumerate(steps):
            place = before[who] + i
            path[place], edges[place], logs[place] = here, edge, log
        return path, edges, logs, length

    def log_probability(self, path: np.ndarray, edges: np.ndarray) -> np.ndarray:
        before = np.where(edges > 0, self.reach[path, edges - 1], 0)
        return np.log(np.maximum(self.reach[path, edges].astype(np.float64) - before, 1e-12))

    def spell(self, path: np.ndarray, edges: np.ndarray, pieces: Pieces) -> np.ndarray:
        """Piece ids along a path, with byte pieces for unknown characters."""
        ids = self.ids.ravel().take(path * _LONGEST + edges)
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids
        spelled = [np.frombuffer(chr(int(c)).encode(), np.uint8).astype(np.int32) + pieces.byte for c in self.codes[path[unknown]]]
        parts, last = [], 0
        for i, piece in zip(unknown, spelled, strict=True):
            parts += [ids[last:i], piece]
            last = i + 1
        return np.concatenate([*parts, ids[last:]])


def _uniform(noise: np.ndarray) -> np.ndarray:
    return ((noise >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _highest(log_mass: float, bound: float, noise: float) -> float:
    """Highest perturbed score of a region of some mass, given that it is below ``bound``."""
    return float(log_mass - np.log(np.exp(log_mass - bound) - np.log(noise)))


def _mixed(x: int) -> int:
    """``mix`` for a single number."""
    every = (1 << 64) - 1
    x &= every
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & every
    x = (x ^ x >> 27) * 0x94D049BB133111EB & every
    return x ^ x >> 31


class _Search:
    """Regions of one text's lattice that no sample has opened yet.

    A region is all paths that leave path ``which`` at one of its steps from ``low`` up to
    ``high``; a region of one step may also exclude some edges there.
    """

    def __init__(self, seed: int) -> None:
        self.seed, self.drawn, self.regions, self.paths = seed, 0, [], []

    def noise(self) -> float:
        self.drawn += 1
        return ((_mixed(self.seed ^ self.drawn * 0xD1B54A32D192ED03) >> 11) + 0.5) / (1 << 53)

    def add(self, which: int, low: int, high: int, log_mass: float, bound: float, used: tuple[int, ...] = ()) -> None:
        if low < high and log_mass > -1e9:
            self.regions.append((_highest(log_mass, bound, self.noise()), which, low, high, used))

    def open_later(self, which: int, low: int, high: int, bound: float) -> None:
        """Add the paths that leave path ``which`` within some steps."""
        total = self.paths[which][2]
        share = -np.expm1(total[high] - total[low]) if high > low else 0.0
        if share > 1e-12:
            self.add(which, low, high, float(total[low] + np.log(share)), bound)


def _leave(search: _Search, lattice: Lattice, region: tuple) -> tuple[int, int, int, float] | None:
    """Where a region's best path leaves its parent path, and by which edge."""
    bound, which, low, high, used = region
    path, edges, total = search.paths[which]
    if used:
        step = low
    else:
        share = -np.expm1(total[high] - total[low])
        fall = np.log1p(-search.noise() * share)
        step = low + int(np.searchsorted(-(total[low + 1 : high + 1] - total[low]), -fall))
        step = min(step, high - 1)
        search.open_later(which, low, step, bound)
        search.open_later(which, step + 1, high, bound)
        used = (int(edges[step]),)
    chance = np.diff(lattice.reach[path[step]].astype(np.float64), prepend=0)
    chance[list(used)] = 0
    chance[int(lattice.left[path[step]]) :] = 0
    if chance.sum() <= 1e-12:
        return None
    edge = int(np.searchsorted(np.cumsum(chance) / chance.sum(), search.noise()))
    edge = min(edge, _LONGEST - 1)
    chance[edge] = 0
    if chance.sum() > 1e-12:
        search.add(which, step, step + 1, float(total[step] + np.log(chance.sum())), bound, (*used, edge))
    return which, step, edge, bound


def sample_texts(column: pa.Array, seeds: np.ndarray, count: int, pieces: Pieces) -> Iterator[tuple]:
    """``count`` distinct segmentations of each text, fewer if it has no more.

    Yields row, sample number, ids, log-probability, perturbed score and log of the inclusion
    score, in the order of falling perturbed scores for each row.
    """
    data, ends = text_buffer(column)
    texts = np.flatnonzero(np.diff(ends))
    whole = data.tobytes()
    marked = [(b" " + whole[ends[i] : ends[i + 1]]).decode("utf-8", "replace") for i in texts]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    edges = np.concatenate([[0], np.cumsum([len(t) for t in marked])]).astype(np.int64)
    # A space that is in the text stays apart from the mark that the text might hold itself.
    space, newline = codes == _SPACE, codes == _NEWLINE
    cut = np.zeros(len(codes) + 1, dtype=bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | newline[1:] | newline[:-1]
    cut[edges] = True
    starts = np.flatnonzero(cut[:-1])
    sizes = np.diff(np.append(starts, len(codes)))
    sums = _ROLL.sums(codes + _ONE)
    keys = _ROLL.runs(sums, starts, starts + sizes)
    _, one, word = np.unique(keys, return_index=True, return_inverse=True)
    lattice = Lattice(codes, sums, starts[one], sizes[one], pieces)
    nodes = lattice.first[word]
    upto = np.searchsorted(starts, edges)
    text_of = np.repeat(np.arange(len(texts)), np.diff(upto))
    place = (starts - edges[text_of]).astype(np.uint64)
    seeds = mix(seeds.astype(np.uint64))
    searches = [_Search(int(seeds[i])) for i in texts]
    opened: list[tuple[int, int, int, float] | None] = [None] * len(texts)
    alive = np.arange(len(texts))
    found: list[list[tuple]] = [[] for _ in texts]

    for sample in range(count):
        # Paths of all texts at once: whole ones first, later from where they leave another.
        begin, head = upto[:-1].copy(), {}
        some = np.zeros(len(starts), dtype=bool)
        origin = nodes.copy()
        for i in alive:
            if sample:
                which, step, edge, _ = opened[i]
                path, taken, _ = searches[i].paths[which]
                after = int(lattice.after(path[step], edge))
                # The step's word: words of the path end where no characters are left.
                done = int((lattice.left[path[:step]] == taken[:step] + 1).sum())
                begin[i] = upto[i] + done
                origin[begin[i]] = after
                head[i] = (np.append(path[:step], path[step]), np.append(taken[:step], edge))
            some[begin[i] : upto[i + 1]] = True
        places = np.flatnonzero(some)
        noise = mix(seeds[texts[text_of[places]]] ^ mix(place[places] + np.uint64(sample << 40)))
        path, taken, logs, length = lattice.walk(origin[places], noise)
        per_text = np.bincount(text_of[places], weights=length, minlength=len(texts)).astype(np.int64)
        stop = np.cumsum(per_text)
        for i in alive:
            part, search = slice(stop[i] - per_text[i], stop[i]), searches[i]
            own, own_taken, own_logs, low = path[part], taken[part], logs[part], 0
            if sample:
                own, own_taken = np.concatenate([head[i][0], own]), np.concatenate([head[i][1], own_taken])
                low = len(head[i][0])
                own_logs = np.concatenate([lattice.log_probability(*head[i]), own_logs])
                bound = opened[i][3]
            else:
                bound = -float(np.log(-np.log(search.noise())))
            total = np.concatenate([[0.0], np.cumsum(own_logs, dtype=np.float64)])
            search.paths.append((own, own_taken, total))
            search.open_later(len(search.paths) - 1, low, len(own), bound)
            found[i].append((lattice.spell(own, own_taken, pieces), float(total[-1]), bound))
        going = []
        for i in alive:
            opened[i] = None
            while searches[i].regions and opened[i] is None:
                best = max(searches[i].regions)
                if sample == count - 1:
                    opened[i] = (0, 0, 0, best[0])
                    break
                searches[i].regions.remove(best)
                opened[i] = _leave(searches[i], lattice, best)
            if opened[i] is not None:
                going.append(i)
        alive = np.array(going, dtype=np.int64)

    for i, row in enumerate(texts):
        # The score of the best path left out is the threshold of the sample.
        threshold = opened[i][3] if opened[i] is not None else -np.inf
        for number, (ids, log_probability, perturbed) in enumerate(found[i]):
            rate = log_probability - threshold
            inclusion = 0.0 if rate > 30 else float(rate if rate < -30 else np.log(-np.expm1(-np.exp(rate))))
            yield int(row), number, ids, log_probability, perturbed, inclusion
    for row in np.flatnonzero(np.diff(ends) == 0):
        yield int(row), 0, np.zeros(0, np.int32), 0.0, 0.0, 0.0


_SCHEMA = pa.schema(
    [
        ("row", pa.int64()),
        ("sample", pa.int32()),
        ("ids", pa.list_(pa.int32())),
        ("log_probability", pa.float64()),
        ("perturbed", pa.float64()),
        ("log_inclusion", pa.float64()),
        ("decodes", pa.bool_()),
    ]
)


def _pieces(model_file: str) -> Pieces:
    if model_file not in _loaded:
        _loaded[model_file] = Pieces(model_file)
    return _loaded[model_file]


def sample_segmentations(
    documents: DataFrame, model_file: str, count: int = SAMPLES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``count`` distinct segmentations of every text, sampled without replacement.

    One row per text and sample: ``key``, ``sample`` (from 0), ``ids``, ``log_probability``,
    ``perturbed`` (the Gumbel-perturbed score, falling), ``log_inclusion`` (log of the
    probability to be in such a sample, for weighing estimates) and ``decodes`` (whether decoding
    the ids gives the text back).

    Texts with fewer segmentations have fewer rows; null and empty texts have one without
    ids. The key seeds the noise: rows with equal key and text have equal samples. An empty table
    gives an empty result.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(key).alias("seed"), F.col(text).alias("text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_file)
        for batch in slices(batches, "text", _SLICE):
            data, ends = text_buffer(batch.column("text"))
            whole = data.tobytes()
            columns = [[] for _ in _SCHEMA]
            for found in sample_texts(batch.column("text"), batch.column("seed").to_numpy(), count, pieces):
                same = pieces.decode(found[2]) == whole[ends[found[0]] : ends[found[0] + 1]]
                for values, value in zip(columns, (*found, same), strict=True):
                    values.append(value)
            arrays = [pa.array(v, t.type) for v, t in zip(columns, _SCHEMA, strict=True)]
            owner = batch.column("key").take(arrays[0])
            yield pa.RecordBatch.from_arrays([owner, *arrays[1:]], names=["key", *_SCHEMA.names[1:]])

    kind = dict(rows.dtypes)["key"]
    sampled = rows.mapInArrow(
        sample,
        f"key {kind}, sample int, ids array<int>, log_probability double, perturbed double, log_inclusion double, decodes boolean",
    )
    return sampled.withColumnRenamed("key", key)


def decode_segmentations(segmentations: DataFrame, model_file: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """``segmentations`` with the text of column ``ids`` in column ``into``.

    Null ids give a null text. A column that already has the name ``into`` is replaced.
    """
    ship_package(segmentations.sparkSession)

    @F.pandas_udf("string")
    def decode(column):
        pieces = _pieces(model_file)
        return column.map(lambda x: None if x is None else pieces.decode(np.asarray(x, dtype=np.int64)).decode("utf-8", "replace"))

    return segmentations.withColumn(into, decode(F.col(ids)))


def document_segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; by default TOKENIZER_DIR names it.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(read_table(spark, data_dir, "documents"), model)
