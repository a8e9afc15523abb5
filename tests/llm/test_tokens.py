"""Token files and sampled segmentations: exact round trips and sampling frequencies."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import sampled_pieces, token_files
from quarry.llm.hashing import text_buffer
from quarry.llm.tokens import PieceEncoder
from quarry.session import new_output_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")
PARTS = ["a", "the", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", " é", "ß", "23", "'s", "!", "<|endoftext|>", "漢", "😀", "\x00", "▁"]


def odd_texts(count, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(count)] + [None, "", " ", "x" * 5000]


def test_pieces_have_the_ids_of_whole_texts():
    encoder = PieceEncoder(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for seed in range(20):
        texts = odd_texts(100, seed)
        ids, counts = encoder.encode(*text_buffer(pa.array(texts, pa.string())))
        whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [w.ids for w in whole]


def test_token_files_read_back(spark):
    tokenizer = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = [(i * 3 % 101, t) for i, t in enumerate(odd_texts(90))] + [(None, "no key")]
    folder = new_output_dir(spark, "tokens")
    manifest = token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, tokenizer)
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, folder).collect()}
    encoder, start = PieceEncoder(tokenizer).tokenizer, 0
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert got[key] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    with open(f"{folder.removeprefix('file://')}/dictionary", "rb") as f:
        dictionary = f.read()
    files = [token_files.TokenFile(r.path, dictionary) for r in manifest.collect()]
    holder = next(f for f in files if 3 in f.doc_ids)
    assert len(holder.find(3)) == got[3][1]
    with pytest.raises(KeyError):
        holder.find(-5)


def test_samples_are_distinct_decode_and_follow_the_distribution():
    pieces = sampled_pieces.Pieces(os.path.join(FOLDER, "piece_bpe_32k.model"))
    runs, estimate = defaultdict(list), 0.0
    for row, _, ids, log_probability, perturbed, inclusion in sampled_pieces.sample_texts(
        pa.array(["ion on"] * 4000), np.arange(4000), 3, pieces
    ):
        runs[row].append((tuple(ids), log_probability, perturbed, inclusion))
    for found in runs.values():
        assert len({f[0] for f in found}) == 3 and sorted((f[2] for f in found), reverse=True) == [f[2] for f in found]
        # Weighed by inclusion, a sample stands for all segmentations.
        estimate += sum(np.exp(f[1] - f[3]) for f in found)
    first = Counter(found[0][0] for found in runs.values())
    chance = {f[0]: np.exp(f[1]) for found in runs.values() for f in found}
    for ids, count in first.items():
        assert count / 4000 == pytest.approx(chance[ids], abs=0.03)
    assert estimate / 4000 == pytest.approx(1, abs=0.05)


def test_segmentations_decode(spark):
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    rows = list(enumerate(odd_texts(60)))
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, sample string")
    found = sampled_pieces.sample_segmentations(table, model)
    assert found.where("not decodes").count() == 0
    again = sampled_pieces.sample_segmentations(table.repartition(7), model)
    assert sorted(map(tuple, found.select("doc_id", "sample", "ids").collect())) == sorted(
        map(tuple, again.select("doc_id", "sample", "ids").collect())
    )
    texts = {(r.doc_id, r.text) for r in sampled_pieces.decode_segmentations(found, model).collect()}
    assert texts == {(i, t or "") for i, t in rows}
