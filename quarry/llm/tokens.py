"""Token ids of whole texts, encoding each distinct piece of text only once.

A byte-level BPE tokenizer never lets a token reach from one word into the white space
that follows it. Texts can therefore be cut before each run of white space, and
equal pieces have equal ids. ``PieceEncoder`` keeps the ids of pieces it has met,
so the tokenizer works on new pieces only.
"""

from __future__ import annotations

import numpy as np

from quarry.llm.hashing import Roller, mix

_SLOTS = 1 << 21
_MOST_IDS = 12 << 20


def piece_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start bytes of the pieces: each text's start, and white space after a non-space.

    Where the character before might be Unicode white space, the text is not cut;
    longer pieces have the same ids.
    """
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1 : len(data)] = space[1:] & (data[:-1] > 0x20)
    maybe = np.flatnonzero(cut[:-1])
    maybe = maybe[data[maybe - 1] >= 0x80]
    wide = (data[np.maximum(maybe - 2, 0)] == 0xC2) | np.isin(data[np.maximum(maybe - 3, 0)], (0xE1, 0xE2, 0xE3))
    cut[maybe[wide]] = False
    cut[ends[:-1]] = True
    return np.flatnonzero(cut[:-1])


def gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``flat[start : start + count]``."""
    before = np.cumsum(counts) - counts
    return flat[np.repeat(starts - before, counts) + np.arange(int(counts.sum()))]


class PieceEncoder:
    """Ids by the tokenizers library; the same as encoding each text whole."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        size = self.tokenizer.get_vocab_size()
        # In a byte-level vocabulary one character stands for one byte.
        self.width = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)], dtype=np.int64)
        self.first, self.second = Roller(11), Roller(12)
        self._reset()

    def _reset(self) -> None:
        self.keys = np.zeros((_SLOTS, 2), dtype=np.uint64)
        self.at = np.zeros(_SLOTS, dtype=np.int64)
        self.count = np.zeros(_SLOTS, dtype=np.int64)
        self.flat = np.zeros(1 << 20, dtype=np.uint32)
        self.used = 0

    def _store(self, ids: np.ndarray) -> int:
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return self.used - len(ids)

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and how many each has."""
        texts = [p.decode("utf-8", "replace") for p in pieces]
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        if all(p[0] <= 0x20 and 0x20 < p[-1] < 0x80 for p in pieces):
            # Such pieces keep their ids when joined, which saves a call for each.
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(texts)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            reach, ends = np.cumsum(self.width[ids]), np.cumsum(sizes)
            upto = np.searchsorted(reach, ends, side="right")
            if len(reach) and reach[-1] == ends[-1] and np.array_equal(reach[upto - 1], ends):
                return ids, np.diff(upto, prepend=0)
        lists = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for x in lists for i in x], dtype=np.uint32), np.array([len(x) for x in lists], dtype=np.int64)

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(ends) - 1, dtype=np.int64)
        if self.used > _MOST_IDS:
            self._reset()
        starts = piece_starts(data, ends[:-1][ends[:-1] < ends[1:]].tolist() + [len(data)])
        stops = np.append(starts[1:], len(data))
        keys = np.stack([r.runs(r.sums(data), starts, stops) for r in (self.first, self.second)], axis=1)
        slot = (keys[:, 0] & np.uint64(_SLOTS - 1)).astype(np.int64)
        known = (self.keys[slot] == keys).all(axis=1)
        at, count = self.at[slot], self.count[slot]
        new = np.flatnonzero(~known)
        if len(new):
            _, one, back = np.unique(mix(keys[new, 0]) ^ keys[new, 1], return_index=True, return_inverse=True)
            one = new[one]
            raw = data.tobytes()
            pieces = [raw[a:b] for a, b in zip(starts[one].tolist(), stops[one].tolist(), strict=True)]
            plain = np.array([p[0] <= 0x20 and 0x20 < p[-1] < 0x80 for p in pieces])
            one_at, one_count = np.zeros(len(one), dtype=np.int64), np.zeros(len(one), dtype=np.int64)
            groups = [np.flatnonzero(plain)[i : i + 2000] for i in range(0, int(plain.sum()), 2000)]
            for group in [*groups, np.flatnonzero(~plain)]:
                if len(group):
                    ids, counts = self._encode([pieces[i] for i in group])
                    one_at[group] = self._store(ids) + np.cumsum(counts) - counts
                    one_count[group] = counts
            self.keys[slot[one]] = keys[one]
            self.at[slot[one]], self.count[slot[one]] = one_at, one_count
            at[new], count[new] = one_at[back], one_count[back]
        text = np.searchsorted(ends, starts, side="right") - 1
        per_text = np.bincount(text, weights=count, minlength=len(ends) - 1).astype(np.int64)
        return gather(self.flat, at, count), per_text
