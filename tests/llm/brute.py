"""Plain restatements of what the corpus operators find, for small inputs."""

import re
from collections import Counter, defaultdict
from itertools import combinations

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return SPACE.findall(text or "")


def components(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def similar(rows, width, percent):
    lower = {i: words("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")) for i, t in rows}
    sets = {i: {tuple(w[j : j + width]) for j in range(max(1, len(w) - width + 1))} if w else set() for i, w in lower.items()}
    common, holders = Counter(), defaultdict(list)
    for i, shingles in sets.items():
        for s in shingles:
            holders[s].append(i)
    for ids in holders.values():
        common.update(combinations(sorted(ids), 2))
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= percent * len(sets[a] | sets[b])]
    count = Counter(i for link in links for i in link)
    named = components(sets, links)
    return {i: (len(s), count[i], named[i]) for i, s in sets.items()}


def without_repeats(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        w = words(text)
        gone = [False] * len(w)
        for p in range(len(w) - length + 1):
            window = tuple(w[p : p + length])
            if window in seen:
                gone[p : p + length] = [True] * length
            seen.add(window)
        out[i] = (" ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone))
    return out


def without_strings(rows, length):
    texts = {i: (t or "").encode() for i, t in rows}
    count = Counter(t[p : p + length] for t in texts.values() for p in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if count[t[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        spans = sum(1 for j, g in enumerate(gone) if g and (j == 0 or not gone[j - 1]))
        out[i] = (bytes(x for x, g in zip(t, gone) if not g), len(t), sum(gone), spans)
    return out
