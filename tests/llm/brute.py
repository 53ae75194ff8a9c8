"""Plain reference versions of the corpus operators, for small inputs."""

import re
from collections import Counter, defaultdict


def components(sets, similarity):
    """Smallest id reachable over links between shingle sets, by comparing all pairs."""
    ids = list(sets)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for n, a in enumerate(ids):
        for b in ids[:n]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= similarity * max(len(x), len(y)):
                if 100 * len(x & y) >= similarity * len(x | y):
                    p, q = sorted((find(a), find(b)))
                    root[q] = p
    return {i: find(i) for i in ids}


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def repeats(texts, match):
    """Per text the flags of bytes covered by a string of ``match`` bytes that starts twice or more."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + match] for t in texts for i in range(len(t) - match + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - match + 1):
            if count[t[i:i + match]] > 1:
                gone[i:i + match] = [True] * match
        out.append(gone)
    return out


def later_runs(docs, run, chars=10 ** 9):
    """Lines in a run of ``run`` lines, or of fewer with ``chars`` characters, which an earlier place has."""
    first, gone = {}, defaultdict(set)
    for i, t in sorted(docs):
        full = [(k, x.strip()) for k, x in enumerate((t or "").split("\n")) if x.strip()]
        for size in range(1, run + 1):
            for n in range(len(full) - size + 1):
                key = tuple(x for _, x in full[n:n + size])
                if size < run and sum(map(len, key)) < chars:
                    continue
                if first.setdefault(key, (i, n)) != (i, n):
                    gone[i] |= {k for k, _ in full[n:n + size]}
    return gone
