"""Plain, slow versions of what the text operators compute, for tests."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import xxhash


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def simhash(text, k=4):
    words = words_of(lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, bits=4):
    """Smallest id reachable over links of at most ``bits`` differing bits."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= bits):
        x, y = find(ids[a]), find(ids[b])
        parent[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def repeated(texts, window):
    """For each text the words kept when windows that start in several places go."""
    split = [words_of(t) for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    result = []
    for words in split:
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if counts[tuple(words[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        result.append([w for w, g in zip(words, gone) if not g])
    return result


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def measures(text):
    words = words_of(text)
    triples = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
    )


def phrase_places(text, phrases):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    places = {p: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for p in phrases}
    return len(words), {p: x for p, x in places.items() if x}


def unigram_scores(texts, held_out):
    """Tokens, known tokens, training tokens and the log10 probability with one added to each count."""
    tokens = [[*words_of(lower(t)), None] for t in texts]
    counts = Counter(t for ts, h in zip(tokens, held_out) if not h for t in ts)
    total, kinds = sum(counts.values()), len(counts)
    return [
        (len(ts), sum(counts[t] > 0 for t in ts), total, float(sum(np.log10((counts[t] + 1) / (total + kinds + 1)) for t in ts)))
        for ts in tokens
    ]


def crc_pieces(ids, capacity):
    return [(i // capacity, i, len(ids[i : i + capacity]), zlib.crc32(np.array(ids[i : i + capacity], "<u4").tobytes())) for i in range(0, len(ids), capacity)]
