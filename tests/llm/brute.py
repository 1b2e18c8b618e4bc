"""Plain-Python versions of what the corpus operators return."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
NORMAL = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def spaced_words(text: str | None) -> list[str]:
    return SPACED.findall(text or "")


def normal_words(text: str | None) -> list[str]:
    return NORMAL.findall(lower(text or ""))


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def inside(starts: list[int], size: int) -> set[int]:
    return {i for s in starts for i in range(s, s + size)}


def repeats_removed(texts: list[str | None], size: int) -> list[tuple[int, int, str]]:
    """Words, words removed and text left of each text."""
    split = [spaced_words(t) for t in texts]
    uses = Counter(w for words in split for w in windows(words, size))
    out = []
    for words in split:
        gone = inside([i for i, w in enumerate(windows(words, size)) if uses[w] > 1], size)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def benchmark_hits(texts: list[str | None], items: list[tuple[str, str | None]], size: int = 10) -> list[tuple[int, int, set]]:
    """Words, words hit and items of each text."""
    known = defaultdict(set)
    for item, text in items:
        words = normal_words(text)
        for w in windows(words, min(size, len(words))) if words else []:
            known[w].add(item)
    out = []
    for text in texts:
        words, hit, found = normal_words(text), set(), set()
        for n in {len(k) for k in known}:
            for i, w in enumerate(windows(words, n)):
                if w in known:
                    hit |= inside([i], n)
                    found |= known[w]
        out.append((len(words), len(hit), found))
    return out


def similar_groups(docs: dict[int, str | None], shingle: int, percent: int) -> dict[int, tuple[int, int]]:
    """Size of each document's set and the smallest id linked with it, by comparing all pairs."""
    sets = {}
    for i, text in docs.items():
        words = spaced_words(lower(text or ""))
        sets[i] = set(windows(words, min(shingle, len(words)))) if words else set()
    group = {i: i for i in docs}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in docs}
