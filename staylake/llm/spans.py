"""Spans found in texts: joined as text, and their digest."""

from __future__ import annotations

import hashlib
from bisect import bisect_right

#: Kind, start and end in characters.
Span = tuple[str, int, int]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: list[Span]) -> str:
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def apart(new: list[Span], known: list[Span]) -> list[Span]:
    """The new spans that overlap no known one. Known spans may overlap each other."""
    known = sorted((start, end) for _, start, end in known)
    starts, ends, furthest = [s for s, _ in known], [], 0
    for _, end in known:
        furthest = max(furthest, end)
        ends.append(furthest)
    out = []
    for span in new:
        before = bisect_right(starts, span[2] - 1)
        if not before or ends[before - 1] <= span[1]:
            out.append(span)
    return out


def luhn(digits: str) -> bool:
    """Whether a number passes the check of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0
