"""License notices in texts, also with small errors.

Known phrases are found as they stand. A phrase with a few wrong characters
still holds one piece of it unchanged when it is cut into one piece more than
there are errors. Those pieces are searched for exactly, and only where one
stands does a search with bounded errors confirm the phrase and its place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from staylake.llm.texts import ALPHANUMERIC, map_texts

#: Phrases, as normal words, and the labels they stand for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that are looked for with errors. "cc by" isn't among them: with one
#: wrong letter it is other words.
NOTICES = {
    "apache license": "apache",
    "mit license": "mit",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license": "apache",
    "creative commons attribution": "cc-by",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
}

#: One error is allowed for so many characters of a notice.
CHARACTERS_PER_ERROR = 12

#: A shorter notice has one error too if so many characters follow its first
#: word. That word has to be right: "it license" doesn't speak of MIT.
LEAST_REST = 7

_NORMAL = bytes(bytes([b]).lower()[0] if ALPHANUMERIC[b] else 32 for b in range(256))


def pieces(phrase: bytes, errors: int) -> list[tuple[int, bytes]]:
    """A phrase cut into ``errors + 1`` pieces, with their places."""
    cuts = np.linspace(0, len(phrase), errors + 2).astype(int).tolist()
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


class Notices:
    """A search for notices with bounded errors in texts of normal words."""

    def __init__(self, notices: dict[str, str]):
        self.notices = []
        for phrase, label in notices.items():
            whole, head = phrase.encode(), b""
            errors = len(phrase) // CHARACTERS_PER_ERROR
            if not errors and len(phrase.partition(" ")[2]) >= LEAST_REST:
                whole, errors = b" " + whole, 1
                head = whole[:whole.index(b" ", 1)]
            exact, rest = (regex.escape(part, literal_spaces=True) for part in (head, whole[len(head):]))
            pattern = regex.compile(b"(?be)" + exact + b"(?:" + rest + b"){e<=%d}" % errors)
            self.notices.append((whole, label, errors, pattern, [(0, head)] if head else pieces(whole, errors)))

    def find(self, text: bytes) -> list[tuple[int, int, str, float]]:
        """Start, end, label and similarity (0 to 1) of each notice."""
        found = set()
        for phrase, label, errors, pattern, seeds in self.notices:
            for offset, seed in seeds:
                at = text.find(seed)
                while at >= 0:
                    start = max(0, at - offset - errors)
                    match = pattern.search(text, start, min(len(text), at - offset + len(phrase) + errors))
                    if match:
                        found.add((*match.span(), label, 1 - sum(match.fuzzy_counts) / len(phrase)))
                    at = text.find(seed, at + 1)
        return sorted(found)


def outermost(spans: set[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans in order, without those inside another of the same label."""
    found, reached = [], {}
    for first, last, label in sorted(spans, key=lambda s: (s[0], -s[1], s[2])):
        if last > reached.get(label, -1):
            found.append((first, last, label))
            reached[label] = last
    return found


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """License phrases and notices in each whole text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. Returns ``keep`` with ``n_words``; ``n_base``, the places where
    a phrase's words stand one after another; ``first_word`` and ``last_word``,
    the least and greatest word that one starts at (null without any);
    ``base_labels`` and ``labels``, those of the phrases and those of the
    notices too, sorted and joined by commas; ``notices``, the notices as
    ``label:first word:last word``; and ``score``, the similarity of the best
    match (0 without any). Null and empty texts have none.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices

    def kernel():
        search = Notices(notices)
        exact = [(b" " + p.encode() + b" ", label) for p, label in phrases.items()]

        def found(text: bytes) -> tuple:
            words = text.translate(_NORMAL).split()
            normal = b" " + b" ".join(words) + b" "
            spaces = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
            before = lambda at: int(np.searchsorted(spaces, at))  # spaces before a place
            places, labels = [], set()
            for phrase, label in exact:
                at = normal.find(phrase)
                while at >= 0:
                    places.append(before(at))
                    labels.add(label)
                    at = normal.find(phrase, at + 1)
            fuzzy = search.find(normal)
            spans = outermost({(before(max(a, 1)) - 1 + (normal[a:a + 1] == b" " and a > 0),
                                before(b) - 1 - (normal[b - 1:b] == b" "), label) for a, b, label, _ in fuzzy})
            every = labels | {label for _, _, label, _ in fuzzy}
            return (len(words), len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted(labels)), ",".join(sorted(every)), ",".join(f"{x}:{a}:{b}" for a, b, x in spans),
                    1.0 if places else max((s for *_, s in fuzzy), default=0.0))

        kinds = [pa.int64()] * 4 + [pa.string()] * 3 + [pa.float64()]
        return lambda texts: [pa.array(c, t) for c, t in zip(zip(*map(found, texts.cast(pa.binary()).to_pylist())), kinds)]

    return map_texts(docs, kernel, "n_words long, n_base long, first_word long, last_word long, base_labels string, "
                     "labels string, notices string, score double", keep=keep)
