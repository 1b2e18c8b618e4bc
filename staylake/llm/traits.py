"""Numbers that describe how a passage is written, whatever its language."""

from __future__ import annotations

import numpy as np

from staylake.llm.texts import Words, totals

#: What :func:`traits` returns, in this order.
TRAITS = ("words", "word_length", "capitals", "digits", "symbols", "exclamations", "punctuation",
          "repeated_words", "alternating_words")

SYMBOLS = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
_CLASSES = [np.array([chr(b) in chars for b in range(256)]) for chars in
            ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>", "!?", ".,;:'\"()-")]


def characters(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a character."""
    return (data & 0xC0) != 0x80


def traits(words: Words, hashes: np.ndarray, bounds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``TRAITS`` for each passage between two neighbouring bounds.

    ``first`` holds the index of the first word of each passage, and the end.
    Kinds of characters count as shares of all characters in words, repeated
    words as shares of the words. A passage without words has zeros.
    """
    inside = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(inside, words.start, 1)
    np.subtract.at(inside, words.end, 1)
    letters = characters(words.data) & (np.cumsum(inside[:-1], dtype=np.int8) > 0)
    count, length = np.diff(first), totals(letters, bounds)
    shares = [totals(kind[words.data], bounds) / np.maximum(length, 1) for kind in _CLASSES]
    same = []
    for back in (1, 2):
        equal = np.zeros(len(hashes), bool)
        equal[back:] = hashes[back:] == hashes[:-back]
        same.append(totals(equal, first) / np.maximum(count, 1))
    return np.stack([np.log1p(count) / 5, length / np.maximum(count, 1) / 10, *shares, *same], axis=1)
