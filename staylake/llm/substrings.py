"""Removing passages that repeat across a corpus, by equal hashes of blocks.

Every document is cut into blocks at places that its content decides, so that
equal passages are cut alike wherever they stand, and the blocks are indexed by
their content over the whole cluster. All words of a block that has an equal
elsewhere are repeated.

A repeated passage can begin or end inside a block. Such a block has no equal,
though its seed (the eight words that decided the cut) occurs elsewhere, and
only there are single windows compared.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.texts import Words, covered, map_texts, range_hashes, whole_windows, window_hashes
from staylake.session import written

#: Words that decide where a block is cut.
SEED = 8


def blocks(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows and seed of each block, and whether the
    seed occurs in it twice, as it does where a window repeats inside a block.

    The seed of a window of words is the least hash of the ``SEED`` words in a
    row that it holds. Consecutive windows with the same seed are a block, so
    each window lies in one block, and equal windows have equal seeds.
    """
    whole = whole_windows(words.first, window)
    if not len(whole):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    places = window_hashes(hashes, SEED)
    least, width, target = places, 1, window - SEED + 1
    while width < target:
        step = min(width, target - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    begins = whole & np.concatenate(([True], (least[1:] != least[:-1]) | ~whole[:-1]))
    start = np.flatnonzero(begins)
    before = np.concatenate(([0], np.cumsum(whole)))
    length = np.diff(np.concatenate((before[start], before[-1:])))
    if not len(start):
        return start, length, least[start], start > 0
    size = length + target - 1
    first = np.cumsum(size) - size
    inside = np.repeat(start - first, size) + np.arange(size.sum())
    seeds = np.add.reduceat((places[inside] == np.repeat(least[start], size)).astype(np.int64), first)
    return start, length, least[start], seeds > 1


def block_index(docs: DataFrame, window: int) -> DataFrame:
    """``doc_key, start, windows, seed, periodic, content`` of every block of every document."""
    def kernel():
        def index(texts: pa.Array) -> tuple:
            words = Words(texts)
            hashes = words.hashes()
            start, length, seed, periodic = blocks(words, hashes, window)
            content = range_hashes(hashes, start, start + length + window - 1)
            text = np.searchsorted(words.first, start, side="right") - 1
            return text, start - words.first[text], length, seed.view(np.int64), periodic, content.view(np.int64)
        return index

    return map_texts(docs, kernel, "start long, windows long, seed long, periodic boolean, content long", keep=("doc_key",), flat=True)


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """``doc_key, start, windows``: runs of windows whose words also start elsewhere."""
    index = block_index(docs, window)
    # Most seeds occur once. What is left of the index is small enough to keep.
    seeds = index.groupBy("seed").agg(F.count("*").alias("uses"), F.max("periodic").alias("periodic")).filter(
        "uses > 1 or periodic").select("seed")
    found = written(index.join(seeds, "seed", "left_semi"))
    place = F.struct("doc_key", "start", "windows")
    contents = found.groupBy("seed", "content").agg(
        F.count("*").alias("uses"), F.max("periodic").alias("periodic"), F.min(place).alias("first"))
    # Blocks with an equal elsewhere.
    copied = found.join(contents.filter("uses > 1").select("seed", "content"), ["seed", "content"], "left_semi").select(
        "doc_key", "start", "windows")
    # One block of each content, where a seed has several of which one is new.
    # A new block can also repeat a window within itself.
    mixed = contents.groupBy("seed").agg(F.count("*").alias("contents"), F.min("uses").alias("least")).filter(
        "contents > 1 and least = 1").select("seed")
    boundary = contents.join(mixed, "seed", "left_semi")
    periodic = contents.filter("uses = 1 and periodic")
    compared = boundary.select("first.*").unionByName(periodic.select("first.*")).distinct()
    parts = compared.groupBy("doc_key").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("lengths"))

    def kernel():
        def single_windows(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> tuple:
            words = Words(texts)
            every = window_hashes(words.hashes(), window)
            text, at = positions(words, starts, lengths)
            return text, at - words.first[text], every[at].view(np.int64)
        return single_windows

    windows = map_texts(docs.join(parts, "doc_key"), kernel, "start long, content long", keep=("doc_id", "doc_key"),
                        also=("starts", "lengths"), flat=True)
    again = windows.groupBy("content").agg(F.count("*").alias("uses")).filter("uses > 1").select("content")
    return copied.unionByName(windows.join(again, "content", "left_semi").select(
        "doc_key", "start", F.lit(1).cast("long").alias("windows")))


def positions(words: Words, starts: pa.Array, lengths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's index and each word position in its spans of ``lengths`` words."""
    count = np.diff(starts.offsets.to_numpy())
    text = np.repeat(np.arange(len(starts)), count)
    start = starts.flatten().to_numpy() + words.first[text]
    length = lengths.flatten().to_numpy()
    ahead = np.concatenate(([0], np.cumsum(length)))
    return np.repeat(text, length), np.repeat(start - ahead[:-1], length) + np.arange(ahead[-1])


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Documents without the passages that occur more than once in the corpus.

    A word goes if it lies in ``window`` consecutive words whose sequence also
    starts anywhere else, in the same document or another. Words are split at
    white space and compared unchanged. Returns ``doc_id, n_words, n_removed,
    kept_text`` (the words left, joined by one space).

    All copies of a passage go, so a repeated row loses all its text. Null
    texts, and texts shorter than a window, lose nothing. Passages are compared
    by 64-bit hashes of their words.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    spans = repeated_spans(keyed, window).groupBy("doc_key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("lengths"))
    empty = F.array().cast("array<long>")
    parsed = keyed.join(spans, "doc_key", "left").withColumns(
        {"starts": F.coalesce("starts", empty), "lengths": F.coalesce("lengths", empty)})

    def kernel():
        def kept(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> tuple:
            words = Words(texts)
            _, at = positions(words, starts, lengths)
            gone = covered(at, window, len(words.start))
            keep, removed, left = ~gone, np.zeros(len(texts), np.int64), []
            for i, text in enumerate(texts.to_pylist()):
                span = slice(words.first[i], words.first[i + 1])
                removed[i] = gone[span].sum()
                each = text.encode().split()
                left.append(b" ".join(compress(each, keep[span].tolist()) if removed[i] else each))
            return words.count, removed, pa.array(left, pa.binary()).cast(pa.string())
        return kept

    return map_texts(parsed, kernel, "n_words long, n_removed long, kept_text string", also=("starts", "lengths"))
