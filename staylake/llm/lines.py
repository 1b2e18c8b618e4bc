"""Quality rules for documents, with their lines labelled as content or boilerplate.

A linear-chain conditional random field scores each line by its traits and
each pair of neighbouring lines by their labels; Viterbi decoding finds the
best labels for all lines of a document together. A document stays if most of
its words are content and it passes the plain rules on length and repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.quality import held_out, minimised
from staylake.llm.texts import Words, covered, map_texts, mixed, span_hashes, totals, whole_windows, window_hashes
from staylake.llm.traits import SYMBOLS, TRAITS, characters, traits


@dataclass(frozen=True)
class LineModel:
    """Weights for content over a line's traits, and for staying with a label."""

    weights: np.ndarray
    stay: float

    def content(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which lines are content; document i has those from first[i] on."""
        scores = with_constant(rows) @ self.weights
        out = np.ones(len(rows), bool)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - start:
                out[start:end] = self.best_labels(scores[start:end].tolist())
        return out

    def best_labels(self, scores: list[float]) -> list[bool]:
        """Viterbi decoding for two labels, content (with a score) and not (0)."""
        yes = no = 0.0
        came = []
        for score in scores:
            came.append((yes + self.stay >= no, no + self.stay >= yes))
            yes, no = max(yes + self.stay, no) + score, max(no + self.stay, yes)
        labels, now = [], yes >= no
        for from_yes, from_no in reversed(came):
            labels.append(now)
            now = from_yes if now else not from_no
        return labels[::-1]


def with_constant(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((len(rows), 1)), rows, rows * rows], axis=1)


def text_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of all lines that hold a word, their words, and each text's first line."""
    data, ends = words.data, words.bounds
    bounds = np.unique(np.concatenate((ends, np.flatnonzero(data == 10) + 1)))
    first_word = np.searchsorted(words.start, bounds)
    filled = np.flatnonzero(np.diff(first_word))
    return bounds, filled, np.searchsorted(bounds[:-1][filled], ends)


def line_traits(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traits and number of words of each line with a word, and each text's first line."""
    bounds, filled, first = text_lines(words)
    first_word = np.searchsorted(words.start, bounds)
    return traits(words, hashes, bounds, first_word)[filled], np.diff(first_word)[filled], first


def fit_lines(good: np.ndarray, bad: np.ndarray, sequences: int = 400, length: int = 16, seed: int = 7) -> LineModel:
    """Fit a model to lines of good and of bad documents.

    Runs of either kind are spliced into sequences, as on pages that mix
    content with boilerplate. The likelihood of their labels is maximised.
    """
    draw = np.random.default_rng(seed)
    labels = np.cumsum(draw.random((sequences, length)) < 0.15, axis=1) + draw.integers(0, 2, (sequences, 1))
    labels = labels % 2 == 1
    picked = np.where(labels[..., None], good[draw.integers(0, len(good), labels.shape)],
                      bad[draw.integers(0, len(bad), labels.shape)])
    rows = with_constant(picked.reshape(-1, picked.shape[-1])).reshape(sequences, length, -1)
    stays = (labels[:, 1:] == labels[:, :-1]).sum()

    def gradient(w: np.ndarray) -> np.ndarray:
        scores, stay = rows @ w[:-1], w[-1]
        ahead = np.zeros((length, 2, sequences))  # log sums up to a line, by its label (content first)
        behind = np.zeros((length, 2, sequences))  # and of all that follows it
        ahead[0, 0] = scores[:, 0]
        for i in range(1, length):
            yes, no = ahead[i - 1]
            ahead[i] = np.logaddexp(yes + stay, no) + scores[:, i], np.logaddexp(no + stay, yes)
            yes, no = behind[length - i] + np.stack([scores[:, length - i], np.zeros(sequences)])
            behind[length - 1 - i] = np.logaddexp(yes + stay, no), np.logaddexp(no + stay, yes)
        whole = np.logaddexp(*ahead[-1])
        content = np.exp(ahead[:, 0] + behind[:, 0] - whole).T
        after = behind[1:] + np.stack([scores.T[1:], np.zeros((length - 1, sequences))], axis=1)
        staying = np.exp(ahead[:-1] + after + stay - whole).sum()
        slope = np.einsum("sl,slf->f", content - labels, rows)
        return np.append(slope, staying - stays) / sequences / length + 1e-4 * w

    weights = minimised(gradient, rows.shape[-1] + 1)
    return LineModel(weights[:-1], float(weights[-1]))


def train_lines(docs: DataFrame, labels: DataFrame, sample: int = 2_000) -> LineModel:
    """Learn from the lines of documents that ``labels`` calls good (1) or bad (0).

    At most ``sample`` documents of each kind are used, those with the least
    hash of their id. Without both kinds every line counts as content.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = [usable.filter(F.col("quality") == k).orderBy(F.xxhash64("doc_id")).limit(sample) for k in (0, 1)]
    picked = chosen[0].unionByName(chosen[1]).select(F.col("doc_id").alias("chosen id"), "quality")
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("chosen id"))

    def kernel():
        def lines(x: pa.Array) -> tuple:
            words = Words(x)
            rows, _, first = line_traits(words, words.hashes())
            return np.repeat(np.arange(len(x)), np.diff(first)), pa.array(list(rows), pa.list_(pa.float64()))
        return lines

    rows = map_texts(texts, kernel, "traits array<double>", keep=("quality",), flat=True).toPandas()
    bad, good = (np.array(rows.loc[rows["quality"] == k, "traits"].tolist()).reshape(-1, len(TRAITS)) for k in (0, 1))
    if not len(good) or not len(bad):
        return LineModel(np.zeros(1 + 2 * len(TRAITS)), 0.0)
    return fit_lines(good, bad)


def repeated_words(words: Words, hashes: np.ndarray, size: int) -> np.ndarray:
    """Words of each text in runs of ``size`` words that the text has twice or more."""
    at = np.flatnonzero(whole_windows(words.first, size))
    own = mixed(window_hashes(hashes, size)[at] + words.text_of()[at].astype(np.uint64))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return totals(covered(at[again], size, len(hashes)), words.first)


def repeated_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    bounds, filled, first = text_lines(words)
    end = bounds[1:][filled]
    end = end - (words.data[end - 1] == 10)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    own = mixed(span_hashes(words.data, bounds[:-1][filled], end) + text.astype(np.uint64))
    _, one = np.unique(own, return_index=True)
    return np.diff(first) - np.bincount(text[one], minlength=len(first) - 1)


def quality_rules(docs: DataFrame, model: LineModel, least_content: float = 0.5,
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and verdict for every document, beside the columns in ``keep``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in runs of five that occur again),
    ``content_share`` (words in content lines), ``base_failed`` (under ten
    words, or over a fifth of them repeated) and ``kept``. Null and empty texts
    have no words and fail.
    """
    def kernel():
        def rules(texts: pa.Array) -> tuple:
            words = Words(texts)
            hashes = words.hashes()
            rows, size, first = line_traits(words, hashes)
            letters = totals(characters(words.data), words.bounds) - totals(
                np.isin(words.data, [9, 10, 11, 12, 13, 32]), words.bounds)
            content = totals(np.where(model.content(rows, first), size, 0), first)
            return (words.count, letters, totals(SYMBOLS[words.data], words.bounds), repeated_lines(words),
                    repeated_words(words, hashes, 5), content / np.maximum(words.count, 1))
        return rules

    counted = map_texts(docs, kernel, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                        "n_repeat_words long, content_share double", keep=keep)
    return counted.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= least_content))
