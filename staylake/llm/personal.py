"""Personal data in texts: emails, IP addresses, card and phone numbers.

Plain patterns find what is written in the usual way. A semi-Markov
conditional random field finds more, such as addresses spelt with "(at)" and
phone numbers without a country code. It scores whole candidate spans of up to
``LONGEST`` words by what they look like and the word before them, and dynamic
programming picks the best boundaries and kinds for all words together.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylake.llm.quality import minimised
from staylake.llm.spans import Span, apart, digest, joined, luhn
from staylake.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")

#: Words of the longest span, and characters of the longest word that is looked at.
LONGEST, LONGEST_WORD = 6, 120

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")


def emails(text: str) -> list[Span]:
    """Each address around an ``@``. A name ends at the ``@`` and starts after
    the address before it, so no part of a text is searched twice."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            out.append(("email", start, free))
        at = text.find("@", free)
    return out


def small_parts(quad: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in quad.split("."))


def is_card(number: str) -> bool:
    digits = _DIGITS.sub("", number)
    return 13 <= len(digits) <= 19 and luhn(digits)


def patterned(text: str) -> list[Span]:
    """What the plain patterns find, by kind and start."""
    return (emails(text)
            + [("ip", *m.span()) for m in _IP.finditer(text) if small_parts(m[0])]
            + [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() > 12 and is_card(m[0])]
            + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.sub("", m[0])) <= 15])


_AT = r"(?:@|\(at\)|\[at\]|at)"
_DOT = r"(?:\.|\(dot\)|\[dot\]|dot)"
_SPELT = re.compile(rf"[\w.+-]+ ?{_AT} ?[\w-]+(?: ?{_DOT} ?[\w-]+)+", re.IGNORECASE | re.ASCII)
_NUMBER = re.compile(r"[+(]?[0-9][0-9 ().-]*")
_BEFORE = (("mail", "email", "e-mail", "write", "contact"), ("ip", "host", "server", "address"),
           ("card", "visa", "pay", "paid"), ("phone", "tel", "call", "mobile", "fax"))
_EDGES = "\"'<>[]{},;:!?*"


def span_features(span: str, before: str, words: int) -> list[float]:
    """What a whole candidate span looks like."""
    digits = _DIGITS.sub("", span)
    number = bool(_NUMBER.fullmatch(span))
    groups = [len(g) for g in _DIGITS.split(span) if g]
    marked = "(at)" in span.lower() or "[at]" in span.lower() or "@" in span
    return [1.0, words - 1.0, float(bool(_SPELT.fullmatch(span))), float(marked), float(number),
            float(number and 9 <= len(digits) <= 12), float(number and 13 <= len(digits) <= 19),
            float(number and len(digits) < 9), float(13 <= len(digits) <= 19 and luhn(digits)),
            float(len(groups) == 4 and span.count(".") == 3 and number and max(groups) <= 3),
            float(number and len(groups) in (3, 4) and min(groups) >= 3 and len(digits) in (10, 11)),
            float(span[:1] == "("), float(span[:1] == "+"), float(number and span[:1] == "+" and 9 <= len(digits) <= 15), float(len(digits) > 19),
            *(float(before in names) for names in _BEFORE)]


def tidy(words: list[tuple[int, int]], text: str) -> tuple[int, int]:
    """The span over some words without punctuation around it."""
    start, end = words[0][0], words[-1][1]
    while start < end and text[start] in _EDGES:
        start += 1
    while start < end and text[end - 1] in _EDGES + ".":
        end -= 1
    return start, end


def candidates(text: str, words: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """First word and length of every candidate span, and their features."""
    where, rows = [], []
    for i in range(len(words)):
        before = text[slice(*words[i - 1])].strip(_EDGES + ".").lower() if i else ""
        for n in range(1, min(LONGEST, len(words) - i) + 1):
            start, end = tidy(words[i:i + n], text)
            where.append((i, n))
            rows.append(span_features(text[start:end], before, n))
    return where, np.array(rows)


def training_lines(lines: int = 500, length: int = 12, seed: int = 5) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up lines of ``length`` words with personal data in known places
    (first word, number of words, kind), and numbers that aren't personal."""
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(2, 9)))

    def card() -> str:
        body = digits(15)
        full = next(body + str(d) for d in range(10) if luhn(body + str(d)))
        return draw.choice(["", " ", "-"]).join(full[i:i + 4] for i in range(0, 16, 4))

    forms = [
        (0, lambda: f"{word()}.{word()}@{word()}.com"), (0, lambda: f"{word()} (at) {word()} (dot) org"),
        (0, lambda: f"{word()}[at]{word()}.net"), (0, lambda: f"{word()} [at] {word()}.com"),
        (1, lambda: ".".join(str(draw.randint(1, 255)) for _ in range(4))), (2, card),
        (3, lambda: f"+{digits(2)} {digits(3)} {digits(3)} {digits(4)}"), (3, lambda: f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}"),
        (3, lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"),
        (3, lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"), (3, lambda: f"{digits(3)} {digits(3)} {digits(4)}"),
        (None, lambda: digits(draw.randint(1, 8))), (None, lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}"),
        (None, lambda: f"{digits(1)}.{digits(2)}"), (None, lambda: f"{digits(2)} of {digits(3)}"), (None, lambda: digits(24)),
        (None, lambda: f"{word()} at {word()}"), (None, lambda: f"{digits(3)} {digits(2)} {digits(1)} {digits(2)}"),
        (None, lambda: f"v{digits(1)}.{digits(1)}.{digits(1)}"), (None, lambda: f"{digits(12)}"),
    ]
    out = []
    for _ in range(lines):
        words, spans = [], []
        while len(words) < length:
            kind, form = draw.choice(forms)
            entity = form().split(" ")
            lead = [word() for _ in range(draw.randint(0, 3))]
            if lead and kind is not None and draw.random() < 0.5:
                lead[-1] = draw.choice(_BEFORE[kind])
            if len(words) + len(lead) + len(entity) > length:
                words += [word() for _ in range(length - len(words))]
                break
            words += lead
            if kind is not None:
                spans.append((len(words), len(entity), kind))
            words += entity
        out.append((" ".join(words), spans))
    return out


@lru_cache(maxsize=1)
def span_weights() -> np.ndarray:
    """Weights of each feature for each kind, by maximum likelihood over all
    ways to cut the training lines into spans and other words."""
    lines = training_lines()
    length = len(lines[0][0].split(" "))
    size = len(span_features("a", "", 1))
    features = np.zeros((len(lines), length, LONGEST, size))
    gold = np.zeros((len(lines), length, LONGEST, len(KINDS)))
    for k, (text, spans) in enumerate(lines):
        where, rows = candidates(text, [m.span() for m in re.finditer(r"\S+", text)])
        for (i, n), row in zip(where, rows):
            features[k, i, n - 1] = row
        for i, n, kind in spans:
            gold[k, i, n - 1, kind] = 1

    def gradient(flat: np.ndarray) -> np.ndarray:
        weights = flat.reshape(size, len(KINDS))
        scores = features @ weights
        best = np.logaddexp.reduce(scores, axis=3)
        ahead = np.zeros((length + 1, len(lines)))
        behind = np.zeros((length + 1, len(lines)))
        for j in range(1, length + 1):
            ways = [ahead[j - 1]] + [ahead[j - n] + best[:, j - n, n - 1] for n in range(1, min(LONGEST, j) + 1)]
            ahead[j] = np.logaddexp.reduce(ways)
            i = length - j
            ways = [behind[i + 1]] + [behind[i + n] + best[:, i, n - 1] for n in range(1, min(LONGEST, j) + 1)]
            behind[i] = np.logaddexp.reduce(ways)
        expected = np.zeros_like(scores)
        for i in range(length):
            for n in range(1, min(LONGEST, length - i) + 1):
                expected[:, i, n - 1] = np.exp(scores[:, i, n - 1] + (ahead[i] + behind[i + n] - ahead[length])[:, None])
        slope = np.tensordot(features, expected - gold, axes=([0, 1, 2], [0, 1, 2])) / len(lines)
        return slope.ravel() + 1e-3 * flat

    return minimised(gradient, size * len(KINDS), steps=150, rate=0.15).reshape(size, len(KINDS))


_SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]", re.IGNORECASE)
_WORD = re.compile(r"\S+")


def near_signs(text: str) -> list[list[tuple[int, int]]]:
    """Words around digits and at-signs, in runs that can share a span."""
    runs: list[list[tuple[int, int]]] = []
    sign = _SIGN.search(text)
    while sign:
        # From a few words before the sign on, as long as signs keep coming.
        at = max(runs[-1][-1][1] if runs else 0, sign.start() - LONGEST_WORD)
        words, last = [], 0
        for m in _WORD.finditer(text, at):
            if m.start() == at and at and not text[at - 1].isspace() and m.end() <= sign.start():
                continue  # the rest of a word that began earlier
            words.append(m.span())
            if m.end() - m.start() <= LONGEST_WORD and _SIGN.search(m[0]):
                last = len(words)
            if m.start() > sign.start() and len(words) - last >= LONGEST:
                break
        if not words:
            break
        signed = next((i for i, w in enumerate(words) if w[1] > sign.start()), 0)
        run = [w for w in words[max(0, signed - 3):] if w[1] - w[0] <= LONGEST_WORD]
        if run:
            runs.append(run)
        sign = _SIGN.search(text, max(words[-1][1], sign.end()))
    return runs


def decoded(text: str, words: list[tuple[int, int]], weights: np.ndarray) -> list[Span]:
    """The best way to cut some words into spans and other words."""
    where, rows = candidates(text, words)
    scores = rows @ weights
    best = [0.0] + [float("-inf")] * len(words)
    step: list[tuple[int, int]] = [(0, -1)] * (len(words) + 1)
    kinds, tops = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
    for (i, n), kind, top in zip(where, kinds, tops):
        if n == 1 and best[i] > best[i + 1]:
            best[i + 1], step[i + 1] = best[i], (1, -1)
        if best[i] + top > best[i + n]:
            best[i + n], step[i + n] = best[i] + top, (n, kind)
    out, at = [], len(words)
    while at:
        n, kind = step[at]
        if kind >= 0:
            out.append((KINDS[kind], *tidy(words[at - n:at], text)))
        at -= n
    return out[::-1]


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Personal data in each whole text.

    Returns ``keep`` with the number of spans that the plain patterns find of
    each kind (``n_email, n_ip, n_card, n_phone``), a digest of those spans
    (``base_sha256``), and ``spans``: all spans as ``kind:start:end`` by kind
    and start, in characters, the end excluded. Spans that the learnt model
    adds never overlap those of the patterns. Null and empty texts have none.
    """
    weights = span_weights()

    def found(text: str) -> tuple:
        base = patterned(text)
        more = [s for run in near_signs(text) for s in decoded(text, run, weights)]
        every = sorted(base + apart(more, base), key=lambda s: (KINDS.index(s[0]), s[1]))
        return *(sum(s[0] == k for s in base) for k in KINDS), digest(base), joined(every)

    def kernel():
        return lambda texts: [pa.array(c) for c in zip(*map(found, texts.to_pylist()))]

    return map_texts(docs, kernel, "n_email long, n_ip long, n_card long, n_phone long, "
                     "base_sha256 string, spans string", keep=keep)
