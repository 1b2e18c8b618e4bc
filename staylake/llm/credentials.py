"""Secrets in texts: passwords, access keys and tokens.

Plain patterns find assignments to telling names, access keys and long hex
numbers. A grammar learnt from labelled credentials finds other tokens that
are built like one: their prefix tree is folded by merging states whose
continuations are statistically alike, which leaves a small probabilistic
automaton for the format. Every candidate is scored by how much likelier the
automaton of credentials makes it than that of ordinary identifiers.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.spans import Span, apart, digest, joined
from staylake.llm.texts import map_texts

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: Tokens that could be a credential, by their length alone.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

#: Letters and digits of a format are alike; other characters stand for themselves.
_SYMBOLS = str.maketrans({c: group[0] for group in (
    "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789") for c in group})


def patterned(text: str) -> list[Span]:
    """What the plain patterns find, by start and kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=in_order)


def in_order(span: Span) -> tuple[int, int]:
    return span[1], (*KINDS, "learnt").index(span[0])


class Automaton:
    """A probabilistic automaton over the symbols of a format."""

    def __init__(self, words: list[str], alpha: float = 0.05):
        """Fold the prefix tree of some words; ``alpha`` is the risk of keeping
        two states apart that are alike."""
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[dict[str, int]] = [{}]  # "" counts the words that end here
        for word in words:
            state = 0
            for symbol in [*word, ""]:
                self.uses[state][symbol] = self.uses[state].get(symbol, 0) + 1
                if symbol:
                    if symbol not in self.next[state]:
                        self.next[state][symbol] = len(self.next)
                        self.next.append({})
                        self.uses.append({})
                    state = self.next[state][symbol]
        self.margin = math.sqrt(0.5 * math.log(2 / alpha))
        self.fold()

    def fold(self) -> None:
        """Merge each state, in order of distance, with the first settled one like it."""
        settled, waiting = [0], [(0, s) for s in sorted(self.next[0])]
        while waiting:
            source, symbol = waiting.pop(0)
            state = self.next[source][symbol]
            if state in settled:
                continue
            like = next((s for s in settled if self.alike(s, state)), None)
            if like is None:
                settled.append(state)
                waiting += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[source][symbol] = like
                waiting += self.merge(like, state, set(settled))
        place = {state: i for i, state in enumerate(settled)}
        self.next = [{symbol: place[target] for symbol, target in self.next[s].items()} for s in settled]
        self.uses = [self.uses[s] for s in settled]

    def alike(self, one: int, two: int) -> bool:
        """Whether no continuation of two states differs by more than chance."""
        pairs = [(one, two)]
        while pairs:
            one, two = pairs.pop()
            n, m = sum(self.uses[one].values()), sum(self.uses[two].values())
            if not n or not m:
                continue
            bound = self.margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.uses[one].keys() | self.uses[two].keys():
                if abs(self.uses[one].get(symbol, 0) / n - self.uses[two].get(symbol, 0) / m) > bound:
                    return False
            pairs += [(self.next[one][s], t) for s, t in self.next[two].items() if s in self.next[one]]
        return True

    def merge(self, into: int, state: int, settled: set[int]) -> list[tuple[int, str]]:
        """Add a subtree to a state; returns the new edges out of settled states."""
        edges, pairs = [], [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for symbol, n in self.uses[state].items():
                self.uses[into][symbol] = self.uses[into].get(symbol, 0) + n
            for symbol, target in self.next[state].items():
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], target))
                else:
                    self.next[into][symbol] = target
                    if into in settled:
                        edges.append((into, symbol))
        return edges

    def likelihood(self, word: str) -> float:
        """The logarithm of a word's probability, with a little for the unseen."""
        state, total = 0, 0.0
        for symbol in [*word, ""]:
            uses = self.uses[state] if state >= 0 else {}
            total += math.log((uses.get(symbol, 0) + 0.1) / (sum(uses.values()) + 1.5))
            state = self.next[state].get(symbol, -1) if state >= 0 and symbol else -1
        return total


def labelled_tokens(count: int = 200, seed: int = 3) -> tuple[list[str], list[str]]:
    """Made-up credentials in the formats of common services, and ordinary
    identifiers of similar length. None of them was ever valid."""
    draw = random.Random(seed)
    small, large, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    some = lambda chars, n: "".join(draw.choice(chars) for _ in range(n))
    word = lambda: some(small, draw.randint(3, 9))
    secrets = [lambda: "ghp_" + some(small + large + digits, 36), lambda: "sk_live_" + some(small + large + digits, 24),
               lambda: "xoxb-" + some(digits, 12) + "-" + some(small + large + digits, 24),
               lambda: some(small + large + digits + "+/", 40), lambda: some(small + large + digits, 32),
               lambda: "AIza" + some(small + large + digits + "_-", 35)]
    plain = [lambda: "_".join(word() for _ in range(3)) + some(digits, 2), lambda: "-".join(word() for _ in range(4)) + "-" + some(digits, 4),
             lambda: "/".join(word() for _ in range(3)) + "/" + some(digits, 3), lambda: some(digits, draw.randint(16, 24)),
             lambda: word().capitalize() + word().capitalize() + word().capitalize() + some(digits, 2),
             lambda: f"20{some(digits, 2)}-{some(digits, 2)}-{some(digits, 2)}-{word()}-{word()}", lambda: word() + word() + word() + some(digits, 1),
             lambda: (word() + word() + word()).upper() + some(digits, 2)]
    # Without digits: names in code, headings, paths and compounds.
    name = lambda: some(small, draw.randint(2, 9)).capitalize()
    plain += [lambda: draw.choice("_-").join(word().upper() for _ in range(3)), lambda: "".join(name() for _ in range(draw.randint(3, 6))),
              lambda: some(large, draw.randint(2, 4)) + name() + name() + name(), lambda: word() + name() + some(large, draw.randint(2, 4)) + name(),
              lambda: "-".join(name() for _ in range(3)), lambda: "/" + "/".join(draw.choice([word, name])() for _ in range(4)),
              lambda: word() + word() + word(), lambda: "_".join(name() for _ in range(3)), lambda: draw.choice("-=_/+") * draw.randint(16, 40)]
    # Identifiers that are random but public: UUIDs, and pages whose address ends in a short id.
    hexes = digits + "abcdef"
    plain += [lambda: "-".join(some(hexes, n) for n in (8, 4, 4, 4, 12)), lambda: "-".join(some(hexes.upper(), n) for n in (8, 4, 4, 4, 12)),
              lambda: "/".join(word() for _ in range(draw.randint(1, 3))) + "/" + some(small + large + digits, draw.randint(6, 12))]
    return [f() for f in secrets for _ in range(count)], [f() for f in plain for _ in range(count)]


@lru_cache(maxsize=1)
def grammars() -> tuple[Automaton, Automaton]:
    """The automata of credentials and of ordinary identifiers."""
    secret, plain = ([t.translate(_SYMBOLS) for t in tokens] for tokens in labelled_tokens())
    return Automaton(secret), Automaton(plain)


def token_score(token: str, secret: Automaton, plain: Automaton) -> float:
    """How much likelier a token is as a credential, per character."""
    symbols = token.translate(_SYMBOLS)
    return (secret.likelihood(symbols) - plain.likelihood(symbols)) / len(token)


def finder(least_score: float) -> Callable[[str], tuple[list, list]]:
    """A function from a text to the spans of the patterns, and to all spans by start."""
    secret, plain = grammars()

    def spans(text: str) -> tuple[list, list]:
        base = patterned(text)
        more = [("learnt", *m.span()) for m in _CANDIDATE.finditer(text)
                if token_score(m[0], secret, plain) >= least_score]
        return base, sorted(base + apart(more, base), key=in_order)

    return spans


def find_secrets(docs: DataFrame, least_score: float = 0.15, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Secrets in each whole text.

    Returns ``keep`` with the number of spans that the plain patterns find of
    each kind (``n_assign, n_access, n_hex``), a digest of those spans
    (``base_sha256``), and ``spans``: all spans as ``kind:start:end`` by start,
    in characters, the end excluded. Tokens that the learnt grammar adds have
    the kind ``learnt``, 16 characters or more, and never overlap those of the
    patterns. Null and empty texts have none.
    """
    secrets_of = finder(least_score)

    def found(text: str) -> tuple:
        base, every = secrets_of(text)
        return *(sum(s[0] == k for s in base) for k in KINDS), digest(base), joined(every)

    def kernel():
        return lambda texts: [pa.array(c) for c in zip(*map(found, texts.to_pylist()))]

    return map_texts(docs, kernel, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", keep=keep)


def masked(text: str, spans: list, mask: str) -> str:
    """The text with ``mask`` for each run of overlapping spans, given by start."""
    pieces, at = [], 0
    for _, start, end in spans:
        if start >= at:
            pieces += [text[at:start], mask]
        at = max(at, end)
    return "".join(pieces) + text[at:]


def redacted(docs: DataFrame, mask: str = "[secret]", least_score: float = 0.15) -> DataFrame:
    """The documents with every secret replaced by ``mask``, all columns kept.

    Overlapping spans are replaced once. A null text stays null. Time grows in
    proportion to a text, however many secrets it holds.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(F.col("text").isNull().alias("has no text"), *others).alias("document"), "text")
    secrets_of = finder(least_score)

    def kernel():
        return lambda texts: [pa.array([masked(t, secrets_of(t)[1], mask) for t in texts.to_pylist()], pa.string())]

    clean = F.when(~F.col("document.`has no text`"), F.col("clean"))
    return map_texts(rows, kernel, "clean string", keep=("document",)).select(*[
        clean.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])
