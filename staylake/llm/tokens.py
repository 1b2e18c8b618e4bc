"""Token counts of whole texts under a public tokenizer."""

from __future__ import annotations

import os
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.texts import map_texts

#: Pieces whose length a worker remembers; beyond it, it starts anew.
REMEMBERED = 400_000

#: A space between two characters that aren't white space: no word of a
#: byte-level model reaches across it, and it belongs to the word behind it.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    ``tokenizer`` is the path of a ``.json`` (tokenizers) or ``.model``
    (sentencepiece) file. The file is read here and travels with the tasks.
    Counts are those of the library for the whole text, without begin, end or
    other added special tokens. A null text counts as empty (0 tokens); rows
    are counted one by one, so repeated rows give repeated results.
    """
    with open(tokenizer, "rb") as file:
        model = file.read()
    make = sentencepiece_lengths if tokenizer.endswith(".model") else tokenizers_lengths

    def kernel():
        lengths = make(model)
        return lambda texts: (pc.binary_length(texts).cast(pa.int64()), pa.array(lengths(texts.to_pylist()), pa.int64()))

    counted = map_texts(docs, kernel, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def sentencepiece_lengths(model: bytes):
    """Lengths of texts under a sentencepiece model, each text encoded whole."""
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(x) for x in encoder.encode(texts, num_threads=1)]


def tokenizers_lengths(model: bytes):
    """Lengths of texts under a tokenizers model.

    Byte-level models whose words never reach past a space between two other
    characters are encoded piece by piece: a text is split before such
    spaces, and a piece that occurs again isn't encoded again.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(model.decode())
    encoder.no_truncation()
    encoder.no_padding()

    def encoded(texts: list[str]) -> list[int]:
        return [len(x) for x in encoder.encode_batch(texts, add_special_tokens=False)]

    if not splits_at_spaces(model):
        return encoded
    known: dict[str, int] = {}  # of pieces after a space, the space included

    def lengths(texts: list[str]) -> list[int]:
        if len(known) > REMEMBERED:
            known.clear()
        split = [BOUNDARY.split(x) for x in texts]
        heads = encoded([x[0] for x in split])
        new = list({p for x in split for p in x[1:] if p not in known})
        known.update(zip(new, encoded([" " + p for p in new])))
        return [n + sum(map(known.__getitem__, x[1:])) for n, x in zip(heads, split)]

    return lengths


def splits_at_spaces(model: bytes) -> bool:
    """Whether a model's tokens can be counted between spaces: byte-level words
    by the usual pattern, no normalizer, and no added token with a space."""
    import json

    parts = json.loads(model)
    before = parts.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    return plain and not parts.get("normalizer") and not any(
        " " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts.get("added_tokens", []))

