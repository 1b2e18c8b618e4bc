"""Vector codes, vector search and importance resampling against plain Python.

All vectors and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm import compression, queries, resampling, search
from tests.compare import duckdb_rows, rows_of
from tests.llm.brute import normal_words

VECTORS = "vec_id long, embedding array<double>, label string, code string, score long"


def is_whole(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Groups of near vectors with ties, copies, and vectors that can't be used."""
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 1, (6, 12))
    rows = [(i, (centres[i % 6] + draw.normal(0, 0.2, 12)).tolist(), "ab"[i % 2]) for i in range(400)]
    rows += [(400 + i, rows[7][1], None) for i in range(30)]
    rows += [(500, None, "a"), (501, [1.0, None] * 6, "a"), (502, [float("nan")] * 12, "b"), (503, [float("inf")] * 12, "b"),
             (504, [0.5], "c"), (505, [], "c"), (506, [1e9, -1e9] * 6, "d")]
    return [(*row, "x", 1) for row in rows]


def padded(vectors, scale: int, size: int) -> np.ndarray:
    return np.array([[math.floor(scale * x) for x in v] + [0] * (size - len(v)) for v in vectors], dtype=object).reshape(-1, size)


def codes_of(rows, parts: int, entries: int, rounds: int):
    """Code and error by id, and the codebooks, comparing every part with every entry."""
    rows = sorted((r for r in rows if is_whole(r[1])), key=lambda r: r[0])
    whole = np.clip(padded([r[1] for r in rows], 256, 12), -2**20, 2**20).astype(np.int64).reshape(len(rows), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for round_ in range(rounds + 1):
        apart = np.stack([((whole[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        owner = apart.argmin(2)
        for p in range(parts if round_ < rounds else 0):
            for e in set(owner[:, p]):
                books[p, e] = whole[owner[:, p] == e, p].sum(0) // (owner[:, p] == e).sum()
    return {r[0]: ("".join(f"{o:02x}" for o in owner[i]), int(apart[i].min(1).sum())) for i, r in enumerate(rows)}, books


@pytest.mark.parametrize("parts,entries", [(4, 64), (3, 5), (12, 256)])
def test_vector_codes(spark, vectors, parts, entries):
    codes, books = compression.compress(spark.createDataFrame(vectors, VECTORS).repartition(3), parts, entries)
    got = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    want, want_books = codes_of(vectors, parts, entries, 2)
    assert got == want
    assert (books == want_books).all()


def test_every_part_finds_its_nearest_entry():
    draw = np.random.default_rng(5)
    for size, entries, spread in ((1, 1, 5), (40, 3, 2), (3000, 64, 30), (3000, 50, 3)):
        points, book = draw.integers(-spread, spread, (size, 3)), draw.integers(-spread, spread, (entries, 3))
        tree = compression.Tree(points, compression.LEAF)
        owner, totals = compression.nearest_entries(tree, compression.Tree(book, 1))
        want = ((points[:, None] - book) ** 2).sum(2).argmin(1)
        assert (owner == want[tree.order]).all()
        assert [t.tolist() for t in totals] == [[*points[want == e].sum(0), (want == e).sum()] for e in range(entries)]


def test_label_errors_are_sums_over_labels(spark, vectors, tmp_path):
    spark.createDataFrame(vectors, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = queries.vector_codes(spark, str(tmp_path)).collect()
    label = {v[0]: v[2] for v in vectors}
    sums = Counter()
    for r in rows:
        sums[label[r.vec_id]] += r.error
    assert len(rows) == sum(is_whole(v[1]) for v in vectors)
    assert all(r.label_error == sums[label[r.vec_id]] for r in rows)


@pytest.mark.parametrize("blocks", [(2**15, 2**13), (16, 50)])
def test_vector_search(spark, vectors, monkeypatch, blocks):
    monkeypatch.setattr(search, "QUERIES", blocks[0])
    monkeypatch.setattr(search, "CANDIDATES", blocks[1])
    rows = [r for r in vectors if r[0] != 506]
    table = spark.createDataFrame([*rows, (None, rows[0][1], "a", "x", 1)], VECTORS)
    got = sorted(tuple(r) for r in search.top_inner_products(table, F.col("vec_id") % 7 == 0, k=9).collect())
    whole = [r for r in rows if is_whole(r[1])]
    components = padded([r[1] for r in whole], 64, 12).astype(np.int64)
    want = []
    for i, query in enumerate(whole):
        if query[0] % 7 == 0:
            scores = sorted((-int(components[i] @ c), r[0]) for c, r in zip(components, whole) if r[0] != query[0])
            want += [(query[0], rank, other, -score) for rank, (score, other) in enumerate(scores[:9], 1)]
    assert got == sorted(want)


def test_search_keeps_scores_within_their_type(spark):
    table = spark.createDataFrame([(i, [1e300, -1e300 * i], None, None, None) for i in range(3)], VECTORS)
    found = search.top_inner_products(table, F.lit(True), k=1).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 1), (1, 2), (2, 1)}
    assert all(0 < r.score < 2**63 for r in found)


def test_search_matches_sql(spark, sf_small):
    assert rows_of(queries.nearest_vectors(spark, sf_small).collect()) == duckdb_rows(sf_small, queries.NEAREST_VECTORS_SQL)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    useless = spark.createDataFrame([(1, None, "a", "x", 1), (1, [None], "a", "x", 1)], VECTORS)
    for table in (empty, useless):
        assert search.top_inner_products(table, F.lit(True)).count() == 0
        assert compression.compress(table)[0].count() == 0


def ranks_of(docs, target, percent: int, min_words: int, buckets: int):
    """Features, weight, score and rank of each row of ``docs``."""

    def features(text):
        words = normal_words(text)
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % buckets for run in runs]

    found = [features(text) for _, text in docs]
    corpus, wanted = Counter(b for _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets)))) for b in range(buckets)]
    rows = []
    for (doc_id, _), (_, runs) in zip(docs, found):
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs)
        rows.append([doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = [row for row, (words, _) in zip(rows, found) if words >= min_words]
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


def test_importance_ranks(spark):
    draw = random.Random(4)
    words = ["Ab", "b-c", "dé", "E1", "f", "go", "hat", "ice"]
    docs = [(i, draw.choice(["\n", " ", "  "]).join(draw.choices(words[i % 3:], k=draw.randrange(40)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " --\x00 "), (303, "one"), (304, "one two"), (305, "long text é " * 50_000), (7, docs[7][1]), (None, "b c " * 9)]
    target = ["go hat ice go hat " * 5, None, "ab"]
    table = spark.createDataFrame([(*d, "w", 1, b"f") for d in docs], "doc_id long, text string, weight string, `rank` int, features binary")
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.importance_ranks(table.repartition(5), bench, percent=30, min_words=10, buckets=500, keep=("doc_id", "weight"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=repr) == ranks_of(docs, target, 30, 10, 500)


def test_importance_ranks_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.importance_ranks(docs, docs).count() == 0
    some = spark.createDataFrame([(1, "a b c")], docs.schema)
    assert resampling.importance_ranks(some, docs, percent=100, min_words=3).first()["rank"] == 1


def test_drawn_documents_resemble_the_target(spark):
    draw = random.Random(8)
    kinds = {"sea": ["wave", "salt", "boat", "tide"], "hill": ["rock", "path", "peak", "snow"]}
    docs = [(i, " ".join(draw.choices(kinds["sea" if i % 10 == 0 else "hill"], k=30)), "sea" if i % 10 == 0 else "hill") for i in range(500)]
    table = spark.createDataFrame(docs, "doc_id long, text string, kind string")
    target = spark.createDataFrame([(" ".join(draw.choices(kinds["sea"], k=200)),)], "text string")
    drawn = resampling.importance_ranks(table, target, keep=table.columns).filter("`rank` is not null")
    assert {r.kind for r in drawn.collect()} == {"sea"}
    assert drawn.count() == 25
