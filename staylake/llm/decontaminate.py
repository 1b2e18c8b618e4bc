"""Finding and removing benchmark passages in training documents.

A benchmark item is cut into windows of ten words. Every window that could
occur in a document contains a whole block of that document, when documents
are cut into blocks of half a window. So a scan hashes one block in five words
and looks it up in a broadcast set of the benchmark's word sequences; only
documents with a block in the set are compared window by window, on the words
themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.session import written

#: Bytes of benchmark sequences that are broadcast at most. Beyond it Spark
#: chooses the join by size.
BROADCAST_BYTES = 128 << 20

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: Column) -> Column:
    """Words of letters and digits with A-Z in lower case; null has none."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _SEPARATORS), "")


def windows_of(rows: DataFrame, words: str, size: Column, *keep: str) -> DataFrame:
    """``keep, pos, window`` of every ``size`` consecutive words; ``pos`` counts from 0.

    A row is cut at one position at a time, so a text's windows are never in
    memory together.
    """
    starts = F.explode(F.sequence(F.lit(0), F.size(words) - size)).alias("pos")
    cut = rows.filter(F.size(words) >= size).select(*keep, F.col(words).alias("all words"), size.alias("length"), starts)
    return cut.select(*keep, "pos", F.slice("all words", F.col("pos") + 1, F.col("length")).alias("window"))


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``item_id, window`` of each item; a shorter item is one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             normal_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    return windows_of(items, "words", size, "item_id").drop("pos").distinct()


def passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every benchmark window in every document.

    Returns ``doc_id, text_key, pos, size, item_id``: ``size`` words from word
    ``pos`` on are a window of the item. ``text_key`` is a hash of the text,
    which tells apart rows that share an id.
    """
    known = benchmark_windows(benchmark, window).persist()
    sizes = [r[0] for r in known.select(F.size("window")).distinct().collect()]
    block = (min(sizes, default=window) + 1) // 2
    grams = windows_of(known, "window", F.lit(block)).select(F.xxhash64("window").alias("gram")).distinct()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    words = texts.select("doc_id", "text_key", normal_words(F.col("text")).alias("words"))

    def block_hashes(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - block + 1, F.lit(block)),
                           lambda i: F.xxhash64(F.slice(words, i, block)))

    scanned = words.filter(F.size("words") >= block).select(
        "doc_id", "text_key", F.explode(block_hashes(F.col("words"))).alias("gram"))
    suspects = scanned.join(bounded_broadcast(grams, F.lit(32)), "gram", "left_semi").select("doc_id", "text_key").distinct()
    compared = matching(texts, suspects, "left_semi").select(
        "doc_id", "text_key", normal_words(F.col("text")).alias("words"))
    sized = compared.select("*", F.explode(F.array(*[F.lit(s) for s in sorted(sizes)] or [F.lit(window)])).alias("size"))
    found = windows_of(sized, "words", F.col("size"), "doc_id", "text_key", "size")
    row_bytes = F.octet_length(F.array_join("window", "")) + 16 * F.size("window") + 64
    return found.join(bounded_broadcast(known, row_bytes), "window").drop("window")


def bounded_broadcast(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Broadcast rows of a small table after adding up their bytes."""
    return F.broadcast(rows) if (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES else rows


def matching(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join rows with a ``text_key`` on the document, null ids included."""
    other = found.withColumnsRenamed({"doc_id": "found id", "text_key": "found key"})
    return texts.join(other, F.col("doc_id").eqNullSafe(F.col("found id"))
                      & (F.col("text_key") == F.col("found key")), how).drop("found id", "found key")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document stands in the benchmark.

    Returns ``doc_id, n_words, n_hit`` (words inside an occurring window),
    ``n_items`` and ``items_sha256`` (of the items' ids, sorted as text and
    joined by commas) and ``contaminated``. Null texts and texts without words
    have no hits, nor has any document when the benchmark has no words. Equal
    rows get equal results. Items without an id count as hits but not as items.
    """
    found = written(passages(docs, benchmark, window))
    hits = found.select("doc_id", "text_key", F.explode(F.sequence("pos", F.col("pos") + F.col("size") - 1)).alias(
        "word")).distinct().groupBy("doc_id", "text_key").agg(F.count("*").alias("n_hit"))
    items = found.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.regexp_count(
        "text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return matching(matching(counted, hits, "left"), items, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.array_size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, all columns kept."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*columns).alias("document"))
    return matching(keyed, passages(docs, benchmark, window).select("doc_id", "text_key").distinct(),
                    "left_anti").select("document.*")
