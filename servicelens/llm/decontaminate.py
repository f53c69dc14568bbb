"""Benchmark decontamination: winnowed word fingerprints, joined and extended.

Both sides keep, of every few consecutive k-gram hashes, the least one. Two
texts that share a long enough run of words then keep the same k-gram inside
it, so a join on the kept hashes finds every shared run. Each hit is extended
word by word to the longest common run, which proves or rejects it.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.arrow import map_columns, ragged, texts_of
from servicelens.llm.stages import written
from servicelens.llm.words import ALPHANUMERIC, choices, window_hashes, word_hashes

WINDOW = 13


def _gram_and_span(length: int) -> tuple[int, int]:
    """k and the number of k-grams to pick one from, so that `length` words always hold a pick."""
    gram = (length + 1) // 2
    return gram, length - gram + 1


def _fingerprints(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of the picked k-grams; the keys of different lengths never meet."""
    gram, span = _gram_and_span(length)
    hashes = window_hashes(words, gram)
    picked = np.unique(choices(hashes, span))
    return picked, hashes[picked] ^ np.uint64(length * 0x9E3779B97F4A7C15 % (1 << 64))


def _words(text: bytes) -> np.ndarray:
    return word_hashes(text.lower(), ALPHANUMERIC)


def benchmark_fingerprints(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per fingerprint of an item: key, item, length and the words around it.

    `length` is the number of words of a window: `window`, or all of a shorter
    item. `around` holds the item's words from `before` words ahead of the
    fingerprint to as far as a window that holds it can reach.
    """

    def work(ids, texts):
        out = defaultdict(list)
        for item, text in zip(ids.to_pylist(), texts_of(texts)):
            words = _words(text)
            if not len(words):
                continue
            length = min(window, len(words))
            gram, _ = _gram_and_span(length)
            for at, key in zip(*_fingerprints(words, length)):
                first = max(0, at - (length - gram))
                out["key"].append(int(key.view(np.int64)))
                out["item_id"].append(item)
                out["length"].append(length)
                out["before"].append(int(at - first))
                out["around"].append(words[first : at + length])
        columns = {c: out[c] for c in ("key", "item_id", "length", "before")}
        return columns | {"around": ragged(out["around"], pa.int64())}

    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return map_columns(rows, work, "key long, item_id string, length int, before int, around array<long>")


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """Mark documents that repeat passages of benchmark items.

    Words are runs of ASCII digits, letters (A-Z lower-cased) and characters
    beyond ASCII. A passage is `window` consecutive words of an item, or all of
    a shorter item. Returns `doc_id`, `n_words`, `n_hit` (words inside any
    occurrence of a passage), `items` (sorted distinct ids, as strings, of the
    items that occur) and `contaminated` (at least one word and at least one
    word in `one_in` is hit), one row per input row.

    Null and empty texts have no words and are clean. Items without words never
    occur; the words of an item without an id count as hits, but the item is
    not listed. Repeated items count once. An empty benchmark leaves every
    document clean. Other columns are ignored.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    prints = written(benchmark_fingerprints(benchmark, window), "benchmark-fingerprints")
    # At most `window` different numbers.
    lengths = sorted(r[0] for r in prints.select("length").distinct().collect())

    def pick(ids, texts):
        rows, at, keys = [], [], []
        for row, text in enumerate(texts_of(texts)):
            words = _words(text)
            for length in lengths:
                picked, key = _fingerprints(words, length)
                rows.append(np.full(len(picked), row))
                at.append(picked)
                keys.append(key)
        if not rows:
            return {"doc_id": ids.slice(0, 0), "at": [], "key": []}
        return {"doc_id": ids.take(pa.array(np.concatenate(rows))), "at": np.concatenate(at), "key": np.concatenate(keys)}

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    picks = map_columns(docs, pick, f"doc_id {doc_type}, at long, key long")
    hits = written(picks.join(prints, "key").drop("key"), "benchmark-hits")
    by_doc = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(
        F.collect_list(F.struct("at", "item_id", "length", "before", "around")).alias("hits")
    )

    def extend(ids, texts, hits):
        out = defaultdict(list)
        for text, found in zip(texts_of(texts), hits.to_pylist()):
            words = _words(text)
            hit, items = _extended(words.view(np.int64), found or [])
            out["n_words"].append(len(words))
            out["n_hit"].append(hit)
            out["items"].append(items)
        return {"doc_id": ids, **{c: out[c] for c in ("n_words", "n_hit", "items")}}

    joined = docs.join(by_doc, docs.doc_id.eqNullSafe(by_doc.hit_id), "left").select("doc_id", "text", "hits")
    marked = map_columns(joined, extend, f"doc_id {doc_type}, n_words long, n_hit long, items array<string>")
    return marked.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def _extended(words: np.ndarray, found: list[dict]) -> tuple[int, list[str]]:
    """Number of words inside proven passages, and the items that these come from."""
    edges = np.zeros(len(words) + 1, np.int64)
    items = set()
    for hit in found:
        first = hit["at"] - hit["before"]
        around = np.array(hit["around"], np.int64)
        skipped = max(0, -first)
        here = words[first + skipped : first + len(around)]
        same = here == around[skipped : skipped + len(here)]
        at = hit["before"] - skipped
        if at >= len(same) or not same[at]:
            continue
        wrong = np.flatnonzero(~same)
        left = wrong[wrong < at].max(initial=-1) + 1
        right = wrong[wrong > at].min(initial=len(same))
        if right - left >= hit["length"]:
            edges[first + skipped + left] += 1
            edges[first + skipped + right] -= 1
            items.add(hit["item_id"])
    return int((np.cumsum(edges[:-1]) > 0).sum()), sorted(items - {None})


def report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contamination per document in a fixed-width form: the list of items as a count and a digest."""
    marked = decontaminate(documents, benchmark)
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
