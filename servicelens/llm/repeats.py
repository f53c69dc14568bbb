"""Removal of long word sequences that already stand in an earlier document.

Windows of half the wanted length are looked at first, and of those only one in
every few: the one with the least hash among all that a full window holds. Only
where such a half window repeats across texts are windows of twice its length,
the full ones, formed and compared. Most text never gets that far.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.arrow import map_columns, texts_of
from servicelens.llm.stages import written
from servicelens.llm.words import choices, window_hashes, word_hashes

WINDOW = 50

_HOT_ONE_IN = 10_000


def _text_key(words: np.ndarray) -> np.uint64:
    """A hash of all words of a text; it tells apart texts that share a doc_id."""
    return window_hashes(words, len(words))[0] if len(words) else np.uint64(0)


def _half_windows(docs: DataFrame, length: int) -> DataFrame:
    """The picked half windows of each text: key, doc_id, position, and a hash of all the text's words."""
    half = (length + 1) // 2

    def pick(ids, texts):
        rows, at, keys, whole = [], [], [], []
        for row, text in enumerate(texts_of(texts)):
            words = word_hashes(text)
            hashes = window_hashes(words, half)
            picked = np.unique(choices(hashes, length - half + 1))
            rows.append(np.full(len(picked), row))
            at.append(picked)
            keys.append(hashes[picked])
            whole.append(np.full(len(picked), _text_key(words)))
        take = pa.array(np.concatenate([np.zeros(0, np.int64), *rows]))
        join = lambda parts: np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
        return {"doc_id": ids.take(take), "at": np.concatenate([np.zeros(0, np.int64), *at]), "key": join(keys), "text_key": join(whole)}

    return map_columns(docs, pick, "doc_id long, at int, key long, text_key long")


def _full_windows(docs: DataFrame, length: int) -> DataFrame:
    """The full windows that hold a repeated half window as their pick. docs: doc_id, text, picks."""
    half = (length + 1) // 2

    def extend(ids, texts, picks):
        rows, at, keys, whole = [], [], [], []
        for row, (text, repeated) in enumerate(zip(texts_of(texts), picks.to_pylist())):
            words = word_hashes(text)
            chosen = choices(window_hashes(words, half), length - half + 1)
            starts = np.flatnonzero(np.isin(chosen, repeated))
            rows.append(np.full(len(starts), row))
            at.append(starts)
            keys.append(window_hashes(words, length)[starts])
            whole.append(np.full(len(starts), _text_key(words)))
        take = pa.array(np.concatenate([np.zeros(0, np.int64), *rows]))
        join = lambda parts: np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
        return {"doc_id": ids.take(take), "at": np.concatenate([np.zeros(0, np.int64), *at]), "key": join(keys), "text_key": join(whole)}

    return map_columns(docs, extend, "doc_id long, at int, key long, text_key long")


def _with_keys(windows: DataFrame, keys: DataFrame) -> DataFrame:
    """The windows whose key is in `keys`, with its columns; `n` is a key's number of windows.

    A window that very many documents share would fill one task of a shuffle.
    Fewer than _HOT_ONE_IN keys can each hold such a share of all windows, so
    those few go to every task instead.
    """
    hot = F.col("n") * _HOT_ONE_IN > windows.count()
    common = F.broadcast(keys.where(hot))
    rare = windows.join(common.select("key"), "key", "left_anti").join(keys.where(~hot), "key")
    return windows.join(common, "key").unionByName(rare)


def remove_repeats(documents: DataFrame, length: int = WINDOW) -> DataFrame:
    """Drop every word covered by `length` consecutive words that also stand in a document with a smaller doc_id.

    Words are what lies between ASCII white space. Windows are judged on the
    input, not on what is left of it. Returns `doc_id`, `text` (kept words
    joined by one space), `n_words` and `n_removed`, one row per input row.

    Null and empty texts have no words and come back empty. Texts shorter than
    `length` words are kept whole. Repeats within one document stay. Rows
    without a doc_id are kept whole and remove nothing. Rows that share a
    doc_id remove nothing from each other, and each loses only words of its own
    text. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = docs.where("doc_id is not null")
    halves = written(_half_windows(keyed, length), "half-windows")

    # Whole copies: all but the first go at once, and only the first is looked at further.
    firsts = halves.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = written(
        halves.select("doc_id", "text_key").distinct().join(firsts, "text_key").where("doc_id > first").select("doc_id", "text_key"),
        "text-copies",
    )

    repeated = written(
        halves.groupBy("key").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"), F.count("*").alias("n")).where("a < b").select("key", "n"),
        "repeated-keys",
    )
    picks = written(
        _with_keys(halves, repeated)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("at").alias("picks"))
        .join(copies, ["doc_id", "text_key"], "left_anti")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("picks")).alias("picks")),
        "repeated-halves",
    )
    windows = written(_full_windows(keyed.join(picks, "doc_id").select("doc_id", "text", "picks"), length), "full-windows")
    earliest = written(
        windows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("first < last"),
        "earliest-windows",
    )
    covered = (
        _with_keys(windows, earliest)
        .where("doc_id > first")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("at").alias("covered"))
    )
    parts = covered.unionByName(copies.withColumn("covered", F.lit(None).cast("array<int>")))
    gone = written(parts.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "covered")).alias("gone")), "repeated-words")

    def keep(ids, texts, gone):
        kept, n_words, n_removed = [], [], []
        for text, parts in zip(texts_of(texts), gone):
            words = text.split()
            stay = np.ones(len(words), bool)
            if parts.is_valid:
                own = _text_key(word_hashes(text)).view(np.int64)
                for part in parts:
                    if part["text_key"].as_py() == own:
                        stay &= _uncovered(part["covered"], len(words), length)
            kept.append(b" ".join(compress(words, stay)))
            n_words.append(len(words))
            n_removed.append(len(words) - int(stay.sum()))
        return {"doc_id": ids, "text": pa.array(kept, pa.binary()), "n_words": n_words, "n_removed": n_removed}

    return map_columns(docs.join(gone, "doc_id", "left").select("doc_id", "text", "gone"), keep, "doc_id long, text string, n_words long, n_removed long")


def _uncovered(starts: pa.ListScalar, size: int, length: int) -> np.ndarray:
    """Which of `size` words no window covers; without a list of windows, all words are covered."""
    if not starts.is_valid:
        return np.zeros(size, bool)
    at = starts.values.to_numpy()
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + length, -1)
    return np.cumsum(edges)[:size] == 0


def report(documents: DataFrame) -> DataFrame:
    """Words removed per document, with a digest of the kept text."""
    kept = remove_repeats(documents)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
