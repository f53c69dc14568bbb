"""SimHash near-duplicates found through a covering code.

A fingerprint's first 46 bits are two words of 23 bits. The anchors of a word
are the code words of the binary Golay code, of which exactly one lies within
three bits of any word (its home). A fingerprint that differs from another in
at most t bits lies within 3 + t bits of the other's home, so it visits every
such anchor and meets the other there. With two words there are 2**24 anchors.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.arrow import map_batches, map_columns, texts_of
from servicelens.llm.components import components
from servicelens.llm.stages import written

SHINGLE = 3
MAX_BITS = 2

_LENGTH, _RADIUS = 23, 3
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_MASK = (1 << _LENGTH) - 1
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Bit i is 1 if it is set in over half of the hashes of the text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    counts = np.zeros(64, np.int64)
    total = len(words) - size + 1
    for first in range(0, total, _SLICE):
        last = min(first + _SLICE, total)
        runs = zip(*(words[first + i : last + i] for i in range(size)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), "<u8", last - first)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


class _Code:
    """For every remainder of a word, the bit patterns that lead from it to a code word, by weight beyond the radius."""

    def __init__(self, extra: int):
        remainder = []
        for bit in range(_LENGTH):
            value = 1 << bit
            while value.bit_length() > 11:
                value ^= _GENERATOR << (value.bit_length() - 12)
            remainder.append(value)
        self.low = self._sums(remainder[:12])
        self.high = self._sums(remainder[12:])
        self.patterns = []
        for beyond in range(extra + 1):
            weights = range(_RADIUS + 1) if beyond == 0 else (_RADIUS + beyond,)
            found = np.array([sum(1 << bit for bit in bits) for weight in weights for bits in combinations(range(_LENGTH), weight)])
            order = np.argsort(self.remainders(found), kind="stable")
            starts = np.searchsorted(self.remainders(found)[order], np.arange(2049))
            self.patterns.append((found[order], starts))

    @staticmethod
    def _sums(values: list[int]) -> np.ndarray:
        table = np.zeros(1, np.int64)
        for value in values:
            table = np.concatenate((table, table ^ value))
        return table

    def remainders(self, words: np.ndarray) -> np.ndarray:
        return self.low[words & 0xFFF] ^ self.high[words >> 12]

    def anchors(self, words: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
        """All anchors that lie `beyond` bits outside the radius (0: the home): index of the word, anchor."""
        patterns, starts = self.patterns[beyond]
        rest = self.remainders(words)
        counts = starts[rest + 1] - starts[rest]
        index = np.repeat(np.arange(len(words)), counts)
        within = np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)
        return index, words[index] ^ patterns[starts[rest][index] + within]


@lru_cache(maxsize=4)
def _code(extra: int) -> _Code:
    return _Code(extra)


def anchors(prints: np.ndarray, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """Index and anchor of every anchor within the covering radius plus `extra` bits of each fingerprint."""
    code = _code(extra)
    first, second = prints & _MASK, (prints >> _LENGTH) & _MASK
    indexes, found = [], []
    for beyond in range(extra + 1):
        index, left = code.anchors(first, beyond)
        for more in range(extra + 1 - beyond):
            inner, right = code.anchors(second[index], more)
            indexes.append(index[inner])
            found.append(left[inner] | right << _LENGTH)
    return np.concatenate(indexes), np.concatenate(found)


def _placed(prints: DataFrame, extra: int) -> DataFrame:
    def place(values):
        values = values.to_numpy()
        parts = [np.arange(i, min(i + 4096, len(values))) for i in range(0, len(values), 4096)]
        for part in parts:
            index, anchor = anchors(values[part], extra)
            yield {"print": values[part][index], "anchor": anchor}

    return map_batches(prints, lambda batches: (out for b in batches for out in place(b.column(0))), "print long, anchor long")


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (home, print) of distinct fingerprints that differ in at most `max_bits` bits."""
    homes = _placed(prints, 0).withColumnRenamed("print", "home")
    # Spark takes the visits for no larger than the fingerprints, but there are dozens of each; broadcast, they would fill the driver.
    visits = _placed(prints, max_bits).hint("merge")
    return homes.join(visits, "anchor").where("home < print").where(F.bit_count(F.col("home").bitwiseXOR(F.col("print"))) <= max_bits)


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most `max_bits` differing bits.

    A-Z are lower-cased, words are what lies between ASCII white space, and
    shingles of `shingle` words count as often as they occur; a shorter text is
    one shingle. Returns `doc_id`, `fingerprint` (16 hexadecimal digits) and
    `component_id` (the smallest doc_id of the group), one row per input row.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Rows without a doc_id get their group's id but never give it; a
    group without any id has a null one. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def hashed(ids, texts):
        return {"doc_id": ids, "print": np.array([fingerprint(t, shingle) for t in texts_of(texts)], np.uint64)}

    prints = written(map_columns(docs, hashed, "doc_id long, print long"), "fingerprints")
    # Copies share a fingerprint and meet here once, however many there are.
    groups = written(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = _links(groups.select("print"), max_bits)
    reached = written(components(links.select(F.col("home").alias("a"), F.col("print").alias("b"))), "fingerprint-components")
    named = groups.join(reached, groups["print"] == reached["node"], "left").withColumn("component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
