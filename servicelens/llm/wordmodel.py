"""Language-model scores by deleted interpolation.

A word's probability mixes how often it follows the word before it with how
often it occurs at all, and the latter with an even share for every known word
and one for all unknown ones. The weight of the word before depends on how
often that word occurs. The weights are learned by expectation-maximisation on
a tenth of the training documents, from estimates made without that tenth.

A text's score is a sum over its words, as if no pair of them had been seen,
and what each pair adds that was seen. All words and pairs of the training
documents have their own entry in one written table. Tasks carry the commonest
entries with them; texts are joined with the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.arrow import map_batches, texts_of
from servicelens.llm.sampling import remainder
from servicelens.llm.stages import written
from servicelens.llm.words import word_hashes

LOCAL_ENTRIES = 1 << 18

# Taken as one word, spaces included, so that no word of a text is equal to it.
_END = word_hashes(b"end of text", np.ones(256, bool))
_ROUNDS = 40
_TEXTS = 2_000


def tokens(text: bytes) -> np.ndarray:
    """The hashes of the text's words, A-Z lower-cased, and one for its end."""
    return np.concatenate((word_hashes(text.lower()), _END)).view(np.int64)


def _before(words: np.ndarray) -> np.ndarray:
    """The word before each one; a text begins as if after an end."""
    return np.concatenate((words[-1:], words[:-1]))


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    before = before.view(np.uint64)
    return ((before << np.uint64(1)) | (before >> np.uint64(63))).view(np.int64) ^ words


def _pair_key(before: str, word: str) -> Column:
    """The same as a Spark column."""
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(F.col(word))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of few enough texts that the arrays made of them stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(start, _TEXTS)


@dataclass
class WordModel:
    entries: DataFrame  # key, seen, score, base: what each known word and pair adds; base is 0 for pairs
    total: int
    distinct: int
    unknown: float  # the score of a word never seen


def _count(training: DataFrame, pairs: bool) -> DataFrame:
    """How often each word (key), or pair (before, word), occurs in the two parts of the training documents."""
    names = ["before", "word"] if pairs else ["key"]

    def count(batches):
        for batch in _pieces(batches):
            texts = [tokens(text) for text in texts_of(batch.column(0))]
            words = np.concatenate(texts)
            before = np.concatenate([_before(text) for text in texts]) if pairs else words
            part = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), [len(t) for t in texts])
            _, first, where = np.unique(_pair_keys(before, words) if pairs else words, return_index=True, return_inverse=True)
            sums = {name: np.bincount(where[mine], minlength=len(first)) for name, mine in (("learned", ~part), ("held", part))}
            yield dict(zip(names, (before[first], words[first]))) | sums

    rows = map_batches(training, count, ", ".join(f"{name} long" for name in [*names, "learned", "held"]))
    return rows.groupBy(*names).agg(F.sum("learned").alias("learned"), F.sum("held").alias("held"))


def _least_count(counts: DataFrame, seen: Column, most: int) -> int:
    """The least count that at most `most` rows reach."""
    sizes = sorted(((r["seen"], r["count"]) for r in counts.groupBy(seen.alias("seen")).count().collect()), reverse=True)
    least = sizes[0][0] + 1 if sizes else 1
    for count, rows in sizes:
        most -= rows
        if most < 0:
            break
        least = count
    return least


def _with_word_counts(pairs: DataFrame, counts: DataFrame, least: int) -> DataFrame:
    """Add the counts of both words; those seen `least` times or more are broadcast, so no join has a hot key."""
    seen = F.col("learned") + F.col("held")
    for name in ("before", "word"):
        own = counts.select(F.col("key").alias(name), F.col("learned").alias(f"{name}_learned"), seen.alias(f"{name}_seen"))
        common, rare = F.broadcast(own.where(F.col(f"{name}_seen") >= least)), own.where(F.col(f"{name}_seen") < least)
        pairs = pairs.join(common, name).unionByName(pairs.join(common.select(name), name, "left_anti").join(rare, name))
    return pairs


def _bucket(seen: Column) -> Column:
    """The number of binary digits: 0 for words never seen."""
    return F.when(seen > 0, F.length(F.bin(seen))).otherwise(0)


def _weight(shares: np.ndarray, ratios: np.ndarray, total: float) -> float:
    """The weight of an estimate that makes the data likeliest; `ratios` are its chances over those of the other.

    `total` includes the shares of cases that the estimate rules out.
    """
    weight = 0.5
    for _ in range(_ROUNDS):
        weight = float((shares * weight * ratios / (weight * ratios + 1 - weight)).sum() / total)
    return min(max(weight, 0.001), 0.999)


def train(training: DataFrame) -> WordModel:
    """Fit on all documents of `training` (text, held)."""
    counts, pairs = written(_count(training, False), "word-counts"), written(_count(training, True), "pair-counts")
    seen = F.col("learned") + F.col("held")
    total, distinct, learned = counts.agg(F.sum(seen), F.count("*"), F.sum("learned")).first()
    total, learned = total or 0, max(learned or 0, 1)
    even = 1 / (distinct + 1)

    held = counts.where("held > 0").groupBy("learned").agg(F.sum("held").alias("held")).toArrow()
    shares, often = held["held"].to_numpy().astype(float), held["learned"].to_numpy()
    known = _weight(shares, often / learned / even, shares.sum()) if len(shares) else 0.9

    def alone(count: Column, words: int) -> Column:
        return count * F.lit(known / max(words, 1)) + F.lit((1 - known) * even)

    # Held pairs by the bucket of the word before and the ratio of both estimates, in steps of an eighth of a doubling.
    least = _least_count(counts, seen, LOCAL_ENTRIES)
    ratio = F.col("learned") / F.col("before_learned") / alone(F.col("word_learned"), learned)
    cases = _with_word_counts(pairs.where("held > 0 and learned > 0"), counts, least).select(_bucket(F.col("before_learned")).alias("bucket"), "held", ratio.alias("ratio"))
    steps = cases.groupBy("bucket", F.floor(F.log2("ratio") * 8)).agg(F.sum("held").alias("held"), (F.sum(F.col("held") * F.col("ratio")) / F.sum("held")).alias("ratio")).toArrow()
    buckets, shares, ratios = steps["bucket"].to_numpy(), steps["held"].to_numpy().astype(float), steps["ratio"].to_numpy()
    totals = {r["bucket"]: r["held"] for r in counts.where("learned > 0").groupBy(_bucket(F.col("learned")).alias("bucket")).agg(F.sum("held").alias("held")).collect()}
    overall = _weight(shares, ratios, sum(totals.values())) if sum(totals.values()) else 0.3
    weights = [0.0] + [overall] * 64
    for bucket, cases in totals.items():
        if cases >= 100:
            weights[bucket] = _weight(shares[buckets == bucket], ratios[buckets == bucket], cases)

    def after(count: Column) -> Column:
        return F.array(*map(F.lit, weights))[_bucket(count)]

    # Every word is once the next one and once the one before.
    unknown = float(np.log10((1 - known) * even))
    words = counts.select("key", seen.alias("seen"), (F.log10(alone(seen, total) * (1 - after(seen))) - unknown).alias("score"), F.log10(seen + 1).alias("base"))
    both = _with_word_counts(pairs, counts, least)
    weight = after(F.col("before_seen"))
    gain = F.log10(1 + weight / (1 - weight) * seen / F.col("before_seen") / alone(F.col("word_seen"), total))
    gains = both.select(_pair_key("before", "word").alias("key"), seen.alias("seen"), gain.alias("score"), F.lit(0.0).alias("base"))
    return WordModel(written(words.unionByName(gains), "word-model"), total, distinct, unknown)


def score(documents: DataFrame, model: WordModel) -> DataFrame:
    """Per document: n_tokens, n_known, base_score and score."""
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    # Rows equal in both are alike in all results: they are added up together and told apart again at the end.
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    sums_type = f"struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, n_tokens: long, n_known: long, base: double, score: double>"
    least = _least_count(model.entries, F.col("seen"), LOCAL_ENTRIES)
    common = model.entries.where(F.col("seen") >= least).select("key", "score", "base").toArrow()  # at most LOCAL_ENTRIES rows
    order = np.argsort(common["key"].to_numpy())
    keys, scores, bases = (common[name].to_numpy()[order] for name in ("key", "score", "base"))
    unknown, base = model.unknown, -float(np.log10(model.total + model.distinct + 1))

    def work(batches):
        for batch in _pieces(batches):
            texts = [tokens(text) for text in texts_of(batch.column(1))]
            sizes = np.array([len(text) for text in texts])
            found = [np.unique(np.concatenate((text, _pair_keys(_before(text), text))), return_counts=True) for text in texts]
            rows = np.repeat(np.arange(len(texts)), [len(own) for own, _ in found])
            own, times = (np.concatenate(parts) for parts in zip(*found))
            at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
            near = keys[at] == own if len(keys) else np.zeros(len(own), bool)
            add = lambda values: np.bincount(rows[near], times[near] * values[at[near]], minlength=len(texts))
            sums = [batch.column(0), sizes, add(bases > 0).astype(np.int64), sizes * base + add(bases), sizes * unknown + add(scores)]
            sums = pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in sums], ["doc_id", "n_tokens", "n_known", "base", "score"])
            far = ~near
            # A row for each text with the sums so far, and one for each entry still to be looked up.
            yield {
                "row": batch.column(2).take(pa.array(np.concatenate((np.arange(len(texts)), rows[far])))),
                "key": np.concatenate(([text[0] ^ row for row, text in enumerate(texts)], own[far])),
                "times": np.concatenate((np.zeros(len(texts), np.int64), times[far])),
                "sums": pa.concat_arrays([sums, pa.nulls(int(far.sum()), sums.type)]),
            }

    parts = map_batches(docs, work, f"row long, key long, times long, sums {sums_type}")
    rare = model.entries.where(F.col("seen") < least).select("key", "score", "base")

    def both(name: str, more: Column) -> Column:
        return F.sum(F.coalesce(F.col(f"sums.{name}"), F.lit(0)) + F.coalesce(F.col("times") * more, F.lit(0)))

    found = parts.join(rare, "key", "left").groupBy("row").agg(
        F.max("sums.doc_id").alias("doc_id"),
        F.count("sums").alias("copies"),
        F.max("sums.n_tokens").alias("n_tokens"),
        both("n_known", (F.col("base") > 0).cast("long")).alias("n_known"),
        both("base", F.col("base")).alias("base_score"),
        both("score", F.col("score")).alias("score"),
    )
    found = found.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return found.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
        (F.col("base_score") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score whole texts with a model of all `training` documents.

    Returns `doc_id`, `n_tokens` (words and one end), `n_known` (those seen in
    training), `train_tokens`, `base_score` (add-one unigrams) and `score`
    (both log10 probabilities of the text).

    Null and empty texts are one end token. Every row is scored by itself,
    also where several share a doc_id or have none. Without training documents all words are alike. Other
    columns are ignored.
    """
    tenth = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0, F.lit(False))
    parts = training.select(F.col("text").cast("string").alias("text"), tenth.alias("held"))
    model = train(parts)
    return score(documents, model).withColumn("train_tokens", F.lit(model.total).cast("long"))


def report(documents: DataFrame) -> DataFrame:
    """Language-model score per document; a seventh of the documents is held out of training."""
    held_out = F.coalesce(remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = score_documents(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
