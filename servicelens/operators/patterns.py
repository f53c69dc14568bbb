"""Recurring problems as sets of words that often stand together in short descriptions.

Frequent sets are found by MLlib's FP-growth. Words that always occur together are
one item for it, as each of their countless subsets would be frequent too. A set
is kept only if no further word stands in all of its tickets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import columns as C
from servicelens.operators.recurring import first_members
from servicelens.operators.text import WordLists, with_lemma
from servicelens.sources.store import written

MIN_SHARE = 0.01


def description_words(t: DataFrame, lists: WordLists) -> DataFrame:
    """(number, word): each cleaned, lemmatised word of a ticket's short description once."""
    letters = F.split(F.lower("short_description"), r"[^\p{L}]+")
    tokens = with_lemma(t.select("number", F.explode(F.array_distinct(letters)).alias("tok")), lists)
    return tokens.where("lemma is not null").select("number", F.col("lemma").alias("word")).distinct()


def _items(words: DataFrame, least: int) -> DataFrame:
    """(word, item, members, tickets) for words of at least `least` tickets; words of exactly the same tickets share an item."""
    number = F.xxhash64("number")
    tickets = words.groupBy("word").agg(
        F.count("*").alias("tickets"), F.sum(number.cast("decimal(38,0)")).alias("total"), F.bit_xor(F.xxhash64("number", F.lit(1))).alias("mixed")
    )
    shared = tickets.where(F.col("tickets") >= least).groupBy("tickets", "total", "mixed").agg(F.array_sort(F.collect_set("word")).alias("members"))
    return shared.select(F.explode("members").alias("word"), F.col("members")[0].alias("item"), "members", "tickets")


def frequent_patterns(words: DataFrame, tickets: int, min_share: float = MIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """Patterns (pattern, items, rarest) and the tickets' items (number, items)."""
    from pyspark.ml.fpm import FPGrowth

    least = max(1, math.ceil(min_share * tickets - 1e-9))
    items = written(_items(words, least), "pattern-items")
    baskets = written(words.join(items.where("word = item"), "word").groupBy("number").agg(F.collect_list("item").alias("items")), "ticket-items")
    # Half a ticket less, so that rounding cannot raise the least count.
    support = min((least - 0.5) / max(baskets.count(), 1), 1.0)
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    sets = written(found.select(F.array_sort("items").alias("items"), "freq"), "frequent-sets")
    smaller = F.transform("items", lambda item: F.array_except("items", F.array(item)))
    closed = sets.join(sets.select(F.explode(smaller).alias("items"), "freq").distinct(), ["items", "freq"], "left_anti")
    own = items.where("word = item").select("item", "members", "tickets")
    named = closed.select("items", F.explode("items").alias("item")).join(own, "item").groupBy("items").agg(
        F.array_sort(F.flatten(F.collect_list("members"))).alias("words"), F.min_by("item", F.struct("tickets", "item")).alias("rarest")
    )
    return named.where(F.size("words") > 1).select(F.array_join("words", " ").alias("pattern"), "items", "rarest"), baskets


def recurring_patterns(t: DataFrame, lists: WordLists, min_share: float = MIN_SHARE, examples: int = 5) -> DataFrame:
    """Per pattern, its tickets, their mean hours to resolution and the first of them: pattern, occurrences, avg_mttr, examples."""
    described = t.where("short_description is not null")
    patterns, baskets = frequent_patterns(written(description_words(described, lists), "description-words"), described.count(), min_share)
    # A ticket can only match the patterns whose rarest item it has.
    candidates = baskets.select("number", F.col("items").alias("own"), F.explode("items").alias("rarest")).join(patterns, "rarest")
    matches = candidates.where(F.size(F.array_except("items", "own")) == 0).select("pattern", "number")
    members = matches.join(described.select("number", "short_description", C.resolution_hours().alias("hours")), "number")
    stats = members.groupBy("pattern").agg(F.count("*").alias("occurrences"), F.avg("hours").alias("avg_mttr"))
    first = first_members(members, "pattern", examples).groupBy("pattern").agg(
        F.sort_array(F.collect_list(F.struct("number", "short_description"))).alias("examples")
    )
    return stats.join(first, "pattern")
