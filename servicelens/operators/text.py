"""Text analytics: masking, cleaned tokens, bigrams and lexicon sentiment.

All of it is expressed with built-in functions and joins with the word lists,
which Spark broadcasts while they are small. Only the aggregations (bigram
counts, sentiment summaries) shuffle, and they combine map-side first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions import columns as C
from servicelens.functions.masking import as_text, mask_sensitive

REOPEN_CONTEXT_COLUMNS = (
    "short_description",
    "created",
    "additional_comments",
    "work_notes",
    "channel",
    "closed",
    "comments_and_work_notes",
    "configuration_item",
    "last_reopened_at",
    "opened",
    "resolved",
)


# ---------------------------------------------------------------- masking


def mask_sensitive_text(t: DataFrame) -> DataFrame:
    return t.select(
        "number",
        mask_sensitive("work_notes").alias("work_notes"),
        mask_sensitive("comments_and_work_notes").alias("comments_and_work_notes"),
    )


def reopened_subset(t: DataFrame) -> DataFrame:
    """Reopened tickets with eleven context columns as masked text (nulls stay null)."""
    types = dict(t.dtypes)
    cols = [c for c in REOPEN_CONTEXT_COLUMNS if c in types]
    return t.where(F.col("last_reopened_at").isNotNull()).select(
        "number", *[mask_sensitive(as_text(c, types[c])).alias(c) for c in cols]
    )


# ---------------------------------------------------------------- tokens

_PLACES = 256


@dataclass(frozen=True)
class WordLists:
    """stop_words (word, list_name: general or bigram) and lemma_exceptions (word, lemma)."""

    stop_words: DataFrame
    lemma_exceptions: DataFrame

    def stops(self, list_name: str, token: str) -> DataFrame:
        named = self.stop_words.where(F.col("list_name") == list_name)
        return named.select(F.col("word").alias(token), F.lit(True).alias(f"_{list_name}_stop")).distinct()


def lemmatize(tok: Column) -> Column:
    """Plural-suffix rules for words without an exception."""
    n = F.length(tok)
    return (
        F.when((n > 4) & tok.endswith("ies"), F.concat(tok.substr(F.lit(1), n - 3), F.lit("y")))
        .when(
            tok.endswith("sses") | tok.endswith("xes") | tok.endswith("ches") | tok.endswith("shes"),
            tok.substr(F.lit(1), n - 2),
        )
        .when(
            tok.endswith("s") & ~(tok.endswith("ss") | tok.endswith("us") | tok.endswith("is")),
            tok.substr(F.lit(1), n - 1),
        )
        .otherwise(tok)
    )


def with_lemma(rows: DataFrame, lists: WordLists) -> DataFrame:
    """Add `lemma` to rows with a token `tok`; null for stop words and short tokens."""
    exceptions = lists.lemma_exceptions.groupBy(F.col("word").alias("tok")).agg(F.min("lemma").alias("_exception"))
    joined = rows.join(lists.stops("general", "tok"), "tok", "left").join(exceptions, "tok", "left")
    kept = (F.length("tok") >= 3) & F.col("_general_stop").isNull()
    return joined.withColumn("lemma", F.when(kept, F.coalesce("_exception", lemmatize(F.col("tok")))))


def _in_order(value: str) -> Column:
    """The non-null values of a ticket's rows (pos, value), in the order of the text."""
    found = F.collect_list(F.when(F.col(value).isNotNull(), F.struct("pos", value)))
    return F.transform(F.sort_array(found), lambda x: x[value])


def _word_table(lists: WordLists) -> DataFrame:
    """One row with all stop words and exceptions, dealt by hash so that a lookup reads few of them."""
    stops = lists.stops("general", "word").select("word", F.lit(True).alias("stop"), F.lit(None).cast("string").alias("lemma"))
    exceptions = lists.lemma_exceptions.select("word", F.lit(False).alias("stop"), "lemma")
    known = stops.unionByName(exceptions).where("word is not null").groupBy("word").agg(F.max("stop").alias("stop"), F.min("lemma").alias("lemma"))
    entries = known.select(F.struct(_place("word").alias("place"), "word", F.struct("stop", "lemma").alias("known")).alias("entry"))
    own = lambda place: F.filter("entries", lambda e: e["place"] == place)
    deal = F.transform(F.sequence(F.lit(0), F.lit(_PLACES - 1)), lambda place: F.map_from_entries(F.transform(own(place), lambda e: F.struct(e["word"], e["known"]))))
    return entries.agg(F.collect_list("entry").alias("entries")).select(deal.alias("_known"))


def _place(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(_PLACES)).cast("int")


def clean_tokens(t: DataFrame, lists: WordLists) -> DataFrame:
    """Lower-case, split on white space (punctuation kept), drop stop words and short tokens, lemmatise.

    A ticket's tokens stay together in its row, so that nothing is sorted or
    shuffled for them; the word lists go to every task.
    """
    words = F.split(F.lower(C.combined_text(available=t.columns)), r"(?U)\s+")
    rows = t.select("number", words.alias("_words")).crossJoin(F.broadcast(_word_table(lists)))
    long = F.filter("_words", lambda word: F.length(word) >= 3)
    looked_up = F.transform(long, lambda word: F.struct(word.alias("tok"), F.get("_known", _place(word))[word].alias("known")))
    kept = F.filter(looked_up, lambda x: ~F.coalesce(x["known"]["stop"], F.lit(False)))
    lemmas = F.transform(kept, lambda x: F.coalesce(x["known"]["lemma"], lemmatize(x["tok"])))
    return rows.select("number", F.coalesce(lemmas, F.array().cast("array<string>")).alias("tokens"))


def bigram_counts(t: DataFrame, lists: WordLists, top: int = 200) -> DataFrame:
    """Top `top` bigrams per category (count desc, bigram asc), pairs never spanning tickets."""
    texts = t.select("number", C.clean_category().alias("category"), "short_description").where(
        F.col("category").isNotNull() & F.col("short_description").isNotNull()
    )
    letters = F.regexp_replace(F.lower("short_description"), "[^a-z]", " ")
    rows = texts.select("number", "category", F.posexplode(F.split(F.trim(letters), r"\s+")).alias("pos", "tok"))
    rows = with_lemma(rows, lists).join(lists.stops("bigram", "lemma"), "lemma", "left").where("_bigram_stop is null")
    tokens = rows.groupBy("number", "category").agg(_in_order("lemma").alias("tokens"))
    pairs = F.greatest(F.size("tokens") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("tokens", 1, pairs), F.slice("tokens", 2, pairs), lambda a, b: F.concat_ws(" ", a, b))
    counts = tokens.select("category", F.explode(pairs).alias("bigram")).groupBy("category", "bigram").agg(F.count(F.lit(1)).alias("n"))
    # row_number <= top becomes a partial WindowGroupLimit before the shuffle: a category
    # never brings more than `top` rows per partition into one task.
    w = Window.partitionBy("category").orderBy(F.col("n").desc(), F.col("bigram").asc())
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).drop("_r")


# ---------------------------------------------------------------- sentiment


def _entries(lexicon: DataFrame, kind: str, word: str, value: Column) -> DataFrame:
    """Entries of one kind by lower-cased word; of several spellings one in lower case wins, else the first."""
    w = Window.partitionBy(F.lower("word")).orderBy((F.col("word") == F.lower("word")).desc(), "word", "kind")
    first = lexicon.withColumn("_r", F.row_number().over(w)).where("_r = 1").where(F.col("kind") == kind)
    return first.select(F.lower("word").alias(word), value.alias(kind))


def with_sentiment(t: DataFrame, lexicon: DataFrame, *carried: Column) -> DataFrame:
    """number, the `carried` columns, and polarity and subjectivity of each ticket's combined text.

    Words are runs of letters and apostrophes. A polarity word scores
    (polarity, subjectivity); an intensifier just before it multiplies both; a
    negation before that (or before the word) flips polarity by -0.5. Scores are
    summed as integers (hundredths^3), so that their order does not matter.
    """
    words = F.regexp_extract_all(F.lower(C.combined_text(available=t.columns)), F.lit(r"[\p{L}']+"), 0)
    staged = t.select("number", *carried, words.alias("_words"))
    names = staged.columns[:-1]
    near = F.transform("_words", lambda x, i: F.struct(x.alias("word"), F.get("_words", i - 1).alias("before"), F.get("_words", i - 2).alias("second")))
    rows = staged.select(*names, F.explode_outer(near).alias("_at")).select(*names, "_at.*")

    scores = F.struct(F.coalesce("polarity", F.lit(0)).cast("long").alias("p"), F.coalesce("subjectivity", F.lit(0)).cast("long").alias("s"))
    factor = F.coalesce("multiplier", F.lit(100)).cast("long")
    rows = rows.join(_entries(lexicon, "polarity", "word", scores), "word", "left")
    rows = rows.join(_entries(lexicon, "intensifier", "before", factor), "before", "left")
    rows = rows.withColumn("negating", F.when(F.col("intensifier").isNotNull(), F.col("second")).otherwise(F.col("before")))
    rows = rows.join(_entries(lexicon, "negation", "negating", F.lit(True)), "negating", "left")

    negated = F.col("negation").isNotNull() | F.coalesce(F.col("negating").endswith("n't"), F.lit(False))
    factor = F.coalesce("intensifier", F.lit(100))
    summed = rows.groupBy(*names).agg(
        F.sum(F.col("polarity.p") * factor * F.when(negated, -50).otherwise(100)).alias("_p"),
        F.sum(F.col("polarity.s") * factor).alias("_s"),
        F.count("polarity").alias("_n"),
    )
    # greatest and least skip nulls, so a text without scores gets its zero first.
    mean = lambda total, unit, low: F.greatest(F.lit(low), F.least(F.lit(1.0), F.coalesce(F.try_divide(total, "_n"), F.lit(0.0)) / F.lit(unit)))
    return summed.select(*names, mean("_p", 1e6, -1.0).alias("polarity"), mean("_s", 1e4, 0.0).alias("subjectivity"))


def sentiment_scores(t: DataFrame, lexicon: DataFrame) -> DataFrame:
    return with_sentiment(t, lexicon)


def scored_tickets(t: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The sentiment of each ticket with what summarise_sentiment and score_categories need."""
    return with_sentiment(
        t,
        lexicon,
        C.clean_category().alias("category"),
        C.is_true("is_critical").alias("critical"),
        C.resolution_hours().alias("hours"),
        C.sla_met().alias("in_time"),
        F.col("last_reopened_at").isNotNull().alias("reopened"),
    )


def sentiment_summary(t: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One 'all' row over every ticket and one row per non-null category (one rollup pass)."""
    return summarise_sentiment(with_sentiment(t, lexicon, C.clean_category().alias("category")))


def summarise_sentiment(scored: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    r = scored.rollup("category").agg(
        n.alias("tickets"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
        C.pct(F.count_if(F.col("polarity") > 0), n).alias("positive_pct"),
        C.pct(F.count_if(F.col("polarity") < 0), n).alias("negative_pct"),
        C.pct(F.count_if(F.col("polarity") == 0), n).alias("neutral_pct"),
        F.grouping_id().alias("_gid"),
    )
    r = r.where((F.col("_gid") == 1) | F.col("category").isNotNull())
    return r.select(
        F.when(F.col("_gid") == 1, "all").otherwise("category").alias("scope"),
        "category",
        "tickets",
        "avg_polarity",
        "avg_subjectivity",
        "positive_pct",
        "negative_pct",
        "neutral_pct",
    )


def category_scorecard(t: DataFrame, lexicon: DataFrame) -> DataFrame:
    return score_categories(scored_tickets(t, lexicon))


def score_categories(scored: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return scored.where(F.col("category").isNotNull()).groupBy("category").agg(
        n.alias("tickets"),
        F.count_if("critical").alias("critical"),
        F.avg("hours").alias("mttr_hours"),
        C.pct(F.count_if("in_time"), n).alias("sla_pct"),
        C.pct(F.count_if("reopened"), n).alias("reopen_pct"),
        F.avg("polarity").alias("avg_polarity"),
    )
