"""Turns raw documents into training tokens.

Each stage takes what the one before it kept and returns the columns of
`documents`; the last returns token ids. Rows that share a `doc_id` but not
their text, and rows without one, are judged as documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.llm import decontaminate, language, lines, simhash, subwords
from servicelens.llm.stages import written


_OWN_IDS = 1 << 62


def _told_apart(docs: DataFrame) -> DataFrame:
    """doc_id, text and the whole `row` of each document.

    Where rows share a doc_id or have none, a hash of id and text above all
    usual ids takes its place, so only rows equal in both still share one.
    """
    shared = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    shared = written(shared.select("doc_id", F.lit(True).alias("shared")), "shared-ids")
    own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(_OWN_IDS - 1)).bitwiseOR(F.lit(_OWN_IDS))
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")).join(shared, "doc_id", "left")
    return rows.select(F.when(F.col("doc_id").isNull() | F.col("shared"), own).otherwise(F.col("doc_id")).alias("doc_id"), "text", "row")


def _without(rows: DataFrame, ids: DataFrame, purpose: str) -> DataFrame:
    return rows.join(written(ids.distinct(), purpose), "doc_id", "left_anti")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null or have no letter, so that they are in no language."""
    rows = _told_apart(docs)
    found = language.identify(rows, language.train(docs))
    return _without(rows, found.where(F.col("lang_pred") == language.UNKNOWN).select("doc_id"), "unknown-language").select("row.*")


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that several documents share from all of them but the newest; null texts become empty."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    kept = lines.drop_shared_lines(docs, carry=others)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; null and empty texts are copies of each other."""
    rows = _told_apart(docs)
    groups = simhash.near_duplicates(rows)
    single = _without(rows, groups.where("doc_id <> component_id").select("doc_id"), "near-duplicates")
    equal = single.where(F.col("doc_id") >= _OWN_IDS).dropDuplicates(["doc_id"])
    return single.where(F.col("doc_id") < _OWN_IDS).unionByName(equal).select("row.*")


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages; null and empty texts stay."""
    rows = _told_apart(docs)
    marked = decontaminate.decontaminate(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(rows, marked.where("contaminated").select("doc_id"), "contaminated").select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, n_tokens and ids (little-endian unsigned 32-bit integers).

    The tokenizer is word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return subwords.encode_documents(docs, file).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", known_languages),
    ("lines", own_lines),
    ("near-duplicates", one_of_each),
    ("decontamination", clean_of_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
