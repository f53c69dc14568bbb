"""The operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from servicelens.llm import decontaminate, language, lines, maintext, neighbours, pieces, quality, repeats, simhash, subwords, whitening, wordmodel


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return neighbours.link_neighbours(_table(spark, folder, "embeddings"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    return decontaminate.report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.report(_table(spark, folder, "documents"))


def subword_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """`tokenizer_file` defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR."""
    return subwords.report(_table(spark, folder, "documents"), tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return maintext.report(_table(spark, folder, "pages"))


def word_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return wordmodel.report(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    return language.report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return repeats.report(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return whitening.report(_table(spark, folder, "embeddings"))


def piece_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """`model_file` defaults to piece_bpe_32k.model in the folder named by TOKENIZER_DIR."""
    return pieces.report(_table(spark, folder, "documents"), model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
