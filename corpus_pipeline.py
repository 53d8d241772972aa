"""The corpus pipeline: from raw documents to encoded training texts.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on, with
the columns of ``documents``; the last returns their subword pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontamination import find_contamination
from panelkit.llm.language import identify_languages, train_language_model
from panelkit.llm.lines import remove_repeated_lines
from panelkit.llm.pieces import encode_pieces, read_pieces
from panelkit.llm.simhash import find_near_duplicates
from panelkit.session import new_run_folder


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts whose language can't be told."""
    unclear = identify_languages(_keyed(docs), train_language_model(docs)).filter("ambiguous").select("doc_id").distinct()
    return _without(docs, unclear)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop later copies of repeated line runs, and documents that hold nothing else."""
    left = remove_repeated_lines(docs).filter(r"n_removed = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group, and one row of those with the same id and text."""
    groups = find_near_duplicates(_keyed(docs), shingle_words=4, max_distance=4)
    return _without(docs, groups.filter("doc_id != component_id").select("doc_id").distinct(), repeats=False)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, find_contamination(_keyed(docs), benchmark).filter("contaminated").select("doc_id"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every remaining text into subword pieces."""
    return encode_pieces(docs, read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language ID", known_language),
    ("line dedup", fresh_lines),
    ("near-duplicates", one_of_each),
    ("decontamination", unseen_benchmarks),
    ("encoding", encoded),
]


def _key() -> Column:
    """The ``doc_id``, or for a document without one a hash of its text."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(F.lit("no id"), "text"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _key())


def _without(docs: DataFrame, keys: DataFrame, repeats: bool = True) -> DataFrame:
    """The documents whose key isn't among ``keys``; without ``repeats``, one row for each key and text."""
    left = docs.withColumn("_key", _key()).join(keys.withColumnRenamed("doc_id", "_key"), "_key", "left_anti")
    return (left if repeats else left.dropDuplicates(["_key", "text"])).select(*docs.columns)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
