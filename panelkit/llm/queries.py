"""The corpus jobs over the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontamination import find_contamination
from panelkit.llm.divergence import source_divergences
from panelkit.llm.language import identify_languages, train_language_model
from panelkit.llm.licenses import scan_licenses
from panelkit.llm.lines import remove_repeated_lines
from panelkit.llm.middles import move_middles, restored_text
from panelkit.llm.passages import remove_repeated_passages
from panelkit.llm.pieces import decode_pieces, encode_pieces, read_pieces
from panelkit.llm.quality import find_outliers
from panelkit.llm.simhash import find_near_duplicates
from panelkit.llm.toxicity import draw_labelled, score_toxicity, train_toxicity_model
from panelkit.llm.warc import read_archives, write_archives
from panelkit.session import new_run_folder


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = find_near_duplicates(_read(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, and the documents they spoil."""
    found = find_contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), width=13, share=0.05)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that stand elsewhere too."""
    kept = remove_repeated_passages(_read(spark, data_dir, "documents"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and read them back, repeated payloads as revisits."""
    folder = f"{new_run_folder(spark, 'archives')}/warc"
    write_archives(_read(spark, data_dir, "pages"), folder, least_bytes=1000)
    page = r"<urn:page:(\d+)>"
    return (
        read_archives(spark, folder, payloads=False).filter("error is null")
        .select(
            F.regexp_extract("record_id", page, 1).try_cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
            "record_type", F.regexp_extract("refers_to", page, 1).try_cast("bigint").alias("refers_to"),
        )
    )


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    documents = _read(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~_held_out(4, 2)))
    found = identify_languages(documents, model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out fifth."""
    documents = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").filter(~_held_out(5, 0))
    model = train_toxicity_model(draw_labelled(documents, labels))
    found = score_toxicity(documents, model)
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, the base rule on length and repetition, and the robust outlier verdict."""
    found = find_outliers(_read(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("outlier")).alias("kept"), "distance",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without later copies of runs of three or more lines."""
    kept = remove_repeated_lines(_read(spark, data_dir, "documents"), min_lines=3)
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def license_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices and texts in every document."""
    return scan_licenses(_read(spark, data_dir, "documents"), least=0.8)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword pieces of every document, and a digest of the text decoded from them."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_pieces(_read(spark, data_dir, "documents"), pieces)
    decoded = decode_pieces(encoded, pieces)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "score", "pieces", F.sha2("text", 256).alias("decoded_sha256"))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, by pair and by most telling word."""
    return source_divergences(_read(spark, data_dir, "documents"), least_docs=3, top_terms=200)


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the new text and of the text restored from it."""
    moved = move_middles(_read(spark, data_dir, "documents"), seed=7, rate=100, suffix_first=50)
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )
