"""Corpus jobs over a folder of tables: documents, pages, benchmark and labels.

Every function takes a session and the folder and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.class_model import score_texts
from pricecast.llm.decontamination import contamination
from pricecast.llm.language_id import predict_language, train_language_model
from pricecast.llm.licenses import find_licenses
from pricecast.llm.near_duplicates import near_duplicates
from pricecast.llm.packing import pack_texts
from pricecast.llm.pages import main_text
from pricecast.llm.quality_rules import judged_texts
from pricecast.llm.repeated_lines import remove_repeated_lines
from pricecast.llm.repeated_passages import remove_repeated_passages
from pricecast.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near copies: documents whose sets of 4-word shingles have a similarity of 0.8 or more."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=4, percent=80)


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take passages of 35 words out that start more than once anywhere; report what is left."""
    left = remove_repeated_passages(_table(spark, data_dir, "documents"), width=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that hold 10-word windows of benchmark items, with the items."""
    found = contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), width=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _bucket(column: str, parts: int) -> Column:
    """Which of ``parts`` equal shares a row falls into, by the CRC-32 of a column's text."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string")), F.lit(parts)), F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a model that has never seen a third of the documents."""
    documents = _table(spark, data_dir, "documents")
    held_out = _bucket("doc_id", 3) == 1
    predicted = predict_language(documents, train_language_model(documents.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every text by fixed limits on length and repetition, then by the learned rules."""
    judged, _ = judged_texts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "rule")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a class-based model that has not learned from a tenth of the documents."""
    held_out = _bucket("doc_id", 10) == 0
    scored = score_texts(_table(spark, data_dir, "documents"), learn_from=~held_out)
    counts = ["n_tokens", "n_known", "train_tokens"]
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *counts, F.col("unigram_score").alias("base_score"), "score")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into sequences of 4096; one row per piece."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_texts(_table(spark, data_dir, "documents"), file, capacity=4096, end_id=2, with_ids=False)


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one of each group of equal or similar lines over all documents."""
    return remove_repeated_lines(_table(spark, data_dir, "documents"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license statements in all documents."""
    return find_licenses(_table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    return main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
