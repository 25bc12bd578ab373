"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before has left, and the folder of tables.
All but the last return documents with the columns that they were given.  Verdicts find their rows by a
hash of doc_id and text, so documents that share a doc_id, or have none, are judged each by its own text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.decontamination import contamination
from pricecast.llm.near_duplicates import near_duplicates
from pricecast.llm.packing import pack_texts
from pricecast.llm.quality_rules import judged_texts
from pricecast.llm.repeated_lines import remove_repeated_lines
from pricecast.sources.tables import new_run_dir, stage, table_path


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _by_key(docs: DataFrame) -> DataFrame:
    """Keys and texts, as operators take documents."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _kept(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose keys are in the column doc_id of ``keys``, with their _row_key."""
    keys = keys.select(F.col("doc_id").alias("_row_key"))
    return docs.withColumn("_row_key", _row_key()).join(keys, "_row_key", "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents beyond the fixed limits and those that the learned rules reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality", "toxic")
    labels = docs.select("doc_id", _row_key().alias("_row_key")).join(labels, "doc_id").drop("doc_id")
    judged, _ = judged_texts(_by_key(docs), labels.withColumnRenamed("_row_key", "doc_id"))
    return _kept(docs, judged.where("kept")).drop("_row_key")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line of each group of similar ones; a document that loses all its words goes."""
    rest = F.struct(*(x for x in docs.columns if x != "text")).alias("_rest")
    left = remove_repeated_lines(docs.select("doc_id", "text", rest), carried=("_rest",))
    left = left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    columns = {x: F.col("text") if x == "text" else F.col("_rest")[x] for x in docs.columns}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(columns["n_chars"])
    return left.select(*(value.alias(name) for name, value in columns.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, by sets of five words and a similarity of 0.8.

    Rows that repeat doc_id and text are copies too.
    """
    groups = near_duplicates(_by_key(docs), width=5, percent=80)
    return _kept(docs, groups.where("kept")).dropDuplicates(["_row_key"]).drop("_row_key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten or more words in a row of a benchmark item."""
    found = contamination(_by_key(docs), spark.read.parquet(table_path(sf_dir, "benchmark")), width=10)
    return _kept(docs, found.where("n_hit = 0")).drop("_row_key")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of 4096."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=4096, end_id=2)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written before the next."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
