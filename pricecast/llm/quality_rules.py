"""Quality rules: statistics of whole texts and a decision list learned from labelled documents.

The statistics are taken of every text in one pass.  Labels say which documents are of low quality or
toxic.  From a bounded sample of them come the words that mark toxic texts, and the ordered
threshold rules that single unwanted documents out; the rules then judge all documents.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.decision_lists import Rule, covered_by, learn_rules
from pricecast.llm.words import PUNCTUATION, WHITE_SPACE, byte_set, mix, split_words, text_slices, window_hashes
from pricecast.sources.tables import new_run_dir, stage

#: Most labelled documents that the rules are learned from; they are picked by a hash of doc_id.
SAMPLE = 20_000
#: A word marks toxic texts if it is in this share of them, and if its texts are toxic at this rate.
WORD_SHARE, WORD_PRECISION = 0.01, 0.9

#: Limits that hold without any label: fewest words, and most words in repeated windows, in percent.
MIN_WORDS, MAX_REPEATED = 10, 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_digits", "n_toxic_words")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS, _DIGITS = byte_set((0x41, 0x5A)), byte_set((0x30, 0x39))
_MARKS = np.isin(np.arange(256), list(b"!?"))
_LINE_END = byte_set((0x0A, 0x0A))
_REPEAT = 5


def _ranks(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes of the given texts: how often each occurs in its text, and if it is the first."""
    keys = mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, place, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return count[place], is_first


def _statistics(texts, marked: np.ndarray) -> list[np.ndarray]:
    rows = len(texts.bounds) - 1
    words = split_words(texts, WHITE_SPACE)
    text = np.repeat(np.arange(rows), np.diff(words.first))

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags))
        return sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]

    in_word = ~WHITE_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)
    lines = split_words(texts, _LINE_END)
    letters = np.append(0, np.cumsum(~WHITE_SPACE[texts.data]))
    filled = letters[lines.end] > letters[lines.start]
    line_text = np.repeat(np.arange(rows), np.diff(lines.first))[filled]
    _, first = _ranks(line_text, lines.hash[filled])
    windows = window_hashes(words.hash, _REPEAT)
    start = np.flatnonzero(text[: len(windows)] == text[_REPEAT - 1 :]) if len(windows) else np.zeros(0, np.int64)
    again, _ = _ranks(text[start], windows[start])
    edge = np.zeros(len(text) + 1, np.int64)
    edge[start[again > 1]] += 1
    edge[start[again > 1] + _REPEAT] -= 1
    plain = split_words(texts, PUNCTUATION, fold_case=True)
    toxic = np.repeat(np.arange(rows), np.diff(plain.first))[np.isin(plain.hash, marked)]
    return [
        np.diff(words.first),
        total(in_word),
        total(_SYMBOLS[texts.data]),
        np.bincount(line_text[~first], minlength=rows),
        np.bincount(text[np.cumsum(edge[:-1]) > 0], minlength=rows),
        np.bincount(line_text, minlength=rows),
        total(_CAPITALS[texts.data]),
        total(_MARKS[texts.data]),
        total(_DIGITS[texts.data]),
        np.bincount(toxic, minlength=rows),
    ]


def text_statistics(documents: DataFrame, toxic_words: list[str]) -> DataFrame:
    """The ``COUNTS`` of every row's text, with its doc_id; a NULL text counts as empty.

    Words are runs without ASCII white space, lines end with a line feed.  n_dup_lines has the lines
    with a word that equal an earlier one, n_repeat_words the words inside 5-word windows that occur
    at least twice in the text.
    """
    column = pa.array(["\n".join(toxic_words)])
    marked = np.unique(np.concatenate([split_words(x, PUNCTUATION, fold_case=True).hash for x in text_slices(column)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                counts = [pa.array(x.astype(np.int64)) for x in _statistics(texts, marked)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.row, len(counts[0])), *counts], ["doc_id", *COUNTS])

    schema = ", ".join(["doc_id long", *(f"{x} long" for x in COUNTS)])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _features() -> dict[str, Column]:
    """What rules may test: counts for each word, so that length and language have no say."""
    words = F.greatest("n_words", F.lit(1))
    return {"toxic_words": F.col("n_toxic_words").cast("double"), **{x: F.col(x) / words for x in COUNTS[2:]}}


def _sample(labels: DataFrame) -> DataFrame:
    """At most ``SAMPLE`` labelled documents: doc_id, unwanted, toxic."""
    known = labels.where("doc_id is not null and (quality is not null or toxic is not null)")
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    unwanted = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    known = known.select("doc_id", unwanted.alias("unwanted"), (F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)


def _toxic_words(documents: DataFrame, sample: DataFrame) -> list[str]:
    """Words that are common in the sample's toxic texts and rare in all others."""
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))).alias("word"))
    counts = words.where("word != ''").groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("texts"))
    least = max(5.0, WORD_SHARE * sample.where("toxic").count())
    found = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= WORD_PRECISION * F.col("texts")))
    return sorted(row["word"] for row in found.select("word").collect())


def judged_texts(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """Statistics and verdict of every document, and the learned rules.

    Takes doc_id and text of ``documents`` and doc_id, quality (0 is low) and toxic (1 is toxic) of
    ``labels``.  Adds to the statistics: base_failed (a text beyond the fixed limits), rule (the number of
    the first rule that rejects it, 0 if none does) and kept.  Without labels there is no rule.  At most ``1 / WORD_SHARE`` times
    the words of a text can mark toxic ones, so that list stays small.
    """
    folder = new_run_dir(documents.sparkSession, "quality-rules")
    sample = stage(_sample(labels), f"{folder}/sample")
    counts = stage(text_statistics(documents, _toxic_words(documents, sample)), f"{folder}/statistics")
    features = _features()
    rows = counts.join(F.broadcast(sample), "doc_id").select("doc_id", "unwanted", *(x.alias(k) for k, x in features.items()))
    seen = rows.toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    table = {name: seen[name].to_numpy(float) for name in features}
    rules = learn_rules(table, seen["unwanted"].to_numpy(bool))
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED} * n_words")
    judged = counts.withColumns({"base_failed": failed, "rule": covered_by(rules, features)})
    return judged.withColumn("kept", F.expr("not base_failed and rule = 0")), rules
