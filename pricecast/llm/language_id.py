"""Language identification by a sparse linear model over characters.

Features are character 2-grams and 3-grams, hashed into ``FEATURES`` places and weighted by TF-IDF;
everything that is no letter counts as one blank.  A multinomial logistic regression is trained with
the follow-the-regularised-leader rule (McMahan et al., 2013), whose L1 part leaves most weights at
zero and whose L2 part keeps the others small.  Rows held back from it set the temperature that turns
scores into probabilities.  The model is a table of ``FEATURES`` by languages, so it can be sent to
all tasks, which add up the weights of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.words import text_slices
from pricecast.sources.tables import new_run_dir, stage

FEATURES = 1 << 15
#: Most training texts of each language; they are picked by a hash of doc_id.
SAMPLE = 600
#: Parts that the documents of each language are dealt into before the sample is picked.
PARTS = 256
#: Step size, its damping, L1 and L2 weights, and passes over the sample.
ALPHA, BETA, L1, L2, PASSES = 0.5, 1.0, 0.02, 0.1, 4
#: Factor of the TF-IDF values, which are shares and so would be small.
SCALE = 20.0

_BLANK = 0x20


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _letter_table() -> np.ndarray:
    """For every character of the basic plane its lower case, or a blank if it is no letter."""
    table = np.full(1 << 16, _BLANK, np.uint32)
    for code in [*range(0xD800), *range(0xE000, 1 << 16)]:
        if (char := chr(code)).isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _grams(texts, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the texts in characters, number of letters in each, and features of 2- and 3-grams.

    The features of a gram that runs on into the next text are ``FEATURES``, which has no weight.
    """
    chars = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    bounds = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))[texts.bounds]
    codes = table[np.minimum(chars, 0xFFFF)]
    high = np.flatnonzero(chars > 0xFFFF)
    for code in np.unique(chars[high]):
        codes[high[chars[high] == code]] = code if chr(code).isalpha() else _BLANK
    letters = np.append(0, np.cumsum(codes != _BLANK))[bounds]
    mask = np.uint32(FEATURES - 1)
    one, two = codes * np.uint32(0x9E3779B1), np.empty(len(codes), np.uint32)
    two[:-1] = one[:-1] * np.uint32(5) + one[1:] * np.uint32(0x85EBCA6B)
    three = two.copy()
    three[:-2] = two[:-2] * np.uint32(0xC2B2AE35) + one[2:]
    ends = bounds[1:][np.diff(bounds) > 0]
    pairs = ((two ^ (two >> np.uint32(15))) & mask).astype(np.int32)
    triples = ((three ^ (three >> np.uint32(15))) & mask).astype(np.int32)
    pairs[ends - 1] = FEATURES
    triples[ends - 1] = FEATURES
    triples[np.maximum(ends - 2, 0)] = FEATURES
    return bounds, np.diff(letters), pairs, triples


def _count_features(sample: DataFrame) -> DataFrame:
    """Rows (lang, held, feature array, share array): the gram shares of whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _letter_table()
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                bounds, letters, pairs, triples = _grams(texts, table)
                features, shares = [], []
                for first, stop in zip(bounds[:-1], bounds[1:], strict=True):
                    found = np.bincount(np.concatenate([pairs[first:stop], triples[first:stop]]), minlength=FEATURES + 1)[:-1]
                    features.append(np.flatnonzero(found).astype(np.int32))
                    shares.append((found[features[-1]] / max(found.sum(), 1)).astype(np.float32))
                part = batch.slice(texts.row, len(features))
                lists = [pa.array(features, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *lists], ["lang", "held", "features", "shares"])

    return sample.select("lang", "held", "text").mapInArrow(run, "lang string, held boolean, features array<int>, shares array<float>")


def _scores(weights: np.ndarray, bias: np.ndarray, features: list[np.ndarray], values: list[np.ndarray]) -> np.ndarray:
    return np.array([v @ weights[f] for f, v in zip(features, values, strict=True)]) + bias


def _softmax(scores: np.ndarray) -> np.ndarray:
    power = np.exp(scores - scores.max(axis=1, keepdims=True))
    return power / power.sum(axis=1, keepdims=True)


def _train(features: list[np.ndarray], values: list[np.ndarray], target: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by follow-the-regularised-leader, a few texts at a time."""
    # The last row is the bias, a feature that every text has.
    total, squares = np.zeros((FEATURES + 1, languages)), np.zeros((FEATURES + 1, languages))
    weights = np.zeros((FEATURES + 1, languages))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for rows in np.array_split(order.permutation(len(target)), max(1, len(target) // 16)):
            error = _softmax(_scores(weights, weights[-1], [features[x] for x in rows], [values[x] for x in rows]))
            error[np.arange(len(rows)), target[rows]] -= 1
            gradient = np.zeros_like(total)
            for row, wrong in zip(rows, error, strict=True):
                gradient[features[row]] += values[row][:, None] * wrong
            gradient[-1] = error.sum(axis=0)
            grown = squares + gradient**2
            total += gradient - (np.sqrt(grown) - np.sqrt(squares)) / ALPHA * weights
            squares = grown
            weights = -(total - np.sign(total) * L1) / ((BETA + np.sqrt(squares)) / ALPHA + L2) * (np.abs(total) > L1)
    return weights[:-1], weights[-1]


def train_language_model(documents: DataFrame) -> Model:
    """Fit on doc_id, text and lang of a sample with at most ``SAMPLE`` rows of each language.

    Rows without lang or without text are left out.  Every fifth row of the sample sets the
    temperature.  Without any row the model knows no language.
    """
    known = documents.where("lang is not null and text is not null").select("doc_id", "lang")
    # The first of each part hold the first of all, so no task gets more than PARTS * SAMPLE rows of a common language at last.
    for keys in (["lang", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(PARTS))], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        known = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE)
    picked = stage(known.select("doc_id", "lang", (F.col("place") % 5 == 0).alias("held")), f"{new_run_dir(documents.sparkSession, 'language-id')}/sample")
    texts = documents.select("doc_id", "text", "lang").join(F.broadcast(picked), ["doc_id", "lang"])
    rows = _count_features(texts).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return Model([], np.zeros((FEATURES + 1, 0), np.float32), np.zeros(0), 1.0)
    features, shares = ([np.asarray(x.values) for x in rows[name]] for name in ("features", "shares"))
    frequency = np.bincount(np.concatenate(features), minlength=FEATURES)
    rarity = SCALE * np.log((1 + len(features)) / (1 + frequency)) + SCALE
    values = [share * rarity[feature] for feature, share in zip(features, shares, strict=True)]
    target = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    held = rows["held"].to_numpy().astype(bool)
    weights, bias = _train(list(compress(features, ~held)), list(compress(values, ~held)), target[~held], len(languages))
    temperature = 1.0
    if held.any():
        scores = _scores(weights, bias, list(compress(features, held)), list(compress(values, held)))
        own = np.arange(len(scores)), target[held]
        loss = {t: -np.log(_softmax(scores / t)[own] + 1e-12).mean() for t in np.geomspace(0.1, 10, 81)}
        temperature = float(min(loss, key=loss.get))
    table = np.vstack([weights * rarity[:, None], np.zeros(len(languages))]).astype(np.float32)
    return Model(languages, table, bias, temperature)


def predict_language(documents: DataFrame, model: Model) -> DataFrame:
    """Columns doc_id, lang_pred and score (its calibrated probability) for every row.

    A text that is NULL or has no letter is ``und`` with score 0, as is all if the model knows no
    language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, bias, temperature = shared.value
        table = _letter_table()
        for batch in batches:
            for texts in text_slices(batch.column(1), max(1 << 16, (1 << 22) // max(len(languages), 1))):
                bounds, letters, pairs, triples = _grams(texts, table)
                rows = len(letters)
                best, score = np.zeros(rows, np.int64), np.zeros(rows)
                if languages:
                    totals = np.zeros((rows, len(languages)))
                    filled = np.diff(bounds) > 0
                    added = np.add.reduceat(weights[pairs] + weights[triples], bounds[:-1][filled], axis=0, dtype=np.float64) if filled.any() else 0
                    grams = np.maximum(np.diff(bounds) * 2 - 3, 1)
                    totals[filled] = added
                    chance = _softmax((totals / grams[:, None] + bias) / temperature)
                    best, score = chance.argmax(axis=1), chance.max(axis=1)
                known = (letters > 0) & bool(languages)
                names = [languages[x] if ok else "und" for x, ok in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, rows), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                    ["doc_id", "lang_pred", "score"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
