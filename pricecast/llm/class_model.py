"""Scores of texts under a class-based bigram model (Brown et al., 1992).

The probability of a token is that of its class after the class of the token before, times that of
the token within its class.  Exchange clustering finds the classes: an entry moves to the class that
makes the transitions into and out of it likeliest.

Entries are all words seen ``SEEN`` times or more, ``ENDINGS`` groups of rarer words by their last three
bytes, and the end of a text.  So every word has a class and a probability, also one never seen.  Pairs
of entries and the gains of their moves stay in Spark tables; the words with entries, 25 bytes each, are
sent to all tasks.  The counts of rarer words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.words import WHITE_SPACE, Texts, Words, mix, split_words, text_slices
from pricecast.sources.tables import new_run_dir, release_shuffles, stage

SEEN, ENDINGS = 5, 1024
CLASSES, ROUNDS = 64, 12
#: Neighbours of an entry that one row holds at most on average.
NEIGHBOURS = 2048
#: Added to every count, and to that of one unseen word.
UNSEEN = 0.1

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[0x41:0x5B] += 32


class Vocabulary(NamedTuple):
    """Words with entries of their own, sorted by hash, and their counts.  Groups of endings follow, then the end."""

    words: np.ndarray
    counts: np.ndarray

    @property
    def end(self) -> int:
        return len(self.words) + ENDINGS


def _endings(texts: Texts, words: Words) -> np.ndarray:
    """Group of each word by its last three bytes, A-Z read as a-z."""
    code = np.zeros(len(words.end), np.uint32)
    for back in (1, 2, 3):
        at = words.end - back
        code = code * np.uint32(0x01000193) + np.where(at >= words.start, _FOLD[texts.data[np.maximum(at, 0)]], 0)
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(22)).astype(np.int32) % ENDINGS


def _look_up(vocabulary: Vocabulary, hashes: np.ndarray) -> np.ndarray:
    """Place of each word in the vocabulary, or -1."""
    if not len(vocabulary.words):
        return np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(vocabulary.words, hashes), len(vocabulary.words) - 1)
    return np.where(vocabulary.words[place] == hashes, place, -1)


def _with_ends(values: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """``values`` of all words with ``end`` after each text's last one."""
    return np.insert(values, first[1:], end)


def _word_counts(texts: DataFrame) -> DataFrame:
    """Rows (word, ending, n): how often each word occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words = split_words(part, WHITE_SPACE, fold_case=True)
                found, first, count = np.unique(words.hash, return_index=True, return_counts=True)
                endings = _endings(part, words)[first]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(endings), pa.array(count)], ["word", "ending", "n"])

    rows = texts.select("text").mapInArrow(run, "word long, ending int, n long")
    return rows.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _pair_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rows (before, after, n): how often an entry follows another; a text begins after an end."""
    shared = texts.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*shared.value)
        entries_all = vocabulary.end + 1
        for batch in batches:
            for part in text_slices(batch.column(0)):
                entries, _ = _entries(part, split_words(part, WHITE_SPACE, fold_case=True), vocabulary)
                pairs = np.append(vocabulary.end, entries[:-1]).astype(np.int64) * entries_all + entries
                found, count = np.unique(pairs, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found // entries_all), pa.array(found % entries_all), pa.array(count)], ["before", "after", "n"])

    return texts.select("text").mapInArrow(run, "before long, after long, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))


def _entries(texts: Texts, words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Entry of every token, ends included, and the words' places in the vocabulary."""
    place = _look_up(vocabulary, words.hash)
    entry = np.where(place >= 0, place, len(vocabulary.words) + _endings(texts, words))
    return _with_ends(entry, words.first, vocabulary.end), place


def _class_pairs(neighbours: DataFrame, shared: Broadcast) -> np.ndarray:
    """How often each class follows each class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            cell, n = (column.flatten().to_numpy() for column in batch.columns[1:])
            before = np.repeat(shared.value[batch.column(0).to_numpy()], batch.column(1).value_lengths().to_numpy())
            follows = cell & 1 == 0  # each pair is listed with both of its entries
            total += np.bincount((before.astype(np.int64) * CLASSES + shared.value[cell >> 1])[follows], n[follows], len(total)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    table = neighbours.select("entry", "cells", "counts").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CLASSES * CLASSES)
    total[table["cell"].to_numpy()] = table["n"].to_numpy()
    return total.reshape(CLASSES, CLASSES)


def _neighbours(pairs: DataFrame, size: np.ndarray) -> DataFrame:
    """Rows (entry, parts, cells, counts): what stands after and before each entry, and how often.

    A cell is twice the neighbour, and one more if it stands before.  An entry with very many tokens has several rows, ``parts`` in number.
    """
    parts = np.maximum(size // NEIGHBOURS + 1, 1).astype(np.int64)
    shared = pairs.sparkSession.sparkContext.broadcast(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after, n = (column.to_numpy() for column in batch.columns)
            entry, cell = np.concatenate([before, after]), np.concatenate([after * 2, before * 2 + 1])
            part = (mix(cell.astype(np.uint64) + np.uint64(1)) % shared.value[entry].astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (entry, shared.value[entry], part, cell, np.concatenate([n, n]))], ["entry", "parts", "part", "cell", "n"])

    listed = pairs.mapInArrow(run, "entry long, parts long, part long, cell long, n long").groupBy("entry", "parts", "part")
    return listed.agg(F.collect_list(F.struct("cell", "n")).alias("found")).select("entry", "parts", F.col("found.cell").alias("cells"), F.col("found.n").alias("counts"))


def _wanted(neighbours: DataFrame, shared: Broadcast, transitions: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries, and the class of each that makes the transitions into and out of it likeliest.

    The gain of a class is a sum over an entry's neighbours, so only entries with several rows need a shuffle.
    """

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            cells, counts = batch.column(2), batch.column(3)
            row = np.repeat(np.arange(len(batch)), cells.value_lengths().to_numpy())
            cell = cells.flatten().to_numpy()
            column = shared.value[cell >> 1].astype(np.int64) + CLASSES * (cell & 1)
            total = np.bincount(row * 2 * CLASSES + column, counts.flatten().to_numpy(), len(batch) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            after, before = total[:, :CLASSES], total[:, CLASSES:]
            gain = after @ transitions.T + before @ transitions - after.sum(axis=1)[:, None] * members
            # Rows of entries with several rows pass on their gains, the others what follows from them.
            several = bool(batch.column(1)[0].as_py() > 1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(gain.ravel()), CLASSES).cast(pa.list_(pa.float64())) if several else pa.nulls(len(batch), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(gain.argmax(axis=1).astype(np.int32)), lists], ["entry", "class", "gains"])

    schema = "entry long, class int, gains array<double>"
    single = neighbours.where("parts = 1").mapInArrow(gains, schema).select("entry", "class").toArrow()
    sums = F.array(*[F.sum(F.col("gains")[place]) for place in range(CLASSES)])
    split = neighbours.where("parts > 1").mapInArrow(gains, schema).groupBy("entry").agg(sums.alias("gains"))
    split = split.select("entry", (F.array_position("gains", F.array_max("gains")) - 1).cast("int").alias("class")).toArrow()
    return tuple(np.concatenate([table[name].to_numpy() for table in (single, split)]) for name in ("entry", "class"))


def exchange_clusters(pairs: DataFrame, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every entry, and the logarithms of the transition probabilities between classes.

    ``size`` has the tokens of each entry.  All entries are judged by the same counts, and half of the
    movers move at a time, so that two of them do not pass each other for ever.  The likeliest
    assignment of all rounds is returned.
    """
    neighbours = stage(_neighbours(pairs, size), new_run_dir(pairs.sparkSession, "neighbours"))
    random = np.random.default_rng(0)
    classes = random.integers(0, CLASSES, len(size)).astype(np.uint8)
    best, best_value = None, -np.inf
    for _ in range(ROUNDS):
        shared = pairs.sparkSession.sparkContext.broadcast(classes)
        counts = _class_pairs(neighbours, shared)
        overall = (counts.sum(axis=0) + 1) / (counts.sum() + CLASSES)
        transitions = np.log((counts + overall) / (counts.sum(axis=1, keepdims=True) + 1))
        in_class = np.bincount(classes, size, CLASSES)
        members = np.log(in_class + 1)
        value = (counts * transitions).sum() - (in_class * members).sum()
        if value > best_value:
            best, best_value = (classes, transitions), value
        entries, found = _wanted(neighbours, shared, transitions, members)
        wanted = classes.copy()
        wanted[entries] = found
        shared.unpersist()
        release_shuffles(pairs.sparkSession)
        moves = (wanted != classes) & (random.random(len(size)) < 0.5)
        if not moves.any():
            break
        classes = np.where(moves, wanted, classes)
    return best


def score_texts(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probability of every text under a model of those rows for which ``learn_from`` is true.

    Takes doc_id and text; NULL counts as empty, and every row gives a row.  Tokens are words between
    ASCII white space, A-Z read as a-z, and one end.  Returns doc_id, learned (the row was learned
    from), n_tokens, n_known (tokens that were seen in learning), train_tokens, unigram_score (from the
    counts of words alone) and score.
    """
    folder = new_run_dir(documents.sparkSession, "class-model")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn_from, F.lit(False)).alias("learned"))
    training = texts.where("learned")
    counts = stage(_word_counts(training), f"{folder}/counts")
    ends = training.count()
    top = counts.where(F.col("n") >= SEEN).toArrow()
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    hashes, endings, known = (top[x].to_numpy()[order] for x in ("word", "ending", "n"))
    vocabulary = Vocabulary(hashes.view(np.uint64), known)
    own, end = len(known), vocabulary.end

    tokens, kinds = np.zeros(end + 1), np.ones(end + 1)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        tokens[own + row["ending"]], kinds[own + row["ending"]] = row["n"], row["kinds"]
    train_tokens, distinct = int(tokens.sum()) + ends, int(counts.count()) + (ends > 0)
    np.subtract.at(tokens, own + endings, known)
    np.subtract.at(kinds, own + endings, 1)
    tokens[:own], tokens[end] = known, ends

    classes, transitions = exchange_clusters(stage(_pair_counts(training, vocabulary), f"{folder}/pairs"), tokens)
    in_class = np.bincount(classes, tokens + UNSEEN, CLASSES)
    emission = np.log10((tokens + UNSEEN) / in_class[classes])
    # Within a group of endings, a word's share follows from its own count, which is added later.
    grouped = slice(own, end)
    emission[grouped] -= np.log10(tokens[grouped] + UNSEEN * (np.maximum(kinds[grouped], 0) + 1))
    model = (tuple(vocabulary), classes, transitions / np.log(10), emission)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, classes, transitions, emission = shared.value
        vocabulary = Vocabulary(*parts)
        logs = np.log10(vocabulary.counts + UNSEEN)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words = split_words(part, WHITE_SPACE, fold_case=True)
                entries, place = _entries(part, words, vocabulary)
                first = words.first + np.arange(len(words.first))
                found = place >= 0
                word_log = np.where(found, logs[place], 0.0) if len(logs) else np.zeros(len(place))
                by_word = np.append(0, np.cumsum(word_log))[words.first]
                state = classes[entries]
                token_log = transitions[np.append(classes[vocabulary.end], state[:-1]), state] + emission[entries]
                rare = np.append(0, np.cumsum(~found))[words.first]
                rows = len(part.bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(x).slice(part.row, rows) for x in (0, 2)),
                        pa.array(np.diff(first)),
                        pa.array(np.diff(np.append(0, np.cumsum(found))[words.first])),
                        pa.array(np.diff(by_word)),
                        pa.array(np.add.reduceat(token_log, first[:-1])),
                        pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(words.hash[~found].view(np.int64))),
                    ],
                    ["doc_id", "learned", "n_tokens", "n_known", "unigram", "score", "rare"],
                )

    schema = "doc_id long, learned boolean, n_tokens long, n_known long, unigram double, score double, rare array<long>"
    scored = texts.select("doc_id", "text", "learned").mapInArrow(run, schema)
    scored = stage(scored.withColumn("row", F.monotonically_increasing_id()), f"{folder}/scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("log"))
    rest = F.coalesce("log", F.lit(0.0))
    seen_ends = F.lit(int(ends > 0))
    end_log, base = float(np.log10(ends + UNSEEN)), float(np.log10(train_tokens + UNSEEN * (distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0)) + seen_ends).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("unigram") + rest + end_log - base * F.col("n_tokens")).alias("unigram_score"),
        (F.col("score") + rest).alias("score"),
    )
