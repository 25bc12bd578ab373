"""Fuzzy line deduplication: SimHash, pigeonhole blocks, edit similarity, one line per group.

Lines are compared by their words, without case and punctuation.  Equal lines are counted as one before
anything is shuffled further.  Every other line gets a SimHash (Charikar, 2002) of 26 blocks: each word votes on
every bit, and the sign of the sum decides it.  If all votes weighed the same, one changed word in ten would
alter a seventh of all bits and leave hardly a block whole.  So a word's weight differs from block to block by
orders of magnitude, and common words tend to weigh less.  A few words decide a block, and a changed word alters
few blocks.

Lines meet if four blocks in one of 26 places agree.  Each block is in four places, so by the pigeonhole
principle lines with up to six different blocks always meet, and many others do.  Lines that only share some words
seldom have four equal blocks, so that meetings by chance stay few in large tables.  Those who meet are confirmed by
the edit distance between their words, and of each connected group only the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.buckets import bucket_groups, shared_buckets
from pricecast.llm.words import PUNCTUATION, Texts, mix, split_words, text_slices
from pricecast.sources.tables import discard, new_run_dir, stage

#: Blocks of a SimHash, their bits, and which four of them make a key: no two blocks are together in two keys.
BLOCKS, BITS = 26, 9
PLACES = [(x, (x + 1) % BLOCKS, (x + 4) % BLOCKS, (x + 11) % BLOCKS) for x in range(BLOCKS)]
#: Keys of a line that are shuffled at a time.
KEYS = 7
#: How steeply the weights of a block's words fall, and the share of all words from which on a word counts as common.
STEEPNESS, COMMON = 10, 0.001
#: Words whose votes are added up at a time.
VOTERS = 1_024
#: Characters that stand for words: all of two or three bytes but surrogates.
LETTERS = 0xFFFE - 0x80 - 0x800
_PLACE = ["doc_id", "text_hash", "line"]


def _lines(texts: Texts, least_words: int) -> tuple[np.ndarray, ...]:
    """Text, number, hash and words (a character each) of lines with enough words."""
    words = split_words(texts, PUNCTUATION, fold_case=True)
    ends = np.append(0, np.cumsum(texts.data == 0x0A))
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    line = ends[words.start] - ends[texts.bounds[text]]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (line[1:] != line[:-1]))[: len(text)])
    size = np.diff(np.append(new, len(text)))
    if not len(new):
        return text, line, words.hash, []
    within = np.arange(len(text)) - np.repeat(new, size)
    hashes = np.add.reduceat(mix(words.hash + within.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), new)
    letters = (words.hash % np.uint64(LETTERS)).astype(np.uint16) + np.uint16(0x80)
    letters[letters >= 0xD800] += np.uint16(0x800)
    kept = np.flatnonzero(size >= least_words)
    shapes = [letters[a : a + n].tobytes().decode("utf-16-le") for a, n in zip(new[kept].tolist(), size[kept].tolist(), strict=True)]
    return text[new[kept]], line[new[kept]], hashes[kept], shapes


def _find_lines(documents: DataFrame, least_words: int) -> DataFrame:
    names = [*_PLACE, "node", "shape"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1), 1 << 20):
                text, line, node, shapes = _lines(texts, least_words)
                rows = pa.array(text + texts.row)
                places = [batch.column(0).take(rows), batch.column(2).take(rows), pa.array(line.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*places, pa.array(node.view(np.int64)), pa.array(shapes, pa.string())], names)

    return documents.mapInArrow(run, "doc_id long, text_hash long, line int, node long, shape string")


def _letters(shapes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all shapes, one after another, and the number of each shape's."""
    texts = shapes.to_pylist()
    return np.frombuffer("".join(texts).encode("utf-16-le"), np.uint16), np.array([len(x) for x in texts], np.int64)


def _letter_counts(distinct: DataFrame) -> np.ndarray:
    """How often each character stands in the distinct lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(_letters(batch.column(0))[0], minlength=1 << 16)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["letter", "n"])

    table = distinct.select("shape").mapInArrow(run, "letter long, n long").groupBy("letter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << 16)
    counts[table["letter"].to_numpy()] = table["n"].to_numpy()
    return counts


def _votes(counts: np.ndarray) -> np.ndarray:
    """The weighted vote of each character on every bit of a SimHash."""
    votes = np.empty((len(counts), BLOCKS * BITS), np.float32)
    common = 1 + counts / max(counts.sum(), 1) / COMMON
    for block in range(BLOCKS):  # one at a time, as tables for all of them would fill a task's memory
        drawn = mix(np.arange(len(counts), dtype=np.uint64) + (np.uint64(block + 1) << np.uint64(20)))
        race = -np.log(((drawn >> np.uint64(11)) + 1.0) / 2.0**53 * (1 - 2.0**-53)) * common
        # Sums of the largest weights still fit 32-bit numbers.
        weight = np.maximum(race / np.median(race), 10.0 ** (-30 / STEEPNESS)) ** -STEEPNESS
        signs = (mix(drawn)[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
        votes[:, block * BITS : (block + 1) * BITS] = np.where(signs, weight[:, None], -weight[:, None])
    return votes


def _simhash(letters: np.ndarray, size: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """The blocks of each line's SimHash."""
    blocks = np.empty((len(size), BLOCKS), np.int32)
    ends = np.cumsum(size)
    at = 0
    while at < len(size):
        low = ends[at] - size[at]
        stop = max(int(np.searchsorted(ends, low + VOTERS, "right")), at + 1)
        total = np.zeros((stop - at, BLOCKS * BITS), np.float32)
        # A line of more words than that has its own turn, in parts.
        for start in range(low, ends[stop - 1], VOTERS):
            cast = votes.take(letters[start : min(start + VOTERS, ends[stop - 1])], axis=0)
            total += np.add.reduceat(cast, ends[at:stop] - size[at:stop] - low if stop - at > 1 else [0], axis=0)
        blocks[at:stop] = (total > 0).reshape(-1, BLOCKS, BITS) @ (1 << np.arange(BITS, dtype=np.int32))
        at = stop
    return blocks


def _keys(numbers: range) -> Column:
    """The keys with these numbers that the column ``blocks`` makes: four blocks each, and which four they are."""
    parts = [[f"blocks[{at}] * {1 << BITS * rank}L" for rank, at in enumerate(PLACES[x])] for x in numbers]
    return F.array(*(F.expr(" + ".join([f"{x << BITS * 4}L", *blocks])) for x, blocks in zip(numbers, parts, strict=True)))


def _parities(letters: np.ndarray, size: np.ndarray) -> np.ndarray:
    """128 bits for each line that say if the number of its words in each of 128 groups is odd."""
    group = mix(letters.astype(np.uint64) + np.uint64(1)) >> np.uint64(57)
    bits = np.zeros((len(letters), 2), np.uint64)
    bits[np.arange(len(letters)), (group >> np.uint64(6)).astype(np.int64)] = np.uint64(1) << (group & np.uint64(63))
    return np.bitwise_xor.reduceat(bits, np.cumsum(size) - size, axis=0)


def _keyed(distinct: DataFrame) -> DataFrame:
    """Rows (node, n, low, high, blocks): number and parities of words and SimHash of each distinct line."""
    counts = distinct.sparkSession.sparkContext.broadcast(_letter_counts(distinct))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = _votes(counts.value)
        for batch in batches:
            if not len(batch):
                continue
            letters, size = _letters(batch.column(1))
            bits = _parities(letters, size).view(np.int64)
            bounds = np.arange(0, len(size) * BLOCKS + 1, BLOCKS, dtype=np.int32)
            blocks = pa.ListArray.from_arrays(pa.array(bounds), pa.array(_simhash(letters, size, votes).reshape(-1)))
            columns = [batch.column(0), pa.array(size.astype(np.int32)), pa.array(bits[:, 0].copy()), pa.array(bits[:, 1].copy()), blocks]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n", "low", "high", "blocks"])

    return distinct.select("node", "shape").mapInArrow(run, "node long, n int, low long, high long, blocks array<int>")


def repeated_lines(documents: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Rows (doc_id, text_hash, lines): numbers of the lines that repeat an earlier one."""
    spark = documents.sparkSession
    folder = new_run_dir(spark, "repeated-lines")
    found = stage(_find_lines(documents, least_words), f"{folder}/found", codec="zstd")
    distinct = stage(found.groupBy("node").agg(F.min("shape").alias("shape")), f"{folder}/distinct", codec="zstd")
    lines = stage(found.drop("shape"), f"{folder}/lines")
    discard(spark, f"{folder}/found")

    keyed = stage(_keyed(distinct), f"{folder}/keyed")
    traits = stage(keyed.select("node", F.struct("n", "low", "high").alias("traits")), f"{folder}/traits")
    parts = []
    for first in range(0, BLOCKS, KEYS):
        keys = _keys(range(first, min(first + KEYS, BLOCKS)))
        parts.append(shared_buckets(keyed.select(F.explode(keys).alias("bucket"), "node"), folder, f"-{first}"))
        discard(spark, f"{folder}/buckets-{first}")
    shared = reduce(DataFrame.union, parts)
    discard(spark, f"{folder}/keyed")

    def verify(pairs: DataFrame) -> DataFrame:
        left, right = (distinct.select(F.col("node").alias(x), F.col("shape").alias(f"shape_{x}")) for x in "ab")
        longest = F.greatest(F.length("shape_a"), F.length("shape_b"))
        most = F.floor(longest * (100 - percent) / 100).cast("int")
        both = pairs.join(left, "a").join(right, "b").withColumn("most", most)
        # Cheap for close lines; the full limit is only tried where the lower one is exceeded.
        return both.selectExpr("a", "b", "levenshtein(shape_a, shape_b, least(most, 16)) >= 0 or most > 16 and levenshtein(shape_a, shape_b, most) >= 0 linked")

    # An edit changes the length by one at most, and two parities.
    most = f"floor(greatest(traits_a.n, traits_b.n) * {100 - percent} / 100)"
    differing = "bit_count(traits_a.low ^ traits_b.low) + bit_count(traits_a.high ^ traits_b.high)"
    near = f"abs(traits_a.n - traits_b.n) <= {most} and {differing} <= 2 * {most}"
    groups = bucket_groups(shared, traits, near, verify, folder, small=8)
    placed = lines.select(*_PLACE, "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stage(placed.drop("node"), f"{folder}/placed")
    for done in ("distinct", "lines", "traits", "members", *(f"shared-{x}" for x in range(0, BLOCKS, KEYS))):
        discard(spark, f"{folder}/{done}")
    first = placed.groupBy("component").agg(F.count("*").alias("n"), F.min(F.struct(*_PLACE)).alias("first")).where("n > 1")
    again = placed.join(stage(first, f"{folder}/first"), "component").where(~F.struct(*_PLACE).eqNullSafe(F.col("first")))
    return again.groupBy("doc_id", "text_hash").agg(F.collect_list("line").alias("lines"))


def remove_repeated_lines(documents: DataFrame, least_words: int = 5, percent: int = 80, carried: tuple[str, ...] = ()) -> DataFrame:
    """Keep one line of each group of equal or similar ones, over all documents.

    Takes doc_id and text and returns a row for each: doc_id, n_lines, n_removed and text without the
    removed lines.  Lines end with a line feed.  Similar lines have an edit similarity of their words of
    ``percent`` / 100 or more.  With a fifth of its words replaced, a line is found in 93 of 100 cases or more,
    with a tenth in 99, and equal ones always; below 80 many are missed, so less is refused.  The line in the
    document with the smallest doc_id stays.  Lines with fewer than ``least_words`` words stay all.  A NULL text stays
    NULL and has no line.  Rows with equal doc_id and text are one document.  Columns named in ``carried`` follow unchanged.
    """
    if percent < 80:
        raise ValueError("too few lines with a similarity below 80 % share four blocks")
    hashed = F.xxhash64(F.coalesce("text", F.lit("")))
    keyed = documents.select(F.col("doc_id").cast("long"), "text", hashed.alias("text_hash"), *carried)
    again = repeated_lines(keyed.select("doc_id", "text", "text_hash"), least_words, percent)
    same = keyed["doc_id"].eqNullSafe(again["doc_id"]) & (keyed["text_hash"] == again["text_hash"])
    marked = keyed.join(again, same, "left").select(keyed["doc_id"], "text", "lines", *carried)
    parts = F.split("text", "\n", -1)
    kept = F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(F.filter(parts, lambda _, at: ~F.array_contains("lines", at)), "\n"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(parts))
    n_removed = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines"))
    return marked.select("doc_id", n_lines.cast("long").alias("n_lines"), n_removed.cast("long").alias("n_removed"), kept.alias("text"), *carried)
