"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

1. Every document becomes a set of hashed word shingles, a fingerprint of that set and a
   SuperMinHash signature (Ertl, 2017): the elements of a set share the slots by one random
   permutation each, which gives estimates of less variance than independent hashes and lets a
   document stop as soon as no later rank can lower a slot.
2. Documents with equal sets form a class; only one of each class goes on.
3. Classes that agree in a band of the signature share a bucket and are compared there, but for
   pairs that other links connect already.
4. Links are confirmed on full shingle sets; connected components give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.buckets import bucket_groups, shared_buckets
from pricecast.llm.words import WHITE_SPACE, Texts, mix, split_words, text_slices, window_hashes
from pricecast.sources.tables import new_run_dir, stage

BANDS = 32
ROWS = 5
#: Slots of a signature; the bands take the first ones, and all estimate the similarity of candidates.
SLOTS = 256
#: Candidates whose estimate is further below the limit are not compared, over 4 deviations.
SLACK = 0.12
_RANK = np.uint64(48)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, sorted, one after another, and their bounds.

    A text with fewer than ``width`` words has its whole word sequence as its only shingle; one
    without words has none.
    """
    words = split_words(texts, WHITE_SPACE, fold_case=True)
    windows = window_hashes(words.hash, width)
    sets = []
    for first, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if stop - first >= width:
            values = np.sort(windows[first : stop - width + 1])
            sets.append(values[np.append(True, values[1:] != values[:-1])])
        elif stop > first:
            sets.append(window_hashes(words.hash[first:stop], stop - first))
        else:
            sets.append(np.zeros(0, np.uint64))
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    return np.concatenate(sets), bounds


def superminhash(elements: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """Signatures of the sets ``elements[bounds[i]:bounds[i + 1]]``, one row each.

    Rank by rank, every element still needed draws the next slot of its own permutation and a
    fraction; a slot keeps the lowest rank and fraction.  A set is finished once all its slots hold
    a rank already drawn, as later ranks can only be higher.
    """
    sets = len(bounds) - 1
    signature = np.full(sets * slots, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = None
    for rank in range(slots):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        pick = rank + (((drawn >> _RANK) * np.uint64(slots - rank)) >> np.uint64(16)).astype(np.int64)
        if rank == 0:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        value = (np.uint64(rank) << _RANK) | (drawn & np.uint64((1 << 48) - 1))
        np.minimum.at(signature, owner * slots + slot, value)
        full = signature.reshape(sets, slots).max(axis=1) < np.uint64((rank + 1) << 48)
        left = np.flatnonzero(~full[owner])
        elements, owner = elements[left], owner[left]
        if rank == 0:
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(left), 1))
            order[np.arange(len(left)), slot[left]] = 0
        else:
            order = order[left]
    return signature.reshape(sets, slots)


def _groups(bounds: np.ndarray, size: int = 60_000) -> Iterator[tuple[int, int]]:
    """Runs of sets with about ``size`` elements together."""
    at = 0
    while at < len(bounds) - 1:
        stop = max(int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1, at + 1)
        yield at, stop
        at = stop


def _lists(table: np.ndarray) -> pa.ListArray:
    """The rows of a table of unsigned numbers as lists of signed ones."""
    bounds = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(table.reshape(-1).view(np.int64)))


_SIGNATURES = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>, sketch array<long>"


def signatures(documents: DataFrame, width: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per document: size and 128-bit fingerprint of its shingle set, band keys, and its sketch.

    The sketch has four bits of each slot: for 64 slots a number with the first bit of each, one with
    the second, and so on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                elements, bounds = shingle_sets(texts, width)
                size = np.diff(bounds)
                keys = np.empty((len(size), bands), np.uint64)
                sketch = np.empty((len(size), SLOTS // 16), np.uint64)
                for at, stop in _groups(bounds):
                    low, high = bounds[at], bounds[stop]
                    found = superminhash(elements[low:high], bounds[at : stop + 1] - low, SLOTS)
                    bits = (mix(found).reshape(stop - at, -1, 1, 64) >> np.arange(4, dtype=np.uint64)[:, None]) & np.uint64(1)
                    sketch[at:stop] = np.bitwise_or.reduce(bits << np.arange(64, dtype=np.uint64), axis=3).reshape(stop - at, -1)
                    found = found[:, : bands * rows].reshape(stop - at, bands, rows)
                    key = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (stop - at, 1))
                    for row in range(rows):
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + found[:, :, row])
                    keys[at:stop] = key
                sums = []
                for salt in (1, 2):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(elements + np.uint64(salt)))])
                    sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.row, len(size)),
                        pa.array(size),
                        pa.array(sums[0]),
                        pa.array(sums[1]),
                        *(_lists(keys), _lists(sketch)),
                    ],
                    ["doc_id", "n_shingles", "set_low", "set_high", "bands", "sketch"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SIGNATURES)


def _sets(documents: DataFrame, width: int) -> DataFrame:
    """Rows (doc_id, shingles): the whole shingle set of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                elements, bounds = shingle_sets(texts, width)
                values = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(elements.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, len(values)), values], ["doc_id", "shingles"]
                )

    return documents.mapInArrow(run, "doc_id long, shingles array<long>")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Takes doc_id and text, whatever other columns there are, and returns a row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id of the group), kept.  A NULL, empty or
    blank text is linked with nothing.  Rows that repeat a doc_id are one document.  A row without
    doc_id is linked with nothing and kept, its component_id is NULL.  With 32 bands of 5 rows a
    pair at 0.8 shares no bucket with a probability of 3 in a million, and its estimate falls short
    with one of that order; both vanish quickly for closer pairs, and a group has many.
    """
    folder = new_run_dir(documents.sparkSession, "near-duplicates")
    signed = stage(signatures(documents, width), f"{folder}/signatures")
    same_set = ["n_shingles", "set_low", "set_high"]
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy(*same_set).agg(F.min("doc_id").alias("class"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("signature"))
    classes = stage(classes.select(*same_set, "class", "signature.*"), f"{folder}/classes")
    merged = _linked_classes(documents, classes, width, percent, folder).withColumnRenamed("node", "class")
    groups = classes.drop("bands", "sketch").join(merged, "class", "left").select(*same_set, F.coalesce("component", "class").alias("group_id"))
    own = F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("group_id")).otherwise(F.col("doc_id"))
    result = signed.drop("bands", "sketch").join(groups, same_set, "left").withColumn("component_id", own)
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _linked_classes(documents: DataFrame, classes: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """Rows (node, component): the smallest class that verified links connect a class with."""
    traits = classes.select(F.col("class").alias("node"), F.struct(F.col("n_shingles").alias("n"), "sketch").alias("traits"))
    shared = shared_buckets(classes.select(F.explode("bands").alias("bucket"), F.col("class").alias("node")), folder)
    wanted = shared.select(F.col("node").alias("doc_id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    sets = stage(_sets(texts, width), f"{folder}/sets")

    def verify(pairs: DataFrame) -> DataFrame:
        left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
        alike = F.expr(f"100 * shared >= {percent} * (size(set_a) + size(set_b) - shared)")
        return both.select("a", "b", alike.alias("linked"))

    # Slots that differ by chance agree in their four bits once in 16 times.
    unlike = [f"(traits_a.sketch[{x}] ^ traits_b.sketch[{x}])" for x in range(SLOTS // 16)]
    differing = " + ".join(f"bit_count({' | '.join(unlike[x : x + 4])})" for x in range(0, len(unlike), 4))
    most = SLOTS * 15 / 16 * (1 - percent / 100 + SLACK)
    near = f"100 * least(traits_a.n, traits_b.n) >= {percent} * greatest(traits_a.n, traits_b.n) and {differing} <= {most}"
    return bucket_groups(shared, traits, near, verify, folder)
