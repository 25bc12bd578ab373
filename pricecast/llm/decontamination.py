"""Benchmark decontamination: a prefix-filtered join of benchmark windows with all documents.

A window is ``width`` consecutive words of a benchmark item (all its words if it has fewer).  The
words of each window are ordered by rarity in the documents.  A document that holds the whole
window must hold every one of its words, so the rarest alone is the necessary prefix: only its
occurrences are looked at.  The place of that word in the window fixes where the window would start,
which has to lie within the document, and the rest of the window is compared word by word there.

The benchmark is the stated query set.  It is broadcast in blocks of at most ``BLOCK_WINDOWS``
windows (about 100 bytes each), however large it is, and the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.words import PUNCTUATION, split_words, text_slices
from pricecast.sources.tables import new_run_dir, stage

BLOCK_WINDOWS = 250_000


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """Rows (item_id string, words array<long>): the windows of every item, as word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = split_words(texts, PUNCTUATION, fold_case=True)
                hashes = words.hash.view(np.int64)
                rows, windows = [], []
                for row, (first, stop) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    for at in range(first, max(stop - width, first if stop > first else first - 1) + 1):
                        rows.append(texts.row + row)
                        windows.append(hashes[at : min(at + width, stop)])
                ids = batch.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(windows, pa.list_(pa.int64()))], ["item_id", "words"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(run, "item_id string, words array<long>")


def _word_counts(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the sorted ``vocabulary`` occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros(len(known), np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                place, _ = _find(known, split_words(texts, PUNCTUATION, fold_case=True).hash)
                counts += np.bincount(place, minlength=len(known))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["word", "n"])

    found = documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(vocabulary), np.int64)
    table = found.toPandas()
    counts[table["word"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
    return counts


def _find(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``known`` of the words it holds, and the indexes of those words."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marks = np.zeros(1 << 16, bool)
    marks[known & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(marks[words & np.uint64(0xFFFF)])
    place = np.minimum(np.searchsorted(known, words[maybe]), len(known) - 1)
    same = known[place] == words[maybe]
    return place[same], maybe[same]


class _Index:
    """Windows of one block, listed by their rarest word."""

    def __init__(self, windows: list[np.ndarray], items: list[list[str]], vocabulary: np.ndarray, counts: np.ndarray):
        size = np.array([len(x) for x in windows])
        self.words = np.zeros((len(windows), int(size.max(initial=1))), np.uint64)
        for row, window in enumerate(windows):
            self.words[row, : len(window)] = window
        rarity = counts[np.searchsorted(vocabulary, self.words).clip(0, len(vocabulary) - 1)]
        rarity[np.arange(self.words.shape[1]) >= size[:, None]] = np.iinfo(np.int64).max
        offset = rarity.argmin(axis=1)
        prefix = self.words[np.arange(len(windows)), offset]
        order = np.argsort(prefix, kind="stable")
        self.words, self.size, self.offset = self.words[order], size[order], offset[order]
        self.items = [items[x] for x in order]
        self.prefixes, first = np.unique(prefix[order], return_index=True)
        self.first = np.append(first, len(windows))

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and window numbers of all windows in the texts whose words begin at ``first``."""
        prefix, at = _find(self.prefixes, words)
        many = self.first[prefix + 1] - self.first[prefix]
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        window = np.repeat(self.first[prefix], many) + within
        at = np.repeat(at, many)
        start = at - self.offset[window]
        text = np.searchsorted(first, at, "right") - 1
        inside = (start >= first[text]) & (start + self.size[window] <= first[text + 1])
        start, window = start[inside], window[inside]
        for place in range(self.words.shape[1]):
            over = place >= self.size[window]
            same = over | (words[np.minimum(start + place, len(words) - 1)] == self.words[window, place])
            start, window = start[same], window[same]
        return start, window


def contamination(documents: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Benchmark passages in documents: doc_id, n_words, n_hit, item_ids (sorted strings).

    Takes doc_id and text of ``documents`` and item_id and text of ``items``; other columns are not
    looked at.  Words are runs of letters and digits, A-Z read as a-z.  n_hit counts the document's
    words inside any occurrence of a window.  Every input row gives a row; NULL and blank texts have
    no words.  An item without words has no window; one without an id counts for n_hit only.
    """
    session = documents.sparkSession
    windows = _item_windows(items, width).groupBy("words").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    windows = stage(windows, f"{new_run_dir(session, 'decontamination')}/windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found = documents.select("doc_id", "text", F.expr("cast(array() as array<long>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("item_ids"))
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        hashes = [np.array(row["words"], np.int64).view(np.uint64) for row in rows]
        vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        counts = _word_counts(documents, vocabulary) if rows else np.zeros(0, np.int64)
        found = _search(found, _Index(hashes, [row["items"] for row in rows], vocabulary, counts))
    return found.select("doc_id", "n_words", "n_hit", "item_ids")


def _search(documents: DataFrame, index: _Index) -> DataFrame:
    """Add the windows of one block to the spans and item_ids found so far, and count words."""
    shared = documents.sparkSession.sparkContext.broadcast(index)
    names = ["doc_id", "text", "spans", "item_ids", "n_words", "n_hit"]
    kinds = dict(documents.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = split_words(texts, PUNCTUATION, fold_case=True)
                part = batch.slice(texts.row, len(texts.bounds) - 1)
                spans, items = part.column(2).to_pylist(), part.column(3).to_pylist()
                start, window = index.find(words.hash, words.first)
                text = np.searchsorted(words.first, start, "right") - 1
                for row, begin, which in zip(text.tolist(), (start - words.first[text]).tolist(), window.tolist(), strict=True):
                    spans[row] += [begin, begin + int(index.size[which])]
                    items[row] = sorted({*items[row], *index.items[which]})
                n_hit = [_covered(x) if x else 0 for x in spans]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(0), part.column(1)),
                        *(pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))),
                        *(pa.array(np.diff(words.first)), pa.array(n_hit, pa.int64())),
                    ],
                    names,
                )

    schema = f"doc_id {kinds['doc_id']}, text string, spans array<long>, item_ids array<string>, n_words long, n_hit long"
    return documents.select(names[:4]).mapInArrow(run, schema)


def _covered(spans: list[int]) -> int:
    """Places inside at least one of the spans, given as start, stop, start, stop, and so on."""
    total = reach = 0
    for start, stop in sorted(zip(spans[::2], spans[1::2], strict=True)):
        total += max(0, stop - max(start, reach))
        reach = max(reach, stop)
    return total
