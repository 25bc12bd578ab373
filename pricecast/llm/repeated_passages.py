"""Repeated passages: prefix-partitioned suffix trees over the words of all documents.

A passage repeats where ``width`` consecutive words start at two places at least, in one document or
in two.  In a suffix tree of all texts these are the suffixes below an internal node of that depth.
One tree of everything has no place to be built, so the suffixes are dealt out by a prefix:

1. Each window of ``width`` words picks the ``PREFIX``-word run in it with the lowest hash.  Equal
   windows pick the same run at the same place, and neighbouring windows mostly share theirs, so a
   text falls into pieces: neighbouring suffixes with one prefix.  Only hashes leave the task.
2. Equal pieces are counted first, combined before the shuffle: copies of a text or of a common
   passage are settled by their count, however many there are, and go on as one piece.
3. Prefixes that have one piece only are leaves.  Where different pieces share a prefix, the pieces'
   words are fetched, and a subtree is built for each prefix from the top down: a node is split by
   the next words as long as it holds two suffixes, and what gets to depth ``width`` is a repeat.
4. A prefix with more than ``LARGE`` different pieces is lengthened to the whole window, where a
   node is no more than a count.  So no group exceeds a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.words import WHITE_SPACE, Words, mix, split_words, text_slices, window_hashes
from pricecast.sources.tables import new_run_dir, stage

PREFIX = 8
LARGE = 5_000
#: Words by which a node of the tree is split at a time.
STEP = 3

_STAR = np.uint64(0x9E3779B97F4A7C15)


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """Index of the lowest of each ``span`` consecutive values, the first one if several are equal."""
    best, size = np.arange(len(values), dtype=np.int32), 1
    count = len(values) - span + 1

    def lower(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(values[right] < values[left], right, left)

    while size * 2 <= span:
        best = lower(best[:-size], best[size:])
        size *= 2
    return best[:count] if size == span else lower(best[:count], best[span - size : span - size + count])


def _pieces(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """Text, prefix, content hash, first suffix (within the text) and number of suffixes of pieces."""
    none = np.zeros(0, np.int64)
    if len(words.hash) < width:
        return none, none.view(np.uint64), none.view(np.uint64), none, none
    runs = window_hashes(words.hash, PREFIX)
    chosen = _lowest(runs, width - PREFIX + 1)
    whole = window_hashes(words.hash, width)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    suffix = np.flatnonzero(text[: len(whole)] == text[width - 1 :])
    if not len(suffix):
        return none, none.view(np.uint64), none.view(np.uint64), none, none
    chosen = chosen[suffix]
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (text[suffix[1:]] != text[suffix[:-1]]))
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(suffix)))
    first, last = suffix[at], suffix[at] + count - 1
    content = mix(whole[first] * _STAR + whole[last] + count.astype(np.uint64))
    return text[first], runs[chosen[at]], content, first - words.first[text[first]], count


_TEXT_KEY = ["doc_id", "text_hash"]


def _keyed(documents: DataFrame) -> DataFrame:
    """doc_id, text and a hash of the text: rows that agree in all of them have one result."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def _find_pieces(documents: DataFrame, width: int) -> DataFrame:
    names = [*_TEXT_KEY, "prefix", "content", "start", "suffixes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                text, prefix, content, start, count = _pieces(split_words(texts, WHITE_SPACE), width)
                rows = pa.array(text + texts.row)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(0).take(rows), batch.column(2).take(rows)),
                        *(pa.array(prefix.view(np.int64)), pa.array(content.view(np.int64))),
                        *(pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))),
                    ],
                    names,
                )

    schema = "doc_id long, text_hash long, prefix long, content long, start int, suffixes int"
    return documents.mapInArrow(run, schema)


def _piece_words(wanted: DataFrame, width: int) -> DataFrame:
    """The words of the wanted pieces (array ``pieces`` of a text), one row per piece.

    Pieces of large prefixes give a row for each suffix instead, whose prefix is the whole window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                words = split_words(texts, WHITE_SPACE)
                prefix, content, bit, parts = [], [], [], []
                for row, pieces in enumerate(batch.column(1).slice(texts.row, len(texts.bounds) - 1).to_pylist()):
                    for piece in pieces:
                        at = int(words.first[row]) + piece["start"]
                        part = words.hash[at : at + piece["suffixes"] + width - 1]
                        if piece["large"]:
                            whole = window_hashes(part, width).view(np.int64)
                            prefix += whole.tolist()
                            parts += [None] * len(whole)
                            bit += [1 << x for x in range(len(whole))]
                            content += [piece["content"]] * len(whole)
                        else:
                            prefix.append(piece["prefix"])
                            parts.append(part.view(np.int64))
                            bit.append(0)
                            content.append(piece["content"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefix, pa.int64()), pa.array(content, pa.int64()), pa.array(bit, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                    ["prefix", "content", "bit", "words"],
                )

    return wanted.select("text", "pieces").mapInArrow(run, "prefix long, content long, bit long, words array<long>")


def deep_suffixes(words: np.ndarray, suffix: np.ndarray, node: np.ndarray, depth: int) -> np.ndarray:
    """Indexes of the suffixes that share ``depth`` words with another one of the same ``node``.

    Builds the subtrees below the given nodes from the top down.  A suffix that is alone in its node
    is a leaf and is left behind.
    """
    active = np.arange(len(suffix))
    for at in range(0, depth, STEP):
        branch = node.astype(np.uint64)
        for word in range(at, min(at + STEP, depth)):
            branch = mix(branch * _STAR + words[suffix[active] + word])
        _, node, size = np.unique(branch, return_inverse=True, return_counts=True)
        shared = size[node] > 1
        active, node = active[shared], node[shared]
    return active


def _subtrees(pieces: DataFrame, width: int) -> DataFrame:
    """Rows (prefix, content, repeats): a bit for each suffix of a piece that another piece shares."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        column = table.column("words").combine_chunks()
        bounds = column.offsets.to_numpy()
        words = column.values.to_numpy().view(np.uint64)
        count = np.diff(bounds) - width + 1
        piece = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        _, group = np.unique(table.column("prefix").to_numpy(), return_inverse=True)
        found = deep_suffixes(words, bounds[piece] + within, group[piece], width)
        repeats = np.zeros(len(count), np.int64)
        np.bitwise_or.at(repeats, piece[found], np.int64(1) << within[found])
        return table.select(["prefix", "content"]).append_column("repeats", pa.array(repeats)).combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            prefix = batch.column(0).to_numpy()
            cut = int(np.searchsorted(prefix, prefix[-1]))
            if cut or (waiting and waiting[-1].column(0)[-1].as_py() != prefix[0]):
                if cut:
                    waiting.append(batch.slice(0, cut))
                yield solve(pa.Table.from_batches(waiting))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield solve(pa.Table.from_batches(waiting))

    dealt = pieces.repartition("prefix").sortWithinPartitions("prefix")
    return dealt.mapInArrow(run, "prefix long, content long, repeats long")


def repeated_spans(documents: DataFrame, width: int = 35) -> DataFrame:
    """Where repeated passages lie: doc_id, text_hash, pieces (start, repeats) of each text with any.

    ``start`` is a word's place in the text, and bit i of ``repeats`` says that the ``width`` words
    from start + i on start elsewhere too.  ``width`` may be 9 to 70.
    """
    if not PREFIX < width <= PREFIX + 62:
        raise ValueError(f"width must be from {PREFIX + 1} to {PREFIX + 62}, not {width}")
    folder = new_run_dir(documents.sparkSession, "repeated-passages")
    documents = _keyed(documents)
    pieces = stage(_find_pieces(documents, width), f"{folder}/pieces")
    kinds = stage(pieces.groupBy("prefix", "content").agg(F.count("*").alias("n")), f"{folder}/kinds")
    shared = kinds.groupBy("prefix").agg(F.count("*").alias("kinds")).where("kinds > 1")
    shared = shared.select("prefix", (F.col("kinds") > LARGE).alias("large"))
    compared = kinds.join(shared, "prefix")
    samples = pieces.join(compared.select("prefix", "content", "large"), ["prefix", "content"])
    samples = samples.groupBy("prefix", "content").agg(F.min(F.struct(*_TEXT_KEY, "start", "suffixes", "large")).alias("piece"))
    by_text = samples.groupBy(F.col("piece.doc_id").alias("doc_id"), F.col("piece.text_hash").alias("text_hash")).agg(
        F.collect_list(F.struct("prefix", "content", "piece.start", "piece.suffixes", "piece.large")).alias("pieces")
    )
    texts = _same_text(documents, by_text, "inner").dropDuplicates(_TEXT_KEY)
    fetched = stage(_piece_words(texts, width), f"{folder}/words")
    unlike = _subtrees(fetched.where("words is not null"), width).where("repeats != 0").drop("prefix")
    whole = fetched.where("words is null")
    again = whole.groupBy("prefix").count().where("count > 1").select("prefix")
    unlike = unlike.union(whole.join(again, "prefix", "left_semi").groupBy("content").agg(F.bit_or("bit").alias("repeats")))
    alike = kinds.where("n > 1").select("content", F.lit(-1).cast("long").alias("repeats"))
    marks = alike.union(unlike).groupBy("content").agg(F.bit_or("repeats").alias("repeats"))
    marks = stage(marks, f"{folder}/marks")  # so that the join below gets a shuffle of its own, which can split a hot piece
    found = pieces.join(marks, "content").withColumn("repeats", F.expr("repeats & (shiftleft(1L, suffixes) - 1)"))
    return found.groupBy(*_TEXT_KEY).agg(F.collect_list(F.struct("start", "repeats")).alias("pieces"))


def _same_text(documents: DataFrame, marked: DataFrame, how: str) -> DataFrame:
    same = documents["doc_id"].eqNullSafe(marked["doc_id"]) & (documents["text_hash"] == marked["text_hash"])
    return documents.join(marked, same, how).select(*(documents[x] for x in documents.columns), marked["pieces"])


def remove_repeated_passages(documents: DataFrame, width: int = 35) -> DataFrame:
    """Take every word out that lies in a passage which starts anywhere else too.

    Takes doc_id and text and returns for each row: doc_id, n_words, n_removed and text, the words
    that are left, joined by single spaces.  Words are runs without ASCII white space, unchanged.
    Every occurrence goes, also the first one, and rows that repeat are occurrences of each other.
    NULL and blank texts have no words; their text is empty.
    """
    keyed = _keyed(documents)
    marked = _same_text(keyed, repeated_spans(documents, width), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept, total, gone = batch.column(1).to_pylist(), [], [], []
            for text, pieces in zip(texts, batch.column(2).to_pylist(), strict=True):
                words = text.encode().split()
                total.append(len(words))
                if pieces:
                    edge = np.zeros(len(words) + 1, np.int64)
                    for piece in pieces:
                        bits = piece["repeats"]
                        start = piece["start"] + np.flatnonzero([bits >> x & 1 for x in range(bits.bit_length())])
                        np.add.at(edge, start, 1)
                        np.add.at(edge, start + width, -1)
                    words = list(compress(words, (np.cumsum(edge[:-1]) == 0).tolist()))
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return marked.select("doc_id", "text", "pieces").mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
