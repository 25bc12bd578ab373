"""Token sequences of one length from texts of any length, by multiway differencing.

Texts are tokenised and cut into whole sequences and a rest.  The rests are dealt into groups by a
hash, and each group is spread over windows by the Karmarkar-Karp method: partial partitions with the
largest imbalance are merged first, the fullest window of one with the emptiest of the other, which
leaves windows of nearly equal length.  A group starts with the fewest windows that could hold it and
gets one more as long as the fullest is over capacity.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.words import WHITE_SPACE, Texts, split_words, text_slices
from pricecast.sources.tables import new_run_dir, stage

#: Rests packed together, on average.
GROUP = 800
#: Words whose ids a task remembers before it starts anew.
REMEMBERED = 1_500_000


class _WordIds:
    """Token ids of texts, with every distinct word tokenised once.

    Right for tokenizers that never join characters across white space and ignore white space itself.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.first = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and each text's bounds in them."""
        words = split_words(texts, WHITE_SPACE)
        distinct, sample, place = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.words) > REMEMBERED:
            self._forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            self._learn(texts, distinct[new], words.start[sample[new]], words.end[sample[new]])
        known = np.searchsorted(self.words, distinct)
        first, size = self.first[known][place], self.size[known][place]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(first - (ends - size), size) + np.arange(total)]
        return ids, np.append(0, ends)[words.first]

    def _learn(self, texts: Texts, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        data = texts.data.tobytes()
        strings = [data[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        size = np.array([len(x) for x in found])
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.array(_joined(found), np.uint32)])
        order = np.argsort(words := np.concatenate([self.words, hashes]))
        self.words = words[order]
        self.first, self.size = np.concatenate([self.first, first])[order], np.concatenate([self.size, size])[order]


def _joined(lists: list[list[int]]) -> list[int]:
    """The lists' items, one after another."""
    return [item for items in lists for item in items]


def cut_texts(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, start, length, ids_crc32, doc_tokens, ids."""
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _WordIds(definition.value)
        for batch in batches:
            for texts in text_slices(batch.column(1), 2 << 20):
                ids, bounds = encoder.encode(texts)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                size = np.diff(bounds)
                pieces = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(size[row] - start, capacity)
                at = bounds[row] + start
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + texts.row)),
                        *(pa.array(x) for x in (start, length, np.array(sums, np.int64), size[row])),
                        pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)).astype(np.int32)), pa.array(ids.view(np.int32))),
                    ],
                    names,
                )

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def differencing(lengths: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``lengths`` in ``windows`` sets whose sums are close to each other."""
    order = count()
    # A partial partition: its filled windows, fullest first, as (sum, indexes as nested pairs).
    heap = [(-length, next(order), [(length, (index, None))]) for index, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(left) + len(right) - windows)
        merged = left[: len(left) - shared] + right[: len(right) - shared]
        opposed = zip(left[len(left) - shared :], reversed(right[len(right) - shared :]), strict=True)
        merged += [(a + b, (x, y)) for (a, x), (b, y) in opposed]
        merged.sort(key=lambda window: -window[0])
        lowest = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (lowest - merged[0][0], next(order), merged))
    return [_unpaired(pairs) for _, pairs in heap[0][2]] if heap else []


def _unpaired(pairs: tuple) -> list[int]:
    found, waiting = [], [pairs]
    while waiting:
        item = waiting.pop()
        if isinstance(item, tuple):
            waiting += item
        elif item is not None:
            found.append(item)
    return sorted(found)


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` in nearly equal windows of at most ``capacity``."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        found = differencing(lengths, windows)
        if all(sum(lengths[x] for x in window) <= capacity for window in found):
            return found
        windows += 1


def pack_texts(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Sequences of at most ``capacity`` token ids that hold every id of every text once.

    Takes doc_id and text, and returns the pieces: doc_id, start (place in the text's ids), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens, sequence_id, offset (place in
    the sequence) and ``ids`` if wanted.  Each text is followed by ``end_id``; a NULL or empty one is
    that id alone.  Rows that repeat a doc_id are packed like any other.  The tokenizer's file is read
    on the driver; it must not join characters across white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = cut_texts(documents, file.read(), capacity, end_id)
    if not with_ids:
        pieces = pieces.drop("ids")
    folder = new_run_dir(documents.sparkSession, "packing")
    pieces = stage(pieces.withColumn("piece", F.monotonically_increasing_id()), f"{folder}/pieces")
    whole = F.col("length") == capacity
    rests = pieces.where(~whole).select("piece", "length")
    groups = max(1, round(rests.count() / GROUP))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece").reset_index(drop=True)
        windows = fill_windows(group["length"].tolist(), capacity)
        rows = np.array(_joined(windows))
        size = group["length"].to_numpy()[rows]
        per_window = np.array([len(x) for x in windows])
        filled = np.cumsum(size) - size
        first = np.repeat(np.cumsum(per_window) - per_window, per_window)
        names = group["piece"].to_numpy()[rows]
        return pd.DataFrame({"piece": names, "sequence_id": names[first] * 2 + 1, "offset": filled - filled[first]})

    grouped = rests.groupBy(F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group"))
    packed = grouped.applyInPandas(pack, "piece long, sequence_id long, offset long")
    own = pieces.where(whole).withColumns({"sequence_id": F.col("piece") * 2, "offset": F.lit(0).cast("long")})
    return own.unionByName(pieces.join(packed, "piece")).drop("piece")
