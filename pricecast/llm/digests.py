"""SHA-256 of texts that belong together, without holding them together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters up to which neighbouring texts are joined before they go to the task that hashes them.
RUN_CHARS = 1 << 16


def _rows(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, tuple]]:
    for batch in batches:
        columns = [column.to_pylist() for column in batch.columns]
        yield from zip(zip(*columns[:keys], strict=True), zip(*columns[keys:], strict=True), strict=True)


def _batch(rows: list[tuple], names: list[str], like: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    kinds = [like.field(name).type if name in like.names else pa.string() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names)


def joined_runs(rows: DataFrame, keys: list[str], order: str, text: str, separator: str) -> DataFrame:
    """Neighbouring texts of a group joined to runs; each has the place of its first text in ``order``.

    Ranges of the order are dealt to tasks, so a group of any size is shared out, and what is left of it are few rows.
    """
    names = [*keys, order, text]
    schema = rows.select(*names).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        like = None

        def noted() -> Iterator[pa.RecordBatch]:
            nonlocal like
            for batch in batches:
                like = batch.schema
                yield batch

        for key, group in groupby(_rows(noted(), len(keys)), lambda row: row[0]):
            first, parts, size = None, [], 0
            for _, (place, part) in group:
                first = place if not parts else first
                parts.append(part)
                size += len(part)
                if size >= RUN_CHARS:
                    found.append((*key, first, separator.join(parts)))
                    parts, size = [], 0
            if parts:
                found.append((*key, first, separator.join(parts)))
            if len(found) >= 10_000:
                yield _batch(found, names, like)
                found = []
        if found:
            yield _batch(found, names, like)

    return rows.select(*names).repartitionByRange(*keys, order).sortWithinPartitions(*keys, order).mapInArrow(run, schema)


def joined_sha256(rows: DataFrame, keys: list[str], order: str, text: str, separator: str) -> DataFrame:
    """Rows (keys, sha256): of each group's texts in ``order``, joined by ``separator``, as UTF-8.

    A hash has to read a group from its first to its last text, so one task does; it holds one text at a time.
    Groups of very many short texts should pass ``joined_runs`` first.
    """
    names = [*keys, "sha256"]
    kinds = dict(rows.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        like = None

        def noted() -> Iterator[pa.RecordBatch]:
            nonlocal like
            for batch in batches:
                like = batch.schema
                yield batch

        for key, group in groupby(_rows(noted(), len(keys)), lambda row: row[0]):
            digest, before = hashlib.sha256(), b""
            for _, (_, part) in group:
                digest.update(before + part.encode("utf-8", "replace"))
                before = separator.encode()
            found.append((*key, digest.hexdigest()))
            if len(found) >= 10_000:
                yield _batch(found, names, like)
                found = []
        if found:
            yield _batch(found, names, like)

    dealt = rows.select(*keys, order, text).repartition(*keys).sortWithinPartitions(*keys, order)
    return dealt.mapInArrow(run, ", ".join(f"`{key}` {kinds[key]}" for key in keys) + ", sha256 string")
