"""Prefix trie of conversations, also of conversations that begin with the turns of another one.

The fingerprint of some turns in a row is an element of a monoid: how many they are, their polynomial hash
modulo a prime, and their words.  Two runs of turns join to one by a product, and a run's head can be taken
off again.  So the prefixes of a conversation that borrows its head are products of stored fingerprints:
no text is copied or read again.  Prefixes with equal fingerprints are one node if their last turns refer
to equal stored turns and their parents are one node, which is verified; otherwise another base is taken.

All values of a subtree are sums over the conversations that pass its top, so nothing walks the trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.sources.tables import new_run_dir, stage

PRIME = (1 << 127) - 1
#: Bases of the polynomial hash, the next of which is taken when two texts or prefixes clash.
BASES = tuple(pow(7, 10_007 * power, PRIME) for power in range(1, 5))
_LOW = (1 << 64) - 1
_NODE = ["node_high", "node_low"]
_WORD = r"[^\x20\x09-\x0D]+"


class Run(NamedTuple):
    """Fingerprint of consecutive turns."""

    turns: int
    value: int
    words: int


def joined(head: Run, tail: Run, base: int) -> Run:
    """Fingerprint of the turns of ``head`` followed by those of ``tail``."""
    return Run(head.turns + tail.turns, (head.value * pow(base, tail.turns, PRIME) + tail.value) % PRIME, head.words + tail.words)


def without_head(run: Run, head: Run, base: int) -> Run:
    """Fingerprint of what follows ``head`` in a run that begins with it."""
    turns = run.turns - head.turns
    return Run(turns, (run.value - head.value * pow(base, turns, PRIME)) % PRIME, run.words - head.words)


def _halves(value: int) -> tuple[int, int]:
    low = value & _LOW
    return value >> 64, low - (1 << 64) if low >> 63 else low


def _whole(high: int, low: int) -> int:
    return (high << 64) | (low & _LOW)


class Trie(NamedTuple):
    """``nodes``: one row per node.  ``ends``: conv_id and the node where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _stored_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Rows (conv_id, turn, role, turn_high, turn_low, words, text): a turn's reference is a hash of its role and text."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    clean = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    references = {"turn_high": F.xxhash64("role", "text"), "turn_low": F.xxhash64(F.lit(seed), "text", "role")}
    return clean.withColumns(references | {"words": F.regexp_count("text", F.lit(_WORD)).cast("long")})


def _prefixes(stored: DataFrame, base: int, folder: str) -> DataFrame:
    """Fingerprint of every prefix of every conversation: conv_id, place, total (words), node and parent halves.

    Turns are ordered by turn, NULL first, then by role and a hash of the text.  A conversation may lie in several tasks; the parts' fingerprints are joined.
    """
    numbers = ("conv_id", "place", "turn_high", "turn_low", "words", "total", *_NODE, "up_high", "up_low", "part", "line")
    schema = ", ".join(f"{name} long" for name in numbers)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(numbers)
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], list(numbers))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, line, of, run = TaskContext.get().partitionId(), 0, None, Run(0, 0, 0)
        for given in batches:
            rows = []
            for conversation, high, low, words in zip(*(column.to_pylist() for column in given.columns), strict=True):
                if conversation != of:
                    of, run = conversation, Run(0, 0, 0)
                up, line = run.value, line + 1
                run = Run(run.turns + 1, (run.value * base + _whole(high, low)) % PRIME, run.words + words)
                rows.append((of, run.turns, high, low, words, run.words, *_halves(run.value), *_halves(up), part, line))
            yield batch(rows)

    order = ["conv_id", "turn", "role", "turn_high", "turn_low"]
    ordered = stored.select(*order, "words").repartitionByRange(*order).sortWithinPartitions(*order)
    scanned = stage(ordered.select("conv_id", "turn_high", "turn_low", "words").mapInArrow(scan, schema), f"{folder}/parts")
    # One row per task: the conversations that it begins and ends with.
    last = F.max_by(F.struct("conv_id", "place", *_NODE, "total"), "line")
    ends = scanned.groupBy("part").agg(F.min("conv_id").alias("first"), last.alias("last")).orderBy("part").collect()
    before: dict[int, tuple[int, Run]] = {}
    of, run = None, Run(0, 0, 0)
    for row in ends:
        if row["first"] == of:
            before[row["part"]] = (of, run)
        piece = Run(row["last"]["place"], _whole(row["last"]["node_high"], row["last"]["node_low"]), row["last"]["total"])
        run = joined(run, piece, base) if row["last"]["conv_id"] == of else piece
        of = row["last"]["conv_id"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            rows = []
            for of, place, high, low, words, total, *halves, part, line in zip(*(column.to_pylist() for column in given.columns), strict=True):
                head = before[part][1]
                whole = joined(head, Run(place, _whole(*halves[:2]), total), base)
                up = joined(head, Run(place - 1, _whole(*halves[2:]), 0), base)
                rows.append((of, whole.turns, high, low, words, whole.words, *_halves(whole.value), *_halves(up.value), part, line))
            yield batch(rows)

    if not before:
        return scanned.drop("part", "line")
    pairs = scanned.sparkSession.createDataFrame([(part, of) for part, (of, _) in before.items()], "part long, conv_id long")
    open_rows = scanned.join(F.broadcast(pairs), ["part", "conv_id"], "left_semi").select(*numbers).mapInArrow(follow, schema)
    whole_rows = scanned.join(F.broadcast(pairs), ["part", "conv_id"], "left_anti").select(*numbers)
    return stage(whole_rows.union(open_rows).drop("part", "line"), f"{folder}/prefixes")


def _number(name: str) -> Column:
    return F.coalesce(name, F.lit(0))


def _rebuilt(prefixes: DataFrame, heads: DataFrame, base: int) -> tuple[DataFrame, DataFrame]:
    """Prefixes of the rebuilt conversations, and (conv_id, turns, total) of each.

    A prefix within the borrowed head is that of the conversation it comes from.  One beyond it is the
    product of the head's fingerprint and that of the own turns after the cut.
    """
    point = F.struct("place", *_NODE, "total")
    none = F.lit(None).cast("struct<place:bigint,node_high:bigint,node_low:bigint,total:bigint>")
    own = prefixes.join(heads, "conv_id", "left").withColumn("n_head", F.coalesce("n_head", F.lit(0)))
    lent = heads.select(F.col("conv_id").alias("to"), F.col("base_id").alias("conv_id"), "n_head")
    lent = prefixes.join(lent, "conv_id").where("place <= n_head").drop("conv_id", "n_head").withColumnRenamed("to", "conv_id")
    points = own.select("conv_id", point.alias("own"), F.when(F.col("place") <= F.col("n_head"), point).alias("cut"), none.alias("head"))
    points = points.union(lent.select("conv_id", none, none, point)).union(heads.select("conv_id", none, none, none))
    points = points.groupBy("conv_id").agg(*[F.max(name).alias(name) for name in ("own", "cut", "head")])
    sizes = points.select(
        "conv_id",
        (_number("head.place") + _number("own.place") - _number("cut.place")).alias("turns"),
        (_number("head.total") + _number("own.total") - _number("cut.total")).alias("all_words"),
    )
    fields = [_number(f"{run}.{name}").alias(f"{run}_{name}") for run in ("head", "cut") for name in ("place", *_NODE, "total")]
    tails = own.where("place > n_head").join(points.select("conv_id", *fields), "conv_id")
    names = ["conv_id", "place", "turn_high", "turn_low", "words", "total", *_NODE, "up_high", "up_low"]
    inverse = pow(base, -1, PRIME)

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for of, place, high, low, words, total, node_high, node_low, *runs in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                head, cut = (Run(turns, _whole(a, b), n) for turns, a, b, n in (runs[:4], runs[4:]))
                run = joined(head, without_head(Run(place, _whole(node_high, node_low), total), cut, base), base)
                up = (run.value - _whole(high, low)) * inverse % PRIME
                rows.append((of, run.turns, high, low, words, run.words, *_halves(run.value), *_halves(up)))
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    tails = tails.select(*names[:8], *[f"{run}_{name}" for run in ("head", "cut") for name in ("place", *_NODE, "total")])
    shifted = tails.mapInArrow(shift, ", ".join(f"{name} long" for name in names))
    roots = sizes.select("conv_id", *[F.lit(0).cast("long").alias(name) for name in names[1:]])
    return roots.union(lent.select(*names)).union(shifted), sizes


def conversation_trie(turns: DataFrame, heads: DataFrame) -> Trie:
    """The trie of all conversations, by role and text of their turns.

    Takes conv_id (an integer), turn, role and text; a NULL role or text is an empty one.  Turns are ordered by turn, NULL first, and then by
    role and a hash of the text; repeated rows are turns of their own.  ``heads`` (conv_id, base_id, n_head, once per conv_id) lets
    conversations begin with the first ``n_head`` turns of another one, or of themselves, in place of as many of their own.
    Those without a row there stay as they are, and those with one need no turns of their own; rows without a conv_id are left out.

    A node stands for all conversations that begin with the same ``depth`` turns; the root has none.
    Nodes have conv_id (the smallest of these), parent_conv_id (that of the parent), n_convs, n_children,
    n_leaves (nodes without children at or below it) and saved_tokens: the words that need not be read
    again when the conversations at and below a node share their prefixes.
    """
    turns = turns.where("conv_id is not null")
    heads = heads.where("conv_id is not null").select("conv_id", "base_id", F.col("n_head").cast("long").alias("n_head"))
    for seed, base in enumerate(BASES):
        trie = _trie(turns, heads, seed, base)
        if trie:
            return trie
    raise ArithmeticError("the fingerprints of different turns clash with every base")


def _trie(turns: DataFrame, heads: DataFrame, seed: int, base: int) -> Trie | None:
    """The trie, or None if a fingerprint stands for different prefixes."""
    folder = new_run_dir(turns.sparkSession, "prefix-trie")
    stored = _stored_turns(turns, seed)
    different = stored.select("turn_high", "turn_low", "role", "text").distinct()
    if not different.groupBy("turn_high", "turn_low").count().where("count > 1").isEmpty():
        return None
    members, sizes = _rebuilt(_prefixes(stored, base, folder), heads, base)
    members, sizes = stage(members, f"{folder}/members"), stage(sizes, f"{folder}/sizes")
    alike = ["place", "turn_high", "turn_low", "up_high", "up_low"]
    groups = members.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min(F.col("total") - F.col("words")).alias("before"),
        *[F.min(name).alias(name) for name in alike],
        *[F.max(name).alias(f"{name}_max") for name in alike],
    )
    groups = stage(groups, f"{folder}/groups")
    if not groups.where(" or ".join(f"{name} != {name}_max" for name in alike)).isEmpty():
        return None
    below = groups.where("place > 0").groupBy(F.col("up_high").alias("node_high"), F.col("up_low").alias("node_low")).agg(F.count("*").alias("n_children"))
    nodes = groups.join(below, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stage(nodes.select(*_NODE, "up_high", "up_low", "place", "conv_id", "n_convs", "n_children", "before"), f"{folder}/nodes")
    # The nodes that a conversation is the smallest of are the last ones of its path; it shares all words before them.
    chains = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    paths = sizes.join(chains, "conv_id", "left").select("conv_id", "turns", F.coalesce("shared", "all_words").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    passing = members.join(paths, "conv_id")
    saved = F.greatest(F.col("shared") - F.col("total") + F.col("words"), F.lit(0))
    sums = passing.groupBy(*_NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum(saved).alias("saved_tokens"))
    parents = nodes.where("n_children > 0").select(F.col("node_high").alias("up_high"), F.col("node_low").alias("up_low"), F.col("conv_id").alias("parent_conv_id"))
    # The root has the fingerprint of no turns, and no parent.
    named = nodes.where("place > 0").join(parents, ["up_high", "up_low"]).unionByName(nodes.where("place = 0"), allowMissingColumns=True)
    result = named.join(sums, _NODE).select(
        *_NODE, "conv_id", F.col("place").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    return Trie(result, passing.where("place = turns").select(*_NODE, "conv_id"))
