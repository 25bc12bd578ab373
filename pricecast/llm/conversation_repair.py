"""Cheapest repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A sound conversation is empty, or has user and assistant in turns, the assistant last, after a system
message if there is one.  Turns can be kept, given another role, deleted and inserted.  An item is a range of
turns with the states before and after it; deductions put an edit in front of an item or join two neighbouring items.
Both add up costs and put audits (the edits' initials) one after the other, so no
conclusion is lighter than what it follows from.  Knuth's agenda pops the lightest item first, which makes it final.

Equally cheap audits of the same turns never begin with one another, as each more edit would be a dearer
insertion.  So the lightest parts make the lightest whole, and long conversations are worked on in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.projections import with_positions
from pricecast.sources.tables import new_run_dir, stage

#: Characters that say nothing at the end of a text.
WHITE_SPACE = " \t\n\v\f\r"
#: What edits cost; a turn that is cut off costs more unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns of a conversation that are repaired at a time.
BLOCK = 64
#: Next state by state and role initial: at the start, after system, user and assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_BEFORE = {role: {state: [old for (old, by), new in _NEXT.items() if by == role and new == state] for state in range(4)} for role in "sua"}
_SOUND = (0, 3)
_LEGAL = {"su", "ua", "au"}

#: The lightest derivations of an item by its states before and after: cost and audit.
Derivations = dict[tuple[int, int], tuple[int, str]]


class Repair(NamedTuple):
    """``conversations``: faults, cost and audit of each.  ``turns``: conv_id, place, role and text of what they are repaired to."""

    conversations: DataFrame
    turns: DataFrame


def _lightest(roles: str, faults: str, after: int) -> Derivations:
    """Lightest derivations of all turns that end in the state ``after``, from each state before them."""
    final: dict[tuple[int, int], tuple[int, str]] = {}
    # Of equally cheap items, those with fewer turns come first: a turn kept at no cost only makes an item longer.
    agenda = [(0, 0, "", after)]
    while agenda:
        cost, turns, audit, state = heappop(agenda)
        if (turns, state) in final:
            continue
        final[turns, state] = cost, audit
        for role in "ua":
            for before in _BEFORE[role][state]:
                if (turns, before) not in final:
                    heappush(agenda, (cost + INSERT, turns, "I" + audit, before))
        if turns == len(roles):
            continue
        role, fault = roles[-1 - turns], faults[-1 - turns]
        heappush(agenda, (cost + DELETE, turns + 1, "D" + audit, state))
        if fault != "x":
            more = CUT_OFF if fault == "c" else 0
            for before in _BEFORE.get(role, {}).get(state, ()):
                heappush(agenda, (cost + more, turns + 1, "K" + audit, before))
            for other in "ua":
                for before in _BEFORE[other][state]:
                    heappush(agenda, (cost + more + REROLE, turns + 1, "R" + audit, before))
    return {(state, after): found for (turns, state), found in final.items() if turns == len(roles)}


@lru_cache(maxsize=20_000)
def derivations(roles: str, faults: str) -> Derivations:
    """Lightest derivations of a few turns, by their role initials and faults.

    Faults are ``x`` for a turn that has to go, ``c`` for one that is cut off, and ``-`` for none.
    """
    found: Derivations = {}
    for after in range(4):
        found |= _lightest(roles, faults, after)
    return found


def joined(left: Derivations, right: Derivations) -> Derivations:
    """Lightest derivations of two neighbouring items as one."""
    found: Derivations = {}
    for (before, middle), (cost, audit) in left.items():
        for (start, after), (more, rest) in right.items():
            if start == middle:
                whole = cost + more, audit + rest
                found[before, after] = min(found.get((before, after), whole), whole)
    return found


def _whole(blocks: list[Derivations]) -> Derivations:
    """All blocks as one item, joined in pairs so that long audits are copied few times."""
    while len(blocks) > 1:
        pairs = [joined(*blocks[at : at + 2]) for at in range(0, len(blocks) - 1, 2)]
        blocks = pairs + blocks[2 * len(pairs) :]
    return blocks[0]


def _with_faults(turns: DataFrame, folder: str) -> DataFrame:
    """Turns without their texts, numbered in order over all conversations, with their first fault."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    said = F.rtrim(text, F.lit(WHITE_SPACE))
    fault = F.when(said == "", "blank").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    slim = turns.select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit(0), text, role).alias("low"), fault.alias("fault"))
    placed = stage(with_positions(slim, ["conv_id", "turn", "role", "high", "low"]), f"{folder}/placed")
    same = ["conv_id", "high", "low"]
    first = placed.groupBy(*same).agg(F.min("pos").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = (F.col("pos") > F.col("first")) & ~F.col("fault").eqNullSafe("blank")
    marked = placed.join(first, same, "left").withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    return stage(marked.withColumn("initial", initial).drop("first", "role"), f"{folder}/faults")


def _audits(marked: DataFrame) -> DataFrame:
    """Rows (conv_id, illegal, cost, audit): the lightest repair of each conversation."""
    sign = F.when(F.col("fault") == "truncated", "c").when(F.col("fault").isNotNull(), "x").otherwise("-")
    block = F.floor(F.col("pos") / BLOCK).alias("block")
    turns = F.array_sort(F.collect_list(F.struct("pos", "initial", sign.alias("sign"))))
    blocks = marked.groupBy("conv_id", block).agg(turns.alias("turns")).select("conv_id", "block", *[F.array_join(f"turns.{part}", "").alias(part) for part in ("initial", "sign")])
    item = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for roles, faults in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                items = derivations(roles, faults).items()
                found.append([{"before": before, "after": after, "cost": cost, "audit": audit} for (before, after), (cost, audit) in items])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(item))], ["conv_id", "block", "roles", "items"])

    kind = dict(marked.dtypes)["conv_id"]
    schema = f"conv_id {kind}, block long, roles string, items array<struct<before:int,after:int,cost:bigint,audit:string>>"
    whole = blocks.mapInArrow(derive, schema).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "roles", "items"))).alias("blocks"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for blocks in batch.column(1).to_pylist():
                roles = "".join(block["roles"] for block in blocks)
                items = [{(x["before"], x["after"]): (x["cost"], x["audit"]) for x in block["items"]} for block in blocks]
                found = _whole(items)
                cost, audit = min(found[0, state] for state in _SOUND if (0, state) in found)
                rows.append((sum(roles[at : at + 2] not in _LEGAL for at in range(len(roles) - 1)), cost, audit))
            illegal, costs, audits = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["conv_id", "illegal", "cost", "audit"])

    return whole.select("conv_id", "blocks").mapInArrow(join, f"conv_id {kind}, illegal long, cost long, audit string")


def _edits(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, pos, place, new_role) of all turns that stay or are inserted; the latter have no pos."""
    kind = dict(conversations.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, (of, pa.int64(), pa.int64(), pa.string()), strict=True)], ["conv_id", "pos", "place", "new_role"])

        for given in batches:
            rows: list[tuple] = []
            of = given.column(0).type
            for conversation, pos, audit in zip(*(column.to_pylist() for column in given.columns), strict=True):
                # The roles take turns from the end, where the assistant is.
                left = len(audit) - audit.count("D")
                place = 0
                for edit in audit:
                    if edit != "D":
                        place += 1
                        rows.append((conversation, None if edit == "I" else pos, place, None if edit == "K" else ("assistant", "user")[(left - place) % 2]))
                    pos += edit != "I"
                    if len(rows) >= 50_000:
                        yield batch(rows)
                        rows = []
            yield batch(rows)

    return conversations.select("conv_id", "first", "audit").mapInArrow(run, f"conv_id {kind}, pos long, place long, new_role string")


def repair_conversations(turns: DataFrame) -> Repair:
    """Find each conversation's faults and its cheapest repair; of equally cheap ones, that with the least audit.

    Takes conv_id, turn, role and text; a NULL role or text is an empty one, and rows without conv_id are left out.  Turns are ordered by turn, NULL
    first, and then by role and a hash of the text.  Roles are told by their initials; one that is neither
    system, user nor assistant cannot be kept.  A turn's first fault counts: it is ``blank``, a
    ``duplicate`` of an earlier role and text, or ``truncated``, as its text does not end with a full stop,
    exclamation or question mark.  The first two have to be deleted.

    Conversations have conv_id, gaps (turn numbers that are missing), blank, duplicate, truncated, illegal (neighbours whose roles do not
    follow each other), cost and audit: K, R, D and I for turns kept, given another role, deleted and inserted.
    """
    folder = new_run_dir(turns.sparkSession, "conversation-repair")
    turns = turns.where("conv_id is not null")
    marked = _with_faults(turns, folder)
    faults = ["blank", "duplicate", "truncated"]
    spread = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(spread, F.lit(0)).cast("long").alias("gaps"), *[F.count_if(F.col("fault").eqNullSafe(name)).alias(name) for name in faults], F.min("pos").alias("first")
    )
    conversations = stage(counts.join(_audits(marked), "conv_id"), f"{folder}/conversations")
    edits = stage(_edits(conversations), f"{folder}/edits")
    # Of equal roles and texts in a conversation only the first can stay, so these find the text of a turn.
    same = ["conv_id", "high", "low"]
    kept = edits.where("pos is not null").join(marked.select("pos", "high", "low"), "pos")
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = turns.select("conv_id", F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit(0), text, role).alias("low"), role.alias("role"), text.alias("text"))
    both = kept.select(*same, "place", "new_role").unionByName(texts, allowMissingColumns=True)
    before = Window.partitionBy(*same).orderBy(F.col("place").asc_nulls_last())
    both = both.withColumns({"to": F.lag("place").over(before), "as": F.lag("new_role").over(before)}).where("place is null and to is not null")
    repaired = both.select("conv_id", F.col("to").alias("place"), F.coalesce("as", "role").alias("role"), "text")
    inserted = edits.where("pos is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repair(conversations.drop("first"), repaired.union(inserted))
