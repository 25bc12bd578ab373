"""Connected components of a table of links, without gathering links anywhere.

Every task first merges the links it has by union-find, a bounded number at a time, which leaves a star
around the smallest node of each part.  Stars that share nodes are then joined by the two star
operations of Kiveris et al., "Connected Components in MapReduce and Beyond": each links the
neighbours of a node to the smallest of them, once the larger and once the smaller ones.  This repeats
until every component is one star.  The star operations are an aggregation (combined before the
shuffle) and a join, so a node with very many links is no bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.sources.tables import new_run_dir, stage

#: Links that a task merges at a time; tables with fewer are merged by one task.
MERGED = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a long, b long) to rows (node, component): the smallest node of its component.

    Nodes without a link, links to oneself and links with a NULL end give no row; a component's
    smallest node gives none either, as it stands for itself.  Links are read twice, so tables that
    take long to compute should be staged.
    """
    folder = new_run_dir(links.sparkSession, "components")
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    links = stage(_merged(links.coalesce(links.count() // MERGED + 1)), f"{folder}/0")
    turn = 0
    while not _are_stars(links):
        turn += 1
        links = stage(_merged(_small_star(_large_star(links))), f"{folder}/{turn}")
    return links


def _merged(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes, each to the smallest one that its task knows of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def root(node: int) -> int:
            top = node
            while (above := parents.get(top, top)) != top:
                top = above
            while node != top:
                parents[node], node = top, parents[node]
            return top

        def stars() -> pa.RecordBatch:
            found = [(node, root(node)) for node in list(parents)]
            columns = [pa.array([pair[place] for pair in found], pa.int64()) for place in (0, 1)]
            parents.clear()
            return pa.RecordBatch.from_arrays(columns, ["node", "component"])

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                low, high = sorted((root(a), root(b)))
                if low != high:
                    parents[high] = low
            if len(parents) >= MERGED:
                yield stars()
        yield stars()

    return links.mapInArrow(run, "node long, component long")


def _are_stars(links: DataFrame) -> bool:
    """True if no node has two links down and no centre has any."""
    ends = links.selectExpr("node", "1 down", "0 up").union(links.selectExpr("component", "0", "1"))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("component", "node")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    larger = both.where("other > node").join(lowest, "node")
    return larger.select(F.col("other").alias("node"), F.col("low").alias("component")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("component").alias("low"))
    smaller = links.join(lowest, "node").select(F.col("component").alias("node"), F.col("low").alias("component"))
    return smaller.where("node != component").union(lowest).distinct()
