"""Groups of linked members of common buckets, without listing all pairs of a bucket.

Similarity joins put likely partners into common buckets.  A bucket may hold very many members that
are all alike, so its pairs are not listed.  Each member is compared with the bucket's smallest one
first.  Whoever is not linked to the bucket's largest component by then is compared with growing
shares of the members in other components, at last with all of them.  The shares of a bucket lie in a
ring, and the distance of two members' shares tells the round of the pair, whichever of them asks.  So no
pair within a component is looked at again, and no link between two components is left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.components import connected_components
from pricecast.sources.tables import stage

#: Members of a share of a bucket, and the distances between shares by round.
SHARE = 8
ROUNDS = ((0, 1), (1, 8), (8, None))


def shared_buckets(members: DataFrame, folder: str, part: str = "") -> DataFrame:
    """Rows (bucket, node, members) of the buckets with two members or more, staged in ``folder``.

    Most buckets have one member.  They go before anything but their keys is shuffled.  If buckets come in
    parts, ``part`` tells the names of their tables apart.
    """
    sizes = stage(members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), f"{folder}/buckets{part}")
    return stage(members.join(sizes, "bucket"), f"{folder}/shared{part}")


def bucket_groups(shared: DataFrame, traits: DataFrame, near: str, verify: Callable[[DataFrame], DataFrame], folder: str, small: int = 2) -> DataFrame:
    """Rows (node, component): the smallest node that links within buckets connect a node with.

    ``shared`` comes from ``shared_buckets``, ``traits`` has node and traits (a struct) for each.
    ``near`` is a cheap condition on ``traits_a`` and ``traits_b`` that links fulfil; ``verify`` adds ``linked`` to pairs (a, b).
    Nodes that nothing is linked with and the smallest ones give no row.  Intermediate tables go to ``folder``.
    Buckets of up to ``small`` members have all pairs compared at once, which saves rounds where ``verify`` is cheap.
    """
    leaders = shared.groupBy("bucket").agg(F.min("node").alias("leader"))
    members = stage(shared.join(leaders, "bucket").join(traits, "node"), f"{folder}/members")
    leaders = members.where(f"node = leader or members <= {small}").select("bucket", F.col("node").alias("a"), F.col("traits").alias("traits_a"))
    others = members.where("node != leader").select("bucket", F.col("node").alias("b"), F.col("traits").alias("traits_b"))
    first = stage(leaders.join(others, "bucket").where("a < b").where(near).select("a", "b").distinct(), f"{folder}/pairs-0")
    tested = stage(verify(first), f"{folder}/links-0")
    groups = connected_components(tested.where("linked").select("a", "b"))
    # Leaders have met all others of their buckets by now.
    members = members.where(f"members > {small} and node != leader").drop("leader")
    largest = members.agg(F.max("members")).first()[0] or 0
    for turn, (low, high) in enumerate(ROUNDS, 1):
        if largest <= low * SHARE:
            break  # no bucket has that many shares
        pairs = _open_pairs(members, groups, low, high).where(near).select("a", "b").distinct()
        pairs = stage(pairs.join(tested, ["a", "b"], "left_anti"), f"{folder}/pairs-{turn}")
        if not pairs.isEmpty():
            found = stage(verify(pairs), f"{folder}/links-{turn}")
            tested = tested.union(found)
            groups = connected_components(groups.toDF("a", "b").union(found.where("linked").select("a", "b")))
    return groups


def _open_pairs(members: DataFrame, components: DataFrame, low: int, high: int | None) -> DataFrame:
    """Pairs of one bucket but different components, whose shares are ``low`` to ``high`` - 1 apart.

    Members of the bucket's largest component wait for the others to come to them.
    """
    named = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = named.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = F.max_by("component", F.struct("n", "component"))
    main = sizes.groupBy("bucket").agg(largest.alias("main"), F.count("*").alias("parts")).where("parts > 1")
    named = named.join(main, "bucket").withColumn("shares", F.ceil(F.col("members") / SHARE))
    named = named.withColumn("share", F.pmod(F.xxhash64("node", "bucket"), F.col("shares")))
    half = F.floor(F.col("shares") / 2)
    last = half if high is None else F.least(half, F.lit(high - 1))
    asking = named.where(F.col("component") != F.col("main")).where(last >= low)
    steps = F.sequence(F.lit(low).cast("long"), last.cast("long"))
    both_ways = F.array_distinct(F.concat(steps, F.transform(steps, lambda x: F.pmod(-x, F.col("shares")))))
    asking = asking.withColumn("step", F.explode(both_ways))
    share = F.pmod(F.col("share") + F.col("step"), F.col("shares")).alias("share")
    asking = asking.select("bucket", share, F.struct("node", "traits", "component").alias("x"))
    asked = named.select("bucket", "share", F.struct("node", "traits", "component").alias("y"), (F.col("component") == F.col("main")).alias("waits"))
    # Where both ask, the smaller one does.
    pairs = asking.join(asked, ["bucket", "share"]).where("x.component != y.component and (waits or x.node < y.node)")
    ends = F.when(F.expr("x.node < y.node"), F.struct(F.col("x").alias("a"), F.col("y").alias("b"))).otherwise(F.struct(F.col("y").alias("a"), F.col("x").alias("b")))
    pairs = pairs.select(ends.alias("pair"))
    return pairs.selectExpr("pair.a.node a", "pair.b.node b", "pair.a.traits traits_a", "pair.b.traits traits_b")
