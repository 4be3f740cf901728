"""Connected components and similarity links without all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.storage import stored

#: Parts in which keys are searched for those that several ids share.
KEY_PARTS = 4


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; component is its smallest id.

    A distributed union-find. In each pass every node joins the neighbour that
    comes first in a random order, and the joined nodes become one, so a
    constant share of nodes goes in each pass, whatever the graph's shape.
    """
    edges = stored(links.select("a", "b").where("a <> b"))
    nodes = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    parents = []
    while not edges.isEmpty():
        order = F.xxhash64("other", F.lit(len(parents)))
        both = edges.union(edges.select("b", "a")).toDF("id", "other")
        best = both.groupBy("id").agg(F.min(F.struct(order.alias("o"), "other")).alias("best"))
        own = F.xxhash64("id", F.lit(len(parents)))
        parent = stored(best.select("id", F.when(F.col("best.o") < own, F.col("best.other")).otherwise(F.col("id")).alias("parent")))
        parents.append(parent)
        left = parent.toDF("a", "pa")
        right = parent.toDF("b", "pb")
        moved = edges.join(left, "a").join(right, "b").where("pa <> pb")
        edges = stored(moved.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
    if not parents:
        return nodes.select("id", F.col("id").alias("component"))
    roots = parents[-1].toDF("id", "root")
    for parent in reversed(parents[:-1]):
        later = roots.toDF("parent", "root")
        roots = stored(parent.join(later, "parent", "left").select("id", F.coalesce("root", "parent").alias("root")))
    smallest = stored(roots.groupBy("root").agg(F.min("id").alias("component")))
    return stored(roots.join(smallest, "root").select("id", "component"))


def shared_keys(members: DataFrame) -> DataFrame:
    """``(key, first, id)`` of the rows of ``members(key, id)`` whose key occurs more than once; first is its smallest id.

    The keys are taken in ``KEY_PARTS`` parts, one after another, as the shuffle files of
    all of them at once can take several times the room of the texts they come from.
    Within a part, rows are shuffled once, for the count and for the join with it.
    """
    found = []
    for part in range(KEY_PARTS):
        some = members.where(F.pmod(F.xxhash64("key"), F.lit(KEY_PARTS)) == part).repartition("key")
        counted = some.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("count"))
        found.append(stored(some.join(counted.where("count > 1"), "key").select("key", "first", "id")))
    return reduce(DataFrame.union, found)


def linked_components(members: DataFrame, verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of the similar pairs that share a key in ``members(key, id)``; see ``link_groups``."""
    return link_groups(shared_keys(members), verify)


def link_groups(grouped: DataFrame, verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of the similar pairs that share a key in ``grouped(key, first, id)``.

    ``verify`` keeps the pairs ``(a, b)`` that are truly similar. First, each
    member is compared with the first member of its key only. Members that this
    leaves outside the first one's component are then compared with everything
    under the key that is not yet in their own component. So no link that
    matters is lost, and a large group of copies costs one pair per member.
    """
    pairs = stored(grouped.where("id <> first").select("first", "id").distinct())
    links = stored(verify(pairs.toDF("a", "b")).select("a", "b"))
    labels = connected_components(links)

    # Ids meet their first one under many keys, so components are looked up once for each pair.
    placed = pairs.join(labels.toDF("id", "own"), "id", "left").join(labels.toDF("first", "lead"), "first", "left")
    unlike = stored(placed.select("first", "id", F.coalesce("own", "id").alias("own")).where(F.col("own") != F.coalesce("lead", "first")))
    if unlike.isEmpty():
        return labels
    apart = stored(grouped.join(unlike, ["first", "id"]).select("key", F.col("id").alias("a"), F.col("own").alias("own_a")))
    # The lead's component was compared through the first member only, so the rest meets all of the key.
    members = grouped.join(apart.select("key").distinct(), "key", "left_semi").select("key", F.col("id").alias("b"))
    others = members.join(labels.toDF("b", "own_b"), "b", "left").select("key", "b", F.coalesce("own_b", "b").alias("own_b"))
    rest = apart.join(others, "key").where("own_a <> own_b")
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = stored(verify(rest).select("a", "b"))
    if more.isEmpty():
        return labels
    return connected_components(links.union(more))
