"""Connected components of a graph of any size, as joins and aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_dq.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours its
    smallest neighbour, then its smaller ones. Each pass is an aggregate and a join over the
    edges, whose number never grows; long chains shrink by a factor in each pass. A node with
    very many edges is met by partial aggregation and by the skew split of the join.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    links = cut_lineage(links, "links")
    state = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        up = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u")
        links = (down.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionAll(low.select("u", F.col("m").alias("v"))).distinct())
        links = cut_lineage(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)


def groups_from_lists(lists: DataFrame, keys: list[str], similar: Callable[[DataFrame], DataFrame],
                      traits: Callable[[DataFrame], DataFrame], may_match: Callable[[str, str], Column], rounds: int = 3) -> DataFrame:
    """Group nodes that are similar to one another, directly or through others.

    ``lists`` has a row ``(*keys, node, weight)`` for each list that a node stands in; nodes can only
    be similar if they share a list. ``similar`` takes candidate pairs ``(a, b)`` and returns those that
    are. The result is ``(node, component)`` for every node with a link.

    Each list first compares its members with one of them, that of the greatest weight, which costs as
    many comparisons as it has members. In further rounds, members still outside that one's component
    are compared with other members of it, a different one in each list and round. Only nodes that remain
    outside then meet the rest of their lists. ``traits`` gives a ``trait`` for each ``node`` concerned, and
    ``may_match``, a condition on those of the two sides, passes a pair in one of its lists at most. So a list of very many
    nodes that belong together never makes all their pairs, and no link that would join two components is lost.
    """
    hubs = (lists.groupBy(*keys).agg(F.max(F.struct("weight", "node")).alias("hub"), F.count("*").alias("members"))
            .where("members > 1").select(*keys, F.col("hub.node").alias("hub")))
    members = cut_lineage(lists.join(hubs, keys).select(*keys, "node", "hub"), "members")
    pairs = members.where("node != hub").select("node", F.col("hub").alias("other"))
    links = tried = None
    for number in range(1, rounds + 2):
        pairs = pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()
        pairs = cut_lineage(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        found = cut_lineage(similar(pairs), "links")
        links, tried = (found, pairs) if links is None else (links.unionAll(found), tried.unionAll(pairs))
        groups = connected_components(links)
        if number > rounds:
            return groups

        of_hub = groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
        placed = (members.join(groups, "node", "left").join(of_hub, "hub", "left")
                  .select(*keys, "node", F.coalesce("component", "node").alias("component"),
                          F.coalesce("hub_component", "hub").alias("hub_component")))
        placed = cut_lineage(placed, "placed")
        outside = placed.where("component != hub_component")
        if number < rounds:
            partner = (placed.where("component = hub_component").groupBy(*keys)
                       .agg(F.max(F.struct(F.xxhash64("node", F.lit(number), *keys), "node")).alias("partner")))
            pairs = outside.join(partner, keys).select("node", F.col("partner.node").alias("other"))
        else:
            open_lists = placed.join(outside.select(*keys).distinct(), keys, "left_semi")
            known = cut_lineage(traits(open_lists.select("node").distinct()), "traits")
            open_lists = open_lists.join(known, "node")
            left = (outside.select(*keys, F.col("node").alias("other"), F.col("component").alias("other_component"))
                    .join(known.select(F.col("node").alias("other"), F.col("trait").alias("other_trait")), "other"))
            pairs = (left.join(open_lists, keys)
                     .where("other_component != component and (component = hub_component or other < node)")
                     .where(may_match("trait", "other_trait")).select("node", "other"))
