"""Graphs held as tables of links: connected components, ends of chains, and fewest steps from a start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.session import Materializer


def components(links: DataFrame, keep: Materializer) -> DataFrame:
    """(node, root) for each node with a link, where root is the smallest node that links lead to.

    ``links`` has two long columns, a and b. Rounds alternate two steps until nothing changes: each node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones are. The number of rounds grows with the
    logarithm of the number of nodes. ``keep`` stores each round's links, so a lost executor costs one round at most.
    """
    stars = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _state(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        large = keep(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = keep(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def chain_ends(steps: DataFrame, keep: Materializer) -> DataFrame:
    """(node, end) for each node whose chain of steps has an end. Nodes in a loop, or on the way into one, have no row.

    ``steps`` has one row (node, next) per node that leads on. Each round joins the way found so far to itself, which
    doubles its length, so there are as many rounds as the longest chain has binary digits.
    """
    ways = keep(steps.where("node <> next").select("node", F.col("next").alias("end"), F.lit(True).alias("open")))
    for _ in range(ways.count().bit_length() + 1):
        onward = ways.select(F.col("node").alias("end"), F.col("end").alias("further"))
        ways = keep(ways.join(onward, "end", "left").select("node", F.coalesce("further", "end").alias("end"), F.col("further").isNotNull().alias("open")))
        if ways.where("open").isEmpty():
            break
    return ways.where("NOT open").select("node", "end")


def member_distances(members: DataFrame, start: int, keep: Materializer) -> DataFrame:
    """(node, distance, via) for all nodes that ``start`` is joined to through shared groups.

    ``members`` has distinct rows (team, node) and must be stored. Two nodes in one team are a step apart. ``via`` is the
    smallest node one step nearer to the start that shares a team. A round is needed for each step of the farthest node.
    Within a team only its smallest newly reached node is passed on, so large teams never yield pairs.
    """
    spark = members.sparkSession
    reached = newest = keep(spark.createDataFrame([(start, 0, None)], "node long, distance int, via long"))
    distance = 0
    while not newest.isEmpty():
        distance += 1
        teams = members.join(newest.select("node"), "node").groupBy("team").agg(F.min("node").alias("via"))
        next_ones = members.join(teams, "team").groupBy("node").agg(F.min("via").alias("via"))
        newest = keep(next_ones.join(reached.select("node"), "node", "left_anti").select("node", F.lit(distance).alias("distance"), "via"))
        reached = keep(reached.unionByName(newest))
    return reached
