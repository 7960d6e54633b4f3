"""Connected components of a graph held as a table of links.

``connected_components`` alternates two steps on the links until nothing moves:
every node's larger neighbours are linked to its smallest neighbour, then every
node and its smaller neighbours are linked to the smallest of them. Each step
only needs the smallest neighbour per node, so no task gathers a node's links,
and the links end as stars around the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import RunFolder


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame, run: RunFolder) -> DataFrame:
    """(node, root) for every node that appears in ``links`` (columns a, b), root the smallest node reachable.

    Links may point either way and repeat; links with a null end and links of a
    node to itself are ignored, so a node with no other link is absent. An empty
    table gives an empty table. Intermediate tables are written to ``run`` and
    removed when replaced.
    """
    valid = links.where("a != b")
    now = run.write(valid.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0")
    before, state = None, _state(now)
    turn = 0
    while state != before and state[0]:
        turn += 1
        # Larger neighbours of a node go to its smallest neighbour, or to itself.
        both = now.union(now.select("b", "a"))
        least = run.write(_nearest(both).select("a", F.least("a", "least").alias("least")), f"least-{turn}a")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = run.write(large, f"large-{turn}")
        # A node and its smaller neighbours go to the smallest of them.
        least = run.write(_nearest(large), f"least-{turn}b")
        joined = large.join(least, "a")
        small = joined.select("b", "least").where("b != least").union(least.select("a", "least")).toDF("a", "b").distinct()
        after = run.write(small, f"links-{turn}")
        before, state = state, _state(after)
        for name in (f"links-{turn - 1}", f"least-{turn}a", f"least-{turn}b", f"large-{turn}"):
            run.remove(name)
        now = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
