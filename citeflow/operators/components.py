"""Connected components of a graph given as a table of edges.

Stars are contracted in turns: first every node passes its least neighbour to
its larger neighbours, then to its smaller ones.  All nodes of a component end
up pointing at its least node, after a number of rounds that grows with the
logarithm of the graph, also for long chains.  Each step is a grouped minimum,
reduced before the shuffle, and a join that adaptive execution can split, so a
node with very many neighbours doesn't land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.session import materialise


def _contract(pairs: DataFrame, above: bool) -> DataFrame:
    """Point the neighbours of each node at the least of them and the node.

    ``pairs`` has (node, other); with ``above`` only larger neighbours move.
    Returns distinct (a, b) with a > b.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = pairs.join(least, "node")
    if above:
        moved = moved.filter(F.col("other") > F.col("node"))
    else:
        moved = moved.unionByName(least.select("node", F.col("node").alias("other"), "least"))
    return moved.filter(F.col("other") != F.col("least")).select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges' first two columns.

    ``component`` is the least node that can be reached.  Edges may point
    either way, repeat, or join a node to itself; those with a null are
    ignored.
    """
    one, two = edges.columns[:2]
    pairs = edges.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).filter(
        F.col(one).isNotNull() & F.col(two).isNotNull()
    )
    current = materialise(pairs.distinct(), "edges")
    loops = current.filter("a = b").select(F.col("a").alias("node"))
    current = current.filter("a != b")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = current.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            current.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        lifted = _contract(both, above=True)
        current = materialise(
            _contract(lifted.select(F.col("a").alias("node"), F.col("b").alias("other")), above=False), "edges"
        )
    found = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node")).unionByName(loops).distinct()
    return found.unionByName(
        roots.join(found, "node", "left_anti").select("node", F.col("node").alias("component"))
    )
