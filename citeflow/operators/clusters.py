"""Clusters of papers linked by shared DOIs.

Every DOI links its papers to the least of them, found by a grouped minimum
that is reduced before the shuffle, so a DOI shared by very many papers costs
one link each and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.operators import components


def doi_links(staged: DataFrame) -> DataFrame:
    """Distinct (doi, pmid) links for non-empty lower-cased DOIs."""
    return staged.filter(F.col("doi") != "").select(F.lower("doi").alias("doi"), "pmid").distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(pmid, label) where label is the least pmid of the component.

    ``nodes`` has one row per pmid; ``links`` has (doi, pmid).
    """
    least = links.groupBy("doi").agg(F.min("pmid").alias("least"))
    edges = links.join(least, "doi").filter(F.col("pmid") != F.col("least")).select("pmid", "least")
    found = components.connected_components(edges).withColumnRenamed("node", "pmid")
    return nodes.select("pmid").join(found, "pmid", "left").select(
        "pmid", F.coalesce("component", "pmid").alias("label")
    )


def record_clusters(staged: DataFrame) -> DataFrame:
    """One row per distinct pmid: its cluster (least pmid of its component)
    and the cluster's size."""
    nodes = staged.select("pmid").distinct()
    labels = connected_components(nodes, doi_links(staged))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("pmid", F.col("label").alias("cluster"), "size")
