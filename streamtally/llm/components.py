"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.work import stored, with_group_values


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        with_group_values(both, "a", {"m": (F.min("b"), F.min)})
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    links = with_group_values(links, "a", {"m": (F.min("b"), F.min)})
    moved = F.when(F.col("b") > F.col("m"), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
    own = F.struct("a", F.col("m").alias("b"))
    return links.select(F.explode(F.array_compact(F.array(moved, own))).alias("link")).select("link.*").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node each linked node can reach: columns ``node``, ``root``.

    ``links`` joins nodes (long ids) in columns ``a`` and ``b``; direction,
    repeated links and links of a node to itself do not matter, and links with
    a null end are ignored.  Roots, and nodes without a link to another node,
    are absent.

    Large and small stars alternate until every component is a star around
    its smallest node, which takes a number of rounds that grows with the
    logarithm of the component size.  Each round's links are written to the
    shared folder.
    """
    ends = [F.col(a).cast("long"), F.col(b).cast("long")]
    links = (
        links.select(F.greatest(*ends).alias("a"), F.least(*ends).alias("b"), (ends[0] != ends[1]).alias("other"))
        .where("other")
        .select("a", "b")
        .distinct()
    )
    links = stored(links, "links")
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        mark = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
