"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycount.llm.texts import stored


def _attach_to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them instead of to the node itself.

    With ``only_larger`` a node hands its larger neighbours to its smallest neighbour (or itself);
    otherwise it hands itself and its smaller neighbours to the smallest of them.  Alternating the
    two turns every component into a star in a logarithmic number of rounds.
    """
    ends = links.select("a", "b")  # a > b
    if only_larger:
        ends = ends.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = ends.join(centre, "a")
    if only_larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            centre.select("a", F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Only links move between tasks; hot nodes are aggregated before every shuffle, and each round is
    written to the shared folder.  Links from a node to itself and repeated links are harmless; an
    empty table gives an empty result.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = seen
        links = stored(_attach_to_smallest(_attach_to_smallest(links, True), False))
