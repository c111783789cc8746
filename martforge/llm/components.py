"""Connected components of a large graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.sources.tables import new_run_folder, stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, component.

    ``links`` has columns a and b. In turn, every id's larger and then its smaller neighbours are
    linked to its smallest one, until nothing changes; the number of turns grows with the logarithm
    of the longest path. Each turn is stored in the shared folder, and so are the smallest neighbours
    before they are joined: Spark can then split the links of an id that has a large share of them.
    Ids without links are absent.
    """
    folder = new_run_folder(links.sparkSession, "components")
    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stage(links.where("a <> b").select(pair.alias("p")).select("p.*").distinct(), f"{folder}/0")
    state, turn = None, 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stage(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), f"{folder}/{turn}-smallest")
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        larger = stage(larger, f"{folder}/{turn}-larger")
        lowest = stage(larger.groupBy("a").agg(F.min("b").alias("m")), f"{folder}/{turn}-lowest")
        smaller = larger.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
        edges = stage(smaller.select("p.*").where("a <> b").distinct(), f"{folder}/{turn}")
        row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if (row["n"], row["h"]) == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = (row["n"], row["h"])
