"""What several text operators need: stored intermediate tables, connected components and work units."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read again.

    This cuts lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = workspace.run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def share_file(spark: SparkSession, path: str):
    """The content of a vocabulary file of a few megabytes, read once on Spark's driver and broadcast."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast({"content": file.read()})


def on_worker(shared, build: Callable[[bytes], Any]):
    """What ``build`` makes of a shared file, made once per Python worker and kept for its later tasks."""
    held = shared.value
    if "built" not in held:
        held["built"] = build(held["content"])
    return held["built"]


def with_units(df: DataFrame, key: str, rows_per_unit: int) -> DataFrame:
    """``df`` with a column ``unit`` that gathers whole groups of ``key`` into bundles of about ``rows_per_unit`` rows.

    Grouped Python functions then see a few thousand groups at once instead of one tiny group
    per call. The number of units follows the number of rows.
    """
    units = max(1, -(-df.count() // rows_per_unit))
    return df.withColumn("unit", F.pmod(F.xxhash64(key), F.lit(units)))


def lowest_linked(links, size: int):
    """For each of ``size`` items the lowest index it reaches through ``links`` (an index and an array of indexes)."""
    import numpy as np

    low = np.arange(size)

    def roots(x):
        while not np.array_equal(up := low[x], x):
            x = up
        return x

    for one, others in links:
        tops = roots(np.append(others, one))
        low[tops] = tops.min()
    return roots(np.arange(size))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of the nodes in ``links`` (``a``, ``b``: longs).

    Alternates two rewirings until nothing changes: every node first hangs its larger
    neighbours, then its smaller ones, below the smallest neighbour. Each is an aggregate and a
    join, so a node with very many links is never gathered in one task. Nodes that are
    the smallest of their component have no row.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("node <> root").distinct(), "links")
    mark = _mark(stars)
    while mark[0]:
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        hung = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        hung = stored(hung.distinct(), "links")
        lowest = hung.groupBy("node").agg(F.min("root").alias("low"))
        rest = hung.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = stored(rest.union(lowest).distinct(), "links")
        before, mark = mark, _mark(stars)
        if mark == before:
            break
    return stars.select("node", F.col("root").alias("component"))


def _mark(edges: DataFrame) -> tuple[int, int | None]:
    """A count and checksum that tell two sets of edges apart."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def with_component(df: DataFrame, node: str | Column, components: DataFrame) -> DataFrame:
    """``df`` with ``component_id``: the component of ``node``, or the node itself where nothing links to it."""
    found = components.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
    node = F.col(node) if isinstance(node, str) else node
    joined = df.join(found, node == F.col("_node"), "left")
    return joined.withColumn("component_id", F.coalesce("_component", node)).drop("_node", "_component")
