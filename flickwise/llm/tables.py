"""Intermediate tables in the shared folder, and groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys up to this number (a few tens of MB) go to every executor; more are joined by a shuffle.
BROADCAST_KEYS = 500_000


def stored(df: DataFrame, folder: str, name: str, codec: str = "snappy") -> DataFrame:
    """Write a table once and read it back, so that later steps start from files all executors can reach."""
    df.write.parquet(f"{folder}/{name}", compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def few(keys: DataFrame, most: int = BROADCAST_KEYS) -> DataFrame:
    """Mark a stored table of keys for broadcast if it is small enough."""
    return F.broadcast(keys) if keys.count() <= most else keys


def linked_groups(links: DataFrame, folder: str) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``); the root is the smallest node it can reach.

    Each round every node takes the smallest of its neighbours' (and its own)
    ids, then the id that this one took, and links are drawn between what their
    ends became. Links within a group vanish; after few rounds none is left.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), folder, "links-0")
    roots = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .withColumn("root", F.col("node")), folder, "roots-0")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        onward = step.select(F.col("a").alias("to"), F.col("to").alias("then"))
        step = stored(step.join(onward, "to").select("a", F.col("then").alias("to")), folder, f"steps-{turn}")
        roots = stored(roots.join(step, roots["root"] == step["a"], "left")
                       .select("node", F.coalesce("to", "root").alias("root")), folder, f"roots-{turn}")
        end = step.select(F.col("a").alias("b"), F.col("to").alias("other"))
        links = stored(links.join(step, "a").join(end, "b").select(F.col("to").alias("a"), F.col("other").alias("b"))
                       .where("a <> b").distinct(), folder, f"links-{turn}")
    return roots
