"""Connected components of a link table, as rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked id: ``id`` and ``component``, the smallest id that it reaches.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do not
    matter. Alternates the large-star and small-star steps until the links stop
    changing, which takes a number of rounds that grows with the logarithm of the
    longest chain. Every round is checkpointed in the shared folder, so a lost
    executor costs one round at most. An empty table gives an empty table.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            large.join(lowest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*")
            .where("u <> v")
            .distinct()
            .checkpoint()
        )
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    members = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.union(edges.select("v", "v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
