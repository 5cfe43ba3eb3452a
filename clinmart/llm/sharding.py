"""Splitting documents into shards of near equal bytes with sampled splitters.

Documents are ordered by a hash of their text. A sample that draws large documents
more often gives quantiles of that order, weighted by bytes; they split it into many
small ranges. The exact bytes of each range are then summed, ranges that are too full
are divided further by a hash of the document id, and shards take whole ranges in order.
Equal texts share a range, and so a shard, unless they alone overfill it. Only native
column expressions are used, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmart.session import new_work_dir

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 8
#: The order has 53 bits, which a DOUBLE holds exactly; its cells are 2**13 equal parts.
_CELL_SHIFT = 40


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Assign every document to one of ``shards`` shards of near equal size.

    Reads ``doc_id`` and ``text`` and ignores other columns. A document's size is the
    UTF-8 length of its text plus 8; a null text counts as none. Returns one row per input row:
    ``doc_id``, ``size``, ``text_crc32`` (of the text's UTF-8 bytes, 0 for a null text), ``shard`` and
    ``slot``, the document's place in its shard, without gaps from 0. Null ids and repeated rows are
    sharded like others. An empty table gives an empty table; with few documents some
    shards can be empty.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "sharding")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftright(F.xxhash64(text), 11).alias("place"),
    )
    keyed.write.parquet(f"{folder}/keyed")
    keyed = spark.read.parquet(f"{folder}/keyed")
    total = keyed.agg(F.sum("size")).first()[0]
    if total is None:
        return keyed.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    target = total / (shards * RANGES_PER_SHARD)
    ranges = _ranges(keyed, shards * RANGES_PER_SHARD, target)
    spare = F.xxhash64("doc_id", F.lit("part"))
    located = (
        keyed.withColumn("cell", F.shiftright("place", _CELL_SHIFT))
        .join(F.broadcast(ranges), "cell")
        .where("place >= low AND (high IS NULL OR place < high)")
        .drop("cell", "high")
    )
    sums = located.groupBy("low").agg(F.sum("size").alias("bytes"))
    parts = sums.select("low", F.when(F.col("bytes") > 2 * target, F.ceil(F.col("bytes") / target)).otherwise(1).alias("parts"))
    # At most one range per splitter and one part per target size: a few thousand rows whatever the input.
    split = located.join(F.broadcast(parts), "low").withColumn("part", F.pmod(spare, "parts")).drop("parts", "place")
    filled = split.groupBy("low", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    order = Window.orderBy("low", "part")
    filled = filled.withColumn("middle", F.sum("bytes").over(order) - F.col("bytes") / 2)
    filled = filled.withColumn("shard", F.least(F.floor(F.col("middle") * shards / total), F.lit(shards - 1)).cast("int"))
    inside = Window.partitionBy("shard").orderBy("low", "part")
    filled = filled.withColumn("before", F.sum("rows").over(inside) - F.col("rows")).select("low", "part", "shard", "before")
    row = Window.partitionBy("low", "part").orderBy("doc_id", "text_crc32")
    return split.join(F.broadcast(filled), ["low", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.row_number().over(row) - 1).cast("long").alias("slot")
    )


def _ranges(keyed: DataFrame, count: int, target: float) -> DataFrame:
    """Ranges [low, high) of the order, repeated for each of the equally wide cells that they touch."""
    chance = (F.pmod(F.xxhash64("doc_id", "place", F.lit("sample")), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    draws = F.col("size") * SAMPLES_PER_RANGE / target
    # A document is drawn in proportion to its size; one that would be drawn several times counts as often.
    sample = keyed.where(chance < draws).select("place", F.greatest(F.lit(1), F.round(draws)).cast("long").alias("draws"))
    steps = F.array(*[F.lit(i / count) for i in range(1, count)])
    bounds = sample.agg(F.percentile("place", steps, F.col("draws")).alias("q")).select(F.transform("q", lambda x: F.ceil(x)).alias("q"))
    # A text that fills several ranges alone gets a range of its own, which ends right after it.
    alone = F.transform(F.filter("q", lambda x, i: (i > 0) & (F.get("q", i - 1) == x)), lambda x: x + 1)
    bounds = bounds.select(F.array_sort(F.array_distinct(F.concat(F.array(F.lit(-(1 << 52))), "q", alone))).alias("q"))
    ranges = bounds.select(F.posexplode("q").alias("i", "low"), "q").select("low", F.get("q", F.col("i") + 1).alias("high"))
    last = F.coalesce(F.col("high") - 1, F.lit((1 << 52) - 1))
    return ranges.withColumn("cell", F.explode(F.sequence(F.shiftright("low", _CELL_SHIFT), F.shiftright(last, _CELL_SHIFT))))
