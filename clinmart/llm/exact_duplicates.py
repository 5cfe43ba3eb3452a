"""Exact duplicates in a corpus that arrives as snapshots.

Texts are equal when nothing but white space sets them apart. Each snapshot is immutable:
its equal texts are grouped by digest once, and static binary fuse filters over its digests
are stored beside the groups. Digests of a later snapshot are screened by the filters of the
earlier ones, at about one byte a digest. Only those that pass meet the stored groups in an
exact join, and their texts are compared byte for byte before groups are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinmart.llm.fuse_filter import FuseFilter, build_filter
from clinmart.session import new_work_dir

#: Digests a filter holds on average; a filter is built and used in one task.
DIGESTS_PER_FILTER = 1 << 16
#: A group with more than one row in this many is joined by broadcast, and there can be no more such groups than this.
LARGE_GROUPS = 1000
_FILTERS = "snapshot int, bucket long, seed long, width long, prints binary"


def exact_duplicates(docs: DataFrame, snapshots: int = 4) -> DataFrame:
    """Group rows whose texts are equal but for white space, and keep one of each group.

    Reads ``doc_id`` and ``text`` and ignores other columns. White space is space, tab, line
    feed, vertical tab, form feed and carriage return; null counts as an empty text. The row
    with the most code points in its original text stays, then the one with the smallest id
    (a null id first). Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space. Rows that repeat an id are
    told apart, so exactly one row of each group is kept. Very long texts are compared whole.
    An empty table gives an empty table. The rows are dealt to ``snapshots`` snapshots by their
    id; the result does not depend on their number.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact_duplicates")
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        doc_id.alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.unhex(F.sha2(without_space(text), 256)).alias("digest"),
        F.pmod(F.xxhash64(doc_id), F.lit(snapshots)).cast("int").alias("snapshot"),
    )
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id", "row")).alias("best")
    groups = rows.groupBy("snapshot", "digest").agg(F.count("*").alias("size"), best)
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    count, total = groups.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    keyed = groups.select("snapshot", "digest", F.xxhash64("digest").alias("key"))
    keyed = keyed.withColumn("bucket", F.pmod("key", F.lit(1 + count // (snapshots * DIGESTS_PER_FILTER))))
    earlier = keyed.where(F.col("snapshot") < snapshots - 1)
    earlier.select("snapshot", "bucket", "key").groupBy("snapshot", "bucket").applyInArrow(_filter, _FILTERS).write.parquet(f"{folder}/filters")
    filters = spark.read.parquet(f"{folder}/filters")
    screened = keyed.where("snapshot > 0").groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(_screen, "digest binary")

    met = groups.join(screened.distinct(), "digest")
    _same_bytes(docs, met).write.parquet(f"{folder}/same")
    same = spark.read.parquet(f"{folder}/same")
    across = Window.partitionBy("digest")
    merged = groups.join(same, "digest").withColumns({"size": F.sum("size").over(across), "best": F.min("best").over(across)})
    groups = merged.unionByName(groups.join(same, "digest", "left_anti")).where("size > 1")
    groups.write.parquet(f"{folder}/merged")
    return _members(rows, spark.read.parquet(f"{folder}/merged"), total / LARGE_GROUPS)


def without_space(text: Column) -> Column:
    """The text without white space."""
    return F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "")


def _filter(table: pa.Table) -> pa.Table:
    built = build_filter(table["key"].to_numpy().view(np.uint64))
    row = {"snapshot": table["snapshot"][0].as_py(), "bucket": table["bucket"][0].as_py(), "seed": built.seed, "width": built.width}
    return pa.Table.from_pylist([row | {"prints": built.prints.tobytes()}], _arrow_filters())


def _arrow_filters() -> pa.Schema:
    return pa.schema([("snapshot", pa.int32()), ("bucket", pa.int64()), ("seed", pa.int64()), ("width", pa.int64()), ("prints", pa.binary())])


def _screen(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    """Incoming digests that a filter of an earlier snapshot lets pass."""
    if not len(incoming):
        return incoming.select(["digest"])
    keys, snapshot = incoming["key"].to_numpy().view(np.uint64), incoming["snapshot"].to_numpy()
    passed = np.zeros(len(keys), bool)
    for row in filters.to_pylist():
        passed |= (snapshot > row["snapshot"]) & FuseFilter(row["seed"], row["width"], np.frombuffer(row["prints"], np.uint8)).may_hold(keys)
    return incoming.select(["digest"]).filter(pa.array(passed))


def _same_bytes(docs: DataFrame, met: DataFrame) -> DataFrame:
    """Digests found in several snapshots whose texts, one from each, are the same byte for byte."""
    several = met.withColumn("places", F.count("*").over(Window.partitionBy("digest"))).where("places > 1")
    wanted = several.select("digest", F.col("best.doc_id").alias("wanted_id"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id"))).select("digest", without_space(F.col("text")).alias("plain"))
    found = found.where(F.unhex(F.sha2("plain", 256)) == F.col("digest"))
    return found.groupBy("digest").agg(F.min("plain").alias("low"), F.max("plain").alias("high")).where("low = high").select("digest")


def _members(rows: DataFrame, groups: DataFrame, large: float) -> DataFrame:
    """Every row with its group. Rows of large groups never meet in one task."""
    key = ["snapshot", "digest"]
    few = F.broadcast(groups.where(F.col("size") > large))
    rest = rows.join(few.select(*key), key, "left_anti").join(groups.where(F.col("size") <= large), key, "left")
    alone = F.col("size").isNull()
    return (
        rows.join(few, key)
        .unionByName(rest)
        .select(
            "doc_id",
            F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (alone | (F.col("best.row") == F.col("row"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
