"""Drawing the documents that look most like a target text collection.

Every document gets an importance weight: how much likelier its runs of words are in the
target than in all documents, with runs hashed into buckets. Adding Gumbel noise to the
weights and keeping the highest sums draws without replacement in proportion to them.

1. Each text is scanned once. Separators become single spaces, and an overlapped regular
   expression that may only start and end at word edges yields every run of words for its
   CRC. What is stored is each document's count by bucket.
2. The counts by bucket of all documents and of the target give each bucket's gain.
3. Documents are weighted from the stored counts and put in one global order by a
   distributed sort, whose partitions only need the number of rows before them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinmart.llm.terms import plain_terms
from clinmart.llm.words import slices
from clinmart.session import new_work_dir

_PROFILE = "doc_id long, n_words long, n_features long, buckets array<int>, times array<long>"
# monotonically_increasing_id holds the partition above this bit and the row below it.
_ROW_BITS = 33


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    longest_run: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    percent: int = 10,
    seed: str = "2024",
) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that resemble the texts of ``target``.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``, and ignores other
    columns. Features are all runs of 1 to ``longest_run`` words. Only documents of
    ``least_words`` words or more can be drawn; ``percent`` is taken of their number, rounded
    down. Returns one row per input row: ``doc_id``, ``n_features``, ``weight`` and ``score`` in
    thousandths of a nat, and ``rank`` from 1 for drawn documents, null for others. Equal scores
    go to the smaller id. Null and empty texts have no features, a weight of 0 and are never
    drawn. Rows that repeat an id are ranked one by one; a null id counts as an empty one and
    sorts first. Very long texts are scanned whole. An empty table gives an empty table, and
    with an empty target only the documents' own shares decide.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "resampling")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scan = partial(_profiles, longest_run=longest_run, buckets=buckets)
    texts.mapInArrow(scan, _PROFILE).write.parquet(f"{folder}/profiles")
    profiles = spark.read.schema(_PROFILE).parquet(f"{folder}/profiles")
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, _PROFILE)

    gains = _gains(_bucket_counts(profiles, buckets), _bucket_counts(wanted, buckets))
    weighted = profiles.mapInArrow(partial(_weights, gains=gains), "doc_id long, n_words long, n_features long, weight long")
    scored = weighted.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
    may_be_drawn = F.col("n_words") >= least_words
    scored = scored.withColumn("eligible", may_be_drawn).orderBy(F.desc("eligible"), F.desc("score"), "doc_id")
    scored.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")

    drawn = (ordered.where("eligible").count() * percent) // 100
    rank = F.col("before") + F.col("place").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    part = F.shiftright("place", _ROW_BITS).alias("part")
    sizes = ordered.groupBy(part).agg(F.count("*").alias("rows"))
    # One row per partition of the sort, however many documents there are.
    before = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    return (
        ordered.withColumn("part", part)
        .join(F.broadcast(before), "part")
        .select("doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (rank <= drawn), rank).alias("rank"))
    )


def run_pattern(words: int) -> regex.Pattern:
    """Matches ``words`` whole words in a row, in text whose words stand one space apart."""
    return regex.compile(rb"(?<![^ ])[^ ]+" + rb" [^ ]+" * (words - 1) + rb"(?![^ ])")


def _profiles(batches: Iterator[pa.RecordBatch], longest_run: int, buckets: int) -> Iterator[pa.RecordBatch]:
    patterns = [run_pattern(n) for n in range(1, longest_run + 1)]
    for batch in batches:
        for part in slices(batch):
            rows = []
            for text in plain_terms(part.column("text")).cast(pa.large_binary()):
                spaced = b" ".join(text.as_py().split())
                found = [np.fromiter((crc32(m[0]) for m in p.finditer(spaced, overlapped=True)), np.uint32) for p in patterns]
                hit, times = np.unique(np.concatenate(found) % np.uint32(buckets), return_counts=True)
                rows.append((len(found[0]), sum(map(len, found)), hit, times))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                    pa.array([r[3].astype(np.int64) for r in rows], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_words", "n_features", "buckets", "times"],
            )


def _bucket_counts(profiles: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall in each bucket; each task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            np.add.at(total, batch.column("buckets").flatten().to_numpy(), batch.column("times").flatten().to_numpy())
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": hit.astype(np.int32), "times": total[hit]})

    found = profiles.select("buckets", "times").mapInArrow(count, "bucket int, times long")
    out = np.zeros(buckets, np.int64)
    for bucket, times in found.groupBy("bucket").agg(F.sum("times")).collect():
        out[bucket] = times
    return out


def _gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat by which each bucket is likelier in the target, one added to every count."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def _weights(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = batch.column("buckets")
        sums = np.r_[0, np.cumsum(gains[hits.flatten().to_numpy()] * batch.column("times").flatten().to_numpy())]
        ends = np.cumsum(hits.value_lengths().to_numpy())
        weight = sums[ends] - sums[np.r_[0, ends[:-1]]] if len(ends) else np.zeros(0, np.int64)
        columns = [batch.column(c) for c in ("doc_id", "n_words", "n_features")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(weight, pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])


def _noise(doc_id: Column, seed: str) -> Column:
    """Gumbel noise in thousandths of a nat that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))
