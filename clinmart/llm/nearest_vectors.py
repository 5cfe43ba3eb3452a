"""Exact nearest vectors by inner product, in three phases with a uniform threshold.

The dimensions are cut into ``PARTS`` parts, and a score is the sum of the parts' scores.

1. Gather: in every block of candidates, the best few of each part are scored in full. The
   block's k-th best full score is one that at least k candidates reach.
2. Cut off: the highest such score over all blocks is a safe cutoff for the query. A
   candidate that reaches it must have a part that reaches its ``PARTS``-th share.
3. Resolve: only those candidates are scored in full, and the best k of each block are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 4
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
_NEVER = np.iinfo(np.int64).min


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` candidates with the highest inner product, without itself.

    Both tables have ``vec_id`` and ``vector`` (array of BIGINT, magnitudes up to 2**20); other columns are
    ignored. Rows whose id or vector is null, or whose vector holds a null, take no part. A shorter vector
    counts as filled up with zeros. Equal scores go to the smaller vec_id. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; fewer than k rows where there are fewer candidates. A repeated id
    counts once, with its largest vector. Empty tables give an empty table.
    """
    queries, candidates = _valid(queries), _valid(candidates)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    candidate_blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))
    asked = _blocks(queries, query_blocks, "q").select("q", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    # Every block of queries meets every block of candidates: the blocks are copied, not the pairs of rows.
    offered = _blocks(candidates, candidate_blocks, "c").withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    pairs = offered.join(asked, "q")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x, others, y, _ in _matrices(batches):
            for at in range(0, len(ids), 128):
                parts = _part_scores(x[at : at + 128], y)
                total = parts.sum(axis=0)
                total[ids[at : at + 128, None] == others[None, :]] = _NEVER
                few = min(k + 1, len(others))
                best = np.argpartition(parts, len(others) - few, axis=2)[:, :, len(others) - few :]
                full = np.full(total.shape, _NEVER)
                for part in best:
                    np.put_along_axis(full, part, np.take_along_axis(total, part, 1), 1)
                reached = np.sort(full, axis=1)[:, -k] if len(others) >= k else np.full(len(total), _NEVER)
                yield pa.RecordBatch.from_arrays([pa.array(ids[at : at + 128]), pa.array(reached)], ["query_id", "cutoff"])

    cutoffs = pairs.mapInArrow(gather, "query_id long, cutoff long").groupBy("query_id").agg(F.max("cutoff").alias("cutoff"))
    limits = queries.select(F.col("vec_id").alias("query_id"), _block_of("vec_id", query_blocks).alias("q")).join(cutoffs, "query_id")
    limits = limits.groupBy("q").agg(F.map_from_entries(F.collect_list(F.struct("query_id", "cutoff"))).alias("cutoffs"))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x, others, y, cutoff in _matrices(batches):
            order = np.argsort(others)
            others, y = others[order], y[order]
            for at in range(0, len(ids), 128):
                parts = _part_scores(x[at : at + 128], y)
                least = cutoff[at : at + 128, None]
                rows, columns = np.nonzero((parts >= np.floor_divide(least, PARTS)).any(axis=0))
                scores = parts[:, rows, columns].sum(axis=0)
                keep = (scores >= least[rows, 0]) & (ids[at + rows] != others[columns])
                rows, columns, scores = rows[keep], columns[keep], scores[keep]
                order = np.lexsort((columns, -scores, rows))
                rows, columns, scores = rows[order], columns[order], scores[order]
                keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at + rows[keep]]), pa.array(others[columns[keep]]), pa.array(scores[keep])], ["query_id", "vec_id", "score"]
                )

    found = pairs.join(limits, "q").mapInArrow(resolve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _valid(rows: DataFrame) -> DataFrame:
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    return rows.where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)").groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _block_of(column: str, blocks: int):
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def _blocks(rows: DataFrame, blocks: int, name: str) -> DataFrame:
    """About equally many vectors in each row; a block has a fixed expected size, so more vectors make more blocks."""
    rows = rows.groupBy(_block_of("vec_id", blocks).alias(name)).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    return rows.select(name, F.col("rows.vec_id").alias("ids"), F.col("rows.vector").alias("vectors"))


def _matrix(vectors: pa.ListScalar, width: int) -> np.ndarray:
    values = vectors.values
    sizes = values.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(values), width))
    out[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
    return out


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            width = max(1, *(int(np.max(row[c].values.value_lengths().to_numpy(zero_copy_only=False))) for c in ("vectors", "query_vectors")))
            ids = row["query_ids"].values.to_numpy()
            cutoffs = dict(row["cutoffs"].as_py()) if "cutoffs" in row else {}
            cutoff = np.array([cutoffs.get(x, _NEVER) for x in ids.tolist()], np.int64)
            yield ids, _matrix(row["query_vectors"], width), row["ids"].values.to_numpy(), _matrix(row["vectors"], width), cutoff


def _part_scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whole numbers below 2**53, so DOUBLE arithmetic is exact."""
    cuts = np.linspace(0, x.shape[1], PARTS + 1).astype(int)
    return np.stack([(x[:, a:b] @ y[:, a:b].T).astype(np.int64) for a, b in zip(cuts[:-1], cuts[1:])])
