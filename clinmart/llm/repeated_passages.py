"""Removing passages that occur more than once, by seeds that are extended both ways.

1. Seeds: every passage of ``length`` words holds a full window of k-word runs, and the
   run with the smallest hash is its seed. Neighbouring passages mostly share their seed,
   so a document has far fewer seeds than passages, and equal passages have equal seeds.
2. Join: only seeds that occur at least twice can lie in a repeated passage.
3. Extend: where everything around a seed is equal in all its occurrences, the whole
   stretch is repeated. Elsewhere the seed is extended, word by word on both sides, to each
   passage of full length that holds it, and the passages that recur are kept. Touching
   ones merge into maximal repeats.

No pairs are formed: a passage that n documents share costs n rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.llm.words import Words, mix, signed, slices, split_words
from clinmart.session import new_work_dir

_BASE = 0xD6E8FEB86659FD93
_SEEDS = pa.list_(pa.struct([("seed", pa.int64()), ("stretch", pa.int64()), ("at", pa.int32()), ("passages", pa.int32())]))


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word that lies in a repeated passage of ``length`` words.

    Reads ``doc_id`` and ``text`` and ignores other columns. Words are kept as they are. A
    passage counts as repeated if its word sequence also starts at another place, in the
    same document or another; all passages are judged on the input. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, one
    space between; null where the text shares no seed and so stays as it is) and
    ``kept_sha256``, the digest of the remaining words for every document. Null, empty and blank texts have no words. Rows
    that repeat a whole document, id included, count as two places. An empty table gives an
    empty table.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "repeated_passages")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    _seeds(texts, length).write.parquet(f"{folder}/seeds")
    profile = spark.read.parquet(f"{folder}/seeds")

    seeds = profile.select("key", F.explode("seeds").alias("s")).select("key", "s.*")
    repeated = (
        seeds.groupBy("seed")
        .agg(F.count("*").alias("places"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
        .where("places > 1")
        .select("seed", (F.col("low") < F.col("high")).alias("differ"))
    )
    found = seeds.join(repeated, "seed").groupBy("key").agg(F.collect_list(F.struct("at", "passages", "differ")).alias("found"))
    texts.join(found, "key").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    _passages(candidates, length).write.parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")
    recurring = passages.groupBy("passage").agg(F.count("*").alias("places")).where("places > 1").select("passage")
    covered = passages.join(recurring, "passage").groupBy("key").agg(F.collect_set("at").alias("starts"))
    cut = _cut(candidates.dropDuplicates(["key"]).join(covered, "key", "left"), length)

    return profile.select("doc_id", "key", "n_words", "sha256").join(cut, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        "kept_text",
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )


def _prefix(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums over all words and the factors that free a span's sum from its position."""
    n = len(words.hashes)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)])
    inverses = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(_BASE, -1, 2**64), np.uint64)])
    return np.r_[np.uint64(0), np.cumsum(words.hashes * powers[:-1], dtype=np.uint64)], inverses


def _span_hash(prefix: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums, inverses = prefix
    return mix((sums[end] - sums[start]) * inverses[start])


def _seeds(texts: DataFrame, length: int) -> DataFrame:
    """Per document its word count, the digest of all its words, and its seeds.

    A seed stands for ``passages`` neighbouring passages, the first at word ``at``; ``stretch``
    identifies all words that they cover and the seed's place among them.
    """
    width = max(1, length // 3)
    window = length - width + 1

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                prefix = _prefix(words)
                rows = []
                for first, last in zip(words.first[:-1], words.first[1:]):
                    rows.append([])
                    if last - first < length:
                        continue
                    runs = _span_hash(prefix, np.arange(first, last - width + 1), np.arange(first + width, last + 1))
                    lowest = np.empty(len(runs) - window + 1, np.int64)
                    for at in range(0, len(lowest), 1 << 16):  # bounds the memory for a very long text
                        view = np.lib.stride_tricks.sliding_window_view(runs[at : at + (1 << 16) + window - 1], window)
                        lowest[at : at + (1 << 16)] = view.argmin(axis=1) + np.arange(at, at + len(view))
                    begin = np.r_[0, np.flatnonzero(lowest[1:] != lowest[:-1]) + 1]
                    count = np.diff(np.r_[begin, len(lowest)])
                    stretch = _span_hash(prefix, first + begin, first + begin + count + length - 1)
                    stretch = mix(stretch + (lowest[begin] - begin).astype(np.uint64))
                    rows[-1] = [
                        {"seed": s, "stretch": t, "at": a, "passages": c}
                        for s, t, a, c in zip(signed(runs[lowest[begin]]).tolist(), signed(stretch).tolist(), begin.tolist(), count.tolist())
                    ]
                digests = [_digest(text.encode().split()) for text in _strings(part)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key"), pa.array(words.counts().astype(np.int64)), pa.array(digests), pa.array(rows, _SEEDS)],
                    ["doc_id", "key", "n_words", "sha256", "seeds"],
                )

    schema = "doc_id long, key long, n_words long, sha256 string, seeds array<struct<seed:long,stretch:long,at:int,passages:int>>"
    return texts.mapInArrow(seeds, schema)


def _passages(candidates: DataFrame, length: int) -> DataFrame:
    """Every passage of full length around the seeds whose places differ."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                prefix = _prefix(words)
                for key, first, found in zip(part.column("key").to_pylist(), words.first, part.column("found").to_pylist()):
                    at = np.concatenate([np.arange(f["at"], f["at"] + f["passages"]) for f in found if f["differ"]] or [np.zeros(0, np.int64)])
                    if len(at):
                        hashes = signed(_span_hash(prefix, first + at, first + at + length))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), key)), pa.array(at.astype(np.int32)), pa.array(hashes)], ["key", "at", "passage"]
                        )

    return candidates.select("key", "text", "found").mapInArrow(passages, "key long, at int, passage long")


def _cut(candidates: DataFrame, length: int) -> DataFrame:
    """Per candidate document the number of covered words, and the others with their digest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for key, text, found, starts in zip(part.column("key").to_pylist(), _strings(part), part.column("found").to_pylist(), part.column("starts").to_pylist()):
                    words = text.encode().split()
                    edges = np.zeros(len(words) + 1, np.int64)
                    whole = [(f["at"], f["at"] + f["passages"] + length - 1) for f in found if not f["differ"]]
                    for begin, end in {*whole, *((at, at + length) for at in starts or ())}:
                        edges[begin] += 1
                        edges[end] -= 1
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                    rows.append((key, len(words) - len(kept), b" ".join(kept).decode(), _digest(kept)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))], ["key", "n_removed", "kept_text", "kept_sha256"]
                )

    return candidates.select("key", "text", "found", "starts").mapInArrow(cut, "key long, n_removed long, kept_text string, kept_sha256 string")


def _strings(part: pa.RecordBatch) -> Iterator[str]:
    return (value.as_py() or "" for value in part.column("text"))


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()
