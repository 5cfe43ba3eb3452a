"""Ranked search for the documents that share the most telling terms with given items.

A term counts by its rarity, and by how often it occurs in a document against the
document's length. Lengths enter as a whole number, the normaliser, so many documents have
the same one. The index is stratified by it:

1. Documents are scanned for the items' terms once, and their counts are stored.
2. A range shuffle by normaliser puts equal ones side by side; a stratum too large for one
   task is split. Within a stratum a posting's impact depends on its count alone, so it is
   computed once per count.
3. Each task visits its strata from the highest possible impact down, and leaves out items
   whose best possible score in a stratum is below what they have already found.

All scores are whole numbers and exact. Items are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmart.llm.terms import plain_terms
from clinmart.llm.words import signed, slices, split_words
from clinmart.session import new_work_dir

#: Terms of items, and items, that are sent to every task at a time.
TERMS_PER_BLOCK, ITEMS_PER_BLOCK = 100_000, 2_000
#: Scores that are added up at a time.
_STEP = 1 << 20
_COUNTS = "doc_id long, n long, terms array<int>, times array<long>"


@dataclass
class Items:
    """A block of items: pair i says that item ``item[i]`` has term ``term[i]``; pairs are sorted by term."""

    ids: list
    terms: np.ndarray
    item: np.ndarray
    term: np.ndarray


def search_terms(docs: DataFrame, items: DataFrame, best: int = 10, length_percent: int = 90, saturation: int = 8) -> DataFrame:
    """The ``best`` highest-scoring documents for every item.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``items``, and
    ignores other columns. Terms are runs of letters, digits and characters beyond ASCII; only
    A-Z are lower-cased. ``length_percent`` says how far long documents are marked down, and
    ``saturation``, in tenths, how slowly repeats of a term stop counting. Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``; equal scores go to the smaller id, and documents
    without any of the item's terms are left out. Rows that repeat an item id are one item with
    the terms of all its rows, and rows that repeat a document id are ranked one by one. Null
    and empty texts have no terms. Very long texts are scanned whole. If either table is
    empty, so is the result.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lexical_search")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    wanted.mapInArrow(_item_terms, "item_id long, term long").distinct().write.parquet(f"{folder}/items")
    pairs = spark.read.schema("item_id long, term long").parquet(f"{folder}/items")
    n_pairs, n_items = pairs.agg(F.count("*"), F.count_distinct(F.coalesce("item_id", F.lit(-1)))).first()
    blocks = max(1, math.ceil(n_pairs / TERMS_PER_BLOCK), math.ceil(n_items / ITEMS_PER_BLOCK))

    found = []
    for i in range(blocks):
        block = _block(pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i))
        path = f"{folder}/counts_{i}"
        texts.mapInArrow(partial(_count_terms, terms=block.terms), _COUNTS).write.parquet(path)
        found.append(_search(spark.read.schema(_COUNTS).parquet(path), block, best, length_percent, saturation))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(plain_terms(part.column("text")))
            yield pa.RecordBatch.from_pydict({"item_id": part.column("item_id").take(pa.array(words.owner())), "term": signed(words.hashes)})


def _block(pairs: DataFrame) -> Items:
    """The items of one block; its size is bounded by the number of blocks."""
    rows = pairs.collect()
    ids = sorted({r.item_id for r in rows}, key=lambda i: (i is not None, i or 0))
    number = {item: n for n, item in enumerate(ids)}
    terms, term = np.unique(np.array([r.term for r in rows], np.int64), return_inverse=True)
    order = np.argsort(term, kind="stable")
    return Items(ids, terms, np.array([number[r.item_id] for r in rows], np.int64)[order], term[order])


def _count_terms(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The length of each text in terms, and how often it has each of ``terms``, by its position there."""
    for batch in batches:
        for part in slices(batch):
            words = split_words(plain_terms(part.column("text")))
            hashes = signed(words.hashes)
            at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
            known = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
            place, times = np.unique(words.owner()[known] * max(len(terms), 1) + at[known], return_counts=True)
            owner, term = np.divmod(place, max(len(terms), 1))
            ends = pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(words.counts(), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(times, pa.int64())),
                ],
                names=["doc_id", "n", "terms", "times"],
            )


def _search(counts: DataFrame, block: Items, best: int, length_percent: int, saturation: int) -> DataFrame:
    texts, words = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = np.zeros(len(block.terms), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    normaliser = F.expr(f"{100 - length_percent} + (n * {length_percent * texts}L) div {words}L")
    index = counts.where("size(terms) > 0").select("doc_id", normaliser.alias("m"), "terms", "times")
    strata = index.repartitionByRange("m", "doc_id").sortWithinPartitions("m")
    visit = partial(_visit_strata, block=block, weights=weights, best=best, saturation=saturation)
    return strata.mapInArrow(visit, "item_id long, doc_id long, score long")


class _Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, keep: int):
        self.keep = keep
        self.least = np.ones(items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)
        self.null = np.zeros(0, bool)

    def add(self, item: np.ndarray, doc: np.ndarray, null: np.ndarray, score: np.ndarray) -> None:
        item, doc, null, score = np.r_[self.item, item], np.r_[self.doc, doc], np.r_[self.null, null], np.r_[self.score, score]
        order = np.lexsort((doc, ~null, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        order, last = order[place < self.keep], order[place == self.keep - 1]
        self.doc, self.null, self.score = doc[order], null[order], score[order]
        self.least[item[place == self.keep - 1]] = score[last]
        self.item = item[place < self.keep]


def _visit_strata(batches: Iterator[pa.RecordBatch], block: Items, weights: np.ndarray, best: int, saturation: int) -> Iterator[pa.RecordBatch]:
    found = _Best(len(block.ids), best)
    pair_weight = weights[block.term]
    items_of = np.bincount(block.term, minlength=len(block.terms))
    for batch in batches:
        m, lists = batch.column("m").to_numpy(), batch.column("terms")
        docs = batch.column("doc_id")
        null, docs = docs.is_null().to_numpy(zero_copy_only=False), docs.fill_null(0).to_numpy()
        owner = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        term, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
        # A stratum ends where the normaliser changes, or when its scores fill a step.
        work = np.cumsum(np.bincount(owner, items_of[term], len(batch)) + len(block.ids)).astype(np.int64) // _STEP
        starts = np.flatnonzero(np.r_[True, (m[1:] != m[:-1]) | (work[1:] != work[:-1])])
        stops = np.r_[starts[1:], len(batch)]
        first = np.searchsorted(owner, np.r_[starts, len(batch)])
        top = _impact(np.maximum.reduceat(times, first[:-1]), m[starts], saturation) if len(batch) else []
        for s in np.argsort(-np.asarray(top), kind="stable"):
            a, b = first[s], first[s + 1]
            counts, which = np.unique(times[a:b], return_inverse=True)
            impact = _impact(counts, m[starts[s]], saturation)[which]
            most = np.zeros(len(block.terms), np.int64)
            np.maximum.at(most, term[a:b], impact)
            bound = _sums(block.item, pair_weight * most[block.term], len(block.ids))
            scores = _scores(block, pair_weight, bound >= found.least, owner[a:b] - starts[s], term[a:b], impact, stops[s] - starts[s])
            if len(scores):
                item, doc = np.nonzero(scores >= found.least[:, None])
                at = starts[s] + doc
                found.add(item, docs[at], null[at], scores[item, doc])
    ids = pa.array(block.ids, pa.int64()).take(pa.array(found.item))
    yield pa.RecordBatch.from_arrays([ids, pa.array(found.doc, mask=found.null), pa.array(found.score)], names=["item_id", "doc_id", "score"])


def _impact(times: np.ndarray, m: np.ndarray, saturation: int) -> np.ndarray:
    """How much a term counts that occurs ``times`` times in a document of normaliser ``m``."""
    return 1_000_000_000 * times // (1000 * times + saturation * m)


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of whole numbers by place; doubles hold them exactly below 2**53."""
    return np.bincount(at, values, size).astype(np.int64)


def _scores(
    block: Items, pair_weight: np.ndarray, hopeful: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int
) -> np.ndarray:
    """Scores of a stratum's documents (columns) for each hopeful item (rows; others get 0)."""
    use = hopeful[block.item]
    if not use.any():
        return np.zeros((0, docs), np.int64)
    item, weight = block.item[use], pair_weight[use]
    first = np.searchsorted(block.term[use], np.arange(len(block.terms) + 1))
    times = (first[1:] - first[:-1])[term]
    posting = np.repeat(np.arange(len(term)), times)
    pair = np.arange(len(posting)) - np.repeat(np.cumsum(times) - times, times) + first[term][posting]
    return _sums(item[pair] * docs + doc[posting], weight[pair] * impact[posting], len(hopeful) * docs).reshape(-1, docs)
