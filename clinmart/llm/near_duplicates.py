"""Near-duplicate documents by bottom-k sketches, with links confirmed on whole texts.

1. Every document's distinct word shingles are hashed with one hash function.
   Documents with the same set of shingles are one class from then on.
2. A class's sketch holds the ``SKETCH`` smallest hashes among the rarer half of its
   shingles. How common a shingle is comes from a table of counts over all
   documents with a fixed number of cells, so all documents agree on the order.
   Two sets with similarity 0.8 keep at least 0.6 in the rarer halves.
3. Inverted lists of neighbouring retained values give the candidates. Unrelated texts often
   share one common shingle, but seldom two that are neighbours in both sketches, so lists
   stay short. Similar texts share no such pair with a chance below 1e-4 in the worst case,
   when all their differences are rare shingles. Short sets list their rarest fifth and one more
   instead: sets of similarity 0.8 always share one of these. Every list compares its
   members with one leader, so a group of n near copies costs about n comparisons.
   The union of two sketches first estimates the similarity and drops pairs far below
   the threshold; the others are compared on the full shingle sets of both texts.
4. A member's differences from its leader are kept. Members of different components that
   have a leader in common are then compared exactly from these short differences,
   without their texts. The few pairs that share a list but no leader are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.llm.graph import connected_components
from clinmart.llm.words import mix, shingle_sets, signed, slices, split_words
from clinmart.session import new_work_dir

SKETCH = 32
#: Share of common values in the union sketch below which a pair can't be linked. At a true
#: similarity of 0.8 the expected share is 0.6 at least; this low a share has a chance near 1e-5.
LEAST_ESTIMATE = 1 / 4
#: The same for pairs of a leader and a member, whose comparison also serves others: it must
#: find all pairs of similarity 0.6, whose expected share is a third at least.
LEAST_RELATED = 1 / 16
CELL_BITS = 18
#: Pairs whose smaller set has at most so many shingles meet in lists of their rarest shingles, others in lists of neighbours.
SHORT_SET = 64
#: Members of one list that are compared with the whole list in one task.
BLOCK = 200
#: Up to so many pairs, their ids (16 MB at most) are sent to every task; more are joined by a shuffle.
FEW_PAIRS = 1_000_000


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have at least the given Jaccard similarity.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over
    links, itself included) and ``kept`` (doc_id = component_id). A-Z count as a-z. A
    text with fewer words than a shingle has its whole word sequence as its only shingle.
    Null, empty and blank texts have no shingles and link with nothing. A row without
    doc_id is linked with nothing, has a null component and is kept. Repeated rows get equal
    results. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    levels = _commonness(texts, shingle_words)
    folder = new_work_dir(spark, "near_duplicates")
    _sketches(texts, shingle_words, similarity_percent, levels).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")

    named = sketched.where("n > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "n", "sketch", "keys")).alias("c")).select("set_a", "set_b", "c.*")
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    postings = classes.select(F.explode("keys").alias("value"), "doc_id", "n")
    shared = postings.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    postings.join(shared, "value").write.parquet(f"{folder}/shared_postings")
    _with_leaders(spark.read.parquet(f"{folder}/shared_postings")).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")

    _leader_pairs(postings, classes, similarity_percent).write.parquet(f"{folder}/leader_pairs")
    compared = _compared(spark.read.parquet(f"{folder}/leader_pairs"), texts, shingle_words, similarity_percent)
    compared.write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")

    links = compared.where("linked").select("a", "b")
    component = connected_components(links)
    _linked_by_differences(compared, component, similarity_percent).write.parquet(f"{folder}/sibling_links")
    links = links.union(spark.read.parquet(f"{folder}/sibling_links"))
    component = connected_components(links)
    _remaining_pairs(postings, classes, compared, component, similarity_percent).write.parquet(f"{folder}/remaining_pairs")
    remaining = _compared(spark.read.parquet(f"{folder}/remaining_pairs"), texts, shingle_words, similarity_percent)
    remaining.where("linked").select("a", "b").write.parquet(f"{folder}/remaining_links")
    component = connected_components(links.union(spark.read.parquet(f"{folder}/remaining_links")))

    members = classes.select("set_a", "set_b", F.col("doc_id").alias("first_id"))
    members = members.join(component.withColumnRenamed("id", "first_id"), "first_id", "left")
    members = members.select("set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    result = sketched.select("doc_id", "n", "set_a", "set_b").join(members, ["set_a", "set_b"], "left")
    group = F.when(F.col("doc_id").isNull(), None).when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", F.col("n").alias("n_shingles"), group.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def _commonness(texts: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each of 2**CELL_BITS cells are, in half powers of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                values, _ = shingle_sets(split_words(part.column("text"), lower=True), width)
                total += np.bincount(_cell(values), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    counts = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.ones(1 << CELL_BITS, np.int64)
    total[counts.column("cell").to_numpy()] = counts.column("n").to_numpy()
    return np.round(2 * np.log2(total)).astype(np.uint8)


def _cell(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _sketches(texts: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: size of its shingle set, a 128-bit fingerprint of the set, its sketch, and the lists it is in."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, first = shingle_sets(split_words(part.column("text"), lower=True), width)
                again, rarity = mix(values), levels[_cell(values)]
                sizes, prints, kept, keys = np.diff(first), [], [], []
                for a, b in zip(first[:-1], first[1:]):
                    own = again[a:b]
                    prints.append((own.sum(dtype=np.uint64), (own * own).sum(dtype=np.uint64)))
                    own = own[np.lexsort((own, rarity[a:b]))]
                    least = np.sort(signed(own[: max(SKETCH, len(own) // 2)]))[:SKETCH]
                    kept.append(least)
                    keys.append(_list_keys(signed(own), least, percent))
                prints = signed(np.array(prints, np.uint64).reshape(-1, 2))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(prints[:, 0].copy()), pa.array(prints[:, 1].copy()), _lists(kept), _lists(keys)],
                    ["doc_id", "n", "set_a", "set_b", "sketch", "keys"],
                )

    return texts.mapInArrow(sketch, "doc_id long, n long, set_a long, set_b long, sketch array<long>, keys array<long>")


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.r_[0, np.cumsum([len(x) for x in arrays])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays)))


def _list_keys(rarest_first: np.ndarray, sketch: np.ndarray, percent: int) -> np.ndarray:
    """The inverted lists that a set is in. Sizes between both kinds are in both, so all similar sizes meet."""
    n, keys = len(rarest_first), []
    if n * percent <= SHORT_SET * 100:
        keys.append(rarest_first[: n - -(-n * percent // 100) + 1] if n else rarest_first)
    if n > SHORT_SET:
        keys.append(signed(mix(sketch[:-1].view(np.uint64)) + sketch[1:].view(np.uint64)))
    return np.concatenate(keys)


def _similar_sizes(a: str, b: str, percent: int) -> Column:
    return F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * percent


def _similar_sketches(a: str, b: str, share: float) -> Column:
    """The union of both sketches has the given share in common."""
    # The plain overlap is never below the one inside the union sketch, and is much cheaper.
    overlap = F.size(F.array_intersect(f"{a}.sketch", f"{b}.sketch"))
    union = F.slice(F.array_sort(F.array_union(f"{a}.sketch", f"{b}.sketch")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect(f"{a}.sketch", f"{b}.sketch"), union))
    return (overlap >= share * F.least(F.size(f"{a}.sketch"), F.size(f"{b}.sketch"))) & (common >= F.size(union) * share)


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Every posting with its list's leader: the member whose own lists are the longest.

    In a group of near copies that is a text close to the one they all come from, which
    most of them are linked with.
    """
    reach = postings.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    postings = postings.join(reach, "doc_id")
    leaders = postings.groupBy("value").agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("o"), "n")).alias("l"))
    leaders = leaders.select("value", (-F.col("l.o")).alias("leader"), F.col("l.n").alias("leader_n"))
    return postings.join(leaders, "value").select("value", "doc_id", "n", "leader", "leader_n")


def _leader_pairs(postings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Each member ``b`` with the leader ``a`` of each of its lists."""
    sizes = F.least("n", "leader_n") * 100 >= F.greatest("n", "leader_n") * (2 * percent - 100)
    pairs = postings.where((F.col("doc_id") != F.col("leader")) & sizes).select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    # Sketches are joined to distinct pairs only: they are far larger than postings.
    sketches = classes.select("doc_id", "sketch")
    pairs = pairs.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id")).join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
    return pairs.where(_similar_sketches("x", "y", LEAST_RELATED)).select("a", "b")


def _compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact comparison of the shingle sets of a and b, for pairs that are linked or not far from it.

    ``missing`` are the shingles that only a has, ``extra`` those that only b has. Two sets
    that are linked have at most twice the allowed distance to any set that one of them is linked with.
    """
    related = 2 * percent - 100

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                left, at = shingle_sets(split_words(part.column("text_a"), lower=True), width)
                right, to = shingle_sets(split_words(part.column("text_b"), lower=True), width)
                rows = []
                for i, (a, b) in enumerate(zip(part.column("a").to_pylist(), part.column("b").to_pylist())):
                    x, y = left[at[i] : at[i + 1]], right[to[i] : to[i + 1]]
                    missing, extra = np.setdiff1d(x, y, assume_unique=True), np.setdiff1d(y, x, assume_unique=True)
                    both = len(x) - len(missing)
                    union = len(x) + len(extra)
                    if 100 * both >= related * union:
                        rows.append((a, b, 100 * both >= percent * union, len(x), signed(missing), signed(extra)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows), _COMPARED)], ["a", "b", "linked", "n_a", "missing", "extra"]
                    )

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if pairs.count() <= FEW_PAIRS:  # then no text has to move that is not compared
        ids = F.broadcast(ids)
    needed = texts.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    joined = pairs.join(needed.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        needed.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, linked boolean, n_a long, missing array<long>, extra array<long>")


_COMPARED = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]


def _labelled(rows: DataFrame, component: DataFrame, key: str) -> DataFrame:
    return rows.join(component.withColumnRenamed("id", key), key, "left").withColumn("component", F.coalesce("component", key))


def _linked_by_differences(compared: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Links between members of one leader that are in different components.

    Members of the leader's largest component are only compared with those outside it.
    """
    members = _labelled(compared.drop("linked"), component, "b")
    sizes = members.groupBy("a", "component").agg(F.count("*").alias("size"))
    core = sizes.groupBy("a").agg(F.max_by("component", F.struct("size", "component")).alias("core"), F.count("*").alias("parts")).where("parts > 1")
    members = members.join(core.select("a", "core"), "a")
    both = (
        F.col("x.n_a")
        - F.size("x.missing")
        - F.size("y.missing")
        + F.size(F.array_intersect("x.missing", "y.missing"))
        + F.size(F.array_intersect("x.extra", "y.extra"))
    )
    total = 2 * F.col("x.n_a") - F.size("x.missing") - F.size("y.missing") + F.size("x.extra") + F.size("y.extra")
    condition = (
        (F.col("x.a") == F.col("y.a"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.core")) | (F.col("x.b") < F.col("y.b")))
        & (100 * both >= percent * (total - both))
    )
    outside = members.where("component <> core")
    return outside.alias("x").join(members.alias("y"), condition).select(F.col("x.b").alias("a"), F.col("y.b").alias("b")).distinct()


def _remaining_pairs(postings: DataFrame, classes: DataFrame, compared: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that share a list and that its leader does not settle.

    A member linked with the leader can only link with members that are related to the
    leader, and those were compared by their differences. What remains are pairs of members
    that are both not linked with the leader and have no other leader in common.
    """
    known = compared.select(F.col("b").alias("doc_id"), F.col("a").alias("leader"))
    leaders = known.groupBy("doc_id").agg(F.collect_set("leader").alias("leaders"))
    settled = compared.where("linked").select(F.col("a").alias("leader"), F.col("b").alias("doc_id"))
    members = postings.where("doc_id <> leader").join(settled, ["leader", "doc_id"], "left_anti")
    members = _labelled(members, component, "doc_id")
    open_lists = members.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")).where("low < high")
    open_lists = open_lists.select("value", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    members = members.join(open_lists, "value").join(classes.select("doc_id", "sketch"), "doc_id").join(leaders, "doc_id", "left")
    members = members.withColumn("leaders", F.coalesce("leaders", F.array().cast("array<long>")))
    condition = (
        (F.col("m.value") == F.col("l.value"))
        & (F.col("m.block") == F.col("l.block"))
        & (F.col("m.doc_id") < F.col("l.doc_id"))
        & (F.col("m.component") != F.col("l.component"))
        & _similar_sizes("m", "l", percent)
        & ~F.arrays_overlap("m.leaders", "l.leaders")
        & _similar_sketches("m", "l", LEAST_ESTIMATE)
    )
    # Long lists are split: each member goes to one block, and meets the whole list there.
    one = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    every = members.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return one.alias("m").join(every.alias("l"), condition).select(F.col("m.doc_id").alias("a"), F.col("l.doc_id").alias("b")).distinct()
