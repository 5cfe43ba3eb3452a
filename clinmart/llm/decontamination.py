"""Finding documents that hold benchmark items, also reworded ones, by latent semantics.

1. Documents are cut into overlapping passages of ``PASSAGE`` words. Passages are weighted
   by TF-IDF over the benchmark's own vocabulary without its very common words; other words
   can't make a passage similar to an item. Passage counts cover all documents.
2. A randomised singular value decomposition of the passage matrix A gives the latent space:
   every task multiplies its passages with the same random directions and sends back only
   A'(A R), which has one row per vocabulary word. Its orthonormal basis spans the space.
3. Items and passages with a high cosine in that space are candidates, and so are those that
   share a run of ``RUN`` words: the space is too small to place every short item well.
4. Each candidate is checked on its words: the longest common subsequence must cover
   most of the item, or, where the cosine is high, much of it and also the item's answer, which
   is its last sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.llm.words import Words, mix, slices, split_words

STEP = 16
PASSAGE = 2 * STEP
#: Dimensions of the latent space: so many, and one more for every so many items.
RANK, ITEMS_PER_RANK = 96, 50
#: Where a fifth of an item's words is replaced, a run of three is left in items of six words or more.
RUN = 3
COMMON_SHARE = 0.02
LEAST_KNOWN = 8
LEAST_COSINE = 0.45
#: Shares of an item's words, in order, that prove a copy: alone, or together with its answer.
COPIED, REWORDED, ANSWERED = 0.8, 0.55, 0.8
#: Items that are searched at once; more take further passes.
ITEMS_AT_ONCE = 20_000


@dataclass
class _Items:
    """Some benchmark items with their words, and the vocabulary they share."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    basis: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary's position of each word, -1 for others."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, copied or reworded.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``, and ignores other
    columns. Returns ``doc_id``, ``item_id``, ``cosine``, ``word`` (where the best passage begins), ``common`` (share of
    the item's words found in order) and ``answered`` (the same for its answer). Items and documents
    without words match nothing. Null ids are allowed in documents; items without id are
    left out. Repeated documents repeat their pairs; repeated items are searched once. Empty tables
    give an empty table.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    found = None
    stream = rows.distinct().orderBy("item_id", "text").toLocalIterator()
    while block := list(islice(stream, ITEMS_AT_ONCE)):
        items = _items(block)
        if len(items.vocabulary):
            part = _search(texts, _with_basis(texts, _with_weights(texts, items)))
            found = part if found is None else found.union(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], _PAIRS)


_PAIRS = "doc_id long, item_id long, cosine double, word long, common double, answered double"


def _items(rows: list) -> _Items:
    words = split_words(pa.array([r.text for r in rows], pa.string()), lower=True)
    own = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    answers = []
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        stops = np.flatnonzero(np.isin(words.data[words.end[a:b] - 1], list(b".?!"))) + 1
        begins = [0, *stops[stops < b - a]]
        # The last sentence, or more than one where it is shorter than four words.
        answers.append(own[i][max([x for x in begins if b - a - x >= 4], default=0) :])
    keep = [i for i, x in enumerate(own) if len(x)]
    return _Items([rows[i].item_id for i in keep], [own[i] for i in keep], [answers[i] for i in keep], np.unique(words.hashes))


def _block_counts(words: np.ndarray) -> np.ndarray:
    """Number of blocks of ``STEP`` words for texts of so many words; a text has two at least, or none."""
    return np.where(words > 0, np.maximum(-(-words // STEP), 2), 0)


@dataclass
class _Blocks:
    """Texts cut into blocks of ``STEP`` words. A passage is a block with the next one of its text."""

    #: Vocabulary position of each word, one block a row; the vocabulary's size stands for other words and padding.
    columns: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    #: Blocks that end a text: no passage begins there.
    last: np.ndarray

    def passage_at(self, words: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The passage that holds each word, given the words' texts."""
        start = np.searchsorted(self.text, text)
        block = start + (words - self.begin[start]) // STEP
        return block - self.last[block]

    def passages(self, table: np.ndarray) -> np.ndarray:
        """For each block's passage, the sum of the table's rows for its words."""
        table = np.vstack([table, np.zeros((1, table.shape[1]), table.dtype)])
        own = table[self.columns[:, 0]]
        for k in range(1, STEP):
            own += table[self.columns[:, k]]
        own[:-1] += own[1:].copy()
        own[self.last] = 0
        return own


def _blocks(at: np.ndarray, first: np.ndarray, size: int) -> _Blocks:
    """Blocks of texts whose words have the vocabulary positions ``at``, or -1."""
    counts = np.diff(first)
    many = _block_counts(counts)
    start = np.cumsum(many) - many
    columns = np.full(int(many.sum()) * STEP, size, np.int64)
    columns[np.arange(len(at)) + np.repeat(start * STEP - first[:-1], counts)] = np.where(at < 0, size, at)
    text = np.repeat(np.arange(len(counts)), many)
    place = np.arange(len(text)) - start[text]
    return _Blocks(columns.reshape(-1, STEP), text, first[text] + STEP * place, place == many[text] - 1)


def _with_weights(texts: DataFrame, items: _Items) -> _Items:
    """Inverse document frequencies over all passages; very common words weigh nothing, unless an item has few others."""
    size = len(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), lower=True)
                at = items.columns(words.hashes)
                total[:size] += np.bincount(at[at >= 0], minlength=size)
                blocks = _block_counts(words.counts())
                total[size] += blocks.sum() - np.count_nonzero(blocks)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total)], ["column", "n"])

    counts = texts.select("text").mapInArrow(count, "column long, n long").groupBy("column").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size + 1, np.int64)
    total[counts.column("column").to_numpy()] = counts.column("n").to_numpy()
    share = total[:size] * (PASSAGE / STEP) / max(total[size], 1)
    items.weights = np.where(share < COMMON_SHARE, np.log(1 + 1 / np.maximum(share, 1e-9)), 0).astype(np.float32)
    for own in items.words:
        at = np.unique(items.columns(own))
        rare = at[np.argsort(share[at], kind="stable")[:LEAST_KNOWN]]
        items.weights[rare] = np.log(1 + 1 / np.maximum(share[rare], 1e-9))
    return items


def _with_basis(texts: DataFrame, items: _Items) -> _Items:
    """One step of randomised subspace iteration over the passages of all documents."""
    size = len(items.vocabulary)
    rank = min(RANK + len(items.ids) // ITEMS_PER_RANK, size)
    random = np.random.default_rng(11).standard_normal((size, rank)).astype(np.float32) * items.weights[:, None]
    weighty = np.r_[items.weights > 0, False]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, size), np.float32)
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), lower=True)
                blocks = _blocks(items.columns(words.hashes), words.first, size)
                passages = blocks.passages(random)
                around = passages.copy()  # both passages that a block lies in
                around[1:] += passages[:-1]
                columns = blocks.columns.ravel()
                place = np.flatnonzero(weighty[columns])
                place = place[np.argsort(columns[place], kind="stable")]
                used, begin = np.unique(columns[place], return_index=True)
                if len(used):
                    for own, direction in zip(total, np.ascontiguousarray(around.T)):
                        own[used] += np.add.reduceat(direction[place // STEP], begin)
        total = total.T * items.weights[:, None]
        used = np.flatnonzero(np.abs(total).sum(axis=1))
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * rank), pa.array(total[used].ravel().astype(float)))
        yield pa.RecordBatch.from_arrays([pa.array(used), values], ["column", "x"])

    sums = [F.sum(F.get("x", F.lit(i))).alias(f"x{i}") for i in range(rank)]
    result = texts.select("text").mapInArrow(multiply, "column long, x array<double>").groupBy("column").agg(*sums).toArrow()
    product = np.zeros((size, rank))
    if len(result):
        product[result.column("column").to_numpy()] = np.column_stack([result.column(f"x{i}").to_numpy() for i in range(rank)])
    basis, _ = np.linalg.qr(product + 1e-9 * random)
    items.basis = (basis * items.weights[:, None]).astype(np.float32)
    return items


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _reach(items: _Items, item: int, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Share of an item's words that occur at all between low and high: their common subsequence can't be longer."""
    own = items.columns(items.words[item])
    found = np.zeros(len(low))
    bits = np.zeros(len(items.vocabulary) + 1, np.uint64)
    width = PASSAGE + 2 * len(own)
    rows = max(1, (1 << 20) // width)
    for i in range(0, len(low), rows):
        word = low[i : i + rows, None] + np.arange(width)
        span = np.where(word < high[i : i + rows, None], at[np.minimum(word, len(at) - 1)], -1)
        for k in range(0, len(own), 64):
            part = own[k : k + 64]
            np.bitwise_or.at(bits, part, np.uint64(1) << np.arange(len(part), dtype=np.uint64))
            found[i : i + rows] += np.bitwise_count(np.bitwise_or.reduce(bits[span], axis=1))
            bits[part] = 0
    return found / len(own)


def _item_runs(items: _Items, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``RUN`` words inside one item, and where it begins among all items' words."""
    words = np.concatenate(items.words)
    at = np.concatenate([np.arange(a, max(a, b - RUN + 1)) for a, b in zip(starts[:-1], starts[1:])]).astype(np.int64)
    run = np.zeros(len(at), np.uint64)
    for k in range(RUN):
        run = mix(run + words[at + k])
    return run, at


def _search(texts: DataFrame, items: _Items) -> DataFrame:
    size = len(items.vocabulary)
    starts = np.r_[0, np.cumsum([len(x) for x in items.words])]
    blocks = _blocks(items.columns(np.concatenate(items.words)), starts, size)
    targets, of_item = _unit(blocks.passages(items.basis))[~blocks.last], blocks.text[~blocks.last]
    lengths = np.diff(starts)
    run, run_at = _item_runs(items, starts)
    place = blocks.passage_at(run_at, np.searchsorted(starts, run_at, "right") - 1)
    run, run_target = np.unique(np.stack([run, (np.cumsum(~blocks.last) - 1)[place].astype(np.uint64)]), axis=1)
    run_target = run_target.astype(np.int64)

    def shared_runs(words: Words, blocks: _Blocks, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and targets that share a run of words, ordered by passage."""
        known = np.flatnonzero((at[: 1 - RUN] >= 0) & (at[RUN - 1 :] >= 0)) if len(at) >= RUN else np.zeros(0, np.int64)
        own = np.zeros(len(known), np.uint64)
        for k in range(RUN):
            own = mix(own + words.hashes[known + k])
        low, high = np.searchsorted(run, own, "left"), np.searchsorted(run, own, "right")
        text = np.searchsorted(words.first, known, "right") - 1
        many = np.where(known + RUN <= words.first[text + 1], high - low, 0)
        target = run_target[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
        return np.repeat(blocks.passage_at(known, text), many), target

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), lower=True)
                at = items.columns(words.hashes)
                blocks = _blocks(at, words.first, size)
                passages = _unit(blocks.passages(items.basis))
                run_passage, same_run = shared_runs(words, blocks, at)
                some = passages.any(axis=1)
                some[run_passage] = True
                used = np.flatnonzero(some)
                best: dict[tuple[int, int], tuple] = {}
                for i in range(0, len(used), 4096):
                    own = used[i : i + 4096]
                    cosine = passages[own] @ targets.T
                    candidate = cosine >= LEAST_COSINE
                    a, b = np.searchsorted(run_passage, [own[0], own[-1] + 1])
                    candidate[np.searchsorted(own, run_passage[a:b]), same_run[a:b]] = True
                    near, target = np.nonzero(candidate)
                    text, item, begin = blocks.text[own[near]], of_item[target], blocks.begin[own[near]]
                    low = np.maximum(words.first[text], begin - lengths[item])
                    high = np.minimum(words.first[text + 1], begin + PASSAGE + lengths[item])
                    # Common words alone can make up half of an item, so without a near meaning only a close copy counts.
                    least = np.where(cosine[near, target] >= LEAST_COSINE, REWORDED, COPIED)
                    possible = np.zeros(len(near), bool)
                    order = np.argsort(item, kind="stable")
                    for same in np.split(order, np.flatnonzero(np.diff(item[order])) + 1):
                        if len(same):
                            possible[same] = _reach(items, item[same[0]], at, low[same], high[same]) >= least[same]
                    for c in np.flatnonzero(possible).tolist():
                        pair = int(text[c]), int(item[c])
                        if best.get(pair, (0,))[0] < COPIED:
                            span = words.hashes[low[c] : high[c]]
                            common = common_share(items.words[pair[1]], span)
                            if common >= COPIED == least[c]:
                                common = close_share(items.words[pair[1]], span)
                            if common < least[c]:
                                continue
                            answered = common_share(items.answers[pair[1]], span)
                            place = int(begin[c] - words.first[pair[0]])
                            best[pair] = max(best.get(pair, (0,)), (common, answered, float(cosine[near[c], target[c]]), place))
                proven = [(k, v) for k, v in best.items() if v[0] >= COPIED or (v[0] >= REWORDED and v[1] >= ANSWERED)]
                if proven:
                    ids = part.column("doc_id").to_pylist()
                    columns = zip(*[(ids[text], items.ids[item], v[2], v[3], v[0], v[1]) for (text, item), v in proven])
                    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "cosine", "word", "common", "answered"])

    return texts.mapInArrow(search, _PAIRS)


def common_share(item: np.ndarray, text: np.ndarray) -> float:
    """Length of the longest common subsequence as a share of the item, one bit per item word."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if hit := masks.get(word):
            both = row & hit
            row = ((row + both) | (row - both)) & full
    return (len(item) - row.bit_count()) / len(item) if len(item) else 0.0


def close_share(item: np.ndarray, text: np.ndarray) -> float:
    """The highest common share of the item with a stretch of the text that is hardly longer than the item."""
    width = len(item) * 5 // 4
    end = max(0, len(text) - width)
    return max(common_share(item, text[i : i + width]) for i in (*range(0, end, max(1, len(item) // 8)), end))
