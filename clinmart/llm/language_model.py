"""A hashed maximum-entropy language model with a class-factored softmax.

Frequent words are divided into groups of ``GROUP_SIZE``; all other words fall into a few
classes by their form. A token's probability is that of its class given the context, times
that of the word in its class. Both softmaxes are log-linear in features of the context: the
last word, the last two together (hashed), and the words two and three back with the ones in between
skipped. A word outside the groups has its smoothed share of its class's training tokens.

The numbers of groups and of rows for hashed pairs grow without limit with the number of distinct training words,
but far slower (:class:`_Sizes`): the weights, which every task holds, take 10 MB for a million words and some 250 MB for a billion.

Word counts cover all training documents. The weights are trained in ``TURNS`` turns. In each, every task
takes gradient steps on its share of the training documents, and the changes of all tasks are averaged,
weighted by their tokens. Scoring needs the counts of rare words, which no task could hold
together: documents and counts meet in a join, and only words with over a millionth of
all tokens, a million at most, are sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.llm.words import Words, slices, split_words
from clinmart.session import new_work_dir

GROUP_SIZE, FORMS = 32, 6
TURNS, BATCH, STEP = 2, 1 << 14, 0.5
SMOOTHING = 0.1
_END = np.uint64(1)
_LN10 = np.log(10)


@dataclass(frozen=True)
class _Sizes:
    """How many groups of frequent words and hashed pairs the model has, and what follows from that."""

    groups: int
    pairs: int

    @staticmethod
    def of(distinct: int) -> _Sizes:
        """Sizes for a number of distinct training words."""
        return _Sizes(math.ceil(6 * max(distinct, 1) ** 0.125), math.ceil(16 * max(distinct, 1) ** 0.5))

    @property
    def head(self) -> int:
        """Words in groups; their symbols come first, then those of the forms, then that of a text's start."""
        return self.groups * GROUP_SIZE

    @property
    def symbols(self) -> int:
        return self.head + FORMS + 1

    @property
    def classes(self) -> int:
        return self.groups + FORMS

    @property
    def class_rows(self) -> int:
        return 3 * self.symbols + self.pairs + 1

    @property
    def width(self) -> int:
        """Columns of the table of weights, which serves classes and the words of a group."""
        return max(self.classes, GROUP_SIZE)

    def kinds(self, symbols: np.ndarray) -> np.ndarray:
        """Class of each symbol."""
        return np.where(symbols < self.head, symbols // GROUP_SIZE, symbols - self.head + self.groups)


@dataclass
class _Counts:
    """Totals of the training tokens, and the frequent words with their counts and symbols."""

    sizes: _Sizes
    tokens: int
    distinct: int
    form_tokens: np.ndarray
    form_distinct: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def look_up(self, hashes: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count (-1 where it isn't among the frequent words) and symbol."""
        if not len(self.words):
            return np.full(len(hashes), -1), self.sizes.head + forms
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hit = self.words[at] == hashes
        symbol = np.where(hit, self.symbols[at], -1)
        return np.where(hit, self.counts[at], -1), np.where(symbol >= 0, symbol, self.sizes.head + forms)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text, learnt from the rows where ``training`` holds.

    Reads ``doc_id`` and ``text`` and ignores other columns (``training`` may use any). A-Z count as a-z. Tokens
    are the words and one end. Returns one row per input row: ``doc_id``, ``trained`` (was it a training row), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (by smoothed word shares alone) and
    ``score`` (by the model). Null and empty texts are one end. Null ids and repeated rows are scored like
    others. Without training rows every word is unknown. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language_model")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("trained"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    learnt = texts.where("trained")
    learnt.select("text").mapInArrow(_count_words, "word long, form int, n long").groupBy("word").agg(F.min("form").alias("form"), F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    table = spark.read.parquet(f"{folder}/counts")
    counts = _frequent(table)
    shared = spark.sparkContext.broadcast(counts)
    weights = _Weights.start(counts)
    for turn in range(TURNS):
        own = learnt.where(F.pmod(F.xxhash64("key"), F.lit(TURNS)) == turn).select("text")
        weights = weights.moved(own.mapInArrow(_trainer(shared, spark.sparkContext.broadcast(weights)), "place int, tokens long, x array<float>"))
    scored = texts.mapInArrow(_scorer(shared, spark.sparkContext.broadcast(weights)), _SCORED)
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    rare = scored.select("key", F.explode("rare").alias("r")).select("key", "r.*").join(table.select("word", F.col("n").alias("count")), "word", "left")
    # Each row also adds a marker, so a row that is repeated in the input is not counted twice.
    rare = rare.unionByName(scored.select("key", F.lit(1).alias("copy")), True)
    count = F.coalesce("count", F.lit(0)) + SMOOTHING
    form = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), "form")
    per_form = counts.form_tokens + SMOOTHING * (counts.form_distinct + 1)
    sums = rare.groupBy("key").agg(
        F.sum("copy").alias("copies"),
        F.sum(F.when(F.col("count") > 0, F.col("n"))).alias("known"),
        F.sum(F.col("n") * F.log10(count / (counts.tokens + SMOOTHING * (counts.distinct + 1)))).alias("base"),
        F.sum(F.col("n") * F.log10(count / form(per_form))).alias("model"),
    )
    part = lambda name: F.coalesce(F.col(name) / F.col("copies"), F.lit(0.0))
    return scored.join(sums, "key").select(
        "doc_id",
        "trained",
        "n_tokens",
        (F.col("n_known") + part("known").cast("long")).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + part("base")).alias("base_score"),
        (F.col("score") + part("model")).alias("score"),
    )


_SCORED = "doc_id long, key long, trained boolean, n_tokens long, n_known long, base_score double, score double, rare array<struct<word:long,form:int,n:int>>"


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and forms of all tokens, and where each text's begin; every text ends with an end token."""
    words = split_words(part.column("text"), lower=True)
    first = words.first + np.arange(len(words.first))
    hashes, forms = np.full(first[-1], _END), np.zeros(first[-1], np.int64)
    at = np.arange(len(words.hashes)) + words.owner()
    hashes[at], forms[at] = words.hashes, _forms(words)
    return hashes, forms, first


def _forms(words: Words) -> np.ndarray:
    """0 to 5: ends with a letter or digit, with a stop or comma, or with another mark; with or without bytes beyond ASCII."""
    last = words.data[words.end - 1]
    plain = (last >= 128) | ((last >= 97) & (last <= 122)) | ((last >= 48) & (last <= 57))
    ending = np.where(plain, 0, np.where((last == 44) | (last == 46), 1, 2))
    beyond = np.r_[0, np.cumsum(words.data >= 128)]
    return ending + 3 * (beyond[words.end] > beyond[words.begin])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, ...]:
        words, forms, n = (np.concatenate(x) for x in zip(*held))
        own, at, of = np.unique(words, return_index=True, return_inverse=True)
        return own, forms[at], np.bincount(of, n, len(own)).astype(np.int64)

    def rows() -> pa.RecordBatch:
        words, forms, n = merged()
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(forms.astype(np.int32)), pa.array(n)], ["word", "form", "n"])

    for batch in batches:
        for part in slices(batch):
            hashes, forms, _ = _tokens(part)
            own, at, n = np.unique(hashes, return_index=True, return_counts=True)
            held.append((own, forms[at], n))
            if len(held) >= 8:
                held = [merged()]
                if len(held[0][0]) > 2_000_000:
                    yield rows()
                    held = []
    if held:
        yield rows()


def _frequent(table: DataFrame) -> _Counts:
    forms = table.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    tokens, distinct = np.zeros(FORMS, np.int64), np.zeros(FORMS, np.int64)
    for r in forms:
        tokens[r.form], distinct[r.form] = r.n, r.distinct
    total = int(tokens.sum())
    # A word with over a 2**20th of all tokens: there are 2**20 such words at most.
    top = table.where(F.col("n") > total >> 20).toArrow()
    words, n, form = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy(), top.column("form").to_numpy()
    symbols, sizes = np.full(len(words), -1), _Sizes.of(int(distinct.sum()))
    head = np.lexsort((words, -n))[: sizes.head]
    symbols[head] = np.arange(len(head))
    by_form = [np.bincount(form[head], x, FORMS).astype(np.int64) for x in (n[head], np.ones(len(head)))]
    order = np.argsort(words)
    return _Counts(sizes, total, int(distinct.sum()), tokens - by_form[0], distinct - by_form[1], words[order], n[order], symbols[order])


def _contexts(sizes: _Sizes, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of the class weights that are on for each token."""
    start = np.repeat(first[:-1], np.diff(first))
    place = np.arange(len(symbols)) - start
    back = [np.where(place >= k, np.roll(symbols, k), sizes.symbols - 1) for k in (1, 2, 3)]
    pair = (back[0] * 40503 + back[1] * 2654435 + 7) % 2147483647 % sizes.pairs
    return np.stack([back[0], sizes.symbols + back[1], 2 * sizes.symbols + back[2], 3 * sizes.symbols + pair])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class _Weights:
    """One table for both softmaxes: class rows first, then a row for each group and last word. The bias rows come last."""

    sizes: _Sizes
    rows: np.ndarray

    @staticmethod
    def start(counts: _Counts) -> _Weights:
        """Context-free weights that give every class and word its share of the training tokens."""
        sizes = counts.sizes
        rows = np.zeros((sizes.class_rows + sizes.groups * (sizes.symbols + 1), sizes.width), np.float32)
        head = np.zeros(sizes.head)
        used = counts.symbols >= 0
        head[counts.symbols[used]] = counts.counts[used]
        groups = head.reshape(sizes.groups, GROUP_SIZE)
        rows[sizes.class_rows - 1, : sizes.classes] = np.log(np.r_[groups.sum(axis=1), counts.form_tokens] + 1)
        rows[sizes.class_rows + sizes.groups * sizes.symbols :, :GROUP_SIZE] = np.log(groups + SMOOTHING)
        return _Weights(sizes, rows)

    def classes(self, on: np.ndarray) -> np.ndarray:
        rows = self.rows[on].sum(axis=0) + self.rows[self.sizes.class_rows - 1]
        return _softmax(rows[:, : self.sizes.classes])

    def word_rows(self, group: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.sizes.class_rows + group * self.sizes.symbols + last

    def words(self, group: np.ndarray, last: np.ndarray) -> np.ndarray:
        bias = self.sizes.class_rows + self.sizes.groups * self.sizes.symbols + group
        return _softmax(self.rows[self.word_rows(group, last), :GROUP_SIZE] + self.rows[bias, :GROUP_SIZE])

    def moved(self, changes: DataFrame) -> _Weights:
        """Average the tasks' changes of each row, weighted by the tokens that they come from."""
        sums = [F.coalesce(F.sum(F.get("x", F.lit(i)) * F.col("tokens")) / F.sum("tokens"), F.lit(0.0)).cast("float").alias(f"x{i}") for i in range(self.sizes.width)]
        table = changes.groupBy("place").agg(*sums).toArrow()
        rows = self.rows.copy()
        if len(table):
            rows[table.column("place").to_numpy()] += np.column_stack([table.column(f"x{i}").to_numpy() for i in range(self.sizes.width)])
        return _Weights(self.sizes, rows)


def _scatter(target: np.ndarray, squares: np.ndarray, seen: np.ndarray, at: np.ndarray, slope: np.ndarray) -> None:
    """Add the slopes to their rows with a step size that falls with the squares so far, and count the rows' tokens."""
    order = np.argsort(at, kind="stable")
    own, begin = np.unique(at[order], return_index=True)
    total = np.add.reduceat(slope[order], begin, axis=0)
    seen[own] += np.diff(np.r_[begin, len(at)])
    squares[own] += (total**2).mean(axis=1)
    target[own, : total.shape[1]] += STEP * total / np.sqrt(squares[own] + 1)[:, None]


def _trainer(shared, start):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, before = shared.value, start.value.rows
        sizes = counts.sizes
        model = _Weights(sizes, before.copy())
        squares = np.zeros(len(before), np.float32)
        seen = np.zeros(len(before), np.int64)
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                hashes, forms, first = _tokens(part)
                _, symbols = counts.look_up(hashes, forms)
                contexts = _contexts(counts.sizes, symbols, first)
                for at in range(0, len(symbols), BATCH):
                    on, own = contexts[:, at : at + BATCH], symbols[at : at + BATCH]
                    kind = counts.sizes.kinds(own)
                    slope = -model.classes(on)
                    slope[np.arange(len(own)), kind] += 1
                    for rows in on:
                        _scatter(model.rows, squares, seen, rows, slope)
                    inside = np.flatnonzero(kind < counts.sizes.groups)
                    group, last = kind[inside], on[0, inside]
                    slope = -model.words(group, last)
                    slope[np.arange(len(inside)), own[inside] % GROUP_SIZE] += 1
                    if len(inside):
                        _scatter(model.rows, squares, seen, model.word_rows(group, last), slope)
        used = np.flatnonzero(seen)
        split = np.searchsorted(used, sizes.class_rows)
        # Rows for words within a group are narrower.
        for places, width in ((used[:split], sizes.classes), (used[split:], GROUP_SIZE)):
            for at in range(0, len(places), 4096):
                own = places[at : at + 4096]
                change = model.rows[own, :width] - before[own, :width]
                values = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * width), pa.array(change.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(seen[own]), values], ["place", "tokens", "x"])

    return train


def _scorer(shared, trained):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, model = shared.value, trained.value
        per_form = np.log(counts.form_tokens + SMOOTHING * (counts.form_distinct + 1))
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                hashes, forms, first = _tokens(part)
                seen, symbols = counts.look_up(hashes, forms)
                contexts = _contexts(counts.sizes, symbols, first)
                value = np.zeros(len(symbols))
                for at in range(0, len(symbols), BATCH):
                    on, own = contexts[:, at : at + BATCH], symbols[at : at + BATCH]
                    kind = counts.sizes.kinds(own)
                    chance = model.classes(on)[np.arange(len(own)), kind].astype(float)
                    inside = np.flatnonzero(kind < counts.sizes.groups)
                    chance[inside] *= model.words(kind[inside], on[0, inside])[np.arange(len(inside)), own[inside] % GROUP_SIZE]
                    value[at : at + BATCH] = np.log(np.maximum(chance, 1e-300))
                frequent = seen >= 0
                tail = frequent & (symbols >= counts.sizes.head)
                value[tail] += np.log(seen[tail] + SMOOTHING) - per_form[forms[tail]]
                base = np.where(frequent, np.log(np.maximum(seen, 0) + SMOOTHING) - np.log(counts.tokens + SMOOTHING * (counts.distinct + 1)), 0)
                columns = [np.add.reduceat(x, first[:-1]) if len(part) else np.zeros(0) for x in (frequent & (seen > 0), base / _LN10, value / _LN10)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in ("doc_id", "key", "trained")),
                        pa.array(np.diff(first).astype(np.int64)),
                        pa.array(columns[0].astype(np.int64)),
                        pa.array(columns[1]),
                        pa.array(columns[2]),
                        _rare(hashes, forms, np.flatnonzero(~frequent), first),
                    ],
                    ["doc_id", "key", "trained", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    return score


def _rare(hashes: np.ndarray, forms: np.ndarray, at: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """For each text its rare words with their numbers."""
    texts = len(first) - 1
    owner, words, form = np.searchsorted(first, at, "right") - 1, hashes[at], forms[at]
    order = np.lexsort((words, owner))
    owner, words, form = owner[order], words[order], form[order]
    begin = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (words[1:] != words[:-1])]) if len(at) else np.zeros(0, np.int64)
    n = np.diff(np.r_[begin, len(owner)]).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(words[begin].view(np.int64)), pa.array(form[begin].astype(np.int32)), pa.array(n)], ["word", "form", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[begin], np.arange(texts + 1)).astype(np.int32)), values)
