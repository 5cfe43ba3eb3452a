"""Writing token sequences in a random but reproducible training order.

Documents are turned into token ids, joined end to end inside each input partition and cut
into sequences of equal length. A keyed Feistel network permutes the numbers 0 to n - 1:
it works on the next even number of bits, and results of n or more are sent through it again
until they fall below n. So every sequence gets its slot from its number and the key alone, without
a sort. Each range of slots goes to one task, which writes it as a shard file in which every
sequence takes the same number of bytes: slot s lies in file s // per_shard at
(s % per_shard) * stride, so a reader can start anywhere and go on after a stop.
"""

from __future__ import annotations

import base64
import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmart.llm.words import slices
from clinmart.session import new_work_dir

ROUNDS = 6
#: How byte-level BPE vocabularies of this kind split a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A permutation of 0 to ``count`` - 1, chosen by ``key``, applied to each number."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 2**63, ROUNDS, dtype=np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = left << np.uint64(half) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def write_training_order(docs: DataFrame, ranks: str, folder: str | None = None, length: int = 2048, per_shard: int = 4096, key: int = 1) -> DataFrame:
    """Write all documents as shards of ``length``-token sequences in permuted order.

    Reads ``doc_id`` and ``text`` and ignores other columns. ``ranks`` is the path of a byte-level BPE vocabulary of
    less than 65,536 ids: lines of a token in base64 and its id. The next free id ends texts. ``folder`` is a new folder
    that all executors share, by default one below the session's shared folder. Each text is followed by one end token,
    which also fills up the last sequence of a partition. Null and empty texts are left out, and very long ones take as many
    sequences as they need. Ids are little-endian 16-bit numbers. All files are complete when the function returns; a
    lost task writes the same file again. Returns one row per sequence: ``slot``, ``file``, ``offset``, ``first_doc_id``
    (the document of its first token), ``n_tokens`` (without filling) and ``crc32`` of its bytes. An empty table gives
    an empty table and no file.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "training_order")
    folder = folder or f"{work}/shards"
    spark.sparkContext.addFile(ranks)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text <> ''")
    sequences = _sequences(texts, posixpath.basename(ranks), length)
    sequences.write.option("compression", "zstd").parquet(f"{work}/sequences")
    sequences = spark.read.parquet(f"{work}/sequences")

    counts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    offsets = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    total = sequences.count()
    shards = max(1, -(-total // per_shard))

    packing = _Packing(sequences)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permute(batch.column("number").to_numpy(), total, key)
            packed = pa.array([packing.pack(x.as_buffer()) for x in batch.column("tokens")], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slots), *(batch.column(c) for c in _KEPT[:2]), packed], ["slot", *_KEPT])

    numbered = sequences.join(F.broadcast(offsets), "part").select((F.col("before") + F.col("place")).alias("number"), *_KEPT)
    placed = numbered.mapInArrow(place, "slot long, first_doc_id long, n_tokens int, tokens binary")
    placed = placed.repartitionById(shards, F.expr(f"int(slot div {per_shard})")).sortWithinPartitions("slot")
    placed.mapInArrow(_writer(folder, per_shard, 2 * length, packing), _LISTING).write.parquet(f"{work}/listing")
    return spark.read.schema(_LISTING).parquet(f"{work}/listing")


_LISTING = "slot long, file string, offset long, first_doc_id long, n_tokens int, crc32 long"
_KEPT = ("first_doc_id", "n_tokens", "tokens")


def read_vocabulary(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of tokens and ids. It has no special tokens: all text is ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(posixpath.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def _sequences(texts: DataFrame, ranks: str, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = read_vocabulary(SparkFiles.get(ranks))
        end = coder.n_vocab
        part, place = TaskContext.get().partitionId(), 0
        ids, owners = np.zeros(0, np.uint16), np.zeros(0, np.int64)

        def rows(ids: np.ndarray, owners: np.ndarray, place: int, known: int) -> pa.RecordBatch:
            n = len(ids) // length
            tokens = [ids[i * length : (i + 1) * length].astype("<u2").tobytes() for i in range(n)]
            sizes = np.clip(known - np.arange(n) * length, 0, length).astype(np.int32)
            first = pa.array(owners[::length][:n], mask=owners[::length][:n] == _NO_ID)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part, np.int32)), pa.array(np.arange(place, place + n)), first, pa.array(sizes), pa.array(tokens, pa.binary())],
                ["part", "place", *_KEPT],
            )

        for batch in batches:
            for piece in slices(batch, limit=1 << 20):
                coded = [np.append(coder.encode_to_numpy(text), end).astype(np.uint16) for text in piece.column("text").to_pylist()]
                own = piece.column("doc_id").fill_null(_NO_ID).to_numpy()
                ids = np.concatenate([ids, *coded])
                owners = np.r_[owners, np.repeat(own, [len(x) for x in coded])]
                full = len(ids) // length * length
                if full:
                    yield rows(ids[:full], owners[:full], place, full)
                    place += full // length
                    ids, owners = ids[full:], owners[full:]
        if len(ids):
            fill = length - len(ids)
            yield rows(np.r_[ids, np.full(fill, end, np.uint16)], np.r_[owners, np.full(fill, _NO_ID)], place, len(ids))

    return texts.mapInArrow(cut, "part int, place long, first_doc_id long, n_tokens int, tokens binary")


_NO_ID = np.iinfo(np.int64).min


class _Packing:
    """Makes sequences smaller for the shuffle, which else takes more room than the texts.

    Ids are replaced by their place in the order of frequency. Then most high bytes are zero, and
    zstd packs them well once they stand together.
    """

    def __init__(self, sequences: DataFrame):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 << 16, np.int64)
            for batch in batches:
                for tokens in batch.column("tokens"):
                    total += np.bincount(np.frombuffer(tokens.as_buffer(), "<u2"), minlength=1 << 16)
            yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(total).astype(np.int32), "n": total[total > 0]})

        # One row per id at most.
        found = sequences.select("tokens").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(1 << 16, np.int64)
        total[found["id"].to_numpy()] = found["n"].to_numpy()
        self.ids = np.argsort(-total, kind="stable").astype("<u2")
        self.places = np.argsort(self.ids).astype("<u2")

    def pack(self, tokens: pa.Buffer) -> bytes:
        both = self.places[np.frombuffer(tokens, "<u2")].view(np.uint8).reshape(-1, 2)
        return pa.compress(both.T.tobytes(), "zstd", asbytes=True)

    def unpack(self, packed: pa.Buffer, size: int) -> bytes:
        both = np.frombuffer(pa.decompress(packed, size, "zstd"), np.uint8).reshape(2, -1)
        return self.ids[both.T.copy().view("<u2").ravel()].tobytes()


def _writer(folder: str, per_shard: int, stride: int, packing: _Packing):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root)
        attempt = TaskContext.get().taskAttemptId()
        out, open_shard = None, None

        def close() -> None:
            if out is not None:
                out.close()
                store.move(f"{root}/.{open_shard:06d}-{attempt}", f"{root}/{open_shard:06d}.bin")

        for batch in batches:
            slots = batch.column("slot").to_pylist()
            tokens = [packing.unpack(x.as_buffer(), stride) for x in batch.column("tokens")]
            for slot, data in zip(slots, tokens):
                if slot // per_shard != open_shard:
                    close()
                    open_shard = slot // per_shard
                    out = store.open_output_stream(f"{root}/.{open_shard:06d}-{attempt}")
                out.write(data)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("slot"),
                    pa.array([f"{s // per_shard:06d}.bin" for s in slots], pa.string()),
                    pa.array([s % per_shard * stride for s in slots], pa.int64()),
                    batch.column("first_doc_id"),
                    batch.column("n_tokens"),
                    pa.array([zlib.crc32(data) for data in tokens], pa.int64()),
                ],
                ["slot", "file", "offset", "first_doc_id", "n_tokens", "crc32"],
            )
        close()

    return write
