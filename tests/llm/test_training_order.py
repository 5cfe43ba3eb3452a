import os
import zlib

import numpy as np
import pytest

from clinmart.llm.training_order import permute, read_vocabulary, write_training_order
from tests.llm.corpus import SCHEMA, documents


@pytest.mark.parametrize("count", [1, 2, 5, 1000, 4097])
def test_permutation(count):
    numbers = np.arange(count)
    slots = permute(numbers, count, key=9)
    assert sorted(slots.tolist()) == numbers.tolist()
    assert count < 100 or (slots.tolist() != permute(numbers, count, key=10).tolist() and np.abs(np.corrcoef(numbers, slots)[0, 1]) < 0.2)


def test_files_give_back_every_text(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = documents(4)
    listing = write_training_order(spark.createDataFrame(rows, SCHEMA).repartition(3), path, str(tmp_path / "out"), length=64, per_shard=50)
    files = sorted(f.name for f in (tmp_path / "out").iterdir() if f.suffix == ".bin")
    got = listing.collect()
    assert files == sorted({r.file for r in got}) == [f"{i:06d}.bin" for i in range(-(-len(got) // 50))]
    assert sorted(r.slot for r in got) == list(range(len(got)))
    pieces = {}
    for r in got:
        with open(tmp_path / "out" / r.file, "rb") as file:
            file.seek(r.offset)
            data = file.read(128)
        assert r.slot == int(r.file[:6]) * 50 + r.offset // 128 and zlib.crc32(data) == r.crc32
        pieces[r.slot] = np.frombuffer(data, "<u2")[: r.n_tokens].tolist()
    # Read in the order before the permutation, texts stand end to end, each with its end token.
    stream = [token for slot in permute(np.arange(len(got)), len(got), 1).tolist() for token in pieces[slot]]
    coder = read_vocabulary(path)
    found, text = [], []
    for token in stream:
        if token == coder.n_vocab:
            found.append(text)
            text = []
        else:
            text.append(token)
    assert text == []
    assert sorted(found) == sorted(coder.encode_ordinary(t) for _, t, *_ in rows if t)
    assert sorted(map(coder.decode, found)) == sorted(t for _, t, *_ in rows if t)


def test_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(None, "a b <|endoftext|>", 1), (1, None, 1), (2, "", 1)], "doc_id long, text string, slot int")
    assert [(r.slot, r.first_doc_id) for r in write_training_order(docs, path).collect()] == [(0, None)]
    assert write_training_order(docs.limit(0), path).count() == 0
