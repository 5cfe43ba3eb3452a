import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from clinmart.llm import decontamination
from clinmart.llm.decontamination import common_share, find_contamination
from clinmart.llm.words import split_words
from tests.llm.corpus import prose


def test_finds_copies_and_rewordings_and_nothing_else(spark):
    rng = random.Random(5)
    items = [(i, " ".join(prose(rng, 15 + 4 * i)) + ".") for i in range(12)]
    rows = [(i, " ".join(prose(rng, 150))) for i in range(300)]
    want = set()
    for item, text in items:
        for reworded in (False, True):
            words = text.split()
            if reworded:  # every seventh word is replaced, but not in the answer at the end
                words = [f"other{i}" if i % 7 == 3 and i < len(words) - 5 else w for i, w in enumerate(words)]
            doc_id = len(rows)
            rows.append((doc_id, " ".join([*prose(rng, rng.randrange(70)), *words, *prose(rng, rng.randrange(70))])))
            want.add((doc_id, item))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_common_share():
    a = np.array([1, 2, 3, 4])
    assert common_share(a, np.array([9, 1, 3, 9, 4, 2])) == 0.75
    assert common_share(a, np.array([], int)) == 0.0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", 1), (1, None, 1), (2, "", 1)], "doc_id long, text string, cosine int")
    items = spark.createDataFrame([(1, "a b c d e f", 1), (1, "a b c d e f", 1), (2, None, 1), (3, " ", 1), (None, "a", 1)], "item_id long, text string, word int")
    assert [(r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()] == [(None, 1)]
    assert find_contamination(docs.limit(0), items).count() == 0
    assert find_contamination(docs, items.limit(0)).count() == 0


def test_the_quick_bound_is_never_below_the_common_share():
    rng = np.random.default_rng(5)
    rows = [Row(item_id=i, text=" ".join(f"w{x}" for x in rng.integers(0, 90, size))) for i, size in enumerate((3, 40, 64, 65, 200))]
    items = decontamination._items(rows)
    text = split_words(pa.array([" ".join(f"w{x}" for x in rng.integers(0, 120, 900))])).hashes
    low = np.arange(0, 900, 37)
    for item, own in enumerate(items.words):
        high = np.minimum(low + decontamination.PASSAGE + len(own), len(text))
        bound = decontamination._reach(items, item, items.columns(text), low, high)
        exact = [decontamination.common_share(own, text[a:b]) for a, b in zip(low, high)]
        assert (bound >= np.array(exact) - 1e-12).all() and bound.max() <= 1


def test_short_copies_are_found_whatever_their_cosine(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "LEAST_COSINE", 2.0)
    rng = random.Random(8)
    items = [(i, " ".join(prose(rng, 6 + i % 15))) for i in range(200)]
    rows = [(i, " ".join([*prose(rng, rng.randrange(90)), text, *prose(rng, rng.randrange(90))])) for i, text in items]
    got = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(i, i) for i, _ in items} <= {(r.doc_id, r.item_id) for r in got.collect()}
