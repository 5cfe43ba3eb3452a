import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinmart.llm.jobs import text_probabilities
from clinmart.llm.language_model import _Sizes, score_texts
from tests.llm.corpus import SCHEMA, documents, words_of


def test_base_score_equals_plain_counts(spark):
    rows = documents(6)
    trained = {d for d, *_ in rows if d % 4}
    tokens = {d: [*words_of(t, lower=True), None] for d, t, *_ in rows}
    counts = Counter(w for d in trained for w in tokens[d])
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.col("value") % 4 != 0).collect()}
    assert len(got) == len(rows)
    for d, own in tokens.items():
        r = got[d]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (r.trained, r.n_tokens, r.n_known, r.train_tokens) == (d in trained, len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_model_gains_more_on_held_out_texts_from_a_larger_corpus(spark):
    gains = []
    for scale in ("sf0.001", "sf0.01", "sf0.1"):
        scored = text_probabilities(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).where("held_out")
        score, base, tokens = scored.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
        assert scale == "sf0.001" or score > 0.98 * base  # 200 texts are too few to learn from
        gains.append((score - base) / tokens)
    assert gains == sorted(gains)


def test_sizes_grow_with_the_vocabulary():
    sizes = [_Sizes.of(10**n) for n in range(13)]
    assert all(a.groups < b.groups and a.pairs < b.pairs for a, b in zip(sizes, sizes[1:]))
    billion = sizes[9]
    assert 4 * billion.width * (billion.class_rows + billion.groups * (billion.symbols + 1)) < 3e8


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "a b", 1), (1, "a b", 1), (2, "", 1)], "doc_id long, text string, n int")
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in score_texts(docs, F.lit(True)).collect())
    assert got == [("1", 3, 3), ("1", 3, 3), ("2", 1, 1), ("None", 1, 1)]
    assert [r.n_known for r in score_texts(docs, F.lit(False)).collect()] == [0] * 4
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
