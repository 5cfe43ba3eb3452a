import hashlib
import re

import numpy as np
import pytest

from clinmart.llm import exact_duplicates as module
from clinmart.llm.exact_duplicates import exact_duplicates
from clinmart.llm.fuse_filter import build_filter
from tests.llm.corpus import SCHEMA, documents


@pytest.mark.parametrize("snapshots, digests", [(1, 1 << 16), (4, 1 << 16), (3, 8)])
def test_equals_grouping_by_text(spark, monkeypatch, snapshots, digests):
    monkeypatch.setattr(module, "DIGESTS_PER_FILTER", digests)
    rows = documents(3)
    start = len(rows)
    texts = [re.sub(" ", "\t ", rows[i % 9][1]) for i in range(60)] + ["a b", "ab", "a b", "a\x0bb\x0c", None, " "] + ["hot"] * 90
    rows += [(start + i, t, "en", "s", 1, 1, 1, 1) for i, t in enumerate(texts)]
    plain = {d: re.sub(r"[\x20\x09-\x0D]", "", t or "") for d, t, *_ in rows}
    size = {d: len(t or "") for d, t, *_ in rows}
    groups = {}
    for d, p in plain.items():
        groups.setdefault(p, []).append(d)
    stays = {p: min(ids, key=lambda d: (-size[d], d)) for p, ids in groups.items()}
    want = {
        d: (stays[p], len(groups[p]), stays[p] == d, hashlib.sha256(p.encode()).hexdigest()) for d, p in plain.items()
    }
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(6), snapshots).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_repeated_and_null_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "ab"), (1, "x"), (1, "x"), (2, " x")], "doc_id long, text string")
    got = exact_duplicates(docs).collect()
    assert sorted((r.group_size, r.kept) for r in got) == [(2, False), (2, True), (3, False), (3, False), (3, True)]
    assert {r.keep_id for r in got if r.group_size == 3} == {2}
    assert exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 70_000])
def test_filter_passes_its_keys_and_few_others(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 2**63, size, dtype=np.uint64)
    built = build_filter(np.r_[keys, keys[:5]])
    assert built.may_hold(keys).all()
    assert built.may_hold(rng.integers(0, 2**63, 50_000, dtype=np.uint64)).mean() < 0.01
