import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from clinmart.llm.resampling import resample_to_target
from tests.llm.corpus import SCHEMA, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 500


def features(text, longest):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(r.encode()) % BUCKETS for r in runs)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_computation(spark, longest):
    rows = documents(5) + [(None, "a-b_c/d é,É " * 9, "en", "s", 1, 1, 1, 1), (3, "again " * 30, "en", "s", 1, 1, 1, 1)]
    target = [("w1 w2 W3, w1 w5. W1",), (None,), ("",), ("w2 w2 é",)]
    corpus, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        corpus += features(text, longest)[1]
    for (text,) in target:
        wanted += features(text, longest)[1]
    s, t = corpus.total() + BUCKETS, wanted.total() + BUCKETS
    scored = []
    for doc_id, text, *_ in rows:
        n_words, found = features(text, longest)
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b, n in found.items())
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((n_words >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), doc_id, found.total(), weight))
    may = sorted((r for r in scored if r[0]), key=lambda r: (-r[1], -1 if r[2] is None else r[2]))
    drawn = len(may) * 30 // 100
    want = [(d, n, w, sc, i + 1 if i < drawn else None) for i, (_, sc, d, n, w) in enumerate(may)]
    want += [(d, n, w, sc, None) for ok, sc, d, n, w in scored if not ok]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = resample_to_target(docs, spark.createDataFrame(target, "text string"), longest, BUCKETS, 20, 30).collect()
    assert drawn > 20
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 40)], "doc_id long, text string")
    assert resample_to_target(docs.limit(0), docs).count() == 0
    assert resample_to_target(docs, docs.limit(0), percent=100).first()["rank"] == 1
