import math
import re
from collections import Counter

import pytest

from clinmart.llm import lexical_search
from clinmart.llm.lexical_search import search_terms
from tests.llm.corpus import SCHEMA, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or ""))


def ranked(rows, items, best):
    docs = [(d, terms(t)) for d, t, *_ in rows]
    n_docs, length = sum(1 for _, t in docs if t), sum(t.total() for _, t in docs)
    holders = Counter(t for _, found in docs for t in found)
    out = []
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    for item_id, asked in wanted.items():
        scores = []
        for doc_id, found in docs:
            m = 10 + 90 * found.total() * n_docs // length
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in asked & found.keys()}
            score = sum(w * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for t, w in weight.items())
            if score:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item_id, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scores)[:best])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("items_per_block, step", [(2000, 1 << 20), (3, 50)])
def test_equals_scoring_every_document(spark, monkeypatch, items_per_block, step):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_BLOCK", items_per_block)
    monkeypatch.setattr(lexical_search, "_STEP", step)
    rows = documents(7) + [(None, "w5 w6 w7", "en", "s", 1, 1, 1, 1)]
    items = [(i, " ".join(rows[i * 3][1].split()[:20]).upper()) for i in range(20)]
    items += [(3, "one, two"), (None, "w1 w5"), (50, None), (51, ""), (52, "nowhere"), (53, "É é wörd")]
    found = search_terms(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(items, "item_id long, text string"), 7)
    got = found.select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, got), key=repr) == ranked(rows, items, 7)


def test_ties_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "same text") for i in (9, 4, 7, 1)] + [(2, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "same same")], "item_id long, text string")
    assert [r.doc_id for r in search_terms(docs, items, 3).orderBy("rank").collect()] == [1, 4, 7]
    assert search_terms(docs.limit(0), items).count() == 0
    assert search_terms(docs, items.limit(0)).count() == 0
