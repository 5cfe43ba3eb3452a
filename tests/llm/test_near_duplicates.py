import random

import pytest

from clinmart.llm.near_duplicates import near_duplicates
from tests.llm.corpus import SCHEMA, documents, words_of


def expected(rows, width, percent):
    """All pairs compared, then components by repeated relabelling."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of(text, lower=True)
        runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets[doc_id] = runs or ({tuple(words)} if words else set())
    label = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {d: (len(sets[d]), label[d], label[d] == d) for d in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, width):
    rows = documents()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows, width, 80)


def test_texts_of_one_template(spark):
    """Texts that share a template and little else; some are near copies of each other, in pairs and in chains."""
    rng = random.Random(8)
    template, rows = [f"t{i}" for i in range(100)], []
    for i in range(120):
        if i % 10 in (1, 2):  # a near copy of the text before
            words = rows[-1][1].split()
            for _ in range(6):
                words[rng.randrange(len(words))] = f"y{rng.randrange(10**9)}"
        else:
            words = template[: rng.choice([60, 95, 100])] + [f"x{rng.randrange(10**9)}" for _ in range(rng.choice([8, 12, 21]))]
        rows.append((i, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows, 2, 80)


def test_odd_rows(spark):
    rows = [(None, "a b c", 1), (1, "a b c", 1), (1, "a b c", 1), (2, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [tuple(r) for r in got if r.doc_id is None] == [(None, 1, None, True)]
    assert [tuple(r) for r in got if r.doc_id == 1] == [(1, 1, 1, True)] * 2
    assert [tuple(r) for r in got if r.doc_id == 2] == [(2, 0, 2, True)]
    assert near_duplicates(docs.limit(0)).count() == 0
