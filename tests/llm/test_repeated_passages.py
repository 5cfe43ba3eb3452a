import hashlib
from collections import Counter

from clinmart.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import SCHEMA, documents, words_of


def test_equals_a_count_of_all_windows(spark):
    rows, length = documents(2), 35
    words = {d: words_of(t) for d, t, *_ in rows}
    windows = Counter(tuple(w[i : i + length]) for w in words.values() for i in range(len(w) - length + 1))
    want = {}
    for d, w in words.items():
        cut = {j for i in range(len(w) - length + 1) if windows[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        kept = " ".join(x for j, x in enumerate(w) if j not in cut)
        want[d] = (len(w), len(cut), hashlib.sha256(kept.encode()).hexdigest())
    assert any(0 < n < total for total, n, _ in want.values())
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    changed = [r for r in got if r.n_removed]
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in changed)


def test_repeats_inside_one_document_and_odd_rows(spark):
    text = " ".join(f"w{i % 50}" for i in range(120))
    rows = [(None, text), (2, None), (3, "a b"), (3, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeated_passages(docs, 35).collect()}
    assert got == {None: (120, 120), 2: (0, 0), 3: (2, 0)}
    assert remove_repeated_passages(docs.limit(0), 35).count() == 0
