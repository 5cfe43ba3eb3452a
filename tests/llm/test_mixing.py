from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clinmart.llm.mixing import mix_to_targets


def test_expected_tokens_meet_all_three_targets(spark):
    rows = [(i, "a b c d " * (1 + i % 5), f"s{min(i % 10, 3)}", "en" if i % 3 else None, i % 4) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens int")
    flatten = {"source": 0.5, "lang": 0.0, "topic": 0.7}
    got = mix_to_targets(docs, F.col("tokens") % 2, flatten).collect()
    assert len(got) == 4000 and max(r.probability for r in got) == pytest.approx(1)
    for axis, power in flatten.items():
        present, kept = defaultdict(float), defaultdict(float)
        for r in got:
            present[r[axis]] += r.tokens
            kept[r[axis]] += r.tokens * r.probability
        scale = sum(v**power for v in present.values())
        for value, tokens in present.items():
            assert kept[value] / sum(kept.values()) == pytest.approx(tokens**power / scale, rel=5e-3)
    assert sum(r.chosen for r in got) == pytest.approx(sum(r.probability for r in got), rel=0.1)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None), (1, "", "x", "en"), (1, "", "x", "en")], "doc_id long, text string, source string, lang string")
    flatten = {"source": 0.5, "lang": 0.5, "topic": 0.5}
    assert [r.tokens for r in mix_to_targets(docs, F.lit("t"), flatten).collect()] == [0, 0, 0]
    assert mix_to_targets(docs.limit(0), F.lit("t"), flatten).count() == 0


def test_a_tiny_source_does_not_lower_the_rates_of_others(spark):
    rows = [(i, "a b c d " * 50, f"s{min(i % 10, 3)}", "en" if i % 3 else "es") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    new = spark.createDataFrame([(-1, "a b", "new", "en"), (-2, "a b", "s3", "xx")], docs.schema)
    flatten = {"source": 0.5, "lang": 0.5, "topic": 0.5}
    before = {r.doc_id: r.probability for r in mix_to_targets(docs, F.lit("t"), flatten).collect()}
    after = {r.doc_id: r.probability for r in mix_to_targets(docs.union(new), F.lit("t"), flatten).collect()}
    assert after.pop(-1) == after.pop(-2) == 1
    assert after == pytest.approx(before, rel=0.02)
