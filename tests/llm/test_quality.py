import os

from clinmart.llm.jobs import quality_scores
from clinmart.llm.quality import fit_quality, score_quality


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_scores(spark, folder).join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    assert len(rows) > 1000
    for quality in (0, 1):
        own = [r.predicted for r in rows if r.quality == quality]
        assert own.count(quality) / len(own) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 1), (2, "a b", 1), (2, "a b", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (2, None), (9, 1)], "doc_id long, quality int")
    for model in (fit_quality(docs, labels), fit_quality(docs, labels.limit(0))):
        scores = [r.score for r in score_quality(docs, model).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0
