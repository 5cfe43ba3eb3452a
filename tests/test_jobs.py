"""Jobs without reference SQL: replays, reruns, approximations and accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinmart import jobs
from clinmart.plans import history, incremental, model
from clinmart.session import new_work_dir
from tests.conftest import data_root


def _plain(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(df):
    rows = [tuple(_plain(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


def test_archive_replay_changes_nothing(spark, sf001):
    folder = new_work_dir(spark, "test_archive")
    first = _rows(jobs.archive_batch(spark, sf001, folder))
    batches = history.with_batch_lineage(jobs.layers(spark, sf001).feed("patient_vitals"))
    day = batches.select(F.min("_batch_id")).first()[0]
    history.write_archive(batches.filter(F.col("_batch_id") == day), folder)
    again = _rows(history.read_archive(spark, folder, batches.columns))
    assert again == first
    assert len(first) == spark.read.parquet(f"{sf001}/patient_vitals.parquet").count()


def test_incremental_merge_skips_processed_files(spark, sf001):
    folder = new_work_dir(spark, "test_incremental")
    once = _rows(jobs.incremental_silver_merge(spark, sf001, folder))
    merge = incremental.VitalsIncrementalMerge(spark, folder)
    merge.process(jobs.layers(spark, sf001).feed("patient_vitals"))
    assert _rows(merge.stored()) == once
    content = [c for c in merge.stored().columns if c not in ("ingestion_timestamp", "source_file")]
    assert merge.stored().select(*content).distinct().count() == len(once)


def test_incremental_merge_by_halves_equals_one_load(spark, sf001):
    feed = jobs.layers(spark, sf001).feed("patient_vitals")
    middle = feed.select(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
    merge = incremental.VitalsIncrementalMerge(spark, new_work_dir(spark, "test_incremental_halves"))
    merge.process(feed.limit(0))
    assert merge.stored().count() == 0
    merge.process(feed.filter(F.col("landed_at") <= middle))
    merge.process(feed)
    assert _rows(merge.stored()) == _rows(jobs.incremental_silver_merge(spark, sf001))


def test_incremental_merge_reads_only_the_delivered_days(spark, sf001):
    merge = incremental.VitalsIncrementalMerge(spark, new_work_dir(spark, "test_incremental_days"))
    merge.process(jobs.layers(spark, sf001).feed("patient_vitals"))
    day = merge.stored().filter("record_date LIKE '2024-%'").select(F.min("record_date")).first()[0]
    delivered = merge.stored().filter(F.col("record_date") == day)
    same_day = merge.stored_on_days_of(delivered)
    assert _rows(same_day.drop("record_day")) == _rows(merge.stored().filter(F.expr(incremental.RECORD_DAY) == F.lit(day).cast("date")))
    plan = same_day._jdf.queryExecution().executedPlan().toString()
    assert "record_day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_full_refresh_is_repeatable(spark, sf001):
    assert _rows(jobs.full_refresh(spark, sf001)) == _rows(jobs.full_refresh(spark, sf001))


def test_audit_tables_pass(spark, sf001):
    assert all(r.passed for r in jobs.audit_tables(spark, sf001).collect())


def test_bronze_error_logs_counts(spark, sf001):
    logs = jobs.bronze_error_logs(spark, sf001).groupBy("feed").count()
    got = {r.feed: r["count"] for r in logs.collect()}
    lay = jobs.layers(spark, sf001)
    assert got.get("patient_vitals", 0) == lay.feed("patient_vitals").filter("heart_rate IS NULL").count()
    assert got.get("lab_results", 0) == lay.feed("lab_results").filter("lab_test_name IS NULL").count()


@pytest.mark.parametrize(
    "name, exact",
    [
        ("approx_distinct_patients_by_hospital", "hospital_name"),
        ("approx_daily_unique_patients", "day"),
    ],
)
def test_approx_distinct_within_five_percent(spark, sf001, name, exact):
    lay = jobs.layers(spark, sf001)
    if exact == "day":
        from clinmart.functions import text_day

        base = lay.silver_vitals.withColumn("day", text_day("record_date")).filter("day IS NOT NULL")
    else:
        base = lay.silver_diagnosis
    truth = {r[0]: r[1] for r in base.groupBy(exact).agg(F.count_distinct("patient_id")).collect()}
    got = {r[0]: r[1] for r in getattr(jobs, name)(spark, sf001).collect()}
    assert set(got) == set(truth)
    close = sum(1 for k, v in truth.items() if abs(got[k] - v) <= 0.05 * v)
    assert close >= 0.95 * len(truth)


def test_approx_percentiles_rank_error(spark, sf001):
    vitals = jobs.layers(spark, sf001).silver_vitals
    got = {r.hospital_name: r for r in jobs.approx_vitals_percentiles(spark, sf001).collect()}
    values = {}
    for r in vitals.select("hospital_name", "heart_rate").collect():
        if r.heart_rate is not None and r.heart_rate == r.heart_rate:
            values.setdefault(r.hospital_name, []).append(r.heart_rate)
    for hospital, vals in values.items():
        vals.sort()
        n = len(vals)
        for p, v in ((0.5, got[hospital].hr_p50), (0.95, got[hospital].hr_p95)):
            target = max(1, -(-int(p * n * 1000) // 1000))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_readmission_model_scores_everyone(spark, sf001):
    scores = jobs.readmission_risk_model(spark, sf001)
    assert scores.count() == jobs.layers(spark, sf001).dim_patient.count()
    assert scores.filter("probability < 0 OR probability > 1 OR probability IS NULL").count() == 0
    # The feeds are read for the features alone, not again for the scores.
    assert not any(f"{sf001}/" in file for file in scores.inputFiles())


def test_readmission_model_tells_held_out_patients_apart(spark):
    lay = jobs.layers(spark, data_root("sf0.1"))
    features = model.patient_features(lay.fact, lay.dim_patient, lay.feed("patient_outcomes")).cache()
    assert model.holdout_auc(model.train(features), features) >= 0.65
