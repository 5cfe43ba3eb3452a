"""The daily refresh: updates equal a full run, failures leave old tables, rollbacks restore them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinmart import jobs
from clinmart.plans.refresh import SPECS, TABLE_NAMES, roll_back, run_refresh
from clinmart.plans.stored import new_schema
from clinmart.sources.feeds import FEEDS

FIRST, SECOND = dt.datetime(2024, 9, 1, 0, 30), dt.datetime(2025, 1, 1, 0, 30)


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    return {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in FEEDS}


@pytest.fixture(scope="module")
def early(feeds):
    return {name: feed.where("landed_at < '2024-09-01'") for name, feed in feeds.items()}


@pytest.fixture(scope="module")
def whole(spark, feeds):
    schema = new_schema(spark, "test_whole")
    run_refresh(spark, feeds, schema, SECOND)
    return schema


def content(spark, schema, table, ignore=()):
    rows = spark.table(f"{schema}.{table}").drop(*ignore)
    # Means over hospitals and patients are plain sums, whose last bits depend on the order of rows.
    return rows.select([F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in rows.dtypes])


def assert_same(spark, one, other, ignore=()):
    for table in TABLE_NAMES:
        a, b = content(spark, one, table, ignore), content(spark, other, table, ignore)
        assert a.columns == b.columns
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), table


def test_update_equals_a_full_refresh(spark, feeds, early, whole):
    schema = new_schema(spark, "test_update")
    run_refresh(spark, early, schema, FIRST, update=True)
    # Made up for the test: a file delivered before arrives once more, with the same rows.
    vitals = early["patient_vitals"]
    name = vitals.where("patient_id IS NOT NULL").first().source_file
    again = vitals.where(F.col("source_file") == name).withColumn("landed_at", F.lit("2024-12-30").cast("timestamp"))
    later = feeds | {"patient_vitals": feeds["patient_vitals"].unionByName(again)}
    counts = run_refresh(spark, later, schema, SECOND, update=True).collect()
    assert [r.table_name for r in counts] == list(TABLE_NAMES)
    extra = again.where("patient_id IS NOT NULL").count()
    bronze = spark.table(f"{schema}.bronze_vitals").count()
    assert bronze == spark.table(f"{whole}.bronze_vitals").count() + extra
    for table in TABLE_NAMES:
        if table != "bronze_vitals":
            a, b = (content(spark, s, table, ["ingestion_timestamp"]) for s in (schema, whole))
            assert a.columns == b.columns
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), table
    times = spark.table(f"{schema}.silver_vitals").groupBy("ingestion_timestamp").count().count()
    assert times == 2

    before = {t: spark.table(f"{schema}.{t}").inputFiles() for t in TABLE_NAMES}
    assert run_refresh(spark, later, schema, SECOND + dt.timedelta(days=1), update=True).collect() == counts
    assert before == {t: spark.table(f"{schema}.{t}").inputFiles() for t in TABLE_NAMES}


def test_failed_run_is_logged_and_continued(spark, feeds, early, whole):
    schema = new_schema(spark, "test_failure")
    run_refresh(spark, early, schema, FIRST)
    old = spark.table(f"{schema}.silver_vitals").count()
    broken = feeds["patient_vitals"].withColumn("heart_rate", F.raise_error("unreadable").cast("double"))
    with pytest.raises(Exception, match="unreadable"):
        run_refresh(spark, feeds | {"patient_vitals": broken}, schema, SECOND)
    assert spark.table(f"{schema}.silver_vitals").count() == old
    log = spark.table(f"{schema}.run_log").where("run_date = '2025-01-01'")
    failed = log.where("status = 'FAILED'").collect()
    assert [r.table_name for r in failed] == ["bronze_vitals"] and "unreadable" in failed[0].error_message
    done = {r.table_name for r in log.where("status = 'SUCCESS'").collect()}
    assert "bronze_lab" in done
    run_refresh(spark, feeds, schema, SECOND)
    assert_same(spark, schema, whole)
    built = spark.table(f"{schema}.run_log").where("run_date = '2025-01-01' AND status = 'SUCCESS'").count()
    assert built == len(SPECS)  # finished tables were not built again


def test_rollback_restores_every_table(spark, feeds, early):
    schema, only_first = new_schema(spark, "test_rollback"), new_schema(spark, "test_rollback_first")
    run_refresh(spark, early, only_first, FIRST)
    run_refresh(spark, early, schema, FIRST)
    undone = {r.table_name: r.row_count for r in run_refresh(spark, feeds, schema, SECOND).collect()}
    rows = jobs.rollback_refresh(spark, schema, SECOND).collect()
    assert {r.table_name: r.undone_row_count for r in rows} == undone
    assert all(r.row_count == spark.table(f"{schema}.{r.table_name}").count() for r in rows)
    assert_same(spark, schema, only_first)
    with pytest.raises(ValueError, match="no earlier run"):
        roll_back(spark, schema, SECOND)
