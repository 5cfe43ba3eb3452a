"""Loads that account for every batch, line and column, and warnings from two streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinmart import jobs
from clinmart.plans import catalogue, checks
from clinmart.plans.refresh import TABLE_NAMES, refresh_available, run_refresh
from clinmart.plans.stored import new_schema
from clinmart.session import new_work_dir
from clinmart.sources.feeds import FEEDS
from clinmart.streaming import vitals as streaming

NAN = float("nan")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_batches_at_the_limit_are_admitted(spark):
    data = [("in/dt=2024-01-01/a.csv", None if i == 0 else NAN) for i in range(20)] + [("in/dt=2024-01-02/a.csv", 1.0), ("in/dt=2024-01-02/a-resend.csv", None)]
    vitals = spark.createDataFrame(data, "source_file string, blood_pressure_sys double")
    assert rows(checks.vitals_batches(vitals)) == [(dt.date(2024, 1, 1), 20, 0.05, True), (dt.date(2024, 1, 2), 2, 0.5, False)]


def test_held_batches_do_not_stop_later_ones(spark, sf001):
    schema = new_schema(spark, "test_gated")
    batches = jobs.gated_vitals_load(spark, sf001, schema).collect()
    held = {str(r.batch_day) for r in batches if not r.admitted}
    assert held and max(str(r.batch_day) for r in batches if r.admitted) > min(held)
    day = F.regexp_extract("source_file", "dt=([0-9-]{10})", 1)
    want = jobs.silver_vitals(spark, sf001).where(~day.isin(list(held)))
    stored = spark.table(f"{schema}.silver_vitals")
    assert stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()
    assert sum(r.silver_rows for r in batches) == stored.count()
    assert spark.table(f"{schema}.held_vitals").count() == sum(r.landed_rows for r in batches if not r.admitted)
    assert sorted(jobs.gated_vitals_load(spark, sf001, schema).collect()) == sorted(batches)


def test_every_uploaded_line_is_accounted_for(spark):
    # Made-up upload lines for the test.
    folder, names = new_work_dir(spark, "test_uploads"), list(jobs.UPLOADS["hospital_info"])
    lines = [",".join(names), "H1,North,A,X,2024-01-01,1,2e1,,<5,NaN,6,7,8,9,10\r", "", "H1,short", "H1,North,A,X,2024-01-01,n/a,,,,,,,,,"]
    data = [("up/hospital_info/a.csv", i + 1, line) for i, line in enumerate(lines)] + [("up/patient_demographics/b.csv", 1, "x"), ("up/other/c.csv", 1, "x")]
    spark.createDataFrame(data, "source_file string, line_no int, line string").write.parquet(f"{folder}/landing_csv.parquet")
    schema = new_schema(spark, "test_uploads")
    got = jobs.load_uploads(spark, folder, schema)
    assert rows(got) == [("up/hospital_info/a.csv", "hospital_info", 4, 2, 1, 1, 2), ("up/patient_demographics/b.csv", "patient_demographics", 0, 0, 0, 0, 0)]
    first = spark.table(f"{schema}.hospital_info").where("line_no = 2").first()
    assert first[:9] == ("H1", "North", "A", "X", "2024-01-01", 1.0, 20.0, None, None)
    assert [r.line for r in spark.table(f"{schema}.hospital_info_quarantine").collect()] == ["H1,short"]


def test_catalogue_reads_types_from_values(spark):
    data = [(0.0, "1", "2024-01-01", " ", "a"), (-0.0, "1e3", "2024-02-30", None, "A"), (NAN, " 2 ", "2024-01-02 10:00", "", "a "), (None, "NaN", "2024-01-01", "  ", "a")]
    feed = spark.createDataFrame(data, "x double, n string, d string, e string, t string").withColumn("at", F.lit("2024-01-01").cast("timestamp"))
    got = {r.column_name: tuple(r)[2:] for r in catalogue.catalogue_feeds({"feed": feed}, share=0.75).collect()}
    assert got == {
        "x": (2, 2, 1, 2, 0, "number"),
        "n": (4, 0, 4, 3, 0, "number"),
        "d": (4, 0, 3, 0, 3, "day"),
        "e": (0, 4, 0, 0, 0, "text"),
        "t": (4, 0, 3, 0, 0, "text"),
        "at": (4, 0, 1, 0, 4, "day"),
    }


def test_warnings_need_both_signs_within_two_days(spark):
    def landed(*data):
        return spark.createDataFrame(data, "patient_id string, record_date string, wbc_count double, heart_rate double, hour int").selectExpr(
            "*", "make_timestamp(2024, 2, 1, hour, 0, 0) AS landed_at"
        )

    tests = landed(("1", "2024-01-03", 3.9, None, 5), ("1.0", "2024-01-03", 13.0, None, 2), ("2", "2024-01-03", 12.0, None, 1), ("3", "2024-01-03", NAN, None, 1), ("4", "n/a", 1.0, None, 1))
    readings = landed(*[(str(p), d, None, 91.0, h) for p in (1, 2, 3, 4) for d, h in (("2024-01-01", 9), ("2024-01-05", 4), ("2024-01-06", 1))], ("1", "2024-01-03", None, 90.0, 1))
    got = streaming.infection_warnings(streaming.suspicious_tests(tests), streaming.suspicious_readings(streaming.clean_vitals_stream(readings.withColumns({"hospital_name": F.lit("N"), "body_temp": F.lit(37.0)}))))
    assert [(r.patient_id, r.test_day, r.warned_at.hour) for r in got.collect()] == [(1, dt.date(2024, 1, 3), 4)]


def test_restarted_warnings_stay_the_same(spark, sf001):
    schema = new_schema(spark, "test_infections")
    first = rows(jobs.stream_infection_warnings(spark, sf001, schema))
    assert first and first == rows(jobs.stream_infection_warnings(spark, sf001, schema))


def test_a_broken_feed_stops_only_what_needs_it(spark, sf001):
    feeds = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in FEEDS}
    early = {name: feed.where("landed_at < '2024-12-01'") for name, feed in feeds.items()}
    schema, at = new_schema(spark, "test_broken"), dt.datetime(2025, 1, 1)
    before = {r.table_name: r.row_count for r in run_refresh(spark, early, schema, dt.datetime(2024, 12, 1)).collect()}
    folder = new_work_dir(spark, "test_lab_without_ids")
    feeds["lab_results"].drop("patient_id").write.parquet(folder)
    broken = feeds | {"lab_results": spark.read.parquet(folder)}
    got = {r.table_name: r for r in refresh_available(spark, broken, schema, at).collect()}
    assert list(got) == list(TABLE_NAMES)
    assert [t for t, r in got.items() if r.status == "failed"] == ["bronze_lab"]
    skipped = {t for t, r in got.items() if r.status == "skipped"}
    assert len(skipped) == 9 and {"silver_lab", "fact_patient_health_metrics"} <= skipped
    assert all(got[t].row_count == before[t] for t in [*skipped, "bronze_lab"])
    assert got["bronze_vitals"].row_count > before["bronze_vitals"]
    log = spark.table(f"{schema}.run_log").where("run_date = '2025-01-01' AND status = 'FAILED'").collect()
    assert [r.table_name for r in log] == ["bronze_lab"] and "patient_id" in log[0].error_message
    # Once the feed is whole, the same run completes.
    again = refresh_available(spark, feeds, schema, at).collect()
    assert {r.status for r in again} == {"success"} and {r.table_name: r for r in again}["bronze_lab"].row_count > before["bronze_lab"]
