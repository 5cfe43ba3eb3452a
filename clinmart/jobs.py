"""Runnable jobs: each takes a session and the folder holding the landed tables.

Every job reads the whole tables it needs from ``root`` (``<name>.parquet``
per table) and returns its result as a DataFrame; nothing is sampled or
capped. Jobs that must store tables write under a fresh folder inside the
cluster's shared folder (see :func:`clinmart.session.new_work_dir`).
"""

from __future__ import annotations

import datetime as dt
import secrets
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.functions import batch_day, name_or_unknown, parse_utc_timestamp
from clinmart.operators.quality import QualityGateError, enforce_null_limits
from clinmart.plans import (
    advanced,
    analytics,
    bronze,
    care,
    catalogue,
    checks,
    encounters,
    history,
    incremental,
    model,
    refresh,
    reports,
    silver,
    stored,
    validated,
)
from clinmart.plans.layers import Layers
from clinmart.plans.stored import new_schema, replace_table
from clinmart.session import new_work_dir
from clinmart.sources import csv_landing
from clinmart.sources.feeds import FEEDS, PATIENT_FEEDS, run_time
from clinmart.streaming import vitals as streaming

# Run time stamped on ingested rows when a job is run ad hoc rather than by a
# scheduler: the daily 00:30 UTC slot after the last batch year.
ADHOC_RUN_TIME = "2025-01-01 00:30:00"


def layers(spark: SparkSession, root: str) -> Layers:
    return Layers(spark, root, ADHOC_RUN_TIME)


# Bronze -------------------------------------------------------------------


def bronze_hospital(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).bronze_hospital


def bronze_demographics(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).bronze_demographics


def bronze_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).bronze_diagnosis


def bronze_lab(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).bronze_lab


def bronze_vitals(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).bronze_vitals


# Silver -------------------------------------------------------------------


def silver_demographics(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).silver_demographics


def silver_hospital(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).silver_hospital


def silver_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).silver_diagnosis


def silver_vitals(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).silver_vitals


def silver_lab(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).silver_lab


# Gold ---------------------------------------------------------------------


def dim_patient(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).dim_patient


def dim_hospital(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).dim_hospital


def dim_doctor(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).dim_doctor


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).dim_date


def fact_patient_health_metrics(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).fact


def gold_bmi_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.gold_bmi_distribution(layers(spark, root).fact)


def gold_hospital_performance(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return reports.gold_hospital_performance(lay.fact, lay.silver_diagnosis)


def gold_patient_health_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.gold_patient_health_summary(layers(spark, root).fact)


def gold_risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.gold_risk_distribution(layers(spark, root).fact)


def metric_health_by_city(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return reports.metric_health_by_city(lay.fact, lay.dim_patient)


def metric_bmi_profile_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.metric_bmi_profile_analysis(layers(spark, root).fact)


def metric_daily_health_trends(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return reports.metric_daily_health_trends(lay.fact, lay.dim_date)


def daily_trends_by_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_trends_by_day(layers(spark, root).fact)


def hospital_performance_distinct(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return reports.hospital_performance_distinct(lay.fact, lay.silver_diagnosis)



# Analytics ----------------------------------------------------------------


def dim_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dim_diagnosis(layers(spark, root).silver_diagnosis)


def diagnosis_metrics(spark: SparkSession, root: str) -> DataFrame:
    return analytics.diagnosis_metrics(layers(spark, root).silver_diagnosis)


def diagnosis_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.diagnosis_monthly_trend(layers(spark, root).silver_diagnosis)


def hospital_metrics(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return analytics.hospital_metrics(lay.silver_diagnosis, lay.fact)


def scaled_risk_score(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return analytics.scaled_risk_score(lay.dim_patient, lay.fact)


def high_risk_patients(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    # Scores are ranked and then joined: stored once, they are computed once.
    path = new_work_dir(spark, "risk_scores")
    analytics.scaled_risk_score(lay.dim_patient, lay.fact).write.parquet(path)
    return analytics.high_risk_patients(spark.read.parquet(path), lay.dim_patient)


def population_health_by_age_gender(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return analytics.population_health_by_age_gender(lay.dim_patient, lay.silver_demographics)


def doctor_caseload(spark: SparkSession, root: str) -> DataFrame:
    return analytics.doctor_caseload(layers(spark, root).silver_diagnosis)


def lab_test_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lab_test_cost_summary(layers(spark, root).silver_lab)


def readmission_rate_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return analytics.readmission_rate_by_diagnosis(lay.silver_diagnosis, lay.feed("patient_outcomes"))


def patient_encounter_timeline(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return analytics.patient_encounter_timeline(lay.silver_vitals, lay.silver_lab, lay.silver_diagnosis)


def hospital_operations_summary(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    # Clean the feed itself (not bronze) so each report keeps its arrival time.
    landed = bronze.drop_failing(lay.feed("hospital_info"), [bronze.BRONZE_RULES["hospital_info"]])
    return analytics.hospital_operations_summary(silver.silver_hospital(landed))


def conflicting_demographics(spark: SparkSession, root: str) -> DataFrame:
    return analytics.conflicting_demographics(layers(spark, root).silver_demographics)


def run_log_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.run_log_summary(layers(spark, root).feed("run_log"))


def late_rows_by_feed(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return analytics.late_rows_by_feed({name: lay.feed(name) for name in PATIENT_FEEDS})


# Data quality -------------------------------------------------------------


def _feeds(spark: SparkSession, root: str, names=FEEDS) -> dict[str, DataFrame]:
    lay = layers(spark, root)
    return {name: lay.feed(name) for name in names}


def rule_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.rule_report(_feeds(spark, root))


def bronze_error_logs(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Write one table ``<feed>_errors`` per feed in ``schema`` and return all their rows."""
    schema = schema or new_schema(spark, "error_logs")
    feeds = _feeds(spark, root)
    logs = checks.bronze_error_logs(feeds, run_time(ADHOC_RUN_TIME))
    stored = [_store(spark, schema, f"{name}_errors", "bronze", feeds[name], log) for name, log in logs.items()]
    return reduce(DataFrame.unionByName, stored)


def null_out_of_range_vitals(spark: SparkSession, root: str) -> DataFrame:
    return checks.null_out_of_range_vitals(layers(spark, root).feed("patient_vitals"))


def load_gated_vitals(spark: SparkSession, root: str, schema: str) -> None:
    """Store the NULL-rate report, then replace ``silver_vitals`` in ``schema`` unless a critical limit is breached.

    A breach raises :class:`clinmart.operators.quality.QualityGateError`; the stored report and
    the previous silver table stay readable.
    """
    lay = layers(spark, root)
    vitals = lay.feed("patient_vitals")
    report = _store(spark, schema, "null_rate_report", "silver", vitals, checks.vitals_null_rate_report(vitals))
    enforce_null_limits(report)
    _store(spark, schema, "silver_vitals", "silver", lay.bronze_vitals, lay.silver_vitals)


def gated_vitals_load(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Load the vitals batches that don't miss too many systolic pressures; returns the decision on every batch.

    In ``schema``, ``silver_vitals`` gets the admitted batches and ``held_vitals`` the delivered rows
    of the others. ``vitals_decisions`` is stored before any of them is loaded or held back, and
    ``vitals_batches`` adds what each batch brought to silver.
    """
    schema = schema or new_schema(spark, "gated_batches")
    lay = layers(spark, root)
    vitals, day = lay.feed("patient_vitals"), batch_day("source_file")
    decisions = _store(spark, schema, "vitals_decisions", "silver", vitals, checks.vitals_batches(vitals))

    def of_batches(rows: DataFrame, which: str) -> DataFrame:
        # One row per calendar day.
        days = F.broadcast(decisions.where(which).select("batch_day"))
        return rows.join(days, day == days.batch_day, "left_semi")

    _store(spark, schema, "held_vitals", "silver", vitals, of_batches(vitals, "NOT admitted"))
    admitted = of_batches(lay.bronze_vitals, "admitted")
    stored_rows = _store(spark, schema, "silver_vitals", "silver", admitted, silver.silver_vitals(admitted))
    loaded = stored_rows.groupBy(day.alias("batch_day")).agg(F.count("*").alias("silver_rows"))
    batches = decisions.join(loaded, "batch_day", "left").fillna(0, "silver_rows")
    return _store(spark, schema, "vitals_batches", "silver", decisions, batches)


def catalogue_feeds(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Store and return a catalogue of all columns of the five feeds."""
    feeds = _feeds(spark, root)
    return _store(spark, schema, "feed_catalogue", "bronze", feeds["hospital_info"], catalogue.catalogue_feeds(feeds))


def null_rate_gate(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Run :func:`load_gated_vitals` and return its stored report, which also tells of a load that was held back."""
    schema = schema or new_schema(spark, "gated_vitals")
    with suppress(QualityGateError):
        load_gated_vitals(spark, root, schema)
    return spark.table(f"{schema}.null_rate_report")


def duplicate_rate_gate(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_rate_gate(_feeds(spark, root, PATIENT_FEEDS))


def batch_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return checks.batch_quality_scorecard(layers(spark, root).feed("patient_vitals"))


def feed_drift(spark: SparkSession, root: str) -> DataFrame:
    return checks.feed_drift(_feeds(spark, root))


def reconcile_deliveries(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    cleaned = {name: getattr(lay, table.replace("bronze", "silver")) for name, table in bronze.BRONZE_TABLES.items()}
    return checks.reconcile_deliveries(_feeds(spark, root), cleaned)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    _, report = checks.conform_lab(layers(spark, root).feed("lab_results"))
    return report


def dedup_ignoring_lineage(spark: SparkSession, root: str) -> DataFrame:
    return checks.dedup_ignoring_lineage(layers(spark, root).bronze_vitals)


# Validated silver ---------------------------------------------------------
# Each job replaces its stored table in the catalog schema ``schema`` (a new one by
# default), logs the row counts before and after, and returns the table.


def _store(
    spark: SparkSession, schema: str | None, table: str, stage: str, source: DataFrame, rows: DataFrame
) -> DataFrame:
    return replace_table(spark, schema or new_schema(spark, "tables"), table, stage, source, rows, _adhoc_at())


def validated_hospital(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    bronze_rows = layers(spark, root).bronze_hospital
    return _store(spark, schema, "validated_hospital", "silver", bronze_rows, validated.validated_hospital(bronze_rows))


def validated_demographics(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    bronze_rows = layers(spark, root).bronze_demographics
    return _store(spark, schema, "validated_demographics", "silver", bronze_rows, validated.validated_demographics(bronze_rows))


def validated_diagnosis(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    bronze_rows = layers(spark, root).bronze_diagnosis
    return _store(spark, schema, "validated_diagnosis", "silver", bronze_rows, validated.validated_diagnosis(bronze_rows))


def validated_lab(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    bronze_rows = layers(spark, root).bronze_lab
    return _store(spark, schema, "validated_lab", "silver", bronze_rows, validated.validated_lab(bronze_rows))


def validated_vitals(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    bronze_rows = layers(spark, root).bronze_vitals
    return _store(spark, schema, "validated_vitals", "silver", bronze_rows, validated.validated_vitals(bronze_rows))


# History ------------------------------------------------------------------

# Batch days used by the as-of and change reports when none are given.
DEFAULT_AS_OF = "2024-06-30"
DEFAULT_CHANGES_FROM = "2024-06-30"
DEFAULT_CHANGES_TO = "2024-12-31"


def archive_batch(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive every vitals batch under ``folder`` (a fresh shared folder by default) and read it back."""
    folder = folder or new_work_dir(spark, "vitals_archive")
    batches = history.with_batch_lineage(layers(spark, root).feed("patient_vitals"))
    history.write_archive(batches, folder)
    return history.read_archive(spark, folder, batches.columns)


def upsert_demographics(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Merge the delivered demographics batches into the table ``patients`` of ``schema``; returns the patients.

    What a batch changes depends on the order of records, not of merges, so all batches are merged at once.
    """
    schema = schema or new_schema(spark, "patients")
    records = history.patient_records(layers(spark, root).feed("patient_demographics"))
    table = f"{schema}.patients"
    before = spark.table(table) if spark.catalog.tableExists(table) else None
    merged = _store(spark, schema, "patients", "silver", records, history.merge_patients(before, records))
    return history.patient_columns(merged)


def patient_history(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Store every version of each patient's name, gender, city and age, with the days it was valid."""
    records = history.patient_records(layers(spark, root).feed("patient_demographics"))
    return _store(spark, schema, "patient_history", "gold", records, history.patient_history(records))


def state_as_of(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    records = history.patient_records(layers(spark, root).feed("patient_demographics"))
    return history.patient_table_as_of(records, as_of)


def audit_changes(
    spark: SparkSession, root: str, before: str = DEFAULT_CHANGES_FROM, after: str = DEFAULT_CHANGES_TO
) -> DataFrame:
    records = history.patient_records(layers(spark, root).feed("patient_demographics"))
    return history.patient_changes(records, before, after)


def incremental_silver_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the vitals files landed under ``root`` that ``folder`` has not processed yet."""
    merge = incremental.VitalsIncrementalMerge(spark, folder or new_work_dir(spark, "vitals_incremental"))
    merge.process(layers(spark, root).feed("patient_vitals"))
    return merge.stored()


# Refresh ------------------------------------------------------------------


def _adhoc_at() -> dt.datetime:
    return dt.datetime.fromisoformat(ADHOC_RUN_TIME)


def full_refresh(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Build all 22 tables in ``schema`` (a new one by default); row count per table."""
    return refresh.run_refresh(spark, _feeds(spark, root), schema or new_schema(spark, "refresh"), _adhoc_at())


def incremental_refresh(spark: SparkSession, root: str, schema: str, at: dt.datetime | None = None) -> DataFrame:
    """Add the files that landed since the last refresh of ``schema`` to all 22 tables; row count per table."""
    return refresh.run_refresh(spark, _feeds(spark, root), schema, at or stored.utc_now(), update=True)


def rollback_refresh(spark: SparkSession, schema: str, at: dt.datetime | None = None) -> DataFrame:
    """Put all 22 tables of ``schema`` back to what they were before the last refresh."""
    return refresh.roll_back(spark, schema, at or stored.utc_now())


def audit_tables(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The seven checks on the tables of ``schema``; without one, on those of a new refresh."""
    if schema is None:
        schema = new_schema(spark, "refresh")
        refresh.run_refresh(spark, _feeds(spark, root), schema, _adhoc_at())
    return refresh.audit_tables(spark, schema)


# Landing ------------------------------------------------------------------


UPLOADS = {"patient_demographics": csv_landing.DEMOGRAPHICS_COLUMNS, "hospital_info": csv_landing.HOSPITAL_COLUMNS}


def land_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the uploaded demographics and hospital CSV lines as tables under ``folder``; returns the demographics.

    Each well-formed data line is one row of text. Lines with another number of fields go
    to ``<table>_quarantine``.
    """
    folder = folder or new_work_dir(spark, "uploads")
    lines = layers(spark, root).feed("landing_csv")
    for table, columns in UPLOADS.items():
        csv_landing.write_landed(*csv_landing.land_csv_lines(lines, columns, f"/{table}/"), folder, table)
    return spark.read.parquet(f"{folder}/patient_demographics")


def load_uploads(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Load the uploaded CSV files into one typed table per feed; returns what became of each file's lines.

    Lines with another number of fields than their header go to ``<feed>_quarantine``.
    """
    schema = schema or new_schema(spark, "typed_uploads")
    lines = layers(spark, root).feed("landing_csv")
    reports = []
    for feed, columns in UPLOADS.items():
        landed, quarantined = csv_landing.land_csv_lines(lines, columns, f"/{feed}/")
        rows = _store(spark, schema, feed, "bronze", lines, csv_landing.type_landed(landed, columns))
        held = _store(spark, schema, f"{feed}_quarantine", "bronze", lines, quarantined)
        reports.append(csv_landing.upload_report(lines, feed, rows, held))
    return _store(spark, schema, "uploads", "bronze", lines, reduce(DataFrame.unionByName, reports))


# Streaming ----------------------------------------------------------------


# Each job goes on where it stopped if it is given the same ``folder`` or ``schema`` again.


def _stream_dirs(spark: SparkSession, purpose: str, folder: str | None) -> tuple[str, str]:
    work = folder or new_work_dir(spark, purpose)
    return f"{work}/out", f"{work}/checkpoint"


def stream_vitals_bronze(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream landed vitals files into bronze exactly once; returns the bronze rows written."""
    sink, checkpoint = _stream_dirs(spark, "stream_vitals_bronze", folder)
    stream = streaming.read_stream(spark, root, "patient_vitals.parquet")
    streaming.stream_to_parquet(streaming.bronze_vitals_stream(stream), sink, checkpoint)
    return spark.read.parquet(sink)


def stream_vital_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One alert per streamed reading and breached clinical range."""
    sink, checkpoint = _stream_dirs(spark, "stream_vital_alerts", folder)
    stream = streaming.clean_vitals_stream(streaming.read_stream(spark, root, "patient_vitals.parquet"))
    streaming.stream_to_parquet(streaming.vital_alerts(stream), sink, checkpoint)
    return spark.read.parquet(sink)


def stream_late_vitals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streamed readings that arrived more than two days after their record day."""
    sink, checkpoint = _stream_dirs(spark, "stream_late_vitals", folder)
    stream = streaming.read_stream(spark, root, "patient_vitals.parquet")
    streaming.stream_to_parquet(streaming.late_vitals(stream), sink, checkpoint)
    return spark.read.parquet(sink)


def _cleaned_vitals_stream(spark: SparkSession, root: str) -> DataFrame:
    return streaming.clean_vitals_stream(streaming.read_stream(spark, root, "patient_vitals.parquet"))


def stream_daily_vitals_by_hospital(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Per-day, per-hospital vitals aggregates maintained as files stream in."""
    schema, table = schema or new_schema(spark, "stream_daily_vitals"), "daily_vitals"
    checkpoint = stored.folder_of(spark, schema, f"{table}_checkpoint")
    streaming.stream_to_table(_cleaned_vitals_stream(spark, root), schema, table, checkpoint, streaming.daily_patient_partials)
    return streaming.daily_by_hospital(spark.table(f"{schema}.{table}"))


def stream_demographics_upsert(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Patient table merged from streamed demographics batches, newest record per patient."""
    schema = schema or new_schema(spark, "stream_demographics")
    stream = streaming.read_stream(spark, root, "patient_demographics.parquet")
    streaming.stream_patients(stream, schema, stored.folder_of(spark, schema, "patients_checkpoint"))
    return history.patient_columns(spark.table(f"{schema}.patients"))


def stream_risk_escalations(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Store and return each time a patient's running risk score climbs to the alert threshold."""
    schema, table = schema or new_schema(spark, "stream_risk"), "risk_totals"
    checkpoint = stored.folder_of(spark, schema, f"{table}_checkpoint")
    streaming.stream_to_table(_cleaned_vitals_stream(spark, root), schema, table, checkpoint, streaming.risk_totals)
    totals = spark.table(f"{schema}.{table}")
    found = streaming.risk_escalations(totals, layers(spark, root).dim_patient)
    return _store(spark, schema, "risk_escalations", "gold", totals, found)


def stream_infection_warnings(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Store and return the days on which a patient's blood count and heart rate both point to an infection."""
    schema = schema or new_schema(spark, "stream_infections")
    lab = streaming.read_stream(spark, root, "lab_results.parquet")
    found = {
        "suspicious_tests": (lab, streaming.suspicious_tests),
        "suspicious_readings": (_cleaned_vitals_stream(spark, root), streaming.suspicious_readings),
    }
    for table, (stream, summary) in found.items():
        streaming.stream_to_table(stream, schema, table, stored.folder_of(spark, schema, f"{table}_checkpoint"), summary)
    tests, readings = (spark.table(f"{schema}.{table}") for table in found)
    return _store(spark, schema, "infection_warnings", "gold", tests, streaming.infection_warnings(tests, readings))


# Care ---------------------------------------------------------------------


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return care.care_episodes(lay.silver_diagnosis, lay.silver_lab, lay.silver_vitals)


def discharge_profile(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return care.discharge_profile(lay.feed("patient_outcomes"), lay.silver_diagnosis, lay.silver_vitals)


def comorbidity_pairs(spark: SparkSession, root: str) -> DataFrame:
    return care.comorbidity_pairs(layers(spark, root).silver_diagnosis)


def deidentified_patients(spark: SparkSession, root: str, schema: str | None = None, secret: str | None = None) -> DataFrame:
    """Store and return the extract for research. Without a ``secret``, its pseudonyms match those of no other run."""
    lay = layers(spark, root)
    rows = care.deidentified_patients(lay.dim_patient, lay.fact, secret or secrets.token_hex())
    return _store(spark, schema, "deidentified_patients", "gold", lay.dim_patient, rows)


# Encounters ---------------------------------------------------------------


def encounter_cube(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Store and return encounter totals for every combination of month, hospital, diagnosis and city."""
    lay = layers(spark, root)
    return _store(spark, schema, "encounter_cube", "gold", lay.silver_diagnosis, encounters.encounter_cube(lay.silver_diagnosis, lay.dim_patient))


def fact_encounters(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Store and return every encounter with its facility's id and load at the time."""
    lay = layers(spark, root)
    ids = advanced.hospital_key_lookup(lay.silver_diagnosis, _facilities(lay))
    rows = encounters.fact_encounters(lay.silver_diagnosis, lay.feed("hospital_info"), ids)
    return _store(spark, schema, "fact_encounters", "gold", lay.silver_diagnosis, rows)


def billing_review(spark: SparkSession, root: str) -> DataFrame:
    return encounters.billing_review(layers(spark, root).silver_diagnosis)


def risk_adjusted_readmissions(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return encounters.risk_adjusted_readmissions(lay.feed("patient_outcomes"), lay.silver_diagnosis, lay.dim_patient)


# Approximate, graph, model and lookup jobs --------------------------------


def approx_distinct_patients_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    return advanced.approx_distinct_patients_by_hospital(layers(spark, root).silver_diagnosis)


def approx_vitals_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return advanced.approx_vitals_percentiles(layers(spark, root).silver_vitals)


def approx_daily_unique_patients(spark: SparkSession, root: str) -> DataFrame:
    return advanced.approx_daily_unique_patients(layers(spark, root).silver_vitals)


def doctor_hospital_components(spark: SparkSession, root: str) -> DataFrame:
    return advanced.doctor_hospital_components(layers(spark, root).dim_doctor)


def readmission_risk_model(spark: SparkSession, root: str) -> DataFrame:
    lay = layers(spark, root)
    return model.readmission_risk_model(lay.fact, lay.dim_patient, lay.feed("patient_outcomes"))


def _facilities(lay: Layers) -> DataFrame:
    """Name, id and time of every delivered facility report."""
    return lay.feed("hospital_info").select(
        name_or_unknown("hospital_name").alias("hospital_name"),
        F.upper(F.trim("hospital_id")).alias("hospital_id"),
        parse_utc_timestamp("record_date").alias("_reported"),
    )


def hospital_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned hospital names of the diagnosis, lab and vitals feeds resolved to facility ids."""
    lay = layers(spark, root)
    names = (
        lay.silver_diagnosis.select("hospital_name")
        .unionByName(lay.silver_lab.select("hospital_name"))
        .unionByName(lay.silver_vitals.select("hospital_name"))
    )
    return advanced.hospital_key_lookup(names, _facilities(lay))


def vitals_anomaly_zscore(spark: SparkSession, root: str) -> DataFrame:
    return advanced.vitals_anomaly_zscore(layers(spark, root).silver_vitals)
