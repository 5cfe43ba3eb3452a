"""Encounters as facts: drill-down totals, facility load at the time, billing outliers and fair comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinmart.functions import text_day, utc_date
from clinmart.operators.relational import median_by_key
from clinmart.plans.analytics import age_band

CUBE_DIMENSIONS = ("month", "hospital_name", "diagnosis_code", "city")
# An encounter that costs more than this many times the median of its diagnosis is reviewed.
REVIEW_RATIO = 20.0
# A discharge belongs to the hospital of an encounter at most this many days before it.
ATTRIBUTION_DAYS = 30


def delivered_once(silver: DataFrame) -> DataFrame:
    """Cleaned rows without lineage; those that only differ in how they were delivered count once."""
    return silver.drop("ingestion_timestamp", "source_file").distinct()


def _number(col: str) -> Column:
    """The value unless it is NaN."""
    return F.when(~F.isnan(col), F.col(col))


def encounter_cube(diagnosis: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Encounters, patients and cost for every combination of month, hospital, diagnosis and city, with all subtotals.

    ``grouped_by`` names the dimensions of a row; the others are NULL there. Encounters are first
    added up per patient and combination, so the 16 groupings repeat those sums, not the encounters.
    """
    rows = delivered_once(diagnosis).join(dim_patient.select("patient_id", "city"), "patient_id", "left")
    sums = rows.withColumn("month", F.trunc(utc_date("record_date"), "month")).groupBy(*CUBE_DIMENSIONS, "patient_id").agg(
        F.count("*").alias("n"),
        F.sum(_number("treatment_cost")).alias("cost"),
        F.sum(_number("severity_score")).alias("severity"),
        F.count(_number("severity_score")).alias("severity_n"),
    )
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS])
    totals = sums.cube(*CUBE_DIMENSIONS).agg(
        grouped_by.alias("grouped_by"),
        F.sum("n").alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_treatment_cost"),
        (F.sum("severity") / F.nullif(F.sum("severity_n"), F.lit(0))).alias("avg_severity_score"),
    )
    return totals.select("grouped_by", *CUBE_DIMENSIONS, "encounters", "patients", "total_treatment_cost", "avg_severity_score")


def fact_encounters(diagnosis: DataFrame, hospitals: DataFrame, ids: DataFrame) -> DataFrame:
    """Every encounter with its facility's id and what the facility last reported about its load by then.

    ``hospitals`` are the delivered facility reports, ``ids`` gives ``hospital_id`` per ``hospital_name``.
    Reports are looked up once per facility and day, so a large hospital costs no more than its days.
    """
    encounters = delivered_once(diagnosis).withColumn("day", utc_date("record_date")).join(ids.select("hospital_name", "hospital_id"), "hospital_name", "left")
    facility_day = [F.upper(F.trim("hospital_id")).alias("hospital_id"), text_day("record_date").alias("day")]
    load = [F.avg(_number(c)).alias(c) for c in ("utilization_rate", "avg_wait_time")]
    reports = hospitals.groupBy(*facility_day).agg(*load).where("hospital_id IS NOT NULL AND day IS NOT NULL")
    reports = reports.select("hospital_id", "day", F.struct(F.col("day").alias("report_day"), "utilization_rate", "avg_wait_time").alias("report"))
    asked = encounters.select("hospital_id", "day").distinct().withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("hospital_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = asked.unionByName(reports, True).withColumn("report", F.max("report").over(so_far)).where("asked")
    return encounters.join(latest, ["hospital_id", "day"], "left").select(
        "patient_id",
        "day",
        "diagnosis_code",
        "doctor_name",
        "hospital_name",
        "hospital_id",
        "severity_score",
        "treatment_cost",
        "recovery_days",
        "report.report_day",
        "report.utilization_rate",
        "report.avg_wait_time",
    )


def billing_review(diagnosis: DataFrame, ratio: float = REVIEW_RATIO) -> DataFrame:
    """Encounters that cost more than ``ratio`` times the median cost of their diagnosis, suspect ones included in it."""
    rows = delivered_once(diagnosis).where("treatment_cost IS NOT NULL AND NOT isnan(treatment_cost)")
    typical = median_by_key(rows, "diagnosis_code", "treatment_cost").withColumnRenamed("median", "typical_cost").where("typical_cost > 0")
    found = rows.join(typical, "diagnosis_code").where(F.col("treatment_cost") > ratio * F.col("typical_cost"))
    columns = ("patient_id", "record_date", "diagnosis_code", "doctor_name", "hospital_name", "treatment_cost", "typical_cost")
    return found.select(*columns, (F.col("treatment_cost") / F.col("typical_cost")).alias("ratio"))


def risk_adjusted_readmissions(outcomes: DataFrame, diagnosis: DataFrame, dim_patient: DataFrame, days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Each hospital's readmissions beside the number expected for patients of the same age band and gender.

    A discharge belongs to the hospital of the patient's latest encounter in the ``days`` days up to
    it; discharges without one are left out. Patients who aren't in ``dim_patient`` form one group.
    """
    discharges = outcomes.groupBy("patient_id", F.col("discharge_date").alias("day")).agg(F.max("readmitted_30d").alias("readmitted"))
    visits = diagnosis.groupBy("patient_id", utc_date("record_date").alias("day")).agg(F.min("hospital_name").alias("name")).where("day IS NOT NULL")
    visits = visits.select("patient_id", "day", F.struct("day", "name").alias("visit"))
    until = Window.partitionBy("patient_id").orderBy("number").rangeBetween(-days, 0)
    rows = discharges.unionByName(visits, True).withColumn("number", F.unix_date("day")).withColumn("visit", F.max("visit").over(until))
    placed = rows.where("readmitted IS NOT NULL AND visit IS NOT NULL").select("patient_id", "readmitted", F.col("visit.name").alias("hospital_name"))

    people = dim_patient.select("patient_id", age_band("age").alias("age_band"), "gender", F.lit(True).alias("known"))
    group = ["age_band", "gender", "known"]
    counts = placed.join(people, "patient_id", "left").groupBy("hospital_name", *group).agg(F.count("*").alias("n"), F.sum("readmitted").alias("r"))
    # From here on there is one row per hospital and group of patients.
    alike = Window.partitionBy(*group)
    expected = F.col("n") * F.sum("r").over(alike) / F.sum("n").over(alike)
    totals = counts.withColumn("expected", expected).groupBy("hospital_name").agg(
        F.sum("n").alias("discharges"), F.sum("r").alias("readmissions"), F.sum("expected").alias("expected_readmissions")
    )
    return totals.withColumn("ratio", F.col("readmissions") / F.nullif(F.col("expected_readmissions"), F.lit(0.0)))
