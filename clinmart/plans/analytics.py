"""Clinical analytics over the cleaned feeds and the patient health fact.

All of these are grouped aggregations and key joins. Where a report needs a
per-patient property (vitals, risk flag) it is computed once per patient
first, so joins are one-to-one or one-to-few and never pair every row of a
patient with every other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinmart.functions import RISK_EDGES, parse_utc_timestamp, stable_mean, text_day, utc_date
from clinmart.operators.relational import first_per_key, require_not_null


def _mean_skipping_nan(col: str) -> Column:
    c = F.col(col)
    return stable_mean(F.when(~F.isnan(c), c))


def dim_diagnosis(diagnosis: DataFrame) -> DataFrame:
    """Distinct cleaned diagnosis codes with encounter and distinct patient counts."""
    return (
        require_not_null(diagnosis, "diagnosis_code")
        .groupBy("diagnosis_code")
        .agg(F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_id").alias("patients"))
    )


def diagnosis_metrics(diagnosis: DataFrame) -> DataFrame:
    """Patients, share of all diagnosed patients, encounters and clinical means per code."""
    all_patients = diagnosis.agg(F.count_distinct("patient_id")).scalar()
    per_code = (
        require_not_null(diagnosis, "diagnosis_code")
        .groupBy("diagnosis_code")
        .agg(
            F.count_distinct("patient_id").alias("patients"),
            F.count(F.lit(1)).alias("encounters"),
            stable_mean("severity_score").alias("avg_severity_score"),
            stable_mean("treatment_cost").alias("avg_treatment_cost"),
            stable_mean("recovery_days").alias("avg_recovery_days"),
        )
    )
    return per_code.select(
        "diagnosis_code",
        "patients",
        (F.col("patients") / all_patients).alias("patient_share"),
        "encounters",
        "avg_severity_score",
        "avg_treatment_cost",
        "avg_recovery_days",
    )


def diagnosis_monthly_trend(diagnosis: DataFrame) -> DataFrame:
    """Encounters, distinct patients and mean severity per code and UTC month."""
    dated = require_not_null(diagnosis, "diagnosis_code", "record_date")
    return (
        dated.withColumn("month", F.trunc(utc_date("record_date"), "month"))
        .groupBy("diagnosis_code", "month")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_distinct("patient_id").alias("patients"),
            stable_mean("severity_score").alias("avg_severity_score"),
        )
    )


def _patient_profile(fact: DataFrame) -> DataFrame:
    """One row per patient: its fact vitals (equal on all its rows) and a high-risk flag."""
    return fact.groupBy("patient_id").agg(
        F.max("heart_rate").alias("heart_rate"),
        F.max("blood_pressure_sys").alias("blood_pressure_sys"),
        F.max("oxygen_level").alias("oxygen_level"),
        F.max("bmi").alias("bmi"),
        F.max("glucose_level").alias("glucose_level"),
        F.max("cholesterol").alias("cholesterol"),
        F.max(F.col("risk_score") >= F.lit(RISK_EDGES[-1])).alias("high_risk"),
    )


def hospital_metrics(diagnosis: DataFrame, fact: DataFrame) -> DataFrame:
    """Per diagnosing hospital: patients, doctors, per-patient vitals means, % high risk.

    Each patient counts once per hospital; patients without fact rows count in
    ``patients`` only.
    """
    pairs = diagnosis.select("hospital_name", "patient_id").distinct()
    doctors = diagnosis.groupBy("hospital_name").agg(F.count_distinct("doctor_name").alias("doctors"))
    joined = pairs.join(_patient_profile(fact), "patient_id", "left")
    per_hospital = joined.groupBy("hospital_name").agg(
        F.count(F.lit(1)).alias("patients"),
        stable_mean("heart_rate").alias("avg_heart_rate"),
        stable_mean("blood_pressure_sys").alias("avg_bp_sys"),
        stable_mean("oxygen_level").alias("avg_oxygen_level"),
        F.count_if(F.col("high_risk")).alias("high_risk_patients"),
    )
    return per_hospital.join(doctors, "hospital_name", "left").select(
        "hospital_name",
        "patients",
        "doctors",
        "avg_heart_rate",
        "avg_bp_sys",
        "avg_oxygen_level",
        (F.lit(100.0) * F.col("high_risk_patients") / F.col("patients")).alias("morbidity_pct"),
    )


# Conditional points of the scaled risk score: (input, threshold, points).
SCALED_RISK_POINTS = (
    ("age", 65, 25),
    ("blood_pressure_sys", 140, 25),
    ("bmi", 30, 20),
    ("glucose_level", 126, 15),
    ("cholesterol", 240, 15),
)


def scaled_risk_score(dim_patient: DataFrame, fact: DataFrame, points=SCALED_RISK_POINTS) -> DataFrame:
    """A 0-100 score per patient from conditional points; NULL or NaN inputs earn nothing.

    Like the fact's risk score this is a triage aid, not a validated clinical score.
    """
    profile = _patient_profile(fact)
    joined = dim_patient.select("patient_id", "age").join(profile, "patient_id", "left")
    return joined.select("patient_id", scaled_points(points).alias("scaled_score"))


def scaled_points(points=SCALED_RISK_POINTS, slack: float = 0.0) -> Column:
    """Points for all inputs that reach their threshold, or miss it by ``slack`` at most."""
    total = F.lit(0)
    for col, threshold, pts in points:
        c = F.col(col).cast("double")
        earned = F.when(c.isNotNull() & ~F.isnan(c) & (c >= F.lit(float(threshold) - slack)), F.lit(pts)).otherwise(F.lit(0))
        total = total + earned
    return F.least(F.greatest(total, F.lit(0)), F.lit(100)).cast("int")


def high_risk_patients(scores: DataFrame, dim_patient: DataFrame, threshold: int = 60) -> DataFrame:
    """Patients at or above ``threshold`` with a dense rank by score (1 the highest).

    Scores are integers in 0..100, so the distinct scores form a table of at
    most 101 rows: ranks are computed there and joined back by broadcast,
    instead of ranking every patient in one global window.
    """
    flagged = scores.filter(F.col("scaled_score") >= F.lit(threshold))
    levels = flagged.select("scaled_score").distinct()
    ranked_levels = levels.withColumn(
        "score_rank", F.dense_rank().over(Window.orderBy(F.col("scaled_score").desc())).cast("int")
    )
    named = flagged.join(dim_patient.select("patient_id", "patient_name", "city"), "patient_id", "left")
    return named.join(F.broadcast(ranked_levels), "scaled_score").select(
        "patient_id", "patient_name", "city", "scaled_score", "score_rank"
    )


# Age bands: (label, lowest age, highest age); other ages are "unknown".
AGE_BANDS = (("0-17", 0, 17), ("18-34", 18, 34), ("35-49", 35, 49), ("50-64", 50, 64), ("65+", 65, None))


def age_band(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = c >= F.lit(lo) if hi is None else c.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def population_health_by_age_gender(dim_patient: DataFrame, demographics: DataFrame) -> DataFrame:
    """Patients and mean health, lifestyle and smoking indices per age band and gender."""
    patients = dim_patient.select("patient_id", age_band("age").alias("age_band"), "gender")
    rows = demographics.select("patient_id", "health_score", "lifestyle_risk", "smoking_index")
    return (
        patients.join(rows, "patient_id")
        .groupBy("age_band", "gender")
        .agg(
            F.count_distinct("patient_id").alias("patients"),
            _mean_skipping_nan("health_score").alias("avg_health_score"),
            _mean_skipping_nan("lifestyle_risk").alias("avg_lifestyle_risk"),
            _mean_skipping_nan("smoking_index").alias("avg_smoking_index"),
        )
    )


def doctor_caseload(diagnosis: DataFrame) -> DataFrame:
    """Encounters, patients, mean severity and total cost per doctor and hospital."""
    return (
        require_not_null(diagnosis, "doctor_name")
        .groupBy("doctor_name", "hospital_name")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_distinct("patient_id").alias("patients"),
            stable_mean("severity_score").alias("avg_severity_score"),
            F.sum("treatment_cost").alias("total_treatment_cost"),
        )
    )


def lab_test_cost_summary(lab: DataFrame) -> DataFrame:
    """Tests, patients, total cost and mean sodium per lab test and hospital."""
    return lab.groupBy("lab_test_name", "hospital_name").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("test_cost").alias("total_cost"),
        stable_mean("sodium").alias("avg_sodium"),
    )


# A discharge belongs to a diagnosis made on its day or up to this many days before.
READMISSION_LOOKBACK_DAYS = 30


def readmission_rate_by_diagnosis(diagnosis: DataFrame, outcomes: DataFrame, lookback: int = READMISSION_LOOKBACK_DAYS) -> DataFrame:
    """Thirty-day readmission rate per diagnosis code.

    A range join on (patient, day window): diagnosis days are first reduced to
    distinct (patient, code, day), then matched to discharges through day
    buckets as wide as the window, so each discharge meets only diagnoses of
    its own patient in the two buckets that can overlap its window.
    """
    width = lookback + 1
    days = (
        require_not_null(diagnosis, "diagnosis_code", "record_date")
        .select("patient_id", "diagnosis_code", utc_date("record_date").alias("day"))
        .distinct()
        .withColumn("bucket", F.floor(F.unix_date("day") / width))
    )
    discharges = outcomes.select("patient_id", "discharge_date", "readmitted_30d").distinct()
    probes = discharges.withColumn(
        "bucket",
        F.explode(
            F.array_distinct(
                F.array(
                    F.floor(F.unix_date("discharge_date") / width),
                    F.floor((F.unix_date("discharge_date") - lookback) / width),
                )
            )
        ),
    )
    matched = probes.join(days, ["patient_id", "bucket"]).filter(
        F.col("day").between(F.date_sub("discharge_date", lookback), F.col("discharge_date"))
    )
    per_discharge = matched.groupBy("diagnosis_code", "patient_id", "discharge_date").agg(
        F.max((F.col("readmitted_30d") == 1).cast("int")).alias("readmitted")
    )
    return per_discharge.groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("discharges"),
        F.sum("readmitted").cast("long").alias("readmissions"),
        (F.sum("readmitted") / F.count(F.lit(1))).alias("readmission_rate"),
    )


def patient_encounter_timeline(vitals: DataFrame, lab: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Per patient and day: vitals readings, lab tests, diagnoses and distinct named hospitals."""
    parts = [
        vitals.select("patient_id", text_day("record_date").alias("day"), "hospital_name", F.lit("v").alias("feed")),
        lab.select("patient_id", text_day("record_date").alias("day"), "hospital_name", F.lit("l").alias("feed")),
        diagnosis.select("patient_id", utc_date("record_date").alias("day"), "hospital_name", F.lit("d").alias("feed")),
    ]
    events = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("day").isNotNull())
    named = F.when(F.col("hospital_name") != F.lit("Unknown"), F.col("hospital_name"))
    return events.groupBy("patient_id", "day").agg(
        F.count_if(F.col("feed") == "v").alias("vitals_readings"),
        F.count_if(F.col("feed") == "l").alias("lab_tests"),
        F.count_if(F.col("feed") == "d").alias("diagnoses"),
        F.count_distinct(named).alias("hospitals"),
    )


def hospital_operations_summary(hospital: DataFrame) -> DataFrame:
    """Capacity and utilisation per state and city from each facility's latest report.

    ``hospital`` is the cleaned facility feed still carrying ``landed_at``. The
    latest report per cleaned name has the greatest parsed record date
    (unparsed last), then the greatest ``landed_at``, then the smallest id.
    """
    ordered = hospital.withColumn("_parsed", parse_utc_timestamp("record_date"))
    latest = first_per_key(
        ordered,
        ["hospital_name"],
        order=[("_parsed", False, True), ("landed_at", False, True), ("hospital_id", True)],
    )
    return latest.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.sum("bed_capacity").cast("long").alias("total_beds"),
        F.sum("icu_beds").cast("long").alias("total_icu_beds"),
        _mean_skipping_nan("utilization_rate").alias("avg_utilization_rate"),
        _mean_skipping_nan("infection_rate").alias("avg_infection_rate"),
    )


def conflicting_demographics(demographics: DataFrame) -> DataFrame:
    """Patients whose records disagree on gender, city or age (NULL counts as a value)."""

    def distinct_with_null(col: str) -> Column:
        return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))

    per_patient = demographics.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("records"),
        distinct_with_null("gender").cast("long").alias("genders"),
        distinct_with_null("city").cast("long").alias("cities"),
        distinct_with_null("age").cast("long").alias("ages"),
    )
    return per_patient.filter((F.col("genders") > 1) | (F.col("cities") > 1) | (F.col("ages") > 1))


def run_log_summary(log: DataFrame) -> DataFrame:
    """Refresh history per run day and stage: attempts, successes, failures, time, rows, last error."""
    once = first_per_key(log, ["trace_id", "table_name"], order=[])
    norm = once.withColumns({"stage": F.lower("stage"), "_status": F.lower("status")})
    seconds = F.when(
        F.col("ended_at").isNotNull(), F.unix_micros("ended_at") - F.unix_micros("started_at")
    ) / F.lit(1_000_000.0)
    failed = F.col("_status") == "failed"
    first_line = F.split(F.col("error_message"), "\n").getItem(0)
    last_failure = F.max_by(F.when(failed, first_line), F.when(failed, F.unix_micros("started_at")))
    return norm.groupBy("run_date", "stage").agg(
        F.count_distinct("trace_id").alias("attempts"),
        F.count_if(F.col("_status") == "success").alias("tables_built"),
        F.count_if(failed).alias("failures"),
        F.sum(seconds).alias("total_seconds"),
        F.sum("rows_out").cast("long").alias("rows_out"),
        last_failure.alias("last_error"),
    )


def late_rows_by_feed(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, unparsed dates, late rows (over a day before the batch) and max lag per feed and day."""
    from clinmart.functions import batch_day

    parts = []
    for name, df in feeds.items():
        parts.append(
            df.select(
                F.lit(name).alias("feed"),
                batch_day("source_file").alias("batch_day"),
                utc_date(parse_utc_timestamp("record_date")).alias("record_day"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    lag = F.datediff("batch_day", "record_day")
    return rows.groupBy("feed", "batch_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("record_day").isNull()).alias("unparsed"),
        F.count_if(lag > 1).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
