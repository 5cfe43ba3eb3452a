"""Structured Streaming jobs over landing folders of the vitals and demographics feeds.

Every query reads new files as they land (file source), keeps its progress
and state in a checkpoint folder and writes through sinks that are
exactly-once across restarts: Parquet file sinks, or ``foreachBatch`` writes
into stored tables, which skip a micro-batch that they already hold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinmart.functions import fix_sign, name_or_unknown, text_day, to_id
from clinmart.functions.temporal import utc_wall_time_to_instant
from clinmart.operators.relational import require_not_null
from clinmart.plans.analytics import SCALED_RISK_POINTS, scaled_points
from clinmart.plans.history import merge_patients, patient_records
from clinmart.plans.stored import apply_batch

# Readings landing more than this many hours after their record day began are late.
LATE_AFTER_HOURS = 48
# Lowest and highest value of each measure that raises no alert; None: no limit.
ALERT_LIMITS = {
    "heart_rate": (40.0, 140.0),
    "oxygen_level": (90.0, None),
    "blood_pressure_sys": (None, 180.0),
    "body_temp": (None, 39.0),
}


def read_stream(
    spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files or folders of files landing in ``folder`` whose names match ``file_glob``.

    The schema is taken from the files already there, so a stream never has to
    infer it from a first small batch.
    """
    # A pattern in braces matches both one file and a folder of files; a plain path must be a folder.
    landed = f"{folder}/{{{file_glob}}}"
    schema = spark.read.parquet(landed).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed)


def leading_day(col: str | Column) -> Column:
    """DATE of text starting with a valid ``YYYY-MM-DD``, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(c, 1, 10).try_cast("date"))


def clean_vitals_stream(stream: DataFrame) -> DataFrame:
    """Silver cleaning of streamed readings, without deduplication (it would need unbounded state)."""
    df = require_not_null(stream.withColumn("patient_id", to_id("patient_id")), "patient_id")
    return df.withColumns(
        {
            "hospital_name": name_or_unknown("hospital_name"),
            "heart_rate": fix_sign("heart_rate"),
            "body_temp": fix_sign("body_temp"),
        }
    )


def bronze_vitals_stream(stream: DataFrame) -> DataFrame:
    """Streamed readings with lineage: the time their file landed and the source file."""
    body = [c for c in stream.columns if c not in ("source_file", "landed_at")]
    return require_not_null(
        stream.select(*body, F.col("landed_at").alias("ingestion_timestamp"), "source_file"), "patient_id"
    )


def vital_alerts(stream: DataFrame, limits=ALERT_LIMITS) -> DataFrame:
    """One alert per reading and measure outside its alert limits; NULL and NaN never breach."""
    inf = float("inf")
    checks = [
        F.when(
            ~F.isnan(measure) & ((F.col(measure) < F.lit(-inf if low is None else low)) | (F.col(measure) > F.lit(inf if high is None else high))),
            F.struct(F.lit(measure).alias("measure"), F.col(measure).alias("value")),
        )
        for measure, (low, high) in limits.items()
    ]
    alerts = stream.select("patient_id", "hospital_name", "record_date", "source_file", F.array_compact(F.array(*checks)).alias("b"))
    return alerts.select("patient_id", "hospital_name", "record_date", "source_file", F.inline("b"))


def late_vitals(stream: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Readings that landed more than ``late_after_hours`` after midnight UTC of their record day."""
    midnight = utc_wall_time_to_instant(leading_day("record_date").cast("timestamp_ntz"))
    lag = (F.unix_micros("landed_at") - F.unix_micros(midnight)) / 3.6e9
    return stream.withColumn("lag_hours", lag).filter(F.col("lag_hours") > late_after_hours)


def daily_patient_partials(cleaned: DataFrame) -> DataFrame:
    """Readings and vitals sums per (day, hospital, patient) of one micro-batch.

    They are kept per patient, so that patients are counted once however many batches
    they occur in (:func:`daily_by_hospital`).
    """
    day = leading_day("record_date")
    hr = F.when(~F.isnan("heart_rate"), F.col("heart_rate"))
    ox = F.when(~F.isnan("oxygen_level"), F.col("oxygen_level"))
    return (
        cleaned.withColumn("day", day)
        .filter(F.col("day").isNotNull())
        .groupBy("day", "hospital_name", "patient_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum(hr).alias("hr_sum"),
            F.count(hr).alias("hr_n"),
            F.sum(ox).alias("ox_sum"),
            F.count(ox).alias("ox_n"),
        )
    )


def daily_by_hospital(partials: DataFrame) -> DataFrame:
    """Roll the batches' per-patient sums up to one row per day and hospital."""
    sums = [F.sum(c).alias(c) for c in ("readings", "hr_sum", "hr_n", "ox_sum", "ox_n")]
    patients = partials.groupBy("day", "hospital_name", "patient_id").agg(*sums)
    return patients.groupBy("day", "hospital_name").agg(
        F.sum("readings").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("patients"),
        (F.sum("hr_sum") / F.sum("hr_n")).alias("avg_heart_rate"),
        (F.sum("ox_sum") / F.sum("ox_n")).alias("avg_oxygen_level"),
    )


# Means that the running risk score rests on; age comes from the patient dimension.
RISK_MEASURES = tuple(col for col, _, _ in SCALED_RISK_POINTS if col != "age")
# Sums of the same readings differ in their last digits with the order of rows.
RISK_SLACK = 1e-9
RISK_ALERT = 60


def risk_totals(cleaned: DataFrame) -> DataFrame:
    """Sums and counts of the risk measures per patient and arrival time of one micro-batch."""
    numbers = {m: F.when(~F.isnan(m), F.col(m)) for m in RISK_MEASURES}
    sums = [f(v).alias(f"{m}_{s}") for m, v in numbers.items() for f, s in ((F.sum, "sum"), (F.count, "n"))]
    return cleaned.groupBy("patient_id", "landed_at").agg(*sums)


def risk_escalations(totals: DataFrame, dim_patient: DataFrame, threshold: int = RISK_ALERT) -> DataFrame:
    """Each time a patient's score over all readings so far reaches ``threshold`` from below.

    ``totals`` are the :func:`risk_totals` of all micro-batches. Readings that arrived at the
    same time count together, in whatever batches they came.
    """
    columns = [c for c in totals.columns if c not in ("patient_id", "landed_at")]
    arrivals = totals.groupBy("patient_id", "landed_at").agg(*[F.sum(c).alias(c) for c in columns])
    # A patient has one row per delivery, however many readings it held.
    by_time = Window.partitionBy("patient_id").orderBy("landed_at")
    running = arrivals.select("patient_id", "landed_at", *[F.sum(c).over(by_time).alias(c) for c in columns])
    means = [(F.col(f"{m}_sum") / F.nullif(F.col(f"{m}_n"), F.lit(0))).alias(m) for m in RISK_MEASURES]
    people = dim_patient.select("patient_id", "age")
    scored = running.select("patient_id", "landed_at", *means).join(people, "patient_id", "left")
    scored = scored.select("patient_id", "landed_at", scaled_points(slack=RISK_SLACK).alias("score"))
    scored = scored.withColumn("previous_score", F.lag("score").over(by_time))
    return scored.where((F.col("score") >= threshold) & (F.coalesce("previous_score", F.lit(-1)) < threshold))


# White blood counts outside these limits, and heart rates above this one, may come from an infection.
NORMAL_WBC = (4.0, 12.0)
NORMAL_HEART_RATE = 90.0
INFECTION_DAYS = 2


def suspicious_tests(stream: DataFrame, normal: tuple[float, float] = NORMAL_WBC) -> DataFrame:
    """When the first lab test with a white blood count outside ``normal`` landed, per patient and day."""
    found = (F.col("wbc_count") < normal[0]) | ((F.col("wbc_count") > normal[1]) & ~F.isnan("wbc_count"))
    return _first_landed(stream.withColumn("patient_id", to_id("patient_id")).where(found))


def suspicious_readings(cleaned: DataFrame, normal: float = NORMAL_HEART_RATE) -> DataFrame:
    """When the first reading with a heart rate above ``normal`` landed, per patient and day."""
    return _first_landed(cleaned.where((F.col("heart_rate") > normal) & ~F.isnan("heart_rate")))


def _first_landed(rows: DataFrame) -> DataFrame:
    dated = rows.withColumn("day", text_day("record_date")).where("patient_id IS NOT NULL AND day IS NOT NULL")
    return dated.groupBy("patient_id", "day").agg(F.min("landed_at").alias("landed_at"))


def infection_warnings(tests: DataFrame, readings: DataFrame, days: int = INFECTION_DAYS) -> DataFrame:
    """Days with a suspicious test and a suspicious reading at most ``days`` apart, and when both had first landed.

    The inputs are the days found in all micro-batches, where a day can occur more than once.
    """
    first = F.min("landed_at")
    tested = tests.groupBy("patient_id", F.col("day").alias("test_day")).agg(first.alias("tested_at"))
    near = F.explode(F.sequence(F.date_sub("day", days), F.date_add("day", days)))
    read = readings.groupBy("patient_id", "day").agg(first.alias("read_at")).select("patient_id", near.alias("test_day"), "read_at")
    pairs = tested.join(read, ["patient_id", "test_day"])
    return pairs.groupBy("patient_id", "test_day").agg(F.min(F.greatest("tested_at", "read_at")).alias("warned_at"))


def run_available(stream_writer) -> StreamingQuery:
    """Process everything landed so far, then stop (a scheduled incremental run)."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_to_parquet(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a stream to a Parquet sink, exactly once, until the landed files are done."""
    run_available(df.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink))


def stream_to_table(
    stream: DataFrame,
    schema: str,
    table: str,
    checkpoint: str,
    summary: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None,
) -> None:
    """Add a summary of each micro-batch to a stored table, or merge it in, exactly once.

    ``checkpoint`` must belong to this table alone, since batches are told apart by their number.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, schema, table, str(batch_id), summary(batch), merge)

    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def stream_patients(stream: DataFrame, schema: str, checkpoint: str) -> None:
    """Merge streamed demographics into the stored table ``patients``, batch by batch."""
    records = patient_records(stream).withColumn("ingestion_timestamp", F.col("_landed_at"))
    stream_to_table(records, schema, "patients", checkpoint, lambda batch: batch, merge_patients)
