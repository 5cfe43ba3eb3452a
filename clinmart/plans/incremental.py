"""Incremental silver load of vitals files as they land.

State lives in two tables under one folder: the stored silver rows and the
log of processed files. Each increment only appends new files to both, so a
stop at any point is recovered by running the increment again: files already
logged are skipped, and rows already stored are never added twice because
new rows are anti-joined against the stored ones before they are appended.

Stored rows are partitioned by the day of their ``record_date``. Equal rows share
that day, so an increment is compared only with the stored days that it delivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.operators.relational import dedup_exact
from clinmart.plans.silver import silver_vitals

LINEAGE = ("ingestion_timestamp", "source_file")
MEASURES = (
    "heart_rate",
    "blood_pressure_sys",
    "blood_pressure_dia",
    "oxygen_level",
    "body_temp",
    "respiration_rate",
    "glucose_level",
    "cholesterol",
    "bmi",
    "stress_index",
)
# Given to the reader, since a load without rows leaves no file to take the columns from.
STORED_SCHEMA = (
    "patient_id BIGINT, patient_name STRING, hospital_name STRING, record_date STRING, device_type STRING, "
    + ", ".join(f"{c} DOUBLE" for c in MEASURES)
    + ", ingestion_timestamp TIMESTAMP, source_file STRING, record_day DATE"
)
RECORD_DAY = "try_cast(record_date AS DATE)"


def clean_landed_vitals(landed: DataFrame) -> DataFrame:
    """Silver cleaning of landed vitals, stamping each row with its file's arrival time."""
    bronze_like = landed.select(
        *[c for c in landed.columns if c not in ("source_file", "landed_at")],
        F.col("landed_at").alias("ingestion_timestamp"),
        "source_file",
    )
    return silver_vitals(bronze_like.filter(F.col("patient_id").isNotNull()))


class VitalsIncrementalMerge:
    """Append newly landed vitals files to a silver table without ever duplicating rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.rows_path = f"{folder}/rows"
        self.files_path = f"{folder}/processed_files"

    def _read(self, path: str, schema: str | None = None) -> DataFrame | None:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hadoop_path):
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path)

    def stored(self) -> DataFrame | None:
        """The stored silver rows, or None before the first increment."""
        rows = self._read(self.rows_path, STORED_SCHEMA)
        return None if rows is None else rows.drop("record_day")

    def stored_on_days_of(self, rows: DataFrame) -> DataFrame | None:
        """The stored rows whose record day also occurs in ``rows``; other days are not read."""
        stored = self._read(self.rows_path, STORED_SCHEMA)
        if stored is None:
            return None
        # One value per calendar day, however many rows are delivered.
        days = [r[0] for r in rows.select(F.expr(RECORD_DAY)).distinct().collect()]
        same_day = F.col("record_day").isin([d for d in days if d is not None])
        return stored.filter(same_day | F.col("record_day").isNull() if None in days else same_day)

    def process(self, landed: DataFrame) -> None:
        """Store the rows of files not processed before; rerunning it changes nothing."""
        done = self._read(self.files_path)
        fresh = landed if done is None else landed.join(done, "source_file", "left_anti")
        cleaned = clean_landed_vitals(fresh)
        content = [c for c in cleaned.columns if c not in LINEAGE]
        # Within the increment the earliest delivery of each reading wins.
        first = dedup_exact(cleaned, ignore=LINEAGE)
        stored = self.stored_on_days_of(cleaned)
        if stored is not None:
            cond = [first[c].eqNullSafe(stored[c]) for c in content]
            first = first.join(stored.select(*content), cond, "left_anti")
        files = fresh.select("source_file").distinct()
        by_day = first.withColumn("record_day", F.expr(RECORD_DAY)).hint("rebalance", "record_day")
        by_day.write.mode("append").partitionBy("record_day").parquet(self.rows_path)
        files.write.mode("append").parquet(self.files_path)
