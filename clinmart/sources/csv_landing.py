"""Landing uploaded CSV files, held as raw lines, into typed-as-text columnar tables.

Uploads arrive as ``(source_file, line_no, line)`` rows. Each file's first
line is its header. Parsing is done with column expressions: a split on
commas outside double quotes, then unquoting, so every file is parsed in
parallel and no file has to fit in one task's memory. Lines whose field count
differs from the header are kept apart for review instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.functions import is_number_text, to_measure

# Source columns of the two uploaded feeds, in delivery order.
DEMOGRAPHICS_COLUMNS = (
    "patient_id",
    "patient_name",
    "gender",
    "city",
    "record_date",
    "age",
    "income_index",
    "health_score",
    "lifestyle_risk",
    "exercise_hours",
    "sleep_hours",
    "alcohol_index",
    "smoking_index",
    "diet_score",
    "insurance_score",
)
HOSPITAL_COLUMNS = (
    "hospital_id",
    "hospital_name",
    "city",
    "state",
    "record_date",
    "bed_capacity",
    "icu_beds",
    "staff_count",
    "patient_load",
    "equipment_score",
    "avg_wait_time",
    "surgery_count",
    "emergency_cases",
    "infection_rate",
    "utilization_rate",
)

# A comma followed by an even number of double quotes up to the end of the line.
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def clean_line(line: str | Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, r"^\x{FEFF}", ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """CSV fields of one line: split on commas outside quotes, then unquote.

    A quoted field loses its surrounding quotes and each doubled quote inside
    becomes one. Empty fields stay empty strings; nothing is trimmed.
    """
    raw = F.split(line, _COMMA_OUTSIDE_QUOTES, -1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^".*"$') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def land_csv_lines(lines: DataFrame, columns: Sequence[str], feed_path_part: str) -> tuple[DataFrame, DataFrame]:
    """Parse uploaded lines of one feed into rows and quarantined lines.

    ``lines`` holds ``source_file, line_no, line``; files whose path contains
    ``feed_path_part`` are parsed. Returns the landed rows (``columns`` as text,
    then ``source_file, line_no``) and the quarantine (``source_file, line_no,
    line, field_count, expected_fields``) of non-empty data lines whose field
    count differs from the header's.
    """
    feed = lines.filter(F.col("source_file").contains(feed_path_part)).withColumn("line", clean_line("line"))
    headers = feed.filter(F.col("line_no") == 1).select("source_file", split_fields(F.col("line")).alias("header"))
    data = feed.filter((F.col("line_no") > 1) & (F.col("line") != "")).withColumn("fields", split_fields(F.col("line")))
    joined = data.join(headers, "source_file", "left")
    fits = F.size("fields") == F.size("header")
    landed = joined.filter(fits).select(
        *[F.try_element_at(F.col("fields"), F.array_position(F.col("header"), c).cast("int")).alias(c) for c in columns],
        "source_file",
        "line_no",
    )
    quarantined = joined.filter(~fits | F.col("header").isNull()).select(
        "source_file",
        "line_no",
        "line",
        F.size("fields").alias("field_count"),
        F.size("header").alias("expected_fields"),
    )
    return landed, quarantined


def write_landed(landed: DataFrame, quarantined: DataFrame, folder: str, table: str) -> None:
    """Store landed rows and quarantined lines as Parquet tables under ``folder``."""
    landed.write.parquet(f"{folder}/{table}")
    quarantined.write.parquet(f"{folder}/{table}_quarantine")


def type_landed(landed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Landed rows with the measures (all but the first five columns) as DOUBLE.

    Empty fields become NULL. So do other values that aren't numbers; ``unreadable_numbers`` counts those of a row.
    """
    measures = columns[5:]
    unreadable = [F.coalesce((F.col(c) != "") & ~is_number_text(c), F.lit(False)).cast("int") for c in measures]
    return landed.select(
        *columns[:5], *[to_measure(c).alias(c) for c in measures], "source_file", "line_no", reduce(Column.__add__, unreadable).alias("unreadable_numbers")
    )


def upload_report(lines: DataFrame, feed: str, rows: DataFrame, quarantined: DataFrame) -> DataFrame:
    """What became of the data lines of each uploaded file of a feed."""
    files = lines.where(F.col("source_file").contains(f"/{feed}/")).groupBy("source_file").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines"), F.count_if((F.col("line_no") > 1) & (clean_line("line") == "")).alias("blank")
    )
    landed = rows.groupBy("source_file").agg(F.count("*").alias("landed"), F.sum("unreadable_numbers").alias("unreadable_numbers"))
    held = quarantined.groupBy("source_file").agg(F.count("*").alias("quarantined"))
    counts = files.join(landed, "source_file", "left").join(held, "source_file", "left").fillna(0)
    return counts.select("source_file", F.lit(feed).alias("feed"), "data_lines", "landed", "blank", "quarantined", "unreadable_numbers")
