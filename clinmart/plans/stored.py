"""Stored tables: Parquet folders that the Spark catalog shows under a name.

Every load of a table writes a new folder, ``<schema folder>/<table>/<load>``, and the name
in the catalog is a view over the folders that make up the table. Switching that view is one
step, so ``spark.table("<schema>.<table>")`` always gives the old rows or the new ones. A load
that adds rows leaves earlier folders as they are. ``<schema>.run_log`` has one
row per table and run; its ``loads`` say which folders the table had after the run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.session import new_work_dir

RUN_LOG_SCHEMA = (
    "trace_id STRING, run_date DATE, stage STRING, table_name STRING, started_at TIMESTAMP, ended_at TIMESTAMP, "
    "rows_in BIGINT, rows_out BIGINT, status STRING, error_message STRING, loads STRING"
)

def new_schema(spark: SparkSession, purpose: str) -> str:
    """A new, empty catalog schema in the shared folder."""
    name = f"{purpose}_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{new_work_dir(spark, purpose)}'")
    return name


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def folder_of(spark: SparkSession, schema: str, table: str) -> str:
    """The folder that holds the loads of a table."""
    return f"{spark.catalog.getDatabase(schema).locationUri}/{table}"


def read_loads(spark: SparkSession, schema: str, table: str, loads: Sequence[str]) -> DataFrame:
    """The rows of some loads of a table."""
    folder = folder_of(spark, schema, table)
    return spark.read.parquet(*[f"{folder}/{load}" for load in loads])


def show_loads(spark: SparkSession, schema: str, table: str, loads: Sequence[str]) -> None:
    """Make these loads the content of ``<schema>.<table>``, in one step."""
    path = f"{folder_of(spark, schema, table)}/{loads[0] if len(loads) == 1 else '{' + ','.join(loads) + '}'}"
    # CREATE OR REPLACE would drop the view first, and readers could find no table.
    verb = "ALTER" if spark.catalog.tableExists(f"{schema}.{table}") else "CREATE"
    spark.sql(f"{verb} VIEW {schema}.{table} AS SELECT * FROM parquet.`{path}`")


def log_run(spark: SparkSession, schema: str, *row: object) -> None:
    """Add one row to the run log, in the order of :data:`RUN_LOG_SCHEMA`."""
    # A folder for each row: tables that end at the same time don't wait for each other.
    folder = folder_of(spark, schema, "run_log")
    spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/{uuid.uuid4().hex}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {schema}.run_log AS SELECT * FROM parquet.`{folder}/*`")


def replace_table(spark: SparkSession, schema: str, table: str, stage: str, source: DataFrame, rows: DataFrame, at: dt.datetime) -> DataFrame:
    """Make ``rows`` the whole content of a stored table, whatever rows and columns it had.

    Readers see the old content until the new one is complete. The run log gets the row counts
    of ``source`` and of the table. Returns the stored table.
    """
    load, started = uuid.uuid4().hex, utc_now()
    rows.write.parquet(f"{folder_of(spark, schema, table)}/{load}")
    show_loads(spark, schema, table, [load])
    stored = spark.table(f"{schema}.{table}")
    log_run(spark, schema, load, at.date(), stage, table, started, utc_now(), source.count(), stored.count(), "SUCCESS", None, load)
    return stored


def apply_batch(
    spark: SparkSession, schema: str, table: str, batch: str, rows: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None
) -> None:
    """Bring a numbered batch into a stored table exactly once, also if it is given again after a stop.

    Its rows are added to the table; with ``merge`` the table becomes ``merge(stored, rows)``,
    where ``stored`` is None at first. Both start from what the last logged batch left.
    """
    loads: list[str] = []
    if spark.catalog.tableExists(f"{schema}.run_log"):
        log = spark.table(f"{schema}.run_log").where((F.col("table_name") == table) & (F.col("status") == "SUCCESS"))
        last = log.agg(F.max_by("loads", "ended_at"), F.coalesce(F.bool_or(F.col("trace_id") == batch), F.lit(False))).first()
        if last[1]:
            return
        loads = last[0].split(",") if last[0] else []
    load, started = uuid.uuid4().hex, utc_now()
    if merge:
        rows = merge(read_loads(spark, schema, table, loads) if loads else None, rows)
        loads = []
    rows.write.parquet(f"{folder_of(spark, schema, table)}/{load}")
    added = read_loads(spark, schema, table, [load]).count()
    loads = [*loads, load]
    show_loads(spark, schema, table, loads)
    log_run(spark, schema, batch, started.date(), "stream", table, started, utc_now(), None, added, "SUCCESS", None, ",".join(loads))
