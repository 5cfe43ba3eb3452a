"""Daily refresh: 22 stored tables, built whole or brought up to date from newly landed rows.

Tables are built in waves: those of one wave need only tables of earlier waves and are
written at the same time. Each becomes visible under its name as soon as it is complete, and
the run log gets its row at that moment (see :mod:`clinmart.plans.stored`). The log also
decides what a restarted run skips: tables that an unfinished run with the same run time has
already finished.

An update reads only feed files that were not loaded before. Bronze and silver rows are
added beside the stored ones. Means come from stored sums and counts per patient, to which
the new rows' are added, so no reading is read again; facts are redone for patients with new
rows only. Reports are small summaries of the facts and are built anew from them. An update
starts from the tables as the last finished run left them, whatever a failed one did since.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.plans import bronze, gold, reports, silver
from clinmart.plans.stored import folder_of, log_run, read_loads, show_loads, utc_now
from clinmart.sources.feeds import FEEDS, run_time

#: Tables written at the same time; Spark shares the executors out between them.
TABLES_AT_ONCE = 4


@dataclass(frozen=True)
class TableSpec:
    """One table: its stage, the tables it reads, how to build it, and how an update changes it.

    ``update`` is ``add`` (new rows beside the stored ones), ``merge`` (``join`` combines the
    stored table with one built from new rows) or ``build`` (anew from its inputs).
    """

    name: str
    stage: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    update: str = "build"
    join: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def _first_of_both(build: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merges dimensions that keep the smallest or the distinct rows: those of both tables together."""

    def join(stored: DataFrame, new: DataFrame) -> DataFrame:
        return build(stored.unionByName(new))

    return join


def _files(*feeds: DataFrame) -> DataFrame:
    """Every delivered file of the feeds, in the order of :data:`FEEDS`."""
    files = [feed.select(F.lit(name).alias("feed"), "source_file", "landed_at") for name, feed in zip(FEEDS, feeds)]
    return reduce(DataFrame.unionByName, files).distinct()


# Bronze inputs name landed feeds; all other inputs name tables. Tables of the stage "state"
# only serve updates: the loaded files, and sums and counts that new rows are added to.
BUILD_ORDER: tuple[TableSpec, ...] = (
    TableSpec("bronze_hospital", "bronze", ("hospital_info",), bronze.bronze_hospital, "add"),
    TableSpec("bronze_demographics", "bronze", ("patient_demographics",), bronze.bronze_demographics, "add"),
    TableSpec("bronze_diagnosis", "bronze", ("patient_diagnosis",), bronze.bronze_diagnosis, "add"),
    TableSpec("bronze_lab", "bronze", ("lab_results",), bronze.bronze_lab, "add"),
    TableSpec("bronze_vitals", "bronze", ("patient_vitals",), bronze.bronze_vitals, "add"),
    TableSpec("silver_demographics", "silver", ("bronze_demographics",), silver.silver_demographics, "add"),
    TableSpec("silver_hospital", "silver", ("bronze_hospital",), silver.silver_hospital, "add"),
    TableSpec("silver_diagnosis", "silver", ("bronze_diagnosis",), silver.silver_diagnosis, "add"),
    TableSpec("silver_vitals", "silver", ("bronze_vitals",), silver.silver_vitals, "add"),
    TableSpec("silver_lab", "silver", ("bronze_lab",), silver.silver_lab, "add"),
    TableSpec("loaded_files", "state", FEEDS, _files, "add"),
    TableSpec("vitals_totals", "state", ("silver_vitals",), gold.vitals_totals, "merge", gold.merge_totals),
    TableSpec("lab_totals", "state", ("silver_lab",), gold.lab_totals, "merge", gold.merge_totals),
    TableSpec("diagnosis_totals", "state", ("silver_diagnosis",), gold.diagnosis_totals, "merge", gold.merge_totals),
    TableSpec("hospital_visits", "state", ("silver_diagnosis",), reports.hospital_visits, "merge", reports.merge_visits),
    TableSpec("dim_patient", "gold", ("silver_demographics",), gold.dim_patient, "merge", _first_of_both(gold.dim_patient)),
    TableSpec("dim_hospital", "gold", ("silver_hospital",), gold.dim_hospital, "merge", _first_of_both(gold.dim_hospital)),
    TableSpec("dim_doctor", "gold", ("silver_diagnosis",), gold.dim_doctor, "merge", _first_of_both(gold.dim_doctor)),
    TableSpec("dim_date", "gold", ("silver_demographics",), gold.dim_date, "merge", _first_of_both(gold.dim_date)),
    TableSpec(
        "fact_patient_health_metrics",
        "gold",
        ("silver_demographics", "vitals_totals", "lab_totals", "diagnosis_totals"),
        gold.fact_from_totals,
        "patients",
    ),
    TableSpec("gold_bmi_distribution", "gold", ("fact_patient_health_metrics",), reports.gold_bmi_distribution),
    TableSpec(
        "gold_hospital_performance",
        "gold",
        ("fact_patient_health_metrics", "hospital_visits"),
        reports.hospital_performance,
    ),
    TableSpec(
        "gold_patient_health_summary", "gold", ("fact_patient_health_metrics",), reports.gold_patient_health_summary
    ),
    TableSpec("gold_risk_distribution", "gold", ("fact_patient_health_metrics",), reports.gold_risk_distribution),
    TableSpec(
        "metric_health_by_city", "gold", ("fact_patient_health_metrics", "dim_patient"), reports.metric_health_by_city
    ),
    TableSpec(
        "metric_bmi_profile_analysis", "gold", ("fact_patient_health_metrics",), reports.metric_bmi_profile_analysis
    ),
    TableSpec(
        "metric_daily_health_trends",
        "gold",
        ("fact_patient_health_metrics", "dim_date"),
        reports.metric_daily_health_trends,
    ),
)

SPECS = {spec.name: spec for spec in BUILD_ORDER}
TABLE_NAMES = tuple(spec.name for spec in BUILD_ORDER if spec.stage != "state")


def _waves() -> list[list[TableSpec]]:
    level: dict[str, int] = dict.fromkeys(FEEDS, 0)
    for spec in BUILD_ORDER:
        level[spec.name] = 1 + max(level[i] for i in spec.inputs)
    return [[s for s in BUILD_ORDER if level[s.name] == n] for n in range(1, max(level.values()) + 1)]


def run_key(at: dt.datetime) -> str:
    """What the trace ids of all attempts at a run begin with: its run time."""
    return at.strftime("%Y%m%dT%H%M%S")


def _utc(at: dt.datetime) -> dt.datetime:
    return at if at.tzinfo is None else at.astimezone(dt.timezone.utc).replace(tzinfo=None)


Loads = dict[str, list[str]]


def run_history(spark: SparkSession, schema: str) -> tuple[list[Loads], dict[str, Loads]]:
    """From the run log: the tables' loads after each finished run, and those of unfinished ones by run key."""
    finished: list[Loads] = []
    running: dict[str, Loads] = {}
    if spark.catalog.tableExists(f"{schema}.run_log"):
        # One row per table and run.
        log = spark.table(f"{schema}.run_log").where((F.col("status") == "SUCCESS") & F.col("table_name").isin(list(SPECS)))
        for row in log.select("trace_id", "table_name", "loads").orderBy("ended_at").collect():
            key = row.trace_id.split("-")[0]
            tables = running.setdefault(key, {})
            tables[row.table_name] = row.loads.split(",")
            if len(tables) == len(SPECS):
                finished.append(running.pop(key))
    return finished, running


class _Run:
    """One run over the feeds. ``base`` holds the loads it starts from, ``loads`` those of finished tables."""

    def __init__(self, spark: SparkSession, schema: str, feeds: Mapping[str, DataFrame], at: dt.datetime, base: Loads, loads: Loads):
        self.spark, self.schema, self.at, self.base, self.loads = spark, schema, at, base, loads
        self.trace_id = f"{run_key(at)}-{uuid.uuid4().hex}"
        self.feeds = feeds
        if base:
            known = self.read("loaded_files", base["loaded_files"])
            self.feeds = {
                name: feed.join(known.where(F.col("feed") == name), ["source_file", "landed_at"], "left_anti").select(feed.columns)
                for name, feed in feeds.items()
            }
        self.changed = {name for name, feed in self.feeds.items() if not base or not feed.isEmpty()}
        self.changed |= {name for name, now in loads.items() if now != base.get(name)}

    def read(self, table: str, loads: Iterable[str]) -> DataFrame:
        return read_loads(self.spark, self.schema, table, list(loads))

    def now(self, name: str) -> DataFrame:
        return self.read(name, self.loads[name])

    def new(self, name: str) -> DataFrame:
        """Rows that this run adds to a feed or to a table that only grows."""
        if name in self.feeds:
            return self.feeds[name]
        added = [load for load in self.loads[name] if load not in self.base.get(name, ())]
        return self.read(name, added) if added else self.now(name).limit(0)

    def rows(self, spec: TableSpec) -> DataFrame:
        """What this run writes for a table."""
        if spec.update == "build":
            return spec.build(*map(self.now, spec.inputs))
        if spec.update == "patients":
            return self.facts(spec)
        stamp = (run_time(self.at),) if spec.stage == "bronze" else ()
        rows = spec.build(*map(self.new, spec.inputs), *stamp)
        if not self.base:
            return rows
        if spec.update == "merge":
            return spec.join(self.read(spec.name, self.base[spec.name]), rows)
        return self.without_stored(spec, rows) if spec.stage == "silver" else rows

    def facts(self, spec: TableSpec) -> DataFrame:
        people, *totals = map(self.now, spec.inputs)
        if not self.base:
            return spec.build(people, *totals)
        sources = ("silver_demographics", "silver_vitals", "silver_lab", "silver_diagnosis")
        touched = reduce(DataFrame.union, [self.new(s).select("patient_id") for s in sources]).distinct()
        stored = self.read(spec.name, self.base[spec.name]).join(touched, "patient_id", "left_anti")
        return stored.unionByName(spec.build(people.join(touched, "patient_id", "left_semi"), *totals))

    def without_stored(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """New silver rows, less those that a file of the same name has already brought."""
        files = self.read("loaded_files", self.base["loaded_files"]).select("source_file")
        again = files.join(reduce(DataFrame.union, [f.select("source_file") for f in self.feeds.values()]), "source_file", "left_semi").distinct()
        if again.isEmpty():
            return rows
        stored = self.read(spec.name, self.base[spec.name]).join(again, "source_file", "left_semi")
        same = [rows[c].eqNullSafe(stored[c]) for c in rows.columns if c != "ingestion_timestamp"]
        return rows.join(stored, reduce(lambda a, b: a & b, same), "left_anti")

    def build(self, spec: TableSpec) -> None:
        """Write one table, show it and log it; an unchanged one keeps its loads."""
        started, read, counts = utc_now(), 0, None
        try:
            loads = self.base.get(spec.name, [])
            if self.changed.intersection(spec.inputs):
                source = self.new(spec.inputs[0]) if spec.update != "build" and spec.inputs[0] in self.feeds else self.now(spec.inputs[0])
                self.rows(spec).write.parquet(f"{folder_of(self.spark, self.schema, spec.name)}/{self.trace_id}")
                loads = [*(loads if spec.update == "add" else []), self.trace_id]
                read = source.count()
                self.changed.add(spec.name)
            counts = read, self.read(spec.name, loads).count()
            show_loads(self.spark, self.schema, spec.name, loads)
        except Exception as err:
            self.log(spec, started, None, (None, None), "FAILED", str(err), None)
            raise
        self.loads[spec.name] = loads
        self.log(spec, started, utc_now(), counts, "SUCCESS", None, ",".join(loads))

    def log(self, spec: TableSpec, started: dt.datetime, ended: dt.datetime | None, counts: tuple, status: str, error: str | None, loads: str | None) -> None:
        log_run(self.spark, self.schema, self.trace_id, self.at.date(), spec.stage, spec.name, started, ended, *counts, status, error, loads)


def run_refresh(spark: SparkSession, feeds: Mapping[str, DataFrame], schema: str, at: dt.datetime, update: bool = False) -> DataFrame:
    """Build all tables of ``schema`` from the five feeds, or with ``update`` add what landed since the last run.

    ``at`` is the run time of new bronze and silver rows. If a run with the same time stopped
    before its end, only the tables that it left out are built. An update of a schema without
    a finished run builds everything; one without new files changes nothing. Returns
    ``table_name`` and ``row_count`` per table.
    """
    at = _utc(at)
    finished, running = run_history(spark, schema)
    base = finished[-1] if update and finished else {}
    run = _Run(spark, schema, feeds, at, base, running.get(run_key(at), {}))
    for wave in _waves():
        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            list(pool.map(run.build, [spec for spec in wave if spec.name not in run.loads]))
    rows = [(name, run.now(name).count()) for name in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_available(spark: SparkSession, feeds: Mapping[str, DataFrame], schema: str, at: dt.datetime) -> DataFrame:
    """Build every table that can be built from the five feeds, although some feeds may be unusable.

    Tables that fail, and those that need them, stay as they were; the run log tells why. A later run
    with the same time builds only what is missing. Returns ``table_name``, ``status`` (success,
    failed or skipped) and ``row_count`` per table; NULL rows if a table was never built.
    """
    at = _utc(at)
    run = _Run(spark, schema, feeds, at, {}, run_history(spark, schema)[1].get(run_key(at), {}))
    status = dict.fromkeys(run.loads, "success")

    def attempt(spec: TableSpec) -> None:
        missing = [name for name in spec.inputs if name not in FEEDS and name not in run.loads]
        if missing:
            status[spec.name] = "skipped"
            run.log(spec, utc_now(), None, (None, None), "SKIPPED", f"not refreshed: {', '.join(missing)}", None)
            return
        try:
            run.build(spec)
            status[spec.name] = "success"
        except Exception:  # build has logged it
            status[spec.name] = "failed"

    for wave in _waves():
        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            list(pool.map(attempt, [spec for spec in wave if spec.name not in run.loads]))
    tables = {name: f"{schema}.{name}" for name in TABLE_NAMES}
    rows = [(name, status[name], spark.table(t).count() if spark.catalog.tableExists(t) else None) for name, t in tables.items()]
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint")


def roll_back(spark: SparkSession, schema: str, at: dt.datetime) -> DataFrame:
    """Put all tables back to what they were before the run that made them what they are.

    The earlier loads are shown again; nothing is read from the feeds or copied. A rollback that
    stops half-way is completed by running it again. Returns ``table_name``, ``row_count`` and
    ``undone_row_count``, the rows before the rollback.
    """
    finished, _ = run_history(spark, schema)
    made = finished.index(finished[-1]) if finished else 0
    if made == 0:
        raise ValueError(f"{schema} has no earlier run to go back to")
    before, after = finished[-1], finished[made - 1]
    trace_id, rows = f"{run_key(_utc(at))}r-{uuid.uuid4().hex}", []
    for name, loads in after.items():
        started = utc_now()
        show_loads(spark, schema, name, loads)
        counts = [read_loads(spark, schema, name, x).count() for x in (loads, before[name])]
        log_run(spark, schema, trace_id, at.date(), "rollback", name, started, utc_now(), counts[1], counts[0], "SUCCESS", None, ",".join(loads))
        rows.append((name, *counts))
    rows = [r for r in rows if r[0] in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, undone_row_count bigint")


def audit_tables(spark: SparkSession, schema: str) -> DataFrame:
    """The seven checks on the stored tables after a refresh, one row each."""
    bronze_names = [s.name for s in BUILD_ORDER if s.stage == "bronze"]

    def load(name: str) -> DataFrame | None:
        return spark.table(f"{schema}.{name}") if spark.catalog.tableExists(f"{schema}.{name}") else None

    bronze_tables = {name: load(name) for name in bronze_names}
    present = [df for df in bronze_tables.values() if df is not None]
    with_rows = sum(1 for df in present if df.limit(1).count() > 0)
    dim = load("dim_patient")
    fact = load("fact_patient_health_metrics")
    dim_stats = dim.agg(F.count(F.lit(1)), F.count_if(F.col("patient_id").isNull())).first() if dim is not None else (0, 0)
    fact_stats = (
        fact.agg(F.count(F.lit(1)), F.count_if(F.col("risk_score").isNull())).first() if fact is not None else (0, 0)
    )
    n = len(bronze_names)
    rows = [
        ("bronze_tables_exist", len(present), len(present) == n),
        ("bronze_tables_have_data", with_rows, with_rows == n),
        ("dim_patient_exists", int(dim is not None), dim is not None),
        ("dim_patient_not_empty", int(dim_stats[0]), dim_stats[0] > 0),
        ("patient_id_not_null", int(dim_stats[1]), dim is not None and dim_stats[1] == 0),
        ("fact_table_not_empty", int(fact_stats[0]), fact_stats[0] > 0),
        ("risk_score_not_null", int(fact_stats[1]), fact is not None and fact_stats[1] == 0),
    ]
    return spark.createDataFrame(rows, "check_name string, observed bigint, passed boolean")
