"""Data-quality rules, reports and gates.

A rule is a name and a SQL predicate. A NULL predicate result counts as a
failure. Reports are single aggregations over the table, so they cost one
scan whatever the number of rules, and only their few result rows reach the
Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinmart.functions import is_number_text, to_measure
from clinmart.functions import null_out_of_range as _null_outside


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate that a row must satisfy."""

    name: str
    predicate: str

    def passes(self) -> Column:
        """True only when the predicate is true; NULL counts as failing."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def drop_failing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows that pass every rule."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passes()
    return df.filter(cond)


def rule_report(df: DataFrame, rules: Sequence[Rule], table_name: str | None = None) -> DataFrame:
    """Passes and failures per rule, without dropping rows, in one aggregation.

    Returns ``table_name, rule_name, passed, failed`` (``table_name`` only when
    given); ``passed + failed`` equals the row count.
    """
    aggs = []
    for i, rule in enumerate(rules):
        aggs.append(F.count_if(rule.passes()).alias(f"p{i}"))
        aggs.append(F.count_if(~rule.passes()).alias(f"f{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(r.name).alias("rule_name"), F.col(f"p{i}").alias("passed"), F.col(f"f{i}").alias("failed"))
            for i, r in enumerate(rules)
        ]
    )
    out = counts.select(F.inline(rows))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def error_log(df: DataFrame, rules: Sequence[Rule], feed: str, at: Column, content: Sequence[str] | None = None) -> DataFrame:
    """Rows failing any rule, with lineage, the failed rule names and the row as JSON.

    ``content`` names the columns serialised into ``row_json`` (default: all but
    lineage); NULL values appear as JSON ``null``.
    """
    content = list(content) if content is not None else [c for c in df.columns if c not in ("source_file", "landed_at")]
    failed = F.concat_ws(",", *[F.when(~r.passes(), F.lit(r.name)) for r in rules])
    any_failed = F.lit(False)
    for r in rules:
        any_failed = any_failed | ~r.passes()
    row_json = F.to_json(F.struct(*[F.col(c) for c in content]), {"ignoreNullFields": "false"})
    return df.filter(any_failed).select(
        F.lit(feed).alias("feed"),
        F.col("source_file"),
        at.alias("ingestion_timestamp"),
        failed.alias("failed_rules"),
        row_json.alias("row_json"),
    )


def null_out_of_range(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Set values outside inclusive bounds (and NaN) to NULL; every row is kept."""
    return df.withColumns({c: _null_outside(c, lo, hi) for c, (lo, hi) in bounds.items()})


@dataclass(frozen=True)
class NullLimit:
    """Largest acceptable share of NULLs in a column, and whether a breach is critical."""

    max_rate: float
    critical: bool = False


class QualityGateError(RuntimeError):
    """Raised when a critical quality limit is breached; carries the report rows."""

    def __init__(self, message: str, report: list):
        super().__init__(message)
        self.report = report


def null_rate_report(df: DataFrame, limits: Mapping[str, NullLimit]) -> DataFrame:
    """``column_name, null_rate, max_rate, breached, critical`` per limited column.

    NaN is not NULL. Computed in one aggregation; an empty table has rate NULL
    and is not breached.
    """
    names = list(limits)
    rates = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(f"r{i}") for i, c in enumerate(names)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"r{i}").alias("null_rate"),
                F.lit(float(limits[c].max_rate)).alias("max_rate"),
                F.coalesce(F.col(f"r{i}") > F.lit(float(limits[c].max_rate)), F.lit(False)).alias("breached"),
                F.lit(bool(limits[c].critical)).alias("critical"),
            )
            for i, c in enumerate(names)
        ]
    )
    return rates.select(F.inline(rows))


def enforce_null_limits(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` if a NULL-rate report holds a critical breach."""
    rows = report.collect()  # one per limited column
    bad = [r.column_name for r in rows if r.breached and r.critical]
    if bad:
        raise QualityGateError(f"critical NULL-rate limit breached for {', '.join(bad)}", rows)


def duplicate_rate_report(df: DataFrame, key: str | None, max_rate: float, label: str | None = None) -> DataFrame:
    """Share of exact duplicate rows and count of rows repeating a key.

    ``rows`` counts every row; ``duplicate_rows`` is rows minus distinct rows over
    all columns; ``repeated_key_rows`` is non-NULL-key rows minus distinct
    non-NULL keys (NULL without ``key``). The table is read once: identical rows are
    counted together, and all figures follow from these counts.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    by_key = copies.groupBy((F.col(key) if key is not None else F.lit(None)).alias("_key")).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    keyed_rows = F.sum(F.when(F.col("_key").isNotNull(), F.col("_rows")).otherwise(0))
    repeated = F.coalesce(keyed_rows - F.count("_key"), F.lit(0)) if key is not None else F.lit(None)
    out = by_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), F.lit(0)).cast("long").alias("duplicate_rows"),
        repeated.cast("long").alias("repeated_key_rows"),
    ).select(
        *([F.lit(label).alias("feed")] if label is not None else []),
        "rows",
        "duplicate_rows",
        F.when(F.col("rows") > 0, F.col("duplicate_rows") / F.col("rows")).alias("duplicate_rate"),
        "repeated_key_rows",
    )
    return out.withColumn("breached", F.coalesce(F.col("duplicate_rate") > F.lit(float(max_rate)), F.lit(False)))


def conform_schema(df: DataFrame, targets: Mapping[str, T.DataType]) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to declared types and count values that failed.

    Returns the conformed rows and a report ``column_name, non_null_values,
    failed_values``. DOUBLE targets accept decimal and exponent text and ``NaN``
    in any case; other targets use ``try_cast``.
    """
    conversions: dict[str, Column] = {}
    ok: dict[str, Column] = {}
    for c, dtype in targets.items():
        if isinstance(dtype, T.DoubleType):
            conversions[c] = to_measure(c)
            ok[c] = is_number_text(c)
        else:
            conversions[c] = F.col(c).try_cast(dtype)
            ok[c] = conversions[c].isNotNull()
    conformed = df.withColumns(conversions)
    aggs = []
    for i, c in enumerate(targets):
        aggs.append(F.count(F.col(c)).alias(f"n{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~ok[c]).alias(f"f{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("non_null_values"),
                F.col(f"f{i}").alias("failed_values"),
            )
            for i, c in enumerate(targets)
        ]
    )
    return conformed, counts.select(F.inline(rows))
