"""Row filters, keyed summaries, joins and deduplication on DataFrames.

Keyed selections ("one row per key") are written as aggregations of a struct
rather than as windows: the aggregation is combined map-side, so a key that
holds a third of all rows still reaches the shuffle as one row per task
instead of landing whole in one window partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinmart.functions import stable_mean


def require_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows whose named columns are all non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def filter_range(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Keep rows whose values lie within inclusive bounds; NULL and NaN are dropped."""
    cond = F.lit(True)
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    for c, (lo, hi) in bounds.items():
        cond = cond & F.col(c).between(F.lit(lo), F.lit(hi))
        if isinstance(types[c.lower()], (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
    return df.filter(cond)


def has_column(df: DataFrame, name: str) -> bool:
    """Case-insensitive column test, matching Spark's default resolution."""
    return name.lower() in {c.lower() for c in df.columns}


def filter_if_present(df: DataFrame, col: str, predicate: Column) -> DataFrame:
    """Apply ``predicate`` only when ``col`` exists (names compared ignoring case)."""
    return df.filter(predicate) if has_column(df, col) else df


def mean_by_key(df: DataFrame, key: str | Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per-key mean of each measure, keeping the measure names.

    NULLs are skipped and NaN propagates. Means are order-independent
    (:func:`clinmart.functions.stable_mean`), so reruns give identical values.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[stable_mean(m).alias(m) for m in measures])


def attach_summaries(base: DataFrame, key: str, *summaries: DataFrame) -> DataFrame:
    """Left-join one-row-per-key summaries; the base row count is unchanged."""
    out = base
    for s in summaries:
        out = out.join(s, on=key, how="left")
    return out


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner join to a dimension on ``key``; NULL keys drop out."""
    return fact.join(dim, on=key, how="inner")


def dedup_exact(df: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """Remove identical rows. With ``ignore``, rows equal on the other columns
    collapse and keep the smallest values of the ignored columns taken together.
    """
    ignore = [c for c in ignore if c in df.columns]
    if not ignore:
        return df.dropDuplicates()
    keep = [c for c in df.columns if c not in ignore]
    return first_per_key(df, keep, order=[(c, True) for c in ignore])


def dedup_by_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the smallest by ``order`` (default: the remaining
    columns in schema order), NULLs first, strings by code point. Repeatable,
    unlike ``dropDuplicates(keys)``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    return first_per_key(df, keys, order=[(c, True) for c in order])


def _sort_fields(df: DataFrame, order: Sequence[tuple]) -> list[Column]:
    """Struct fields whose ascending, NULLs-first order realises ``order``.

    Each entry is ``(column, ascending)`` or ``(column, ascending, nulls_last)``.
    Descending order is supported for numeric, date and timestamp columns.
    """
    fields: list[Column] = []
    for i, entry in enumerate(order):
        name, ascending = entry[0], entry[1]
        nulls_last = entry[2] if len(entry) > 2 else not ascending
        c = F.col(name)
        if nulls_last:
            fields.append(c.isNull().alias(f"_n{i}"))
        if ascending:
            fields.append(c.alias(f"_v{i}"))
        else:
            dtype = df.schema[name].dataType
            if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
                value = -F.unix_micros(c.cast("timestamp"))
            elif isinstance(dtype, T.DateType):
                value = -F.unix_date(c)
            elif isinstance(dtype, T.NumericType):
                value = -c
            else:
                raise TypeError(f"descending order is not supported for {dtype} column {name}")
            fields.append(value.alias(f"_v{i}"))
    return fields


def row_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[tuple]) -> Column:
    """A struct that sorts rows by ``order``, then by the columns outside ``keys``, and holds those as ``_row``."""
    rest = [c for c in df.columns if c not in keys]
    named = {e[0] for e in order}
    tiebreak = [(c, True) for c in rest if c not in named]
    return F.struct(*_sort_fields(df, [*order, *tiebreak]), F.struct(*[F.col(c) for c in rest]).alias("_row"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple]) -> DataFrame:
    """Keep the first row per key under ``order``, then the remaining columns ascending.

    Implemented as ``min(struct(sort fields, row))`` per key: an aggregation that
    Spark combines map-side, so hot keys never gather in one task.
    """
    keys = list(keys)
    best = df.groupBy(*keys).agg(F.min(row_in_order(df, keys, order)).alias("_best"))
    return best.select(*keys, *[F.col("_best._row")[c].alias(c) for c in df.columns if c not in keys]).select(*df.columns)


def latest_by_key(df: DataFrame, keys: str | Sequence[str], order_by: str = "updated_at") -> DataFrame:
    """Newest row per key by ``order_by`` (NULLs last); ties go to the smallest row.

    Without an ``order_by`` column it falls back to :func:`dedup_by_key`.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if order_by not in df.columns:
        return dedup_by_key(df, keys)
    return first_per_key(df, keys, order=[(order_by, False, True)])


def median_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of the non-NULL values per key, as ``key, median``; NULL keys are left out.

    Approximate percentiles enclose the middle first. Only the values between them are put in
    order, so no task sorts all values of a frequent key. An even number of values gives the
    mean of the middle two.
    """
    counts = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_n"))
    # The percentiles are at most a ten-thousandth of the rows off.
    near = df.groupBy(key).agg(F.count(value).alias("_all"), F.percentile_approx(value, [0.495, 0.505], 10000).alias("_near"))
    low, high = F.col("_near")[0], F.col("_near")[1]
    middle = counts.join(near, key).where(F.col(value) <= high)
    middle = middle.groupBy(key, "_all", F.greatest(value, low).alias("_value")).agg(F.sum("_n").alias("_n"))
    up_to = 2 * F.sum("_n").over(Window.partitionBy(key).orderBy("_value"))
    ends = [F.min(F.when(c, F.col("_value"))) for c in (F.col("_up_to") >= F.col("_all"), F.col("_up_to") > F.col("_all"))]
    return middle.withColumn("_up_to", up_to).groupBy(key).agg(((ends[0] + ends[1]) / 2).alias("median"))
