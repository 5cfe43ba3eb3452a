"""Data catalogue: what the values of each delivered column show about it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.functions import text_day, to_measure

# Share of a column's values that must be numbers or days for the column to count as such.
TYPE_SHARE = 0.9


def catalogue_feeds(feeds: Mapping[str, DataFrame], share: float = TYPE_SHARE) -> DataFrame:
    """How full and how varied each column is, and whether it holds numbers, days or text.

    Missing are NULL, NaN and text of nothing but spaces. Equal values are counted together first,
    so text is read as a number or day once per distinct value.
    """
    counts = reduce(DataFrame.unionByName, [_value_counts(name, feed) for name, feed in feeds.items()])
    number = to_measure("value")
    is_number = (F.col("type") == "number") | ((F.col("type") == "text") & number.isNotNull() & ~F.isnan(number))
    is_day = (F.col("type") == "time") | ((F.col("type") == "text") & text_day("value").isNotNull())

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    there = F.col("value").isNotNull()
    columns = counts.groupBy("feed", "column_name").agg(
        rows(there).alias("present"),
        rows(~there).alias("missing"),
        F.count("value").alias("distinct_values"),
        rows(there & is_number).alias("numbers"),
        rows(there & is_day).alias("days"),
    )
    least = F.greatest(share * F.col("present"), F.lit(1))
    kind = F.when(F.col("numbers") >= least, "number").when(F.col("days") >= least, "day").otherwise("text")
    return columns.withColumn("inferred_type", kind)


def _value_counts(name: str, feed: DataFrame) -> DataFrame:
    """Rows per column and value of a feed, values as text that is the same for equal values only."""
    types = {c: "text" if t == "string" else "time" if t.startswith("timestamp") else "number" for c, t in feed.dtypes}
    as_text = {
        "text": lambda c: F.when(F.trim(c) != "", F.col(c)),
        "time": lambda c: F.unix_micros(F.col(c).cast("timestamp")).cast("string"),
        # Adding 0 turns -0 into 0.
        "number": lambda c: F.when(~F.isnan(c), (F.col(c) + F.lit(0.0)).cast("string")),
    }
    values = feed.select([as_text[types[c]](c).alias(c) for c in feed.columns]).unpivot([], feed.columns, "column_name", "value")
    type_of = F.create_map(*[F.lit(x) for pair in types.items() for x in pair])
    return values.groupBy("column_name", "value").agg(F.count("*").alias("n")).select(
        F.lit(name).alias("feed"), "column_name", type_of[F.col("column_name")].alias("type"), "value", "n"
    )
