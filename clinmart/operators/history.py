"""Table history without a transactional storage layer: merges, states and changes.

Merges are expressed as "newest row per key over everything delivered so
far", one aggregation instead of a loop over batches, so rebuilding a table
as of any batch is the same query with a filter, and replaying a batch cannot
change the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.operators.relational import first_per_key


def evolve_schema(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling columns a batch lacks with NULL.

    Column order follows the first batch, then columns only later batches have.
    """
    if not batches:
        raise ValueError("evolve_schema needs at least one batch")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[tuple]) -> DataFrame:
    """Replace target rows whose key matches a newer update and insert new keys.

    ``order`` ranks candidate rows newest first (see
    :func:`clinmart.operators.relational.first_per_key`); the first row per key
    wins. Applying the same updates again changes nothing.
    """
    return newest_per_key(target.unionByName(updates), keys, order)


def newest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[tuple]) -> DataFrame:
    """The first row per key under ``order``; a merge of every delivered row at once."""
    return first_per_key(rows, list(keys), order=list(order))


def audit_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Keys inserted, deleted or updated between two states of a table.

    Columns are compared NULL-safely, skipping ``ignore``. Returns the keys,
    ``change`` and ``changed_columns`` (comma-joined, schema order, updates only).
    Unchanged keys are left out.
    """
    keys = list(keys)
    compared = [c for c in after.columns if c not in keys and c not in ignore]
    b = before.select(*keys, *[F.col(c).alias(f"b_{c}") for c in compared], F.lit(True).alias("_in_before"))
    a = after.select(*keys, *[F.col(c).alias(f"a_{c}") for c in compared], F.lit(True).alias("_in_after"))
    joined = b.join(a, keys, "full_outer")
    differs = {c: ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")) for c in compared}
    changed = F.concat_ws(",", *[F.when(d, F.lit(c)) for c, d in differs.items()])
    any_diff = reduce(lambda x, y: x | y, differs.values(), F.lit(False))
    change = (
        F.when(F.col("_in_before").isNull(), F.lit("inserted"))
        .when(F.col("_in_after").isNull(), F.lit("deleted"))
        .when(any_diff, F.lit("updated"))
    )
    out = joined.select(*keys, change.alias("change"), F.when(change == "updated", changed).alias("changed_columns"))
    return out.filter(F.col("change").isNotNull())
