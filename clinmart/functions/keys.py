"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinmart.functions._util import as_col

_NULL_MARK = "\u0000"
_SEPARATOR = "\u0001"


def surrogate_key(*cols: str | Column, length: int = 12) -> Column:
    """Lower-case hex key of ``length`` characters from an MD5 of the given values.

    Equal inputs always give equal keys, so reruns and retried tasks agree and
    exact copies collapse under deduplication. NULL is distinguished from the
    empty string. Twelve characters are 48 bits; collisions become likely only
    beyond about a million distinct records, so raise ``length`` for more.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(as_col(c).cast("string"), F.lit(_NULL_MARK)) for c in cols]
    return F.substring(F.md5(F.concat_ws(_SEPARATOR, *parts)), 1, length)
