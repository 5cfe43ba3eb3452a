"""Mixing sources to target weights by iterative proportional fitting.

Token counts are summed for each cell of source, language and topic. Their weights are
raked: scaled in turn so that each of the three marginals meets its targets, until none is
off by more than ``TOLERANCE``. The quotient of fitted and present weight, scaled so that
no large cell needs more than all its documents, is the cell's chance of keeping a document.

A small cell that can't fill its weight is kept whole, and the others are raked again to make up
for it. So a handful of documents of a new source never decides how much of the rest is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinmart.session import ensure_checkpoint_dir

AXES = ("source", "lang", "topic")
SWEEPS_PER_CHECK = 3
MOST_CHECKS = 10
TOLERANCE = 1e-3
#: Cells below this share of the largest cell's tokens don't limit the size of the mix.
SMALL = 0.01
#: So many cells are raked by one task; more are dealt out anew for every marginal.
ONE_TASK = 200_000


def text_form(text: str = "text") -> Column:
    """A document's form, which stands in for its topic where no topic is known: the mark that its text holds most of."""
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    marks = F.array(
        F.struct(count(r" \| ").alias("n"), F.lit("table").alias("form")),
        F.struct(count(r"[#$%&*]{3}").alias("n"), F.lit("symbols").alias("form")),
        F.struct(count(r"!!").alias("n"), F.lit("slogans").alias("form")),
    )
    most = F.array_max(marks)
    return F.when(F.coalesce(most["n"], F.lit(0)) > 20, most["form"]).otherwise("prose")


def mix_to_targets(docs: DataFrame, topic: Column, flatten: dict[str, float], seed: int = 7) -> DataFrame:
    """Choose documents so that source, language and topic have target shares of all tokens.

    ``topic`` is a column expression over ``docs``. The target share of a value is its present
    share to the power ``flatten[axis]``, scaled to a sum of 1: 1 keeps the present shares, 0
    makes all values equal. A value whose documents, all kept, are too few for its target stays below it, and
    the others share the rest by their targets. Tokens are words. Reads ``doc_id``, ``text``, ``source`` and ``lang`` and ignores
    other columns. Returns one row per input row: ``doc_id``, ``source``, ``lang``, ``topic``, ``tokens``,
    ``probability`` (at most 1) and ``chosen``. The choice depends on seed and doc_id alone, so
    repeated rows share it. Null source, language or topic is a value like any other. Texts that
    are null or have no word have 0 tokens and take the chance of their cell; a cell without any
    token is kept. An empty table gives an empty table.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[F.coalesce(c.cast("string"), F.lit("\u0000")).alias(a) for a, c in zip(AXES, (F.col("source"), F.col("lang"), topic))],
        words.alias("tokens"),
    )
    ensure_checkpoint_dir(docs.sparkSession)
    rows = rows.checkpoint()
    cells = rows.groupBy(*AXES).agg(F.sum("tokens").alias("present")).where("present > 0")
    rates = _raked(_with_targets(cells, flatten)).select(*AXES, F.least(F.col("weight") / F.col("most"), F.lit(1.0)).alias("rate"))
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    chosen = rows.join(rates, list(AXES), "left").withColumn("probability", F.coalesce("rate", F.lit(1.0)))
    plain = [F.when(F.col(a) != "\u0000", F.col(a)).alias(a) for a in AXES]
    return chosen.select("doc_id", *plain, "tokens", "probability", (draw < F.col("probability")).alias("chosen"))


def _with_targets(cells: DataFrame, flatten: dict[str, float]) -> DataFrame:
    """Each cell with the target share of its value on every axis; joins stay inside the small cell table."""
    for axis in AXES:
        shares = cells.groupBy(axis).agg(F.pow(F.sum("present").cast("double"), F.lit(float(flatten[axis]))).alias("s"))
        total = shares.agg(F.sum("s")).first()[0] or 1.0
        shares = shares.select(axis, (F.col("s") / F.lit(total)).alias(f"{axis}_target"))
        cells = cells.join(shares, axis)
    return cells.withColumn("weight", F.col("present").cast("double"))


def _raked(cells: DataFrame) -> DataFrame:
    """Scale the weights to one marginal after the other until all are met.

    ``most`` is a cell's weight with all its documents. Cells with a higher ``weight`` count as ``most``.
    """
    cells = cells.withColumn("most", F.lit(float("inf"))).checkpoint()
    count, largest = cells.agg(F.count("*"), F.coalesce(F.max("present"), F.lit(0))).first()
    full = F.col("weight") >= F.col("most")
    if count <= ONE_TASK:
        cells = cells.coalesce(1)
    left = dict.fromkeys(AXES, 1.0)
    for _ in range(MOST_CHECKS):
        for _ in range(SWEEPS_PER_CHECK):
            for axis in AXES:
                value = Window.partitionBy(axis)
                free = F.sum(F.when(~full, F.col("weight"))).over(value)
                room = F.col(f"{axis}_target") * left[axis] - F.coalesce(F.sum(F.when(full, F.col("most"))).over(value), F.lit(0.0))
                cells = cells.withColumn("weight", F.col("weight") * F.when((free > 0) & (room > 0), room / free).otherwise(1.0))
        cells = cells.checkpoint()
        if count <= ONE_TASK:
            cells = cells.coalesce(1)
        scale = cells.where(F.col("present") >= SMALL * largest).agg(F.max(F.col("weight") / F.col("present"))).first()[0]
        if scale is None:
            break
        cells = cells.withColumn("most", F.col("present") * F.lit(scale * (1 + 1e-9)))
        values = [
            cells.groupBy(a).agg(F.sum(F.least("weight", "most")).alias("sum"), F.first(f"{a}_target").alias("target"), F.every(full).alias("short")).select(F.lit(a).alias("axis"), "sum", "target", "short")
            for a in AXES
        ]
        sums = values[0].union(values[1]).union(values[2])
        kept = F.sum(F.when(F.col("short"), F.col("sum")).otherwise(0.0))
        wanted = F.sum(F.when(~F.col("short"), F.col("target")).otherwise(0.0))
        ratio = F.when(~F.col("short"), F.col("sum") / F.col("target"))
        found = sums.groupBy("axis").agg(kept.alias("kept"), wanted.alias("wanted"), F.min(ratio).alias("low"), F.max(ratio).alias("high")).collect()
        left = {r.axis: (1 - r.kept) / r.wanted if r.wanted else 1.0 for r in found}
        if all(r.low is None or max(r.high / left[r.axis] - 1, 1 - r.low / left[r.axis]) < TOLERANCE for r in found):
            break
    return cells
