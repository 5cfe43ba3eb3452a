"""Numeric conversions, exact rounding, scores and bands as Column expressions.

Casts use ``try_cast`` or are gated by a pattern first, so bad input becomes
NULL whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinmart.functions._util import as_col

# Digits with an optional fractional part, after trimming spaces.
_ID_TEXT = r"^([0-9]+)(?:\.[0-9]*)?$"
# A decimal number with optional sign, fraction and exponent.
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_id(col: str | Column) -> Column:
    """Identifier text to BIGINT: ``"12"``, ``" 12 "``, ``"12.0"``, ``"12.7"`` give 12.

    Anything else (``P12``, ``1e3``, ``NaN``, empty) and values beyond BIGINT give
    NULL. Numeric inputs are truncated toward zero; NaN gives NULL.
    """
    c = as_col(col)
    text = F.trim(c.cast("string"))
    # Empty, and so no number, where the pattern doesn't match.
    integer_part = F.regexp_extract(text, _ID_TEXT, 1)
    # Large floating-point numbers print with an exponent, so they don't go through text.
    floating = F.typeof(c).isin("double", "float")
    return F.when(floating, c.try_cast("double").try_cast("long")).otherwise(integer_part.try_cast("long"))


def to_measure(col: str | Column) -> Column:
    """Number-as-text to DOUBLE.

    Trimmed decimal or exponent text converts; ``NaN`` in any case gives NaN;
    every other non-NULL text (``n/a``, ``pending``, ``<5``, empty) gives NULL.
    """
    text = F.trim(as_col(col).cast("string"))
    return (
        F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))
        .when(F.lower(text) == "nan", F.lit(float("nan")))
    )


def is_number_text(col: str | Column) -> Column:
    """True where :func:`to_measure` succeeds; NULL for NULL input."""
    text = F.trim(as_col(col).cast("string"))
    return text.rlike(_NUMBER_TEXT) | (F.lower(text) == "nan")


def round_to_int(col: str | Column) -> Column:
    """Round half away from zero to INT; NULL, NaN, infinities and overflow give NULL."""
    c = as_col(col).cast("double")
    return F.when(~F.isnan(c), F.round(c, 0).try_cast("int"))


def cap(col: str | Column, upper) -> Column:
    """Limit from above; NULL stays NULL (unlike ``least``, which would return ``upper``)."""
    c = as_col(col)
    return F.when(c > F.lit(upper), F.lit(upper)).otherwise(c)


def fix_sign(col: str | Column) -> Column:
    """Absolute value; NULL and NaN stay."""
    return F.abs(as_col(col))


def null_out_of_range(col: str | Column, lo, hi) -> Column:
    """Keep values within ``[lo, hi]``; outside values and NaN become NULL."""
    c = as_col(col)
    return F.when(c.between(F.lit(lo), F.lit(hi)) & ~F.isnan(c), c)


def round_half_away(col: str | Column, places: int = 2) -> Column:
    """Round a DOUBLE half away from zero, using the exact binary value of the input.

    ``round`` in Spark rounds the shortest decimal string of a double, so
    ``1.005`` (really ``1.00499999999999989...``) becomes ``1.01``. Here the
    product ``|x| * 10^places`` is computed exactly as ``p + e`` with Dekker's
    two-product (Veltkamp split), so the half-way test sees the true value and
    ``1.005`` becomes ``1.0``. Pure double arithmetic keeps it in generated code.
    NULL stays NULL, NaN and infinities pass through.
    """
    x = as_col(col).cast("double")
    scale = float(10**places)
    ax = F.abs(x)
    p = ax * F.lit(scale)
    split = ax * F.lit(134217729.0)  # 2^27 + 1
    hi = split - (split - ax)
    lo = ax - hi
    # scale < 2^26 needs no split; both partial products below are exact.
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    frac = p % F.lit(1.0)  # fmod is exact; pmod would add 1.0 and round
    whole = p - frac
    up = (frac > 0.5) | ((frac == 0.5) & (err >= 0.0))
    rounded = (whole + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(scale)
    finite = ~F.isnan(x) & (ax < F.lit(float("inf")))
    return F.when(finite, F.when(x < 0, -rounded).otherwise(rounded)).otherwise(x)


def stable_mean(col: str | Column) -> Column:
    """Mean whose value does not depend on the order rows are aggregated in.

    Plain ``avg`` adds doubles in whatever order partitions arrive, so its last
    bit can differ between runs and flip the rounding of a result that lands
    on a half. Here each value's decimal form is summed exactly as DECIMAL,
    the sum is converted to DOUBLE once and divided by the count. NULLs are
    skipped; any NaN gives NaN; no values give NULL. Groups with infinities, or with
    values or sums that DECIMAL(38,18) can't hold, get the plain mean.
    """
    c = as_col(col).cast("double")
    exact_sum = F.try_sum(c.try_cast("decimal(38,18)"))
    exact = F.when(F.max(F.abs(c)) < 1e19, exact_sum.cast("double") / F.count(c))
    return F.coalesce(exact, F.avg(c))


# Values below this size with up to four decimals are added as whole numbers of ten-thousandths:
# BIGINT holds the sum of 900 million of them.
_SHORT_BELOW, _SHORT_UNIT = 1e6, Decimal("0.0001")


def _exact_sum(c: Column) -> Column:
    """Sum of the decimal forms of DOUBLE values as DECIMAL(38,18); NULL if it can't be held.

    Most measures have few decimals. Adding those as BIGINT gives the same sum as DECIMAL in much less time.
    """
    units = F.when(F.abs(c) < _SHORT_BELOW, F.rint(c * 1e4))
    is_short = F.coalesce(units / 1e4 == c, F.lit(False))
    long = F.when(~is_short, c)
    # With these types, adding the two sums keeps every digit.
    short = (F.sum(F.when(is_short, units.try_cast("long"))).cast("decimal(19,0)") * F.lit(_SHORT_UNIT)).cast("decimal(19,4)")
    rest = F.try_sum(long.try_cast("decimal(38,18)")).try_cast("decimal(37,18)")
    zero, any_long = F.lit(0).cast("decimal(1,0)"), F.count(long) > 0
    return (F.coalesce(short, F.when(any_long, zero)) + F.coalesce(rest, F.when(~any_long, zero))).cast("decimal(38,18)")


def mean_parts(col: str | Column) -> Column:
    """Aggregate that holds what :func:`stable_mean` needs, so that means of more rows can be had later."""
    c = as_col(col).cast("double")
    return F.struct(_exact_sum(c).alias("exact"), F.sum(c).alias("plain"), F.count(c).alias("n"), F.max(F.abs(c)).alias("largest"))


def merge_mean_parts(col: str) -> Column:
    """Aggregate of several :func:`mean_parts` into those of all their rows."""
    # A sum that DECIMAL can't hold is NULL although there are values; it must stay so.
    whole = F.count_if((F.col(f"{col}.n") > 0) & F.col(f"{col}.exact").isNull()) == 0
    exact = F.when(whole, F.try_sum(f"{col}.exact"))
    plain, n, largest = F.sum(f"{col}.plain"), F.sum(f"{col}.n"), F.max(f"{col}.largest")
    return F.struct(exact.alias("exact"), plain.alias("plain"), n.alias("n"), largest.alias("largest"))


def mean_of_parts(col: str) -> Column:
    """The mean that :func:`stable_mean` gives for the rows behind :func:`mean_parts`."""
    n = F.nullif(F.col(f"{col}.n"), F.lit(0))
    exact = F.when(F.col(f"{col}.largest") < 1e19, F.col(f"{col}.exact").cast("double") / n)
    return F.coalesce(exact, F.col(f"{col}.plain") / n)


def weighted_score(weights: dict[str, float] | Sequence[tuple[str | Column, float]]) -> Column:
    """Sum of ``weight * coalesce(col, 0)`` added left to right in the given order."""
    items = list(weights.items()) if isinstance(weights, dict) else list(weights)
    total = None
    for col, weight in items:
        term = F.lit(float(weight)) * F.coalesce(as_col(col).cast("double"), F.lit(0.0))
        total = term if total is None else total + term
    return total


# Weights of the gold risk score, applied in this order.
RISK_SCORE_WEIGHTS = (
    ("cholesterol", 0.3),
    ("glucose_level", 0.25),
    ("bmi", 0.2),
    ("severity_score", 0.15),
    ("age", 0.1),
)


def band(col: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by upper edges: value below ``edges[i]`` gets ``labels[i]``, else the last.

    NULL and NaN fail every comparison and take the last label.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    c = as_col(col)
    expr = F.when(c < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


# Body-mass-index bands: upper edges and labels.
BMI_EDGES = (18.5, 25.0, 30.0)
BMI_LABELS = ("Underweight", "Normal", "Overweight", "Obese")

# Risk-score bands: upper edges and labels.
RISK_EDGES = (30.0, 60.0)
RISK_LABELS = ("Low Risk", "Medium Risk", "High Risk")


def bmi_band(col: str | Column, null_label: str | None = None) -> Column:
    """BMI category; NULL and NaN fall into ``Obese`` unless ``null_label`` is given."""
    c = as_col(col)
    banded = band(c, BMI_EDGES, BMI_LABELS)
    if null_label is None:
        return banded
    return F.when(c.isNull() | F.isnan(c), F.lit(null_label)).otherwise(banded)


def risk_band(col: str | Column) -> Column:
    """Risk category of a score: below 30 low, below 60 medium, else (NaN too) high."""
    return band(col, RISK_EDGES, RISK_LABELS)


def uniform_fill(key_cols: Sequence[str | Column], lo: float, hi: float, seed: str = "") -> Column:
    """Repeatable pseudo-random value in ``[lo, hi)`` at two places from a hash of keys.

    The first eight hex digits of an MD5 over the keys give ``u`` in [0, 1),
    so reruns and retried tasks always produce the same value.
    """
    text = F.concat_ws("\u0001", F.lit(seed), *[F.coalesce(as_col(c).cast("string"), F.lit("\u0000")) for c in key_cols])
    u = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    return round_half_away(F.lit(lo) + F.lit(hi - lo) * u, 2)
