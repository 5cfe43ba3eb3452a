"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import math
import time
from decimal import Decimal

from pyspark.sql import functions as F

from clinmart.functions import (
    bmi_band,
    mean_of_parts,
    mean_parts,
    name_or_unknown,
    normalize_gender,
    parse_utc_timestamp,
    risk_band,
    round_half_away,
    round_to_int,
    stable_mean,
    tidy_text,
    to_id,
    to_measure,
    weighted_score,
)


def _one(spark, expr, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round_half_away_uses_exact_binary_value(spark):
    got = _one(spark, lambda c: round_half_away(c, 2), [1.005, 2.675, 96.875, -96.875, 0.125, None, float("nan")], "double")
    assert got[:6] == [1.0, 2.67, 96.88, -96.88, 0.13, None]
    assert math.isnan(got[6])


def test_to_id(spark):
    got = _one(spark, to_id, ["12", " 12 ", "12.0", "12.7", "P12", "1e3", "NaN", "", None, "99999999999999999999"], "string")
    assert got == [12, 12, 12, 12, None, None, None, None, None, None]


def test_to_id_matches_one_pattern_per_value(spark):
    text = str(to_id("v")).lower()
    assert text.count("regexp_extract") == 1 and "rlike" not in text


def test_to_measure(spark):
    got = _one(spark, to_measure, [" 140 ", "1.46e+02", "n/a", "pending", "<5", "", None, "NaN"], "string")
    assert got[:7] == [140.0, 146.0, None, None, None, None, None]
    assert math.isnan(got[7])


def test_tidy_and_names(spark):
    assert _one(spark, tidy_text, [" mARY-ann o'neil ", "José", "###", None], "string") == ["Maryann Oneil", "Jos", "", None]
    got = _one(spark, name_or_unknown, [None, "", "  ", "NaN", " nan ", "###"], "string")
    assert got == ["Unknown", "Unknown", "Unknown", "Unknown", "Nan", ""]


def test_gender(spark):
    got = _one(spark, normalize_gender, ["M", "MALE", "f", " m", "x", None], "string")
    assert got == ["Male", "Male", "Female", "Other", "Other", "Other"]


def test_round_to_int(spark):
    assert _one(spark, round_to_int, [44.5, 90.5, -2.5, None, float("nan")], "double") == [45, 91, -3, None, None]


def test_parse_timestamp(spark):
    got = _one(spark, lambda c: parse_utc_timestamp(c).cast("string"), ["2024-02-29", "2024-02-30", "13/01/2024", "n/a", "2024-01-05 10:11:12"], "string")
    assert got == ["2024-02-29 00:00:00", None, None, None, "2024-01-05 10:11:12"]


def test_bands(spark):
    got = _one(spark, bmi_band, [18.49, 18.5, 25.0, 30.0, None, float("nan")], "double")
    assert got == ["Underweight", "Normal", "Overweight", "Obese", "Obese", "Obese"]
    got = _one(spark, risk_band, [29.99, 30.0, 60.0, float("nan")], "double")
    assert got == ["Low Risk", "Medium Risk", "High Risk", "High Risk"]


def test_weighted_score_counts_null_as_zero(spark):
    df = spark.createDataFrame([(None, None), (400.0, None)], "a double, b double")
    got = [r[0] for r in df.select(weighted_score([("a", 0.3), ("b", 0.25)])).collect()]
    assert got == [0.0, 120.0]


def test_mean_parts_hold_exact_sums(spark):
    nan = float("nan")
    groups = {
        "short": [0.1, 0.2, None, -3.7], "mixed": [0.1, 1e-18, 2e6, 72.123456789], "long": [1 / 3, 2 / 3], "none": [None],
        "nan": [nan, 1.5], "large": [6e19, 6e19], "infinite": [float("inf"), 1.0],
    }
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    means = rows.groupBy("k").agg(mean_parts("v").alias("v"), stable_mean("v").alias("mean"))
    got = {r.k: r for r in means.select("k", "v", "mean", mean_of_parts("v").alias("of_parts")).collect()}
    assert all(str(r.mean) == str(r.of_parts) for r in got.values())
    for k in ("short", "mixed", "long"):
        assert got[k].v.exact == sum(Decimal(repr(v)) for v in groups[k] if v is not None)


def test_mean_parts_take_half_the_time_of_a_decimal_sum(spark):
    rows = spark.range(0, 3_000_000, 1, 2).select((F.col("id") % 3000 / 10).alias("v"))

    def seconds(agg):
        runs = []
        for _ in range(3):
            start = time.monotonic()
            rows.agg(agg).collect()
            runs.append(time.monotonic() - start)
        return min(runs)

    assert 2 * seconds(mean_parts("v")) < seconds(F.sum(F.col("v").cast("decimal(38,18)")))


def test_stable_mean_is_order_independent(spark):
    values = [68.4, 68.5, 68.5, 68.5, 68.4, 68.55]
    a = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    b = spark.createDataFrame([(v,) for v in reversed(values)], "x double").coalesce(1)
    assert a.agg(stable_mean("x")).first()[0] == b.agg(stable_mean("x")).first()[0]
    nan = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert math.isnan(nan.agg(stable_mean("x")).first()[0])


def test_tidy_text_is_not_slowed_by_the_characters_it_deletes(spark):
    # Hospital names made up for the test.
    names = spark.range(400_000).select(F.concat(F.lit("Made Up General Hospital No "), "id").alias("name"))

    def seconds(col):
        runs = []
        for _ in range(4):
            start = time.monotonic()
            names.select(col).write.format("noop").mode("overwrite").save()
            runs.append(time.monotonic() - start)
        return min(runs)

    assert seconds(tidy_text("name")) < 3 * seconds(F.initcap(F.trim("name")))


def test_tidy_text_keeps_letters_digits_and_spaces_only(spark):
    # Every character up to 0x2FF, and one beyond 16 bits.
    chars = [chr(i) for i in [*range(0x300), 0x1F600]]
    kept = _one(spark, tidy_text, [f"A{c}b" for c in chars], "string")
    assert [c for c, k in zip(chars, kept) if k != "Ab"] == [c for c in chars if c.isascii() and (c.isalnum() or c == " ")]
