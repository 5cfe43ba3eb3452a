"""Keyed selection, dedup, merges, change audits and graph components on small rows."""

from __future__ import annotations

from clinmart.operators.history import audit_changes, upsert
from clinmart.operators.relational import dedup_by_key, dedup_exact, first_per_key, latest_by_key


def test_first_per_key_with_hot_key(spark):
    # One key holds most rows, as a continuously monitored patient does.
    rows = [(1, i, f"r{i}") for i in range(500)] + [(2, 5, "b"), (2, 3, "a")]
    df = spark.createDataFrame(rows, "k int, v int, s string").repartition(8)
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], order=[("v", False)]).collect())
    assert got == [(1, 499, "r499"), (2, 5, "b")]


def test_dedup_by_key_nulls_first(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (2, "a")], "k int, s string")
    assert sorted(tuple(r) for r in dedup_by_key(df, "k").collect()) == [(1, None), (2, "a")]


def test_latest_by_key_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (1, "2024-01-02 00:00:00", "y"), (1, "2024-01-01 00:00:00", "z")], "k int, t string, v string"
    ).selectExpr("k", "CAST(t AS TIMESTAMP) AS updated_at", "v")
    assert [r.v for r in latest_by_key(df, "k").collect()] == ["y"]


def test_dedup_exact_with_and_without_lineage(spark):
    df = spark.createDataFrame([(1, "f1"), (1, "f1"), (1, "f2")], "v int, source_file string")
    assert dedup_exact(df).count() == 2
    assert [tuple(r) for r in dedup_exact(df, ignore=["source_file"]).collect()] == [(1, "f1")]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, 1, "old"), (2, 1, "keep")], "k int, ver int, v string")
    updates = spark.createDataFrame([(1, 2, "new"), (3, 1, "ins")], "k int, ver int, v string")
    once = upsert(target, updates, ["k"], [("ver", False)])
    twice = upsert(once, updates, ["k"], [("ver", False)])
    expected = [(1, 2, "new"), (2, 1, "keep"), (3, 1, "ins")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_audit_changes(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, "c", 1.0)], "k int, s string, x double")
    after = spark.createDataFrame([(1, "a", None), (2, "B", 1.0), (4, "d", 2.0)], "k int, s string, x double")
    got = sorted(tuple(r) for r in audit_changes(before, after, ["k"]).collect())
    assert got == [(2, "updated", "s"), (3, "deleted", None), (4, "inserted", None)]


def _components_brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_doctor = {}
    for doctor, hospital in pairs:
        if "Unknown" in (doctor, hospital):
            continue
        find(hospital)
        by_doctor.setdefault(doctor, []).append(hospital)
    for hospitals in by_doctor.values():
        for h in hospitals[1:]:
            parent[find(h)] = find(hospitals[0])
    groups = {}
    for h in parent:
        groups.setdefault(find(h), []).append(h)
    return sorted((h, min(g), len(g)) for g in groups.values() for h in g)
