"""CSV landing equals Python's own CSV reader on the same lines."""

from __future__ import annotations

import csv
import os

import pandas as pd

from clinmart import jobs
from clinmart.sources.csv_landing import DEMOGRAPHICS_COLUMNS, land_csv_lines
from tests._compare import assert_same_rows, to_pandas


def _reference(lines: pd.DataFrame, part: str) -> pd.DataFrame:
    out = []
    for source, group in lines[lines.source_file.str.contains(part, regex=False)].groupby("source_file"):
        group = group.sort_values("line_no")
        texts = [t.removeprefix("\ufeff").removesuffix("\r") for t in group.line]
        header = next(csv.reader([texts[0]]))
        for line_no, text in zip(group.line_no.iloc[1:], texts[1:]):
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) == len(header):
                row = dict(zip(header, fields))
                out.append(tuple(row.get(c) for c in DEMOGRAPHICS_COLUMNS) + (source, int(line_no)))
    return pd.DataFrame(out, columns=[*DEMOGRAPHICS_COLUMNS, "source_file", "line_no"], dtype=object)


def test_land_csv_matches_python_csv(spark, sf001):
    lines = pd.read_parquet(os.path.join(sf001, "landing_csv.parquet"))
    actual = to_pandas(jobs.land_csv(spark, sf001))
    assert_same_rows(actual, _reference(lines, "/patient_demographics/"))


def test_quoted_fields_and_ragged_lines(spark):
    # Made-up upload lines for the test: a BOM, CR endings, quotes, a blank and a short line.
    header = "\ufeffa,b,c\r"
    rows = [
        ("up/patient_demographics/f.csv", 1, header),
        ("up/patient_demographics/f.csv", 2, '1,"x, ""y""",\r'),
        ("up/patient_demographics/f.csv", 3, ""),
        ("up/patient_demographics/f.csv", 4, "2,only"),
        ("up/patient_demographics/f.csv", 5, ' 3 ,"",z'),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    landed, quarantined = land_csv_lines(lines, ["a", "b", "c"], "/patient_demographics/")
    got = sorted(tuple(r) for r in landed.collect())
    assert got == sorted(
        [
            ("1", 'x, "y"', "", "up/patient_demographics/f.csv", 2),
            (" 3 ", "", "z", "up/patient_demographics/f.csv", 5),
        ]
    )
    assert [(r.line_no, r.field_count) for r in quarantined.collect()] == [(4, 2)]
