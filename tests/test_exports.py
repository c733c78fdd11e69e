"""Parsing of whole-sheet CSV exports against Python's csv module as the oracle."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pyarrow.parquet as pq

from depotlens.functions.expressions import NULL_TOKENS
from depotlens.sources.exports import parse_csv_records, read_target_exports
from depotlens.sources.schemas import TARGET_HEADERS

from conftest import data_dir

# Made-up export bodies: padded and reordered headers, a blank column with
# stray data, quoted commas, quotes and line breaks, CRLF, blank lines and a
# line of bare commas.
BODIES = [
    ' Period,Period Type , Target GMV ,,Notes\n2025-01-01,Daily,"1,000",x,"a, ""b""\nc"\n\n,,,,\n',
    "Target GMV,Period,Notes,Period Type\r\n5,2025-01-02,,Daily\r\n7,TBD,NA,Weekly\r\n",
]


def _oracle(body: str) -> list[dict]:
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    header = [h.strip() for h in rows[0]]
    out = []
    for i, r in enumerate(rows[1:], start=1):
        rec = {"record": i}
        for name, col in TARGET_HEADERS.items():
            v = r[header.index(name)] if name in header and header.index(name) < len(r) else None
            rec[col] = None if v in NULL_TOKENS else v
        out.append(rec)
    return out


def _spark_records(spark, bodies):
    df = spark.createDataFrame(
        [(i, dt.datetime(2025, 1, 1), f"f{i}.csv", b) for i, b in enumerate(bodies)],
        "export_id bigint, exported_at timestamp_ntz, file_name string, body string",
    )
    got = {}
    for r in read_target_exports(df).collect():
        got.setdefault(r["export_id"], []).append(
            {"record": r["record"], **{c: r[c] for c in TARGET_HEADERS.values()}}
        )
    return {k: sorted(v, key=lambda x: x["record"]) for k, v in got.items()}


def test_made_up_exports_match_csv_module(spark):
    got = _spark_records(spark, BODIES)
    for i, body in enumerate(BODIES):
        assert got[i] == _oracle(body)


def test_real_exports_match_csv_module(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    table = pq.read_table(os.path.join(folder, "target_exports.parquet")).to_pylist()
    bodies = [r["body"] for r in table]
    got = _spark_records(spark, bodies)
    for i, body in enumerate(bodies):
        assert got[i] == _oracle(body)


def test_empty_and_header_only_exports_give_no_records(spark):
    # Made-up bodies: an empty file and a file with only its header and blank lines.
    got = _spark_records(spark, ["", "Period,Period Type\n\n\n", BODIES[1]])
    assert set(got) == {2}


def test_stray_quotes_and_carriage_returns_keep_records_apart(spark):
    # A made-up export: a quote within a plain field, and a carriage return within another.
    body = 'Period,Notes\n2025-01-01,12" hose\n2025-01-02,a\rb\r\n2025-01-03,"x, ""y"""\n'
    files = spark.createDataFrame([(1, body)], "export_id bigint, body string")
    rows = parse_csv_records(files).orderBy("record").collect()
    assert [list(r.fields) for r in rows] == [
        ["2025-01-01", '12" hose'], ["2025-01-02", "a\rb"], ["2025-01-03", 'x, "y"'],
    ]
