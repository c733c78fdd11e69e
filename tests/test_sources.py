"""Sheet CSV scans and stored report layouts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from depotlens.plans import inputs, jobs
from depotlens.sources.schemas import ORDER_HEADERS, TARGET_HEADERS
from depotlens.sources.sheets import read_orders_csv, read_targets_csv

from conftest import data_dir


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_orders_csv_binds_padded_reordered_headers(spark):
    headers = list(ORDER_HEADERS)
    # Made-up export: headers padded and reversed, a blank column holding
    # stray data, a quoted comment with a comma, a quote and a line break,
    # and a missing-value token.
    order = list(reversed(headers))
    values = {h: "" for h in headers}
    values.update({"Order ID": "ORD-1", "Date of Order": "2025-03-04", "Customer Name": " ada ",
                   "Comments": '"late, ""very""\nlate"', "Revenue (Total Customer Payment)": '"1,300"',
                   "COGS(naira)": "N/A"})
    header_line = ",".join(f"  {h} " for h in order) + ",  "
    row_line = ",".join(values[h] for h in order) + ",stray"
    df = read_orders_csv(spark, _write(header_line + "\n" + row_line + "\n"))
    r = df.collect()[0]
    assert r["order_id"] == "ORD-1"
    assert r["customer_name"] == " ada "
    assert r["comments"] == 'late, "very"\nlate'
    assert r["total_payment"] == "1,300"
    assert r["cogs"] is None
    assert r["station"] is None


def test_targets_csv_matches_columns(spark):
    header = ",".join(TARGET_HEADERS)
    df = read_targets_csv(spark, _write(header + "\n2025-01-01,Daily,\"1,000\",200,,,,note\n"))
    r = df.collect()[0]
    assert (r["period"], r["period_type"], r["target_gmv"], r["target_revenue"]) == (
        "2025-01-01", "Daily", "1,000", "200"
    )


def test_outreach_lists_are_stored_in_list_order(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lists")
    jobs.write_outreach_lists(inputs.orders(spark, folder), path, dt.date(2025, 11, 20))
    for name, descending in [("active", False), ("at_risk", False), ("churned", True)]:
        files = sorted(
            f for f in os.listdir(os.path.join(path, f"list={name}")) if f.endswith(".parquet")
        )
        days = []
        for f in files:
            part = spark.read.parquet(os.path.join(path, f"list={name}", f))
            days += [r["days_since"] for r in part.select("days_since").collect()]
        assert days == sorted(days, reverse=descending)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("customer").distinct().count()
    assert stored.where(F.col("customer").isNull()).count() == 0


def test_header_cleanup(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["  Period ", "Unnamed: 3", "_c7", "Notes"])
    from depotlens.sources.sheets import drop_unnamed_columns, strip_headers

    assert strip_headers(drop_unnamed_columns(df)).columns == ["Period", "Notes"]


def test_reports_round_trip(spark):
    from depotlens.sources.sinks import write_report

    df = spark.createDataFrame([("a", 1.5), ("b", None)], "k string, v double")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_report(df, f"{folder}/p")
    write_report(df, f"{folder}/c", "csv")
    assert sorted(spark.read.parquet(f"{folder}/p").collect()) == sorted(df.collect())
    back = spark.read.option("header", True).schema("k string, v double").csv(f"{folder}/c")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_period_orders(spark):
    from depotlens.operators.filters import period_orders

    folder = os.path.join(data_dir(), "sf0.001")
    o = inputs.orders(spark, folder)
    n = period_orders(o, "last_month", "2025-11-20").count()
    exact = o.where(F.col("order_date").between(dt.date(2025, 10, 1), dt.date(2025, 10, 31))).count()
    assert n == exact
    open_mtd = period_orders(o, "mtd", "2025-11-20").count()
    closed_mtd = period_orders(o, "mtd", "2025-11-20", close_at_as_of=True).count()
    assert open_mtd >= closed_mtd
