"""Streaming jobs on small arrivals made up for the tests, with stops and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from depotlens.operators.cleaning import clean_orders
from depotlens.plans import inputs, jobs
from depotlens.sources.schemas import ORDER_ENTRIES_SCHEMA, ORDER_TEXT_COLUMNS
from depotlens.streaming import orders as order_streams
from depotlens.streaming import profiles
from depotlens.streaming import targets as target_streams


def _rows(start, dates):
    base = {c: None for c in ORDER_TEXT_COLUMNS}
    out = []
    for i, d in enumerate(dates):
        row = dict(base, date_of_order=d, total_payment="1,000", cogs="800", customer_name="ada")
        out.append(tuple([start + i] + [row[c] for c in ORDER_TEXT_COLUMNS]))
    return out


def test_orders_stream_survives_restarts_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, dest, ck = f"{root}/landing", f"{root}/orders", f"{root}/ck"
    aliases = spark.createDataFrame([], "spelling string, rider string")
    # Three arrivals; the last one carries rows dated before earlier ones and a bad date.
    waves = [
        _rows(1, ["2025-03-01", "2025-03-02"]),
        _rows(10, ["2025-04-01", "2025-04-01"]),
        _rows(20, ["2025-01-15", "soon", "2/1/2025"]),
    ]
    all_rows = []
    for wave in waves:
        all_rows += wave
        spark.createDataFrame(wave, ORDER_ENTRIES_SCHEMA).write.mode("append").parquet(landing)
        order_streams.start_orders_ingest(spark, landing, aliases, dest, ck).awaitTermination()
    # A restart with nothing new must not repeat rows.
    order_streams.start_orders_ingest(spark, landing, aliases, dest, ck).awaitTermination()
    got = sorted(r["sheet_row"] for r in spark.read.parquet(dest).collect())
    batch = clean_orders(spark.createDataFrame(all_rows, ORDER_ENTRIES_SCHEMA), aliases)
    assert got == sorted(r["sheet_row"] for r in batch.collect())
    assert got == [1, 2, 10, 11, 20, 22]


def test_daily_sales_stream_updates_late_days(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, dest, ck = f"{root}/landing", f"{root}/daily", f"{root}/ck"
    aliases = spark.createDataFrame([], "spelling string, rider string")
    for wave in [_rows(1, ["2025-03-01", "2025-03-02"]), _rows(10, ["2025-03-01"])]:
        spark.createDataFrame(wave, ORDER_ENTRIES_SCHEMA).write.mode("append").parquet(landing)
        order_streams.start_daily_sales(spark, landing, aliases, dest, ck).awaitTermination()
    got = {r["order_date"]: (r["orders"], float(r["gmv"])) for r in spark.read.parquet(dest).collect()}
    assert got == {dt.date(2025, 3, 1): (2, 2000.0), dt.date(2025, 3, 2): (1, 1000.0)}


def test_targets_snapshot_keeps_newest_export(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, dest, ck = f"{root}/landing", f"{root}/targets", f"{root}/ck"
    schema = "export_id bigint, exported_at timestamp_ntz, file_name string, body string"
    # Made-up exports; the second arrives twice under another id, and an older
    # export arrives last.
    exports = [
        (1, dt.datetime(2025, 1, 1), "a.csv", "Period,Period Type,Target GMV\n2025-01-01,Daily,100\n"),
        (2, dt.datetime(2025, 2, 1), "b.csv", "Period Type,Period,Target GMV\nDaily,2025-01-01,150\nDaily,2025-01-02,\n"),
        (3, dt.datetime(2025, 2, 1), "b_copy.csv", "Period Type,Period,Target GMV\nDaily,2025-01-01,150\nDaily,2025-01-02,\n"),
        (0, dt.datetime(2024, 12, 1), "old.csv", "Period,Period Type,Target GMV\n2024-12-01,Daily,1\n"),
    ]
    for i, e in enumerate(exports):
        spark.createDataFrame([e], schema).write.mode("append").parquet(landing)
        if i % 2 == 1:
            target_streams.start_targets_refresh(
                spark, landing, spark.read.parquet(landing).schema, dest, ck
            ).awaitTermination()
    target_streams.start_targets_refresh(
        spark, landing, spark.read.parquet(landing).schema, dest, ck
    ).awaitTermination()
    got = sorted(
        (r["export_id"], r["record"], r["period"], r["target_gmv"])
        for r in target_streams.read_snapshot(spark, dest).collect()
    )
    assert [(e, rec, p) for e, rec, p, _ in got] == [
        (3, 1, dt.date(2025, 1, 1)),
        (3, 2, dt.date(2025, 1, 2)),
    ]
    assert [g is None for *_, g in got] == [False, True]


def test_newest_export_without_records_stays_newest(spark, tmp_path):
    # Made-up exports: the newest has a header only, and an older one arrives after it.
    dest = str(tmp_path / "targets")
    schema = "export_id bigint, exported_at timestamp_ntz, file_name string, body string"
    newest = spark.createDataFrame([(2, dt.datetime(2025, 2, 1), "b", "Period,Period Type\n")], schema)
    older = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "a", "Period,Period Type\n2025-01-01,Daily\n")], schema)
    assert target_streams.apply_exports(spark, newest, dest)
    assert not target_streams.apply_exports(spark, older, dest)
    assert target_streams.read_snapshot(spark, dest).count() == 0


def test_orders_from_a_stream_are_read_beside_stored_ones(spark, tmp_path, small_tables):
    raw = inputs.raw_orders(spark, small_tables)
    aliases = inputs.rider_aliases(spark, small_tables)
    stored, stream = str(tmp_path / "orders"), str(tmp_path / "orders_stream")
    jobs.ingest_orders(raw.where("sheet_row % 2 = 0"), aliases, stored)
    batch = jobs.read_cleaned_orders(spark, stored, stream).count()
    landing = str(tmp_path / "landing")
    spark.read.parquet(f"{small_tables}/order_entries.parquet").where("sheet_row % 2 = 1").write.parquet(landing)
    for _ in range(2):
        order_streams.start_orders_ingest(spark, landing, aliases, stream, str(tmp_path / "ck")).awaitTermination()
    both = jobs.read_cleaned_orders(spark, stored, stream)
    assert both.count() == inputs.orders(spark, small_tables).count() > batch
    assert both.select("sheet_row").distinct().count() == both.count()


def test_customer_profiles_equal_a_recount(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, dest, ck = f"{root}/landing", f"{root}/profiles", f"{root}/ck"
    aliases = spark.createDataFrame([], "spelling string, rider string")
    # Sheet rows made up for the test: (row, date, customer, area, product).
    cells = [
        (1, "2025-03-02", "ada", "north", None), (2, "2025-03-02", "ada", "south", "gas"),
        (3, "2025-03-05", "ben", None, None), (4, "2025-03-01", None, "north", "gas"),
        (5, "2024-01-01", "ada", "north", "diesel"), (6, "2031-01-01", "ben", "south", None),
        (7, "2025-03-02", "ada", "south", "diesel"), (8, "soon", "eve", "north", "gas"),
    ]
    names = {"date_of_order": 1, "customer_name": 2, "order_area": 3, "order_type": 4}
    given = {"total_payment": "100", "cogs": "80", "delivery_cost": "5", "order_id": "x"}
    rows = [(c[0], *[c[names[n]] if n in names else given.get(n) for n in ORDER_TEXT_COLUMNS]) for c in cells]
    assert profiles.read_customer_profiles(spark, dest) is None
    # The second arrival repeats rows of the first, and the last one brings nothing new.
    for wave in (rows[:4], rows[2:6], rows[6:], rows):
        spark.createDataFrame(wave, ORDER_ENTRIES_SCHEMA).write.mode("append").parquet(landing)
        profiles.start_customer_profiles(spark, landing, aliases, dest, ck).awaitTermination()
    got = {r["customer"]: tuple(r)[1:] for r in profiles.read_customer_profiles(spark, dest).collect()}
    assert got == {
        "Ada": (dt.date(2024, 1, 1), dt.date(2025, 3, 2), 2, 4, 0, 400, 80, 60, "North", "Diesel"),
        "Ben": (dt.date(2025, 3, 5), dt.date(2031, 1, 1), 2, 2, 0, 200, 40, 30, "South", None),
    }


def test_repeated_profile_batch_changes_nothing(spark):
    dest = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/profiles"
    aliases = spark.createDataFrame([], "spelling string, rider string")
    first, second = (
        clean_orders(spark.createDataFrame(_rows(n, ["2025-03-01", "2025-03-02"]), ORDER_ENTRIES_SCHEMA), aliases)
        for n in (1, 10)
    )
    profiles.add_batch(first, 0, dest)
    profiles.add_batch(second, 1, dest)
    profiles.add_batch(second, 1, dest)
    assert [r["gmv"] for r in profiles.read_customer_profiles(spark, dest).collect()] == [4000]


def test_profiles_keep_a_bit_for_each_row_counted(spark):
    dest = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/profiles"
    aliases = spark.createDataFrame([], "spelling string, rider string")
    # Made-up rows: the second batch repeats rows 60 to 69 of the first and one of its own.
    waves = [_rows(0, ["2025-03-01"] * 70), _rows(60, ["2025-03-01"] * 80) + _rows(139, ["2025-03-01"])]
    for i, wave in enumerate(waves):
        profiles.add_batch(clean_orders(spark.createDataFrame(wave, ORDER_ENTRIES_SCHEMA), aliases), i, dest)
    assert [r["gmv"] for r in profiles.read_customer_profiles(spark, dest).collect()] == [140_000]
    assert spark.read.parquet(f"{dest}/rows-1").count() == 3
