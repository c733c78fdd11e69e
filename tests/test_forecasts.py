"""The return forecast against what customers did, and its blindness to later rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotlens.operators.forecasts import FORECAST_AS_OF, HORIZON_DAYS, customer_return_forecast
from depotlens.plans import inputs


def test_beats_one_chance_for_all(spark, medium_tables):
    o = inputs.orders(spark, medium_tables).select("customer", "order_date")
    end = FORECAST_AS_OF + dt.timedelta(days=HORIZON_DAYS)
    later = o.where((F.col("order_date") > FORECAST_AS_OF) & (F.col("order_date") <= end))
    came = {r["customer"] for r in later.select("customer").distinct().collect()}
    known = o.where(F.col("customer").isNotNull() & (F.col("order_date") <= FORECAST_AS_OF))
    last = dict(known.groupBy("customer").agg(F.max("order_date")).collect())
    got = customer_return_forecast(o).collect()
    assert {r["customer"]: r["days_since"] for r in got} == {c: (FORECAST_AS_OF - d).days for c, d in last.items()}
    assert len(got) == len(last) >= 1000
    returned = [float(r["customer"] in came) for r in got]
    mean = sum(returned) / len(got)
    error = sum((r["return_probability"] - y) ** 2 for r, y in zip(got, returned))
    assert error <= 0.83 * sum((mean - y) ** 2 for y in returned)


def _orders(spark, rows):
    return spark.createDataFrame([(c, dt.date.fromisoformat(d)) for c, d in rows], "customer string, order_date date")


def test_later_rows_change_nothing(spark):
    # Customers and dates are made up for the test.
    rows = [("ada", "2025-10-31"), ("ada", "2025-08-01"), ("", "2024-01-01"), (None, "2025-10-01"), ("ben", "0001-01-01")]
    before = customer_return_forecast(_orders(spark, rows)).collect()
    after = customer_return_forecast(_orders(spark, [*rows, ("ada", "2025-11-01"), ("new", "2025-11-02")])).collect()
    assert sorted(before) == sorted(after)
    assert {r["customer"] for r in before} == {"ada", "ben", ""}
    assert all(0 <= r["return_probability"] <= 1 for r in before)


def test_without_a_past_chances_are_even(spark):
    assert customer_return_forecast(_orders(spark, [])).collect() == []
    only = customer_return_forecast(_orders(spark, [("ada", "2025-10-31")])).collect()
    assert [tuple(r) for r in only] == [("ada", 0, pytest.approx(0.5))]
