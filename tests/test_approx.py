"""Approximate distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from depotlens.operators import reviews
from depotlens.plans import inputs

from conftest import data_dir


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_network_estimates_within_tolerance(spark, folder_name):
    o = inputs.orders(spark, os.path.join(data_dir(), folder_name))
    exact = o.agg(*[F.count_distinct(c).alias(c) for c in ["customer", "rider", "area", "station"]]).collect()[0]
    est = reviews.approx_network_size(o).collect()[0]
    for c, n in [("customer", "customers"), ("rider", "riders"), ("area", "areas"), ("station", "stations")]:
        assert abs(est[n] - exact[c]) <= 0.05 * exact[c]


def test_monthly_estimates_within_tolerance(spark):
    o = inputs.orders(spark, os.path.join(data_dir(), "sf0.01"))
    exact = {
        (r["year"], r["month"]): (r["c"], r["n"])
        for r in o.groupBy("year", "month").agg(F.count_distinct("customer").alias("c"), F.count("*").alias("n")).collect()
    }
    for r in reviews.approx_customers_by_month(o).collect():
        c, n = exact[(r["year"], r["month"])]
        assert r["orders"] == n
        assert abs(r["customers"] - c) <= 0.05 * c


def test_estimate_of_no_values_is_zero(spark):
    df = spark.createDataFrame([(None, None, None, None)], "customer string, rider string, area string, station string")
    est = reviews.approx_network_size(df).collect()[0]
    assert tuple(est) == (0.0, 0.0, 0.0, 0.0)
