"""Physical plan checks: no Python UDFs, pruned scans, pushed filters and partition pruning."""

from __future__ import annotations

import os
import re
import tempfile

from depotlens.operators import breakdowns, cube, customers, names, sales
from depotlens.plans import dashboard, inputs, jobs

from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_dashboard_plan(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    for name in ["period_kpis", "customer_status_by_month", "executive_briefing", "kpi_snapshot",
                 "read_target_exports", "normalize_order_text", "monthly_business_review"]:
        plan = _plan(getattr(dashboard, name)(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_scan_reads_only_needed_columns(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    plan = _plan(breakdowns.gmv_by_area(inputs.orders(spark, folder)))
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    read = {field.split(":")[0] for field in schema.split(",")}
    # sheet_row is the key that spreads a single-split sheet over the cores.
    assert read <= {"sheet_row", "date_of_order", "order_area", "total_payment"}


def test_stored_table_prunes_partitions_and_pushes_filters(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "orders")
    jobs.ingest_orders(inputs.raw_orders(spark, folder), inputs.rider_aliases(spark, folder), path)
    o = jobs.read_cleaned_orders(spark, path)
    plan = _plan(sales.period_kpis(o, "2025-11-20"))
    assert "PartitionFilters: [isnotnull(year" in plan and ">= 2025" in plan
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2024-12-31)" in plan or \
        "GreaterThanOrEqual(order_date" in plan


def test_customer_window_is_partitioned(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    plan = _plan(customers.customer_status_by_month(inputs.orders(spark, folder)))
    assert "Window [lead(" in plan and "[customer" in plan


def test_cube_deals_customers_to_more_tasks_as_they_grow(spark, monkeypatch):
    rows = [(2025, 1, "Petrol", "Ikeja", f"Customer {i}", 1, 1, 1, 1, 1) for i in range(1000)]
    columns = ["year", "month", "order_type", "area", "customer", "orders", *cube.MEASURES]
    sales = spark.createDataFrame(rows, columns)
    monkeypatch.setattr(cube, "TASK_ROWS", 100)
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), (\d+)\)", _plan(cube.sales_cube(sales)))
    by_customer = [(re.sub(r"#\d+", "", keys), n) for keys, n in dealt if "customer" in keys]
    assert by_customer == [("customer", "10")]


def test_similar_names_meet_by_one_number(spark):
    counts = spark.createDataFrame([("area", "Ikeja", 2), ("area", "Ikejaa", 1)], "field string, name string, rows bigint")
    plan = _plan(names.similar_names(counts))
    assert re.search(r"Join \[key#\d+L\], \[key#\d+L\]", plan)
