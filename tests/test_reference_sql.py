"""Each query against its DuckDB reference SQL over the same raw tables.

The SQL statements are written independently of the Spark operators,
so agreement on the full tables (and on the table copy with nulls, repeated
rows and repeated keys) checks the cleaning rules and every metric at once.
Rows are compared as multisets; doubles are compared to nine significant
digits because the two engines may sum floating-point values in different
orders.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from depotlens.plans import dashboard, jobs
from depotlens.plans.reference_sql import reference_sql

from conftest import data_dir

QUERIES = {
    "read_orders": dashboard.read_orders,
    "normalize_order_text": dashboard.normalize_order_text,
    "parse_order_dates": dashboard.parse_order_dates_query,
    "parse_order_amounts": dashboard.parse_order_amounts_query,
    "paid_order_margins": dashboard.paid_order_margins,
    "parse_clock_times": dashboard.parse_clock_times_query,
    "delivery_timing": dashboard.delivery_timing,
    "ingest_orders": jobs.ingest_orders_run,
    "rejected_order_rows": jobs.rejected_order_rows_run,
    "ingest_targets": jobs.ingest_targets_run,
    "profile_sources": dashboard.profile_sources,
    "filter_options": dashboard.filter_options,
    "filter_orders": dashboard.filter_orders,
    "filtered_order_count": dashboard.filtered_order_count,
    "period_kpis": dashboard.period_kpis,
    "sales_summary": dashboard.sales_summary,
    "avg_daily_revenue": dashboard.avg_daily_revenue,
    "active_customers": dashboard.active_customers,
    "repeat_rate": dashboard.repeat_rate,
    "period_targets": dashboard.period_targets,
    "week_over_week": dashboard.week_over_week,
    "month_over_month": dashboard.month_over_month,
    "revenue_vs_target": dashboard.revenue_vs_target,
    "ytd_status": dashboard.ytd_status,
    "revenue_trend": dashboard.revenue_trend,
    "sales_tracker_report": jobs.sales_tracker_report_run,
    "revenue_summary": dashboard.revenue_summary,
    "gmv_by_weekday": dashboard.gmv_by_weekday,
    "gmv_by_product": dashboard.gmv_by_product,
    "gmv_by_area": dashboard.gmv_by_area,
    "gmv_by_station": dashboard.gmv_by_station,
    "product_revenue_by_month": dashboard.product_revenue_by_month,
    "product_summary": dashboard.product_summary,
    "volume_by_weekday": dashboard.volume_by_weekday,
    "orders_by_area": dashboard.orders_by_area,
    "weekly_orders_per_customer": dashboard.weekly_orders_per_customer,
    "monthly_reorder_rate": dashboard.monthly_reorder_rate,
    "ltv_by_area": dashboard.ltv_by_area,
    "customer_recency": dashboard.customer_recency,
    "customer_status_counts": dashboard.customer_status_counts,
    "customer_summary": dashboard.customer_summary,
    "top_customers": dashboard.top_customers,
    "top_avg_order_customers": dashboard.top_avg_order_customers,
    "customer_size_distribution": dashboard.customer_size_distribution,
    "customer_status_by_month": dashboard.customer_status_by_month,
    "customer_status_list": dashboard.customer_status_list,
    "customer_primary_area": dashboard.customer_primary_area,
    "customer_outreach_lists": jobs.customer_outreach_lists_run,
    "area_status_counts": dashboard.area_status_counts,
    "area_status_pivot": dashboard.area_status_pivot,
    "area_churn_rate": dashboard.area_churn_rate,
    "area_churn_summary": dashboard.area_churn_summary,
    "area_retention_report": dashboard.area_retention_report,
    "network_size": dashboard.network_size,
    "avg_durations": dashboard.avg_durations,
    "on_time_rate": dashboard.on_time_rate,
    "delivery_time_by_area": dashboard.delivery_time_by_area,
    "rider_delivery_time": dashboard.rider_delivery_time,
    "orders_by_rider": dashboard.orders_by_rider,
    "orders_by_time_slot": dashboard.orders_by_time_slot,
    "delivery_type_split": dashboard.delivery_type_split,
    "rider_scorecard": dashboard.rider_scorecard,
    "executive_totals": dashboard.executive_totals,
    "mtd_performance": dashboard.mtd_performance,
    "gmv_vs_target": dashboard.gmv_vs_target,
    "gmv_mom_growth": dashboard.gmv_mom_growth,
    "gmv_run_rate": dashboard.gmv_run_rate,
    "customer_health": dashboard.customer_health,
    "top_customer": dashboard.top_customer,
    "top_area": dashboard.top_area,
    "top_product": dashboard.top_product,
    "best_day": dashboard.best_day,
    "delivery_performance": dashboard.delivery_performance,
    "delivery_subsidy": dashboard.delivery_subsidy,
    "winback_estimate": dashboard.winback_estimate,
    "label_periods": dashboard.label_periods,
    "monthly_business_review": dashboard.monthly_business_review,
    "daily_kpi_backfill": jobs.daily_kpi_backfill_run,
    "label_money": dashboard.label_money,
    "label_percent": dashboard.label_percent,
    "kpi_snapshot": dashboard.kpi_snapshot,
    "target_coverage_gaps": dashboard.target_coverage_gaps,
    "customer_cohort_retention": dashboard.customer_cohort_retention,
    "area_rider_coverage": dashboard.area_rider_coverage,
    "sales_cube": jobs.sales_cube_run,
    "order_sheet_audit": dashboard.order_sheet_audit,
    "similar_names": dashboard.similar_names,
    "rider_shifts": dashboard.rider_shifts,
    "target_attainment": dashboard.target_attainment,
    "gmv_change_drivers": dashboard.gmv_change_drivers,
    "referral_results": dashboard.referral_results,
}

TABLES = ["order_entries", "rider_aliases", "target_entries", "target_exports"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 4))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("d", v.isoformat())
    return ("s", v)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duckdb(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


# The streaming ingestion shares the batch ingestion's reference; it needs
# arriving files and is checked where those are staged.
STREAMED = {"stream_orders_ingest", "daily_sales_stream"}


def test_every_reference_has_a_query():
    assert set(reference_sql()) - STREAMED <= set(QUERIES)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, name, folder_name):
    folder = os.path.join(data_dir(), folder_name)
    got = QUERIES[name](spark, folder)
    expected = _duckdb(folder, reference_sql()[name])
    got_rows = got.collect()
    assert len(got.columns) == len(expected[0]) if expected else True
    assert _rows(got_rows) == _rows(expected)
