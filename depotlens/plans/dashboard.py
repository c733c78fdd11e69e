"""Dashboard queries over a folder of raw sheet tables, one function per view.

Each function takes ``(spark, folder)``, builds the cleaned inputs lazily and
returns the operator's result with the default parameters of the dashboard:
as-of date 2025-11-20, the 10-minute delivery promise, top 8 and so on.  The
operators in ``depotlens.operators`` take any parameters and any cleaned
DataFrame, for example a stored cleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators import breakdowns, customers, filters, forecasts, insights, labels
from depotlens.operators import operations, quality, reviews, sales
from depotlens.operators import names as similar
from depotlens.operators.audit import order_sheet_audit as audit_order_rows
from depotlens.operators.cleaning import (
    TEXT_COLUMNS,
    add_margins,
    add_timing,
    apply_aliases,
    keep_paid_orders,
    normalize_text,
    parse_clock_times,
    parse_order_amounts,
    parse_order_dates,
    rejected_orders,
)
from depotlens.plans import inputs
from depotlens.sources.exports import read_target_exports as parse_target_exports
from depotlens.sources.sheets import profile_sources as profile

# Cleaning steps, each on the raw sheet ------------------------------------


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The orders sheet as text with missing-value tokens made null."""
    return inputs.raw_orders(spark, folder)


def normalize_order_text(spark: SparkSession, folder: str) -> DataFrame:
    raw = inputs.raw_orders(spark, folder).select("sheet_row", *TEXT_COLUMNS)
    cleaned = apply_aliases(normalize_text(raw), inputs.rider_aliases(spark, folder))
    return cleaned.select("sheet_row", *TEXT_COLUMNS.values())


def parse_order_dates_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = inputs.raw_orders(spark, folder).select("sheet_row", "date_of_order")
    return parse_order_dates(raw).select("sheet_row", "order_date", "year", "month", "month_name", "week")


def parse_order_amounts_query(spark: SparkSession, folder: str) -> DataFrame:
    df = parse_order_amounts(inputs.raw_orders(spark, folder))
    return df.select(
        "sheet_row", "unit_cost", "unit_price", "quantity", "delivery_cost", "delivery_fee", "gmv", "cogs"
    )


def paid_order_margins(spark: SparkSession, folder: str) -> DataFrame:
    df = add_margins(keep_paid_orders(parse_order_amounts(inputs.raw_orders(spark, folder))))
    return df.select("sheet_row", "gmv", "revenue", "profit")


def parse_clock_times_query(spark: SparkSession, folder: str) -> DataFrame:
    df = parse_clock_times(inputs.raw_orders(spark, folder))
    return df.select("sheet_row", "order_sec", "start_sec", "done_sec", "order_hour")


def delivery_timing(spark: SparkSession, folder: str) -> DataFrame:
    raw = inputs.raw_orders(spark, folder)
    df = add_timing(parse_order_amounts(parse_clock_times(raw)))
    return df.select(
        "sheet_row", "total_mins", "initiation_mins", "delivery_mins", "on_time", "delivery_type"
    )


def rejected_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_orders(inputs.raw_orders(spark, folder))


def profile_sources(spark: SparkSession, folder: str) -> DataFrame:
    return profile(
        {
            inputs.ORDER_ENTRIES: spark.read.parquet(f"{folder.rstrip('/')}/{inputs.ORDER_ENTRIES}.parquet"),
            inputs.TARGET_ENTRIES: spark.read.parquet(f"{folder.rstrip('/')}/{inputs.TARGET_ENTRIES}.parquet"),
        }
    )


def read_target_exports(spark: SparkSession, folder: str) -> DataFrame:
    return parse_target_exports(inputs.target_exports(spark, folder))


# Filter ----------------------------------------------------------------------


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_options(inputs.orders(spark, folder))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_orders(inputs.orders(spark, folder)).select("sheet_row", "month", "order_type")


def filtered_order_count(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filtered_order_count(inputs.orders(spark, folder))


# Sales tracker -----------------------------------------------------------------


def period_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return sales.period_kpis(inputs.orders(spark, folder))


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_summary(inputs.orders(spark, folder))


def avg_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.avg_daily_revenue(inputs.orders(spark, folder))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sales.active_customers(inputs.orders(spark, folder))


def repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sales.repeat_rate(inputs.orders(spark, folder))


def period_targets(spark: SparkSession, folder: str) -> DataFrame:
    return sales.period_targets(inputs.targets(spark, folder))


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    return sales.week_over_week(inputs.orders(spark, folder))


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.month_over_month(inputs.orders(spark, folder))


def revenue_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_vs_target(inputs.orders(spark, folder), inputs.targets(spark, folder))


def ytd_status(spark: SparkSession, folder: str) -> DataFrame:
    return sales.ytd_status(inputs.orders(spark, folder), inputs.targets(spark, folder))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_trend(inputs.orders(spark, folder))


def sales_tracker_report(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_tracker_report(inputs.orders(spark, folder), inputs.targets(spark, folder))


def daily_kpi_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_kpi_backfill(inputs.orders(spark, folder))


# Revenue and product -----------------------------------------------------------


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.revenue_summary(inputs.orders(spark, folder))


def gmv_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.gmv_by_weekday(inputs.orders(spark, folder))


def gmv_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.gmv_by_product(inputs.orders(spark, folder))


def gmv_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.gmv_by_area(inputs.orders(spark, folder))


def gmv_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.gmv_by_station(inputs.orders(spark, folder))


def product_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.product_revenue_by_month(inputs.orders(spark, folder))


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.product_summary(inputs.orders(spark, folder))


def volume_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.volume_by_weekday(inputs.orders(spark, folder))


def orders_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.orders_by_area(inputs.orders(spark, folder))


def weekly_orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.weekly_orders_per_customer(inputs.orders(spark, folder))


def monthly_reorder_rate(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.monthly_reorder_rate(inputs.orders(spark, folder))


def ltv_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.ltv_by_area(inputs.orders(spark, folder))


# Customers ---------------------------------------------------------------------


def customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_recency(inputs.orders(spark, folder))


def customer_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_status_counts(inputs.orders(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_summary(inputs.orders(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers(inputs.orders(spark, folder))


def top_avg_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_avg_order_customers(inputs.orders(spark, folder))


def customer_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_size_distribution(inputs.orders(spark, folder))


def customer_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_status_by_month(inputs.orders(spark, folder))


def customer_status_list(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_status_list(inputs.orders(spark, folder))


def customer_primary_area(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_primary_area(inputs.orders(spark, folder))


def area_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.area_status_counts(inputs.orders(spark, folder))


def area_status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return customers.area_status_pivot(inputs.orders(spark, folder))


def area_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    return customers.area_churn_rate(inputs.orders(spark, folder))


def area_churn_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.area_churn_summary(inputs.orders(spark, folder))


def area_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    return customers.area_retention_report(inputs.orders(spark, folder))


def customer_health(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_health(inputs.orders(spark, folder))


def winback_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return customers.winback_estimate(inputs.orders(spark, folder))


def customer_outreach_lists(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_outreach_lists(inputs.orders(spark, folder))


# Operations --------------------------------------------------------------------


def network_size(spark: SparkSession, folder: str) -> DataFrame:
    return operations.network_size(inputs.orders(spark, folder))


def avg_durations(spark: SparkSession, folder: str) -> DataFrame:
    return operations.avg_durations(inputs.orders(spark, folder))


def on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    return operations.on_time_rate(inputs.orders(spark, folder))


def delivery_time_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return operations.delivery_time_by_area(inputs.orders(spark, folder))


def rider_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    return operations.rider_delivery_time(inputs.orders(spark, folder))


def orders_by_rider(spark: SparkSession, folder: str) -> DataFrame:
    return operations.orders_by_rider(inputs.orders(spark, folder))


def orders_by_time_slot(spark: SparkSession, folder: str) -> DataFrame:
    return operations.orders_by_time_slot(inputs.orders(spark, folder))


def delivery_type_split(spark: SparkSession, folder: str) -> DataFrame:
    return operations.delivery_type_split(inputs.orders(spark, folder))


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return operations.delivery_performance(inputs.orders(spark, folder))


def delivery_subsidy(spark: SparkSession, folder: str) -> DataFrame:
    return operations.delivery_subsidy(inputs.orders(spark, folder))


def rider_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return operations.rider_scorecard(inputs.orders(spark, folder))


# Insights ----------------------------------------------------------------------


def executive_totals(spark: SparkSession, folder: str) -> DataFrame:
    return insights.executive_totals(inputs.orders(spark, folder))


def mtd_performance(spark: SparkSession, folder: str) -> DataFrame:
    return insights.mtd_performance(inputs.orders(spark, folder))


def gmv_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    return sales.gmv_vs_target(inputs.orders(spark, folder), inputs.targets(spark, folder))


def gmv_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    return insights.gmv_mom_growth(inputs.orders(spark, folder))


def gmv_run_rate(spark: SparkSession, folder: str) -> DataFrame:
    return insights.gmv_run_rate(inputs.orders(spark, folder))


def top_customer(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_customer(inputs.orders(spark, folder))


def top_area(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_area(inputs.orders(spark, folder))


def top_product(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_product(inputs.orders(spark, folder))


def best_day(spark: SparkSession, folder: str) -> DataFrame:
    return insights.best_day(inputs.orders(spark, folder))


def kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return insights.kpi_snapshot(inputs.orders(spark, folder), inputs.targets(spark, folder))


def executive_briefing(spark: SparkSession, folder: str) -> DataFrame:
    return insights.executive_briefing(inputs.orders(spark, folder), inputs.targets(spark, folder))


# Labels ------------------------------------------------------------------------


def label_money(spark: SparkSession, folder: str) -> DataFrame:
    o = inputs.orders(spark, folder).select("sheet_row", "revenue")
    return labels.label_money(o, ["revenue"])


def label_percent(spark: SparkSession, folder: str) -> DataFrame:
    r = sales.revenue_vs_target(inputs.orders(spark, folder), inputs.targets(spark, folder))
    return labels.label_percent(r.select("period", "change_pct"))


def label_periods(spark: SparkSession, folder: str) -> DataFrame:
    o = inputs.orders(spark, folder).select("sheet_row", "order_date", "week")
    return labels.label_periods(o).select("sheet_row", "month_label", "week_label", "date_label")


# Reviews -----------------------------------------------------------------------


def approx_network_size(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.approx_network_size(inputs.orders(spark, folder))


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.approx_customers_by_month(inputs.orders(spark, folder))


def monthly_business_review(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.monthly_business_review(inputs.orders(spark, folder))


# Data quality and cohorts --------------------------------------------------------


def target_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.target_coverage_gaps(inputs.orders(spark, folder), inputs.targets(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_cohort_retention(inputs.orders(spark, folder))


def area_rider_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.area_rider_coverage(inputs.orders(spark, folder))


def order_sheet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counted order rows with entry errors, one row per error."""
    return audit_order_rows(inputs.raw_orders(spark, folder))


def similar_names(spark: SparkSession, folder: str) -> DataFrame:
    return similar.similar_names(similar.name_counts(inputs.orders(spark, folder)))


def rider_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return operations.rider_shifts(inputs.orders(spark, folder))


def target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    return sales.target_attainment(inputs.orders(spark, folder), inputs.targets(spark, folder))


def gmv_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.gmv_change_drivers(inputs.orders(spark, folder))


def referral_results(spark: SparkSession, folder: str) -> DataFrame:
    return customers.referral_results(inputs.orders(spark, folder))


def customer_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.customer_return_forecast(inputs.orders(spark, folder))
