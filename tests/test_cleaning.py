"""Cleaning rules on small hand-built sheet rows, odd values included.

Every cell value in this module is made up for the tests, the deliberately
malformed dates, amounts, clock times and names included.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from depotlens.functions.expressions import (
    NULL_TOKENS,
    clean_text,
    null_token,
    parse_amount,
    parse_clock,
    parse_sheet_date,
)
from depotlens.operators.cleaning import TEXT_COLUMNS, add_timing, apply_aliases, clean_orders, normalize_text
from depotlens.operators.labels import money_label, percent_label
from depotlens.operators.operations import time_slot
from depotlens.plans import inputs
from depotlens.sources.schemas import ORDER_ENTRIES_SCHEMA, ORDER_TEXT_COLUMNS


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_null_tokens_are_exact(spark):
    kept = [" NA", "NAN", "Null", "-", "n/a "]
    got = _one_column(spark, NULL_TOKENS + kept, null_token)
    assert got == [None] * len(NULL_TOKENS) + kept


def test_title_case_runs_of_letters(spark):
    values = ["petrol (pms)", "o'neil-ade", "ab12cd", "\tada ", "   ", "NAN", " nan ", "ÉCOLE élan", None]
    got = _one_column(spark, values, clean_text)
    assert got == ["Petrol (Pms)", "O'Neil-Ade", "Ab12Cd", "Ada", "", None, None, "École Élan", None]


def test_inner_space_is_kept(spark):
    assert _one_column(spark, ["gowa  wameyo"], clean_text) == ["Gowa  Wameyo"]


def test_dates(spark):
    values = ["2025-03-04", "3/4/2025", "03/04/2025", " 2025-03-04 ", "2025-03-04 00:00:00",
              "soon", "2025-02-30", "13/13/2024", "31-12-2024", "2025-3-4", "#REF!", None]
    got = _one_column(spark, values, parse_sheet_date)
    march4 = dt.date(2025, 3, 4)
    assert got == [march4] * 5 + [None] * 7


def test_amounts(spark):
    values = ["1,300", "1e3", "-20", "12.5", "₦500", "(20)", "5d", "nan", "inf", "", None, "1.2.3"]
    got = _one_column(spark, values, parse_amount)
    assert got == [Decimal("1300"), Decimal("1000"), Decimal("-20"), Decimal("12.5")] + [None] * 8


def test_clock_times(spark):
    values = ["9:05:00 AM", "09:05:00 am", "12:00:00 AM", "9:5:7 PM", "12:30:00 PM",
              "9:05:00  PM", "9:05 AM", "21:05:00", "13:00:00 PM", "9:05:00AM", " 9:05:00 AM",
              "9:60:00 AM", None]
    got = _one_column(spark, values, parse_clock)
    assert got == [32700, 32700, 0, 75907, 45000, 75900] + [None] * 7


def test_timing_and_delivery_type(spark):
    # Order at 09:00:00; completion 600 s, 601 s later, and a delivery across midnight.
    rows = [(32400, 32400, 33000, "0"), (32400, 32500, 33001, "200"), (86280, 86300, 240, None)]
    df = spark.createDataFrame(rows, "order_sec int, start_sec int, done_sec int, fee string")
    df = df.withColumn("delivery_fee", parse_amount("fee"))
    got = add_timing(df).select("total_mins", "delivery_mins", "on_time", "delivery_type").collect()
    assert [tuple(r) for r in got] == [
        (10.0, 10.0, True, "Free"),
        (601 / 60, 501 / 60, False, "Paid"),
        (None, None, False, "Paid"),
    ]


def test_time_slots(spark):
    df = spark.createDataFrame([(4,), (5,), (12,), (17,), (21,), (None,)], "h int")
    got = [r[0] for r in df.select(time_slot("h")).collect()]
    assert got == ["Night", "Morning", "Afternoon", "Evening", "Night", "Unknown"]


def test_aliases_match_exactly_and_never_multiply_rows(spark):
    df = spark.createDataFrame([("Mrzoli",), ("mrzoli",), ("Maka",), (None,)], "rider string")
    # Spellings are made up for the test; one is listed twice and one ends in a space.
    aliases = spark.createDataFrame(
        [("Mrzoli", "Mr Zoli"), ("Mrzoli", "Mr Zoli"), ("Maka ", "Maka")], "spelling string, rider string"
    )
    got = [r[0] for r in apply_aliases(df, aliases).collect()]
    assert sorted(got, key=str) == sorted(["Mr Zoli", "mrzoli", "Maka", None], key=str)


def test_money_labels(spark):
    values = ["1125", "999.6", "999999", "-2500000", None, "0", "1250000"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(money_label(F.col("s").cast("decimal(18,4)"))).collect()]
    assert got == ["₦1.12K", "₦1,000", "₦1000.00K", "₦-2,500,000", "₦0", "₦0", "₦1.25M"]


def test_percent_labels(spark):
    df = spark.createDataFrame([(12.34,), (-4.0,), (0.0,), (6.25,)], "x double")
    got = [tuple(r) for r in df.select(percent_label("x"), percent_label("x", arrow=True)).collect()]
    assert got == [("12.3%", "▲12.3%"), ("-4.0%", "▼4.0%"), ("0.0%", "▲0.0%"), ("6.2%", "▲6.2%")]


def _raw(spark, rows):
    base = {c: None for c in ORDER_TEXT_COLUMNS}
    data = []
    for i, r in enumerate(rows, start=2):
        row = dict(base, **r)
        data.append(tuple([i] + [row[c] for c in ORDER_TEXT_COLUMNS]))
    return spark.createDataFrame(data, ORDER_ENTRIES_SCHEMA)


def test_clean_orders_drops_undated_and_unpaid_rows(spark):
    raw = _raw(
        spark,
        [
            {"date_of_order": "2025-03-04", "total_payment": "1,300", "cogs": "1,000"},
            {"date_of_order": "soon", "total_payment": "1,300"},
            {"date_of_order": "2025-03-04", "total_payment": "0"},
            {"date_of_order": "2025-03-04", "total_payment": "(20)"},
            {"date_of_order": "3/5/2025", "total_payment": "500", "cogs": None},
            # A row pasted twice: both copies stay.
            {"date_of_order": "3/5/2025", "total_payment": "500", "cogs": None},
        ],
    )
    aliases = spark.createDataFrame([], "spelling string, rider string")
    got = clean_orders(raw, aliases).select("sheet_row", "gmv", "revenue").orderBy("sheet_row").collect()
    assert [tuple(r) for r in got] == [
        (2, Decimal("1300"), Decimal("300")),
        (6, Decimal("500"), None),
        (7, Decimal("500"), None),
    ]


def test_title_case_text_holding_the_marker_character(spark):
    # Made-up text holding a control character, which takes the split-and-join path.
    values = ["ab\u0001 cd", "\u0001x-y"]
    assert _one_column(spark, values, clean_text) == ["Ab\u0001 Cd", "\u0001X-Y"]


def test_aliases_match_exactly(spark):
    # Made-up spellings.
    aliases = spark.createDataFrame([("R3", "Rider 3"), ("R4", "Rider 4")], "spelling string, rider string")
    df = spark.createDataFrame([("R3",), ("r3",), (None,)], "rider string")
    got = sorted((r[0] for r in apply_aliases(df, aliases).collect()), key=str)
    assert got == sorted(["Rider 3", "r3", None], key=str)


def test_line_break_after_an_amount_or_clock_is_not_plain(spark):
    # Deliberately corrupted cells.
    assert _one_column(spark, ["1300", "1300\n"], parse_amount) == [Decimal("1300"), None]
    assert _one_column(spark, ["9:05:00 PM", "9:05:00 PM\n"], parse_clock) == [75900, None]


def test_money_labels_round_once_on_the_exact_value(spark):
    df = spark.sql("select * from values (1005.0001BD), (1005.0000BD), (999999BD), (1255000BD) t(v)")
    assert [r[0] for r in df.select(money_label("v")).collect()] == ["₦1.01K", "₦1.00K", "₦1000.00K", "₦1.26M"]


def test_margin_beyond_the_decimal_type_is_null(spark):
    day = {"date_of_order": "2025-03-04", "delivery_cost": "0"}
    raw = _raw(spark, [day | {"total_payment": "99,999,999,999,999", "cogs": "-5"}, day | {"total_payment": "7", "cogs": "5"}])
    aliases = spark.createDataFrame([], "spelling string, rider string")
    got = {r.sheet_row: (r.revenue, r.profit) for r in clean_orders(raw, aliases).collect()}
    assert got == {2: (None, None), 3: (Decimal(2), Decimal(2))}


def test_each_text_is_cased_once(spark, small_tables):
    plan = normalize_text(inputs.raw_orders(spark, small_tables))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == len(TEXT_COLUMNS)
