"""Cleaning of the raw order and target sheets into typed tables.

Every step is a ``DataFrame -> DataFrame`` projection or filter, so the whole
pipeline is one narrow stage around the join with the small table of rider
aliases, and Catalyst prunes the columns a downstream query does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.functions.expressions import (
    AMOUNT,
    null_if_nan,
    parse_amount,
    parse_clock,
    parse_sheet_date,
    strip_space,
    title_case,
)

# Raw text column -> cleaned text column.
TEXT_COLUMNS = {
    "customer_name": "customer",
    "rider_name": "rider",
    "order_area": "area",
    "station": "station",
    "order_type": "order_type",
    "day_of_week": "day_label",
    "comments": "comments",
    "referral_code": "referral_code",
}

# Raw amount column -> exact decimal column.
AMOUNT_COLUMNS = {
    "cost_price": "unit_cost",
    "selling_price": "unit_price",
    "litre_kg_sold": "quantity",
    "delivery_cost": "delivery_cost",
    "delivery_fee": "delivery_fee",
    "total_payment": "gmv",
    "cogs": "cogs",
}

# Raw clock column -> seconds since midnight.
CLOCK_COLUMNS = {
    "order_time": "order_sec",
    "fulfillment_start_time": "start_sec",
    "order_completion_time": "done_sec",
}

TARGET_AMOUNT_COLUMNS = [
    "target_gmv",
    "target_revenue",
    "target_profit",
    "target_orders",
    "target_delivery_cost",
]

# Column order of the cleaned orders table.
ORDER_COLUMNS = [
    "sheet_row", "order_id", "order_date", "day_label", "customer", "rider", "area",
    "station", "order_type", "comments", "referral_code", "unit_cost", "unit_price",
    "quantity", "delivery_cost", "delivery_fee", "gmv", "cogs", "order_sec", "start_sec",
    "done_sec", "year", "month", "month_name", "week", "revenue", "profit", "total_mins",
    "initiation_mins", "delivery_mins", "on_time", "delivery_type", "order_hour",
]

TARGET_COLUMNS = ["sheet_row", "period", "period_type", *TARGET_AMOUNT_COLUMNS]

ON_TIME_LIMIT_MINS = 10


def normalize_text(raw: DataFrame) -> DataFrame:
    """Trim and title-case the eight text columns under their cleaned names.

    Leading and trailing white space of any kind goes, each run of letters
    gets an upper-case first letter, a result of ``Nan`` becomes null and a
    blank cell the empty string.  Each step names its results, so that the next
    one can use a text several times without computing it again.
    """
    keep = [c for c in raw.columns if c not in TEXT_COLUMNS]
    df = raw.select(*keep, *[strip_space(cell).alias(name) for cell, name in TEXT_COLUMNS.items()])
    for step in (title_case, null_if_nan):
        df = df.withColumns({name: step(name) for name in TEXT_COLUMNS.values()})
    return df


def apply_aliases(df: DataFrame, aliases: DataFrame, column: str = "rider") -> DataFrame:
    """Replace known misspellings in ``column`` by exact, case-sensitive match.

    ``aliases`` holds ``spelling`` and ``rider``, reduced to one name per
    spelling so that a repeated spelling can never multiply order rows.  Spark
    broadcasts the lookup under its own size threshold.
    """
    lookup = aliases.groupBy("spelling").agg(F.min("rider").alias("_alias"))
    joined = df.join(lookup, df[column] == lookup["spelling"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_alias"), df[column])).drop("spelling", "_alias")


def parse_order_dates(df: DataFrame, source: str = "date_of_order") -> DataFrame:
    """Add ``order_date`` and its calendar parts; drop rows whose date does not parse.

    ``week`` is the ISO-8601 week number without its week-year.
    """
    dated = df.withColumn("order_date", parse_sheet_date(source)).where(
        F.col("order_date").isNotNull()
    )
    return dated.withColumns(
        {
            "year": F.year("order_date"),
            "month": F.month("order_date"),
            "month_name": F.date_format("order_date", "MMMM"),
            "week": F.weekofyear("order_date"),
        }
    )


def parse_order_amounts(df: DataFrame) -> DataFrame:
    """Read the seven money and quantity texts as exact decimals, else null."""
    cols = {clean: parse_amount(raw) for raw, clean in AMOUNT_COLUMNS.items()}
    keep = [c for c in df.columns if c not in AMOUNT_COLUMNS or AMOUNT_COLUMNS[c] == c]
    keep = [c for c in keep if c not in cols]
    return df.select(*keep, *[e.alias(n) for n, e in cols.items()])


def keep_paid_orders(df: DataFrame) -> DataFrame:
    """Keep rows whose payment is above zero; zero, negative and null go."""
    return df.where(F.col("gmv") > 0)


def add_margins(df: DataFrame) -> DataFrame:
    """Per-row net revenue and profit; null when an operand is null or the result has over 14 digits."""
    return df.withColumns(
        {
            "revenue": (F.col("gmv") - F.col("cogs")).try_cast(AMOUNT),
            "profit": (F.col("gmv") - F.col("cogs") - F.col("delivery_cost")).try_cast(AMOUNT),
        }
    )


def parse_clock_times(df: DataFrame) -> DataFrame:
    """Seconds since midnight of the three clock texts, and the order hour."""
    cols = {clean: parse_clock(raw) for raw, clean in CLOCK_COLUMNS.items()}
    keep = [c for c in df.columns if c not in CLOCK_COLUMNS]
    out = df.select(*keep, *[e.alias(n) for n, e in cols.items()])
    return out.withColumn("order_hour", F.floor(F.col("order_sec") / 3600).cast("int"))


def _minutes(start: str, end: str) -> Column:
    gap = F.col(end) - F.col(start)
    return F.when(gap >= 0, gap.cast("double") / 60.0)


def add_timing(df: DataFrame, limit_mins: float = ON_TIME_LIMIT_MINS) -> DataFrame:
    """Journey, initiation and delivery minutes, the on-time flag and the delivery type.

    Clock times carry no date, so a negative span (a delivery across
    midnight) is unknown; an unknown journey counts as late, and an unknown
    fee as a paid delivery.
    """
    return df.withColumns(
        {
            "total_mins": _minutes("order_sec", "done_sec"),
            "initiation_mins": _minutes("order_sec", "start_sec"),
            "delivery_mins": _minutes("start_sec", "done_sec"),
        }
    ).withColumns(
        {
            "on_time": F.coalesce(F.col("total_mins") <= F.lit(limit_mins), F.lit(False)),
            "delivery_type": F.when(F.col("delivery_fee") == 0, F.lit("Free")).otherwise(
                F.lit("Paid")
            ),
        }
    )


def clean_orders(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """The orders pipeline: text, aliases, dates, amounts, paid filter, margins and timing.

    ``raw`` is the sheet as text with null tokens already null.  The result is
    one row per raw row whose date parses and whose payment is above zero;
    nothing is deduplicated.
    """
    df = parse_order_dates(raw)
    df = parse_order_amounts(df)
    df = keep_paid_orders(df)
    df = normalize_text(df)
    df = apply_aliases(df, aliases)
    df = add_margins(df)
    df = parse_clock_times(df)
    df = add_timing(df)
    return df.select(*ORDER_COLUMNS)


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Raw rows that ``clean_orders`` leaves out, with the reason.

    ``bad_date`` when the date does not parse, else ``not_paid`` when the
    payment is null, zero or negative.
    """
    date = parse_sheet_date("date_of_order")
    gmv = parse_amount("total_payment")
    reason = F.when(date.isNull(), F.lit("bad_date")).when(
        gmv.isNull() | (gmv <= 0), F.lit("not_paid")
    )
    return (
        raw.select("sheet_row", "date_of_order", "total_payment", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("sheet_row", "reason", "date_of_order", "total_payment")
    )


def clean_targets(raw: DataFrame) -> DataFrame:
    """Type the targets sheet: periods as dates (else null), amounts as decimals.

    No row is dropped or merged, and ``period_type`` stays exactly as typed.
    """
    return raw.select(
        "sheet_row",
        parse_sheet_date("period").alias("period"),
        F.col("period_type"),
        *[parse_amount(c).alias(c) for c in TARGET_AMOUNT_COLUMNS],
    )
