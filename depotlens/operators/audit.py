"""Entry errors in counted order rows that distort the dashboard's figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.functions.expressions import clean_text, row_digest
from depotlens.functions.periods import to_date
from depotlens.operators.breakdowns import WEEKDAY_ORDER, add_weekday
from depotlens.operators.cleaning import (
    keep_paid_orders,
    parse_clock_times,
    parse_order_amounts,
    parse_order_dates,
)
from depotlens.sources.schemas import ORDER_TEXT_COLUMNS

COPY_KEY = ["h1", "h2"]


def _before(later: str, earlier: str) -> Column:
    return F.coalesce(F.col(later) < F.col(earlier), F.lit(False))


def order_sheet_audit(raw: DataFrame, as_of: dt.date | str = "2025-12-31") -> DataFrame:
    """One row per counted order row and issue: ``sheet_row, issue, same_as, gmv``.

    ``raw`` is the sheet as text with null tokens already null; rows that the
    cleaning drops are not audited.  The issues:

    * ``repeated``: an earlier row has the same text in every column, null
      equal to null; ``same_as`` is the first such row
    * ``future_date``: the order is dated after ``as_of``
    * ``wrong_weekday``: the weekday is a known one but not the date's
    * ``no_cogs``: without a product cost the row's payment counts, but not its revenue
    * ``negative_time``: a later step of the delivery has an earlier clock time,
      as also happens around midnight

    Copies are found from one row per distinct text (a partial aggregation),
    and only texts that occur twice are joined back, so a row pasted any
    number of times is no hot group.
    """
    keyed = raw.select(
        "*", *[row_digest(ORDER_TEXT_COLUMNS, seed).alias(h) for seed, h in enumerate(COPY_KEY)]
    )
    rows = keep_paid_orders(parse_order_amounts(parse_order_dates(keyed)))
    first = rows.groupBy(*COPY_KEY).agg(F.min("sheet_row").alias("first"), F.max("sheet_row").alias("last"))
    copied = first.where("first < last").drop("last")

    timed = parse_clock_times(rows).withColumn("day_label", clean_text("day_of_week"))
    named = add_weekday(timed)
    wrong_day = F.col("weekday").isin(WEEKDAY_ORDER) & (F.col("weekday") != F.date_format("order_date", "EEEE"))
    backwards = _before("done_sec", "order_sec") | _before("start_sec", "order_sec") | _before("done_sec", "start_sec")
    issues = {
        "future_date": F.col("order_date") > F.lit(to_date(as_of)),
        "wrong_weekday": wrong_day,
        "no_cogs": F.col("cogs").isNull(),
        "negative_time": backwards,
    }
    found = named.select(
        "sheet_row", "gmv", *COPY_KEY,
        F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in issues.items()])).alias("issues"),
    )
    joined = found.join(copied, COPY_KEY, "left")
    is_copy = F.coalesce(F.col("first") < F.col("sheet_row"), F.lit(False))
    every = F.when(is_copy, F.array_append("issues", F.lit("repeated"))).otherwise(F.col("issues"))
    return joined.select("sheet_row", "gmv", "first", F.explode(every).alias("issue")).select(
        "sheet_row", "issue", F.when(F.col("issue") == "repeated", F.col("first")).alias("same_as"), "gmv"
    )
