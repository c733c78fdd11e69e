"""Report labels: money in naira, percentages with arrows, and period names.

Labels are column expressions, so labelling a table is a projection and
runs in the same stage as the query that produced it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.functions.expressions import col_or

NAIRA = "₦"


def _round_even(c: Column, digits: int) -> Column:
    """Round a decimal half to even; ``bround`` keeps exact decimal arithmetic."""
    return F.bround(c, digits)


def money_label(value: Column | str, symbol: str = NAIRA) -> Column:
    """``₦1.25M`` from a million, ``₦1.25K`` from a thousand, else ``₦1,250``.

    Negative values are never abbreviated; null and 0 give ``₦0``.  Rounding
    is half to even on the exact value, so 999,999 gives ``₦1000.00K``.
    """
    v = col_or(value).cast("decimal(38,4)")
    # Rounded before the division, which keeps few decimals.
    millions = (_round_even(v, -4) / 1000000).cast("decimal(38,2)").cast("string")
    thousands = (_round_even(v, -1) / 1000).cast("decimal(38,2)").cast("string")
    whole = F.format_number(_round_even(v, 0).cast("double"), 0)
    text = (
        F.when(v.isNull() | (v == 0), F.lit("0"))
        .when(v >= 1000000, F.concat(millions, F.lit("M")))
        .when(v >= 1000, F.concat(thousands, F.lit("K")))
        .otherwise(whole)
    )
    return F.concat(F.lit(symbol), text)


def percent_label(value: Column | str, arrow: bool = False) -> Column:
    """``12.3%``, or with ``▲`` (zero and above) or ``▼`` before the absolute value."""
    v = col_or(value).cast("double")
    if not arrow:
        return F.format_string("%.1f%%", F.rint(v * 10) / 10)
    head = F.when(v >= 0, F.lit("▲")).otherwise(F.lit("▼"))
    return F.concat(head, F.format_string("%.1f%%", F.rint(F.abs(v) * 10) / 10))


def label_money(df: DataFrame, columns: list[str], symbol: str = NAIRA) -> DataFrame:
    """Add ``<column>_label`` for each money column."""
    return df.withColumns({f"{c}_label": money_label(c, symbol) for c in columns})


def label_percent(df: DataFrame, column: str = "change_pct") -> DataFrame:
    """Add ``label`` and ``arrow_label`` for a percentage column."""
    return df.withColumns(
        {"label": percent_label(column), "arrow_label": percent_label(column, arrow=True)}
    )


def label_periods(df: DataFrame) -> DataFrame:
    """Add month (``Mar 2025``), ISO week (``WK7``) and date (``05 Mar 2025``) labels."""
    return df.withColumns(
        {
            "month_label": F.date_format("order_date", "MMM yyyy"),
            "week_label": F.concat(F.lit("WK"), F.col("week").cast("string")),
            "date_label": F.date_format("order_date", "dd MMM yyyy"),
        }
    )
