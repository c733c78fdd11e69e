"""Reporting periods relative to an as-of date.

Bounds are plain Python dates computed once per query and handed to Spark as
literals, so Catalyst can fold them and push the comparisons into the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 11, 20)


def to_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Span:
    """Inclusive date range; ``last`` is None for an open-ended range."""

    first: dt.date
    last: dt.date | None

    def contains(self, c: Column | str) -> Column:
        c = F.col(c) if isinstance(c, str) else c
        cond = c >= F.lit(self.first)
        if self.last is not None:
            cond = cond & (c <= F.lit(self.last))
        return cond

    def closed(self, last: dt.date) -> Span:
        """The same start, stopping at ``last``."""
        return Span(self.first, last)


def week_start(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def previous_month_start(d: dt.date) -> dt.date:
    first = month_start(d)
    return month_start(first - dt.timedelta(days=1))


def periods(as_of: dt.date | str) -> dict[str, Span]:
    """Named periods of the sales views.

    ``wtd``, ``mtd`` and ``ytd`` have no upper bound for orders, so rows dated
    after ``as_of`` count; targets close them at ``as_of``.
    ``last_month_to_date`` starts on the 1st of last month and runs as many
    days as this month has had, so late in a month it can spill into this one.
    """
    d = to_date(as_of)
    lm_first = previous_month_start(d)
    lw_first = week_start(d) - dt.timedelta(days=7)
    return {
        "yesterday": Span(d - dt.timedelta(days=1), d - dt.timedelta(days=1)),
        "wtd": Span(week_start(d), None),
        "mtd": Span(month_start(d), None),
        "ytd": Span(d.replace(month=1, day=1), None),
        "last_week_to_date": Span(lw_first, d - dt.timedelta(days=7)),
        "last_month_to_date": Span(lm_first, lm_first + dt.timedelta(days=d.day - 1)),
        "last_month": Span(lm_first, month_start(d) - dt.timedelta(days=1)),
        "last_30_days": Span(d - dt.timedelta(days=30), None),
    }


# The four KPI periods of the sales tracker, in display order.
KPI_PERIODS = ["yesterday", "wtd", "mtd", "ytd"]
# The periods that have targets.
TARGET_PERIODS = ["wtd", "mtd", "ytd"]
