"""Delivery-time percentiles for any span of days, from small daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps the rank error of an estimate near 0.2%; a daily summary holds at most some 50 KB.
SKETCH_SIZE = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}


def delivery_summaries(o: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per day, a mergeable sketch of the delivery minutes of every area, every rider and all rows.

    Rows without delivery minutes are left out, and a row without an area or
    rider counts for its other groups.  Tasks sketch their own rows before the
    shuffle, so a busy day or area costs no more than others.
    """
    named = F.array(
        F.struct(F.lit("all").alias("field"), F.lit("").alias("name")),
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in ("area", "rider")],
    )
    rows = o.where("delivery_mins is not null").select("order_date", "delivery_mins", F.inline(named))
    return rows.where("name is not null").groupBy("order_date", "field", "name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.kll_sketch_agg_double("delivery_mins", F.lit(sketch_size)).alias("sketch"),
    )


def delivery_time_percentiles(
    summaries: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Typical and slow delivery minutes per area, per rider and overall from ``start`` to ``end``, inclusive.

    Reads the daily summaries only.  ``deliveries`` is exact; the percentiles
    are estimates (see ``SKETCH_SIZE``).
    """
    if start is not None:
        summaries = summaries.where(F.col("order_date") >= F.lit(start))
    if end is not None:
        summaries = summaries.where(F.col("order_date") <= F.lit(end))
    merged = summaries.groupBy("field", "name").agg(
        F.sum("deliveries").alias("deliveries"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    return merged.select(
        "field", "name", "deliveries",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(c) for c, p in PERCENTILES.items()],
    )
