"""Command line: ingest the sheets, store the reports, show a view or run a stream.

    python -m depotlens ingest  --tables DIR --out DIR [--tasks N]
    python -m depotlens reports --out DIR [--as-of 2025-11-20]
    python -m depotlens view NAME --out DIR [--as-of 2025-11-20] [--rows 20]
                           [--months March ...] [--products 'Petrol (Pms)' ...] [--save DIR]
    python -m depotlens refresh --export DIR --tables DIR --out DIR
    python -m depotlens dashboard --out DIR [--as-of 2025-11-20] [--months March ...] [--products ...]
    python -m depotlens stream-orders --landing DIR --tables DIR --out DIR [--once]

``--tables`` is a folder of raw sheet tables (``order_entries``,
``target_entries``, ``rider_aliases``); ``--out`` is where the cleaned tables
and reports live.  The session comes from ``spark-submit`` or, when run with
plain Python, a local one.
"""

from __future__ import annotations

import argparse
import calendar
import inspect

from pyspark.sql import SparkSession

from depotlens.functions.periods import DEFAULT_AS_OF, to_date
from depotlens.operators import breakdowns, customers, filters, insights, operations, reviews, sales
from depotlens.plans import inputs, jobs
from depotlens.plans.filtered import call_view, write_filtered_dashboard
from depotlens.plans.snapshots import refresh_orders_from_csv
from depotlens.sources.sinks import write_report
from depotlens.streaming import orders as order_streams

VIEW_MODULES = [sales, breakdowns, customers, operations, insights, reviews, filters]


def _views() -> dict:
    found = {}
    for module in VIEW_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and list(params)[:1] == ["o"]
                and set(required) <= {"o", "t"}
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="depotlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p_ingest = sub.add_parser("ingest", help="clean the raw sheets into stored tables")
    p_ingest.add_argument("--tables", required=True)
    p_ingest.add_argument("--out", required=True)
    p_ingest.add_argument("--tasks", type=int, help="spread a sheet that can't be split over so many tasks")
    p_reports = sub.add_parser("reports", help="store the sales tracker, KPI history and outreach lists")
    p_reports.add_argument("--out", required=True)
    p_reports.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())
    p_view = sub.add_parser("view", help="show one dashboard view over the stored tables")
    p_view.add_argument("name", choices=sorted(_views()))
    p_view.add_argument("--out", required=True)
    p_view.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())
    p_view.add_argument("--rows", type=int, default=20)
    p_view.add_argument("--months", nargs="*", help="only orders of these months, such as March")
    p_view.add_argument("--products", nargs="*", help="only orders of these products")
    p_view.add_argument("--save", help="write the whole view to this folder instead of showing it")
    p_view.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    p_refresh = sub.add_parser("refresh", help="bring the stored orders in line with a new CSV export of the sheet")
    p_refresh.add_argument("--export", required=True)
    p_refresh.add_argument("--tables", required=True)
    p_refresh.add_argument("--out", required=True)
    p_board = sub.add_parser("dashboard", help="store every view and the sales cube")
    p_board.add_argument("--out", required=True)
    p_board.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())
    p_board.add_argument("--months", nargs="*", help="only orders of these months, such as March")
    p_board.add_argument("--products", nargs="*", help="only orders of these products")
    p_stream = sub.add_parser("stream-orders", help="clean order rows as files arrive")
    p_stream.add_argument("--landing", required=True)
    p_stream.add_argument("--tables", required=True)
    p_stream.add_argument("--out", required=True)
    p_stream.add_argument("--once", action="store_true", help="take in what has arrived, then stop")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"depotlens-{args.command}").getOrCreate()
    out = args.out.rstrip("/")
    if args.command == "ingest":
        jobs.ingest_orders(
            inputs.raw_orders(spark, args.tables, args.tasks),
            inputs.rider_aliases(spark, args.tables),
            f"{out}/orders",
            f"{out}/rejected_orders",
        )
        jobs.ingest_targets(inputs.raw_targets(spark, args.tables), f"{out}/targets")
        return
    if args.command == "stream-orders":
        query = order_streams.start_orders_ingest(
            spark,
            args.landing,
            inputs.rider_aliases(spark, args.tables),
            f"{out}/orders_stream",
            f"{out}/checkpoints/orders",
            available_now=args.once,
        )
        query.awaitTermination()
        return
    if args.command == "refresh":
        aliases = inputs.rider_aliases(spark, args.tables)
        changed = refresh_orders_from_csv(spark, args.export, aliases, f"{out}/orders")
        print("months rewritten:", ", ".join(f"{y}-{m:02d}" for y, m in changed) or "none")
        return
    o = jobs.read_cleaned_orders(spark, f"{out}/orders", f"{out}/orders_stream")
    t = spark.read.parquet(f"{out}/targets")
    as_of = to_date(args.as_of)
    if args.command == "reports":
        jobs.write_sales_tracker_report(o, t, f"{out}/reports/sales_tracker", as_of)
        jobs.write_kpi_history(o, f"{out}/reports/kpi_history", as_of.replace(month=1, day=1), as_of)
        jobs.write_outreach_lists(o, f"{out}/reports/outreach", as_of)
        return
    months = args.months and [list(calendar.month_name).index(m.capitalize()) for m in args.months]
    if args.command == "dashboard":
        write_filtered_dashboard(o, t, f"{out}/dashboard", as_of, months, args.products)
        jobs.write_sales_cube(o, f"{out}/sales_cube")
        return
    if args.months is not None or args.products is not None:
        o = filters.filter_orders(o, months, args.products)
    view = call_view(_views()[args.name], o, t, as_of)
    if args.save:
        write_report(view, args.save, args.format)
    else:
        view.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
