"""The stored dashboard, cube cuts, delivery summaries and similar names against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from depotlens.operators.filters import filter_orders
from depotlens.operators.names import similar_names
from depotlens.operators.summaries import delivery_time_percentiles
from depotlens.plans import filtered, inputs, jobs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def orders(spark, folder):
    return inputs.orders(spark, folder).cache()


def test_every_view_equals_its_own_query_over_the_filtered_rows(spark, folder, orders, tmp_path):
    months, products, as_of = [3, 4], ["Petrol (Pms)"], dt.date(2025, 4, 20)
    t = inputs.targets(spark, folder)
    filtered.write_filtered_dashboard(orders, t, f"{tmp_path}/views", as_of, months, products)
    got = {}
    for r in filtered.read_filtered_dashboard(spark, f"{tmp_path}/views").collect():
        assert got.setdefault((r.view, r.item, r.measure), (r.value, r.text)) == (r.value, r.text)
    selected = filter_orders(orders, months, products)
    expected = {("filtered_order_count", "", "orders"): (float(selected.count()), None)}
    for fn, keys in filtered.VIEWS.items():
        for row in filtered.call_view(fn, selected, t, as_of).collect():
            item = "|".join(str(row[k]) for k in keys)
            for name, v in row.asDict().items():
                if name in keys or name == "message":
                    continue
                number = isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)
                text = None if number or v is None else str(v).lower() if isinstance(v, bool) else str(v)
                expected[fn.__name__, item, name] = (float(v) if number else None, text)
    assert got.keys() == expected.keys()
    for key, (value, text) in expected.items():
        assert got[key] == (value if value is None else pytest.approx(value), text), key


def test_a_cut_of_the_stored_cube(spark, orders, tmp_path):
    jobs.write_sales_cube(orders, f"{tmp_path}/cube")
    cut = jobs.read_sales_cut(spark, f"{tmp_path}/cube", ["area", "month"])
    assert cut.columns[:2] == ["area", "month"]
    got = {(r.area, r.month): (r.orders, r.customers) for r in cut.collect()}
    customers = {}
    for r in orders.where("area is not null").select("area", "month", "customer").collect():
        customers.setdefault((r.area, r.month), []).append(r.customer)
    assert got == {key: (len(names), len({*names} - {None})) for key, names in customers.items()}
    assert jobs.read_sales_cut(spark, f"{tmp_path}/cube", []).first().orders == orders.count()


def test_delivery_percentiles_of_a_span_of_days(spark, orders, tmp_path):
    first, last = dt.date(2024, 3, 1), dt.date(2025, 8, 31)
    path = f"{tmp_path}/days"
    # The days arrive in two parts, the second with days already stored.
    jobs.write_delivery_summaries(orders.where(F.col("order_date") < "2025-01-01"), path)
    jobs.write_delivery_summaries(orders.where(F.col("order_date") >= "2024-12-01"), path)
    got = delivery_time_percentiles(spark.read.parquet(path), first, last).collect()
    rows = orders.where(F.col("order_date").between(first, last) & F.col("delivery_mins").isNotNull()).collect()
    groups = {("all", ""): [r.delivery_mins for r in rows]}
    for field, r in itertools.product(("area", "rider"), rows):
        if r[field] is not None:
            groups.setdefault((field, r[field]), []).append(r.delivery_mins)
    assert {(r.field, r.name): r.deliveries for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        values = groups[r.field, r.name]
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p95", 0.95)):
            assert sum(v < r[name] - 0.001 for v in values) / len(values) <= p + 0.01
            assert sum(v <= r[name] + 0.001 for v in values) / len(values) >= p - 0.01


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_match_all_pairs(spark):
    # Made-up names from few letters, so that many are alike, around the length where the search changes.
    rng = random.Random(5)
    names = {"".join(rng.choices("abé", k=rng.choice([4, 5, 6, 7]))) for _ in range(150)}
    for length in [30, 32, 33, 34, 35, 36, 37, 60, 300]:
        base = "".join(rng.choices("abcdé fg", k=length))
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(text))
                text[at : at + rng.randrange(2)] = rng.choice(["", "z", "y"])
            names.add("".join(text))
    counts = {n: rng.randrange(1, 4) for n in names}
    rows = [("area", n, c) for n, c in counts.items()] + [("rider", "abababa", 1)]
    got = {tuple(r) for r in similar_names(spark.createDataFrame(rows, "field string, name string, rows bigint")).collect()}
    expected = set()
    for a, b in itertools.combinations([n for n in sorted(names) if len(n) >= 5], 2):
        if abs(len(a) - len(b)) <= 2 and (d := _distance(a, b)) <= 2:
            name, other = (a, b) if counts[a] < counts[b] else (b, a)
            expected.add(("area", name, other, d, counts[name], counts[other]))
    assert got == expected and len(expected) > 100
