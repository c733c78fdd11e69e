"""Reference SQL for DuckDB over the raw sheet tables, one statement per query.

Each statement reads the raw tables registered as views under their own
names (``order_entries``, ``rider_aliases``, ``target_entries``) and states
what the matching query returns, written independently of the Spark
operators: it is the test oracle of ``tests/test_reference_sql.py``.  The
cleaned orders and targets are common table expressions shared by the
statements (``ORDERS_CTE``); the parameters are the dashboard defaults.
"""

from __future__ import annotations

from depotlens.functions.expressions import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
# Unicode white space, as Java's (?U)\s: ASCII controls 9-13, space, NEL,
# no-break space, ogham space, the U+2000 block, separators and ideographic space.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_ORDER_TEXT = [
    "order_id", "date_of_order", "day_of_week", "customer_name", "rider_name", "order_area",
    "station", "order_type", "comments", "referral_code", "cost_price", "selling_price",
    "litre_kg_sold", "delivery_cost", "delivery_fee", "total_payment", "cogs", "order_time",
    "fulfillment_start_time", "order_completion_time",
]
_TARGET_TEXT = [
    "period", "period_type", "target_gmv", "target_revenue", "target_profit", "target_orders",
    "target_delivery_cost",
]


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def _text(raw: str, name: str) -> str:
    t = _title(_strip(raw))
    return f"CASE WHEN {t} = 'Nan' THEN NULL ELSE {t} END AS {name}"


def _amount(raw: str, name: str) -> str:
    a = f"replace({raw}, ',', '')"
    return (
        f"CASE WHEN regexp_full_match({a}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN "
        f"CASE WHEN regexp_matches({a}, '[eE]') THEN TRY_CAST(TRY_CAST({a} AS DOUBLE) AS DECIMAL(18,4)) "
        f"ELSE TRY_CAST({a} AS DECIMAL(18,4)) END END AS {name}"
    )


_CLOCK = "([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) ([AaPp][Mm])"


def _clock(raw: str, name: str) -> str:
    k = f"regexp_replace({raw}, '{_WS}+', ' ', 'g')"
    h = f"CAST(regexp_extract({k}, '^{_CLOCK}$', 1) AS INTEGER)"
    m = f"CAST(regexp_extract({k}, '^{_CLOCK}$', 2) AS INTEGER)"
    s = f"CAST(regexp_extract({k}, '^{_CLOCK}$', 3) AS INTEGER)"
    pm = f"upper(regexp_extract({k}, '^{_CLOCK}$', 4)) = 'PM'"
    return (
        f"CASE WHEN regexp_full_match({k}, '{_CLOCK}') AND {h} BETWEEN 1 AND 12 "
        f"AND {m} <= 59 AND {s} <= 59 THEN CAST(({h} % 12 + CASE WHEN {pm} THEN 12 ELSE 0 END) "
        f"* 3600 + {m} * 60 + {s} AS INTEGER) END AS {name}"
    )


def _date(raw: str, name: str) -> str:
    d = _strip(raw)
    iso = "[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
    us = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
    us_day = f"split_part({d}, ' ', 1)"
    return (
        f"CASE WHEN regexp_full_match({d}, '{iso}') THEN TRY_CAST(substr({d}, 1, 10) AS DATE) "
        f"WHEN regexp_full_match({d}, '{us}') THEN TRY_CAST("
        f"split_part({us_day}, '/', 3) || '-' || lpad(split_part({us_day}, '/', 1), 2, '0') || '-' "
        f"|| lpad(split_part({us_day}, '/', 2), 2, '0') AS DATE) END AS {name}"
    )


def _minutes(a: str, b: str, name: str) -> str:
    return f"CASE WHEN {b} - {a} >= 0 THEN CAST({b} - {a} AS DOUBLE) / 60 END AS {name}"


ORDERS_CTE = f"""
raw_orders AS (
  SELECT sheet_row, {', '.join(_tok(c) for c in _ORDER_TEXT)} FROM order_entries
),
parsed AS (
  SELECT sheet_row, order_id,
    {_date('date_of_order', 'order_date')},
    {_text('day_of_week', 'day_label')}, {_text('customer_name', 'customer')},
    {_text('rider_name', 'rider_text')}, {_text('order_area', 'area')},
    {_text('station', 'station')}, {_text('order_type', 'order_type')},
    {_text('comments', 'comments')}, {_text('referral_code', 'referral_code')},
    {_amount('cost_price', 'unit_cost')}, {_amount('selling_price', 'unit_price')},
    {_amount('litre_kg_sold', 'quantity')}, {_amount('delivery_cost', 'delivery_cost')},
    {_amount('delivery_fee', 'delivery_fee')}, {_amount('total_payment', 'gmv')},
    {_amount('cogs', 'cogs')},
    {_clock('order_time', 'order_sec')}, {_clock('fulfillment_start_time', 'start_sec')},
    {_clock('order_completion_time', 'done_sec')}
  FROM raw_orders
),
aliases AS (SELECT spelling, min(rider) AS rider FROM rider_aliases GROUP BY spelling),
o AS (
  SELECT p.sheet_row, p.order_id, p.order_date, p.day_label, p.customer,
    coalesce(a.rider, p.rider_text) AS rider, p.area, p.station, p.order_type, p.comments,
    p.referral_code, p.unit_cost, p.unit_price, p.quantity, p.delivery_cost, p.delivery_fee,
    p.gmv, p.cogs, p.order_sec, p.start_sec, p.done_sec,
    CAST(year(p.order_date) AS INTEGER) AS year, CAST(month(p.order_date) AS INTEGER) AS month,
    monthname(p.order_date) AS month_name, CAST(weekofyear(p.order_date) AS INTEGER) AS week,
    p.gmv - p.cogs AS revenue, p.gmv - p.cogs - p.delivery_cost AS profit,
    {_minutes('p.order_sec', 'p.done_sec', 'total_mins')},
    {_minutes('p.order_sec', 'p.start_sec', 'initiation_mins')},
    {_minutes('p.start_sec', 'p.done_sec', 'delivery_mins')},
    coalesce(CASE WHEN p.done_sec - p.order_sec >= 0 THEN (p.done_sec - p.order_sec) <= 600 END, false) AS on_time,
    CASE WHEN p.delivery_fee = 0 THEN 'Free' ELSE 'Paid' END AS delivery_type,
    CAST(floor(p.order_sec / 3600) AS INTEGER) AS order_hour
  FROM parsed p LEFT JOIN aliases a ON p.rider_text = a.spelling
  WHERE p.order_date IS NOT NULL AND p.gmv > 0
),
raw_targets AS (
  SELECT sheet_row, {', '.join(_tok(c) for c in _TARGET_TEXT)} FROM target_entries
),
t AS (
  SELECT sheet_row, {_date('period', 'period')}, period_type,
    {_amount('target_gmv', 'target_gmv')}, {_amount('target_revenue', 'target_revenue')},
    {_amount('target_profit', 'target_profit')}, {_amount('target_orders', 'target_orders')},
    {_amount('target_delivery_cost', 'target_delivery_cost')}
  FROM raw_targets
),
params AS (
  SELECT DATE '2025-11-20' AS as_of,
    CAST(date_trunc('week', DATE '2025-11-20') AS DATE) AS week_start,
    CAST(date_trunc('month', DATE '2025-11-20') AS DATE) AS month_start,
    CAST(date_trunc('year', DATE '2025-11-20') AS DATE) AS year_start
)
"""


def _with(body: str) -> str:
    return "WITH " + ORDERS_CTE.strip() + "\n" + body.strip() + "\n"


def _sum(x: str) -> str:
    return f"CAST(coalesce(sum({x}), 0) AS DECIMAL(28,4))"


def _pct(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) > 0 THEN 100 * CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) ELSE 0.0 END"


def _pct_round1(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) > 0 THEN round_even(1000 * CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE), 0) / 10 ELSE 0.0 END"


def _mean_minutes_round1(x: str) -> str:
    return (
        f"CASE WHEN count({x}) > 0 THEN round_even(CAST(sum(CAST(round_even({x} * 60, 0) AS BIGINT)) AS DOUBLE) "
        f"/ (6 * count({x})), 0) / 10 END"
    )


_STATUS = (
    "CASE WHEN days_since <= 30 THEN 'Active' WHEN days_since <= 60 THEN 'At Risk' "
    "ELSE 'Churned' END"
)

# Per-customer recency with primary area (most frequent non-null area, ties
# to the smaller area).
_CUSTOMERS = f"""
, area_counts AS (
  SELECT customer, area, count(*) AS n FROM o
  WHERE customer IS NOT NULL AND area IS NOT NULL GROUP BY customer, area
), primary_areas AS (
  SELECT customer, arg_min(area, struct_pack(neg := -n, area := area)) AS primary_area
  FROM area_counts GROUP BY customer
), cust AS (
  SELECT c.*, {_STATUS} AS status FROM (
    SELECT o.customer, max(order_date) AS last_order,
      CAST(datediff('day', max(order_date), DATE '2025-11-20') AS INTEGER) AS days_since,
      CAST(count(order_id) AS BIGINT) AS orders, {_sum('revenue')} AS revenue,
      {_sum('gmv')} AS gmv, {_sum('quantity')} AS volume, avg(CAST(gmv AS DOUBLE)) AS avg_order_value
    FROM o WHERE o.customer IS NOT NULL GROUP BY o.customer
  ) c
), cust_area AS (
  SELECT cust.*, pa.primary_area FROM cust LEFT JOIN primary_areas pa USING (customer)
), by_area AS (
  SELECT primary_area AS area, CAST(count(*) AS BIGINT) AS customers,
    CAST(count(*) FILTER (WHERE status = 'Active') AS BIGINT) AS active,
    CAST(count(*) FILTER (WHERE status = 'At Risk') AS BIGINT) AS at_risk,
    CAST(count(*) FILTER (WHERE status = 'Churned') AS BIGINT) AS churned
  FROM cust_area WHERE primary_area IS NOT NULL GROUP BY primary_area
)
"""


def _cust(body: str) -> str:
    return "WITH " + ORDERS_CTE.strip() + _CUSTOMERS + body.strip() + "\n"


_WEEKDAY = (
    "coalesce(CASE day_label WHEN 'Sun' THEN 'Sunday' WHEN 'Mon' THEN 'Monday' "
    "WHEN 'Tue' THEN 'Tuesday' WHEN 'Wed' THEN 'Wednesday' WHEN 'Thu' THEN 'Thursday' "
    "WHEN 'Fri' THEN 'Friday' WHEN 'Sat' THEN 'Saturday' END, day_label)"
)
_WEEKDAY_ORDER = (
    "CASE weekday WHEN 'Sunday' THEN 0 WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 "
    "WHEN 'Wednesday' THEN 3 WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 "
    "WHEN 'Saturday' THEN 6 ELSE 99 END"
)
_MONTH_LABEL = "strftime(make_date(year, month, 1), '%b %Y')"


def _kpis(where: str = "") -> str:
    def span(cond: str, name: str) -> str:
        return (
            f"SELECT '{name}' AS period, {_sum(f'CASE WHEN {cond} THEN gmv END')} AS gmv, "
            f"{_sum(f'CASE WHEN {cond} THEN revenue END')} AS revenue, "
            f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS orders, "
            f"{_sum(f'CASE WHEN {cond} THEN profit END')} AS profit, "
            f"CAST({_sum(f'CASE WHEN {cond} THEN cogs END')} + "
            f"{_sum(f'CASE WHEN {cond} THEN delivery_cost END')} AS DECIMAL(28,4)) AS break_even "
            f"FROM o, params {where}"
        )

    return " UNION ALL ".join(
        [
            span("order_date = as_of - 1", "yesterday"),
            span("order_date >= week_start", "wtd"),
            span("order_date >= month_start", "mtd"),
            span("order_date >= year_start", "ytd"),
        ]
    )


_TARGETS = f"""
SELECT p.period, {_sum('CASE WHEN t.period BETWEEN p.first AND DATE \'2025-11-20\' THEN t.target_gmv END')} AS target_gmv,
  {_sum('CASE WHEN t.period BETWEEN p.first AND DATE \'2025-11-20\' THEN t.target_revenue END')} AS target_revenue
FROM (SELECT 'wtd' AS period, week_start AS first FROM params
      UNION ALL SELECT 'mtd', month_start FROM params
      UNION ALL SELECT 'ytd', year_start FROM params) p
LEFT JOIN t ON t.period_type = 'Daily' AND t.period IS NOT NULL
GROUP BY p.period
"""


READ_ORDERS_SQL = "WITH " + ORDERS_CTE.strip() + "\nSELECT * FROM raw_orders"

NORMALIZED_ORDER_TEXT_SQL = _with("""
SELECT p.sheet_row, p.customer, coalesce(a.rider, p.rider_text) AS rider, p.area, p.station,
  p.order_type, p.day_label, p.comments, p.referral_code
FROM parsed p LEFT JOIN aliases a ON p.rider_text = a.spelling
""")

ORDER_DATES_SQL = _with("""
SELECT sheet_row, order_date, CAST(year(order_date) AS INTEGER) AS year,
  CAST(month(order_date) AS INTEGER) AS month, monthname(order_date) AS month_name,
  CAST(weekofyear(order_date) AS INTEGER) AS week
FROM parsed WHERE order_date IS NOT NULL
""")

ORDER_AMOUNTS_SQL = _with("""
SELECT sheet_row, unit_cost, unit_price, quantity, delivery_cost, delivery_fee, gmv, cogs FROM parsed
""")

PAID_ORDER_MARGINS_SQL = _with("""
SELECT sheet_row, gmv, gmv - cogs AS revenue, gmv - cogs - delivery_cost AS profit
FROM parsed WHERE gmv > 0
""")

CLOCK_TIMES_SQL = _with("""
SELECT sheet_row, order_sec, start_sec, done_sec, CAST(floor(order_sec / 3600) AS INTEGER) AS order_hour
FROM parsed
""")

DELIVERY_TIMING_SQL = _with(f"""
SELECT sheet_row, {_minutes('order_sec', 'done_sec', 'total_mins')},
  {_minutes('order_sec', 'start_sec', 'initiation_mins')},
  {_minutes('start_sec', 'done_sec', 'delivery_mins')},
  coalesce(CASE WHEN done_sec - order_sec >= 0 THEN done_sec - order_sec <= 600 END, false) AS on_time,
  CASE WHEN delivery_fee = 0 THEN 'Free' ELSE 'Paid' END AS delivery_type
FROM parsed
""")

CLEANED_ORDERS_SQL = _with("SELECT * FROM o")

REJECTED_ORDER_ROWS_SQL = _with("""
SELECT r.sheet_row, CASE WHEN p.order_date IS NULL THEN 'bad_date' ELSE 'not_paid' END AS reason,
  r.date_of_order, r.total_payment
FROM raw_orders r JOIN parsed p USING (sheet_row)
WHERE p.order_date IS NULL OR p.gmv IS NULL OR p.gmv <= 0
""")

CLEANED_TARGETS_SQL = _with("SELECT * FROM t")

PROFILE_SOURCES_SQL = """
SELECT 'order_entries' AS source, CAST(c.position AS INTEGER) AS position, trim(c.name) AS column_name,
  (SELECT count(*) FROM order_entries) AS row_count
FROM (SELECT unnest(generate_series(1, 21)) AS position,
             unnest(['sheet_row', 'order_id', 'date_of_order', 'day_of_week', 'customer_name',
                     'rider_name', 'order_area', 'station', 'order_type', 'comments', 'referral_code',
                     'cost_price', 'selling_price', 'litre_kg_sold', 'delivery_cost', 'delivery_fee',
                     'total_payment', 'cogs', 'order_time', 'fulfillment_start_time',
                     'order_completion_time']) AS name) c
UNION ALL
SELECT 'target_entries', CAST(c.position AS INTEGER), trim(c.name), (SELECT count(*) FROM target_entries)
FROM (SELECT unnest(generate_series(1, 8)) AS position,
             unnest(['sheet_row', 'period', 'period_type', 'target_gmv', 'target_revenue',
                     'target_profit', 'target_orders', 'target_delivery_cost']) AS name) c
"""

FILTER_OPTIONS_SQL = _with("""
SELECT DISTINCT 'month' AS dimension, month_name AS value, month AS sort_order FROM o
UNION ALL
SELECT 'order_type', order_type, CAST(row_number() OVER (ORDER BY order_type) AS INTEGER)
FROM (SELECT DISTINCT order_type FROM o WHERE order_type IS NOT NULL)
""")

FILTERED_ORDERS_SQL = _with("""
SELECT sheet_row, month, order_type FROM o
WHERE month IN (11, 12) AND order_type IN ('Petrol (Pms)', 'Gas (Lpg)')
""")

FILTERED_ORDER_COUNT_SQL = _with("""
SELECT CAST(count(*) AS BIGINT) AS orders FROM o
WHERE month IN (11, 12) AND order_type IN ('Petrol (Pms)', 'Gas (Lpg)')
""")

PERIOD_KPIS_SQL = _with(_kpis())

SALES_SUMMARY_SQL = _with(f"""
SELECT gmv, revenue, profit, orders, {_pct('revenue', 'gmv')} AS revenue_margin,
  {_pct('profit', 'revenue')} AS profit_margin
FROM (SELECT {_sum('gmv')} AS gmv, {_sum('revenue')} AS revenue, {_sum('profit')} AS profit,
  CAST(count(*) AS BIGINT) AS orders FROM o)
""")

AVG_DAILY_REVENUE_SQL = _with("""
SELECT CAST(coalesce(sum(revenue), 0) AS DOUBLE) / greatest(count(DISTINCT order_date), 1) AS avg_daily_revenue
FROM o
""")

ACTIVE_CUSTOMERS_SQL = _with("""
SELECT CAST(count(DISTINCT customer) AS BIGINT) AS active_customers FROM o
WHERE order_date >= DATE '2025-11-20' - 30
""")

REPEAT_RATE_SQL = _with(f"""
SELECT customers, repeat_customers, {_pct('repeat_customers', 'customers')} AS repeat_rate
FROM (SELECT CAST(count(*) AS BIGINT) AS customers,
             CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_customers
      FROM (SELECT customer, count(order_id) AS n FROM o WHERE customer IS NOT NULL GROUP BY customer))
""")

PERIOD_TARGETS_SQL = _with(_TARGETS)

WEEK_OVER_WEEK_SQL = _with(f"""
SELECT revenue, prior_revenue, {_pct('revenue - prior_revenue', 'prior_revenue')} AS change_pct
FROM (SELECT {_sum('CASE WHEN order_date >= week_start THEN revenue END')} AS revenue,
  {_sum('CASE WHEN order_date BETWEEN week_start - 7 AND as_of - 7 THEN revenue END')} AS prior_revenue
  FROM o, params)
""")

MONTH_OVER_MONTH_SQL = _with(f"""
SELECT revenue, prior_revenue, {_pct('revenue - prior_revenue', 'prior_revenue')} AS change_pct
FROM (SELECT {_sum('CASE WHEN order_date >= month_start THEN revenue END')} AS revenue,
  {_sum("CASE WHEN order_date BETWEEN CAST(month_start - INTERVAL 1 MONTH AS DATE) AND CAST(month_start - INTERVAL 1 MONTH AS DATE) + CAST(day(as_of) - 1 AS INTEGER) THEN revenue END")} AS prior_revenue
  FROM o, params)
""")

REVENUE_VS_TARGET_SQL = _with(f"""
, k AS ({_kpis()}), g AS ({_TARGETS})
SELECT k.period, k.revenue, g.target_revenue,
  {_pct('k.revenue - g.target_revenue', 'g.target_revenue')} AS change_pct
FROM k JOIN g USING (period)
""")

YTD_STATUS_SQL = _with(f"""
, k AS ({_kpis()}), g AS ({_TARGETS})
SELECT CASE WHEN g.target_revenue > 0 THEN CAST(k.revenue AS DOUBLE) / CAST(g.target_revenue AS DOUBLE) END AS attainment,
  CASE WHEN g.target_revenue <= 0 THEN 'No Target'
       WHEN CAST(k.revenue AS DOUBLE) / CAST(g.target_revenue AS DOUBLE) >= 1.0 THEN 'Ahead'
       WHEN CAST(k.revenue AS DOUBLE) / CAST(g.target_revenue AS DOUBLE) >= 0.8 THEN 'On Track'
       ELSE 'At Risk' END AS status
FROM k JOIN g USING (period) WHERE period = 'ytd'
""")

REVENUE_TREND_SQL = _with(f"""
SELECT year, month, {_MONTH_LABEL} AS month_label, {_sum('revenue')} AS revenue
FROM o GROUP BY year, month
""")

SALES_TRACKER_REPORT_SQL = _with(f"""
, k AS ({_kpis()}), g AS ({_TARGETS})
SELECT k.period, k.gmv, k.revenue, k.orders, k.profit, k.break_even, g.target_gmv, g.target_revenue,
  CASE WHEN g.period IS NOT NULL THEN {_pct('k.revenue - g.target_revenue', 'g.target_revenue')} END AS revenue_change_pct,
  CASE WHEN g.period IS NOT NULL THEN {_pct('k.gmv - g.target_gmv', 'g.target_gmv')} END AS gmv_change_pct
FROM k LEFT JOIN g USING (period)
""")

REVENUE_SUMMARY_SQL = _with(f"""
SELECT gmv, revenue, delivery_cost, profit, {_pct('profit', 'revenue')} AS profit_margin, delivery_fee,
  CAST(delivery_fee - delivery_cost AS DECIMAL(28,4)) AS delivery_profit
FROM (SELECT {_sum('gmv')} AS gmv, {_sum('revenue')} AS revenue, {_sum('delivery_cost')} AS delivery_cost,
  {_sum('profit')} AS profit, {_sum('delivery_fee')} AS delivery_fee FROM o)
""")


def _by_weekday(measure: str) -> str:
    return _with(f"""
SELECT weekday, {_WEEKDAY_ORDER} AS weekday_order, {_sum(measure)} AS {measure}
FROM (SELECT {_WEEKDAY} AS weekday, {measure} FROM o WHERE day_label IS NOT NULL)
GROUP BY weekday
""")


GMV_BY_WEEKDAY_SQL = _by_weekday("gmv")
VOLUME_BY_WEEKDAY_SQL = _by_weekday("quantity")

GMV_BY_PRODUCT_SQL = _with(f"""
SELECT order_type, gmv, {_pct('gmv', 'sum(gmv) OVER ()')} AS share_pct
FROM (SELECT order_type, {_sum('gmv')} AS gmv FROM o WHERE order_type IS NOT NULL GROUP BY order_type)
""")


def _sum_by(key: str, name: str = "gmv") -> str:
    return _with(f"SELECT {key}, {_sum('gmv')} AS {name} FROM o WHERE {key} IS NOT NULL GROUP BY {key}")


GMV_BY_AREA_SQL = _sum_by("area")
GMV_BY_STATION_SQL = _sum_by("station")
LTV_BY_AREA_SQL = _sum_by("area", "ltv")

PRODUCT_REVENUE_BY_MONTH_SQL = _with(f"""
SELECT year, month, {_MONTH_LABEL} AS month_label, order_type, {_sum('revenue')} AS revenue
FROM o WHERE order_type IS NOT NULL GROUP BY year, month, order_type
""")

PRODUCT_SUMMARY_SQL = _with(f"""
SELECT orders, quantity,
  CASE WHEN orders > 0 THEN CAST(gmv AS DOUBLE) / orders ELSE 0.0 END AS avg_order_value,
  CASE WHEN orders > 0 THEN CAST(quantity AS DOUBLE) / orders ELSE 0.0 END AS avg_quantity
FROM (SELECT CAST(count(*) AS BIGINT) AS orders, {_sum('quantity')} AS quantity, {_sum('gmv')} AS gmv FROM o)
""")

ORDERS_BY_AREA_SQL = _with("""
SELECT area, CAST(count(order_id) AS BIGINT) AS orders FROM o WHERE area IS NOT NULL GROUP BY area
""")

WEEKLY_ORDERS_PER_CUSTOMER_SQL = _with("""
SELECT week, 'WK' || week AS week_label, avg(n) AS avg_orders
FROM (SELECT week, customer, count(order_id) AS n FROM o WHERE customer IS NOT NULL GROUP BY week, customer)
GROUP BY week ORDER BY week DESC LIMIT 8
""")

MONTHLY_REORDER_RATE_SQL = _with(f"""
SELECT year, month, monthname(make_date(year, month, 1)) AS month_name,
  {_pct_round1('reorders', 'customers')} AS reorder_rate
FROM (SELECT year, month, count(customer) AS customers,
             count(customer) FILTER (WHERE n > 1) AS reorders
      FROM (SELECT year, month, customer, count(order_id) AS n FROM o GROUP BY year, month, customer)
      GROUP BY year, month)
""")

CUSTOMER_RECENCY_SQL = _cust("SELECT customer, last_order, days_since, status FROM cust")

CUSTOMER_STATUS_COUNTS_SQL = _cust("""
SELECT s.status, CAST(count(c.customer) AS BIGINT) AS customers
FROM (VALUES ('Active'), ('At Risk'), ('Churned')) s(status) LEFT JOIN cust c USING (status)
GROUP BY s.status
""")

CUSTOMER_SUMMARY_SQL = _cust("""
SELECT (SELECT count(*) FROM cust) AS customers,
  (SELECT count(*) FROM cust WHERE status = 'Active') AS active,
  (SELECT count(*) FROM cust WHERE status = 'Churned') AS churned,
  (SELECT CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(gmv), 0) AS DOUBLE) / count(*) ELSE 0.0 END FROM o) AS avg_order_value,
  (SELECT CASE WHEN (SELECT count(*) FROM cust) > 0
     THEN CAST(coalesce(sum(profit), 0) AS DOUBLE) / (SELECT count(*) FROM cust) ELSE 0.0 END FROM o) AS profit_per_customer
""")

TOP_CUSTOMERS_SQL = _cust("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer) AS INTEGER) AS rank,
  customer, revenue, gmv
FROM cust ORDER BY revenue DESC, customer LIMIT 8
""")

TOP_AVG_ORDER_CUSTOMERS_SQL = _cust("""
SELECT CAST(row_number() OVER (ORDER BY avg_order_value DESC, customer) AS INTEGER) AS rank,
  customer, avg_order_value, orders
FROM cust WHERE orders >= 2 ORDER BY avg_order_value DESC, customer LIMIT 8
""")

CUSTOMER_SIZE_DISTRIBUTION_SQL = _cust("""
SELECT b.size_group, b.sort_order, CAST(count(c.customer) AS BIGINT) AS customers
FROM (VALUES ('Extra Large (10L+)', 1), ('Large (6-10L)', 2), ('Medium (3-6L)', 3), ('Small (< 3L)', 4))
  b(size_group, sort_order)
LEFT JOIN (SELECT customer, CASE WHEN volume >= 10 THEN 'Extra Large (10L+)' WHEN volume >= 6 THEN 'Large (6-10L)'
           WHEN volume >= 3 THEN 'Medium (3-6L)' ELSE 'Small (< 3L)' END AS size_group FROM cust) c
USING (size_group)
GROUP BY b.size_group, b.sort_order
""")

# The brute-force month-end status: every month with orders against every
# customer's latest order on or before that month's end.
CUSTOMER_STATUS_BY_MONTH_SQL = _with(f"""
, months AS (SELECT DISTINCT year, month, last_day(make_date(year, month, 1)) AS e FROM o),
last_seen AS (
  SELECT m.year, m.month, o.customer, datediff('day', max(o.order_date), m.e) AS days
  FROM months m JOIN o ON o.order_date <= m.e AND o.customer IS NOT NULL
  GROUP BY m.year, m.month, m.e, o.customer
)
SELECT m.year, m.month, {_MONTH_LABEL.replace('year', 'm.year').replace('month,', 'm.month,')} AS month_label,
  CAST(count(l.customer) FILTER (WHERE l.days <= 30) AS BIGINT) AS active,
  CAST(count(l.customer) FILTER (WHERE l.days > 30 AND l.days <= 60) AS BIGINT) AS at_risk,
  CAST(count(l.customer) FILTER (WHERE l.days > 60) AS BIGINT) AS churned
FROM months m LEFT JOIN last_seen l ON l.year = m.year AND l.month = m.month
GROUP BY m.year, m.month
""")

CUSTOMER_STATUS_LIST_SQL = _cust("""
SELECT customer, status, last_order, days_since, orders, revenue FROM cust
""")

CUSTOMER_PRIMARY_AREA_SQL = _cust("""
SELECT customer, primary_area, last_order, days_since, status FROM cust_area
""")

CUSTOMER_OUTREACH_LISTS_SQL = _cust("""
SELECT customer, status, last_order, days_since, orders, revenue, primary_area FROM cust_area
""")

AREA_STATUS_COUNTS_SQL = _cust("""
SELECT primary_area AS area, status, CAST(count(*) AS BIGINT) AS customers
FROM cust_area WHERE primary_area IS NOT NULL GROUP BY primary_area, status
""")

AREA_STATUS_PIVOT_SQL = _cust("SELECT area, active, at_risk, churned FROM by_area")

_CHURN = _pct_round1("churned", "customers")
_RETAIN = _pct_round1("active", "customers")
_BAND = "CASE WHEN {r} >= 50 THEN 'high' WHEN {r} >= 30 THEN 'medium' ELSE 'low' END"

AREA_CHURN_RATE_SQL = _cust(f"""
SELECT area, customers, churned, {_CHURN} AS churn_rate, {_BAND.format(r=_CHURN)} AS band FROM by_area
""")

AREA_CHURN_SUMMARY_SQL = _cust(f"""
SELECT area, customers, active, at_risk, churned, {_CHURN} AS churn_rate, {_RETAIN} AS retention_rate
FROM by_area
""")

AREA_RETENTION_REPORT_SQL = _cust(f"""
SELECT area, customers, active, at_risk, churned, {_CHURN} AS churn_rate, {_RETAIN} AS retention_rate,
  {_BAND.format(r=_CHURN)} AS band
FROM by_area
""")

NETWORK_SIZE_SQL = _with("""
SELECT CAST(count(DISTINCT rider) AS BIGINT) AS riders, CAST(count(DISTINCT area) AS BIGINT) AS areas,
  CAST(count(DISTINCT station) AS BIGINT) AS stations FROM o
""")

AVG_DURATIONS_SQL = _with("""
SELECT avg(total_mins) AS avg_total_mins, avg(initiation_mins) AS avg_initiation_mins,
  avg(delivery_mins) AS avg_delivery_mins FROM o
""")

ON_TIME_RATE_SQL = _with(f"""
SELECT on_time_orders, orders, {_pct('on_time_orders', 'orders')} AS on_time_rate
FROM (SELECT CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS on_time_orders,
             CAST(count(*) AS BIGINT) AS orders FROM o)
""")

DELIVERY_TIME_BY_AREA_SQL = _with(f"""
SELECT area, {_mean_minutes_round1('delivery_mins')} AS avg_delivery_mins FROM o
WHERE area IS NOT NULL GROUP BY area HAVING count(delivery_mins) > 0
""")

RIDER_DELIVERY_TIME_SQL = _with(f"""
SELECT rider, avg_delivery_mins, avg_delivery_mins <= 10 AS within_limit
FROM (SELECT rider, {_mean_minutes_round1('delivery_mins')} AS avg_delivery_mins FROM o
      WHERE rider IS NOT NULL GROUP BY rider HAVING count(delivery_mins) > 0)
""")

ORDERS_BY_RIDER_SQL = _with("""
SELECT rider, CAST(count(order_id) AS BIGINT) AS orders FROM o WHERE rider IS NOT NULL GROUP BY rider
""")

ORDERS_BY_TIME_SLOT_SQL = _with("""
SELECT s.time_slot, s.sort_order, CAST(count(x.time_slot) AS BIGINT) AS orders
FROM (VALUES ('Morning', 1), ('Afternoon', 2), ('Evening', 3), ('Night', 4)) s(time_slot, sort_order)
LEFT JOIN (SELECT CASE WHEN order_hour BETWEEN 5 AND 11 THEN 'Morning'
                       WHEN order_hour BETWEEN 12 AND 16 THEN 'Afternoon'
                       WHEN order_hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_slot
           FROM o WHERE order_hour IS NOT NULL) x USING (time_slot)
GROUP BY s.time_slot, s.sort_order
""")

DELIVERY_TYPE_SPLIT_SQL = _with("""
SELECT delivery_type, CAST(count(*) AS BIGINT) AS orders FROM o GROUP BY delivery_type
""")

RIDER_SCORECARD_SQL = _with(f"""
SELECT rider, rows, orders, avg_delivery_mins,
  CASE WHEN avg_delivery_mins IS NOT NULL THEN avg_delivery_mins <= 10 END AS within_limit,
  {_pct('on_time_rows', 'rows')} AS on_time_rate
FROM (SELECT rider, CAST(count(*) AS BIGINT) AS rows, CAST(count(order_id) AS BIGINT) AS orders,
             {_mean_minutes_round1('delivery_mins')} AS avg_delivery_mins,
             count(*) FILTER (WHERE on_time) AS on_time_rows
      FROM o WHERE rider IS NOT NULL GROUP BY rider)
""")

EXECUTIVE_TOTALS_SQL = _with(f"""
SELECT gmv, revenue, profit, orders, cogs, delivery_cost, {_pct('profit', 'revenue')} AS profit_margin,
  {_pct('revenue', 'gmv')} AS revenue_margin, CAST(gmv AS DOUBLE) / greatest(orders, 1) AS avg_order_value
FROM (SELECT {_sum('gmv')} AS gmv, {_sum('revenue')} AS revenue, {_sum('profit')} AS profit,
  CAST(count(*) AS BIGINT) AS orders, {_sum('cogs')} AS cogs, {_sum('delivery_cost')} AS delivery_cost FROM o)
""")

MTD_PERFORMANCE_SQL = _with(f"""
SELECT gmv, revenue, profit, orders, CAST(gmv AS DOUBLE) / greatest(orders, 1) AS avg_order_value
FROM (SELECT {_sum('gmv')} AS gmv, {_sum('revenue')} AS revenue, {_sum('profit')} AS profit,
  CAST(count(*) AS BIGINT) AS orders FROM o, params WHERE order_date >= month_start)
""")

GMV_VS_TARGET_SQL = _with(f"""
, k AS ({_kpis()}), g AS ({_TARGETS})
SELECT k.period, k.gmv, g.target_gmv, {_pct('k.gmv - g.target_gmv', 'g.target_gmv')} AS change_pct
FROM k JOIN g USING (period) WHERE period IN ('mtd', 'ytd')
""")

GMV_MOM_GROWTH_SQL = _with(f"""
SELECT mtd_gmv, last_month_gmv, {_pct('mtd_gmv - last_month_gmv', 'last_month_gmv')} AS change_pct
FROM (SELECT {_sum('CASE WHEN order_date >= month_start THEN gmv END')} AS mtd_gmv,
  {_sum("CASE WHEN order_date BETWEEN CAST(month_start - INTERVAL 1 MONTH AS DATE) AND month_start - 1 THEN gmv END")} AS last_month_gmv
  FROM o, params)
""")

GMV_RUN_RATE_SQL = _with("""
SELECT CAST(coalesce(sum(gmv), 0) AS DOUBLE) / greatest(day(DATE '2025-11-20') - 1, 1) * 30 AS projected_gmv
FROM o, params WHERE order_date >= month_start
""")

CUSTOMER_HEALTH_SQL = _cust(f"""
SELECT customers, active, at_risk, churned, {_pct('active', 'customers')} AS retention_rate,
  CASE WHEN customers > 0 THEN 100 * CAST(at_risk AS DOUBLE) / customers END AS at_risk_rate,
  {_pct('churned', 'customers')} AS churn_rate
FROM (SELECT CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE status = 'Active') AS BIGINT) AS active,
  CAST(count(*) FILTER (WHERE status = 'At Risk') AS BIGINT) AS at_risk,
  CAST(count(*) FILTER (WHERE status = 'Churned') AS BIGINT) AS churned FROM cust)
""")


def _leader(key: str) -> str:
    return _with(f"""
SELECT {key}, revenue,
  CASE WHEN total <> 0 THEN 100 * CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share_pct
FROM (SELECT {key}, {_sum('revenue')} AS revenue FROM o WHERE {key} IS NOT NULL GROUP BY {key}),
     (SELECT sum(revenue) AS total FROM o)
ORDER BY revenue DESC, {key} LIMIT 1
""")


TOP_CUSTOMER_SQL = _leader("customer")
TOP_AREA_SQL = _leader("area")
TOP_PRODUCT_SQL = _leader("order_type")

BEST_DAY_SQL = _with(f"""
SELECT day_label, {_sum('revenue')} AS revenue FROM o WHERE day_label IS NOT NULL
GROUP BY day_label ORDER BY revenue DESC, day_label LIMIT 1
""")

DELIVERY_PERFORMANCE_SQL = _with(f"""
SELECT {_pct("count(*) FILTER (WHERE on_time)", "count(*)")} AS on_time_rate, avg(total_mins) AS avg_total_mins
FROM o
""")

DELIVERY_SUBSIDY_SQL = _with(f"""
SELECT CASE WHEN n > 0 THEN 100 * CAST(free AS DOUBLE) / n END AS free_pct, delivery_fee, delivery_cost,
  CAST(delivery_fee - delivery_cost AS DECIMAL(28,4)) AS delivery_profit,
  {_pct('delivery_fee - delivery_cost', 'delivery_cost')} AS delivery_profit_pct
FROM (SELECT count(*) FILTER (WHERE delivery_type = 'Free') AS free, count(*) AS n,
  {_sum('delivery_fee')} AS delivery_fee, {_sum('delivery_cost')} AS delivery_cost FROM o)
""")

WINBACK_ESTIMATE_SQL = _cust("""
SELECT churned, CAST(top AS DOUBLE) * churned * 0.3 AS estimate
FROM (SELECT CAST(count(*) FILTER (WHERE status = 'Churned') AS BIGINT) AS churned, max(revenue) AS top FROM cust)
WHERE churned > 0
""")

LABEL_PERIODS_SQL = _with("""
SELECT sheet_row, strftime(order_date, '%b %Y') AS month_label, 'WK' || week AS week_label,
  strftime(order_date, '%d %b %Y') AS date_label FROM o
""")

MONTHLY_BUSINESS_REVIEW_SQL = _with(f"""
SELECT m.year, m.month, m.orders, m.gmv, m.revenue, m.profit, r.customers,
  {_pct_round1('r.reorders', 'r.customers')} AS reorder_rate,
  {_pct('m.on_time', 'm.orders')} AS on_time_rate, {_pct('m.free', 'm.orders')} AS free_pct
FROM (SELECT year, month, CAST(count(*) AS BIGINT) AS orders, {_sum('gmv')} AS gmv,
        {_sum('revenue')} AS revenue, {_sum('profit')} AS profit,
        count(*) FILTER (WHERE on_time) AS on_time,
        count(*) FILTER (WHERE delivery_type = 'Free') AS free
      FROM o GROUP BY year, month) m
JOIN (SELECT year, month, CAST(count(customer) AS BIGINT) AS customers,
        count(customer) FILTER (WHERE n > 1) AS reorders
      FROM (SELECT year, month, customer, count(order_id) AS n FROM o GROUP BY year, month, customer)
      GROUP BY year, month) r USING (year, month)
""")

# The four KPI cards on every as-of day of 2025, by brute force: each day
# against every order dated on or before it.
DAILY_KPI_BACKFILL_SQL = _with(f"""
, days AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)
), cards AS (
  SELECT as_of, period,
    CASE period WHEN 'yesterday' THEN as_of - 1
                WHEN 'wtd' THEN CAST(date_trunc('week', as_of) AS DATE)
                WHEN 'mtd' THEN CAST(date_trunc('month', as_of) AS DATE)
                ELSE CAST(date_trunc('year', as_of) AS DATE) END AS first,
    CASE period WHEN 'yesterday' THEN as_of - 1 ELSE as_of END AS last
  FROM days, (VALUES ('yesterday'), ('wtd'), ('mtd'), ('ytd')) p(period)
)
SELECT c.as_of, c.period, {_sum('o.gmv')} AS gmv, {_sum('o.revenue')} AS revenue,
  CAST(count(o.sheet_row) AS BIGINT) AS orders, {_sum('o.profit')} AS profit,
  CAST({_sum('o.cogs')} + {_sum('o.delivery_cost')} AS DECIMAL(28,4)) AS break_even
FROM cards c LEFT JOIN o ON o.order_date BETWEEN c.first AND c.last
GROUP BY c.as_of, c.period
""")

DAILY_SALES_SQL = _with(f"""
SELECT order_date, CAST(count(*) AS BIGINT) AS orders, {_sum('gmv')} AS gmv, {_sum('revenue')} AS revenue,
  {_sum('profit')} AS profit
FROM o GROUP BY order_date
""")

_MONEY = (
    "'₦' || CASE WHEN revenue IS NULL OR revenue = 0 THEN '0' "
    "WHEN revenue >= 1000000 THEN printf('%.2f', round_even(revenue * 0.000001, 2)) || 'M' "
    "WHEN revenue >= 1000 THEN printf('%.2f', round_even(revenue * 0.001, 2)) || 'K' "
    "ELSE format('{:,}', CAST(round_even(revenue, 0) AS BIGINT)) END"
)

LABEL_MONEY_SQL = _with(f"SELECT sheet_row, revenue, {_MONEY} AS revenue_label FROM o")


def _percent(x: str) -> str:
    return (
        f"CASE WHEN {x} < 0 THEN '-' ELSE '' END || "
        f"printf('%.1f', round_even(abs({x}) * 10, 0) / 10) || '%'"
    )


LABEL_PERCENT_SQL = _with(f"""
, k AS ({_kpis()}), g AS ({_TARGETS}), r AS (
  SELECT k.period, {_pct('k.revenue - g.target_revenue', 'g.target_revenue')} AS change_pct
  FROM k JOIN g USING (period)
)
SELECT period, change_pct, {_percent('change_pct')} AS label,
  CASE WHEN change_pct >= 0 THEN '▲' ELSE '▼' END || printf('%.1f', round_even(abs(change_pct) * 10, 0) / 10) || '%' AS arrow_label
FROM r
""")

KPI_SNAPSHOT_SQL = _cust(f"""
, k AS ({_kpis()}), g AS ({_TARGETS}),
tot AS (
  SELECT {_sum('gmv')} AS gmv, {_sum('revenue')} AS revenue, {_sum('profit')} AS profit,
    count(*) AS orders, count(*) FILTER (WHERE on_time) AS on_time_orders, avg(total_mins) AS avg_total_mins,
    count(*) FILTER (WHERE delivery_type = 'Free') AS free,
    {_sum('delivery_fee')} AS delivery_fee, {_sum('delivery_cost')} AS delivery_cost
  FROM o
), h AS (
  SELECT count(*) AS customers, count(*) FILTER (WHERE status = 'Active') AS active,
    count(*) FILTER (WHERE status = 'At Risk') AS at_risk,
    count(*) FILTER (WHERE status = 'Churned') AS churned,
    count(*) FILTER (WHERE orders > 1) AS repeaters
  FROM cust
), y AS (
  SELECT k.gmv, {_pct('k.gmv - g.target_gmv', 'g.target_gmv')} AS change_pct
  FROM k JOIN g USING (period) WHERE period = 'ytd'
)
SELECT 1 AS position, 'ytd_gmv' AS metric, CAST(gmv AS DOUBLE) AS value, change_pct AS secondary_value,
  CASE WHEN change_pct >= 0 THEN 'neutral' ELSE 'red' END AS signal FROM y
UNION ALL SELECT 2, 'total_revenue', CAST(revenue AS DOUBLE), {_pct('revenue', 'gmv')}, 'neutral' FROM tot
UNION ALL SELECT 3, 'profit_margin', {_pct('profit', 'revenue')}, CAST(profit AS DOUBLE),
  CASE WHEN {_pct('profit', 'revenue')} >= 15 THEN 'green' ELSE 'amber' END FROM tot
UNION ALL SELECT 4, 'active', CAST(active AS DOUBLE), {_pct('active', 'customers')}, 'green' FROM h
UNION ALL SELECT 5, 'at_risk', CAST(at_risk AS DOUBLE),
  CASE WHEN customers > 0 THEN 100 * CAST(at_risk AS DOUBLE) / customers END, 'amber' FROM h
UNION ALL SELECT 6, 'churned', CAST(churned AS DOUBLE), {_pct('churned', 'customers')}, 'red' FROM h
UNION ALL SELECT 7, 'orders', CAST(orders AS DOUBLE), CAST(gmv AS DOUBLE) / greatest(orders, 1), 'neutral' FROM tot
UNION ALL SELECT 8, 'repeat_rate', {_pct('repeaters', 'customers')}, NULL, 'neutral' FROM h
UNION ALL SELECT 9, 'on_time_rate', {_pct('on_time_orders', 'orders')}, NULL,
  CASE WHEN {_pct('on_time_orders', 'orders')} >= 70 THEN 'green' ELSE 'red' END FROM tot
UNION ALL SELECT 10, 'avg_total_mins', avg_total_mins, NULL, 'neutral' FROM tot
UNION ALL SELECT 11, 'free_pct', CASE WHEN orders > 0 THEN 100 * CAST(free AS DOUBLE) / orders END, NULL,
  CASE WHEN orders > 0 AND 100 * CAST(free AS DOUBLE) / orders > 50 THEN 'amber' ELSE 'neutral' END FROM tot
UNION ALL SELECT 12, 'delivery_profit', CAST(delivery_fee - delivery_cost AS DOUBLE), NULL,
  CASE WHEN delivery_fee - delivery_cost >= 0 THEN 'green' ELSE 'red' END FROM tot
""")

TARGET_COVERAGE_GAPS_SQL = _with("""
, od AS (SELECT order_date, CAST(count(*) AS BIGINT) AS orders FROM o GROUP BY order_date),
td AS (SELECT period, CAST(count(*) AS BIGINT) AS n FROM t
       WHERE period_type = 'Daily' AND period IS NOT NULL GROUP BY period)
SELECT od.order_date, od.orders, coalesce(td.n, 0) AS daily_targets,
  CASE WHEN coalesce(td.n, 0) = 0 THEN 'missing' ELSE 'repeated' END AS issue
FROM od LEFT JOIN td ON td.period = od.order_date
WHERE coalesce(td.n, 0) <> 1
""")

CUSTOMER_COHORT_RETENTION_SQL = _with("""
, firsts AS (SELECT customer, min(year * 12 + month - 1) AS cohort FROM o
             WHERE customer IS NOT NULL GROUP BY customer),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
act AS (SELECT DISTINCT customer, year * 12 + month - 1 AS m FROM o WHERE customer IS NOT NULL)
SELECT CAST(f.cohort // 12 AS INTEGER) AS cohort_year, CAST(f.cohort % 12 + 1 AS INTEGER) AS cohort_month,
  strftime(make_date(CAST(f.cohort // 12 AS INTEGER), CAST(f.cohort % 12 + 1 AS INTEGER), 1), '%b %Y') AS cohort_label,
  CAST(a.m - f.cohort AS INTEGER) AS months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
  CAST(count(*) AS BIGINT) AS customers,
  100 * CAST(count(*) AS DOUBLE) / s.cohort_size AS retention_pct
FROM act a JOIN firsts f USING (customer) JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, a.m, s.cohort_size
""")

AREA_RIDER_COVERAGE_SQL = _with(f"""
, pr AS (
  SELECT year, month, area, rider, count(*) AS n,
    sum(CAST(round_even(delivery_mins * 60, 0) AS BIGINT)) AS secs, count(delivery_mins) AS timed
  FROM o WHERE area IS NOT NULL GROUP BY year, month, area, rider
)
SELECT year, month, area, CAST(sum(n) AS BIGINT) AS rows, CAST(count(rider) AS BIGINT) AS riders,
  arg_min(rider, struct_pack(neg := -n, r := rider)) FILTER (WHERE rider IS NOT NULL) AS top_rider,
  {_pct("max(n) FILTER (WHERE rider IS NOT NULL)", "sum(n) FILTER (WHERE rider IS NOT NULL)")} AS top_rider_share,
  CASE WHEN sum(timed) > 0 THEN round_even(CAST(sum(secs) AS DOUBLE) / (6 * sum(timed)), 0) / 10 END AS avg_delivery_mins
FROM pr GROUP BY year, month, area
""")


_CUBE_CUTS = ", ".join(
    "(" + ", ".join(d for bit, d in enumerate(("year", "month", "order_type", "area")) if cut >> bit & 1) + ")"
    for cut in range(16)
)
SALES_CUBE_SQL = _with(f"""
SELECT year, month, order_type, area, count(*) AS orders, {_sum('quantity')} AS quantity, {_sum('gmv')} AS gmv,
  {_sum('revenue')} AS revenue, {_sum('profit')} AS profit, count(DISTINCT customer) AS customers
FROM o GROUP BY GROUPING SETS ({_CUBE_CUTS})
HAVING (grouping(order_type) = 1 OR order_type IS NOT NULL) AND (grouping(area) = 1 OR area IS NOT NULL)
""")

_SAME_TEXT = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in _ORDER_TEXT)
ORDER_SHEET_AUDIT_SQL = _with(f"""
, counted AS (SELECT raw_orders.* FROM raw_orders SEMI JOIN o USING (sheet_row)),
named AS (
  SELECT *, coalesce(map {{'Sun': 'Sunday', 'Mon': 'Monday', 'Tue': 'Tuesday', 'Wed': 'Wednesday',
    'Thu': 'Thursday', 'Fri': 'Friday', 'Sat': 'Saturday'}}[day_label], day_label) AS weekday FROM o
), issues AS (
  SELECT a.sheet_row, 'repeated' AS issue, min(b.sheet_row) AS same_as
  FROM counted a JOIN counted b ON {_SAME_TEXT} AND b.sheet_row < a.sheet_row GROUP BY a.sheet_row
  UNION ALL SELECT sheet_row, 'future_date', NULL FROM o WHERE order_date > DATE '2025-12-31'
  UNION ALL SELECT sheet_row, 'wrong_weekday', NULL FROM named WHERE weekday <> dayname(order_date)
    AND weekday IN ('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday')
  UNION ALL SELECT sheet_row, 'no_cogs', NULL FROM o WHERE cogs IS NULL
  UNION ALL SELECT sheet_row, 'negative_time', NULL FROM o
    WHERE done_sec < order_sec OR start_sec < order_sec OR done_sec < start_sec
)
SELECT sheet_row, issue, same_as, gmv FROM issues JOIN o USING (sheet_row)
""")

SIMILAR_NAMES_SQL = _with("""
, names AS (
  SELECT field, name, count(*) AS n FROM (
    SELECT unnest([{'field': 'customer', 'name': customer}, {'field': 'rider', 'name': rider},
      {'field': 'area', 'name': area}, {'field': 'station', 'name': station}], recursive := true) FROM o
  ) WHERE length(name) >= 5 GROUP BY field, name
)
SELECT a.field, a.name, b.name, levenshtein(a.name, b.name), a.n, b.n
FROM names a JOIN names b ON a.field = b.field AND (a.n < b.n OR a.n = b.n AND a.name > b.name)
WHERE abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 2
""")

RIDER_SHIFTS_SQL = _with("""
, moments AS (
  SELECT rider, order_date + to_seconds(order_sec) AS moment, on_time, delivery_mins
  FROM o WHERE rider IS NOT NULL AND order_sec IS NOT NULL
), marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY rider ORDER BY moment) > INTERVAL 2 HOURS, true) AS opens
  FROM moments
), numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY rider ORDER BY moment) AS shift FROM marked
)
SELECT rider, min(moment), max(moment), count(*), count(*) FILTER (WHERE on_time), coalesce(sum(delivery_mins), 0)
FROM numbered GROUP BY rider, shift
""")

TARGET_ATTAINMENT_SQL = _with(f"""
, spans AS (
  SELECT period_type,
    CASE period_type WHEN 'Daily' THEN period ELSE CAST(date_trunc(
      CASE period_type WHEN 'Weekly' THEN 'week' ELSE 'month' END, period) AS DATE) END AS span_start,
    {_sum('target_gmv')} AS target_gmv, {_sum('target_revenue')} AS target_revenue,
    {_sum('target_profit')} AS target_profit, {_sum('target_orders')} AS target_orders,
    {_sum('target_delivery_cost')} AS target_delivery_cost
  FROM t WHERE period IS NOT NULL AND period_type IN ('Daily', 'Weekly', 'Monthly') GROUP BY ALL
), ended AS (
  SELECT *, CAST(CASE period_type WHEN 'Daily' THEN span_start WHEN 'Weekly' THEN span_start + 6
    ELSE last_day(span_start) END AS DATE) AS span_end FROM spans
), met AS (
  SELECT period_type, span_start, {_sum('o.gmv')} AS gmv, {_sum('o.revenue')} AS revenue,
    {_sum('o.profit')} AS profit, count(o.sheet_row) AS orders, {_sum('o.delivery_cost')} AS delivery_cost
  FROM ended LEFT JOIN o ON o.order_date BETWEEN span_start AND span_end GROUP BY ALL
)
SELECT period_type, span_start, span_end, target_gmv, gmv, {_pct('gmv - target_gmv', 'target_gmv')},
  target_revenue, revenue, {_pct('revenue - target_revenue', 'target_revenue')}, target_profit, profit,
  target_orders, orders, target_delivery_cost, delivery_cost
FROM ended JOIN met USING (period_type, span_start)
""")

GMV_CHANGE_DRIVERS_SQL = _with(f"""
, sold AS (
  SELECT year * 12 + month AS m, order_type, {_sum('gmv')} AS gmv, {_sum('quantity')} AS quantity
  FROM o WHERE order_type IS NOT NULL GROUP BY ALL
), rows AS (
  SELECT DISTINCT months.m, s.order_type FROM (SELECT DISTINCT m FROM sold) months
  JOIN sold s ON s.m IN (months.m, months.m - 1)
), pairs AS (
  SELECT (r.m - 1) // 12 AS year, (r.m - 1) % 12 + 1 AS month, r.order_type,
    coalesce(p.gmv, 0) AS prior_gmv, coalesce(n.gmv, 0) AS gmv,
    coalesce(p.quantity, 0) AS prior_quantity, coalesce(n.quantity, 0) AS quantity
  FROM rows r LEFT JOIN sold n ON n.m = r.m AND n.order_type = r.order_type
  LEFT JOIN sold p ON p.m = r.m - 1 AND p.order_type = r.order_type
), split AS (
  SELECT *, CASE WHEN quantity > 0 AND prior_quantity > 0
    THEN CAST(quantity - prior_quantity AS DOUBLE) * (CAST(prior_gmv AS DOUBLE) / CAST(prior_quantity AS DOUBLE))
    ELSE CAST(gmv - prior_gmv AS DOUBLE) END AS volume FROM pairs
)
SELECT year, month, order_type, prior_gmv, gmv, prior_quantity, quantity, round(volume, 2),
  round(CAST(gmv - prior_gmv AS DOUBLE) - volume, 2) FROM split
""")

REFERRAL_RESULTS_SQL = _with(f"""
, firsts AS (
  SELECT customer, min(order_date) AS first_day, max(order_date) AS last_day FROM o
  WHERE customer IS NOT NULL GROUP BY customer
), codes AS (
  SELECT customer, arg_min(referral_code, sheet_row) AS referral_code
  FROM o JOIN firsts USING (customer) WHERE order_date = first_day AND referral_code <> '' GROUP BY customer
)
SELECT c.referral_code, count(DISTINCT f.customer), count(DISTINCT f.customer) FILTER (WHERE last_day > first_day),
  count(*), {_sum('gmv')}, {_sum('revenue')}, {_sum('profit')}
FROM o JOIN firsts f USING (customer) LEFT JOIN codes c USING (customer) GROUP BY c.referral_code
""")


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for the queries whose result SQL can state."""
    return {
        "read_orders": READ_ORDERS_SQL,
        "normalize_order_text": NORMALIZED_ORDER_TEXT_SQL,
        "parse_order_dates": ORDER_DATES_SQL,
        "parse_order_amounts": ORDER_AMOUNTS_SQL,
        "paid_order_margins": PAID_ORDER_MARGINS_SQL,
        "parse_clock_times": CLOCK_TIMES_SQL,
        "delivery_timing": DELIVERY_TIMING_SQL,
        "ingest_orders": CLEANED_ORDERS_SQL,
        "stream_orders_ingest": CLEANED_ORDERS_SQL,
        "rejected_order_rows": REJECTED_ORDER_ROWS_SQL,
        "ingest_targets": CLEANED_TARGETS_SQL,
        "profile_sources": PROFILE_SOURCES_SQL,
        "filter_options": FILTER_OPTIONS_SQL,
        "filter_orders": FILTERED_ORDERS_SQL,
        "filtered_order_count": FILTERED_ORDER_COUNT_SQL,
        "period_kpis": PERIOD_KPIS_SQL,
        "sales_summary": SALES_SUMMARY_SQL,
        "avg_daily_revenue": AVG_DAILY_REVENUE_SQL,
        "active_customers": ACTIVE_CUSTOMERS_SQL,
        "repeat_rate": REPEAT_RATE_SQL,
        "period_targets": PERIOD_TARGETS_SQL,
        "week_over_week": WEEK_OVER_WEEK_SQL,
        "month_over_month": MONTH_OVER_MONTH_SQL,
        "revenue_vs_target": REVENUE_VS_TARGET_SQL,
        "ytd_status": YTD_STATUS_SQL,
        "revenue_trend": REVENUE_TREND_SQL,
        "sales_tracker_report": SALES_TRACKER_REPORT_SQL,
        "revenue_summary": REVENUE_SUMMARY_SQL,
        "gmv_by_weekday": GMV_BY_WEEKDAY_SQL,
        "gmv_by_product": GMV_BY_PRODUCT_SQL,
        "gmv_by_area": GMV_BY_AREA_SQL,
        "gmv_by_station": GMV_BY_STATION_SQL,
        "product_revenue_by_month": PRODUCT_REVENUE_BY_MONTH_SQL,
        "product_summary": PRODUCT_SUMMARY_SQL,
        "volume_by_weekday": VOLUME_BY_WEEKDAY_SQL,
        "orders_by_area": ORDERS_BY_AREA_SQL,
        "weekly_orders_per_customer": WEEKLY_ORDERS_PER_CUSTOMER_SQL,
        "monthly_reorder_rate": MONTHLY_REORDER_RATE_SQL,
        "ltv_by_area": LTV_BY_AREA_SQL,
        "customer_recency": CUSTOMER_RECENCY_SQL,
        "customer_status_counts": CUSTOMER_STATUS_COUNTS_SQL,
        "customer_summary": CUSTOMER_SUMMARY_SQL,
        "top_customers": TOP_CUSTOMERS_SQL,
        "top_avg_order_customers": TOP_AVG_ORDER_CUSTOMERS_SQL,
        "customer_size_distribution": CUSTOMER_SIZE_DISTRIBUTION_SQL,
        "customer_status_by_month": CUSTOMER_STATUS_BY_MONTH_SQL,
        "customer_status_list": CUSTOMER_STATUS_LIST_SQL,
        "customer_primary_area": CUSTOMER_PRIMARY_AREA_SQL,
        "customer_outreach_lists": CUSTOMER_OUTREACH_LISTS_SQL,
        "area_status_counts": AREA_STATUS_COUNTS_SQL,
        "area_status_pivot": AREA_STATUS_PIVOT_SQL,
        "area_churn_rate": AREA_CHURN_RATE_SQL,
        "area_churn_summary": AREA_CHURN_SUMMARY_SQL,
        "area_retention_report": AREA_RETENTION_REPORT_SQL,
        "network_size": NETWORK_SIZE_SQL,
        "avg_durations": AVG_DURATIONS_SQL,
        "on_time_rate": ON_TIME_RATE_SQL,
        "delivery_time_by_area": DELIVERY_TIME_BY_AREA_SQL,
        "rider_delivery_time": RIDER_DELIVERY_TIME_SQL,
        "orders_by_rider": ORDERS_BY_RIDER_SQL,
        "orders_by_time_slot": ORDERS_BY_TIME_SLOT_SQL,
        "delivery_type_split": DELIVERY_TYPE_SPLIT_SQL,
        "rider_scorecard": RIDER_SCORECARD_SQL,
        "executive_totals": EXECUTIVE_TOTALS_SQL,
        "mtd_performance": MTD_PERFORMANCE_SQL,
        "gmv_vs_target": GMV_VS_TARGET_SQL,
        "gmv_mom_growth": GMV_MOM_GROWTH_SQL,
        "gmv_run_rate": GMV_RUN_RATE_SQL,
        "customer_health": CUSTOMER_HEALTH_SQL,
        "top_customer": TOP_CUSTOMER_SQL,
        "top_area": TOP_AREA_SQL,
        "top_product": TOP_PRODUCT_SQL,
        "best_day": BEST_DAY_SQL,
        "delivery_performance": DELIVERY_PERFORMANCE_SQL,
        "delivery_subsidy": DELIVERY_SUBSIDY_SQL,
        "winback_estimate": WINBACK_ESTIMATE_SQL,
        "label_periods": LABEL_PERIODS_SQL,
        "monthly_business_review": MONTHLY_BUSINESS_REVIEW_SQL,
        "daily_kpi_backfill": DAILY_KPI_BACKFILL_SQL,
        "daily_sales_stream": DAILY_SALES_SQL,
        "label_money": LABEL_MONEY_SQL,
        "label_percent": LABEL_PERCENT_SQL,
        "kpi_snapshot": KPI_SNAPSHOT_SQL,
        "target_coverage_gaps": TARGET_COVERAGE_GAPS_SQL,
        "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
        "area_rider_coverage": AREA_RIDER_COVERAGE_SQL,
        "sales_cube": SALES_CUBE_SQL,
        "order_sheet_audit": ORDER_SHEET_AUDIT_SQL,
        "similar_names": SIMILAR_NAMES_SQL,
        "rider_shifts": RIDER_SHIFTS_SQL,
        "target_attainment": TARGET_ATTAINMENT_SQL,
        "gmv_change_drivers": GMV_CHANGE_DRIVERS_SQL,
        "referral_results": REFERRAL_RESULTS_SQL,
    }
