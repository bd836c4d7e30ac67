"""The reports written as plain SQL over tables registered under their names.

These state what each report returns in a second, independent form and are
used by the test suite (run on DuckDB) to check the DataFrame plans. Money is
summed as DECIMAL(24,6) exactly as the DataFrame code does, so both give the
same doubles.
"""

ORDER_VOLUME_DAILY_SQL = """
SELECT substr("timestamp", 1, 10) AS order_date, category,
       count(*) AS order_count,
       CAST(sum(CAST(price AS DECIMAL(24,6)) * CAST(quantity AS DECIMAL(10,0))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(price AS DECIMAL(24,6))) AS DOUBLE) / count(price) AS avg_price
FROM orders_placed
GROUP BY 1, 2
ORDER BY 1 DESC NULLS LAST
"""

PRODUCT_PERFORMANCE_SQL = """
SELECT product_id, category, count(*) AS orders,
       sum(CAST(quantity AS BIGINT)) AS units_sold,
       CAST(sum(CAST(price AS DECIMAL(24,6)) * CAST(quantity AS DECIMAL(10,0))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(price AS DECIMAL(24,6))) AS DOUBLE) / count(price) AS avg_price
FROM orders_placed
GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST
LIMIT 200
"""

# A customer with n order rows and m view rows counts each order value m times
# (once without views) and each view n times.
CUSTOMER_BEHAVIOR_SQL = """
WITH bought AS (
  SELECT customer_id, count(*) AS n, count(DISTINCT order_id) AS total_orders,
         sum(CAST(price AS DECIMAL(24,6)) * quantity) AS spent
  FROM orders_placed GROUP BY ALL),
viewed AS (
  SELECT customer_id, count(*) AS m, count(session_id) AS s, count(DISTINCT session_id) AS sessions
  FROM page_views GROUP BY ALL)
SELECT customer_id, total_orders, CAST(spent * coalesce(m, 1) AS DOUBLE) AS lifetime_value,
       coalesce(sessions, 0) AS sessions, n * coalesce(s, 0) AS page_views
FROM bought LEFT JOIN viewed USING (customer_id)
ORDER BY lifetime_value DESC NULLS LAST, customer_id NULLS LAST
LIMIT 500
"""

CUSTOMER_VALUE_SQL = """
WITH o AS (
  SELECT customer_id, count(DISTINCT order_id) AS total_orders,
         CAST(sum(CAST(price AS DECIMAL(24,6)) * CAST(quantity AS DECIMAL(10,0))) AS DOUBLE) AS lifetime_value
  FROM orders_placed GROUP BY customer_id),
v AS (
  SELECT customer_id, count(DISTINCT session_id) AS sessions, count(session_id) AS page_views
  FROM page_views WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT o.customer_id, o.total_orders, o.lifetime_value,
       coalesce(v.sessions, 0) AS sessions, coalesce(v.page_views, 0) AS page_views
FROM o LEFT JOIN v ON o.customer_id = v.customer_id
ORDER BY lifetime_value DESC NULLS LAST, o.customer_id ASC NULLS LAST
LIMIT 500
"""

DEVICE_BREAKDOWN_SQL = """
SELECT device_type, count(*) AS view_count, count(DISTINCT session_id) AS sessions,
       count(DISTINCT customer_id) AS unique_customers
FROM page_views
GROUP BY 1
"""

CARRIER_PERFORMANCE_SQL = """
SELECT carrier, count(*) AS shipments, count(DISTINCT order_id) AS unique_orders
FROM orders_shipped
GROUP BY 1
ORDER BY shipments DESC
"""

ORDER_COUNT_SQL = """
SELECT count(*) AS "count" FROM orders_placed
"""

CATEGORY_SUMMARY_SQL = """
SELECT category, count(*) AS cnt,
       CAST(sum(CAST(price AS DECIMAL(24,6))) AS DOUBLE) / count(price) AS avg_price
FROM orders_placed
GROUP BY 1
ORDER BY cnt DESC
"""

DEVICE_COUNTS_SQL = """
SELECT device_type, count(*) AS "count" FROM page_views GROUP BY 1
"""

UNION_BY_NAME_SQL = """
SELECT * FROM orders_placed
UNION ALL BY NAME SELECT * FROM orders_shipped
UNION ALL BY NAME SELECT * FROM page_views
"""

ORDER_FULFILMENT_SQL = """
WITH placed AS (
  SELECT order_id, min(TRY_CAST("timestamp" AS TIMESTAMPTZ)) AS first
  FROM orders_placed WHERE order_id IS NOT NULL GROUP BY 1),
sent AS (
  SELECT order_id, min(TRY_CAST("timestamp" AS TIMESTAMPTZ)) AS sent, true AS shipped
  FROM orders_shipped GROUP BY 1),
waits AS (
  SELECT CAST(first AS DATE) AS order_date, shipped, (epoch_us(sent) - epoch_us(first)) / 3.6e9 AS hours
  FROM placed LEFT JOIN sent USING (order_id)),
ranked AS (
  SELECT *, count(hours) OVER (PARTITION BY order_date) AS n,
         row_number() OVER (PARTITION BY order_date ORDER BY hours NULLS LAST) AS place
  FROM waits)
SELECT order_date, count(*) AS orders, count(shipped) AS shipped, count(*) - count(shipped) AS waiting,
       avg(hours) AS mean_hours, max(hours) FILTER (place = (9 * n + 9) // 10) AS p90_hours
FROM ranked GROUP BY 1
"""

SALES_BY_DEVICE_SQL = """
WITH lines AS (
  SELECT row_number() OVER () AS line, customer_id, TRY_CAST("timestamp" AS TIMESTAMPTZ) AS bought, price, quantity
  FROM (SELECT DISTINCT * EXCLUDE (year, month, day, hour) FROM orders_placed)),
views AS (
  SELECT customer_id, TRY_CAST("timestamp" AS TIMESTAMPTZ) AS viewed, min(device_type) AS device_type
  FROM page_views GROUP BY 1, 2 HAVING viewed IS NOT NULL)
SELECT device_type, count(*) AS order_lines, count(DISTINCT l.customer_id) AS customers,
       CAST(sum(CAST(price AS DECIMAL(24,6)) * CAST(quantity AS DECIMAL(10,0))) AS DOUBLE) AS revenue
FROM lines l ASOF LEFT JOIN views v ON l.customer_id = v.customer_id AND l.bought >= v.viewed
GROUP BY 1
"""
