"""The product and volume reports stated in standard SQL."""

ALSO_BOUGHT_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, product_id FROM orders_placed WHERE customer_id <> '' AND product_id <> ''
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_product_id) AS position FROM pairs
)
SELECT product_id, position::INT AS position, other_product_id, customers,
       customers / (SELECT count(*) FROM bought b WHERE b.product_id = ranked.product_id) AS share
FROM ranked WHERE position <= 10
"""

UNUSUAL_VOLUME_SQL = """
WITH landed AS (
  SELECT 'orders_placed' AS table_name, year, month, day, hour FROM orders_placed
  UNION ALL SELECT 'orders_shipped', year, month, day, hour FROM orders_shipped
  UNION ALL SELECT 'page_views', year, month, day, hour FROM page_views
  UNION ALL SELECT 'dead_letters', year, month, day, hour FROM dead_letters
), counts AS (
  SELECT table_name, try_strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') AS hour_start, count(*) AS n
  FROM landed GROUP BY ALL HAVING hour_start IS NOT NULL
), span AS (
  SELECT t.table_name, h.hour_start
  FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counts) h,
       (VALUES ('orders_placed'), ('orders_shipped'), ('page_views'), ('dead_letters')) t(table_name)
), filled AS (
  SELECT table_name, hour_start, coalesce(n, 0) AS n FROM span LEFT JOIN counts USING (table_name, hour_start)
), compared AS (
  SELECT a.table_name, a.hour_start, a.n AS "rows", median(b.n) AS usual
  FROM filled a LEFT JOIN filled b
    ON a.table_name = b.table_name AND hour(a.hour_start) = hour(b.hour_start) AND a.hour_start <> b.hour_start
  GROUP BY ALL
)
SELECT *, "rows" / nullif(usual, 0) AS ratio FROM compared
"""
