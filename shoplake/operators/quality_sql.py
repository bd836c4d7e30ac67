"""Whole-table quality rules written as plain SQL (DuckDB dialect), used by the
test suite as a second statement of the rule semantics. The URL pattern is
written with ``\\p{Nd}`` and an optional final line feed, which is what the
Python-style pattern means."""

EXPECT_NOT_NULL_SQL = """
SELECT 'orders_placed' AS suite, c AS "column", n AS element_count, m AS missing_count,
       m AS unexpected_count, m = 0 AS success
FROM (SELECT count(*) AS n, count(*) - count(order_id) AS m1, count(*) - count(customer_id) AS m2,
             count(*) - count(price) AS m3 FROM orders_placed) t,
     LATERAL (VALUES ('order_id', m1), ('customer_id', m2), ('price', m3)) v(c, m)
UNION ALL
SELECT 'orders_shipped', c, n, m, m, m = 0
FROM (SELECT count(*) AS n, count(*) - count(order_id) AS m1, count(*) - count(tracking_number) AS m2,
             count(*) - count(estimated_delivery) AS m3 FROM orders_shipped) t,
     LATERAL (VALUES ('order_id', m1), ('tracking_number', m2), ('estimated_delivery', m3)) v(c, m)
UNION ALL
SELECT 'page_views', c, n, m, m, m = 0
FROM (SELECT count(*) AS n, count(*) - count(session_id) AS m1, count(*) - count(customer_id) AS m2,
             count(*) - count(page_url) AS m3 FROM page_views) t,
     LATERAL (VALUES ('session_id', m1), ('customer_id', m2), ('page_url', m3)) v(c, m)
"""

EXPECT_IN_SET_SQL = """
SELECT 'orders_placed' AS suite, 'category' AS "column", count(*) AS element_count,
       count(*) - count(category) AS missing_count,
       count(*) FILTER (WHERE category NOT IN ('electronics', 'clothing', 'home', 'sports', 'books', 'beauty')) AS unexpected_count,
       count(*) FILTER (WHERE category NOT IN ('electronics', 'clothing', 'home', 'sports', 'books', 'beauty')) = 0 AS success
FROM orders_placed
UNION ALL
SELECT 'orders_placed', 'event_type', count(*), count(*) - count(event_type),
       count(*) FILTER (WHERE event_type <> 'order_placed'), count(*) FILTER (WHERE event_type <> 'order_placed') = 0
FROM orders_placed
UNION ALL
SELECT 'orders_shipped', 'carrier', count(*), count(*) - count(carrier),
       count(*) FILTER (WHERE carrier NOT IN ('UPS', 'FedEx', 'USPS', 'DHL')),
       count(*) FILTER (WHERE carrier NOT IN ('UPS', 'FedEx', 'USPS', 'DHL')) = 0
FROM orders_shipped
UNION ALL
SELECT 'orders_shipped', 'event_type', count(*), count(*) - count(event_type),
       count(*) FILTER (WHERE event_type <> 'order_shipped'), count(*) FILTER (WHERE event_type <> 'order_shipped') = 0
FROM orders_shipped
UNION ALL
SELECT 'page_views', 'device_type', count(*), count(*) - count(device_type),
       count(*) FILTER (WHERE device_type NOT IN ('desktop', 'mobile', 'tablet')),
       count(*) FILTER (WHERE device_type NOT IN ('desktop', 'mobile', 'tablet')) = 0
FROM page_views
UNION ALL
SELECT 'page_views', 'event_type', count(*), count(*) - count(event_type),
       count(*) FILTER (WHERE event_type <> 'page_view'), count(*) FILTER (WHERE event_type <> 'page_view') = 0
FROM page_views
"""

EXPECT_LENGTH_BETWEEN_SQL = """
SELECT 'orders_shipped' AS suite, 'tracking_number' AS "column", count(*) AS element_count,
       count(*) - count(tracking_number) AS missing_count,
       count(*) FILTER (WHERE length(tracking_number) NOT BETWEEN 5 AND 50) AS unexpected_count,
       count(*) FILTER (WHERE length(tracking_number) NOT BETWEEN 5 AND 50) = 0 AS success
FROM orders_shipped
"""

EXPECT_REGEX_SQL = r"""
SELECT 'page_views' AS suite, 'page_url' AS "column", count(*) AS element_count,
       count(*) - count(page_url) AS missing_count,
       count(*) FILTER (WHERE NOT regexp_matches(page_url, '^/products/prod_\p{Nd}+\n?$')) AS unexpected_count,
       count(*) FILTER (WHERE NOT regexp_matches(page_url, '^/products/prod_\p{Nd}+\n?$')) = 0 AS success
FROM page_views
"""

EXPECT_BETWEEN_SQL = """
SELECT 'orders_placed' AS suite, 'price' AS "column", 0.01::DOUBLE AS min_value, 100000.0::DOUBLE AS max_value,
       count(*) AS element_count, count(*) - count(price) AS missing_count,
       count(*) FILTER (WHERE NOT (price >= 0.01 AND price <= 100000) OR isnan(price)) AS unexpected_count,
       count(*) FILTER (WHERE NOT (price >= 0.01 AND price <= 100000) OR isnan(price)) = 0 AS success
FROM orders_placed
UNION ALL
SELECT 'orders_placed', 'quantity', 1.0::DOUBLE, 100.0::DOUBLE, count(*), count(*) - count(quantity),
       count(*) FILTER (WHERE NOT (quantity BETWEEN 1 AND 100)),
       count(*) FILTER (WHERE NOT (quantity BETWEEN 1 AND 100)) = 0
FROM orders_placed
"""

EXPECT_COLUMN_EXISTS_SQL = """
SELECT 'orders_placed' AS suite, c AS "column", n AS element_count, 0::BIGINT AS missing_count,
       0::BIGINT AS unexpected_count, true AS success
FROM (SELECT count(*) AS n FROM orders_placed), (VALUES ('order_id'), ('customer_id')) v(c)
UNION ALL
SELECT 'orders_shipped', 'order_id', count(*), 0, 0, true FROM orders_shipped
UNION ALL
SELECT 'page_views', 'session_id', count(*), 0, 0, true FROM page_views
"""
