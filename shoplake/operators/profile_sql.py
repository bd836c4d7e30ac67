"""The column profile of the landed tables as SQL."""

PROFILE_TABLES_SQL = """
WITH texts AS (
    SELECT 'orders_placed' AS table_name, name, value FROM (
        SELECT event_type, order_id, customer_id, product_id, category, timestamp FROM orders_placed)
        UNPIVOT INCLUDE NULLS (value FOR name IN (event_type, order_id, customer_id, product_id, category, timestamp))
    UNION ALL
    SELECT 'orders_shipped', name, value FROM (
        SELECT event_type, order_id, carrier, tracking_number, estimated_delivery, timestamp FROM orders_shipped)
        UNPIVOT INCLUDE NULLS (value FOR name IN (event_type, order_id, carrier, tracking_number, estimated_delivery, timestamp))
    UNION ALL
    SELECT 'page_views', name, value FROM (
        SELECT event_type, session_id, customer_id, product_id, page_url, device_type, timestamp FROM page_views)
        UNPIVOT INCLUDE NULLS (value FOR name IN (event_type, session_id, customer_id, product_id, page_url, device_type, timestamp))
    UNION ALL
    SELECT 'dead_letters', name, value FROM (SELECT event_type, error FROM dead_letters)
        UNPIVOT INCLUDE NULLS (value FOR name IN (event_type, error))
), numbers AS (
    SELECT 'quantity' AS name, quantity::DOUBLE AS value FROM orders_placed
    UNION ALL
    SELECT 'price', price FROM orders_placed
), counted AS (
    SELECT table_name, name, value, COUNT(*) AS n FROM texts GROUP BY ALL
), top AS (
    SELECT table_name, name, value, n FROM counted WHERE value IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY table_name, name ORDER BY n DESC, value) = 1
)
SELECT t.table_name, t.name AS "column", COUNT(*) AS "rows", COUNT(*) - COUNT(t.value) AS nulls,
       COUNT(DISTINCT t.value) AS distinct_values, MIN(LENGTH(t.value))::INT AS min_length,
       MAX(LENGTH(t.value))::INT AS max_length, ANY_VALUE(top.value) AS top_value, ANY_VALUE(top.n) AS top_rows,
       NULL::DOUBLE AS min_number, NULL::DOUBLE AS max_number
FROM texts t LEFT JOIN top ON top.table_name = t.table_name AND top.name = t.name
GROUP BY t.table_name, t.name
UNION ALL
SELECT 'orders_placed', name, COUNT(*), COUNT(*) - COUNT(value), COUNT(DISTINCT value), NULL, NULL, NULL, NULL,
       MIN(value) FILTER (NOT isnan(value)), MAX(value) FILTER (NOT isnan(value))
FROM numbers GROUP BY name
"""
