"""The status of every order as SQL over the landed tables."""

ORDER_STATUS_SQL = """
WITH placed AS (
  SELECT order_id, count(*) AS lines, min(TRY_CAST("timestamp" AS TIMESTAMPTZ)) AS placed_at,
         CAST(sum(CAST(price AS DECIMAL(24,6)) * CAST(quantity AS DECIMAL(10,0))) AS DOUBLE) AS amount
  FROM (SELECT DISTINCT * EXCLUDE (year, month, day, hour) FROM orders_placed)
  WHERE order_id != '' GROUP BY 1),
sent AS (
  SELECT order_id, count(*) AS shipments, min(TRY_CAST("timestamp" AS TIMESTAMPTZ)) AS shipped_at,
         list_sort(list(DISTINCT tracking_number) FILTER (tracking_number IS NOT NULL)) AS tracking_numbers
  FROM (SELECT DISTINCT * EXCLUDE (year, month, day, hour) FROM orders_shipped) GROUP BY 1)
SELECT order_id, lines, amount, placed_at, coalesce(shipments, 0) AS shipments, shipped_at,
       coalesce(tracking_numbers, []) AS tracking_numbers
FROM placed LEFT JOIN sent USING (order_id)
"""
