"""Health metrics written as plain SQL over tables registered under their names.

Used by the test suite (on DuckDB) as a second statement of what the
DataFrame plans in ``metrics`` return. Buckets are epoch-aligned microsecond
arithmetic, the same rule the DataFrame code uses.
"""

_DISTINCT_MESSAGES = """
  SELECT DISTINCT topic, "partition", "offset", broker_ts, value FROM event_messages
"""


def _bucket(col: str, seconds: int) -> str:
    width = seconds * 1_000_000
    return f"make_timestamp(CAST(floor(epoch_us({col}) / {width}) * {width} AS BIGINT))"


CONSUMED_RATE_SQL = f"""
SELECT {_bucket('broker_ts', 60)} AS window_start, topic, count(*) / 60.0 AS rate
FROM ({_DISTINCT_MESSAGES}) m
GROUP BY 1, 2
"""

DLQ_SIZE_SQL = f"""
WITH per_hour AS (
  SELECT {_bucket('broker_ts', 3600)} AS hour_start, count(*) AS added
  FROM ({_DISTINCT_MESSAGES}) m WHERE topic = 'orders.dlq' GROUP BY 1),
hours AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM per_hour)
SELECT h.hour_start, coalesce(p.added, 0) AS added,
       sum(coalesce(p.added, 0)) OVER (ORDER BY h.hour_start) AS total
FROM hours h LEFT JOIN per_hour p USING (hour_start)
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries, min(broker_ts) AS broker_ts
FROM event_messages GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

WRITE_RATE_SQL = f"""
SELECT {_bucket('written_at', 60)} AS window_start, count(*) AS writes_per_minute
FROM lake_writes GROUP BY 1
"""

LATENCY_HISTOGRAM_SQL = """
WITH bounds(le, ub, pos) AS (VALUES
  ('0.005', 0.005, 1), ('0.01', 0.01, 2), ('0.025', 0.025, 3), ('0.05', 0.05, 4),
  ('0.075', 0.075, 5), ('0.1', 0.1, 6), ('0.25', 0.25, 7), ('0.5', 0.5, 8), ('0.75', 0.75, 9),
  ('1.0', 1.0, 10), ('2.5', 2.5, 11), ('5.0', 5.0, 12), ('7.5', 7.5, 13), ('10.0', 10.0, 14),
  ('+Inf', 'inf'::DOUBLE, 15)),
w AS (SELECT seconds FROM lake_writes WHERE seconds IS NOT NULL)
SELECT b.le, (SELECT count(*) FROM w WHERE w.seconds <= b.ub) AS cumulative_count,
       (SELECT count(*) FROM w) AS total_count, (SELECT sum(seconds) FROM w) AS total_seconds
FROM bounds b ORDER BY b.pos
"""

CONSUMER_LAG_SQL = """
SELECT DISTINCT ts, consumer_group, topic, "partition", end_offset - committed_offset AS lag
FROM (SELECT DISTINCT * FROM lag_samples)
"""

CONSUMER_LAG_BY_TOPIC_SQL = """
SELECT ts, consumer_group, topic, sum(end_offset - committed_offset) AS lag, count(*) AS partitions
FROM (SELECT DISTINCT * FROM lag_samples)
GROUP BY 1, 2, 3
"""

ACTIVE_TOPICS_SQL = """
SELECT ts, count(DISTINCT topic) AS topics FROM lag_samples GROUP BY 1
"""

COUNTER_RATE_SQL = f"""
WITH s AS (
  SELECT job, instance, metric, topic, event_type, le, ts, value,
         {_bucket('ts', 60)} AS window_start
  FROM metric_samples),
steps AS (
  SELECT *, lag(value) OVER (PARTITION BY job, instance, metric, topic, event_type, le, window_start
                             ORDER BY ts) AS prev
  FROM s)
SELECT window_start, job, instance, metric, topic, event_type, le,
       CAST(sum(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END)
            AS DOUBLE) AS increase,
       sum(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END)
         / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
FROM steps
GROUP BY ALL
HAVING count(*) >= 2
"""

PARTITION_PATHS_SQL = f"""
SELECT topic, "partition", "offset", strftime(broker_ts, '%Y') AS year, strftime(broker_ts, '%m') AS month,
       strftime(broker_ts, '%d') AS day, strftime(broker_ts, '%H') AS hour,
       topic || '/year=' || strftime(broker_ts, '%Y') || '/month=' || strftime(broker_ts, '%m')
         || '/day=' || strftime(broker_ts, '%d') || '/hour=' || strftime(broker_ts, '%H') || '/' AS path
FROM ({_DISTINCT_MESSAGES}) m
"""

LAKE_INVENTORY_SQL = """
WITH k AS (
  SELECT object_key, arg_min(records, written_at) AS records, arg_min(bytes, written_at) AS bytes,
         min(written_at) AS first_written, max(written_at) AS last_written
  FROM lake_writes
  WHERE regexp_matches(object_key, '^([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/[^/]+\\.json$')
  GROUP BY object_key)
SELECT split_part(object_key, '/', 1) AS topic,
       substr(split_part(object_key, '/', 2), 6) AS year,
       substr(split_part(object_key, '/', 3), 7) AS month,
       substr(split_part(object_key, '/', 4), 5) AS day,
       substr(split_part(object_key, '/', 5), 6) AS hour,
       count(*) AS files, sum(records) AS records, sum(bytes) AS bytes,
       min(first_written) AS first_written, max(last_written) AS last_written
FROM k GROUP BY 1, 2, 3, 4, 5
"""

DLQ_REASONS_SQL = r"""
WITH items AS (
  SELECT event_type,
         unnest(regexp_extract_all(error, '; ([a-z_]+): ([^;]*)', 1)) AS field,
         unnest(regexp_extract_all(error, '; ([a-z_]+): ([^;]*)', 2)) AS reason
  FROM dead_letters)
SELECT event_type, field, reason, count(*) AS records
FROM items WHERE field <> 'input'
GROUP BY 1, 2, 3
"""
