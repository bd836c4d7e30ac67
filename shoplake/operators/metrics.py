"""Pipeline health metrics computed from stored logs.

The dashboards of a streaming shop pipeline are restated as aggregations over
four logs: the broker message log (produced, rejected and consumed events),
the lake write log (files, durations), offset samples (consumer lag) and
scraped counter samples. Every metric is a grouped aggregation keyed by a
time bucket and a label, so it partial-aggregates map-side and shuffles one
row per (bucket, label) per task; no metric gathers raw events in one place.

Time buckets are tumbling and aligned to the epoch in UTC: ``[start, start + width)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.payload import parse_datetime

# Default write-time histogram bounds of the metrics client, in seconds.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0)
LATENCY_BOUND_TEXT = ("0.005", "0.01", "0.025", "0.05", "0.075", "0.1", "0.25", "0.5", "0.75",
                      "1.0", "2.5", "5.0", "7.5", "10.0", "+Inf")

# Alert steps per health metric: (status below the first step, [(from value, status), ...]).
HEALTH_STEPS = {
    "lag_partition": ("green", [(1000, "yellow"), (10000, "red")]),
    "lag_topic": ("green", [(5000, "yellow"), (50000, "red")]),
    "quality_score": ("red", [(95, "yellow"), (99, "green")]),
    "write_p99": ("green", [(1, "yellow"), (5, "red")]),
    "dlq_total": ("green", [(1, "red")]),
    "failures": ("green", [(1, "red")]),
}


def bucket_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / width) * width)


def _per_second(count: Column, seconds: int) -> Column:
    return count.cast("double") / F.lit(float(seconds))


# ---- broker log -------------------------------------------------------------

# Filters on validity are applied to aggregated counts, never to rows: a row
# filter on ``valid`` would be pushed below the staged contract checks and
# inline the whole check expression into the scan's filter.

def produced_rate(validity: DataFrame, seconds: int = 60) -> DataFrame:
    """Valid events per second per topic and minute (windows with a valid event)."""
    return (validity
            .groupBy(bucket_start("broker_ts", seconds).alias("window_start"), "topic")
            .agg(F.count_if(F.col("valid")).alias("_n"))
            .filter(F.col("_n") > 0)
            .select("window_start", "topic", _per_second(F.col("_n"), seconds).alias("rate")))


def consumed_rate(messages: DataFrame, seconds: int = 60) -> DataFrame:
    """Messages consumed per second per topic and minute, DLQ included."""
    return (messages
            .groupBy(bucket_start("broker_ts", seconds).alias("window_start"), "topic")
            .agg(_per_second(F.count(F.lit(1)), seconds).alias("rate")))


def throughput(validity: DataFrame, seconds: int = 60) -> DataFrame:
    """Produced (valid) and consumed (all) events per second, per minute.

    ``validity`` holds the messages of all topics; those of topics without a
    contract have a null validity and count as consumed only.
    """
    return (validity.groupBy(bucket_start("broker_ts", seconds).alias("window_start"))
            .agg(_per_second(F.count_if(F.col("valid")), seconds).alias("produced_per_second"),
                 _per_second(F.count(F.lit(1)), seconds).alias("consumed_per_second")))


def failure_rate(validity: DataFrame, seconds: int = 60) -> DataFrame:
    """Rejected events per minute by the type their topic carries."""
    return (validity
            .groupBy(bucket_start("broker_ts", seconds).alias("window_start"), "event_type")
            .agg(F.count_if(~F.col("valid")).alias("_n"))
            .filter(F.col("_n") > 0)
            .select("window_start", "event_type",
                    (_per_second(F.col("_n"), seconds) * 60).alias("failures_per_minute")))


def valid_vs_invalid(validity: DataFrame, seconds: int = 60) -> DataFrame:
    """Valid and rejected events per second, side by side, per minute."""
    return (validity
            .groupBy(bucket_start("broker_ts", seconds).alias("window_start"))
            .agg(_per_second(F.count_if(F.col("valid")), seconds).alias("valid_per_second"),
                 _per_second(F.count_if(~F.col("valid")), seconds).alias("invalid_per_second")))


def quality_score(validity: DataFrame, seconds: int = 300, damping: float = 0.0001) -> DataFrame:
    """Share of valid events per five minutes, as the dashboard computes it:
    ``100 * ok / (ok + bad + damping)`` with ``ok`` and ``bad`` as per-second rates."""
    agg = (validity
           .groupBy(bucket_start("broker_ts", seconds).alias("window_start"))
           .agg(_per_second(F.count_if(F.col("valid")), seconds).alias("ok"),
                _per_second(F.count_if(~F.col("valid")), seconds).alias("bad")))
    return agg.withColumn(
        "score", F.lit(100.0) * F.col("ok") / (F.col("ok") + F.col("bad") + F.lit(damping)))


def validity_by_minute(validity: DataFrame) -> DataFrame:
    """Valid and rejected counts per minute and event type: the one
    aggregation that the failure rate and the five-minute quality score can
    both be derived from, since minutes nest exactly in five-minute windows."""
    return (validity.groupBy(bucket_start("broker_ts", 60).alias("window_start"), "event_type")
            .agg(F.count_if(F.col("valid")).alias("ok_n"), F.count_if(~F.col("valid")).alias("bad_n")))


def failure_rate_from_minutes(minutes: DataFrame) -> DataFrame:
    """``failure_rate`` from ``validity_by_minute`` counts."""
    return (minutes.filter(F.col("bad_n") > 0)
            .select("window_start", "event_type",
                    F.col("bad_n").cast("double").alias("failures_per_minute")))


def quality_score_from_minutes(minutes: DataFrame, damping: float = 0.0001) -> DataFrame:
    """``quality_score`` (five-minute windows) from ``validity_by_minute`` counts."""
    agg = (minutes.groupBy(bucket_start("window_start", 300).alias("window_start"))
           .agg(_per_second(F.sum("ok_n"), 300).alias("ok"),
                _per_second(F.sum("bad_n"), 300).alias("bad")))
    return agg.withColumn(
        "score", F.lit(100.0) * F.col("ok") / (F.col("ok") + F.col("bad") + F.lit(damping)))


def event_totals(validity: DataFrame, writes: DataFrame) -> DataFrame:
    """Whole-history totals: produced and failed events, lake files written."""
    flags = (validity.select(F.col("valid").cast("long").alias("p"),
                             (~F.col("valid")).cast("long").alias("f"), F.lit(0).cast("long").alias("w"))
             .unionByName(writes.select(F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("f"),
                                        F.lit(1).cast("long").alias("w"))))
    return flags.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n)
                       for c, n in (("p", "produced"), ("f", "failed"), ("w", "files_written"))])


def dlq_size(dlq_messages: DataFrame, seconds: int = 3600) -> DataFrame:
    """Cumulative dead-letter count per hour, every hour from the first to the
    last one holding a message.

    Only the per-hour counts (one row per hour of history) reach the running
    sum, so its single ordered window sees a few thousand rows even for years.
    """
    per_hour = (dlq_messages.groupBy(bucket_start("broker_ts", seconds).alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("added")))
    in_order = Window.orderBy("hour_start")
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.expr(f"INTERVAL {seconds} SECONDS")
    # Each counted hour also gives the empty ones up to the next.
    last = F.coalesce(F.lead("hour_start").over(in_order) - step, F.col("hour_start"))
    return (per_hour.select(F.col("hour_start").alias("_counted"), "added",
                            F.sum("added").over(running).alias("total"), last.alias("_last"))
            .select("*", F.explode(F.sequence("_counted", "_last", step)).alias("hour_start"))
            .select("hour_start", F.when(F.col("hour_start") == F.col("_counted"), F.col("added"))
                    .otherwise(F.lit(0)).alias("added"), "total"))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Messages stored more than once, with their number of deliveries."""
    return (messages.groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("broker_ts").alias("broker_ts"))
            .filter(F.col("deliveries") > 1))


# ---- lake write log ---------------------------------------------------------

def write_rate(writes: DataFrame, seconds: int = 60) -> DataFrame:
    """Lake objects written per minute (every attempt counts)."""
    return (writes.groupBy(bucket_start("written_at", seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("writes_per_minute")))


def _timed(writes: DataFrame) -> DataFrame:
    return writes.filter(F.col("seconds").isNotNull())


def latency_histogram(writes: DataFrame) -> DataFrame:
    """Cumulative write-time histogram over the default bounds, with count and sum.

    One aggregation computes every bucket; the 15 result rows come from
    unpacking that single row.
    """
    timed = _timed(writes)
    counts = [F.count_if(F.col("seconds") <= F.lit(b)) for b in LATENCY_BOUNDS] + [F.count(F.lit(1))]
    agg = timed.agg(F.array(*counts).alias("cum"), F.count(F.lit(1)).alias("total_count"),
                    F.sum("seconds").alias("total_seconds"))
    bounds = F.array(*[F.lit(t) for t in LATENCY_BOUND_TEXT])
    return (agg.select(F.inline(F.arrays_zip(bounds.alias("le"), F.col("cum").alias("cumulative_count"))),
                       "total_count", "total_seconds")
            .select("le", "cumulative_count", "total_count", "total_seconds"))


def histogram_quantile(q: float, cum: Column, total: Column) -> Column:
    """Interpolated quantile from cumulative bucket counts, as dashboards compute it.

    ``cum`` is the array of cumulative counts per bound, +Inf last. The rank
    ``q * total`` falls in the first bucket whose cumulative count reaches it;
    the value is interpolated linearly inside that bucket (from 0 for the
    first one). A rank in the +Inf bucket gives the highest finite bound.
    """
    uppers = F.array(*[F.lit(b) for b in LATENCY_BOUNDS], F.lit(float("inf")))
    rank = F.lit(q) * total.cast("double")
    idx = F.size(F.filter(cum, lambda c: c.cast("double") < rank))  # 0-based bucket index
    hi = F.element_at(uppers, idx + 1)
    lo = F.when(idx == 0, F.lit(0.0)).otherwise(F.element_at(uppers, idx))
    below = F.when(idx == 0, F.lit(0)).otherwise(F.element_at(cum, idx)).cast("double")
    in_bucket = F.element_at(cum, idx + 1).cast("double") - below
    last = float(LATENCY_BOUNDS[-1])
    return F.when(idx >= len(LATENCY_BOUNDS), F.lit(last)).otherwise(
        lo + (hi - lo) * (rank - below) / in_bucket)


def latency_quantiles(writes: DataFrame, seconds: int = 300,
                      quantiles: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """p50, p95 and p99 of write time per five minutes from histogram buckets."""
    counts = [F.count_if(F.col("seconds") <= F.lit(b)) for b in LATENCY_BOUNDS] + [F.count(F.lit(1))]
    agg = (_timed(writes).groupBy(bucket_start("written_at", seconds).alias("window_start"))
           .agg(F.array(*counts).alias("cum"), F.count(F.lit(1)).alias("n")))
    return agg.select("window_start", *[
        histogram_quantile(q, F.col("cum"), F.col("n")).alias(f"p{round(q * 100)}")
        for q in quantiles])


def write_latency_approx_quantiles(writes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of raw write times per topic.

    ``percentile_approx`` keeps a fixed-size summary per group and merges
    summaries across tasks, so a hot topic costs no more than a cold one; the
    rank error is at most ``1 / accuracy`` of the group size.
    """
    return (_timed(writes).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy).alias("_q"))
            .select("topic", "writes", *[F.col("_q")[i].alias(n)
                                         for i, n in enumerate(("p50", "p95", "p99"))]))


OBJECT_KEY = r"^([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/[^/]+\.(json|txt)$"


def lake_inventory(writes: DataFrame) -> DataFrame:
    """Objects per topic and hour partition, from the write log's object keys.

    A retried write logs the same key again; it counts once, with the record
    and byte counts of its earliest log row.
    """
    keyed = writes.filter(F.col("object_key").rlike(OBJECT_KEY))
    per_key = (keyed.groupBy("object_key")
               .agg(F.min_by("records", "written_at").alias("records"),
                    F.min_by("bytes", "written_at").alias("bytes"),
                    F.min("written_at").alias("first_written"),
                    F.max("written_at").alias("last_written")))
    parts = {name: F.regexp_extract("object_key", OBJECT_KEY, i + 1)
             for i, name in enumerate(("topic", "year", "month", "day", "hour"))}
    return (per_key.select(*[c.alias(n) for n, c in parts.items()], "records", "bytes",
                           "first_written", "last_written")
            .groupBy(*parts)
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum(F.col("records").cast("long")).alias("records"),
                 F.sum("bytes").alias("bytes"),
                 F.min("first_written").alias("first_written"),
                 F.max("last_written").alias("last_written")))


# ---- offset samples -----------------------------------------------------------

def consumer_lag(samples: DataFrame) -> DataFrame:
    """Lag in messages per topic partition at each sample."""
    return (samples.dropDuplicates()
            .select("ts", "consumer_group", "topic", "partition",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag")))


def consumer_lag_by_topic(samples: DataFrame) -> DataFrame:
    """Lag summed over the partitions sampled at each time, per topic."""
    return (consumer_lag(samples).groupBy("ts", "consumer_group", "topic")
            .agg(F.sum("lag").alias("lag"), F.count(F.lit(1)).alias("partitions")))


def consumer_lag_alerts(samples: DataFrame) -> DataFrame:
    """The times during which a topic partition's lag was yellow or red.

    An alert lasts from its first such sample to the next green one, whatever
    lies between them; ``ended_at`` is null while it lasts. ``peak_status`` is
    the level of its highest lag. Samples with a null offset count for nothing.
    """
    series = ("consumer_group", "topic", "partition")
    in_order = Window.partitionBy(*series).orderBy("ts")
    status = health_status(F.lit("lag_partition"), F.col("lag"))
    # Green samples seen so far: all samples of an alert share the number.
    run = F.count_if(F.col("_green")).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = (consumer_lag(samples).filter(F.col("lag").isNotNull())
              .withColumn("_green", status == "green")
              .select("*", run.alias("_run"), F.lead("ts").over(in_order).alias("_next")))
    return (marked.filter(~F.col("_green")).groupBy(*series, "_run")
            .agg(F.min("ts").alias("started_at"), F.max_by("_next", "ts").alias("ended_at"),
                 F.max("lag").alias("lag"))
            .select(*series, "started_at", "ended_at", F.col("lag").alias("peak_lag"),
                    status.alias("peak_status")))


def active_topics(samples: DataFrame) -> DataFrame:
    """Topics reporting an offset at each sample time, idle ones included."""
    return samples.groupBy("ts").agg(F.countDistinct("topic").alias("topics"))


# ---- scraped counters -----------------------------------------------------------

SERIES = ("job", "instance", "metric", "topic", "event_type", "le")


def counter_rate(samples: DataFrame, seconds: int = 60) -> DataFrame:
    """Per-second rate of every cumulative series per minute.

    Within a series and window the samples are taken in time order; each step
    adds ``next - previous``, or ``next`` when the counter dropped (a process
    restart resets it). The increase is divided by the time between the first
    and last sample; windows with fewer than two samples give no row, and
    steps across windows are not counted. The window partitioning and the
    aggregation share one shuffle on (series, window).
    """
    w = bucket_start("ts", seconds).alias("window_start")
    keys = [*SERIES, "window_start"]
    ordered = Window.partitionBy(*keys).orderBy("ts")
    prev = F.lag("value").over(ordered)
    step = F.when(prev.isNull(), F.lit(None)).when(F.col("value") >= prev, F.col("value") - prev) \
        .otherwise(F.col("value"))
    stepped = samples.select(*SERIES, "ts", "value", w).withColumn("_step", step)
    agg = (stepped.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("_step").alias("increase"),
                F.min("ts").alias("_first"), F.max("ts").alias("_last"))
           .filter(F.col("_n") >= 2))
    span = (F.unix_micros("_last") - F.unix_micros("_first")).cast("double") / F.lit(1e6)
    return agg.select("window_start", *SERIES, F.col("increase").cast("double").alias("increase"),
                      F.try_divide(F.col("increase"), span).alias("rate"))


# ---- health -----------------------------------------------------------------------

def health_status(metric: Column, value: Column) -> Column:
    """green, yellow or red for a metric value; each step holds from its value up."""
    expr = None
    for name, (base, steps) in HEALTH_STEPS.items():
        status = F.lit(base)
        for threshold, label in steps:
            status = F.when(value >= F.lit(float(threshold)), F.lit(label)).otherwise(status)
        expr = (F.when(metric == name, status) if expr is None
                else expr.when(metric == name, status))
    return expr


def health_rows(metric: str, at: Column, series: Column | None, value: Column,
                df: DataFrame) -> DataFrame:
    return df.select(F.lit(metric).alias("metric"), at.alias("at"),
                     (series if series is not None else F.lit(None).cast("string")).alias("series"),
                     value.cast("double").alias("value"))


def label_health(rows: DataFrame) -> DataFrame:
    return rows.withColumn("status", health_status(F.col("metric"), F.col("value")))


# ---- lake tables --------------------------------------------------------------------

def hour_partitions(clock: str | Column) -> dict[str, Column]:
    """Zero-padded UTC ``year, month, day, hour`` text of a timestamp."""
    c = F.col(clock) if isinstance(clock, str) else clock
    return {"year": F.date_format(c, "yyyy"), "month": F.date_format(c, "MM"),
            "day": F.date_format(c, "dd"), "hour": F.date_format(c, "HH")}


def partition_paths(messages: DataFrame, clock: str = "broker_ts") -> DataFrame:
    """The hour partition folder each message lands in, from its arrival time."""
    parts = hour_partitions(clock)
    out = messages.select("topic", "partition", "offset", *[v.alias(k) for k, v in parts.items()])
    return out.withColumn("path", F.concat(F.col("topic"), F.lit("/year="), F.col("year"),
                                           F.lit("/month="), F.col("month"), F.lit("/day="),
                                           F.col("day"), F.lit("/hour="), F.col("hour"),
                                           F.lit("/")))


def partition_hour_start() -> Column:
    return F.to_timestamp(F.concat(F.col("year"), F.lit("-"), F.col("month"), F.lit("-"),
                                   F.col("day"), F.lit(" "), F.col("hour"), F.lit(":00:00")))


def landing_lateness(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose event time precedes the hour partition they landed in, per
    table and landed day, with the largest delay in seconds."""
    parts = []
    for name, df in tables.items():
        parts.append(df.select(F.lit(name).alias("table_name"), "year", "month", "day",
                               parse_datetime(F.col("timestamp")).alias("_event"),
                               partition_hour_start().alias("_start")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    late = F.col("_event") < F.col("_start")
    delay = (F.unix_micros("_start") - F.unix_micros("_event")).cast("double") / F.lit(1e6)
    return (rows.groupBy("table_name", "year", "month", "day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_event").isNull()).alias("unparsed"),
                 F.count_if(late).alias("late_rows"),
                 F.max(F.when(late, delay)).alias("max_delay_seconds")))


# ---- dead-letter table ------------------------------------------------------------

DLQ_ITEM = r"; ([a-z_]+): ([^;]*)"


def dlq_reasons(dead_letters: DataFrame) -> DataFrame:
    """Dead-letter records per event type, failed field and reason.

    Each stored error reads ``N validation errors for TYPE; field: reason;
    ...``; every ``field: reason`` item counts once for its record (the
    echoed ``input`` item is the rejected payload, not a field). Redelivered
    copies count, as stored.
    """
    fields = F.regexp_extract_all("error", F.lit(DLQ_ITEM), 1)
    reasons = F.regexp_extract_all("error", F.lit(DLQ_ITEM), 2)
    items = dead_letters.select(
        "event_type", F.inline(F.arrays_zip(fields.alias("field"), reasons.alias("reason"))))
    return (items.filter(F.col("field") != "input")
            .groupBy("event_type", "field", "reason")
            .agg(F.count(F.lit(1)).alias("records")))
