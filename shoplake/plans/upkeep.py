"""Upkeep of a landed lake: compaction, erasure of customers, repair after lost or repeated landings.

Each job finds the hours concerned first and replaces only those, all of them in
one step (see ``sources.replacement``). What comes to the driver is one row per
hour at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import payload as P
from shoplake.operators.metrics import hour_partitions
from shoplake.session import configure
from shoplake.sources import lake
from shoplake.sources.replacement import (HOUR, LINE_END, OBJECT_BYTES, PARTITIONS, current_lines, finish, hour_key,
                                          replace_hours)
from shoplake.sources.tables import EVENT_TOPICS

HOUR_DDL = ", ".join(f"{c} string" for c in HOUR)


def _hours(rows: list) -> list[tuple[str, ...]]:
    return [tuple(r[c] for c in HOUR) for r in rows]


def _in_hours(rows: list) -> Column:
    return hour_key().isin(["/".join(h) for h in _hours(rows)])


# ---- compaction ---------------------------------------------------------------------

def compact(spark: SparkSession, root: str) -> DataFrame:
    """Merge the objects of each hour into as few as its size allows; no line changes.

    An hour may have one object, and one more for every full ``OBJECT_BYTES``. Hours
    within that are neither read nor written, so a second run does nothing.
    Returns (topic, year, month, day, hour, objects) for the hours merged, with
    the number of objects they had.
    """
    configure(spark)
    finish(spark, root)
    sizes = lake.lake_objects(spark, root).groupBy(*HOUR).agg(F.count("*").alias("objects"), F.sum("bytes").alias("bytes"))
    split = sizes.where(F.col("objects") > 1 + F.floor(F.col("bytes") / OBJECT_BYTES)).drop("bytes").collect()
    replace_hours(spark, root, _hours(split), current_lines(spark, root).where(_in_hours(split)))
    return spark.createDataFrame(split, f"{HOUR_DDL}, objects long")


def compaction_report(spark: SparkSession, root: str) -> DataFrame:
    """Compact the lake; then its lines, text bytes and objects per hour, with the objects before."""
    counts = lake.lake_objects(spark, root).groupBy(*HOUR).agg(F.count("*").alias("objects_before")).collect()
    before = spark.createDataFrame(counts, f"{HOUR_DDL}, objects_before long")
    compact(spark, root)
    after = lake.lake_objects(spark, root).groupBy(*HOUR).agg(F.count("*").alias("objects_after"))
    text = current_lines(spark, root).groupBy(*HOUR).agg(
        F.count("*").alias("lines"), F.sum(F.octet_length("value")).cast("long").alias("bytes"))
    return text.join(before, list(HOUR)).join(after, list(HOUR)).select(
        *HOUR, "lines", "bytes", "objects_before", "objects_after")


# ---- erasure ------------------------------------------------------------------------

def erase_customers(spark: SparkSession, root: str, customers: list[str], compression: str = "none") -> DataFrame:
    """Remove all orders and page views of ``customers``, and the shipments of those orders.

    A line is theirs if its customer id, without blanks at the ends, is one of
    ``customers``. A shipment goes if its order id is that of an erased order,
    whenever either landed. Lines that are no JSON object stay. All three topics
    are replaced in one step: a stop midway can't leave shipments behind whose
    orders are gone. ``compression`` is that of the objects written anew: name
    ``gzip`` for a lake of gzip objects, or its hours become several times larger.
    Returns (table_name, year, month, day, hour, erased, remaining) for each hour
    that lost lines.
    """
    configure(spark)
    finish(spark, root)
    lines = (current_lines(spark, root).where(F.col("topic").isin(*EVENT_TOPICS))
             .withColumn("_payload", P.parse_payload("value"))
             .select("value", *HOUR, lake.declared("customer_id", "string"), lake.declared("order_id", "string")))
    shipped = F.col("topic") == "orders.shipped"
    theirs = F.coalesce(F.trim("customer_id").isin(customers), F.lit(False))
    own = lines.where(~shipped).withColumn("erase", theirs)
    orders = own.where((F.col("topic") == "orders.placed") & F.col("erase") & (F.col("order_id") != "")).select(
        F.col("order_id").alias("erased_order"), F.lit(True).alias("found")).distinct()
    sent = (lines.where(shipped).join(orders, F.col("order_id") == F.col("erased_order"), "left")
            .withColumn("erase", F.col("found").isNotNull()))
    marked = own.select("value", *HOUR, "erase").union(sent.select("value", *HOUR, "erase"))
    per_hour = marked.groupBy(*HOUR).agg(F.count_if("erase").alias("erased"), F.count_if(~F.col("erase")).alias("kept"))
    hit = per_hour.where("erased > 0").collect()
    replace_hours(spark, root, _hours(hit), marked.where(_in_hours(hit)).where(~F.col("erase")), compression)
    left = current_lines(spark, root).where(_in_hours(hit)).groupBy(*HOUR).agg(F.count("*").alias("remaining"))
    table = F.element_at(F.create_map(*[F.lit(x) for name, (topic, _) in lake.TABLE_COLUMNS.items()
                                        for x in (topic, name)]), F.col("topic"))
    return spark.createDataFrame(hit, f"{HOUR_DDL}, erased long, kept long").join(left, list(HOUR), "left").select(
        table.alias("table_name"), *PARTITIONS, "erased", F.coalesce("remaining", F.lit(0)).alias("remaining"))


# ---- repair from the broker's messages ----------------------------------------------

def landing_lines(messages: DataFrame, clock: str = "broker_ts") -> DataFrame:
    """The lines that ``lake.land`` writes for distinct ``messages``."""
    return messages.where("value IS NOT NULL").select(
        F.explode(F.split("value", LINE_END)).alias("value"), "topic",
        *[c.alias(n) for n, c in hour_partitions(clock).items()])


def reconcile(spark: SparkSession, root: str, messages: DataFrame) -> DataFrame:
    """Find the hours whose lines differ from the distinct ``messages``, and rebuild only those.

    First each hour is summed up on both sides by its number of lines and two
    sums of keyed hashes, which moves one row per hour and task. Only hours that
    differ in these are compared line by line, with the number of times that each
    line occurs. Returns (topic, year, month, day, hour, missing, surplus, lines):
    lines the hour lacked, lines it had too many, and those it holds now.
    """
    configure(spark)
    finish(spark, root)
    expected, landed = landing_lines(messages), current_lines(spark, root)
    # Fresh keys for every run, so that no payload can be made to fit them.
    keys = [uuid.uuid4().hex, uuid.uuid4().hex]
    sides = expected.withColumn("side", F.lit(1)).unionByName(landed.withColumn("side", F.lit(-1)))
    sums = sides.groupBy(*HOUR).agg(F.sum("side").alias("count"), *[
        F.sum(F.xxhash64(F.lit(k), "value").cast("decimal(20,0)") * F.col("side")).alias(f"sum{i}")
        for i, k in enumerate(keys)])
    differing = sums.where("count != 0 OR sum0 != 0 OR sum1 != 0").select(*HOUR).collect()
    per_line = (sides.where(_in_hours(differing)).groupBy(*HOUR, F.sha2("value", 256).alias("line"))
                .agg(F.sum("side").alias("lack")))
    damage = per_line.groupBy(*HOUR).agg(F.sum(F.greatest("lack", F.lit(0))).alias("missing"),
                                         F.sum(F.greatest(-F.col("lack"), F.lit(0))).alias("surplus")).collect()
    replace_hours(spark, root, _hours(damage), expected.where(_in_hours(damage)))
    now = current_lines(spark, root).where(_in_hours(damage)).groupBy(*HOUR).agg(F.count("*").alias("lines"))
    return spark.createDataFrame(damage, f"{HOUR_DDL}, missing long, surplus long").join(now, list(HOUR), "left").select(
        *HOUR, "missing", "surplus", F.coalesce("lines", F.lit(0)).alias("lines"))
