"""Replacing whole hours of a lake so that a stop at any moment loses and doubles nothing.

A file store can't exchange the files of a folder in one step. So the new lines
of all hours concerned are first saved beside the lake, in a folder that Spark's
readers skip. Once that copy is complete the replacement counts as made: from
then on ``current_lines`` takes these hours from the copy, and the hour folders
are written over from it. If that is stopped midway, the next job that changes
the lake (or ``finish``) does it again from the copy, with the same outcome.

Only one job at a time may change a lake in this way. Programs that read the
hour folders on their own see an hour change when its files do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.files import exists, file_system

PARTITIONS = ("year", "month", "day", "hour")
HOUR = ("topic", *PARTITIONS)
LINES = f"value string, {', '.join(f'{c} string' for c in HOUR)}"
# Landed lines end with this alone; a carriage return belongs to its payload.
LINE_END = "\n"
#: Spark's readers skip folders whose names begin with an underscore.
FOLDER = "_replacements"
#: An hour is written as one object for each such amount of text, the last one partly filled.
OBJECT_BYTES = 256 << 20

_COPY = f"{LINES}, size long, at long, compression string"


def hour_key() -> Column:
    """Topic and hour folder as one text; a filter on it lists and reads only these folders."""
    return F.concat_ws("/", *HOUR)


def _saved(spark: SparkSession, root: str, applied: bool) -> list[str]:
    """Folders of complete replacements that the hour folders show already, or may not show yet."""
    fs, folder = file_system(spark, f"{root}/{FOLDER}")
    if not fs.exists(folder):
        return []
    found = [f"{root}/{FOLDER}/{status.getPath().getName()}" for status in fs.listStatus(folder)]
    return [f for f in found if exists(spark, f"{f}/lines/_SUCCESS") and exists(spark, f"{f}/applied/_SUCCESS") == applied]


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the lake with its topic and hour as text; no rows where there is no lake."""
    if not exists(spark, root):
        return spark.createDataFrame([], LINES)
    lines = spark.read.schema(LINES).text(root, lineSep=LINE_END)
    for folder in _saved(spark, root, applied=False):
        copy = spark.read.schema(_COPY).parquet(f"{folder}/lines")
        replaced = [r[0] for r in copy.select(hour_key()).distinct().collect()]
        lines = lines.where(~hour_key().isin(replaced)).union(copy.where("value IS NOT NULL").select(lines.columns))
    return lines


def save_replacement(spark: SparkSession, root: str, hours: list[tuple[str, ...]], lines: DataFrame,
                     compression: str = "none") -> str:
    """Save the new ``lines`` of all ``hours`` beside the lake; hours without lines become empty.

    ``compression`` is saved too, so that whoever applies the copy writes the objects as asked for here.
    """
    folder = f"{root}/{FOLDER}/{uuid.uuid4().hex}"
    # A row without a value names its hour, so that an hour left without lines is known too.
    names = spark.createDataFrame(hours, ", ".join(f"{c} string" for c in HOUR))
    rows = lines.select("value", *HOUR).union(names.select(F.lit(None).cast("string"), *HOUR))
    (rows.select("*", F.octet_length("value").cast("long").alias("size"), F.monotonically_increasing_id().alias("at"),
                 F.lit(compression).alias("compression"))
     .write.option("compression", "zstd").parquet(f"{folder}/lines"))
    return folder


def dealt(spark: SparkSession, copy: DataFrame, hours: list) -> DataFrame:
    """The lines of a saved replacement, dealt out by topic, hour and object.

    So each object is written by one task. ``at`` was saved with the lines and
    spreads even equal ones. ``hours`` has one row per hour with its ``size``; it
    goes to every task, so that the lines themselves are shuffled only once.
    """
    objects = spark.createDataFrame([(*(r[c] for c in HOUR), 1 + r["size"] // OBJECT_BYTES) for r in hours],
                                    f"{', '.join(f'{c} string' for c in HOUR)}, objects long")
    full = copy.where("value IS NOT NULL").join(F.broadcast(objects), list(HOUR))
    return (full.select("value", *HOUR, F.pmod(F.xxhash64("at"), "objects").alias("object"))
            .repartition(*HOUR, "object").select("value", *HOUR))


def apply_replacement(spark: SparkSession, root: str, folder: str) -> None:
    """Write the hour folders over from a saved replacement, then drop its lines."""
    copy = spark.read.schema(_COPY).parquet(f"{folder}/lines")
    # All rows of a copy hold the same compression, so this gives one row per hour.
    hours = copy.groupBy(*HOUR, "compression").agg(
        F.count("value").alias("lines"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).collect()
    compression = next((r["compression"] for r in hours if r["compression"]), "none")
    (dealt(spark, copy, hours).write.mode("overwrite").option("compression", compression)
     .option("partitionOverwriteMode", "dynamic").partitionBy(*HOUR).text(root, lineSep=LINE_END))
    nothing = spark.createDataFrame([], "value string, part string")
    for r in hours:
        if not r["lines"]:
            path = "/".join(f"{c}={r[c]}" for c in HOUR)
            nothing.write.mode("overwrite").partitionBy("part").text(f"{root}/{path}")
    spark.createDataFrame([], LINES).write.mode("overwrite").parquet(f"{folder}/applied")
    _clear(spark, folder)


def _clear(spark: SparkSession, folder: str) -> None:
    """Leave no line in the copy, nor the mark that it is complete."""
    (spark.createDataFrame([], _COPY).write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/lines"))


def finish(spark: SparkSession, root: str) -> None:
    """Complete a replacement that was stopped after its lines were saved."""
    for folder in _saved(spark, root, applied=False):
        apply_replacement(spark, root, folder)
    for folder in _saved(spark, root, applied=True):
        _clear(spark, folder)


def replace_hours(spark: SparkSession, root: str, hours: list[tuple[str, ...]], lines: DataFrame,
                  compression: str = "none") -> None:
    """Let ``lines`` take the place of everything in the given (topic, year, month, day, hour) folders.

    ``lines`` may be read from the lake itself. The new objects are plain text
    unless ``compression`` names a codec of Spark's text writer. A lake that a
    stream writes to is refused, since its readers go by the stream's own list of files.
    """
    if exists(spark, f"{root}/_spark_metadata"):
        raise ValueError(f"{root} is written by a stream; its hours can't be replaced")
    if hours:
        finish(spark, root)
        apply_replacement(spark, root, save_replacement(spark, root, hours, lines, compression))
