"""Spark session settings the jobs rely on.

Every time calculation in the library (hour partitions, minute windows, ISO
text without an offset) is defined in UTC, so the session time zone must be
UTC. Adaptive query execution is left on so that shuffles are coalesced and
skewed join partitions are split at run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job needs for correct results, applied to an existing session.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Python's json module keeps the last of repeated keys; variant parsing
    # should do the same instead of failing the whole payload.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Settings that matter for throughput at scale; applied only when unset.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Settings replaced only while they still hold Spark's default. The contract
# checks generate large methods; HotSpot does not JIT-compile methods above
# 8000 bytes of bytecode, so whole-stage code that large would run
# interpreted. At 8000 Spark falls back to per-operator code for just those
# stages, which measured 2x faster on validation and changes nothing else.
TUNED_DEFAULTS = {
    "spark.sql.codegen.hugeMethodLimit": ("65535", "8000"),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library's expressions assume."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in SCALE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, (default, tuned) in TUNED_DEFAULTS.items():
        if spark.conf.get(key, default) == default:
            spark.conf.set(key, tuned)
    return spark


def build_session(app_name: str = "shoplake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    tuned = {k: v for k, (_, v) in TUNED_DEFAULTS.items()}
    for key, value in {**REQUIRED_CONF, **SCALE_CONF, **tuned, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or result files put them under this folder,
    because every executor can reach it. Where it is unset, a local session uses its
    warehouse folder; on a cluster that folder may lie on one machine only, so
    an error says what to set.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        checkpoint = spark.sparkContext.getCheckpointDir()
        value = checkpoint.rsplit("/", 1)[0] if checkpoint else None
    if not value:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        value = spark.conf.get("spark.sql.warehouse.dir") + "/_shoplake"
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shoplake-runs/{job}/{uuid.uuid4().hex}"
