"""Session helpers: a local session for command-line use and tests, and the
shared checkpoint folder jobs use to cut lineage and store artefacts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "couplet") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on,
    no web UI.  On a cluster, build the session with the cluster's settings
    instead; the library never changes a caller's session settings."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("COUPLET_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored artefacts.

    Uses the folder the session names in ``spark.checkpoint.dir`` (or the
    context's checkpoint directory).  Only when none is set, which happens
    in local runs and tests, a fresh temporary folder is created and set.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="couplet-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session beside ``spark`` with the same context, cached rows and SQL settings, but for
    ``settings``; those of ``spark`` stay as they are."""
    own = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own
