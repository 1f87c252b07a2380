"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the test-suite and benchmarks run.

    Shuffles start with four partitions per core; adaptive execution then
    merges small ones, keeping at least one per core busy for the
    CPU-heavy HTML reading."""
    shuffle_partitions = shuffle_partitions or 4 * cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("stockyard")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder where jobs cut lineage and write snapshots.

    On a cluster this is ``spark.checkpoint.dir`` (or the directory given to
    ``SparkContext.setCheckpointDir``), which must name storage every executor
    can reach. Only a local-mode session without one gets a fresh folder of
    its own, so tests and one-machine runs work without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockyard-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage before running stockyard jobs"
    )


def state_dir(spark: SparkSession, name: str) -> str:
    """The folder of lasting state ``name``: the same for every application
    with the same ``spark.checkpoint.dir``, so a restarted job finds what it
    committed. Without that setting it lasts as long as the session."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(configured or work_dir(spark)).rstrip('/')}/state/{name}"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work dir that no earlier run has used."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
