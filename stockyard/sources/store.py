"""Snapshot store: every table state is written to a new folder.

A merge never overwrites the folder it reads from. A snapshot counts as
committed once Spark's job commit has written its ``_SUCCESS`` marker, so a
job killed mid-write leaves nothing a reader would pick up.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def input_state(spark: SparkSession, *paths: str) -> str:
    """Names, sizes and times of the files under ``paths``: differs once data changed."""
    found = []
    for path in paths:
        fs, p = _path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return repr(sorted(found))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a folder that must not exist yet; read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared work dir and read it
    back: cuts lineage, survives lost executors, and lets several consumers
    share one computation (such as a single HTML parse)."""
    return write_snapshot(df, new_output_dir(df.sparkSession, name))


def write_lines(df: DataFrame, column: str, root: str) -> str:
    """Write one column as a new version of a line-per-record list under ``root``.

    Each call writes ``<root>/v<UTC time>-<id>``; part files follow the
    DataFrame's order, so reading them in name order gives the records in
    order. The newest committed version supersedes the older ones, which
    are left in place rather than deleted. Returns the version's folder."""
    path = new_version_path(root)
    df.select(column).write.mode("errorifexists").text(path)
    return path


def new_version_path(root: str) -> str:
    """``<root>/v<UTC time>-<id>``: a version folder that sorts after older ones."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of the complete versions under ``root``, oldest first. What a
    killed job left behind isn't among them."""
    fs, p = _path(spark, root)
    if not fs.exists(p):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
    paths = [f"{root.rstrip('/')}/{name}" for name in names if name.startswith("v")]
    return [path for path in paths if is_committed(spark, path)]


def latest_lines(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version written by ``write_lines`` under ``root``."""
    versions = committed_versions(spark, root)
    return spark.read.text(versions[-1]) if versions else None


class BatchLog:
    """An append-only table written one micro-batch slice at a time.

    Slice ``n`` lives in ``<root>/batch_id=<n>/attempt=<k>``. A slice is
    written once: when a micro-batch is replayed after a failure, a committed
    slice is kept as it is, and a slice left half-written (only Spark's hidden
    temporary files) is written again under the next attempt. Readers see
    committed files only. ``merge_slices`` keeps what they read from growing
    with the number of micro-batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = 0
        while True:
            path = f"{self.root}/batch_id={batch_id}/attempt={attempt}"
            if not exists(self.spark, path):
                df.write.mode("errorifexists").parquet(path)
                return
            if is_committed(self.spark, path):
                return
            attempt += 1

    def slices(self) -> dict[int, str]:
        """The folder of each committed slice by batch_id, oldest first."""
        fs, pattern = _path(self.spark, f"{self.root}/batch_id=*/attempt=*/_SUCCESS")
        folders = [marker.getPath().getParent() for marker in fs.globStatus(pattern) or []]
        return dict(sorted((int(f.getParent().getName().removeprefix("batch_id=")), f.toString()) for f in folders))

    def merged(self) -> BatchLog:
        """The log of merged slices; its newest stands for all slices up to its batch_id."""
        return BatchLog(self.spark, f"{self.root}/merged")

    def read(self) -> DataFrame | None:
        """The newest merged slice and every committed slice after it, with
        their batch_id and attempt columns; None without any."""
        merged = self.merged()
        done = list(merged.slices().items())[-1:]
        later = [path for batch_id, path in self.slices().items() if not done or batch_id > done[0][0]]
        parts = [
            self.spark.read.option("basePath", root).parquet(*paths)
            for root, paths in [(merged.root, [path for _, path in done]), (self.root, later)] if paths
        ]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def merge_slices(self, before: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Let one slice stand for those of all micro-batches before ``before``.

        ``merge`` gets their rows and returns those that still count. It is
        called once the slices since the last merge hold as many bytes as
        the merged slice, so a reader reads about twice the rows that count at
        most, and a row is rewritten less often the larger the table is. The
        single slices stay in place, but aren't read again."""
        merged = self.merged()
        done = list(merged.slices().items())[-1:]
        since = {i: path for i, path in self.slices().items() if i < before and (not done or i > done[0][0])}
        if len(since) > 1 and sum(map(self._bytes, since.values())) >= sum(self._bytes(path) for _, path in done):
            rows = self.read().filter(F.col("batch_id") < before)
            merged.write(merge(rows).drop("batch_id", "attempt"), max(since))

    def _bytes(self, path: str) -> int:
        fs, p = _path(self.spark, path)
        return fs.getContentSummary(p).getLength()

    def latest_per_key(self, keys: list[str], only: DataFrame | None = None) -> DataFrame | None:
        """Rows of the newest slice that holds each key; with ``only``, just
        the keys that appear in it (matched on its columns), restricted
        before anything is aggregated."""
        log = self.read()
        if log is None:
            return None
        if only is not None:
            log = log.join(only, only.columns, "left_semi")
        return newest_slices(log, keys).drop("batch_id", "attempt")


def newest_slices(log: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of a batch log that belong to the newest slice with their key."""
    newest = log.groupBy(*keys).agg(F.max("batch_id").alias("_newest"))
    return log.join(newest, keys).filter(F.col("batch_id") == F.col("_newest")).drop("_newest")
