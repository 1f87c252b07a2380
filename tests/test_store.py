"""The snapshot store never overwrites and never reads half-written output."""

import os

import pytest

from stockyard.sources import store


def test_snapshot_refuses_existing_folder(spark, tmp_path):
    path = str(tmp_path / "snap")
    df = spark.createDataFrame([(1,)], "x INT")
    assert store.write_snapshot(df, path).count() == 1
    with pytest.raises(Exception):
        store.write_snapshot(df, path)
    assert store.is_committed(spark, path)


def test_batch_log_keeps_first_commit_and_skips_partial(spark, tmp_path):
    log = store.BatchLog(spark, str(tmp_path / "log"))
    log.write(spark.createDataFrame([(1, "a")], "k INT, v STRING"), 0)
    log.write(spark.createDataFrame([(1, "b")], "k INT, v STRING"), 0)   # a replayed batch
    # A slice left half-written by a lost job: only Spark's hidden files.
    os.makedirs(tmp_path / "log" / "batch_id=1" / "attempt=0" / "_temporary")
    log.write(spark.createDataFrame([(1, "c"), (2, "d")], "k INT, v STRING"), 1)
    assert store.is_committed(spark, str(tmp_path / "log" / "batch_id=1" / "attempt=1"))
    latest = {r.k: r.v for r in log.latest_per_key(["k"]).collect()}
    assert latest == {1: "c", 2: "d"}
    only = spark.createDataFrame([(2,)], "k INT")
    assert [r.v for r in log.latest_per_key(["k"], only=only).collect()] == ["d"]


def test_merged_slices_bound_what_is_read(spark, tmp_path):
    log, expected = store.BatchLog(spark, str(tmp_path / "log")), {}
    assert log.read() is None
    for i in range(12):
        log.merge_slices(i, lambda rows: store.newest_slices(rows, ["k"]))
        new = {k: f"{i}-{k}" for k in (i % 3, 3)}
        log.write(spark.createDataFrame(list(new.items()), "k INT, v STRING").coalesce(1), i)
        expected |= new
        assert {r.k: r.v for r in log.latest_per_key(["k"]).collect()} == expected
    assert len(log.slices()) == 12 and log.read().count() <= 3 * len(expected)
    merged = log.merged().slices()
    # A replayed micro-batch merges nothing anew, and a merge killed half-way is done again.
    log.merge_slices(max(merged), lambda rows: rows.limit(0))
    assert log.merged().slices() == merged and max(merged) < 11
    os.makedirs(tmp_path / "log" / "merged" / "batch_id=11" / "attempt=0" / "_temporary")
    assert {r.k: r.v for r in log.latest_per_key(["k"]).collect()} == expected
