"""A refresh that one process leaves half done is finished by another."""

import os
import shutil
import subprocess
import sys

RUN = """
import sys
from pyspark.sql import SparkSession
from stockyard.plans import fundamentals as f
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
run = f._run_dir(spark, sys.argv[2], 1, f.AS_OF)
job = f.FundamentalsRefresh(spark, sys.argv[2], run_dir=run)
if sys.argv[3] == "stop":
    job.run(stop_after="facts")
else:
    f.resume_fundamentals_refresh(spark, sys.argv[2])
print("RUN", run, job.facts().count(), job.facts().agg({"value": "sum"}).first()[0])
"""


def finish(shared, data, how):
    done = subprocess.run([sys.executable, "-c", RUN, str(shared), str(data), how], capture_output=True, text=True, check=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    return next(line for line in done.stdout.splitlines() if line.startswith("RUN")).split()[1:]


def test_second_process_reuses_committed_stages(data_root, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    for name in ("stock_master", "page_snapshots", "yearly_financials", "fetch_responses"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", data)
    first = finish(tmp_path / "shared", data, "stop")
    written = os.path.getmtime(f"{first[0].removeprefix('file:')}/facts.0/_SUCCESS")
    second = finish(tmp_path / "shared", data, "finish")
    assert second == first
    assert os.path.getmtime(f"{first[0].removeprefix('file:')}/facts.0/_SUCCESS") == written
    assert os.path.exists(f"{first[0].removeprefix('file:')}/pages.0/_SUCCESS")
    os.utime(data / "fetch_responses.parquet", (1, 1))
    assert finish(tmp_path / "shared", data, "stop")[0] != first[0]
