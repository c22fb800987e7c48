"""The command-line runner lists jobs and stores a job's result."""

import os
import tempfile

from cabmart.__main__ import available_jobs, main


def test_lists_every_job():
    names = available_jobs()
    assert {"core_metrics_mart", "company_market_share", "incremental_extract", "full_report_refresh"} <= set(names)


def test_runs_a_job_to_parquet(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "daily_volume")
    data_dir = os.path.join(data_root, "sf0.001")
    assert main(["daily_volume", data_dir, out]) == 0
    from cabmart.plans import jobs

    assert spark.read.parquet(out).count() == jobs.daily_volume(spark, data_dir).count()
