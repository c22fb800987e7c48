"""Results do not depend on how many shuffle partitions the session uses."""

import os

import pytest

from cabmart.plans import jobs
from tests.compare import multiset

JOBS = ["company_metrics", "taxi_mean_utilization", "daily_mean_utilization", "company_dense_rank",
        "late_trip_audit", "leading_company_per_area", "keyset_page"]


@pytest.mark.parametrize("name", JOBS)
def test_same_result_with_one_or_many_partitions(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(multiset(getattr(jobs, name)(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
