"""Recompute every report from stored marts for one report date.

The marts are written once as tables (the reports only ever read them), then
each report is computed from the stored marts and written under
``<root>/reports/<name>``.  Every report is a small aggregate of the marts, so
the cost is two mart builds plus one scan of each mart per report; the marts
are range-sorted by date so the trailing-window filters skip row groups.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cabmart.operators import quality, reports
from cabmart.plans.tables import TripTables
from cabmart.sources.tables import read_table, write_table


def report_set(core: DataFrame, detailed: DataFrame, today: dt.date) -> dict[str, DataFrame]:
    """Every report, keyed by name, as lazy DataFrames over the two marts."""
    day_util = reports.taxi_day_utilization(detailed, today)
    mean_util = reports.taxi_mean_utilization(day_util)
    ranked = reports.company_dense_rank(mean_util)
    top = reports.top_company_taxis(ranked)
    monthly = reports.monthly_volume(core, today)
    rates = reports.tip_rate(detailed, today)
    return {
        "daily_volume": reports.daily_volume(core, today),
        "monthly_volume": monthly,
        "monthly_volume_yoy": reports.monthly_volume_yoy(monthly),
        "daily_avg_duration": reports.daily_avg_duration(core, today),
        "daily_avg_distance": reports.daily_avg_distance(core, today),
        "payment_volume": reports.payment_volume(core, today),
        "company_metrics": reports.company_metrics(detailed, today),
        "company_market_share": reports.company_market_share(detailed, today),
        "taxi_day_utilization": day_util,
        "taxi_mean_utilization": mean_util,
        "daily_mean_utilization": reports.daily_mean_utilization(day_util),
        "company_dense_rank": ranked,
        "top_company_taxis": top,
        "utilization_spread": reports.utilization_spread(top),
        "short_long_by_weekday": reports.short_long_by_weekday(detailed, today),
        "tip_rate": rates,
        "tip_rate_pivot": reports.tip_rate_pivot(rates),
    }


def refresh_reports(
    spark: SparkSession,
    core: DataFrame,
    detailed: DataFrame,
    root: str,
    today: dt.date = reports.REPORT_DATE,
    parallel_jobs: int = 4,
) -> DataFrame:
    """Store both marts, write every report, and return ``(relation, rows)`` of what was written.

    The reports are independent small jobs over the stored marts, so up to
    ``parallel_jobs`` of them are submitted at once from driver threads and
    share the cluster instead of queueing behind each other.
    """
    # Date first so trailing-window filters skip row groups; keys after it let a busy day split across tasks.
    write_table(core, f"{root}/mart_core_metrics", sort_by=["date", "payment_type"])
    write_table(detailed, f"{root}/mart_detailed_metrics", sort_by=["date", "payment_type", "taxi_id"])
    core_t = read_table(spark, f"{root}/mart_core_metrics")
    det_t = read_table(spark, f"{root}/mart_detailed_metrics")
    pending_reports = report_set(core_t, det_t, today)

    def write(name: str) -> str:
        pending_reports[name].write.mode("overwrite").parquet(f"{root}/reports/{name}")
        return name

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(write, pending_reports))
    out = None
    for name in pending_reports:
        part = quality.row_count(read_table(spark, f"{root}/reports/{name}"), name)
        out = part if out is None else out.unionByName(part)
    return out


def full_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reports for the fixed report date from freshly built marts; one row per report written."""
    from cabmart.session import work_dir

    t = TripTables(spark, data_dir)
    return refresh_reports(spark, t.core, t.detailed, work_dir(spark, "reports"))
