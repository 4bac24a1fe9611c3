import os

from quarry.__main__ import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    assert "category_performance" in jobs and "daily_revenue_stream" in jobs
    assert len(jobs) >= 80


def test_run_a_job_to_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "categories")
    assert main(["category_performance", sf001, out]) == 0
    rows = spark.read.parquet(out).collect()
    assert {r.category for r in rows} == {
        r.category for r in available_jobs()["category_performance"](spark, sf001).collect()
    }
