"""Check the Spark job count for fitting boosted trees and forecasting recursively."""

from hazecast.plans import serving
from tests.training_support import run_and_count_jobs


def test_forecast_on_small_dataset_runs_fewer_jobs_than_tree_count(spark, small_folder):
    rows, job_count = run_and_count_jobs(
        spark, lambda: serving.recursive_forecast_trees(spark, small_folder).collect()
    )
    assert max(row["forecast_horizon"] for row in rows) == 72
    assert 0 < job_count < 250
