"""Check that the Spark job count for training on a small dataset does not scale with the number of trees."""

from hazecast.plans import runs
from tests.training_support import write_scored_city_inputs, run_and_count_jobs


def test_daily_training_job_count_is_bounded(spark, tmp_path):
    input_dir = write_scored_city_inputs(tmp_path, 130)
    rows, job_count = run_and_count_jobs(
        spark, lambda: runs.model_training_job(spark, input_dir).collect()
    )
    assert len(rows) == 6 and 0 < job_count < 250


def test_leak_free_training_job_count_is_bounded(spark, tmp_path):
    input_dir = write_scored_city_inputs(tmp_path, 130)
    rows, job_count = run_and_count_jobs(
        spark, lambda: runs.leak_free_model_training_job(spark, input_dir).collect()
    )
    assert len(rows) == 7 and 0 < job_count < 250
