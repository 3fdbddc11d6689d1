"""Helpers for generating synthetic training data and counting the Spark jobs run during training."""

import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from hazecast.models.dataset import TrainingSet
from hazecast.models.holdout import Holdout
from tests.support import time_at, write_inputs


def make_noisy_training_set(spark: SparkSession, num_rows: int) -> TrainingSet:
    """Build a dataset whose AQI score depends strongly on ``pm2_5`` and weakly on ``co``.

    The ``o3`` feature is constant. All rows belong to the training split.
    """
    feature_exprs = (
        "7D AS o3",
        "double(pmod(hash(id, 1), 29)) AS pm2_5",
        "double(pmod(hash(id, 2), 13)) AS co",
    )
    df = spark.range(num_rows).selectExpr(
        "id AS city_id", "timestamp_seconds(id) AS event_time", *feature_exprs
    )
    df = df.selectExpr(
        "*",
        "pm2_5 * pm2_5 / 3 + 4 * co + pmod(hash(city_id), 9973) / 500D AS aqi_score",
    )
    return TrainingSet(
        df, Holdout(num_rows, num_rows, "true"), ("o3", "pm2_5", "co"), {}
    )


def write_scored_city_inputs(folder: Path, num_hours: int) -> str:
    rows = [
        {
            "city_id": 1,
            "event_time": time_at(hour),
            "aqi_score": 3.0 * (hour * 7 % 50),
            "pm2_5": float(hour * 7 % 50),
        }
        for hour in range(num_hours)
    ]
    return write_inputs(folder, stored_features=rows)


def run_and_count_jobs[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, int]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
