"""Replay archived tables through a streaming job for the initial backfill of its table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from hazecast.operators.batching import split_into_batches
from hazecast.session import run_concurrently
from hazecast.sinks.files import Folder
from hazecast.sources.inputs import Inputs
from hazecast.streaming.base import StreamJob


def _stage_batches(
    landing: Folder, table: DataFrame, arrival: str, deliveries: int
) -> list[str]:
    staged_batches = {
        landing.new_draft(): batch_df
        for batch_df in split_into_batches(table, arrival, deliveries)
    }
    write_tasks = (
        partial(batch_df.write.parquet, landing.child(name))
        for name, batch_df in staged_batches.items()
    )
    run_concurrently(table.sparkSession, *write_tasks)
    return list(staged_batches)


def replay(
    job: StreamJob, inputs: Inputs, feeds: Mapping[str, str], deliveries: int = 3
) -> DataFrame:
    """Replay each feed in full as ``deliveries`` batches and return the job's result table.

    ``feeds`` maps each feed name to the integer expression that defines its arrival order. The job stops after each
    batch and resumes from its checkpoint for the next.
    """
    landing_dirs = {feed: Folder(job.spark, job.landing(feed)) for feed in feeds}
    staging_tasks = (
        partial(
            _stage_batches, landing_dirs[feed], inputs[feed], feeds[feed], deliveries
        )
        for feed in feeds
    )
    for batch_index, staged_names in enumerate(
        zip(*run_concurrently(job.spark, *staging_tasks))
    ):
        for landing_dir, staged_name in zip(landing_dirs.values(), staged_names):
            landing_dir.release(staged_name, f"replay-{batch_index}")
        job.catch_up()
    return job.result()
