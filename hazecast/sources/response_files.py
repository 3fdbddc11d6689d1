"""Read raw API responses stored as one JSON file each."""

from pyspark.sql import DataFrame, SparkSession

_RESPONSE_ID = r"bigint(regexp_extract(_metadata.file_name, r'\A([0-9]+)', 1))"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses stored at ``<folder>/endpoint=<name>/city_id=<id>/<response id>.json``.

    The file modification time is used as ``fetched_at``. Payloads are not parsed here, so malformed ones go through
    the normal quarantine path. Zero-byte files are skipped, as their writes may still be in progress.
    """
    reader = spark.read.schema("value string, endpoint string, city_id bigint")
    return reader.text(folder, wholetext=True, pathGlobFilter="[0-9]*.json").selectExpr(
        f"{_RESPONSE_ID} AS response_id",
        "city_id",
        "endpoint",
        "_metadata.file_modification_time AS fetched_at",
        "value AS payload",
    )
