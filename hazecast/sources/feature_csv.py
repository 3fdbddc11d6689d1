"""Read and parse per-city CSV exports of recent features."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.clock import parse_time
from hazecast.functions.numbers import parse_decimal
from hazecast.operators.frames import create_empty_df, nullify_non_finite, summarize
from hazecast.operators.ranking import keep_last
from hazecast.schemas import (
    INPUT_SCHEMAS,
    KEY_COLUMNS,
    MEASUREMENTS,
    SCORE_COLUMNS,
    columns_ddl,
)
from hazecast.sinks.files import Folder

CSV_FIELDS = ("city", "event_time", *SCORE_COLUMNS, *MEASUREMENTS)
_TEXT_FIELDS = ("city", "aqi_category", "primary_pollutant")

_LINE_SCHEMA = columns_ddl((*CSV_FIELDS, "unfit"), "string")
_LINE_OPTIONS = """map('escape', '"', 'columnNameOfCorruptRecord', 'unfit')"""


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files at ``<folder>/city_id=<id>/<any name>.csv`` as numbered lines.

    Large files are read and numbered per input split, never loaded whole. A missing folder or empty file gives no rows.
    """
    if not Folder(spark, folder).has():
        return create_empty_df(spark, INPUT_SCHEMAS["feature_csv_lines"])
    raw_df = spark.read.schema("value string, city_id bigint").text(
        folder, pathGlobFilter="*.csv"
    )
    lines_df = raw_df.selectExpr(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
    )
    offsets_df = summarize(
        lines_df, ["file_path", "split"], size="count(*)"
    ).selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY file_path ORDER BY split) - size AS lines_before",
    )
    line_no_expr = "lines_before + row_number() OVER (PARTITION BY file_path, split ORDER BY place) AS line_no"
    numbered_df = lines_df.join(offsets_df, ["file_path", "split"]).selectExpr(
        "city_id", line_no_expr, "value AS csv_line"
    )
    return numbered_df.filter("csv_line <> ''")


def load_feature_csv(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines into typed rows and deduplicate by city and event time, keeping the last line.

    Lines are dropped unless they have exactly 20 fields and a valid timestamp, which also removes the header.
    """
    value_exprs = [
        (
            f"nullif({name}, '') AS {name}"
            if name in _TEXT_FIELDS
            else f"{parse_decimal(name)} AS {name}"
        )
        for name in CSV_FIELDS
        if name != "event_time"
    ]
    parsed_df = lines_df.selectExpr(
        "city_id",
        "line_no",
        f"inline(array(from_csv(csv_line, '{_LINE_SCHEMA}', {_LINE_OPTIONS})))",
    )
    typed_df = parsed_df.filter("unfit IS NULL").selectExpr(
        "city_id", f"{parse_time('event_time')} AS event_time", "line_no", *value_exprs
    )
    return keep_last(
        nullify_non_finite(typed_df).filter("event_time IS NOT NULL"),
        KEY_COLUMNS,
        ["line_no"],
    )
