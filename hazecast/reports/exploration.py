"""Exploratory data analysis reports, one per city."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, TimestampType

from hazecast.functions import markdown
from hazecast.functions.clock import format_utc_timestamp
from hazecast.operators import exploration
from hazecast.operators.city_sets import find_skewed_cities
from hazecast.operators.frames import summarize, union_all


class _ReportTable(NamedTuple):
    """A table of a city's rows in ``frame``, sorted by the numeric expression ``place``, excluding ``hidden`` columns."""

    title: str
    frame: DataFrame
    place: str
    hidden: Sequence[str] = ()
    decimals: int = 2

    @property
    def fields(self) -> list[StructField]:
        return [
            field
            for field in self.frame.schema
            if field.name not in ("city_id", *self.hidden)
        ]

    def cell(self, field: StructField) -> str:
        if isinstance(field.dataType, DoubleType):
            return markdown.format_number(field.name, self.decimals)
        return (
            format_utc_timestamp(field.name)
            if isinstance(field.dataType, TimestampType)
            else markdown.escape_cell(field.name)
        )

    def lines(self, table_index: int) -> DataFrame:
        """Render each row as a ``line`` struct holding its sort keys within the report and its Markdown text."""
        row_sql = markdown.table_row(map(self.cell, self.fields))
        line_sql = f"struct({table_index} AS table_no, int({self.place}) AS place, {row_sql} AS text)"
        return self.frame.selectExpr("city_id", f"{line_sql} AS line")

    def section(self, table_index: int) -> str:
        """Return a SQL expression that renders this table's report section from a city's sorted ``lines``."""
        headings = [field.name for field in self.fields]
        return markdown.section(
            self.title,
            headings,
            f"filter(lines, line -> line.table_no = {table_index}).text",
        )


def _build_report_tables(features: DataFrame, cities: DataFrame) -> list[_ReportTable]:
    skewed_cities = find_skewed_cities(features)
    pollutant_order = (
        f"find_in_set(pollutant, '{','.join(exploration.REPORTED_POLLUTANTS)}')"
    )
    correlations = exploration.score_correlations(
        features, cities, crowded=skewed_cities
    )
    return [
        _ReportTable(
            "Score distribution",
            exploration.score_distribution(features, skewed_cities),
            "0",
        ),
        _ReportTable(
            "Categories", exploration.category_counts(features), "category_rank"
        ),
        _ReportTable(
            "Primary pollutants",
            exploration.primary_pollutant_counts(features),
            "pollutant_rank",
        ),
        _ReportTable(
            "Pollutant summary",
            exploration.pollutant_summary(features, skewed_cities),
            pollutant_order,
        ),
        _ReportTable(
            "Missing weather", exploration.weather_missingness(features), "missing_rank"
        ),
        _ReportTable(
            "Scores by local hour",
            exploration.hour_pattern(features, cities),
            "local_hour",
        ),
        _ReportTable(
            "Scores by local weekday",
            exploration.weekday_pattern(features, cities),
            "weekday",
            hidden=["weekday"],
        ),
        _ReportTable(
            "Strongest correlations with the score",
            correlations,
            "correlation_rank",
            decimals=3,
        ),
        _ReportTable("Worst hours", exploration.worst_hours(features), "score_rank"),
    ]


def build_city_reports(features: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each city's coverage statistics and Markdown ``report``.

    Only the rendered lines of the nine report tables are collected into a single row per city.
    """
    tables = _build_report_tables(features, cities)
    lines = union_all(
        table.lines(table_index) for table_index, table in enumerate(tables)
    )
    lines_by_city = summarize(
        lines, ["city_id"], lines="sort_array(collect_list(line))"
    )
    overview = markdown.render_bullet_list(
        {
            "Rows": "row_count",
            "Time range": f"concat({format_utc_timestamp('first_time')}, ' to ', {format_utc_timestamp('last_time')})",
            "Time zone": "event_timezone",
            "Weather": "if(weather_complete, 'complete', 'incomplete; mostly missing columns are not trained on')",
        }
    )
    sections = (table.section(table_index) for table_index, table in enumerate(tables))
    report_sql = markdown.render_document(
        "concat('Air quality in city ', city_id)", overview, *sections
    )
    coverage = exploration.coverage(features, cities)
    return coverage.join(lines_by_city, "city_id").selectExpr(
        *coverage.columns, f"{report_sql} AS report"
    )
