"""Reports on model registry entries, as numbered lines and as Markdown."""

from pyspark.sql import DataFrame

from hazecast.functions import markdown
from hazecast.functions.clock import format_utc_timestamp
from hazecast.functions.numbers import finite_or_null, string_literals
from hazecast.operators.frames import stack_by_name, with_columns
from hazecast.schemas import WEATHER

REPORTED_TOP_FEATURES = 8

# Maps each report section to its title and column headings.
_SECTION_LAYOUT = {
    "candidate": (
        "Candidates on the holdout",
        {"item": "candidate", "figure": "rmse", "mae": "mae", "r2": "r2"},
    ),
    "excluded": ("Weather columns left out", {"item": "feature"}),
    "weather_missing": ("Missing weather", {"item": "feature", "figure": "fraction"}),
    "top_feature": (
        "Most important features",
        {"item": "feature", "figure": "importance"},
    ),
}
_DECIMALS = 4
_NULL_DOUBLE = "double(NULL)"


def build_report_lines(entries: DataFrame) -> DataFrame:
    """Explode each entry's nested metadata into numbered lines in four sections."""
    sections = stack_by_name(
        _with_sections(entries),
        ["entry_id", "city_id"],
        "section",
        list(_SECTION_LAYOUT),
        lines="{0}",
    )
    lines = sections.selectExpr("*", "posexplode(lines) AS (place, line)")
    return lines.selectExpr(
        "entry_id", "section", "place + 1 AS line_no", "city_id", "line.*"
    )


def build_entry_reports(entries: DataFrame) -> DataFrame:
    """Return ``entry_id``, ``city_id`` and the Markdown ``report`` for each entry."""
    overview = markdown.render_bullet_list(
        {
            "Version": markdown.escape_cell("version_text"),
            "Type": markdown.escape_cell("model_type"),
            "Trained at": markdown.escape_cell(format_utc_timestamp("trained_at")),
            "Rows": markdown.escape_cell("training_rows"),
            "Holdout rows": markdown.escape_cell("test_rows"),
        }
    )
    report_sql = markdown.render_document(
        "concat('Model ', entry_id, ' of city ', city_id)",
        overview,
        *map(_render_section_sql, _SECTION_LAYOUT),
    )
    return _with_sections(entries).selectExpr(
        "entry_id", "city_id", f"{report_sql} AS report"
    )


def _with_sections(entries: DataFrame) -> DataFrame:
    """Set one column per section to an array of (item, figure, mae, r2) structs, or null if its source array is null."""
    excluded_sql = f"array_except(array({string_literals(WEATHER)}), coalesce(feature_columns, array()))"
    missing_fractions_sql = _filter_not_null_sql("weather_missing", "feature")
    indexed_fractions_sql = f"transform({missing_fractions_sql}, (one, place) -> struct(one.feature, place, one.fraction))"
    top_features_sql = f"slice({_filter_not_null_sql('top_features', 'feature')}, 1, {REPORTED_TOP_FEATURES})"
    sections = {
        "candidate": _report_lines_sql(
            _filter_not_null_sql("candidate_metrics", "candidate"),
            "one.candidate",
            "one.rmse",
            "one.mae",
            "one.r2",
        ),
        "excluded": _report_lines_sql(excluded_sql, "one"),
        "weather_missing": _report_lines_sql(
            f"array_sort({indexed_fractions_sql})", "one.feature", "one.fraction"
        ),
        "top_feature": _report_lines_sql(
            top_features_sql, "one.feature", "one.importance"
        ),
    }
    return with_columns(entries, sections)


def _filter_not_null_sql(array_sql: str, field_name: str) -> str:
    return f"filter({array_sql}, element -> element.{field_name} IS NOT NULL)"


def _report_lines_sql(
    array_sql: str,
    item: str,
    figure: str = _NULL_DOUBLE,
    mae: str = _NULL_DOUBLE,
    r2: str = _NULL_DOUBLE,
) -> str:
    """Return SQL that maps each array element to a report line. The other arguments refer to the element as ``one``."""
    line_sql = f"struct({item} AS item, {finite_or_null(figure)} AS figure, {finite_or_null(mae)} AS mae, {finite_or_null(r2)} AS r2)"
    return f"transform({array_sql}, one -> {line_sql})"


def _render_section_sql(section: str) -> str:
    title, headings = _SECTION_LAYOUT[section]
    metric_cells = (
        markdown.format_number(f"line.{field}", _DECIMALS)
        for field in headings
        if field != "item"
    )
    row_sql = markdown.table_row([markdown.escape_cell("line.item"), *metric_cells])
    return markdown.section(
        title, list(headings.values()), f"transform({section}, line -> {row_sql})"
    )
