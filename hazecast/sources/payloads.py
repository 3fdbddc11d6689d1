"""Parse JSON payloads from the pollution and weather APIs into typed rows.

Each ``parse_*`` function parses a payload once and returns one row per response, with its ``items`` and a ``fault`` if
the whole payload is invalid. The flattened rows and the quarantine both derive from that DataFrame, which keeps them
consistent. Leaf fields are read as strings and cast afterwards, so a malformed value doesn't affect other fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.functions.numbers import (
    is_digits,
    parse_decimal,
    string_literals,
    parse_int_or_zero,
)
from hazecast.operators.frames import nullify_non_finite
from hazecast.schemas import POLLUTANTS, columns_ddl

# Map each output column to its JSON path within a response item.
_COMPONENTS = {name: "no" if name == "nitric_oxide" else name for name in POLLUTANTS}
_WEATHER_PATHS = {
    "temperature": "main.temp",
    "feels_like": "main.feels_like",
    "pressure": "main.pressure",
    "humidity": "main.humidity",
    "wind_speed": "wind.speed",
    "wind_deg": "wind.deg",
    "clouds": "clouds.all",
}

POLLUTION_ITEM_SCHEMA = f"struct<dt string, main struct<aqi string>, components struct<{columns_ddl(_COMPONENTS.values(), 'string')}>>"
WEATHER_ITEM_SCHEMA = (
    "struct<dt string, main struct<temp string, feels_like string, pressure string, humidity string>, "
    "wind struct<speed string, deg string>, clouds struct<all string>>"
)
_WEATHER_FIELDS = ("dt", "main", "wind", "clouds")

_RESPONSE_COLUMNS = ("response_id", "city_id", "endpoint", "fetched_at")
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unfit')"


def _has_time(item: str) -> str:
    return is_digits(f"{item}.dt", 10)


def _as_variant(json_expr: str) -> str:
    """Parse JSON as VARIANT, quoting decimal ``dt`` and ``aqi`` values so ``2.0`` isn't coerced to a valid integer."""
    decimal_pattern = r'("(?:dt|aqi)"\s*:\s*)((?:0|[1-9]\d*)\.\d+)(?=\s*[,}])'
    return f"""try_parse_json(regexp_replace({json_expr}, r'{decimal_pattern}', '$1"$2"'))"""


def _parse_payloads(
    responses: DataFrame, endpoints: Sequence[str] | None, schema: str
) -> DataFrame:
    """Parse each payload with ``schema`` into ``body``, which is null unless the payload is exactly one JSON object.

    Spark's parsers stop after the first value, so the payload is wrapped in an envelope to detect trailing content.
    ``from_json`` rejects an entire array if one element has the wrong type, so the few payloads that don't match the
    schema are reparsed as VARIANT (``loose``), which drops only the invalid value.
    """
    if endpoints is not None:
        responses = responses.filter(f"endpoint IN ({string_literals(endpoints)})")
    envelope_expr = """concat('{"bodies":[', payload, '],"complete":true}')"""
    envelope_schema = f"struct<bodies array<{schema}>, complete boolean, unfit string>"
    return (
        responses.selectExpr(
            "*",
            f"from_json({envelope_expr}, '{envelope_schema}', {_STRICT_JSON_OPTIONS}) AS strict",
        )
        .selectExpr(
            "*",
            f"if(strict.unfit IS NULL, NULL, {_as_variant(envelope_expr)}) AS loose",
        )
        .selectExpr(
            *_RESPONSE_COLUMNS,
            "payload",
            "loose",
            f"""CASE WHEN strict.unfit IS NULL
                     THEN if(strict.complete AND size(strict.bodies) = 1, get(strict.bodies, 0), NULL)
                     WHEN try_variant_get(loose, '$.complete', 'boolean')
                          AND try_variant_get(loose, '$.bodies[1]') IS NULL
                     THEN try_variant_get(loose, '$.bodies[0]', '{schema}')
                END AS body""",
        )
    )


def _validate_bodies(
    bodies_df: DataFrame, feed: str, items_expr: str, untimed_items_expr: str
) -> DataFrame:
    """Validate each parsed body. The raw payload is retained only for responses that will be quarantined."""
    validated_df = bodies_df.selectExpr("*", f"{items_expr} AS items").selectExpr(
        f"'{feed}' AS feed",
        *_RESPONSE_COLUMNS,
        "payload",
        "items",
        r"""CASE WHEN size(items) > 0 THEN NULL
                 WHEN body IS NOT NULL THEN 'no_items'
                 WHEN payload RLIKE r'[^ \t\r\n]' THEN 'not_json_object'
                 ELSE 'empty_body'
            END AS fault""",
        f"{untimed_items_expr} AS untimed_items",
    )
    return validated_df.selectExpr(
        "* EXCEPT (payload)",
        "if(fault IS NOT NULL OR size(untimed_items) > 0, payload, NULL) AS payload",
    )


def _parse_lists(
    responses: DataFrame, endpoints: Sequence[str] | None, feed: str, item_schema: str
) -> DataFrame:
    bodies_df = _parse_payloads(
        responses, endpoints, f"struct<list array<{item_schema}>>"
    )
    untimed_items_expr = f"array_compact(transform(items, (item, index) -> if({_has_time('item')}, NULL, index + 1)))"
    return _validate_bodies(bodies_df, feed, "body.list", untimed_items_expr)


def parse_pollution(
    responses: DataFrame, endpoints: Sequence[str] | None = None
) -> DataFrame:
    """Parse pollution responses, optionally filtered to ``endpoints``."""
    return _parse_lists(responses, endpoints, "pollution", POLLUTION_ITEM_SCHEMA)


def parse_forecast_weather(responses: DataFrame) -> DataFrame:
    """Parse weather responses from the forecast endpoint."""
    return _parse_lists(responses, ["forecast"], "weather", WEATHER_ITEM_SCHEMA)


def parse_current_weather(responses: DataFrame) -> DataFrame:
    """Parse current-weather responses. Each body is a single item whose timestamp is optional."""
    fields_sql = ", ".join(
        f"string(body.{name}), try_variant_get(loose, '$.bodies[0].{name}', 'string')"
        for name in _WEATHER_FIELDS
    )
    bodies_df = _parse_payloads(responses, ["current"], WEATHER_ITEM_SCHEMA)
    items_expr = (
        f"if(body IS NULL OR coalesce({fields_sql}) IS NULL, NULL, array(body))"
    )
    return _validate_bodies(
        bodies_df, "weather", items_expr, "cast(NULL AS array<int>)"
    )


def _explode_items(parsed: DataFrame) -> DataFrame:
    """Explode to one row per item. The outer explode stops Catalyst from inferring a filter that repeats the parse."""
    exploded_df = parsed.selectExpr(
        *_RESPONSE_COLUMNS, "posexplode_outer(items) AS (index, item)"
    )
    return exploded_df.selectExpr(*_RESPONSE_COLUMNS, "index + 1 AS item_no", "item")


def _parse_numeric_fields(field_paths: dict[str, str], parent: str) -> list[str]:
    return [
        f"{parse_decimal(f'{parent}.{path}')} AS {name}"
        for name, path in field_paths.items()
    ]


_ITEM_TIME = "timestamp_seconds(bigint(item.dt))"


def _extract_timestamped_items(parsed: DataFrame) -> DataFrame:
    items_df = _explode_items(parsed).selectExpr(
        "*", f"if({_has_time('item')}, {_ITEM_TIME}, NULL) AS event_time"
    )
    return items_df.filter("event_time IS NOT NULL")


def pollution_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per pollution item with a valid timestamp. An invalid source AQI level defaults to 0."""
    readings_df = _extract_timestamped_items(parsed).selectExpr(
        "response_id",
        "item_no",
        "city_id",
        "endpoint",
        "event_time",
        f"{parse_int_or_zero('item.main.aqi')} AS ow_aqi",
        *_parse_numeric_fields(_COMPONENTS, "item.components"),
    )
    return nullify_non_finite(readings_df)


def forecast_weather_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per weather forecast item with a valid timestamp."""
    columns = (
        "response_id",
        "item_no",
        "city_id",
        "event_time",
        *_parse_numeric_fields(_WEATHER_PATHS, "item"),
    )
    return nullify_non_finite(_extract_timestamped_items(parsed).selectExpr(*columns))


def extract_current_weather(parsed: DataFrame) -> DataFrame:
    """Return one row per valid current-weather response, using ``fetched_at`` if the body has no valid timestamp."""
    weather_df = (
        _explode_items(parsed)
        .filter("item IS NOT NULL")
        .selectExpr(
            "response_id",
            "city_id",
            f"if({_has_time('item')}, {_ITEM_TIME}, timestamp_seconds(unix_seconds(fetched_at))) AS event_time",
            f"NOT {_has_time('item')} AS time_assumed",
            *_parse_numeric_fields(_WEATHER_PATHS, "item"),
        )
    )
    return nullify_non_finite(weather_df)


def faulty_responses(parsed: DataFrame) -> DataFrame:
    """Return one row per invalid response, with its raw payload and ``faults``. Item 0 refers to the whole body."""
    body_faults_expr = "array(struct(0 AS item_no, fault AS reason))"
    item_faults_expr = "transform(untimed_items, number -> struct(number AS item_no, 'bad_time' AS reason))"
    # As in ``_explode_items``, an outer explode (here of a one-element array) stops the filter from repeating the parse.
    faults_expr = f"""CASE WHEN fault IS NOT NULL THEN array({body_faults_expr})
                      WHEN size(untimed_items) > 0 THEN array({item_faults_expr})
                 END"""
    faults_df = parsed.selectExpr(
        "feed", *_RESPONSE_COLUMNS, "payload", f"explode_outer({faults_expr}) AS faults"
    )
    return faults_df.filter("faults IS NOT NULL")
