"""Air quality index (AQI) scale: pollutant scores, levels, categories, colors and alerts."""

from collections.abc import Sequence
from typing import NamedTuple

from hazecast.functions.numbers import double_literal, string_literals

MAX_SCORE = 500


class Band(NamedTuple):
    """AQI breakpoint band that maps concentrations in ``[low, high]`` linearly onto a score range."""

    low: float
    high: float
    low_score: int
    high_score: int


def _build_bands(*rows: tuple[float, float, int, int]) -> tuple[Band, ...]:
    return tuple(Band(*row) for row in rows)


# US EPA breakpoints: particulate matter in ug/m^3, o3 and co in ppm, no2 and so2 in ppb.
# Key order is the tiebreaker when selecting the primary pollutant.
BANDS = {
    "pm2_5": _build_bands(
        (0.0, 9.0, 0, 50),
        (9.1, 35.4, 51, 100),
        (35.5, 55.4, 101, 150),
        (55.5, 125.4, 151, 200),
        (125.5, 225.4, 201, 300),
        (225.5, 325.4, 301, 500),
    ),
    "pm10": _build_bands(
        (0, 54, 0, 50),
        (55, 154, 51, 100),
        (155, 254, 101, 150),
        (255, 354, 151, 200),
        (355, 424, 201, 300),
        (425, 604, 301, 500),
    ),
    "o3": _build_bands(
        (0.0, 0.054, 0, 50),
        (0.055, 0.070, 51, 100),
        (0.071, 0.085, 101, 150),
        (0.086, 0.105, 151, 200),
        (0.106, 0.200, 201, 300),
    ),
    "co": _build_bands(
        (0.0, 4.4, 0, 50),
        (4.5, 9.4, 51, 100),
        (9.5, 12.4, 101, 150),
        (12.5, 15.4, 151, 200),
        (15.5, 30.4, 201, 300),
        (30.5, 40.4, 301, 400),
        (40.5, 50.4, 401, 500),
    ),
    "no2": _build_bands(
        (0, 53, 0, 50),
        (54, 100, 51, 100),
        (101, 360, 101, 150),
        (361, 649, 151, 200),
        (650, 1249, 201, 300),
        (1250, 1649, 301, 400),
        (1650, 2049, 401, 500),
    ),
    "so2": _build_bands(
        (0, 35, 0, 50),
        (36, 75, 51, 100),
        (76, 185, 101, 150),
        (186, 304, 151, 200),
        (305, 604, 201, 300),
        (605, 804, 301, 400),
        (805, 1004, 401, 500),
    ),
}
SCORED_POLLUTANTS = tuple(BANDS)

# Molar volume in L/mol at 25 degrees Celsius, and molar mass of each gas in g/mol.
MOLAR_VOLUME = 24.45
MOLAR_MASS = {"o3": 48.00, "co": 28.01, "no2": 46.0055, "so2": 64.066}
BANDED_IN_PPM = ("o3", "co")

# Fallback scores for source-reported levels 1 to 5.
SOURCE_LEVEL_SCORES = (25, 75, 125, 175, 250)

# Inclusive upper score bounds for levels 1 to 5, and category names and colors for levels 1 to 6.
LEVEL_UPPER_BOUNDS = (50, 100, 150, 200, 300)
CATEGORIES = (
    "Good",
    "Moderate",
    "Unhealthy for Sensitive Groups",
    "Unhealthy",
    "Very Unhealthy",
    "Hazardous",
)
COLORS = ("#2e7d32", "#f9a825", "#ef6c00", "#c62828", "#6a1b9a", "#7f1d1d")

# Minimum scores for severities 1 to 4, and level names and messages for severities 0 to 4.
ALERT_THRESHOLDS = (101, 151, 201, 301)
ALERT_LEVELS = (
    "normal",
    "sensitive_groups",
    "unhealthy",
    "very_unhealthy",
    "hazardous",
)
ALERT_TEXTS = (
    "No alert",
    "Sensitive group alert",
    "Health alert",
    "Serious health alert",
    "Emergency hazardous alert",
)


def convert_concentration(pollutant: str) -> str:
    """Convert the pollutant column from ug/m^3 to the unit of its breakpoints."""
    if pollutant not in MOLAR_MASS:
        return pollutant
    ppb = f"{pollutant} * {double_literal(MOLAR_VOLUME)} / {double_literal(MOLAR_MASS[pollutant])}"
    return f"{ppb} / 1000D" if pollutant in BANDED_IN_PPM else ppb


def _in_band(concentration: str, band: Band) -> str:
    return f"({concentration} <= {double_literal(band.high)} AND {concentration} >= {double_literal(band.low)})"


def in_any_band(pollutant: str, concentration: str) -> str:
    """Check whether a converted concentration falls in any of the pollutant's bands."""
    return (
        "("
        + " OR ".join(_in_band(concentration, band) for band in BANDS[pollutant])
        + ")"
    )


def subscore(pollutant: str, concentration: str) -> str:
    """Interpolate the unrounded AQI sub-index of a converted concentration; null below, between or above the bands."""
    when_clauses = []
    for band in BANDS[pollutant]:
        slope = double_literal(
            (band.high_score - band.low_score) / (band.high - band.low)
        )
        interpolated = f"{slope} * ({concentration} - {double_literal(band.low)}) + {band.low_score}D"
        capped = (
            f"least({interpolated}, {MAX_SCORE}D)"
            if band.high_score == MAX_SCORE
            else interpolated
        )
        when_clauses.append(f"WHEN {_in_band(concentration, band)} THEN {capped}")
    return f"CASE {' '.join(when_clauses)} END"


def source_level_score(source_level: str) -> str:
    """Return the fallback score used when only the source-reported level is available; 0 for an unknown level."""
    when_clauses = " ".join(
        f"WHEN {number} THEN {score}D"
        for number, score in enumerate(SOURCE_LEVEL_SCORES, start=1)
    )
    return f"CASE {source_level} {when_clauses} ELSE 0D END"


def clamp(score: str) -> str:
    """Clamp ``score`` to [0, 500], preserving nulls."""
    return f"CASE WHEN {score} < 0 THEN 0D WHEN {score} > {MAX_SCORE} THEN {MAX_SCORE}D ELSE {score} END"


def _case_by_level(score: str, results: Sequence[object]) -> str:
    when_clauses = " ".join(
        f"WHEN {score} <= {bound} THEN {result}"
        for bound, result in zip(LEVEL_UPPER_BOUNDS, results)
    )
    return f"CASE {when_clauses} WHEN {score} IS NOT NULL THEN {results[-1]} END"


def _case_by_severity(score: str, results: Sequence[object]) -> str:
    when_clauses = [
        f"WHEN {score} >= {threshold} THEN {result}"
        for threshold, result in zip(ALERT_THRESHOLDS, results[1:])
    ]
    return f"CASE {' '.join(reversed(when_clauses))} ELSE {results[0]} END"


def _quote_names(names: Sequence[str]) -> list[str]:
    return [string_literals([name]) for name in names]


def level(score: str) -> str:
    """Return the AQI level (1 to 6); null for a null score."""
    return _case_by_level(score, range(1, len(CATEGORIES) + 1))


def category(score: str) -> str:
    """Return the AQI category name for the score."""
    return _case_by_level(score, _quote_names(CATEGORIES))


def color(score: str) -> str:
    """Return the display color for the score's level."""
    return _case_by_level(score, _quote_names(COLORS))


def is_alert(score: str) -> str:
    """Check whether the score reaches the alert threshold of 101. 100.5 is above 'Moderate' but is not an alert."""
    return f"{score} >= {ALERT_THRESHOLDS[0]}"


def alert_severity(score: str) -> str:
    """Return the alert severity (0 to 4); 0 for a null score."""
    return _case_by_severity(score, range(len(ALERT_LEVELS)))


def alert_level(score: str) -> str:
    """Return the name of the score's alert severity."""
    return _case_by_severity(score, _quote_names(ALERT_LEVELS))


def alert_text(score: str) -> str:
    """Return the public-facing message for the score's alert severity."""
    return _case_by_severity(score, _quote_names(ALERT_TEXTS))
