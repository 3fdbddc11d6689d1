"""AQI scores for readings and labels for predictions."""

from pyspark.sql import DataFrame

from hazecast.functions import scale
from hazecast.operators.frames import with_columns

SUBSCORES = tuple(f"{pollutant}_score" for pollutant in scale.SCORED_POLLUTANTS)


def with_subscores(readings: DataFrame) -> DataFrame:
    """Add the unrounded score of each of the six scored pollutants, such as ``pm2_5_score``.

    Null concentrations are replaced with a sentinel below every band. This avoids a null check in each of the 38 bands
    and keeps the generated code small enough for the JVM to compile.
    """
    concentrations = {
        f"_{name}": f"coalesce({scale.convert_concentration(name)}, -1D)"
        for name in scale.SCORED_POLLUTANTS
    }
    scores = {
        f"{name}_score": scale.subscore(name, f"_{name}")
        for name in scale.SCORED_POLLUTANTS
    }
    return with_columns(with_columns(readings, concentrations), scores).drop(
        *concentrations
    )


def with_scores(
    readings: DataFrame, fallback: str = scale.source_level_score("ow_aqi")
) -> DataFrame:
    """Set ``aqi_score``, ``aqi_category`` and ``primary_pollutant`` from the pollutant with the highest subscore.

    The score is rounded half to even. ``fallback`` is the SQL expression used when no pollutant can be scored.
    """
    with_max_subscore = with_columns(
        with_subscores(readings), {"_worst": f"greatest({', '.join(SUBSCORES)})"}
    )
    when_clauses = " ".join(
        f"WHEN {name}_score THEN '{name}'" for name in scale.SCORED_POLLUTANTS
    )
    with_primary = with_max_subscore.selectExpr(
        *readings.columns,
        f"coalesce(rint(_worst), {fallback}) AS _score",
        f"CASE _worst {when_clauses} ELSE 'unknown' END AS _primary",
    )
    scored = with_columns(
        with_primary,
        {
            "aqi_score": "_score",
            "aqi_category": scale.category("_score"),
            "primary_pollutant": "_primary",
        },
    )
    return scored.drop("_score", "_primary")


def with_prediction_labels(predictions: DataFrame) -> DataFrame:
    """Clamp ``predicted_aqi_score`` to the AQI scale and add its level, category, color and alert columns."""
    score = "predicted_aqi_score"
    return with_columns(
        with_columns(predictions, {score: scale.clamp(score)}),
        {
            "predicted_aqi_level": scale.level(score),
            "aqi_category": scale.category(score),
            "color": scale.color(score),
            "alert_severity": scale.alert_severity(score),
            "alert_level": scale.alert_level(score),
            "alert_text": scale.alert_text(score),
        },
    )
