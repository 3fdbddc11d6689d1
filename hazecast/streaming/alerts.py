"""Streaming job that raises alerts from incoming predictions."""

from pyspark.sql import DataFrame

from hazecast.functions import scale
from hazecast.streaming.base import AppendingStreamJob

_SCORE = "predicted_aqi_score"


class PredictionAlerts(AppendingStreamJob):
    """Emits an alert for each hour predicted to be unhealthy. Alerts from overlapping runs are not deduplicated."""

    table_name = "raised_alerts"

    def rows(self) -> DataFrame:
        alerts_df = self.feed("prediction_log").filter(scale.is_alert(_SCORE))
        return alerts_df.join(
            self.cities().select("city_id", "city"), "city_id", "left"
        ).selectExpr(
            "prediction_id",
            "city_id",
            "city",
            "event_time",
            "created_at",
            f"{scale.clamp(_SCORE)} AS {_SCORE}",
            f"{scale.alert_level(_SCORE)} AS alert_level",
        )
