"""Command-line interface with one subcommand per job. Job results are printed as a single line of JSON."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs import (
    alert_feed,
    backfill,
    city_training,
    cold_start,
    exploration,
    forecast,
    hourly,
    model_reports,
    repair,
    training,
)
from hazecast.models.store import MODEL_CLASSES, ModelStore
from hazecast.plans.catalog import all_queries
from hazecast.session import build_session
from hazecast.settings import as_utc
from hazecast.streaming.alerts import PredictionAlerts
from hazecast.streaming.closed_hours import ClosedHours
from hazecast.streaming.features import CurrentFeatures
from hazecast.streaming.ingest import HourlyLastReading, LatestRecord, PayloadIngest
from hazecast.streaming.lags import LagsOnArrival, LateRowRepair
from hazecast.streaming.weather import WeatherMatch

STREAMS = {
    "payloads": PayloadIngest,
    "features": CurrentFeatures,
    "hourly-readings": HourlyLastReading,
    "closed-hours": ClosedHours,
    "latest": LatestRecord,
    "alerts": PredictionAlerts,
    "lags": LagsOnArrival,
    "late-rows": LateRowRepair,
    "weather": WeatherMatch,
}


def _parse_timestamp(text: str) -> datetime:
    return (
        datetime.now(timezone.utc)
        if text == "now"
        else as_utc(datetime.fromisoformat(text))
    )


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_OPTIONS: dict[str, dict[str, Any]] = {
    "--input": {
        "dest": "input_folder",
        "required": True,
        "help": "folder of input tables",
    },
    "--output": {
        "dest": "output_folder",
        "default": None,
        "help": "folder of maintained tables (default: --input)",
    },
    "--features": {
        "dest": "feature_table",
        "required": True,
        "help": "the feature table",
    },
    "--cities": {"dest": "cities_table", "required": True, "help": "the cities table"},
    "--registry": {
        "dest": "registry_table",
        "required": True,
        "help": "the table of model versions",
    },
    "--models": {
        "dest": "model_folder",
        "required": True,
        "help": "folder of fleet-wide models",
    },
    "--reports": {
        "dest": "report_folder",
        "required": True,
        "help": "folder for the reports",
    },
    "--as-of": {
        "type": _parse_timestamp,
        "default": "now",
        "help": "ISO time of the run, in UTC unless it has an offset",
    },
    "--since": {
        "type": _parse_timestamp,
        "help": "ISO time before which fetched responses are skipped (default: none)",
    },
    "--end": {
        "type": _parse_timestamp,
        "default": "now",
        "help": "ISO time at which the window ends",
    },
    "--days": {"type": int, "help": "length of the backfill window (default: 60)"},
    "--horizon": {
        "type": int,
        "help": "hours to forecast, 1 to 72 (default: each city's own)",
    },
    "--approval": {"help": "status to register new models with, such as 'approved'"},
    "--to": {
        "dest": "target",
        "help": "new folder for the result as Parquet (default: show its first rows)",
    },
}


def _run_stream(
    spark: SparkSession, name: str, interval: str | None = None, **options: Any
) -> None:
    STREAMS[name](spark, **options).start(interval).awaitTermination()


def _load_serving_model_metadata(
    spark: SparkSession, model_folder: str, model_version: int | None = None
) -> SimpleNamespace:
    stored_model = ModelStore(spark, model_folder).load(model_version)
    return SimpleNamespace(
        **stored_model.metadata
        | {"version": stored_model.version, "folder": stored_model.folder}
    )


def _run_query(
    spark: SparkSession, name: str, input_folder: str, as_of: datetime
) -> DataFrame:
    query = all_queries()[name]
    if "as_of" in inspect.signature(query).parameters:
        return query(spark, input_folder, as_of=as_of)
    return query(spark, input_folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazecast", description="Air-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., Any], summary: str, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    io_flags = ("--input", "--output")
    table_flags = ("--features", "--cities")
    add_command(
        "hourly",
        hourly.run,
        "ingest current pollution and weather responses",
        *io_flags,
        "--as-of",
        "--since"
    )
    add_command(
        "backfill",
        backfill.run,
        "build hourly features from history responses",
        *io_flags,
        "--end",
        "--days"
    )
    add_command(
        "repair",
        repair.run,
        "rescore a feature table and rebuild its lags",
        *table_flags
    )
    add_command(
        "explore",
        exploration.run,
        "write an exploratory report per city",
        *table_flags,
        "--reports"
    )
    add_command(
        "model-reports",
        model_reports.run,
        "explain each serving model",
        "--registry",
        *io_flags,
        "--reports"
    )

    subparser = add_command(
        "train",
        training.run,
        "train one model for all cities",
        *table_flags,
        "--models",
        "--as-of",
        "--approval"
    )
    subparser.add_argument("--candidates", nargs="+", choices=list(MODEL_CLASSES))
    subparser.add_argument(
        "--leak-free", action="store_true", help="use lags as a forecast sees them"
    )
    subparser.add_argument(
        "--max-weather-missing",
        type=float,
        help="share above which a column is left out (default: 0.5)",
    )

    subparser = add_command(
        "model-info",
        _load_serving_model_metadata,
        "check and describe the fleet-wide model in service",
        "--models",
    )
    subparser.add_argument(
        "--model-version", type=int, help="the version to describe instead"
    )

    add_command(
        "train-cities",
        city_training.run,
        "train a ridge model for every city",
        *io_flags,
        "--as-of",
        "--approval"
    )

    subparser = add_command(
        "forecast",
        forecast.run,
        "forecast every city",
        *io_flags,
        "--as-of",
        "--horizon"
    )
    subparser.add_argument(
        "--models",
        dest="model_folder",
        help="serve a fleet-wide model from here, not the registry",
    )
    subparser.add_argument(
        "--model-version", type=int, help="the version to serve from --models"
    )
    subparser.add_argument(
        "--no-store", dest="store", action="store_false", help="write nothing"
    )

    subparser = add_command(
        "cold-start",
        cold_start.run,
        "backfill, train and forecast",
        *io_flags,
        "--days",
        "--horizon"
    )
    subparser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="ISO time of the run (default: that of a stopped run, else now)",
    )
    subparser.add_argument("--candidates", nargs="+", choices=list(MODEL_CLASSES))
    subparser.add_argument(
        "--ignore-delivered",
        action="store_true",
        help="start empty although features were delivered",
    )

    subparser = add_command(
        "alerts", alert_feed.run, "list each city's alerts", *io_flags, "--to"
    )
    subparser.add_argument(
        "--limit", type=int, help="alerts per city, 1 to 500 (default: 20)"
    )
    subparser.add_argument(
        "--no-forecast",
        dest="forecast",
        action="store_false",
        help="use stored rows only",
    )

    subparser = add_command(
        "stream", _run_stream, "keep a table up to date from landed files"
    )
    subparser.add_argument("name", choices=list(STREAMS))
    subparser.add_argument(
        "--landing",
        dest="landing_folder",
        required=True,
        help="folder with one subfolder per feed",
    )
    subparser.add_argument(
        "--output",
        dest="output_folder",
        required=True,
        help="folder of maintained tables",
    )
    subparser.add_argument(
        "--cities",
        dest="cities_table",
        help="the cities table, for the features and alerts streams",
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--lateness",
        type=_parse_hours,
        help="hours that closed-hours waits for a reading (default: 120)",
    )
    subparser.add_argument(
        "--interval", help="keep running and poll this often, such as '5 minutes'"
    )

    subparser = add_command(
        "query", _run_query, "run a named query", "--input", "--as-of", "--to"
    )
    subparser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def _get_run_metrics(result: Any) -> dict[str, Any]:
    fields = {} if result is None else vars(result)
    return {
        name: value
        for name, value in fields.items()
        if not isinstance(value, DataFrame)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Job metrics are printed as JSON; DataFrame results are shown, or saved with ``--to``."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    output_path = options.pop("target", None)
    result = handler(build_session(), **options)
    if not isinstance(result, DataFrame):
        print(json.dumps({"status": "ok", **_get_run_metrics(result)}))
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show()
