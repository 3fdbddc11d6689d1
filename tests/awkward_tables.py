"""A small, complete set of input tables with more data quality issues than real data.

All rows, including the corrupted response bodies and CSV lines, are synthetic test data. City 1 is a skewed key with
over a third of every table's rows, in bursts; city 9 is missing from the cities table, and city 8 has no rows.
"""

import json
import random
from datetime import datetime
from itertools import count
from pathlib import Path

from hazecast.schemas import FEATURES, LAGS, POLLUTANTS, WEATHER
from tests.support import time_at, write_inputs

NAN, INF = float("nan"), float("inf")
ROWS_BY_CITY = {1: 420, 2: 230, 3: 160, 4: 60, 5: 26, 6: 2, 7: 1, 9: 80, -3: 40}

CITIES = [
    (1, "Busy", 10.0, 20.0, "Europe/Berlin", None, None),
    (2, " Padded ", -5.0, 3.0, "America/St_Johns", 500, None),
    (3, "Ünïcode", 0.0, 3.0, "Asia/Kathmandu", -4, 2),
    (4, "", 1.0, NAN, "asia/kolkata", 0, None),
    (5, None, None, 2.0, "+05:30", 24, None),
    (6, "Short", 1.0, 2.0, None, 1, 77),
    (7, "Single", 1.0, 2.0, "UTC ", 72, None),
    (8, "Empty", 1.0, 2.0, "Australia/Lord_Howe", 12, None),
    (-3, "Negative", 1.0, 2.0, "ROC", 5, None),
]

MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"list":[{"dt":1743000000}]}]',
    "{}",
    "<html>busy</html>",
    '{"list":[]}',
    '{"list":null}',
    '{"list":{"dt":1743000000}}',
    '{"list":"[]"}',
    '{"List":[{"dt":1743000000}]}',
    '{"list":[{"dt":1743000000}',
    '{"list":[{"dt":1743000000}]} x',
    '{"list":[{"dt":1743000000}]}{"dt":1}',
    '{"list":[{"dt":1743000000}]},{"dt":1}',
    '{"list":[{"dt":1743000000}]},null',
    '{"dt":1743000000}]}',
    "{'list':[{'dt':1743000000}]}",
    '{"cod":401,"message":"no"}',
    '{"dt":null,"main":null}',
    '{"main":5}',
    '{"wind":{}}',
    '{"main":""}',
    '{"clouds":[]}',
    '{"dt":"soon","main":{"temp":"3.5"}}',
    '{"DT":1743000000}',
    '{"list":[7,null,"{\\"dt\\":1743000060}",[1],{"dt":1743000120,"main":[],"components":3},{"dt":1743000180.0}]}',
    '{"list":[{"dt":1743000240,"main":{"aqi":2.0},"components":{"pm10":{"a":1},"co":[1],"o3":true,"pm2_5":8.5}},0]}',
    '{"dt":1743000300.0,"main":7,"wind":{"speed":2}}',
]
EDGE_CASE_NUMBERS = [
    None,
    "n/a",
    "",
    " 12.5 ",
    "1e1",
    "+7",
    "-.5",
    "5.",
    "NaN",
    "1e999",
    "1f",
    "0x10",
    "1,5",
    "\t3",
    "３",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "pending",
    1743000000000,
    -5,
    " 1743000000",
    1743000000.5,
    True,
]


class _EdgeCaseTableBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = count(10**15, 7)

    def rarely(self, default, edge_cases: list, probability: float = 0.08):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def number(self, max_value: float, edge_case_rate: float = 0.12):
        return self.rarely(
            round(self.random.uniform(0, max_value), 2),
            [None, NAN, INF, -INF, -9999.0, 9.05, 325.4],
            edge_case_rate,
        )

    def pollutants(self) -> dict:
        values = {
            name: self.number(9000 if name == "co" else 130) for name in POLLUTANTS
        }
        return self.rarely(
            values, [dict.fromkeys(POLLUTANTS), dict.fromkeys(POLLUTANTS, 0.0)]
        )

    def weather(self, city_id: int) -> dict:
        overrides = {
            "clouds": self.rarely(None, [40.0], 0.3),
            "pressure": 1013.1 if city_id == 2 else self.number(1100),
        }
        return (
            {}
            if city_id == 4
            else {name: self.number(40) for name in WEATHER} | overrides
        )

    def times(self, city_id: int) -> list[datetime]:
        """Generate distinct timestamps: on half hours to force distance ties, a microsecond off, and in bursts."""
        n_rows, timestamps = ROWS_BY_CITY[city_id], set()
        if n_rows > 100:
            timestamps = {
                time_at(days=-60),
                time_at(days=-60, microseconds=-1),
                time_at(),
                time_at(microseconds=1),
            }
        while len(timestamps) < n_rows:
            if city_id == 1 and self.random.random() < 0.5:
                timestamps.add(
                    time_at(
                        self.random.choice([-47, -23, -20]),
                        milliseconds=self.random.randrange(150_000),
                    )
                )
            else:
                timestamps.add(
                    time_at(
                        self.random.randint(-2 * n_rows, 2) / 2,
                        microseconds=self.rarely(0, [-1, 1], 0.2),
                    )
                )
        return self.random.sample(sorted(timestamps), n_rows)

    def feed(self, id_column: str, make_values) -> list[dict]:
        rows = []
        for city_id in ROWS_BY_CITY:
            timestamps = self.times(city_id)[:: 1 if id_column == "reading_id" else 3]
            for event_time in [
                *timestamps,
                *timestamps[:9],
                *timestamps[:1] * 30,
                None,
            ]:
                rows.append(
                    {
                        "city_id": city_id,
                        "event_time": event_time,
                        "received_at": time_at(len(rows) % 5),
                        **make_values(city_id),
                    }
                )
        self.random.shuffle(rows)
        rows = [{id_column: next(self.ids), **row} for row in rows]
        return rows + rows[::11] + rows[:1] * 25

    def stored_features(self) -> list[dict]:
        rows = []
        for city_id in ROWS_BY_CITY:
            for event_time in self.times(city_id):
                score = (
                    57.3
                    if city_id == 5
                    else self.rarely(
                        float(self.random.randint(0, 320)),
                        [None, NAN, 100.5, -0.5, 2.5],
                    )
                )
                rows.append(
                    {
                        "city_id": city_id,
                        "event_time": event_time,
                        "ow_aqi": 2,
                        "aqi_score": None if city_id == 6 else score,
                        "aqi_category": self.random.choice(
                            ["Good", "good", "Moderate", "", None, "É", "a|b"]
                        ),
                        "primary_pollutant": self.random.choice(
                            [*POLLUTANTS, "unknown", "PM10", " co", "", None]
                        ),
                        **self.pollutants(),
                        **self.weather(city_id),
                        **dict.fromkeys(LAGS, score),
                        "aqi_change_rate": 0.0,
                    }
                )
        return rows

    def item(self, event_time: datetime, is_weather: bool) -> dict:
        def random_value():
            return self.rarely(round(self.random.uniform(0, 90), 2), EDGE_CASE_NUMBERS)

        item = {
            "dt": self.rarely(
                self.rarely(
                    int(event_time.timestamp()), [str(int(event_time.timestamp()))]
                ),
                EDGE_CASE_TIMESTAMPS,
                0.05,
            )
        }
        if is_weather:
            main = {
                name: random_value()
                for name in ("temp", "feels_like", "pressure", "humidity")
            }
            return item | {
                "main": main,
                "wind": self.rarely(
                    {"speed": random_value(), "deg": random_value()}, [None]
                ),
                "clouds": {"all": random_value()},
            }
        components = {
            name.replace("nitric_oxide", "no"): random_value() for name in POLLUTANTS
        }
        aqi_level = self.rarely(self.random.randint(0, 6), ["3", -1, 2.5, 10**9, None])
        return item | {
            "main": {"aqi": aqi_level},
            "components": self.rarely(components, [{}, None]),
        }

    def responses(self, is_weather: bool) -> list[dict]:
        responses = [
            (city_id, endpoint, payload)
            for city_id, endpoint in enumerate(["current", "forecast", "history"], 5)
            for payload in MALFORMED_PAYLOADS
        ]
        for city_id in ROWS_BY_CITY:
            for event_time in self.times(city_id)[:40] * 2:
                item = self.item(event_time, is_weather)
                responses.append(
                    (
                        city_id,
                        self.rarely("current", ["Current"]),
                        json.dumps(item if is_weather else {"list": [item]}),
                    )
                )
            for endpoint in ("history", "forecast", "history", "forecast"):
                forecast_times = [
                    time_at(self.random.randint(-2, 90))
                    for _ in range(30 if is_weather else 85)
                ]
                items = [
                    self.item(event_time, is_weather)
                    for event_time in (
                        forecast_times
                        if endpoint == "forecast"
                        else self.times(city_id)
                    )
                ]
                responses.append(
                    (
                        city_id,
                        endpoint,
                        json.dumps(
                            {"extra": [{}], "list": items},
                            indent=self.rarely(None, [2], 0.3),
                        ),
                    )
                )
            responses.append((city_id, "forecast", '{"list":[{"dt":"never"}]}'))
        return [
            {
                "response_id": next(self.ids),
                "city_id": city_id,
                "endpoint": endpoint,
                "payload": payload,
                "fetched_at": time_at(-index / 70),
            }
            for index, (city_id, endpoint, payload) in enumerate(responses)
        ]

    def csv_lines(self) -> list[dict]:
        rows = []
        for city_id, n_rows in {2: 90, 4: 20, 8: 70, 11: 30}.items():
            lines = [
                ",".join(
                    [
                        "city",
                        "event_time",
                        "aqi_score",
                        "aqi_category",
                        "primary_pollutant",
                        *POLLUTANTS,
                        *WEATHER,
                    ]
                )
            ]
            for _ in range(n_rows):
                event_time = time_at(-self.random.randint(0, 400)).strftime(
                    self.random.choice(
                        ["%F %T", "%FT%TZ", "%F %T+05:30", "%FT%T-03:00"]
                    )
                )
                fields = [
                    self.random.choice(
                        ['"Upper, ""Old"" Town"', " Ünï\\ ", "", '""', "#1", '"a\\"']
                    ),
                    self.rarely(
                        event_time,
                        [
                            "2025-02-30 00:00:00",
                            "2025-03-01 24:00:00",
                            "2025-03-01",
                            f" {event_time}",
                            "2025-03-01 00:00:60",
                        ],
                    ),
                    str(self.random.randint(0, 200)),
                    self.random.choice(["Good", " ", "", "NULL"]),
                    "pm10",
                    *(
                        self.rarely(
                            str(self.number(90)),
                            ["high", "", " 4 ", '"3.5"', "1e2", "1d"],
                        )
                        for _ in range(15)
                    ),
                ]
                lines.append(
                    ",".join(
                        self.rarely(
                            fields, [fields[:-1], [*fields, ""], [], fields[:7]]
                        )
                    )
                )
            rows += [
                {"city_id": city_id, "line_no": line_no, "csv_line": line}
                for line_no, line in enumerate(lines, 1)
            ]
        return rows

    def predictions(self) -> list[dict]:
        rows = []
        for city_id, n_runs in {1: 9, 2: 2, 3: 1, 4: 1, 6: 1, 9: 1}.items():
            for run in self.random.sample(range(n_runs), n_runs):
                for horizon in range(1, 50):
                    score = self.rarely(
                        self.random.uniform(-20, 560),
                        [None, NAN, INF, 100.5, 101.0, 300.5],
                        0.3,
                    )
                    rows.append(
                        {
                            "prediction_id": next(self.ids),
                            "city_id": city_id,
                            "created_at": time_at(-40 * run - 47, microseconds=7),
                            "event_time": time_at(
                                self.rarely(horizon, [1]) - 40 * run - 60
                            ),
                            "forecast_horizon": horizon,
                            "predicted_aqi_score": {4: 20.0, 6: NAN}.get(
                                city_id, score
                            ),
                            "primary_pollutant": self.random.choice(
                                ["pm2_5", "", None]
                            ),
                        }
                    )
        return rows

    def model_versions(self) -> list[dict]:
        invalid_overrides = [
            {"model_type": None},
            {"model_type": "SKLEARN"},
            {"feature_columns": None},
            {"feature_columns": []},
            {"feature_columns": ["co", None]},
            {"feature_columns": ["temp", "É", "CO", "temp"]},
            {"weights": None},
            {"weights": [None]},
            {"weights": [INF]},
            {"weights": []},
            {"intercept": NAN},
            {"intercept": None},
        ]
        stage_tags = [
            None,
            {"tag_name": "stage", "tag_value": None},
            {"tag_name": "stage", "tag_value": "PROD"},
        ]
        entries = [
            (1, {"version_text": "10"}),
            (1, {"version_text": "4", "approval": "Approved", "top_features": None}),
            (2, {"version_text": "3", "model_tags": stage_tags, "top_features": []}),
            (
                2,
                {"version_text": "5", "approval": " prod"},
            ),
            (3, {"version_text": "002"}),
            (3, {"version_text": "2"}),
            (
                3,
                {"version_text": "9", "approval": "production"},
            ),
            (4, {"version_text": "v1"}),
            (4, {"version_text": None}),
            (4, {"version_text": "1234567890"}),
            (5, {"top_features": None}),
            (6, {}),
            (8, {"top_features": None}),
            (9, {}),
            (-3, {}),
            (7, {}),
            *((7, overrides) for overrides in invalid_overrides),
        ]
        return [
            {
                "entry_id": next(self.ids),
                "city_id": city_id,
                **self.model(),
                **overrides,
            }
            for city_id, overrides in entries
        ]

    def model(self) -> dict:
        features = [*self.random.sample(FEATURES, 22), "aqi_lag_1h"]
        candidate_names = [
            "baseline_persistence",
            "baseline_train_mean",
            "Baseline_x",
            "baselineX",
            "ridge",
            "random_forest",
            None,
        ]
        metrics = [
            {
                "candidate": name,
                "rmse": self.random.choice([1.0, 1.0, 2.0, NAN, None]),
                "mae": INF,
            }
            for name in candidate_names
        ]
        return {
            "version_text": "1",
            "model_type": "sklearn",
            "training_rows": 50,
            "test_rows": 10,
            "feature_columns": features,
            "weights": [
                self.random.uniform(0, 0.3 if name in LAGS else 0.01)
                for name in features
            ],
            "intercept": 31.0,
            "candidate_metrics": self.rarely([None, *metrics], [None, []], 0.2),
            "weather_missing": [
                None,
                *(
                    {
                        "feature": self.random.choice([*WEATHER, None]),
                        "fraction": self.number(1),
                    }
                    for _ in WEATHER
                ),
            ],
            "top_features": [
                None,
                *(
                    {"feature": self.rarely(name, [None]), "importance": self.number(3)}
                    for name in features[:10]
                ),
            ],
            "trained_at": self.rarely(time_at(-30), [None], 0.3),
        }


def write(folder: Path, seed: int = 7) -> str:
    builder = _EdgeCaseTableBuilder(seed)
    city_columns = (
        "city_id",
        "city",
        "lat",
        "lon",
        "tz_name",
        "forecast_hours",
        "pinned_version",
    )
    predictions = builder.predictions()
    return write_inputs(
        folder,
        cities=[dict(zip(city_columns, city)) for city in CITIES],
        air_readings=builder.feed(
            "reading_id",
            lambda _: {
                "ow_aqi": builder.rarely(3, [None, 0, 1, 5, 6], 0.5),
                **builder.pollutants(),
            },
        ),
        weather_readings=builder.feed("weather_id", builder.weather),
        pollution_responses=builder.responses(is_weather=False),
        weather_responses=builder.responses(is_weather=True),
        stored_features=builder.stored_features(),
        feature_csv_lines=builder.csv_lines(),
        prediction_log=predictions,
        stored_alerts=[
            {**row, "alert_id": next(builder.ids), "alert_level": "odd"}
            for row in predictions
            if row["city_id"] in (2, 9)
        ],
        latest_records=[
            {
                "city_id": city_id,
                "event_time": time_at(5),
                "updated_at": time_at(-1),
                **builder.pollutants(),
                **builder.weather(city_id),
            }
            for city_id in (1, 8, 12)
        ],
        model_versions=builder.model_versions(),
    )
