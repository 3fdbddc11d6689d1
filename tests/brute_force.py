"""In-memory reference implementation of the training logic, using pandas and NumPy."""

import numpy as np
import pandas as pd

from hazecast.schemas import (
    CALENDAR,
    FEATURES,
    KEY_COLUMNS,
    LAGS,
    MEASUREMENTS,
    WEATHER,
)
from tests.support import run_reference_sql


def feature_table(folder: str) -> pd.DataFrame:
    """Return the stored features with recomputed calendar and lag columns, sorted by time and city."""
    stored_df = pd.read_parquet(f"{folder}/stored_features.parquet")[
        [*KEY_COLUMNS, *MEASUREMENTS]
    ]
    calendar_df = run_reference_sql("local_calendar_features", folder).to_pandas()[
        [*KEY_COLUMNS, *CALENDAR]
    ]
    lags_df = run_reference_sql("lag_rolling_features", folder).to_pandas()
    features_df = (
        stored_df.replace([np.inf, -np.inf], np.nan)
        .merge(calendar_df, on=list(KEY_COLUMNS))
        .merge(lags_df, on=list(KEY_COLUMNS))
    )
    return features_df.assign(forecast_horizon=0).sort_values(
        ["event_time", "city_id"], ignore_index=True
    )


def get_initial_history(scores) -> list[float]:
    return [score for score in list(scores)[-48:] if np.isfinite(score)][-24:] or [
        100.0
    ]


def compute_next_lags(series: list[float]) -> list[float]:
    return [
        series[-1],
        np.mean(series[-3:]),
        np.mean(series[-24:]),
        series[-1] - series[-2] if len(series) > 1 else 0,
    ]


def with_serving_lags(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for _, city_df in df.groupby("city_id"):
        scores = city_df["aqi_score"].tolist()
        df.loc[city_df.index, list(LAGS)] = [
            compute_next_lags(get_initial_history(scores[:i]))
            for i in range(len(city_df))
        ]
    return df


def split(
    df: pd.DataFrame, train_medians: bool = False
) -> tuple[pd.DataFrame, pd.DataFrame, list[str]]:
    """Return the median-imputed train and test sets and the selected feature names."""
    features = [
        name
        for name in FEATURES
        if name not in WEATHER or df[name].isna().mean() <= 0.5
    ]
    labelled_df = df.dropna(subset="aqi_score")
    split_index = int(len(labelled_df) * 0.8)
    medians = (labelled_df.iloc[:split_index] if train_medians else labelled_df)[
        list(FEATURES)
    ].median()
    imputed_df = labelled_df.fillna(medians.fillna(0))
    return imputed_df.iloc[:split_index], imputed_df.iloc[split_index:], features


class ExactRidge:
    """Ridge regression solved as an augmented least-squares problem with one extra row per weight."""

    def __init__(self, train_df: pd.DataFrame, features: list[str]):
        self.features = features
        self.mean = train_df[features].mean()
        self.std = (
            train_df[features].std(ddof=0).where(train_df[features].nunique() > 1, 0.0)
        )
        self.intercept = train_df["aqi_score"].mean()
        design_matrix = np.vstack([self._standardized(train_df), np.eye(len(features))])
        self.weights = np.linalg.lstsq(
            design_matrix,
            np.r_[train_df["aqi_score"] - self.intercept, np.zeros(len(features))],
        )[0]

    def _standardized(self, df: pd.DataFrame) -> np.ndarray:
        return ((df[self.features] - self.mean) / self.std.replace(0, np.inf)).to_numpy(
            float
        )

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return self.intercept + self._standardized(df) @ self.weights


def compute_metrics(predicted, observed) -> dict[str, float]:
    errors = np.asarray(predicted) - np.asarray(observed)
    observed = np.asarray(observed)
    rmse = float(np.sqrt(np.mean(errors**2)))
    if len(set(observed)) == 1:
        r2 = float(len(observed) > 1 and rmse < 1e-9)
    else:
        r2 = float(1 - np.sum(errors**2) / np.sum((observed - observed.mean()) ** 2))
    return {"rmse": rmse, "mae": float(np.abs(errors).mean()), "r2": r2}


def forecast_recursively(
    predict, inputs_df: pd.DataFrame, history_df: pd.DataFrame
) -> list[float]:
    """Forecast one row at a time and return the predictions ordered by city and horizon."""
    predictions = []
    for city_id, future_df in inputs_df.sort_values(
        ["city_id", "forecast_horizon"]
    ).groupby("city_id"):
        series = get_initial_history(
            history_df[history_df["city_id"] == city_id].sort_values("event_time")[
                "aqi_score"
            ]
        )
        exogenous_df = (
            future_df[[name for name in FEATURES if name not in LAGS]]
            .astype(float)
            .fillna(0)
        )
        for step in range(len(exogenous_df)):
            step_df = exogenous_df.iloc[[step]].assign(
                **dict(zip(LAGS, compute_next_lags(series)))
            )
            series.append(float(np.clip(predict(step_df)[0], 0, 500)))
            predictions.append(series[-1])
    return predictions
