"""Sets of cities computed from the data and used to filter or flag the rows of other tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hazecast.functions.clock import period_number
from hazecast.operators.frames import summarize
from hazecast.session import (
    broadcast_if_small,
    materialize,
    max_broadcast_rows,
    max_group_rows,
)

MAX_LISTED_CITIES = 1_000


@dataclass(frozen=True)
class CitySet:
    """A set of ``count`` cities. Small sets are collected into ``ids`` for predicate pushdown; larger ones stay in ``table``."""

    count: int = 0
    ids: tuple[int, ...] = ()
    table: DataFrame | None = None

    @classmethod
    def of(cls, cities: DataFrame) -> "CitySet":
        """Eagerly build a set from ``cities``, which must be unique on ``city_id``."""
        cities = cities.select("city_id")
        limit = min(MAX_LISTED_CITIES, max_broadcast_rows(cities.sparkSession))
        collected = cities.orderBy("city_id").head(limit + 1)
        if len(collected) <= limit:
            return cls(len(collected), ids=tuple(row["city_id"] for row in collected))
        materialized = materialize(cities)
        count = materialized.count()
        return cls(count, table=broadcast_if_small(materialized, count))

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose city is in this set."""
        if self.table is None:
            return df.filter(self._is_listed)
        return df.join(self.table, "city_id", "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose city is not in this set."""
        if self.table is None:
            return df.filter(f"NOT ({self._is_listed})")
        return df.join(self.table, "city_id", "left_anti")

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether each row's city is in this set."""
        if self.table is None:
            return df.selectExpr("*", f"{self._is_listed} AS {flag_col}")
        joined = df.join(
            self.table.selectExpr("city_id", f"true AS {flag_col}"), "city_id", "left"
        )
        return joined.selectExpr(*df.columns, f"{flag_col} IS NOT NULL AS {flag_col}")

    @property
    def _is_listed(self) -> str:
        literals = ", ".join(f"{city_id}L" for city_id in self.ids)
        return f"city_id IN ({literals})" if self.ids else "false"


NO_CITIES = CitySet()


def find_skewed_cities(df: DataFrame) -> CitySet:
    """Find cities with too many rows for one task. Reads only ``city_id``; the result is reusable for any subset of ``df``."""
    row_counts = summarize(df, ["city_id"], city_rows="count(*)")
    return CitySet.of(
        row_counts.filter(f"city_rows > {max_group_rows(df.sparkSession)}")
    )


def find_bursty_cities(
    df: DataFrame, period_seconds: int, skewed_cities: CitySet | None = None
) -> CitySet:
    """Find cities with too many rows for one task even within a single period. These are a subset of ``skewed_cities``."""
    skewed_cities = skewed_cities or find_skewed_cities(df)
    if not skewed_cities.count:
        return NO_CITIES
    periods = skewed_cities.inside(df).selectExpr(
        "city_id", f"{period_number('event_time', period_seconds)} AS period_no"
    )
    row_counts = summarize(
        periods, ["city_id", "period_no"], period_rows="count(period_no)"
    )
    return CitySet.of(
        row_counts.filter(f"period_rows > {max_group_rows(df.sparkSession)}")
        .select("city_id")
        .distinct()
    )
