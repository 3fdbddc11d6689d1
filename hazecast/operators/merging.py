"""Upserts, change tracking and fallback between sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hazecast.operators.frames import union_all


def upsert_columns(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert on ``keys``, overwriting only the columns present in ``incoming``, even where their values are null."""
    update_columns = [name for name in incoming.columns if name not in keys]
    joined = stored.join(
        incoming.selectExpr(*keys, f"struct({', '.join(update_columns)}) AS _new"),
        list(keys),
        "full",
    )
    return joined.selectExpr(
        *(
            (
                f"if(_new IS NULL, {name}, _new.{name}) AS {name}"
                if name in update_columns
                else name
            )
            for name in stored.columns
        ),
        *(
            f"_new.{name} AS {name}"
            for name in update_columns
            if name not in stored.columns
        ),
    )


def with_row_change(
    merged: DataFrame, stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``row_change`` column that labels each merged row as 'inserted', 'updated' or 'kept'."""
    changes = incoming.selectExpr(*keys).join(
        stored.selectExpr(*keys, "'updated' AS _change"), list(keys), "left"
    )
    changes = changes.selectExpr(*keys, "coalesce(_change, 'inserted') AS _change")
    joined = merged.join(changes, list(keys), "left")
    return joined.selectExpr(*merged.columns, "coalesce(_change, 'kept') AS row_change")


def select_first_available_source(
    sources: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Select each city's rows from the first source that has any, and record its name in ``source_column``."""
    selected_dfs, seen_city_dfs = [], []
    for name, df in sources.items():
        new_city_rows = (
            df.join(union_all(seen_city_dfs).distinct(), "city_id", "left_anti")
            if seen_city_dfs
            else df
        )
        selected_dfs.append(
            new_city_rows.selectExpr("*", f"'{name}' AS {source_column}")
        )
        seen_city_dfs.append(df.select("city_id"))
    return union_all(selected_dfs)
