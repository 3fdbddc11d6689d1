"""General-purpose helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from hazecast.functions.numbers import finite_or_null, string_literals


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the original input columns."""
    columns = {name: f"`{name}`" for name in df.columns}
    columns.update(
        {name: f"{expression} AS {name}" for name, expression in expressions.items()}
    )
    return df.selectExpr(*columns.values())


def summarize(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, which map output column names to SQL expressions."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expression} AS {name}") for name, expression in aggregates.items())
    )


def melt(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``value_cols`` into rows, with the column's index in ``column_no`` and its value as a DOUBLE in ``value``.

    Grouping by index is far cheaper than grouping by name; use ``melted_name`` to recover the name afterwards.
    """
    values = ", ".join(f"double({column})" for column in value_cols)
    return df.selectExpr(*id_cols, f"posexplode(array({values})) AS (column_no, value)")


def melted_name(value_cols: Sequence[str]) -> str:
    """Return a SQL expression that maps ``column_no`` back to its name in ``value_cols``."""
    return f"array({string_literals(value_cols)})[column_no]"


def stack_by_name(
    df: DataFrame,
    id_cols: Sequence[str],
    label: str,
    names: Sequence[str],
    **templates: str,
) -> DataFrame:
    """Unpivot each row into one row per name, stored in the ``label`` column. The name replaces ``{0}`` in ``templates``."""

    def build_struct(name: str) -> str:
        values = ", ".join(
            f"{template.format(name)} AS {field}"
            for field, template in templates.items()
        )
        return f"struct('{name}' AS {label}, {values})"

    return df.selectExpr(
        *id_cols, f"inline(array({', '.join(map(build_struct, names))}))"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_missing_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """Add the columns of ``like`` that are missing from ``df`` as typed nulls."""
    existing_cols = set(df.columns)
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in like.schema
        if field.name not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size and no Python worker is needed."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_local_df(spark, [], schema)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every DOUBLE column."""
    double_cols = _double_columns(df)
    return (
        with_columns(df, {name: finite_or_null(name) for name in double_cols})
        if double_cols
        else df
    )


def cast_to_finite_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to DOUBLE. Missing columns and non-numeric or non-finite values become null."""
    existing_cols = set(df.columns)
    return with_columns(
        df,
        {
            name: (
                finite_or_null(f"try_cast({name} AS double)")
                if name in existing_cols
                else "double(NULL)"
            )
            for name in columns
        },
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Add any missing ``schema`` columns and coerce its DOUBLE columns to finite values or null. Extra columns are kept."""
    template_df = create_empty_df(df.sparkSession, schema)
    return add_missing_columns(
        cast_to_finite_doubles(df, _double_columns(template_df)), like=template_df
    )


def _double_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, DoubleType)]
