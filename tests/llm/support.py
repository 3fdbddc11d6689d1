"""Small synthetic corpora and reference implementations shared across tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "\t a\x0bb\x0cc\rd ",
    "né\xa0à 東京 😀",
    "\x00\x1f",
    "123 456",
    "A" * 3000,
]
PYTHON_OPERATOR_PATTERN = "EvalPython|InPandas|InArrow|ExistingRDD"


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return create_local_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).coalesce(3)


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(3)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that collide with the operators' internal column names, each with its own name as its value."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("key", "facts", "salt", "count", "odd.name", *extra_columns)
        }
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: Random, n_words: int, syllables: str = "ba ke lo mu ri sa te vo ni du"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
