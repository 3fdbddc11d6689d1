"""Test the named corpus queries and the pipeline on the provided input tables."""

import re
from collections import Counter

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from hazecast.llm import queries, sql
from hazecast.llm.__main__ import main
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_colliding_columns,
    documents,
    words_of,
)
from tests.support import assert_same_rows, collect_records

PII_PATTERN = (
    r"\S+@\S+\.com|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d{3}\) 555-\d{4}|[0-9a-fA-F]{40}"
)


@pytest.fixture(scope="module")
def given(medium_folder) -> pd.DataFrame:
    """Load the input documents, with ``leaks`` flagging those whose normalized text contains a benchmark item."""
    docs = (
        pd.read_parquet(f"{medium_folder}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )
    benchmark_items = [
        plain(text)
        for text in pd.read_parquet(f"{medium_folder}/benchmark.parquet")["text"]
    ]
    return docs.assign(
        leaks=[
            any(item in text for item in benchmark_items)
            for text in map(plain, docs["text"])
        ]
    )


def plain(text: str) -> str:
    return " ".join(re.findall(r"\w+", text.lower()))


def collect_by_doc_id(query, spark, folder: str) -> pd.DataFrame:
    return query(spark, folder).toPandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, sql.ARCHIVED_PAGES),
        (queries.url_verdicts, sql.URL_VERDICTS),
    ],
    ids=["archives", "urls"],
)
def test_page_queries_match_reference_sql(spark, medium_folder, query, statement):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{medium_folder}/pages.parquet'")
        expected = connection.sql(statement).to_arrow_table().to_pylist()
    assert_same_rows(collect_records(query(spark, medium_folder)), expected)


def test_line_dedup_removes_duplicates_and_retains_most_distinct_lines(
    spark, medium_folder, given
):
    texts = collect_by_doc_id(queries.deduplicated_lines, spark, medium_folder)["text"]
    line_counts = Counter(
        line for text in texts for line in text.split("\n") if line.strip()
    )
    assert max(line_counts.values()) == 1
    assert len(line_counts) > 0.95 * len(
        {line for text in given["text"] for line in text.split("\n")}
    )


def test_token_stream_offsets_are_contiguous(spark, medium_folder, given):
    result = collect_by_doc_id(queries.token_stream_index, spark, medium_folder)
    assert result.index.equals(given.index)
    assert (result["start"] == result["n_tokens"].cumsum() - result["n_tokens"]).all()


def test_repetition_rules_retain_long_high_quality_documents(spark, medium_folder):
    labels = pd.read_parquet(f"{medium_folder}/labels.parquet").set_index("doc_id")
    result = (
        collect_by_doc_id(queries.repetition_verdicts, spark, medium_folder)
        .join(labels)
        .query("n_words >= 50")
    )
    retention_rates = result.groupby("quality")["kept"].mean()
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.8


def test_contamination_flags_match_benchmark_leaks(spark, medium_folder, given):
    assert given["leaks"].any()
    assert (
        collect_by_doc_id(queries.benchmark_contamination, spark, medium_folder)[
            "contaminated"
        ]
        == given["leaks"]
    ).all()


def test_replaces_all_pii_and_leaves_other_texts_unchanged(spark, medium_folder, given):
    result = collect_by_doc_id(queries.pseudonymised_texts, spark, medium_folder)
    pii_matches = given["text"].str.findall(PII_PATTERN)
    assert (result["n_replaced"] == pii_matches.map(len)).all()
    assert ((result["text"] == given["text"]) == (result["n_replaced"] == 0)).all()
    assert not any(
        match in text
        for doc_matches, text in zip(pii_matches, result["text"])
        for match in doc_matches
    )


def test_source_weights_cycle_5_2_1_in_code_point_order(spark, medium_folder, given):
    result = collect_by_doc_id(queries.source_mix, spark, medium_folder)
    assert (result["size"] == given["text"].map(words_of).map(len)).all()
    targets = result.groupby("source")["target"].first()
    assert targets.sum() == pytest.approx(result["size"].sum())
    assert (targets / targets.iloc[2]).tolist() == pytest.approx(([5, 2, 1] * 7)[:20])


def test_exact_duplicates_share_component_id(spark, medium_folder, given):
    result = collect_by_doc_id(queries.near_duplicate_groups, spark, medium_folder)
    assert result.groupby(given["text"])["component_id"].nunique().max() == 1
    assert (result["component_id"] <= result.index).all()


def test_predicts_language_of_held_out_documents(spark, medium_folder, given):
    result = collect_by_doc_id(queries.language_predictions, spark, medium_folder)
    assert result["held_out"].mean() == pytest.approx(0.25, abs=0.03)
    assert (result["lang_pred"] == given["lang"])[result["held_out"]].mean() > 0.99


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, medium_folder, given, monkeypatch
):
    stage_inputs = []

    def capture_input(stage_fn):
        return lambda spark, docs, folder: stage_inputs.append(
            docs.toPandas()
        ) or stage_fn(spark, docs, folder)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )
    tokens = corpus_pipeline.run(spark, medium_folder).toPandas()
    raw, identified, deduplicated, decontaminated, mixed = stage_inputs
    assert all(list(df.columns) == list(raw.columns) for df in stage_inputs)
    assert len(identified) > 0.99 * len(raw)
    assert (
        deduplicated["text"].is_unique
        and len(deduplicated) > 0.95 * identified["text"].nunique()
    )
    assert set(decontaminated["doc_id"]) == set(deduplicated["doc_id"]) - set(
        given.index[given["leaks"]]
    )
    assert (
        set(mixed["doc_id"]) < set(decontaminated["doc_id"])
        and mixed["doc_id"].value_counts().max() > 1
    )
    assert tokens.sort_values("start")["doc_id"].tolist() == sorted(mixed["doc_id"])


@pytest.mark.parametrize("size", [0, 14])
def test_pipeline_handles_edge_case_rows_colliding_columns_and_empty_input(
    spark, tmp_path, size
):
    rows = [(doc_id, text, "xa", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "a text without an id", None, None),
        *[(20, "a repeated row", "xa", None)] * 2,
    ]
    rows += [(21, "what is asked in the test", "xa", "web")]
    docs_df = with_colliding_columns(
        documents(spark, rows[:size], "lang string, source string"),
        "item",
        "score",
        "clean",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = documents(
        spark, [(1, "asked in the test"), (None, None)]
    ).withColumnRenamed("doc_id", "item_id")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    result = collect_records(corpus_pipeline.run(spark, str(tmp_path)), "start")
    assert [row["doc_id"] for row in result] == [4, 5, 6, 9, 20, None][:size]


def test_cli_writes_query_output(spark, small_folder, tmp_path):
    main(
        ["repetition_verdicts", "--input", small_folder, "--to", f"{tmp_path}/verdicts"]
    )
    assert len(pd.read_parquet(f"{tmp_path}/verdicts")) == len(
        pd.read_parquet(f"{small_folder}/documents.parquet")
    )
