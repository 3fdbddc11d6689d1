"""Tests for keyed tables, append-only tables and versioned document output."""

import json
from pathlib import Path

import pytest

from hazecast.operators.batching import split_into_batches
from hazecast.plans import storage
from hazecast.schemas import KEY_COLUMNS
from hazecast.session import TABLE_BUCKETS_SETTING
from hazecast.sinks.documents import (
    CSV_OPTIONS,
    DocumentFolder,
    csv_writer,
    json_lines_writer,
    markdown_writer,
)
from hazecast.sinks.tables import AppendTable, KeyedTable
from hazecast.sinks.versions import VersionLog
from hazecast.sources.feature_csv import load_feature_csv, read_csv_lines
from hazecast.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    time_at,
    collect_column,
    collect_records,
    run_reference_sql,
    session_setting,
    stopped_before_publishing,
)


def scores(spark, *rows):
    records = [
        (city_id, None if hour is None else time_at(hour), score)
        for city_id, hour, score in rows
    ]
    return spark.createDataFrame(
        records, "city_id bigint, event_time timestamp, aqi_score double"
    )


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "scores"))
    keyed_table.upsert(scores(spark, (1, 0, 10.0), (1, 30, 20.0), (2, 30, 30.0)))
    return keyed_table


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(spark, table):
    folders_before = set(table.live_folders())
    snapshot_df = table.read()
    table.upsert(scores(spark, (1, 30, None), (3, 31, 40.0)))
    assert collect_column(table.read(), "aqi_score", *KEY_COLUMNS) == [10, None, 30, 40]
    assert [
        Path(folder).name for folder in folders_before & set(table.live_folders())
    ] == ["part=2025-04-01"]
    assert collect_column(snapshot_df, "aqi_score", *KEY_COLUMNS) == [10, 20, 30]
    assert collect_column(
        table.read_days([time_at().date(), time_at(999).date()]), "aqi_score"
    ) == [10]


def test_late_row_rewrites_only_one_bucket_of_its_date_partition(spark, tmp_path):
    with session_setting(spark, TABLE_BUCKETS_SETTING, "4"):
        initial_df = scores(
            spark, *((city_id, hour, 1.0) for city_id in range(40) for hour in (0, 30))
        )
        KeyedTable(spark, str(tmp_path)).upsert(initial_df)
    table = KeyedTable(spark, str(tmp_path))
    folders_before = set(table.live_folders())
    late_df = scores(spark, (7, 0, 2.0))
    table.upsert(late_df, within=[time_at().date()])
    assert (len(folders_before), len(folders_before - set(table.live_folders()))) == (
        8,
        1,
    )
    assert table.days() == [time_at().date(), time_at(30).date()]
    assert sorted(collect_column(table.read_days([time_at().date()]), "aqi_score")) == [
        1
    ] * 39 + [2]
    assert collect_column(table.read_keys(late_df), "aqi_score") == [2]


def test_upsert_adds_new_columns_and_sets_missing_columns_to_null(spark, table):
    table.upsert(scores(spark, (1, 0, 5.0)).withColumnRenamed("aqi_score", "co"))
    assert table.read().orderBy(*KEY_COLUMNS).select("aqi_score", "co").collect() == [
        (None, 5),
        (20, None),
        (30, None),
    ]


def test_upsert_fields_preserves_columns_missing_from_batch(spark, table):
    table.upsert_fields(
        scores(spark, (1, 0, 5.0), (0, 0, 6.0)).withColumnRenamed("aqi_score", "co")
    )
    assert table.read().orderBy(*KEY_COLUMNS).select("aqi_score", "co").head(3) == [
        (None, 6),
        (10, 5),
        (20, None),
    ]


def test_upsert_of_empty_batch_is_noop(spark, table):
    table.upsert(scores(spark))
    assert table.version == 1


def test_failed_write_preserves_previous_version(spark, table):
    with stopped_before_publishing("scores"):
        table.upsert(scores(spark, (1, 0, 99.0)))
    assert collect_column(table.read(), "aqi_score", *KEY_COLUMNS) == [10, 20, 30]
    table.upsert(scores(spark, (1, 0, 99.0)))
    assert collect_column(table.read(), "aqi_score", *KEY_COLUMNS) == [99, 20, 30]


def test_null_key_rows_are_quarantined_once_per_batch(spark, table, tmp_path):
    rejected_table = AppendTable(spark, str(tmp_path / "rejected"))
    for batch_name in ("monday", "monday", "tuesday"):
        table.load(
            scores(spark, (1, None, 1.0), (4, 0, 2.0)), rejected_table, batch_name
        )
    assert (table.read().count(), rejected_table.read().count()) == (4, 2)


def test_version_log_rejects_duplicate_version(spark, tmp_path):
    VersionLog(spark, str(tmp_path)).publish(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        VersionLog(spark, str(tmp_path)).publish(1, {"writer": "second"})
    assert VersionLog(spark, str(tmp_path)).latest() == (1, {"writer": "first"})


def test_latest_version_is_found_for_any_log_length(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    for version in range(19):
        assert log.latest_version() == version
        log.publish(version + 1, {})


@pytest.mark.parametrize(
    "query", [storage.air_readings_upsert, storage.prediction_table_upsert]
)
def test_upsert_result_is_independent_of_batch_boundaries(spark, awkward_folder, query):
    assert_same_rows(
        collect_records(query(spark, awkward_folder, batches=5)),
        run_reference_sql(query.__name__, awkward_folder).to_pylist(),
    )


def test_ordered_table_is_independent_of_batch_order(spark, awkward_folder, tmp_path):
    ordered_table = KeyedTable(spark, str(tmp_path), order=["prediction_id"])
    first, second, third = split_into_batches(
        Inputs(spark, awkward_folder)["prediction_log"], "prediction_id", 3
    )
    for batch in (third, first, second, first):
        ordered_table.upsert(batch)
    expected = run_reference_sql("prediction_table_upsert", awkward_folder)
    assert_same_rows(
        collect_records(ordered_table.read().select(expected.column_names)),
        expected.to_pylist(),
    )


def test_document_publish_replaces_previous_version_atomically(spark, tmp_path):
    documents = DocumentFolder(spark, str(tmp_path / "documents"))

    def publish_reports(*city_ids: int) -> None:
        documents.publish(
            reports=markdown_writer(
                spark.createDataFrame(
                    [(city_id, "a\nb") for city_id in city_ids], "id int, report string"
                ),
                "id",
            )
        )

    def read_published_reports() -> dict[str, str]:
        return {
            file.name: file.read_text()
            for file in Path(documents.location("reports")).glob("*/*.md")
        }

    publish_reports(1, 2)
    with stopped_before_publishing("documents"):
        publish_reports(3)
    assert read_published_reports() == {"1.md": "a\nb\n", "2.md": "a\nb\n"}
    publish_reports(3)
    assert list(read_published_reports()) == ["3.md"]


def test_json_and_csv_round_trip_with_explicit_nulls(spark, tmp_path):
    texts = [' padded, "quoted" \\', "", None, "Ünï"]
    df = spark.createDataFrame(
        [(n, time_at(microseconds=n), text) for n, text in enumerate(texts)],
        "n int, time timestamp, text string",
    )
    documents = DocumentFolder(spark, str(tmp_path))
    documents.publish(json=json_lines_writer(df), csv=csv_writer(df))
    lines = [
        line
        for file in Path(documents.location("json")).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert all(list(json.loads(line)) == df.columns for line in lines)
    assert collect_records(
        documents.read_json("json", like=df), "n"
    ) == collect_records(df, "n")
    reader_preserving_empty_strings = spark.read.schema(df.schema).options(
        **CSV_OPTIONS, nullValue="<null>"
    )
    assert collect_records(
        reader_preserving_empty_strings.csv(documents.location("csv")), "n"
    ) == collect_records(df, "n")


def test_csv_load_matches_reference_and_returns_no_rows_for_empty_or_missing_files(
    spark, awkward_folder, tmp_path
):
    lines_pdf = (
        Inputs(spark, awkward_folder)["feature_csv_lines"].orderBy("line_no").toPandas()
    )
    for city_id, text in [
        *lines_pdf.groupby("city_id")["csv_line"].agg("\r\n".join).items(),
        (99, ""),
    ]:
        (tmp_path / f"city_id={city_id}").mkdir()
        (tmp_path / f"city_id={city_id}" / "features.csv").write_bytes(text.encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2k"):
        loaded_records = collect_records(
            load_feature_csv(read_csv_lines(spark, str(tmp_path)))
        )
    assert_same_rows(
        loaded_records,
        run_reference_sql("feature_csv_load", awkward_folder).to_pylist(),
    )
    assert (
        load_feature_csv(read_csv_lines(spark, str(tmp_path / "absent"))).count() == 0
    )
