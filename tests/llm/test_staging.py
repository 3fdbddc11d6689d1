"""Test staged intermediate tables and size-based join strategies."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hazecast.llm.staging import (
    BROADCAST_BYTES_CONF_KEY,
    document_key,
    skew_safe_join,
    stage,
    enrich_from_lookup,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_colliding_columns,
    documents,
    collect_tuples,
)
from tests.support import session_setting


def test_staged_table_uses_checkpoint_dir_and_is_sized_by_bytes_not_rows(spark):
    narrow = stage(spark.range(100), "trial")
    wide = stage(
        spark.range(2).select(
            F.array(F.struct(F.repeat(F.lit("x"), 5000).alias("s"))).alias("a")
        ),
        "trial",
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        Path(urlparse(file).path).is_relative_to(checkpoint_dir)
        for file in narrow.frame.inputFiles()
    )
    with session_setting(spark, BROADCAST_BYTES_CONF_KEY, "9000"):
        assert (narrow.rows, narrow.is_small, wide.rows, wide.is_small) == (
            100,
            True,
            2,
            False,
        )


def test_shuffle_join_distributes_skewed_key_across_partitions(spark, no_broadcasts):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, id, -1) AS word")
    lookup = stage(
        spark.range(-1, 3000).selectExpr("id AS word", "2 * id AS doubled"), "trial"
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = skew_safe_join(
            skewed_df, lookup, "word", spread_by="id", how="left"
        ).withColumn("task", F.spark_partition_id())
        result = joined_df.toPandas()
    assert len(result) == 9000
    assert (result["doubled"].isna() == (result["word"] >= 3000)).all()
    assert result["task"].value_counts().max() < 9000 / 3


@pytest.mark.parametrize(("limit", "most_others"), [(15_000, 0.01), (2000, 0.25)])
def test_prefilter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, limit, most_others
):
    lookup = stage(spark.range(0, 20_000, 10).toDF("key"), "trial")
    with session_setting(spark, BROADCAST_BYTES_CONF_KEY, str(limit)):
        splits = lookup.sift(
            spark.range(20_000).selectExpr("int(id) AS passing"), "passing", among="key"
        )
    candidate_keys, unmatched_keys = (
        [row.passing for row in df.collect()] for df in splits
    )
    assert sorted(candidate_keys + unmatched_keys) == list(range(20_000))
    assert all(key % 10 for key in unmatched_keys)
    assert len(candidate_keys) < 2000 + most_others * 18_000


def test_enrichment_is_consistent_across_broadcast_prefiltered_and_shuffle_joins(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 30),
        (None, None),
        (None, "x"),
        *[(0, "repeated")] * 3,
    ]
    df = with_colliding_columns(documents(spark, rows), "passing", "slot", "bits")
    lookup_df = df.where("doc_id IS NULL OR doc_id % 3 = 0").select(
        document_key().alias("key"), F.lit(7).alias("mark")
    )
    staged_lookup = stage(lookup_df.distinct(), "trial")
    expected = collect_tuples(
        df.withColumn("mark", F.expr("if(doc_id IS NULL OR doc_id % 3 = 0, 7, NULL)"))
    )
    for broadcast_limit, expected_joins in [
        (10**6, [True, False]),
        (500, [True, True]),
        (50, [False, True]),
    ]:
        with session_setting(spark, BROADCAST_BYTES_CONF_KEY, str(broadcast_limit)):
            enriched_df = enrich_from_lookup(
                df, document_key(), staged_lookup, lambda row: {"mark": row["mark"]}
            )
        plan = enriched_df._jdf.queryExecution().executedPlan().toString()
        assert [
            "BroadcastHashJoin" in plan,
            "ShuffledHashJoin" in plan,
        ] == expected_joins
        assert collect_tuples(enriched_df) == expected
