"""Test per-source targets, optimality of the balanced sampling rates, and rounding of rates to copy counts."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazecast.llm.mixing import MixConfig, compute_capped_targets, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_colliding_columns,
    documents,
    collect_tuples,
    words_of,
)

RANDOM = Random(9)
LENGTHS = {
    "books": (30, 400),
    "forum": (1, 150),
    "web": (1, 300),
    None: (5, 200),
    "tiny": (10, 20),
}
SOURCES = (
    ["books"] * 300 + ["forum"] * 500 + ["web"] * 2000 + [None] * 200 + ["tiny"] * 3
)
ROWS = [
    (
        doc_id,
        "w " * RANDOM.randint(*LENGTHS[source]),
        source,
        RANDOM.random() < (0.6 if source == "books" else 0.3),
    )
    for doc_id, source in enumerate(SOURCES)
]
WEIGHTS = {"books": 5, "forum": 2, "web": 3, None: 1, "tiny": 1}


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, ROWS, "source string, formal boolean")


@pytest.fixture(scope="module")
def recipe() -> MixConfig:
    return MixConfig(WEIGHTS, covariates=lambda size: [F.log1p(size), F.col("formal")])


@pytest.fixture(scope="module")
def plan(corpus, recipe) -> pd.DataFrame:
    return (
        plan_mix(corpus, recipe)
        .orderBy("doc_id")
        .toPandas()
        .assign(formal=[row[3] for row in ROWS])
    )


@pytest.mark.parametrize(
    ("sizes", "weights", "targets"),
    [
        ([50, 50], [3, 1], [75, 25]),
        ([1, 10, 89], [5, 2, 1], [3, 30, 67]),
        ([0, 100], [5, 2], [0, 100]),
        ([10, 90], [1, 0], [30, 0]),
        ([0, 0], [5, 2], [0, 0]),
    ],
)
def test_redistributes_shortfall_from_capped_sources(sizes, weights, targets):
    assert compute_capped_targets(
        np.array(sizes), np.array(weights, float), sum(sizes), 3
    ) == pytest.approx(targets)


def test_rates_satisfy_constraints_and_follow_exponential_tilt(plan):
    expected_words = plan["rate"] * plan["size"]
    for _, source_plan in plan.assign(words=expected_words).groupby(
        "source", dropna=False
    ):
        assert source_plan["words"].sum() == pytest.approx(
            source_plan["target"].iloc[0], rel=1e-5
        )
    covariates = np.column_stack([np.log1p(plan["size"]), plan["formal"]])
    original_means, tilted_means = (
        np.average(covariates, axis=0, weights=words)
        for words in (plan["size"], expected_words)
    )
    untilted_means = np.average(
        covariates, axis=0, weights=plan["size"] * plan["target"] / plan["source_size"]
    )
    assert (
        np.abs(tilted_means - original_means).max()
        < np.abs(untilted_means - original_means).max() / 100
    )

    # Feasible rates of this log-linear form minimize relative entropy (KL divergence).
    below_cap = plan["rate"] < 3
    design_matrix = np.column_stack(
        [pd.get_dummies(plan["source"], dummy_na=True), covariates]
    )[below_cap].astype(float)
    log_rates = np.log(plan["rate"][below_cap])
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_rates)[0],
        log_rates,
        atol=1e-6,
    )
    assert 3 < (~below_cap).sum() < 500


def test_rounding_is_unbiased_and_within_one_short_document_of_target(plan):
    assert ((plan["copies"] - plan["rate"]).abs() < 1).all() and plan[
        "copies"
    ].max() == 3
    assert (plan["taken"] == plan["copies"] * plan["size"]).all()
    for _, source_plan in plan.groupby("source", dropna=False):
        assert abs(
            source_plan["taken"].sum() - source_plan["target"].iloc[0]
        ) <= source_plan["size"].quantile(0.05)
    fraction = plan["rate"] % 1
    rounded_up = plan["copies"] > plan["rate"]
    for mask in (fraction < 0.5, fraction >= 0.5):
        assert rounded_up[mask].mean() == pytest.approx(fraction[mask].mean(), abs=0.04)


def test_mix_matches_planned_copies_regardless_of_partitioning(
    corpus, recipe, plan, no_broadcasts
):
    df = with_colliding_columns(corpus.repartition(5), "item", "size", "group")
    mixed_df = mix_sources(df, recipe)
    assert mixed_df.columns == df.columns
    assert Counter(collect_tuples(mixed_df, "doc_id", "item")) == {
        (n, "item"): c for n, c in enumerate(plan["copies"]) if c
    }


def test_handles_edge_case_rows_and_infeasible_length_constraints(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a b c", "")
    ] * 2
    rows += [
        (20, "w " * 200_000, "long"),
        (21, "w " * 70_000, "medium"),
        (22, None, "silent"),
    ]
    result = plan_mix(
        documents(spark, rows, "source string"),
        MixConfig(lambda names: [1] * len(names)),
    ).toPandas()
    assert sorted(result["size"]) == sorted(len(words_of(text)) for _, text, _ in rows)
    copies_by_source = result.groupby("source")["copies"].agg(set).to_dict()
    assert copies_by_source == {
        "": {3},
        "odd": {3},
        "long": {1},
        "medium": {2},
        "silent": {0},
    }


def test_rate_is_uniform_per_source_without_covariates(corpus):
    result = plan_mix(
        corpus, MixConfig({"web": 1}, scale=0.25, covariates=lambda size: [])
    ).toPandas()
    np.testing.assert_allclose(
        result["rate"], result["target"] / result["source_size"], atol=1e-7
    )
    assert result["taken"].sum() == pytest.approx(result["size"].sum() / 4, abs=150)


def test_handles_empty_input_and_rejects_invalid_configs(spark, corpus):
    assert (
        mix_sources(documents(spark, [], "source string"), MixConfig(WEIGHTS)).collect()
        == []
    )
    with pytest.raises(ValueError, match="more than 2 sources"):
        plan_mix(corpus, MixConfig(WEIGHTS, max_sources=2))
    with pytest.raises(ValueError, match="not negative"):
        plan_mix(corpus, MixConfig({"web": -1}))
