"""Test FTRL against the published update rule, and the language model's accuracy on held-out texts."""

import math
from random import Random

import numpy as np
import pytest

from hazecast.llm.ftrl import Ftrl, SparseRows, fit_temperature, log_softmax
from hazecast.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import (
    with_colliding_columns,
    documents,
    random_text,
    collect_tuples,
)
from tests.support import session_setting

# Synthetic languages. The first two use the same set of letters.
SYLLABLES = {
    "xa": "ba ke lo mu ri sa",
    "xb": "ab ek lo um ir sa",
    "xc": "да не ло му",
    "xd": "山 川 日 月",
}


def make_labelled_rows(seed: int, sizes: tuple[int, ...]) -> list[tuple]:
    rng = Random(seed)
    languages = [
        language for language, size in zip(SYLLABLES, sizes) for _ in range(size)
    ]
    return [
        (n, random_text(rng, rng.randint(5, 60), SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    edge_case_rows = [
        (None, None, "xe"),
        (1, "unlabelled", None),
        (2, "", "xa"),
        *[(3, "ba ke", "xa")] * 900,
    ]
    return documents(
        spark,
        make_labelled_rows(13, (1500, 300, 100, 20)) + edge_case_rows,
        "lang string",
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_examples=1200)


def test_ftrl_matches_published_per_coordinate_update_rule():
    rng = np.random.default_rng(14)
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.3, l2=0.2)
    state = np.zeros((2, 3, 6))
    z = np.zeros((3, 6))
    n = np.zeros((3, 6))

    def weight(index: tuple[int, int]) -> float:
        shrunk_z = z[index] - math.copysign(0.3, z[index])
        return (
            0.0
            if abs(z[index]) <= 0.3
            else -shrunk_z / ((1.0 + math.sqrt(n[index])) / 0.5 + 0.2)
        )

    for _ in range(40):
        features, values, label = (
            rng.choice(6, 3, replace=False),
            rng.random(3),
            rng.integers(3),
        )
        learner.update(
            state, SparseRows(np.array([0, 3]), features, values), np.array([label])
        )
        exp_logits = [
            math.exp(sum(weight((k, i)) * x for i, x in zip(features, values)))
            for k in range(3)
        ]
        for k in range(3):
            for i, x in zip(features, values):
                gradient = (exp_logits[k] / sum(exp_logits) - (k == label)) * x
                z[k, i] += gradient - (
                    math.sqrt(n[k, i] + gradient**2) - math.sqrt(n[k, i])
                ) / 0.5 * weight((k, i))
                n[k, i] += gradient**2
    np.testing.assert_allclose(
        learner.weights(state).ravel(), [weight(index) for index in np.ndindex(3, 6)]
    )
    assert 0 < np.count_nonzero(learner.weights(state)) < 18


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(15)
    logits = rng.normal(0, 6, (3000, 3))
    labels = np.array(
        [rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits / 4))]
    )
    assert fit_temperature(logits, labels) == pytest.approx(4, rel=0.1)


def test_identifies_held_out_texts_including_rare_languages(spark, model):
    predictions = identify_languages(
        documents(spark, make_labelled_rows(16, (100,) * 4), "lang string"), model
    ).toPandas()
    is_correct = predictions["lang"] == predictions["lang_pred"]
    assert model.languages == tuple(SYLLABLES)
    assert is_correct.groupby(predictions["lang"]).mean().min() >= 0.98
    assert predictions["score"].mean() == pytest.approx(is_correct.mean(), abs=0.03)


def test_model_is_independent_of_partitioning(spark, training, model):
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        refit_model = fit_language_model(
            with_colliding_columns(training.repartition(7), "label", "rank"),
            max_examples=1200,
        )
    np.testing.assert_allclose(refit_model.weights, model.weights, atol=1e-5)
    assert refit_model.temperature == model.temperature


def test_document_frequencies_include_unsampled_rows(training, model):
    small_sample_model = fit_language_model(training, max_examples=20, epochs=1)
    np.testing.assert_array_equal(
        small_sample_model.vectorizer.idf, model.vectorizer.idf
    )


def test_handles_edge_case_texts_and_colliding_columns(spark, model):
    rng = Random(17)
    mostly_xc_text = (
        f"{random_text(rng, 300, 'ba ke')} {random_text(rng, 100_000, SYLLABLES['xc'])}"
    )
    texts = [
        None,
        "",
        " 12 !? 😀 \u0301",
        "ქართული ენა",
        mostly_xc_text,
        "ABEK UMIR EKAB",
    ]
    df = with_colliding_columns(
        documents(spark, [*enumerate(texts), (5, texts[5])]), "score", "lang_pred"
    )
    predictions = collect_tuples(
        identify_languages(df, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3][1] in SYLLABLES and predictions[3][2] == pytest.approx(
        0.25, abs=0.05
    )
    assert [row[1] for row in predictions[4:]] == ["xc", "xb", "xb"]
    assert collect_tuples(drop_unidentified(df, model), "doc_id", "score") == [
        (4, "score"),
        (5, "score"),
        (5, "score"),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "only one", "xa")], ("xa", 1.0))]
)
def test_trains_on_empty_or_single_row_input(spark, rows, expected):
    model = fit_language_model(documents(spark, rows, "lang string"), epochs=1)
    assert collect_tuples(
        identify_languages(documents(spark, [(1, "text")]), model), "lang_pred", "score"
    ) == [expected]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_too_many_languages(training):
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_language_model(training, max_languages=3)
