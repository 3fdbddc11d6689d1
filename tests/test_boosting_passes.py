"""Tests for histogram passes and caching in gradient boosting, using synthetic data."""

from unittest import mock

import numpy as np

from hazecast.models import boosting
from hazecast.models.binning import Block

SHAPE = boosting.BoostingConfig(rounds=40, rate=0.06, depth=3, leaf_rows=5, levels=16)


def block(seed: int, size: int = 2000) -> Block:
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, SHAPE.levels, (4, size), np.uint8)
    return (
        seed << 32,
        bins,
        1.5 ** bins[0] + 1.4 ** bins[1] + 1.3 ** bins[2] + rng.normal(size=size),
    )


def fit_and_record_passes(block: Block) -> tuple[list[boosting.Tree], list[list]]:
    """Return the fitted trees and the regions aggregated in each histogram pass."""
    with mock.patch.object(
        boosting, "_block_histograms", wraps=boosting._block_histograms
    ) as histogram_spy:
        return boosting._boost_block(SHAPE, block), [
            call.args[3] for call in histogram_spy.call_args_list
        ]


def test_root_histograms_derived_from_leaves_match_full_recomputation(monkeypatch):
    trees, passes = fit_and_record_passes(block(0))
    assert sum(() in regions for regions in passes) == 5
    monkeypatch.setattr(boosting, "ROUNDS_PER_CACHE", 1)
    actual, expected = (
        boosting._compute_residuals(SHAPE, ensemble, 0, block(1))[2]
        for ensemble in (trees, fit_and_record_passes(block(0))[0])
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_rounding_error_causes_no_splits_on_constant_labels():
    first_row_id, bins, labels = block(0)
    trees, _ = fit_and_record_passes((first_row_id, bins, np.full_like(labels, 50.1)))
    assert len(trees) == SHAPE.rounds and not any("sides" in tree for tree in trees)


def test_cached_residuals_apply_each_tree_once_and_are_unpersisted(spark):
    sc = spark.sparkContext
    persisted_before = set(sc._jsc.getPersistentRDDs())
    with mock.patch.object(boosting, "partial", wraps=boosting.partial) as partial_spy:
        boosting.grow_boosted_trees(sc.parallelize([block(0), block(1)], 2), SHAPE)
    trees_per_update = [
        len(call.args[2])
        for call in partial_spy.call_args_list
        if call.args[0] is boosting._compute_residuals
    ]
    assert trees_per_update == [0, 1, 10, 10, 10]
    assert set(sc._jsc.getPersistentRDDs()) <= persisted_before


def test_speculative_root_split_histograms_reduce_passes_without_changing_trees(
    monkeypatch,
):
    trees, passes = fit_and_record_passes(block(0))
    monkeypatch.setattr(boosting, "_likely_regions", lambda *_: [])
    baseline_trees, baseline_passes = fit_and_record_passes(block(0))
    assert trees == baseline_trees
    assert len(passes) < 2.5 * SHAPE.rounds < len(baseline_passes)
