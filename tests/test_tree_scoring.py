"""Test that ensemble scoring by leaf lookup exactly matches tree traversal."""

import numpy as np
import pytest

from pricestrata.models.trees import Ensemble, Tree
from tests.building import collect_column, make_training_df

# Many of these values lie exactly on a split threshold.
FEATURE_VALUES = np.random.default_rng(0).integers(-2, 520, (7, 2_000)) / 2
FEATURE_VALUES[1, :2] = -np.inf, np.inf


def make_stump_ensemble(num_stumps: int) -> Ensemble:
    feature = np.array([1, 0, 0])
    left = np.array([1, 1, 2])
    cover = np.ones(3)
    trees = [
        Tree(
            feature,
            np.array([threshold, np.inf, np.inf]),
            left,
            np.sin([0, threshold, threshold + 1]),
            cover,
        )
        for threshold in range(num_stumps)
    ]
    return Ensemble([Tree.constant(0.5), *trees])


@pytest.mark.parametrize("thresholds", [0, 255, 256])
def test_falls_back_to_tree_traversal_only_above_255_thresholds(
    spark, monkeypatch, thresholds
):
    model = make_stump_ensemble(thresholds)
    expected = sum(tree.predict(FEATURE_VALUES) for tree in model.trees)
    scored = model.score(make_training_df(spark, FEATURE_VALUES, expected))
    assert collect_column(scored, "prediction", "ordinal") == list(expected)
    monkeypatch.delattr(Tree, "route" if thresholds < 256 else "predict_bins")
    np.testing.assert_array_equal(model.predictor()(FEATURE_VALUES), expected)
