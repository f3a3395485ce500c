from dataclasses import replace
from itertools import chain, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from pricestrata.models import binned, boosting
from pricestrata.models.bands import with_return_bands
from pricestrata.models.binned import BinnedRows, Split
from pricestrata.models.boosting import (
    StoppingCriteria,
    fit_boosted_models,
    fit_all_rows,
    fit_splits,
)
from pricestrata.models.growth import (
    BoostParams,
    RowPartitioner,
    TreeGrower,
    build_cell_histogram,
)
from pricestrata.plans import registry
from pricestrata.schemas import FEATURES
from tests.building import collect_column, make_training_df

SIZE, TRAIN = 4_000, 3_000
NOISE_STD = 0.1
FEATURE_VALUES = np.random.default_rng(0).uniform(-1, 1, (7, SIZE))
LABELS = (
    np.sin(3 * FEATURE_VALUES[0])
    + (FEATURE_VALUES[5] > 0.3) * FEATURE_VALUES[6]
    + np.random.default_rng(1).normal(0, NOISE_STD, SIZE)
)


def held_out() -> Split:
    return Split(col("ordinal") < TRAIN, col("ordinal") >= TRAIN)


def predict(model, features=FEATURE_VALUES) -> np.ndarray:
    return sum(tree.predict(features) for tree in model.trees)


def rmse(errors) -> float:
    return np.sqrt(np.mean(errors**2))


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_df(spark, FEATURE_VALUES, LABELS)


@pytest.fixture(scope="module")
def binned_rows(rows):
    with BinnedRows(rows, [held_out()]) as dataset:
        yield dataset


@pytest.fixture(scope="module")
def fit(binned_rows):
    return fit_boosted_models(binned_rows, [BoostParams()], StoppingCriteria(45, None))[
        0
    ][0]


def test_early_stopping_triggers_before_later_improvement():
    criteria = StoppingCriteria(round_limit=9, patience=2)
    errors = [5, 4, 4.5, 4, 3]
    assert [criteria.is_spent(errors[:num_trees]) for num_trees in range(5)] == [
        False
    ] * 4 + [True]
    assert criteria.best_round(errors[:4]) == 2


def test_learns_synthetic_signal_and_reports_matching_rmse(fit):
    errors = predict(fit.model) - LABELS
    assert fit.errors == pytest.approx((rmse(errors[:TRAIN]), rmse(errors[TRAIN:])))
    assert fit.errors.valid_rmse < 1.3 * NOISE_STD
    assert fit.curve[0].train_rmse == pytest.approx(LABELS[:TRAIN].std())
    assert all(
        current.train_rmse < previous.train_rmse
        for previous, current in pairwise(fit.curve)
    )


@pytest.mark.parametrize(
    "held_values", [0, SIZE * 7], ids=["shared passes", "a task per model"]
)
def test_trees_match_brute_force_leaf_wise_search(
    binned_rows, monkeypatch, held_values
):
    monkeypatch.setattr(boosting, "MAX_HELD_VALUES", held_values)
    params = BoostParams(
        0.5, num_leaves=8, min_data_in_leaf=150, lambda_l1=4.0, lambda_l2=30.0
    )
    features, [summary] = FEATURE_VALUES[:, :TRAIN], binned_rows.summaries
    predictions = np.full(TRAIN, LABELS[:TRAIN].mean())

    def soft_threshold_residuals(leaf):
        residual_sum = (LABELS[:TRAIN] - predictions)[leaf].sum()
        return np.sign(residual_sum) * max(abs(residual_sum) - params.lambda_l1, 0)

    def score_leaf(leaf):
        return soft_threshold_residuals(leaf) ** 2 / (leaf.sum() + params.lambda_l2)

    def find_best_split(leaf):
        left_masks = [
            feature <= edge
            for feature, edges in zip(features, summary.edges)
            for edge in edges
        ]
        candidate_splits = [[leaf & mask, leaf & ~mask] for mask in left_masks]
        valid_splits = [
            split
            for split in candidate_splits
            if min(map(np.sum, split)) >= params.min_data_in_leaf
        ]
        return max(
            [[leaf], *valid_splits], key=lambda children: sum(map(score_leaf, children))
        )

    for _ in range(2):
        leaves = [(root := np.ones(TRAIN, bool), find_best_split(root))]
        for _ in range(params.num_leaves - 1):
            leaves.sort(
                key=lambda entry: sum(map(score_leaf, entry[1])) - score_leaf(entry[0])
            )
            leaves += [(child, find_best_split(child)) for child in leaves.pop()[1]]
        for leaf, _ in leaves:
            predictions[leaf] += (
                params.learning_rate
                * soft_threshold_residuals(leaf)
                / (leaf.sum() + params.lambda_l2)
            )

    [[fit]] = fit_boosted_models(binned_rows, [params], StoppingCriteria(2, None))
    np.testing.assert_allclose(predict(fit.model, features), predictions)


def test_trees_reach_num_leaves_without_depth_limit(binned_rows):
    param_grid = [
        BoostParams(num_leaves=num_leaves, min_data_in_leaf=5)
        for num_leaves in (90, 110, 128)
    ]
    fits = [
        fit
        for [fit] in fit_boosted_models(
            binned_rows, param_grid, StoppingCriteria(3, None)
        )
    ]
    for params, fit in zip(param_grid, fits, strict=True):
        assert {tree.is_leaf.sum() for tree in fit.model.trees[1:]} == {
            params.num_leaves
        }
        assert fit.model.trees[1].depth > 7
    assert (
        fits[0].errors.train_rmse
        > fits[1].errors.train_rmse
        > fits[2].errors.train_rmse
    )


@pytest.mark.parametrize("bins", [2, 256])
def test_bin_count_determines_candidate_thresholds(rows, bins):
    with BinnedRows(rows, [held_out()], bins=bins) as dataset:
        [[fit]] = fit_boosted_models(
            dataset, [BoostParams()], StoppingCriteria(1, None)
        )
    edges = dataset.summaries[0].edges
    tree = fit.model.trees[1]
    assert set(map(len, edges)) == {bins - 1}
    assert np.isin(tree.threshold[~tree.is_leaf], edges).all() and tree.depth > 1


def test_validation_rows_only_affect_early_stopping(spark, fit):
    features = FEATURE_VALUES.copy()
    labels = LABELS.copy()
    features[:, TRAIN:] *= 2
    labels[TRAIN:] = 0
    [early_stopped_fit] = fit_splits(
        make_training_df(spark, features, labels),
        [held_out()],
        budget=StoppingCriteria(45, 3),
    )
    assert (early_stopped_fit.best_round, len(early_stopped_fit.curve)) == (1, 5)
    np.testing.assert_allclose(
        predict(early_stopped_fit.model),
        predict(replace(fit.model, trees=fit.model.trees[:2])),
    )


def test_distributed_fit_with_residual_updates_matches_in_memory_fit(rows, monkeypatch):
    monkeypatch.setattr(binned, "MIN_TASK_ROWS", 100)
    monkeypatch.setattr(binned, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(binned, "MAX_CACHED_ADVANCES", 1)
    monkeypatch.setattr(boosting, "MAX_PENDING_TREES", 1)
    param_grid = [
        BoostParams(num_leaves=2),
        BoostParams(num_leaves=9, bagging_fraction=0.8),
    ]
    with BinnedRows(rows, [Split(lit(True)), held_out()]) as dataset:
        in_memory_fits = fit_boosted_models(
            dataset, param_grid, StoppingCriteria(4, None)
        )
        monkeypatch.setattr(boosting, "MAX_HELD_VALUES", 0)
        distributed_fits = fit_boosted_models(
            dataset, param_grid, StoppingCriteria(4, None)
        )
    for in_memory_fit, distributed_fit in zip(
        chain(*in_memory_fits), chain(*distributed_fits), strict=True
    ):
        np.testing.assert_allclose(
            predict(in_memory_fit.model), predict(distributed_fit.model)
        )
        assert in_memory_fit.errors == pytest.approx(distributed_fit.errors)


def test_rows_with_identical_bins_are_aggregated_once_per_tree_without_changing_model(
    spark, monkeypatch
):
    features = np.tile(FEATURE_VALUES[:, :500], SIZE // 500)
    passes = []
    original_summed = BinnedRows.summed
    monkeypatch.setattr(binned, "MIN_TASK_ROWS", 20)
    monkeypatch.setattr(
        BinnedRows, "summed", lambda *args: passes.append(1) or original_summed(*args)
    )
    param_grid = [
        BoostParams(num_leaves=12, bagging_fraction=0.7, feature_fraction=0.8)
    ]
    with BinnedRows(make_training_df(spark, features, LABELS), [held_out()]) as dataset:
        chunks = binned._Chunk.read(dataset._labels.chunks.toArrow().to_batches())
        assert sum(len(chunk.sizes) for chunk in chunks if chunk.is_train) == 500
        [[in_memory_fit]] = fit_boosted_models(
            dataset, param_grid, StoppingCriteria(2, None)
        )
        monkeypatch.setattr(boosting, "MAX_HELD_VALUES", 0)
        [[distributed_fit]] = fit_boosted_models(
            dataset, param_grid, StoppingCriteria(2, None)
        )
    assert len(passes) == len(distributed_fit.model.trees)
    np.testing.assert_allclose(
        predict(distributed_fit.model, features), predict(in_memory_fit.model, features)
    )
    np.testing.assert_allclose(distributed_fit.curve, in_memory_fit.curve)


def test_cell_histogram_matches_row_histogram_at_every_level():
    bins = ((FEATURE_VALUES + 1) * 32).astype(np.uint8)
    counts = np.arange(SIZE) % 3
    partitioner = RowPartitioner(bins.repeat(counts, axis=1), np.arange(counts.sum()))
    params = BoostParams(num_leaves=100, min_data_in_leaf=5, feature_fraction=0.7)
    grower = TreeGrower.plant(params, 7, 64, number=0, seed=0)
    while grower.frontier:
        histogram = build_cell_histogram(
            grower.outline(), bins, counts, counts * LABELS
        )
        np.testing.assert_allclose(
            histogram, partitioner.histogram(grower, LABELS.repeat(counts))
        )
        grower = grower.grown(histogram)
    assert grower.tree().is_leaf.sum() == params.num_leaves


@pytest.mark.parametrize(
    ("block", "tasks"), [(10, 5), (3_700_000, 12), (22_000_000, 60)]
)
def test_bucket_allocation_balances_folds_across_cores_with_few_tasks(block, tasks):
    fold_sizes = block * np.arange(2, 7)
    task_count, bucket_counts = binned._allocate_buckets(fold_sizes, cores=12)
    rows_per_bucket = np.repeat(fold_sizes / bucket_counts, bucket_counts)
    assert task_count == tasks and rows_per_bucket.max() <= binned.MAX_LOT_ROWS
    rows_per_task = rows_per_bucket.reshape(-1, tasks).sum(axis=0)
    assert rows_per_task.max() <= max(1.05 * rows_per_task.mean(), binned.MIN_TASK_ROWS)


def test_partition_and_cell_counts_are_independent_of_bucket_count(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    monkeypatch.setattr(binned, "MAX_LOT_ROWS", 400)
    repeated_df = make_training_df(
        session, np.tile(FEATURE_VALUES[:, :500], SIZE // 500), LABELS
    )
    with BinnedRows(repeated_df, [held_out()]) as dataset:
        assert dataset._labels.chunks.rdd.getNumPartitions() == 1
        chunks = list(binned._Chunk.read(dataset._labels.chunks.toArrow().to_batches()))
    assert sum(len(chunk.sizes) for chunk in chunks if chunk.is_train) == 500
    assert sorted(np.concatenate([chunk.labels for chunk in chunks])) == sorted(LABELS)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "4k"
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_folds_with_same_label_share_one_label_column(rows):
    splits = [*boosting.expanding_splits(SIZE), Split(lit(True), label=col("low"))]
    tagged_df, label_columns = binned._tag_split_roles(rows, splits, FEATURES)
    assert label_columns == ["label_0"] * 5 + ["label_5"]
    assert tagged_df.tail(1)[0][:3] == (
        bytes([0, 0, 0, 0, 2, 1]),
        LABELS[-1],
        rows.tail(1)[0].low,
    )


@pytest.mark.parametrize("leaves", [2, 64, 65, 128])
def test_leaf_lookup_by_bin_matches_tree_traversal(binned_rows, leaves):
    params = BoostParams(num_leaves=leaves, min_data_in_leaf=5)
    [[fit]] = fit_boosted_models(binned_rows, [params], StoppingCriteria(1, None))
    bins = ((FEATURE_VALUES + 1) * 128).astype(np.uint8)
    for tree in fit.model.trees:
        tree = replace(tree, threshold=np.floor((tree.threshold + 1) * 128))
        np.testing.assert_array_equal(tree.predict_bins(bins), tree.predict(bins))


@pytest.mark.parametrize(
    "labels", [np.full(100, 0.1), LABELS[:30]], ids=["constant", "too few rows"]
)
def test_predicts_mean_when_no_split_is_possible(spark, labels):
    fit = fit_all_rows(
        make_training_df(spark, FEATURE_VALUES[:, : len(labels)], labels), rounds=2
    )
    np.testing.assert_allclose(predict(fit.model), labels.mean())


def test_empty_training_set_raises(rows):
    with pytest.raises(ValueError, match="no training rows"):
        fit_all_rows(rows.limit(0))


def test_reloaded_model_matches_original_and_predicts_null_for_missing_feature(
    warehouse, rows, fit
):
    with warehouse.commit() as commit:
        first_model_id = registry.save_boosted(commit, fit.model)
        registry.save_boosted(commit, replace(fit.model, trees=fit.model.trees[:1]))
    null_feature_df = rows.withColumn("low", when(col("ordinal") > 0, col("low")))
    scored_df = registry.load_boosted(warehouse.snapshot(), first_model_id).score(
        null_feature_df
    )
    assert collect_column(scored_df, "prediction", "ordinal") == [
        None,
        *predict(fit.model)[1:],
    ]


def test_return_bands_widen_with_variance_and_achieve_holdout_coverage(spark):
    rng = np.random.default_rng(2)
    features = rng.uniform(-1, 1, (7, 12_000))
    labels = rng.normal(features[0], np.where(features[6] > 0, 3.0, 1.0))
    training_df = make_training_df(spark, features, labels).withColumnRenamed(
        "excess_return_12m", "outcome"
    )
    bands = with_return_bands(training_df, col("ordinal") < 9_000, "outcome").toPandas()
    holdout = bands[bands.ordinal >= 9_000]
    widths = (
        (holdout.return_high - holdout.return_low)
        .groupby(holdout.momentum_12m > 0)
        .mean()
    )
    assert widths[True] > 2 * widths[False]
    is_covered = holdout.outcome.between(holdout.return_low, holdout.return_high)
    assert is_covered.mean() == pytest.approx(0.8, abs=0.03)
