"""Tests that boosting minimizes passes over the data without changing the fitted models."""

from itertools import chain

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from pricestrata.models import binned, boosting
from pricestrata.models.binned import BinnedRows
from pricestrata.models.boosting import (
    StoppingCriteria,
    fit_boosted_models,
    fit_all_rows,
    fit_splits,
)
from pricestrata.models.growth import BoostParams
from pricestrata.operators.training import number_rows
from tests.building import make_training_df

NUM_ROWS = 1_200
FEATURE_VALUES = np.tile(
    np.random.default_rng(0).uniform(-1, 1, (7, 12)), NUM_ROWS // 12
)
LABELS = np.sin(3 * FEATURE_VALUES[0]) + np.random.default_rng(1).normal(
    0, 0.1, NUM_ROWS
)


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_df(spark, FEATURE_VALUES, LABELS)


def count_labels(chunks_df) -> int:
    return chunks_df.agg(F.sum(length("labels"))).first()[0] // 8


def assert_same_fit(left, right):
    np.testing.assert_allclose(
        left.model.predictor()(FEATURE_VALUES), right.model.predictor()(FEATURE_VALUES)
    )
    np.testing.assert_allclose(
        np.array(left.curve, float), np.array(right.curve, float)
    )


def test_refit_raises_when_only_folds_are_binned(rows):
    with BinnedRows(rows, boosting.expanding_splits(NUM_ROWS, 2)) as dataset:
        with pytest.raises(ValueError, match="not binned for a refit"):
            fit_all_rows(dataset)


def test_trees_sharing_a_bagging_sample_do_not_rescan_rows(rows, monkeypatch):
    reads = []
    original_chunks_for = BinnedRows._chunks_for

    def spy_chunks_for(*args):
        chunks_df = original_chunks_for(*args)
        reads.append((chunks_df, count_labels(chunks_df)))
        return chunks_df

    param_grid = [
        BoostParams(num_leaves=2, bagging_fraction=fraction, bagging_freq=freq)
        for fraction, freq in [(0.6, 3), (1.0, 1), (0.8, 4)]
    ]
    with BinnedRows(rows, boosting.expanding_splits(NUM_ROWS, 2)) as dataset:
        in_memory_fits = fit_boosted_models(
            dataset, param_grid, StoppingCriteria(5, None)
        )
        monkeypatch.setattr(boosting, "MAX_HELD_VALUES", 0)
        monkeypatch.setattr(BinnedRows, "_chunks_for", spy_chunks_for)
        distributed_fits = fit_boosted_models(
            dataset, param_grid, StoppingCriteria(5, None)
        )
    chunk_dfs, label_counts = zip(*reads)
    assert [chunk_dfs.index(df) for df in chunk_dfs] == [0, 0, 0, 3, 4, 4]
    assert [count > 0 for count in label_counts] == [
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    assert not any(df.is_cached for df in chunk_dfs)
    for in_memory_fit, distributed_fit in zip(
        chain(*in_memory_fits), chain(*distributed_fits), strict=True
    ):
        assert_same_fit(in_memory_fit, distributed_fit)


def test_rounding_error_in_cell_means_does_not_split_constant_label(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_HELD_VALUES", 0)
    constant_label_df = make_training_df(spark, FEATURE_VALUES, np.full(NUM_ROWS, 0.1))
    fit = fit_all_rows(constant_label_df, BoostParams(bagging_fraction=0.7), rounds=1)
    assert fit.model.trees[1].depth == 0 and fit.errors.train_rmse == 0


def test_number_rows_avoids_shuffle_when_offsets_exceed_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    numbered_df, row_count = number_rows(
        make_training_df(session, FEATURE_VALUES, LABELS).drop("ordinal")
    )
    assert (
        "hashpartitioning"
        not in numbered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.ordinal for row in numbered_df.collect()) == list(
        range(row_count)
    )


def test_distributed_fit_without_bagging_stages_only_cell_aggregates(rows, monkeypatch):
    folds = boosting.expanding_splits(NUM_ROWS, 2)
    params = BoostParams(num_leaves=3)
    in_memory_fits = fit_splits(rows, folds, params, StoppingCriteria(2, None))
    staged_label_counts = []
    original_stage = binned.stage

    def spy_stage(*args):
        chunks_df = original_stage(*args)
        staged_label_counts.append(count_labels(chunks_df))
        return chunks_df

    monkeypatch.setattr(binned, "stage", spy_stage)
    monkeypatch.setattr(boosting, "MAX_HELD_VALUES", 0)
    monkeypatch.setattr(boosting, "MAX_PENDING_TREES", 1)
    for in_memory_fit, distributed_fit in zip(
        in_memory_fits,
        fit_splits(rows, folds, params, StoppingCriteria(2, None)),
        strict=True,
    ):
        assert_same_fit(in_memory_fit, distributed_fit)
    assert staged_label_counts == [0]


@pytest.mark.parametrize(("held_values", "share"), [(0, 0.5), (NUM_ROWS * 7, 1.0)])
def test_fit_requiring_rows_raises_when_only_cell_aggregates_are_stored(
    rows, monkeypatch, held_values, share
):
    monkeypatch.setattr(boosting, "MAX_HELD_VALUES", held_values)
    with BinnedRows(
        rows, boosting.expanding_splits(NUM_ROWS, 2), max_kept_rows=0
    ) as dataset:
        with pytest.raises(ValueError, match="only their cells were kept"):
            fit_boosted_models(
                dataset,
                [BoostParams(bagging_fraction=share)],
                StoppingCriteria(1, None),
            )


@pytest.mark.parametrize(("share", "hash_bytes"), [(1.0, 0), (0.9, 8 * NUM_ROWS)])
def test_row_hashes_are_shuffled_only_when_bagging(
    rows, monkeypatch, share, hash_bytes
):
    shuffled_dfs, original_send = [], binned._send
    monkeypatch.setattr(
        binned,
        "_send",
        lambda *args: shuffled_dfs.append(args[0]) or original_send(*args),
    )
    monkeypatch.setattr(boosting, "MAX_HELD_VALUES", 0)
    fit_all_rows(rows, BoostParams(num_leaves=2, bagging_fraction=share), rounds=1)
    [shuffled_df] = shuffled_dfs
    assert shuffled_df.agg(F.sum(length("hashes"))).first()[0] == hash_bytes
    assert count_labels(shuffled_df) == NUM_ROWS
