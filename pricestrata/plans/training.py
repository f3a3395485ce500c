"""Jobs that train, save and explain models using the gold tables.

Each job reads the stored gold tables unless the caller passes in the input data.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pricestrata.models.baseline import GridSearchResult, grid_search
from pricestrata.models.binned import BinnedRows
from pricestrata.models.boosting import BoostedFit, fit_all_rows
from pricestrata.models.elastic_net import LinearFit
from pricestrata.models.explain import linear_importance
from pricestrata.models.linear import LinearModel
from pricestrata.models.search import (
    SearchPlan,
    Trial,
    best_trial,
    binned_folds,
    search,
    trial_table,
)
from pricestrata.models.trees import Ensemble
from pricestrata.operators.folds import get_last_fold
from pricestrata.operators.training import (
    NumberedRows,
    complete_rows,
    feature_columns,
    number_rows,
    join_features_labels,
)
from pricestrata.plans import registry, tables
from pricestrata.schemas import FEATURES, KEY_COLUMNS, LABEL_COLUMN
from pricestrata.sources.csv_files import export_csv
from pricestrata.sources.scratch import planned_with, scratch_scope, spread
from pricestrata.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

# Allow tables partitioned by ticker to be joined on ticker and date without another shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class BaselineRun(NamedTuple):
    """A saved baseline model and the grid search that selected it."""

    model_id: int
    search: GridSearchResult
    refit: LinearFit


class BoostedRun(NamedTuple):
    """A saved boosted model and its hyperparameter search trials."""

    model_id: int
    trials: list[Trial]
    refit: BoostedFit


def training_set(panel: DataFrame, features: Sequence[str] = FEATURES) -> NumberedRows:
    """Return the ``panel`` rows with all features and a label, numbered in training order."""
    training = number_rows(
        complete_rows(panel, features).select(*KEY_COLUMNS, *features, LABEL_COLUMN)
    )
    log.info(
        "the training set has %d rows and %d features", training.size, len(features)
    )
    return training


def build_paired_training_set(features: DataFrame, labels: DataFrame) -> NumberedRows:
    """Join ``features`` to ``labels`` and build a :func:`training_set` on all feature columns.

    Only complete rows are shuffled, and only once: the join and row numbering share the ticker
    partitioning. ``features`` is counted first, so pass a stored or staged DataFrame.
    """
    feature_names = feature_columns(features)
    row_count = features.count()
    join_inputs = features.dropna(subset=feature_names), labels.select(
        *KEY_COLUMNS, LABEL_COLUMN
    ).dropna(subset=LABEL_COLUMN)
    panel = join_features_labels(
        *(spread(df, ["ticker"], row_count) for df in join_inputs)
    )
    with planned_with(features.sparkSession, _COPARTITIONED_JOIN_CONF):
        return training_set(panel, feature_names)


def load_training_set(snapshot: Snapshot) -> NumberedRows:
    """Build the :func:`training_set` from the stored gold feature and label tables."""
    return build_paired_training_set(
        *map(snapshot.read, (tables.GOLD_FEATURES, tables.GOLD_LABELS))
    )


@scratch_scope()
def train_baseline(
    warehouse: Warehouse,
    training: NumberedRows | None = None,
    run_id: str | None = None,
) -> BaselineRun:
    """Select an elastic net by cross-validation, refit it on all rows and save it.

    It becomes the serving model for the nightly jobs, unless it needs features missing from gold.
    """
    training = training or load_training_set(warehouse.snapshot())
    search_result = grid_search(training)
    refit = search_result.refit()
    with warehouse.commit() as commit:
        model_id = registry.save_linear(commit, refit, training.features)
        if set(training.features) <= set(FEATURES):
            registry.set_serving_linear(commit, model_id)
        if run_id is not None:
            commit.set_note(_trained_model_key(run_id), model_id)
    log.info(
        "saved model %d: %s with CV MSE %.6g",
        model_id,
        refit.penalty,
        search_result.winner.cv_mse,
    )
    last_block = search_result.test_blocks[-1]
    log.info(
        "on the last fold, in sample: MSE %.6g, R2 %.4f",
        refit.mse(last_block),
        refit.r2(last_block),
    )
    return BaselineRun(model_id, search_result, refit)


def tune_boosted(
    warehouse: Warehouse,
    plan: SearchPlan,
    training: NumberedRows,
    run_id: str | None = None,
) -> tuple[list[Trial], BoostedFit]:
    """Tune the tree hyperparameters and refit on all rows, binning the data once for both steps.

    With a ``run_id``, completed trials are checkpointed so that a restarted run skips them.
    """
    with binned_folds(training, plan, with_refit=True) as binned:
        if run_id:
            trials = _run_resumable_search(warehouse, run_id, plan, training, binned)
        else:
            trials = search(training, plan, binned=binned)
        best = best_trial(trials)
        return trials, fit_all_rows(binned, best.params, best.refit_rounds, plan.seed)


@scratch_scope()
def train_boosted(
    warehouse: Warehouse,
    plan: SearchPlan = SearchPlan(),
    training: NumberedRows | None = None,
    run_id: str | None = None,
) -> BoostedRun:
    """Train a boosted model with :func:`tune_boosted` and save it."""
    training = training or load_training_set(warehouse.snapshot())
    trials, refit = tune_boosted(warehouse, plan, training, run_id)
    best = best_trial(trials)
    with warehouse.commit() as commit:
        model_id = registry.save_boosted(commit, refit.model)
    log.info(
        "saved model %d: %s with mean RMSE %.6g", model_id, best.params, best.mean_rmse
    )
    return BoostedRun(model_id, trials, refit)


@scratch_scope()
def explain_model(
    model: LinearModel, features: DataFrame, report_path: str
) -> DataFrame:
    """Compute feature importance on the last fold of ``features`` and overwrite the CSV report."""
    importance_df = linear_importance(model, get_last_fold(features))
    columns = ["feature", "mean_abs_shap"]
    output_dir = export_csv(
        importance_df, report_path, ["importance_rank"], columns, single_file=True
    )
    log.info(
        "wrote the feature importance of model %s to %s", model.model_id, output_dir
    )
    return importance_df


def publish_predictions(
    warehouse: Warehouse, model: LinearModel | Ensemble, features: DataFrame
) -> int:
    """Score the rows that have all of the model's features and overwrite the predictions table."""
    scored_df = model.score(features).dropna(subset=list(model.features))
    return warehouse.replace(
        tables.PREDICTIONS, scored_df.select(*KEY_COLUMNS, "model_id", "prediction")
    )


@scratch_scope()
def train_on_features(
    warehouse: Warehouse, features: DataFrame, labels: DataFrame, report_path: str
) -> tuple[BaselineRun, DataFrame]:
    """Train the baseline on any feature table, then reload it for scoring and explanation."""
    run = train_baseline(warehouse, build_paired_training_set(features, labels))
    model = registry.load_linear(warehouse.snapshot(), run.model_id)
    publish_predictions(warehouse, model, features)
    return run, explain_model(model, features, report_path)


def run_weekend_retraining(
    warehouse: Warehouse,
    run_id: str,
    report_path: str,
    training: NumberedRows | None = None,
    features: DataFrame | None = None,
) -> tuple[int, DataFrame]:
    """Retrain the baseline and return the saved model's ID and feature importance.

    Training is skipped if a model has already been saved for this ``run_id``.
    """
    model_id = warehouse.snapshot().note(_trained_model_key(run_id))
    if model_id is None:
        model_id = train_baseline(warehouse, training, run_id).model_id
    snapshot = warehouse.snapshot()
    features = snapshot.read(tables.GOLD_FEATURES) if features is None else features
    return model_id, explain_model(
        registry.load_linear(snapshot, model_id), features, report_path
    )


def _run_resumable_search(
    warehouse: Warehouse,
    run_id: str,
    plan: SearchPlan,
    training: NumberedRows,
    binned: BinnedRows,
) -> list[Trial]:
    config_key = f"search/{run_id}"
    config = asdict(plan) | {"rows": training.size}
    snapshot = warehouse.snapshot()
    completed_trials = []
    if snapshot.note(config_key, config) != config:
        raise ValueError(
            f"run {run_id} began with {snapshot.note(config_key)}, not {config}"
        )
    if snapshot.note(config_key):
        trials_df = (
            snapshot.read(tables.TRIALS)
            .filter(col("run_id") == run_id)
            .orderBy("trial")
        )
        completed_trials = [
            Trial(
                row.trial, row.wave, tuple(row.point), row.fold_rmses, row.best_rounds
            )
            for row in trials_df.collect()
        ]

    def checkpoint_trials(batch: list[Trial]) -> None:
        batch_df = trial_table(warehouse.spark, batch, resumable=True).drop("is_best")
        with warehouse.commit() as commit:
            commit.append(tables.TRIALS, batch_df.withColumn("run_id", lit(run_id)))
            commit.set_note(config_key, config)
        log.info(
            "run %s has finished %d of %d trials",
            run_id,
            batch[-1].number + 1,
            plan.trials,
        )

    return search(training, plan, completed_trials, checkpoint_trials, binned)


def _trained_model_key(run_id: str) -> str:
    return f"trained/{run_id}"
