"""Weekend model promotion: compare two challengers with the active model on a holdout period."""

import json
import logging
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, greatest, lit, sqrt

from pricestrata.functions.returns import lead_date
from pricestrata.models.baseline import grid_search
from pricestrata.models.linear import LinearModel
from pricestrata.models.search import SearchPlan, best_trial
from pricestrata.models.trees import Ensemble
from pricestrata.operators import gold
from pricestrata.operators.folds import date_folds
from pricestrata.operators.training import (
    complete_rows,
    feature_columns,
    join_features_labels,
)
from pricestrata.plans import registry, tables
from pricestrata.plans.layers import GOLD_RECIPE_KEY
from pricestrata.plans.training import training_set, tune_boosted
from pricestrata.schemas import KEY_COLUMNS, LABEL_COLUMN
from pricestrata.sources.scratch import create_local_df, scratch_scope, stage
from pricestrata.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

# Ties are broken in this order, so the active model is only replaced by a strictly better one.
CANDIDATE_MODELS = ("in_use", "elastic_net", "boosted")

DECISION_SCHEMA = (
    "n_train long, n_test long, alpha double, l1_ratio double, trial_count int, round_limit int, "
    "patience int, in_use_model_id long, in_use_rmse double, elastic_net_rmse double, "
    "boosted_rmse double, winner string"
)
_VERSION_SCHEMA = "run_id string, kind string, model_id long, parameters string, test_rmse double, in_use boolean"


class PromotionDecision(NamedTuple):
    """The settings, test metrics and winner of a promotion run."""

    n_train: int
    n_test: int
    alpha: float
    l1_ratio: float
    trial_count: int
    round_limit: int
    patience: int | None
    in_use_model_id: int | None
    in_use_rmse: float | None
    elastic_net_rmse: float | None
    boosted_rmse: float
    winner: str


def read_dated_training_rows(snapshot: Snapshot) -> DataFrame:
    """Return complete gold rows with ``label_end``, the date on which each label became known."""
    rules = gold.GoldRules(**snapshot.note(GOLD_RECIPE_KEY, {"rules": {}})["rules"])
    features_df = snapshot.read(tables.GOLD_FEATURES)
    panel_df = join_features_labels(
        features_df,
        snapshot.read(tables.GOLD_LABELS).select(*KEY_COLUMNS, LABEL_COLUMN),
    )
    benchmark_df = gold.benchmark_returns(snapshot.read(tables.SILVER), rules)
    label_end = greatest(lead_date(rules.horizon), "spy_end_date").alias("label_end")
    dated_df = gold.join_benchmark(panel_df, benchmark_df).select(
        *panel_df.columns, label_end
    )
    return stage(complete_rows(dated_df, feature_columns(features_df)))


@scratch_scope()
def promote(
    warehouse: Warehouse,
    run_id: str,
    in_use: LinearModel | Ensemble,
    plan: SearchPlan = SearchPlan(),
    rows: DataFrame | None = None,
) -> PromotionDecision:
    """Tune and register both challengers, then mark the best of the three models as active.

    All models are evaluated on the last fold, and challengers train only on labels known before it.
    Rerunning with the same ``run_id`` skips completed trials and reuses any recorded decision. The
    best linear model is also selected for jobs that require a linear model.
    """
    decision_key = f"promotion/{run_id}"
    if saved_decision := warehouse.snapshot().note(decision_key):
        return PromotionDecision(*saved_decision)
    rows = read_dated_training_rows(warehouse.snapshot()) if rows is None else rows
    holdout_fold = date_folds(rows)[-1]
    features = feature_columns(rows.drop(LABEL_COLUMN, "label_end"))
    train_set = training_set(rows.filter(holdout_fold.trains()), features)
    grid = grid_search(train_set)
    trials, boosted = tune_boosted(warehouse, plan, train_set, run_id)
    penalty = grid.winner.penalty
    top_trial = best_trial(trials)
    model_params = [
        {},
        asdict(penalty) | {"cv_mse": grid.winner.cv_mse},
        asdict(top_trial.params)
        | {"rounds": top_trial.refit_rounds, "cv_rmse": top_trial.mean_rmse},
    ]

    with warehouse.commit() as txn:
        models = [
            _ensure_registered(txn, in_use),
            registry.load_linear(
                txn, registry.save_linear(txn, grid.refit(), features)
            ),
            registry.load_boosted(txn, registry.save_boosted(txn, boosted.model)),
        ]
        rmse_exprs = [
            sqrt(avg((model.prediction() - col(LABEL_COLUMN)) ** 2)) for model in models
        ]
        n_test, *rmses = (
            rows.filter(holdout_fold.tests()).agg(count("*"), *rmse_exprs).first()
        )
        ranking = sorted(
            range(len(models)), key=lambda i: (rmses[i] is None, rmses[i] or 0)
        )
        winner_idx = ranking[0]
        linear_ranking = [i for i in ranking if isinstance(models[i], LinearModel)]
        registry.set_serving_linear(txn, models[linear_ranking[0]].model_id)
        versions = [
            (
                run_id,
                _model_kind(model),
                model.model_id,
                json.dumps(params),
                rmse,
                i == winner_idx,
            )
            for i, (model, params, rmse) in enumerate(
                zip(models, model_params, rmses, strict=True)
            )
        ]
        _record_versions(txn, create_local_df(txn.spark, versions, _VERSION_SCHEMA))
        settings = (
            penalty.alpha,
            penalty.l1_ratio,
            plan.trials,
            *asdict(plan.budget).values(),
        )
        outcome = in_use.model_id, *rmses, CANDIDATE_MODELS[winner_idx]
        decision = PromotionDecision(train_set.size, n_test, *settings, *outcome)
        txn.set_note(decision_key, decision)
    log.info("run %s: %s", run_id, decision)
    return decision


def _model_kind(model: LinearModel | Ensemble) -> str:
    return (
        tables.BOOSTED_MODELS if isinstance(model, Ensemble) else tables.LINEAR_MODELS
    ).name


def _ensure_registered(
    txn: Transaction, model: LinearModel | Ensemble
) -> LinearModel | Ensemble:
    """Return the registered ``model``, importing it first if it is an unregistered linear model."""
    if isinstance(model, Ensemble) or registry.is_linear_saved(txn, model):
        return model
    return registry.load_linear(txn, registry.import_linear(txn, model))


def _record_versions(txn: Transaction, versions_df: DataFrame) -> None:
    txn.create(tables.MODEL_VERSIONS, versions_df.schema)
    previous_df = txn.read(tables.MODEL_VERSIONS).withColumn("in_use", lit(False))
    txn.replace(tables.MODEL_VERSIONS, previous_df.union(versions_df))
