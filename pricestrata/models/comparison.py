"""Model selection across model families on a holdout period."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from pricestrata.models.binned import Split
from pricestrata.models.boosting import (
    FIXED_ROUNDS,
    StoppingCriteria,
    RmseScores,
    fit_splits,
)
from pricestrata.models.elastic_net import (
    LinearFit,
    ElasticNetPenalty,
    fit_constant,
    fit_elastic_net,
)
from pricestrata.models.growth import BoostParams
from pricestrata.operators.folds import Period
from pricestrata.operators.moments import Moments, collect_moments
from pricestrata.sources.scratch import create_local_df

# Ordered from simplest to most flexible; ties go to the simpler model.
MODELS = ("mean", "elastic_net", "boosted")

_SCHEMA = (
    "model string, n_train long, n_test long, "
    "train_rmse double, test_rmse double, baseline_rmse double, is_winner boolean"
)


def compare_models(
    rows: DataFrame,
    period: Period,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
    params: BoostParams = BoostParams(),
    rounds: int = FIXED_ROUNDS,
) -> DataFrame:
    """Fit each of :data:`MODELS` on labels known before ``period`` and evaluate on that period."""
    train_test_df = rows.filter(period.trains() | period.tests())
    role = when(period.tests(), "test").otherwise("train")
    moments = collect_moments(train_test_df.withColumn("role", role), ["role"])
    train_moments = moments.get(("train",))
    test_moments = moments.get(("test",))
    if test_moments is None:
        raise ValueError(
            f"there are no rows from {period.start} to {period.end} to test on"
        )
    if train_moments is None:
        null_results = [
            (name, 0, test_moments.size, None, None, None, False) for name in MODELS
        ]
        return create_local_df(rows.sparkSession, null_results, _SCHEMA)

    split = Split(period.trains(), period.tests())
    model_scores = [
        _errors(fit_constant(train_moments), test_moments),
        _errors(fit_elastic_net(train_moments, penalty), test_moments),
        fit_splits(
            train_test_df, [split], params, StoppingCriteria(rounds, patience=None)
        )[0].errors,
    ]
    test_rmses = [scores.valid_rmse for scores in model_scores]
    best_model = MODELS[test_rmses.index(min(test_rmses))]
    results = [
        (
            name,
            train_moments.size,
            test_moments.size,
            *scores,
            test_rmses[0],
            name == best_model,
        )
        for name, scores in zip(MODELS, model_scores)
    ]
    return create_local_df(rows.sparkSession, results, _SCHEMA)


def _errors(fit: LinearFit, test_moments: Moments) -> RmseScores:
    return RmseScores(math.sqrt(fit.train_mse), math.sqrt(fit.mse(test_moments)))
