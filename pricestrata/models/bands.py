"""Prediction intervals (bands) for returns, conditional on each bar's features.

As in a quantile regression forest (Meinshausen, 2006), trees group similar bars and each band
consists of the quantiles of its group's returns. One tree models location (whether the return
exceeds the overall median), the other dispersion (whether it falls outside the overall band).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, lit, percentile_approx

from pricestrata.models.binned import Split
from pricestrata.models.boosting import StoppingCriteria, fit_splits
from pricestrata.models.growth import BoostParams
from pricestrata.operators.winsorize import SKETCH_ACCURACY
from pricestrata.sources.scratch import apply_join_hint

BAND_QUANTILES = {"return_low": 0.1, "return_mid": 0.5, "return_high": 0.9}

# Tree hyperparameters. More leaves give finer bands, each estimated from fewer samples.
BAND_BOOST_PARAMS = BoostParams(num_leaves=6, min_data_in_leaf=50)


def with_return_bands(
    rows: DataFrame,
    train_filter: Column,
    label: str = "stock_fwd_ret",
    params: BoostParams = BAND_BOOST_PARAMS,
    trees_per_target: int = 1,
) -> DataFrame:
    """Add the :data:`BAND_QUANTILES` of ``label``, estimated from rows matching ``train_filter``.

    Bars belong to the same group if they fall in the same leaf of every tree.
    """
    label_col = col(label)
    quantiles = percentile_approx(
        label_col, list(BAND_QUANTILES.values()), SKETCH_ACCURACY
    )
    n_train, overall_band = rows.filter(train_filter).agg(count("*"), quantiles).first()
    if not n_train:
        raise ValueError("there are no rows to learn return bands from")

    low, median, high = overall_band
    targets = label_col > median, ~label_col.between(low, high)
    splits = [Split(train_filter, label=target) for target in targets]
    fits = fit_splits(
        rows, splits, params, StoppingCriteria(trees_per_target, patience=None)
    )
    leaves = [
        tree.leaf_column(fit.model.features)
        for fit in fits
        for tree in fit.model.trees[1:]
    ]

    with_group = rows.withColumn("group", array(*leaves))
    bands = apply_join_hint(
        with_group.filter(train_filter).groupBy("group").agg(quantiles.alias("band"))
    )
    band = coalesce("band", lit(overall_band))
    return with_group.join(bands, "group", "left").select(
        *rows.columns, *[band[i].alias(name) for i, name in enumerate(BAND_QUANTILES)]
    )
