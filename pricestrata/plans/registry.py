"""Model registry: save and load models as table rows, retaining earlier versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from pricestrata.models.elastic_net import LinearFit
from pricestrata.models.linear import LinearModel, model_in_use
from pricestrata.models.trees import Ensemble
from pricestrata.plans import tables
from pricestrata.schemas import FEATURES, weight_column
from pricestrata.sources.scratch import create_local_df
from pricestrata.sources.warehouse import Transaction, Snapshot, Table

_SERVING_ID_KEY = f"{tables.LINEAR_MODELS}/serving_id"


def linear_fit_schema(features: Sequence[str] = FEATURES) -> str:
    """Return the DDL schema for storing a linear fit on ``features``."""
    return (
        f"alpha double, l1_ratio double, n_rows long, {_coefficient_schema(features)}, "
        "objective double, train_mse double, converged boolean"
    )


def save_linear(
    txn: Transaction, fit: LinearFit, features: Sequence[str] = FEATURES
) -> int:
    """Register ``fit`` and its training metadata as the latest linear model and return its id."""
    params = fit.penalty.alpha, fit.penalty.l1_ratio, fit.moments.size
    row = *params, *fit.coefficients, fit.objective, fit.train_mse, fit.converged
    model_df = create_local_df(txn.spark, [row], linear_fit_schema(features))
    return _save_model(txn, tables.LINEAR_MODELS, model_df, features)


def import_linear(txn: Transaction, model: LinearModel) -> int:
    """Register an externally trained model as the latest linear model and return its new id."""
    coefficients = model.intercept, *model.weights.values()
    model_df = create_local_df(
        txn.spark, [coefficients], _coefficient_schema(model.features)
    )
    return _save_model(txn, tables.LINEAR_MODELS, model_df, model.features)


def load_linear(snapshot: Snapshot, model_id: int | None = None) -> LinearModel:
    """Load the linear model with ``model_id``, defaulting to the latest."""
    return model_in_use(read_model_rows(snapshot, tables.LINEAR_MODELS, model_id))


def set_serving_linear(txn: Transaction, model_id: int) -> None:
    """Set ``model_id`` as the serving model for the nightly jobs, which require a linear model."""
    txn.set_note(_SERVING_ID_KEY, model_id)


def load_serving_linear(snapshot: Snapshot) -> LinearModel | None:
    """Load the model last selected with :func:`set_serving_linear`, if any."""
    model_id = snapshot.note(_SERVING_ID_KEY)
    return load_linear(snapshot, model_id) if model_id else None


def is_linear_saved(snapshot: Snapshot, model: LinearModel) -> bool:
    """Return whether ``model`` matches the registered model with the same id."""
    saved_ids = range(1, snapshot.note(_latest_id_key(tables.LINEAR_MODELS), 0) + 1)
    return (
        model.model_id in saved_ids and load_linear(snapshot, model.model_id) == model
    )


def save_boosted(txn: Transaction, model: Ensemble) -> int:
    """Register ``model`` as the latest boosted model and return its id."""
    return _save_model(
        txn, tables.BOOSTED_MODELS, model.to_frame(txn.spark), model.features
    )


def load_boosted(snapshot: Snapshot, model_id: int | None = None) -> Ensemble:
    """Load the boosted model with ``model_id``, defaulting to the latest."""
    return Ensemble.from_frame(
        read_model_rows(snapshot, tables.BOOSTED_MODELS, model_id)
    )


def load_active_model(snapshot: Snapshot) -> LinearModel | Ensemble:
    """Load the linear or boosted model that the last promotion marked as active."""
    active_version = snapshot.read(tables.MODEL_VERSIONS).filter("in_use").first()
    loader = (
        load_boosted
        if active_version.kind == tables.BOOSTED_MODELS.name
        else load_linear
    )
    return loader(snapshot, active_version.model_id)


def read_model_rows(
    snapshot: Snapshot, table: Table, model_id: int | None = None
) -> DataFrame:
    """Return the rows of ``table`` for ``model_id``, defaulting to the latest model."""
    latest_id = snapshot.note(_latest_id_key(table), 0)
    requested_id = latest_id if model_id is None else model_id
    if not 1 <= requested_id <= latest_id:
        raise LookupError(
            f"{table} holds {latest_id} models; there is no model {requested_id}"
        )
    return snapshot.read(table).filter(col("model_id") == requested_id)


def _save_model(
    txn: Transaction, table: Table, df: DataFrame, features: Sequence[str]
) -> int:
    model_id = txn.note(_latest_id_key(table), 0) + 1
    id_col = lit(model_id).cast("long").alias("model_id")
    features_col = lit(list(features)).alias("features")
    model_df = df.select(
        id_col, current_timestamp().alias("saved_at"), features_col, "*"
    )
    if txn.exists(table) and txn.read(table).columns != model_df.columns:
        # The feature list changed, so evolve the schema; an append would drop the new weights.
        txn.replace(
            table, model_df.unionByName(txn.read(table), allowMissingColumns=True)
        )
    else:
        txn.append(table, model_df)
    txn.set_note(_latest_id_key(table), model_id)
    return model_id


def _coefficient_schema(features: Sequence[str]) -> str:
    return ", ".join(
        f"`{name}` double" for name in ("intercept", *map(weight_column, features))
    )


def _latest_id_key(table: Table) -> str:
    return f"{table}/newest_id"
