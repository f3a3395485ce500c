"""Document quality classification using a sparse rule ensemble over full-text statistics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from pricestrata.llm.rules import RuleEnsemble, RuleFitConfig, fit_rules
from pricestrata.llm.text_statistics import STATISTIC_NAMES, text_statistics

THRESHOLD = 0.3
SAMPLE_ROWS = 30_000


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    settings: RuleFitConfig = RuleFitConfig(),
) -> RuleEnsemble:
    """Train a binary classifier on ``docs`` joined to the 0/1 ``label_col`` of ``labels``.

    The join key is ``doc_id``. Training uses at most ``sample_rows`` labelled documents, sampled by
    id hash, with text statistics as the only features. Null ids, labels other than 0 or 1, and
    labels with no matching document are ignored, and duplicate rows count once. Unless both classes
    are present, the model predicts a constant (0.5 if there are no labels).
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("double").alias("label"))
    valid_labels = valid_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = (
        valid_labels.distinct().orderBy(xxhash64("doc_id"), "label").limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    rows = texts.select(
        "doc_id", "label", text_statistics(col("text")).alias("statistics")
    )
    rows = rows.select("doc_id", "label", "statistics.*").distinct()
    sample = (
        rows.orderBy(xxhash64("doc_id"), *rows.columns).limit(sample_rows).toArrow()
    )
    statistics = {name: sample[name].to_numpy() for name in STATISTIC_NAMES}
    return fit_rules(statistics, np.asarray(sample["label"]), settings)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

    Every row is scored on its text alone, including duplicate rows and rows with null ids. A null
    text is scored as an empty string. Other columns are ignored, and empty input produces empty
    output.
    """
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return _score_documents(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "score", predicted
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``threshold``, preserving all columns."""
    return (
        _score_documents(docs, model).filter(col("score") >= threshold).select("row.*")
    )


def _score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    statistics = text_statistics(col("text")).alias("statistics")
    with_statistics = docs.select(struct("*").alias("row"), statistics)
    return with_statistics.select(
        "row", model.probability(col("statistics")).alias("score")
    )
