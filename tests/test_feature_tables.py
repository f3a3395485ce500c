"""Test that feature tables are built and joined in ticker partitions without extra shuffles."""

from pricestrata.operators import gold, technical
from pricestrata.plans import training
from pricestrata.schemas import KEY_COLUMNS
from pricestrata.sources import scratch
from tests.building import make_bar, frame
from tests.comparing import assert_same_rows
from tests.test_plans import plan, get_shuffle_exchanges

RULES = gold.GoldRules(lookback=3, horizon=3)
BARS = [
    make_bar(ticker, day, 10.0 + day % 7)
    for ticker in ("A", "B", "SPY")
    for day in range(1, 21)
]


def test_with_technical_features_matches_join_with_single_shuffle(spark):
    silver_df = scratch.stage(
        frame(spark, [*BARS, make_bar("A", 21, adj_close=None), make_bar(None)])
    )
    features_df = gold.gold_features(silver_df, RULES)
    enriched_df = technical.with_technical_features(features_df, bars=4)
    assert get_shuffle_exchanges(enriched_df) == ["hashpartitioning(ticker, "]
    assert_same_rows(
        enriched_df,
        features_df.join(
            technical.technical_features(silver_df, bars=4), list(KEY_COLUMNS)
        ),
    )


def test_feature_label_join_partitions_scale_with_row_count(spark, monkeypatch):
    session = spark.newSession()
    plans = []
    original_training_set = training.training_set
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    silver_df = frame(session, BARS)
    features_df = scratch.stage(gold.gold_features(silver_df, RULES))
    labels_df = scratch.stage(gold.gold_labels(silver_df, RULES))
    monkeypatch.setattr(scratch, "SORTED_TASK_ROWS", 1)
    monkeypatch.setattr(
        training,
        "training_set",
        lambda *args: plans.append(plan(args[0])) or original_training_set(*args),
    )
    result = training.build_paired_training_set(features_df, labels_df)
    num_partitions = max(features_df.count(), spark.sparkContext.defaultParallelism)
    assert (
        plans[0].count("Exchange")
        == plans[0].count(f"hashpartitioning(ticker, {num_partitions})")
        == 2
    )
    assert_same_rows(
        result.rows, original_training_set(gold.build_gold_panel(silver_df, RULES)).rows
    )
