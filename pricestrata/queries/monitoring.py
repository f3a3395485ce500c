"""Monitoring queries for feature drift, feed timeliness and KPI alerts."""

from pyspark.sql import DataFrame, SparkSession

from pricestrata.operators import monitoring
from pricestrata.operators.deliveries import deadline_report
from pricestrata.operators.gold import FEATURE_COLUMNS
from pricestrata.plans import tables
from pricestrata.plans.nightly import build_kpi_table
from pricestrata.queries.market import MarketContext
from pricestrata.schemas import KEY_COLUMNS
from pricestrata.sources.scratch import stage


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per feature and year."""
    return monitoring.approx_quantiles(MarketContext(spark, data_dir).features)


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) against the previous year."""
    return monitoring.feature_drift(stage(MarketContext(spark, data_dir).features))


def feed_deadline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each trading day's feed arrived before the grading deadline."""
    return deadline_report(MarketContext(spark, data_dir).read("nightly_bars"))


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check alpha, hit rate, information ratio, turnover, drift and timeliness against targets."""
    market = MarketContext(spark, data_dir)
    outcome_columns = "prediction", "stock_fwd_ret"
    scored_df = stage(market.scored.select(*FEATURE_COLUMNS, *outcome_columns))
    kpis_df = build_kpi_table(
        scored_df.select(*KEY_COLUMNS, *outcome_columns),
        scored_df,
        market.bronze,
        market,
    )
    return market.publish(tables.KPIS, kpis_df)
