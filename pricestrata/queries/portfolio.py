"""Monthly portfolio selection and performance metrics for the active model."""

from pyspark.sql import DataFrame, SparkSession

from pricestrata.operators import portfolio
from pricestrata.operators.currency import convert_to_base_currency
from pricestrata.operators.gold import with_sector_excess
from pricestrata.queries.market import MarketContext
from pricestrata.schemas import KEY_COLUMNS


def monthly_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each month's top quintile of tickers by predicted excess return, equally weighted."""
    return _select_monthly_picks(MarketContext(spark, data_dir))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the portfolio's monthly returns and compounded growth against the benchmark."""
    market = MarketContext(spark, data_dir)
    return portfolio.backtest(_select_monthly_picks(market), market.bronze)


def net_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the portfolio in the benchmark's currency, net of each venue's trading costs."""
    market = MarketContext(spark, data_dir)
    securities_df = market.read("securities")
    costs_df = market.read("trading_costs")
    converted_df = convert_to_base_currency(
        market.bronze, securities_df, market.read("fx_rates")
    )
    prices_df = converted_df.withColumnRenamed("adj_close_base", "adj_close")
    return portfolio.net_backtest(
        _select_monthly_picks(market), prices_df, market.bronze, securities_df, costs_df
    )


def information_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised active return, tracking error and information ratio per year."""
    return portfolio.information_ratio(portfolio_backtest(spark, data_dir))


def alpha_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the picks' 12-month excess return over their sector funds and its 2% hit rate."""
    market = MarketContext(spark, data_dir)
    picks_df = _select_monthly_picks(market, "stock_fwd_ret")
    sector_excess_df = with_sector_excess(
        picks_df, market.read("securities"), market.read("sector_prices")
    )
    return portfolio.alpha_hit_rate(sector_excess_df)


def annual_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio turnover per year."""
    return portfolio.annual_turnover(monthly_picks(spark, data_dir))


def _select_monthly_picks(market: MarketContext, *extra_columns: str) -> DataFrame:
    return portfolio.select_monthly_picks(
        market.scored.select(*KEY_COLUMNS, "prediction", *extra_columns)
    )
