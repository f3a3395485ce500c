"""Data layers used by the queries, derived lazily from a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame

from pricestrata.defaults import BACKFILL_END, BACKFILL_START
from pricestrata.models.linear import LinearModel, model_in_use
from pricestrata.operators import gold
from pricestrata.operators.cleaning import clean_bars
from pricestrata.operators.training import TRAINING_COLUMNS, NumberedRows, complete_rows
from pricestrata.operators.winsorize import clip, sigma_bounds
from pricestrata.plans import tables
from pricestrata.plans.training import training_set
from pricestrata.sources import vendor
from pricestrata.sources.inputs import InputReader
from pricestrata.sources.scratch import create_scratch_dir, stage
from pricestrata.sources.warehouse import Table, Warehouse


class MarketContext(InputReader):
    """Per-query access to the input tables and the datasets derived from them."""

    @cached_property
    def warehouse(self) -> Warehouse:
        """An initially empty warehouse in the shared scratch directory."""
        return Warehouse(self.spark, create_scratch_dir(self.spark).path)

    @property
    def downloaded_bars(self) -> DataFrame:
        """Bars from the vendor downloads, filtered to listed tickers and the backfill date range."""
        downloads_df = self.read("vendor_files")
        securities_df = self.read("securities")
        return vendor.read_bars(
            downloads_df, securities_df, BACKFILL_START, BACKFILL_END
        )

    @property
    def clean_bars(self) -> DataFrame:
        """The bronze rows as an unmaterialised DataFrame, for queries that read them only once."""
        return clean_bars(self.read("raw_prices"))

    @cached_property
    def bronze(self) -> DataFrame:
        """The bronze rows, staged for reuse."""
        return stage(self.clean_bars)

    @cached_property
    def silver(self) -> DataFrame:
        """The bronze rows with winsorised prices."""
        return clip(self.bronze, sigma_bounds(self.bronze))

    @property
    def features(self) -> DataFrame:
        """The gold features."""
        return gold.gold_features(self.silver)

    @property
    def panel(self) -> DataFrame:
        """The gold features and labels in a single DataFrame."""
        return gold.build_gold_panel(self.silver)

    @property
    def complete_rows(self) -> DataFrame:
        """The panel rows that have all features and a label."""
        return complete_rows(self.panel)

    @cached_property
    def dated_rows(self) -> DataFrame:
        """The complete rows with the date each label becomes available, staged for reuse."""
        return stage(self.complete_rows.select(*TRAINING_COLUMNS, "label_end"))

    @cached_property
    def training(self) -> NumberedRows:
        """The complete rows, numbered in training order."""
        return training_set(self.panel)

    @cached_property
    def model(self) -> LinearModel:
        """The saved linear model used for serving."""
        return model_in_use(self.read("linear_models"))

    @property
    def scored(self) -> DataFrame:
        """The stock bars with their returns and the serving model's predictions."""
        return self.model.score(gold.stock_returns(self.silver))

    def store_bronze(self) -> DataFrame:
        """Write the backfill's bronze rows to the warehouse and read them back."""
        return self.publish(tables.BRONZE, self.clean_bars)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and read it back."""
        self.warehouse.replace(table, df)
        return self.warehouse.read(table)

    def report_path(self, name: str) -> str:
        """Return the output path for the CSV export ``name``."""
        return self.warehouse.root.path_of(f"reports/{name}")
