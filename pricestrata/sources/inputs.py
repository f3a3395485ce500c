"""Readers for the input tables, each stored as a Parquet file or directory in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricestrata import schemas

INPUT_SCHEMAS = {
    "raw_prices": schemas.BARS_SCHEMA,
    "vendor_files": schemas.DOWNLOADS_SCHEMA,
    "nightly_bars": schemas.DELIVERIES_SCHEMA,
    "securities": schemas.SECURITIES_SCHEMA,
    "filings": schemas.FILINGS_SCHEMA,
    "sector_prices": schemas.SECTOR_BARS_SCHEMA,
    "fx_rates": schemas.FX_RATES_SCHEMA,
    "macro_releases": schemas.MACRO_RELEASES_SCHEMA,
    "linear_models": schemas.LINEAR_MODELS_SCHEMA,
    "trading_costs": schemas.TRADING_COSTS_SCHEMA,
}


class InputReader:
    """Batch and streaming readers for the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of ``table``."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema, resolving columns by name."""
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def read_as_stored(self, table: str) -> DataFrame:
        """Read ``table`` with the schema inferred from its files, for jobs that validate it."""
        return self.spark.read.parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a file stream with its declared schema."""
        # By default, Spark silently skips files more than a week older than the newest one seen.
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams reject a plain path to a single file; a glob matches a file or a directory.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
