"""Definitions of the warehouse tables maintained by the jobs."""

from pricestrata.schemas import KEY_COLUMNS
from pricestrata.sources.warehouse import Table

# Price layers: raw, bronze, silver and gold.
RAW = Table("raw", "prices", KEY_COLUMNS)
BRONZE = Table("bronze", "prices", KEY_COLUMNS, by_year=True)
SILVER = Table("silver", "prices", KEY_COLUMNS, by_year=True)
GOLD_FEATURES = Table("gold", "features", KEY_COLUMNS, by_year=True)
GOLD_LABELS = Table("gold", "labels", KEY_COLUMNS, by_year=True)

# Vendor downloads: streamed bars with lineage, per-ticker counts, and quarantined lines and files.
LANDED_BARS = Table("raw", "landed_bars")
RAW_LAYER = (RAW, LANDED_BARS)
LOAD_COUNTS = Table("raw", "load_counts")
BAD_LINES = Table("raw", "bad_lines", ("file_id", "line_no"))
UNUSABLE_FILES = Table("raw", "unusable_files", ("file_id",))

# Nightly feed merge into bronze: applied and rejected deliveries, and overwritten backfill bars.
APPLIED_DELIVERIES = Table("feed", "applied_deliveries", KEY_COLUMNS, by_year=True)
REJECTED_DELIVERIES = Table("feed", "rejected_deliveries", ("delivery_id",))
DISPLACED_BARS = Table("feed", "displaced_bars")

# Feed-only tables, maintained by a stream that can run concurrently with the bronze merge.
LATEST_BARS = Table("feed", "latest_bars", KEY_COLUMNS, by_year=True)
USABLE_DELIVERIES = Table("feed", "usable_deliveries")
UNUSABLE_DELIVERIES = Table("feed", "unusable_deliveries", ("delivery_id",))

# Tables derived from the live feed combined with the stored history.
DAILY_SPREADS = Table("live", "daily_spreads", ("date", "column_name"))
LIVE_BOUNDS = Table("live", "bounds")
LIVE_SCORES = Table("live", "scores", KEY_COLUMNS, by_year=True)
MATURING_LABELS = Table("live", "maturing_labels", KEY_COLUMNS, by_year=True)
SETTLED_LABELS = Table("live", "settled_labels", by_year=True)

# Saved models; the linear and boosted tables retain earlier versions.
LINEAR_MODELS = Table("models", "linear")
BOOSTED_MODELS = Table("models", "boosted")
SECTOR_MODELS = Table("models", "by_sector")

# Completed trials of each tuning run, and the model versions evaluated for promotion.
TRIALS = Table("models", "trials")
MODEL_VERSIONS = Table("models", "versions")

# User-facing serving tables.
PREDICTIONS = Table("serving", "predictions")
BACKTEST_PREDICTIONS = Table("serving", "backtest_predictions")
SCORES = Table("serving", "scores", KEY_COLUMNS, by_year=True)
GRADES = Table("serving", "grades", KEY_COLUMNS, by_year=True)
PRICE_TARGETS = Table("serving", "price_targets")
EXPLANATIONS = Table("serving", "explanations")
BAR_HISTORY = Table("serving", "bar_history")

# Monitoring.
KPIS = Table("monitoring", "kpis")
GRADE_RUNS = Table("monitoring", "grade_runs")
GRADED_INPUTS = Table("monitoring", "graded_inputs")
FEED_QUALITY = Table("monitoring", "feed_quality", ("hour_start",))
FEED_ARRIVALS = Table("monitoring", "feed_arrivals")
