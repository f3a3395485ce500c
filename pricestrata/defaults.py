"""Default business parameters, which jobs can override."""

from datetime import date

# Benchmark ticker for all stocks. It is quoted in the base currency.
BENCHMARK = "SPY"
BASE_CURRENCY = "QDL"

# Backfill date range: start inclusive, end exclusive.
BACKFILL_START = date(2013, 1, 1)
BACKFILL_END = date(2024, 10, 31)

# A raw table with fewer rows than this is treated as a failed load.
MIN_RAW_ROWS = 500

# Prices are winsorised at this many standard deviations from the mean.
CLIP_SIGMAS = 3.0

# Number of bars per year, and the minimum one-year excess return that counts as a hit.
TRADING_DAYS_PER_YEAR = 252
HIT_THRESHOLD = 0.02

# Number of expanding-window cross-validation folds.
N_FOLDS = 5

# A trading day's grades are due at this local hour of the next calendar day.
DEADLINE_HOUR = 6
DEADLINE_ZONE = "America/New_York"
