"""Column names, constants and defaults shared by all jobs."""

from datetime import date

# Series kinds: daily price bars, daily prices where only the open is kept, observations fetched by date
# range, and rates for which the provider always returns the full history.
BARS = "bars"
TARGET = "target"
OBSERVATIONS = "observations"
INDICATOR = "indicator"
KINDS = (BARS, TARGET, OBSERVATIONS, INDICATOR)

# Start date of a full load.
MIN_HISTORY_DATE = date(2000, 1, 1)

# Key columns for a series and for an observation (one series on one date).
SERIES_KEYS = ["series_id"]
OBSERVATION_KEYS = ["series_id", "obs_date"]

BAR_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "high_low",
)

# The label (the price to estimate), its moving average, and the feature columns in dataset order.
LABEL = "gold_open"
LABEL_EMA = "gold_ema_30"
FEATURES = (
    "sp500_open",
    "nasdaq_open",
    "us_rates_pct",
    "cpi",
    "usd_chf",
    "eur_usd",
    "gdp",
    "silver_open",
    "oil_open",
    "platinum_open",
    "palladium_open",
    LABEL_EMA,
)

# A panel maps each slot to one series. Bar slots use the opening price; value slots use the stored value.
BAR_SLOTS = (
    "sp500_open",
    "nasdaq_open",
    "silver_open",
    "oil_open",
    "platinum_open",
    "palladium_open",
)
VALUE_SLOTS = ("us_rates_pct", "cpi", "usd_chf", "eur_usd", "gdp", LABEL)
SLOTS = BAR_SLOTS + VALUE_SLOTS

# Moving average span, holdout size and number of validation folds.
EMA_SPAN = 30
HOLDOUT_ROWS = 300
FOLDS = 11
