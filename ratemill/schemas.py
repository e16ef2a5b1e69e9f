"""Schemas and keys of the tables that the jobs read and write."""

# The currencies whose quotes are loaded as rates.
TRACKED_CODES = ("USD", "EUR", "GBP", "CNY", "JPY", "CHF", "HKD", "TRY")

SERIES_KEY = ("source_id", "char_code")
MARKET_DAY_KEY = ("char_code", "rate_date")
SOURCE_DAY_KEY = ("source_id", "rate_date")
FEED_DAY_KEY = ("source_id", "feed_date")
LANDING_KEY = (*FEED_DAY_KEY, "landed_at")
RATE_KEY = (*SOURCE_DAY_KEY, "char_code")
WEEKLY_KEY = ("source_id", "currency_code", "week_start_date")
VOLATILITY_KEY = ("source_id", "currency_code", "rate_date")

CURRENCIES = "char_code string, name string"

FEED_SOURCES = (
    "source_id bigint, name string, kind string, start_date date, end_date date"
)

FEED_DOCUMENTS = """
    fetch_id bigint, source_id bigint, request_date date, fetched_at timestamp, http_status int, body binary"""

QUOTE_TEXT = "valute_id string, num_code string, char_code string, nominal string, name string, value string"

RAW_QUOTES = f"source_id bigint, feed_date date, landed_at timestamp, {QUOTE_TEXT}"

RAW_ZONE = f"{RAW_QUOTES}, extra_fields map<string,string>, quote_no int, fetch_id bigint, fetched_at timestamp"

RATES = """
    source_id bigint, rate_date date, char_code string,
    nominal int, value decimal(10,4), rate_per_unit decimal(10,4), loaded_at timestamp"""

WEEKLY_BARS = """
    source_id bigint, currency_code string, week_start_date date, week_end_date date,
    open_rate decimal(10,4), close_rate decimal(10,4), min_rate decimal(10,4), max_rate decimal(10,4),
    avg_rate decimal(10,4), days_count int"""

WEEKLY_VERSIONS = f"insert_id bigint, {WEEKLY_BARS}, version timestamp"

VOLATILITY = """
    source_id bigint, currency_code string, rate_date date, rate_per_unit decimal(10,4),
    daily_return_pct decimal(18,4), daily_return_abs decimal(11,4),
    rolling_avg_30d double, rolling_volatility_30d double, rolling_avg_return_30d double,
    z_score double, is_anomaly int"""

VOLATILITY_VERSIONS = f"insert_id bigint, {VOLATILITY}, version timestamp"

LEVEL_VOLATILITY = """
    source_id bigint, currency_code string, rate_date date, rate_per_unit decimal(10,4),
    daily_return_pct decimal(10,4), daily_return_abs decimal(10,4),
    rolling_avg_30d decimal(10,4), rolling_volatility_30d decimal(10,4),
    z_score double, is_anomaly int"""

ALERTS = "source_id bigint, char_code string, rate_date date, daily_return_pct decimal(18,4), z_score double"

LATEST_RATES = """
    source_id bigint, char_code string, rate_date date, rate_per_unit decimal(10,4),
    previous_date date, previous_rate decimal(10,4), rate_change decimal(11,4)"""

OUTAGES = "source_id bigint, first_failed_at timestamp, last_failed_at timestamp, failures bigint, no_response bigint"
