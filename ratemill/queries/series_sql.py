"""Expected results of the series queries, in DuckDB SQL."""

from ratemill.queries.shared_sql import (
    BAR_AGGREGATES,
    POSITIVE_RATES,
    SERIES_ORDER,
    returns,
    rounded_ticks,
    to_ticks,
)

DAILY_RETURNS = f"""
    SELECT source_id, char_code, rate_date, rate_per_unit, previous_date,
        CAST(previous * 0.0001 AS DECIMAL(10, 4)) AS previous_rate,
        CAST((price - previous) * 0.0001 AS DECIMAL(11, 4)) AS return_abs,
        CAST(bp * 0.01 AS DECIMAL(18, 4)) AS return_pct,
        {rounded_ticks("(price - previous) * 1000000", "previous", digits=18)} AS precise_return_pct
    FROM {returns()}"""

PERIOD_BARS = f"""
    SELECT *, close_rate - lag(close_rate) OVER (PARTITION BY source_id, char_code, grain ORDER BY period_start)
        AS close_change
    FROM (
        SELECT source_id, char_code, grain, CAST(date_trunc(grain, rate_date) AS DATE) AS period_start, {BAR_AGGREGATES}
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM rates)
        GROUP BY ALL)"""

FILLED_CALENDAR = f"""
    WITH calendar AS (
        SELECT source_id, char_code,
            CAST(unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS DATE) AS rate_date
        FROM {POSITIVE_RATES} GROUP BY source_id, char_code)
    SELECT source_id, char_code, calendar.rate_date, rate_per_unit, quoted.rate_date AS quoted_date,
        CAST(calendar.rate_date - quoted.rate_date AS INTEGER) AS age_days
    FROM calendar ASOF JOIN {POSITIVE_RATES} AS quoted USING (source_id, char_code, rate_date)"""

GAPS = f"""
    SELECT source_id, char_code, previous_date + 1 AS gap_start, rate_date - 1 AS gap_end,
        CAST(rate_date - previous_date - 1 AS INTEGER) AS missing_days,
        (SELECT CAST(count(DISTINCT other.rate_date) AS INTEGER) FROM rates AS other
         WHERE other.source_id = gap.source_id
            AND other.rate_date > gap.previous_date AND other.rate_date < gap.rate_date) AS source_days
    FROM {returns()} AS gap WHERE rate_date - previous_date > 1"""

STALE_RUNS = f"""
    SELECT source_id, char_code, min(rate_date) AS first_date, max(rate_date) AS last_date,
        CAST(count(*) AS INTEGER) AS row_count, rate_per_unit, bool_or(is_last) AS ongoing
    FROM (
        SELECT *, lead(rate_date) OVER ({SERIES_ORDER}) IS NULL AS is_last,
            row_number() OVER ({SERIES_ORDER})
            - row_number() OVER (PARTITION BY source_id, char_code, rate_per_unit ORDER BY rate_date) AS island
        FROM rates)
    WHERE rate_per_unit IS NOT NULL
    GROUP BY source_id, char_code, rate_per_unit, island HAVING count(*) >= 7"""

DECIMAL_SHIFTS = f"""
    SELECT *, rate_per_unit / pow(10, places) AS repaired_rate
    FROM (
        SELECT source_id, char_code, rate_date, lag(rate_per_unit) OVER series AS previous_rate, rate_per_unit,
            lead(rate_per_unit) OVER series AS next_rate, CAST(unnest(range(-10, 11)) AS INTEGER) AS places
        FROM {POSITIVE_RATES} WINDOW series AS ({SERIES_ORDER}))
    WHERE places <> 0 AND abs(repaired_rate / previous_rate - 1) < 0.1 AND abs(repaired_rate / next_rate - 1) < 0.1"""

LOT_SIZE_PERIODS = f"""
    SELECT source_id, char_code, valid_from, lead(valid_from) OVER periods - 1 AS valid_to, nominal,
        lag(nominal) OVER periods AS previous_nominal, row_count
    FROM (
        SELECT source_id, char_code, nominal, min(rate_date) AS valid_from, CAST(count(*) AS INTEGER) AS row_count
        FROM (
            SELECT *, row_number() OVER ({SERIES_ORDER})
                - row_number() OVER (PARTITION BY source_id, char_code, nominal ORDER BY rate_date) AS island
            FROM rates WHERE nominal IS NOT NULL)
        GROUP BY source_id, char_code, nominal, island)
    WINDOW periods AS (PARTITION BY source_id, char_code ORDER BY valid_from)"""

INTEGRITY_PROBLEMS = f"""
    SELECT source_id, rate_date, char_code, problem, nominal, value, rate_per_unit, expected_rate
    FROM (
        SELECT *, {rounded_ticks(to_ticks("value"), "CAST(nominal AS BIGINT)")} AS expected_rate,
            unnest(['missing', 'not_positive', 'mismatch']) AS problem
        FROM rates)
    WHERE CASE problem
        WHEN 'missing' THEN nominal IS NULL OR value IS NULL OR rate_per_unit IS NULL
        WHEN 'not_positive' THEN least(nominal, value, rate_per_unit) <= 0
        ELSE rate_per_unit <> expected_rate END"""

SOURCE_FRESHNESS = """
    WITH days AS (
        SELECT source_id, rate_date, CAST(make_timestamp(epoch_us(max(loaded_at))) AS DATE) - rate_date AS delay
        FROM rates WHERE rate_date <= DATE '2024-03-13' GROUP BY source_id, rate_date)
    SELECT source_id,
        CASE WHEN end_date < DATE '2024-03-13' THEN 'ended' WHEN count(rate_date) = 0 THEN 'never_loaded'
            WHEN max(rate_date) < DATE '2024-03-13' THEN 'behind' ELSE 'current' END AS status,
        count(rate_date) AS loaded_days, max(rate_date) AS last_rate_date,
        CAST(DATE '2024-03-13' - max(rate_date) AS INTEGER) AS days_behind,
        count(*) FILTER (delay > 0) AS late_days, CAST(max(delay) AS INTEGER) AS max_delay_days
    FROM feed_sources LEFT JOIN days USING (source_id)
    GROUP BY source_id, end_date"""
