"""Expected results of the mart queries, in DuckDB SQL. New version timestamps vary between runs and are excluded."""

from ratemill.queries.shared_sql import (
    SERIES_ORDER,
    period_start,
    rounded_ticks,
    scores,
    volatility_rows,
    weekly_bars,
)

_LATEST_BAR_WINDOW = "PARTITION BY source_id, currency_code, week_start_date ORDER BY version DESC, insert_id DESC"
_LATEST_BARS = f"(SELECT * FROM weekly_versions QUALIFY row_number() OVER ({_LATEST_BAR_WINDOW}) = 1)"
_SCORE_PARTITION = "PARTITION BY source_id, currency_code, rate_date"
_IS_LATEST_SCORE = (
    f"row_number() OVER ({_SCORE_PARTITION} ORDER BY version DESC, insert_id DESC) = 1"
)
_IS_NEW = "loaded_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'"


def _rates_between(start_date: str, end_date: str) -> str:
    return f"(SELECT * FROM rates WHERE rate_date BETWEEN DATE '{start_date}' AND DATE '{end_date}')"


def _weekly_risks(scored_rates: str) -> str:
    return f"""(
        SELECT source_id, currency_code, {period_start("week")} AS week_start_date, count(*) AS scores,
            count(*) FILTER (is_anomaly = 1) AS flags, max(rate_date) FILTER (is_anomaly = 1) AS last_anomaly_date,
            last(rolling_volatility_30d ORDER BY rate_date) AS close_volatility
        FROM {scored_rates} GROUP BY ALL)"""


_RISK_COUNTS = "CAST(coalesce(scores, 0) AS INTEGER) AS scored_days, CAST(coalesce(flags, 0) AS INTEGER) AS anomalies"

WEEKLY_BARS = f"SELECT * FROM {weekly_bars()}"

BARS_OF_RUN_WEEK = (
    f"SELECT * FROM {weekly_bars(_rates_between('2024-03-11', '2024-03-17'))}"
)

REFRESHED_WEEKLY_BARS = f"""
    WITH fresh AS ({BARS_OF_RUN_WEEK})
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT * EXCLUDE (insert_id, version)
    FROM {_LATEST_BARS} ANTI JOIN fresh USING (source_id, currency_code, week_start_date)"""

COMPACTED_WEEKLY_BARS = f"""
    SELECT * EXCLUDE (insert_id), insert_id,
        count(*) OVER (PARTITION BY source_id, currency_code, week_start_date) - 1 AS rows_dropped
    FROM weekly_versions QUALIFY row_number() OVER ({_LATEST_BAR_WINDOW}) = 1"""

COMPACTED_VOLATILITY_ROWS = f"""
    SELECT * EXCLUDE (insert_id), insert_id, count(*) OVER ({_SCORE_PARTITION}) - 1 AS rows_dropped
    FROM volatility_versions QUALIFY {_IS_LATEST_SCORE}"""

WEEKLY_RISK_REPORT = f"""
    SELECT source_id, currency_code, week_start_date, name AS currency_name,
        open_rate, close_rate, min_rate, max_rate, days_count, {_RISK_COUNTS}, last_anomaly_date, close_volatility
    FROM {_LATEST_BARS}
    FULL JOIN {_weekly_risks(f"(FROM volatility_versions QUALIFY {_IS_LATEST_SCORE})")}
        USING (source_id, currency_code, week_start_date)
    LEFT JOIN currencies ON char_code = currency_code"""

WEEKLY_BARS_WITH_SCORES = f"""
    SELECT bars.* EXCLUDE (week_end_date), {_RISK_COUNTS}, close_volatility
    FROM {weekly_bars()} AS bars
    LEFT JOIN {_weekly_risks(volatility_rows())} USING (source_id, currency_code, week_start_date)"""

WEEKLY_BARS_AS_OF = f"""
    WITH earlier AS (
        SELECT * FROM weekly_versions WHERE version <= TIMESTAMPTZ '2023-10-05 00:00:00+00'
        QUALIFY row_number() OVER ({_LATEST_BAR_WINDOW}) = 1)
    SELECT e.* EXCLUDE (insert_id),
        [e.open_rate, e.close_rate, e.min_rate, e.max_rate, e.avg_rate, e.days_count] IS DISTINCT FROM
        [n.open_rate, n.close_rate, n.min_rate, n.max_rate, n.avg_rate, n.days_count] AS restated
    FROM earlier AS e JOIN {_LATEST_BARS} AS n USING (source_id, currency_code, week_start_date)"""

WEEKLY_MART_DIFFERENCES = f"""
    SELECT source_id, currency_code, week_start_date,
        CASE WHEN s.days_count IS NULL THEN 'missing' WHEN d.days_count IS NULL THEN 'without_rates'
            ELSE 'outdated' END AS problem,
        s.close_rate AS stored_close, d.close_rate AS due_close, s.days_count AS stored_days, d.days_count AS due_days
    FROM {_LATEST_BARS} AS s FULL JOIN {weekly_bars()} AS d USING (source_id, currency_code, week_start_date)
    WHERE [s.open_rate, s.close_rate, s.min_rate, s.max_rate, s.avg_rate, s.days_count] IS DISTINCT FROM
        [d.open_rate, d.close_rate, d.min_rate, d.max_rate, d.avg_rate, d.days_count]"""

REPAIRED_WEEKLY_BARS = f"""
    SELECT * FROM {weekly_bars(extra=f", CAST(count(*) FILTER ({_IS_NEW}) AS INTEGER) AS new_rows")}
    WHERE new_rows > 0"""

VOLATILITY_ROWS = f"SELECT * FROM {volatility_rows()}"

VOLATILITY_INCREMENT = (
    f"SELECT * FROM {volatility_rows(_rates_between('2024-02-12', '2024-03-13'))}"
)

VOLATILITY_AFTER_INCREMENT = f"""
    WITH increment AS ({VOLATILITY_INCREMENT})
    SELECT * FROM increment
    UNION ALL
    SELECT * FROM {volatility_rows(_rates_between("0001-01-01", "2024-03-12"))}
    ANTI JOIN increment USING (source_id, currency_code, rate_date)"""

_RATES_WITH_NEW_INPUTS = f"(SELECT *, bool_or({_IS_NEW}) OVER ({SERIES_ORDER} ROWS 30 PRECEDING) AS touched FROM rates)"

REPAIRED_VOLATILITY_ROWS = (
    f"SELECT * FROM {volatility_rows(_RATES_WITH_NEW_INPUTS, 'touched')}"
)

LEVEL_SCORES = f"""
    SELECT source_id, char_code AS currency_code, rate_date,
        CAST(coalesce(rate_per_unit, 0) AS DECIMAL(10, 4)) AS rate_per_unit,
        CAST(coalesce(bp, 0) * 0.01 AS DECIMAL(10, 4)) AS daily_return_pct,
        CAST(coalesce(price - previous, 0) * 0.0001 AS DECIMAL(10, 4)) AS daily_return_abs,
        CAST(coalesce({rounded_ticks("price_total", "prices")}, 0) AS DECIMAL(10, 4)) AS rolling_avg_30d,
        CAST(coalesce(volatility, 0) AS DECIMAL(10, 4)) AS rolling_volatility_30d,
        coalesce((prices * price - price_total) / prices / 10000 / nullif(volatility, 0), 0) AS z_score,
        CAST(coalesce(level_anomalous, false) AS INTEGER) AS is_anomaly
    FROM {scores(_rates_between("2024-02-13", "2024-03-13"))}
    WHERE rn = 30 AND greatest(0, abs(bp) / 100, abs(price - previous) / 10000, round(volatility, 4)) < 1000000"""

MART_COVERAGE = f"""
    WITH numbered AS (
        SELECT *, rate_date BETWEEN DATE '2024-02-12' AND DATE '2024-03-13' AS recent,
            row_number() OVER ({SERIES_ORDER}) >= 30 AS in_first_run,
            recent AND count(*) FILTER (recent) OVER ({SERIES_ORDER}) >= 30 AS in_second_run
        FROM rates)
    SELECT source_id, char_code AS currency_code, count(DISTINCT {period_start("week")}) AS weekly_rows,
        count(*) AS weekly_days, count(*) FILTER (in_first_run) AS volatility_dates,
        count(*) FILTER (in_first_run) + count(*) FILTER (in_second_run) AS volatility_versions,
        max(rate_date) FILTER (in_first_run) AS last_scored_date
    FROM numbered GROUP BY ALL"""
