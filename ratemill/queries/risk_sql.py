"""Expected results of the anomaly and risk queries, in DuckDB SQL."""

from ratemill.queries.shared_sql import (
    POSITIVE_RATES,
    SERIES_ORDER,
    period_start,
    returns,
    rounded_ticks,
    scores,
    to_ticks,
)

ANOMALY_COUNTS = f"""
    SELECT CAST(3 - grouping(char_code) - grouping(month_start) - grouping(kind) AS INTEGER) AS level,
        char_code, month_start, kind, count(*) AS scored_rows, count(*) FILTER (anomalous) AS anomalies
    FROM (SELECT *, {period_start("month")} AS month_start FROM {scores()}) LEFT JOIN feed_sources USING (source_id)
    WHERE z IS NOT NULL
    GROUP BY ROLLUP (char_code, month_start, kind) HAVING count(*) > 0"""

EPISODES = f"""
    SELECT source_id, char_code, min(rate_date) AS first_date, max(rate_date) AS last_date,
        CAST(count(*) AS INTEGER) AS anomalies, CAST(count(*) FILTER (z > 0) AS INTEGER) AS rises, max(abs(z)) AS peak_z
    FROM (
        SELECT *, count(*) FILTER (pause > 5) OVER ({SERIES_ORDER}) AS episode
        FROM (SELECT *, rate_date - lag(rate_date) OVER ({SERIES_ORDER}) AS pause FROM {scores()} WHERE anomalous))
    GROUP BY source_id, char_code, episode"""

SHOCK_DAYS = f"""
    SELECT char_code, rate_date, count(z) AS scored_sources,
        count(*) FILTER (anomalous AND z > 0) AS rising, count(*) FILTER (anomalous AND z < 0) AS falling
    FROM {scores()}
    GROUP BY ALL HAVING rising + falling >= greatest(2, scored_sources / 2)"""

INCREMENT_DRIFT = f"""
    WITH sums AS (
        SELECT *, count(bp) OVER shorter * bp - sum(bp) OVER shorter AS short_gap,
            count(bp) OVER shorter * sum(bp * bp) OVER shorter - sum(bp) OVER shorter * sum(bp) OVER shorter
                AS short_spread,
            count(*) OVER ({SERIES_ORDER} RANGE INTERVAL 29 DAYS PRECEDING) AS days
        FROM {scores()} WINDOW shorter AS ({SERIES_ORDER} ROWS 28 PRECEDING)),
    compared AS (
        SELECT *, abs(z - short_gap / sqrt(short_spread)) AS z_gap, short_gap * short_gap > 4 * short_spread AS flagged
        FROM sums WHERE days = 30 AND z IS NOT NULL AND short_spread > 0)
    SELECT char_code, {period_start("month")} AS month_start, count(*) AS compared_rows,
        count(*) FILTER (flagged AND NOT anomalous) AS flags_added,
        count(*) FILTER (anomalous AND NOT flagged) AS flags_lost, avg(z_gap) AS mean_z_gap, max(z_gap) AS max_z_gap
    FROM compared GROUP BY ALL"""


def _anomaly_label(condition: str) -> str:
    return f"CASE {condition} WHEN true THEN 'anomaly' WHEN false THEN 'normal' ELSE 'undefined' END"


RULE_AGREEMENT = f"""
    SELECT char_code, {_anomaly_label("anomalous")} AS return_flag, {_anomaly_label("round(abs(uncut_z), 10) > 2")} AS precise_flag,
        {_anomaly_label("level_anomalous")} AS level_flag, count(*) AS row_count
    FROM (
        SELECT *, CASE WHEN min(uncut) OVER frame < max(uncut) OVER frame
            THEN (uncut - avg(uncut) OVER frame) / stddev_pop(uncut) OVER frame END AS uncut_z
        FROM (SELECT *, (price - previous) / nullif(previous, 0) AS uncut FROM {scores()})
        WINDOW frame AS ({SERIES_ORDER} ROWS 29 PRECEDING))
    WHERE rn >= 30 GROUP BY ALL"""


def _calendar_window_columns(days: int) -> str:
    window_spec = f"({SERIES_ORDER} RANGE INTERVAL {days - 1} DAYS PRECEDING)"
    return f"""
        CAST(count(bp) OVER {window_spec} AS INTEGER) AS returns_{days}d,
        stddev_pop(bp) OVER {window_spec} / 100 AS volatility_{days}d"""


CALENDAR_VOLATILITY = f"""
    SELECT source_id, char_code, rate_date, {",".join(map(_calendar_window_columns, (7, 30, 90)))} FROM {returns()}"""

EWMA_VOLATILITY = f"""
    WITH RECURSIVE moves AS (SELECT *, 100 * (ratio - 1) AS return_pct FROM {returns(POSITIVE_RATES)}),
    smoothed AS (
        SELECT source_id, char_code, rate_date, return_pct, rn + 1 AS rn, return_pct * return_pct AS variance
        FROM moves WHERE rn = 2
        UNION ALL
        SELECT source_id, char_code, moves.rate_date, moves.return_pct, rn + 1,
            0.94 * variance + 0.06 * moves.return_pct * moves.return_pct
        FROM smoothed JOIN moves USING (source_id, char_code, rn))
    SELECT source_id, char_code, rate_date, return_pct, sqrt(variance) AS ewma_volatility FROM smoothed"""

DRAWDOWNS = f"""
    WITH priced AS {returns(POSITIVE_RATES)},
    troughs AS (
        SELECT source_id, char_code, peak, 100 * (1 - price / peak) AS drawdown_pct,
            CASE WHEN price < peak THEN rate_date END AS trough_date
        FROM (SELECT *, max(price) OVER ({SERIES_ORDER}) AS peak FROM priced)
        QUALIFY row_number() OVER (PARTITION BY source_id, char_code ORDER BY price / peak, rate_date) = 1)
    SELECT source_id, char_code, drawdown_pct,
        min(rate_date) FILTER (rate_date < trough_date AND price = peak) AS peak_date, trough_date,
        min(rate_date) FILTER (rate_date > trough_date AND price >= peak) AS recovery_date
    FROM troughs JOIN priced USING (source_id, char_code) GROUP BY ALL"""

VALUE_AT_RISK_BREACHES = f"""
    SELECT source_id, char_code, CAST(count(*) AS INTEGER) AS tested_days,
        CAST(count(*) FILTER (bp < earlier[5]) AS INTEGER) AS breaches,
        CAST(arg_max(earlier[5], rate_date) * 0.01 AS DECIMAL(18, 4)) AS last_limit_pct,
        CAST(min(bp) FILTER (bp < earlier[5]) * 0.01 AS DECIMAL(18, 4)) AS worst_breach_pct
    FROM (
        SELECT *, list_sort(list(bp) OVER ({SERIES_ORDER} ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)) AS earlier
        FROM {returns()} WHERE bp IS NOT NULL)
    WHERE len(earlier) = 100 GROUP BY ALL"""

PRECISE_VOLATILITY_ROWS = f"""
    WITH precise AS (
        SELECT *, {rounded_ticks("(price - previous) * 1000000", "previous", digits=30)} AS pct, {to_ticks("pct")} AS steps
        FROM {returns()}),
    framed AS (
        SELECT *, avg(price) OVER frame AS mean_price, count(steps) OVER frame AS n, sum(steps) OVER frame AS total,
            n * sum(steps * steps) OVER frame - total * total AS spread, n * steps - total AS gap
        FROM precise WINDOW frame AS ({SERIES_ORDER} ROWS 29 PRECEDING))
    SELECT source_id, char_code AS currency_code, rate_date, rate_per_unit,
        CAST(pct AS DECIMAL(18, 4)) AS daily_return_pct,
        CAST((price - previous) * 0.0001 AS DECIMAL(11, 4)) AS daily_return_abs, mean_price / 10000 AS rolling_avg_30d,
        sqrt(spread) / n / 10000 AS rolling_volatility_30d, total / n / 10000 AS rolling_avg_return_30d,
        gap / sqrt(nullif(spread, 0)) AS z_score, CAST(gap * gap > 4 * nullif(spread, 0) AS INTEGER) AS is_anomaly
    FROM framed WHERE rn >= 30"""
