"""Expected results of the pipelines that start from the raw zone, in DuckDB SQL."""

from ratemill.queries.shared_sql import (
    period_start,
    rates_after_load,
    typed_quotes,
    weekly_bars,
)

WEEKLY_CLOSES_AFTER_RELOAD = f"""
    SELECT source_id, currency_code, week_start_date, close_rate, days_count FROM {weekly_bars(rates_after_load())}"""

ROWS_AFTER_ONBOARDING = f"""
    WITH added AS (
        FROM {typed_quotes("regexp_full_match(char_code, '[A-Z][A-Z][A-Z]')")} ANTI JOIN currencies USING (char_code)),
    refused AS (
        SELECT source_id, feed_date, landed_at FROM added
        GROUP BY ALL HAVING count(reason) > 0 OR count(*) > count(DISTINCT char_code)),
    standing AS (
        SELECT source_id, feed_date, max(landed_at) AS landed_at
        FROM raw_quotes ANTI JOIN refused USING (source_id, feed_date, landed_at) GROUP BY ALL),
    stored AS (
        SELECT source_id, char_code, rate_date, rate_per_unit FROM rates SEMI JOIN currencies USING (char_code)
        UNION ALL
        SELECT source_id, char_code, feed_date, rate_per_unit
        FROM added SEMI JOIN standing USING (source_id, feed_date, landed_at))
    SELECT source_id, char_code, count(*) AS rate_rows, CAST(sum(rate_per_unit) AS DECIMAL(20, 4)) AS unit_sum,
        count(DISTINCT {period_start("week")}) AS weekly_rows, greatest(count(*) - 29, 0) AS volatility_rows
    FROM stored GROUP BY ALL"""
