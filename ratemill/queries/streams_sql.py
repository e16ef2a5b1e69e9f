"""Expected final results of the streaming queries, as DuckDB SQL over the full input tables."""

from ratemill.queries.shared_sql import SERIES_ORDER, LATEST_VALID_RATES, scores

LOADED_RATES = f"SELECT * FROM {LATEST_VALID_RATES}"

ALERTS = f"""
    SELECT source_id, char_code, rate_date, CAST(bp * 0.01 AS DECIMAL(18, 4)) AS daily_return_pct, z AS z_score
    FROM {scores()} WHERE anomalous"""

LATEST_RATES = f"""
    SELECT source_id, char_code, rate_date, rate_per_unit, lag(rate_date) OVER series AS previous_date,
        lag(rate_per_unit) OVER series AS previous_rate, rate_per_unit - previous_rate AS rate_change
    FROM rates WHERE rate_per_unit IS NOT NULL
    WINDOW series AS ({SERIES_ORDER})
    QUALIFY lead(rate_date) OVER series IS NULL"""

OUTAGES = """
    SELECT source_id, min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at,
        count(*) AS failures, count(*) - count(http_status) AS no_response
    FROM (
        SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY source_id ORDER BY fetched_at) AS outage
        FROM (
            SELECT source_id, fetched_at, http_status,
                epoch_us(fetched_at)
                - lag(epoch_us(fetched_at)) OVER (PARTITION BY source_id ORDER BY fetched_at) AS pause
            FROM feed_documents WHERE http_status IS NULL OR http_status >= 400))
    GROUP BY source_id, outage"""
