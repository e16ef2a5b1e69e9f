"""Expected results of the load queries, in DuckDB SQL. Load timestamps are excluded because they vary between runs."""

from ratemill.queries.shared_sql import (
    LATEST_VALID_LANDINGS,
    LATEST_VALID_RATES,
    TYPED_QUOTES,
    rates_after_load,
)

CURRENCY_COVERAGE = """
    SELECT char_code, name, count(rate_date) AS rate_rows, count(DISTINCT source_id) AS source_count,
        min(rate_date) AS first_date, max(rate_date) AS last_date
    FROM currencies LEFT JOIN rates USING (char_code)
    GROUP BY ALL"""

NORMALIZED_QUOTES = f"""
    SELECT source_id, feed_date AS rate_date, char_code, lot AS nominal, amount AS value, rate_per_unit, landed_at
    FROM {TYPED_QUOTES} WHERE reason IS NULL"""

REJECTED_QUOTES = f"""
    SELECT source_id, feed_date, landed_at, char_code, nominal, value, reason
    FROM {TYPED_QUOTES} WHERE reason IS NOT NULL"""

REJECTED_LANDINGS = f"""
    WITH checked AS (
        SELECT source_id, feed_date, landed_at,
            coalesce(
                arg_min(reason, list_position(['bad_value', 'value_overflow', 'bad_nominal', 'zero_nominal'], reason)),
                CASE WHEN count(*) > count(DISTINCT char_code) THEN 'repeated_code'
                    WHEN bool_or(char_code NOT IN (SELECT char_code FROM currencies)) THEN 'unknown_currency' END
            ) AS verdict
        FROM {TYPED_QUOTES} GROUP BY source_id, feed_date, landed_at)
    SELECT source_id, feed_date, checked.landed_at, verdict AS reason, standing.landed_at AS loaded_instead
    FROM checked LEFT JOIN {LATEST_VALID_LANDINGS} AS standing USING (source_id, feed_date)
    WHERE verdict IS NOT NULL"""

RATES_AFTER_DAILY_LOAD = "SELECT * FROM " + rates_after_load(
    "rate_date = DATE '2024-03-13'"
)

RATES_AFTER_BACKFILL = f"SELECT * FROM {rates_after_load()}"

KNOWN_RATES_AFTER_LOAD = (
    f"SELECT * FROM {rates_after_load()} SEMI JOIN currencies USING (char_code)"
)

RELOAD_CHANGES = f"""
    WITH stored AS (SELECT * FROM rates SEMI JOIN {LATEST_VALID_LANDINGS} USING (source_id, rate_date)),
    landed AS (SELECT * FROM {LATEST_VALID_RATES} SEMI JOIN rates USING (source_id, rate_date))
    SELECT source_id, rate_date, char_code,
        CASE WHEN stored.char_code IS NULL THEN 'insert' WHEN landed.char_code IS NULL THEN 'delete'
            ELSE 'update' END AS change,
        stored.nominal AS old_nominal, stored.value AS old_value,
        landed.nominal AS new_nominal, landed.value AS new_value
    FROM stored FULL JOIN landed USING (source_id, rate_date, char_code)
    WHERE change <> 'update' OR old_nominal IS DISTINCT FROM new_nominal OR old_value IS DISTINCT FROM new_value"""

PENDING_DAYS = """
    WITH due AS (
        SELECT source_id, CAST(unnest(generate_series(
            start_date, least(end_date, DATE '2024-03-13'), INTERVAL 1 DAY)) AS DATE) AS rate_date
        FROM feed_sources)
    SELECT source_id, rate_date AS pending_date, strftime(rate_date, 'date_req=%d/%m/%Y') AS request,
        strftime(rate_date, 'currencies/date=%Y-%m-%d/currencies.parquet') AS raw_path,
        EXISTS (SELECT 1 FROM raw_quotes WHERE raw_quotes.source_id = due.source_id AND feed_date = rate_date) AS landed
    FROM due ANTI JOIN rates USING (source_id, rate_date)"""

CONTROL_TOTALS = """
    SELECT rate_date, char_code, count(*) AS row_count, count(rate_per_unit) AS priced_rows,
        CAST(sum(nominal) AS BIGINT) AS nominal_sum, CAST(sum(value) AS DECIMAL(20, 4)) AS value_sum,
        CAST(sum(rate_per_unit) AS DECIMAL(20, 4)) AS unit_sum
    FROM rates GROUP BY ALL"""

LOOKBACK_PRICES = """
    SELECT source_id, rate_date, char_code, rate_per_unit
    FROM rates WHERE rate_date BETWEEN DATE '2024-02-12' AND DATE '2024-03-13'"""
