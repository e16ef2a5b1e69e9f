"""Shared DuckDB SQL fragments for building expected query results.

They favour readability over performance. DuckDB divides decimals as doubles, so exact results are computed with
128-bit integers.
"""

SERIES_ORDER = "PARTITION BY source_id, char_code ORDER BY rate_date"
TRACKED_CODES_FILTER = (
    "char_code IN ('USD', 'EUR', 'GBP', 'CNY', 'JPY', 'CHF', 'HKD', 'TRY')"
)
POSITIVE_RATES = "(SELECT * FROM rates WHERE rate_per_unit > 0)"


def to_ticks(price: str) -> str:
    """Return SQL that converts a price to integer ticks of 0.0001."""
    return f"CAST({price} * 10000 AS HUGEINT)"


def rounded_ticks(dividend: str, divisor: str, digits: int = 10) -> str:
    """Return SQL that converts a quotient in ticks to a decimal with scale 4, rounding half away from zero."""
    abs_quotient = (
        f"((2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0))"
    )
    return f"CAST(sign({dividend}) * sign({divisor}) * {abs_quotient} * 0.0001 AS DECIMAL({digits}, 4))"


def period_start(unit: str, date_col: str = "rate_date") -> str:
    """Return SQL that truncates a date to the start of its week, month, quarter or year."""
    return f"CAST(date_trunc('{unit}', {date_col}) AS DATE)"


BAR_AGGREGATES = f"""
    arg_min(rate_per_unit, rate_date) AS open_rate, arg_max(rate_per_unit, rate_date) AS close_rate,
    min(rate_per_unit) AS min_rate, max(rate_per_unit) AS max_rate,
    {rounded_ticks(to_ticks("sum(rate_per_unit)"), "count(rate_per_unit)")} AS avg_rate,
    CAST(count(*) AS INTEGER) AS days_count"""


def weekly_bars(rates: str = "rates", extra: str = "") -> str:
    """Return SQL that aggregates a rates table or subquery into weekly OHLC bars."""
    return f"""(
        SELECT source_id, char_code AS currency_code, {period_start("week")} AS week_start_date,
            {period_start("week")} + 6 AS week_end_date, {BAR_AGGREGATES} {extra}
        FROM {rates} GROUP BY ALL)"""


def returns(rates: str = "rates") -> str:
    """Return SQL that adds prices in ticks, the row number `rn` and the truncated return in basis points, `bp`."""
    return f"""(
        SELECT *, price * 10000 // nullif(previous, 0) - 10000 AS bp,
            CAST(price AS DOUBLE) / nullif(previous, 0) AS ratio
        FROM (
            SELECT *, {to_ticks("rate_per_unit")} AS price, lag({to_ticks("rate_per_unit")}) OVER series AS previous,
                lag(rate_date) OVER series AS previous_date, row_number() OVER series AS rn
            FROM {rates} WINDOW series AS ({SERIES_ORDER})))"""


def scores(rates: str = "rates") -> str:
    """Return SQL that adds 30-row rolling sums to the returns, plus `z` and `anomalous` from the 30th row onward."""
    return f"""(
        SELECT *, n * squares - total * total AS spread, sqrt(spread) / n / 100 AS volatility,
            CASE WHEN rn >= 30 AND spread > 0 THEN (n * bp - total) / sqrt(spread) END AS z,
            CASE WHEN z IS NOT NULL THEN (n * bp - total) * (n * bp - total) > 4 * spread END AS anomalous,
            (prices * price - price_total) * n AS level_gap,
            CASE WHEN spread > 0 THEN (level_gap * level_gap - 1) // (40000 * prices * prices) >= spread END
                AS level_anomalous
        FROM (
            SELECT *, count(bp) OVER frame AS n, sum(bp) OVER frame AS total, sum(bp * bp) OVER frame AS squares,
                count(price) OVER frame AS prices, sum(price) OVER frame AS price_total
            FROM {returns(rates)} WINDOW frame AS ({SERIES_ORDER} ROWS 29 PRECEDING)))"""


def volatility_rows(rates: str = "rates", condition: str = "true") -> str:
    """Return SQL that computes volatility mart rows from a rates table or subquery."""
    return f"""(
        SELECT source_id, char_code AS currency_code, rate_date, rate_per_unit,
            CAST(bp * 0.01 AS DECIMAL(18, 4)) AS daily_return_pct,
            CAST((price - previous) * 0.0001 AS DECIMAL(11, 4)) AS daily_return_abs,
            price_total / prices / 10000 AS rolling_avg_30d, volatility AS rolling_volatility_30d,
            total / n / 100 AS rolling_avg_return_30d, z AS z_score, CAST(anomalous AS INTEGER) AS is_anomaly
        FROM {scores(rates)} WHERE rn >= 30 AND {condition})"""


def typed_quotes(condition: str) -> str:
    """Return SQL that parses raw quotes matching `condition` into `amount` and `lot`, with any rejection `reason`."""
    return f"""(
    SELECT *, {rounded_ticks(to_ticks("amount"), "lot")} AS rate_per_unit,
        CASE WHEN NOT value_ok THEN 'bad_value' WHEN value_ok AND amount IS NULL THEN 'value_overflow'
            WHEN NOT nominal_ok THEN 'bad_nominal' WHEN lot = 0 THEN 'zero_nominal' END AS reason
    FROM (
        SELECT *, regexp_full_match(trim(value, ' '), '[+-]?[0-9]+([.,][0-9]+)?') AS value_ok,
            regexp_full_match(trim(nominal, ' '), '[0-9]{{1,9}}') AS nominal_ok,
            TRY_CAST(regexp_extract(replace(value, ',', '.'), '[+-]?[0-9]+([.][0-9]{{1,5}})?')
                AS DECIMAL(38, 5)) AS wide,
            CASE WHEN value_ok AND abs(wide) < 999999.99995 THEN CAST(round(wide, 4) AS DECIMAL(10, 4)) END AS amount,
            CASE WHEN nominal_ok THEN TRY_CAST(nominal AS INTEGER) END AS lot
        FROM raw_quotes WHERE {condition}))"""


TYPED_QUOTES = typed_quotes(TRACKED_CODES_FILTER)

LATEST_VALID_LANDINGS = f"""(
    SELECT source_id, feed_date, feed_date AS rate_date, max(landed_at) AS landed_at
    FROM raw_quotes ANTI JOIN (
        SELECT source_id, feed_date, landed_at FROM {TYPED_QUOTES}
        GROUP BY ALL
        HAVING count(reason) > 0 OR count(*) > count(DISTINCT char_code)
            OR bool_or(char_code NOT IN (SELECT char_code FROM currencies))
    ) USING (source_id, feed_date, landed_at)
    GROUP BY ALL)"""

LATEST_VALID_RATES = f"""(
    SELECT source_id, rate_date, char_code, lot AS nominal, amount AS value, rate_per_unit, landed_at
    FROM {TYPED_QUOTES} JOIN {LATEST_VALID_LANDINGS} USING (source_id, feed_date, landed_at))"""


def rates_after_load(date_filter: str = "true") -> str:
    """Return SQL for the rates table, without load timestamps, after loading raw quotes filtered on `rate_date`."""
    return f"""(
        SELECT * EXCLUDE (loaded_at)
        FROM rates ANTI JOIN (SELECT * FROM {LATEST_VALID_LANDINGS} WHERE {date_filter}) USING (source_id, rate_date)
        UNION ALL BY NAME
        SELECT * EXCLUDE (landed_at) FROM {LATEST_VALID_RATES} WHERE {date_filter})"""
