"""Expected results of the market queries, in DuckDB SQL."""

from ratemill.queries.shared_sql import (
    POSITIVE_RATES,
    period_start,
    returns,
    rounded_ticks,
    to_ticks,
)

_MEDIAN_RATE = "median(CAST(rate_per_unit AS DECIMAL(11, 5)))"

CONSENSUS_RATES = f"""
    SELECT char_code, rate_date, count(*) AS source_count, {_MEDIAN_RATE} AS median_rate,
        min(rate_per_unit) AS min_rate, max(rate_per_unit) AS max_rate,
        first(source_id ORDER BY rate_per_unit, source_id) AS min_source_id,
        first(source_id ORDER BY rate_per_unit DESC, source_id) AS max_source_id
    FROM {POSITIVE_RATES} GROUP BY ALL"""

OFF_MARKET_RATES = f"""
    SELECT source_id, rate_date, char_code, rate_per_unit, median_rate,
        median(CAST(abs(rate_per_unit - median_rate) AS DECIMAL(12, 6))) OVER (PARTITION BY char_code, rate_date)
            AS median_gap
    FROM {POSITIVE_RATES} JOIN ({CONSENSUS_RATES}) USING (char_code, rate_date)
    WHERE source_count >= 3
    QUALIFY abs(rate_per_unit - median_rate) > 6 * median_gap"""

CONVERTED_AMOUNTS = f"""
    WITH wanted AS (
        SELECT event_id, value, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS event_date,
            unnest((SELECT list(char_code) FROM currencies)) AS char_code
        FROM events)
    SELECT event_id, wanted.char_code, rate_date, median_rate AS market_rate,
        CASE WHEN isfinite(value) THEN value / median_rate END AS amount
    FROM wanted ASOF LEFT JOIN ({CONSENSUS_RATES}) AS market
        ON wanted.char_code = market.char_code AND event_date >= rate_date"""

TOP_MOVERS = f"""
    WITH closes AS (
        SELECT source_id, char_code, {period_start("week")} AS week_start_date,
            arg_max(rate_per_unit, rate_date) AS close_rate
        FROM {POSITIVE_RATES} GROUP BY ALL),
    moves AS (
        SELECT *, {rounded_ticks(to_ticks("(close_rate - previous_close)") + " * 1000000", to_ticks("previous_close"), 18)}
            AS change_pct
        FROM closes JOIN (
            SELECT source_id, char_code, week_start_date + 7 AS week_start_date, close_rate AS previous_close
            FROM closes
        ) USING (source_id, char_code, week_start_date))
    SELECT char_code, week_start_date, CAST(row_number() OVER ranking AS INTEGER) AS place,
        source_id, previous_close, close_rate, change_pct
    FROM moves
    WINDOW ranking AS (PARTITION BY char_code, week_start_date ORDER BY abs(change_pct) DESC, source_id)
    QUALIFY place <= 10"""

CROSS_RATES = """
    WITH units AS (SELECT *, CAST(value AS DOUBLE) / nominal AS unit FROM rates WHERE value > 0 AND nominal > 0)
    SELECT source_id, rate_date, a.char_code AS base_code, b.char_code AS quote_code, a.unit / b.unit AS cross_rate
    FROM units AS a JOIN units AS b USING (source_id, rate_date)
    WHERE a.char_code < b.char_code"""

CORRELATIONS = f"""
    WITH moves AS (SELECT *, ln(ratio) AS move FROM {returns(POSITIVE_RATES)} WHERE rate_date - previous_date = 1)
    SELECT source_id, a.char_code AS code_a, b.char_code AS code_b, count(*) AS common_days,
        CASE WHEN count(DISTINCT a.move) > 1 AND count(DISTINCT b.move) > 1
            THEN corr(b.move, a.move) END AS correlation,
        CASE WHEN count(DISTINCT a.move) > 1 THEN regr_slope(b.move, a.move) END AS beta
    FROM moves AS a JOIN moves AS b USING (source_id, rate_date)
    WHERE a.char_code < b.char_code
    GROUP BY ALL HAVING count(*) >= 30"""

MIRROR_GROUPS = f"""
    WITH RECURSIVE weeks AS (
        SELECT source_id, char_code, {period_start("week")} AS week, list(rate_per_unit ORDER BY rate_date) AS prices
        FROM {POSITIVE_RATES}
        GROUP BY ALL HAVING count(*) = 7 AND count(DISTINCT rate_per_unit) >= 5 AND min(rate_per_unit) >= 1),
    links AS (
        SELECT DISTINCT a.source_id AS reached, b.source_id AS further
        FROM weeks AS a JOIN weeks AS b USING (char_code, week, prices)),
    reach AS (
        SELECT DISTINCT source_id, source_id AS reached FROM rates
        UNION
        SELECT source_id, further FROM reach JOIN links USING (reached))
    SELECT source_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY source_id"""


def _reweighting_ctes(step: int) -> str:
    return f"""
        weights_{step} AS (
            SELECT source_id, count(*) AS used_rows, avg(abs(x - level)) AS mean_error,
                1 / pow(mean_error + 0.001, 2) AS weight
            FROM (
                SELECT source_id, x, sum(weight * x) OVER market / sum(weight) OVER market AS level
                FROM used JOIN weights_{step - 1} USING (source_id)
                WINDOW market AS (PARTITION BY char_code, rate_date))
            GROUP BY source_id)"""


TRUST_WEIGHTS = f"""
    WITH used AS (
        SELECT source_id, char_code, rate_date, ln(rate_per_unit) AS x
        FROM {POSITIVE_RATES} QUALIFY count(*) OVER (PARTITION BY char_code, rate_date) >= 3),
    weights_0 AS (SELECT DISTINCT source_id, 1 AS weight FROM used),
    {",".join(map(_reweighting_ctes, range(1, 11)))}
    SELECT source_id, used_rows, mean_error, weight / sum(weight) OVER () AS weight_share FROM weights_10"""

LAGGING_SOURCES = f"""
    WITH moves AS (
        SELECT source_id, char_code, rate_date, sign(price - previous) AS direction
        FROM {returns(POSITIVE_RATES)} WHERE rate_date - previous_date = 1 AND price <> previous),
    same_day AS (SELECT char_code, rate_date, sign(sum(direction)) AS market FROM moves GROUP BY ALL),
    day_before AS (SELECT char_code, rate_date + 1 AS rate_date, market FROM same_day)
    SELECT source_id, count(direction) AS moves, count(*) FILTER (direction = same_day.market) AS with_same_day,
        count(*) FILTER (direction = day_before.market) AS with_day_before,
        CASE WHEN count(direction) > 0 THEN with_day_before > with_same_day END AS trails_market
    FROM moves JOIN same_day USING (char_code, rate_date) LEFT JOIN day_before USING (char_code, rate_date)
        RIGHT JOIN (SELECT DISTINCT source_id FROM rates) USING (source_id)
    GROUP BY source_id"""
