"""Expected results of the model queries that have a unique solution, in DuckDB SQL."""

from ratemill.queries.shared_sql import POSITIVE_RATES, SERIES_ORDER, returns

CLIPPED_VOLATILITY = f"""
    WITH RECURSIVE passes AS (
        SELECT source_id, char_code, 0 AS rounds, count(*) AS all_returns, list(bp) AS kept
        FROM {returns()} WHERE bp IS NOT NULL GROUP BY source_id, char_code HAVING count(*) >= 30
        UNION ALL
        SELECT source_id, char_code, rounds + 1, all_returns, survivors
        FROM (
            SELECT *, list_filter(kept,
                lambda bp: (n * bp - total) * (n * bp - total) <= 9 * (n * squares - total * total))
                AS survivors
            FROM (
                SELECT *, len(kept) AS n, list_sum(kept) AS total,
                    list_sum(list_transform(kept, lambda bp: bp * bp)) AS squares
                FROM passes))
        WHERE len(survivors) < n)
    SELECT source_id, char_code, rounds, CAST(len(kept) AS INTEGER) AS kept_returns,
        CAST(all_returns - len(kept) AS INTEGER) AS removed_returns,
        list_avg(kept) / 100 AS mean_return, list_stddev_pop(kept) / 100 AS volatility
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY source_id, char_code)"""

AUTOREGRESSION_FITS = f"""
    SELECT source_id, char_code, CAST(count(*) AS INTEGER) AS pair_count,
        CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
        intercept + slope * arg_max(y, rate_date) AS next_return
    FROM (SELECT *, ln(ratio) AS y, lag(ln(ratio)) OVER ({SERIES_ORDER}) AS x FROM {returns(POSITIVE_RATES)})
    WHERE x IS NOT NULL GROUP BY source_id, char_code HAVING count(*) >= 30"""
