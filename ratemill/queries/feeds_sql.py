"""Expected results of the raw-zone queries, in DuckDB SQL."""

DUPLICATE_QUOTE_KEYS = """
    SELECT source_id, feed_date, landed_at, char_code,
        CASE WHEN char_code IS NULL THEN 'null_key' ELSE 'repeated_key' END AS violation,
        count(*) AS row_count, count(DISTINCT value) AS distinct_values
    FROM raw_quotes
    GROUP BY source_id, feed_date, landed_at, char_code
    HAVING char_code IS NULL OR count(*) > 1"""

UNKNOWN_CODES = """
    SELECT char_code, count(*) AS quote_rows, count(DISTINCT source_id) AS source_count,
        min(feed_date) AS first_date, max(feed_date) AS last_date, min(known) AS probable_code
    FROM raw_quotes LEFT JOIN (SELECT char_code AS known FROM currencies)
        ON known = translate(trim(char_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    WHERE char_code IS NOT NULL AND char_code NOT IN (SELECT char_code FROM currencies)
    GROUP BY char_code"""

CURRENCY_DIRECTORY = """
    WITH codes AS (
        SELECT char_code, count(DISTINCT source_id) AS source_count
        FROM raw_quotes WHERE char_code IS NOT NULL GROUP BY ALL),
    numbers AS (
        SELECT char_code, num_code FROM raw_quotes WHERE num_code IS NOT NULL GROUP BY char_code, num_code
        QUALIFY row_number() OVER (PARTITION BY char_code ORDER BY count(DISTINCT source_id) DESC, num_code) = 1),
    names AS (
        SELECT char_code, name FROM raw_quotes WHERE name IS NOT NULL GROUP BY char_code, name
        QUALIFY row_number() OVER (PARTITION BY char_code ORDER BY count(DISTINCT source_id) DESC, name) = 1)
    SELECT char_code, num_code, name, source_count, regexp_full_match(char_code, '[A-Z]{3}') AS well_formed,
        char_code IN (SELECT char_code FROM currencies) AS tracked
    FROM codes LEFT JOIN numbers USING (char_code) LEFT JOIN names USING (char_code)"""

QUOTE_REVISIONS = """
    WITH landings AS (
        SELECT source_id, feed_date, char_code, landed_at, max(value) AS value
        FROM raw_quotes WHERE char_code IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
    starts AS (
        SELECT *, row_number() OVER quote AS landing_no,
            count(*) OVER (PARTITION BY source_id, feed_date, char_code) AS all_landings
        FROM landings
        WINDOW quote AS (PARTITION BY source_id, feed_date, char_code ORDER BY landed_at)
        QUALIFY value IS DISTINCT FROM lag(value) OVER quote)
    SELECT source_id, feed_date, char_code, CAST(row_number() OVER quote AS INTEGER) AS revision_no, value,
        landed_at AS valid_from, lead(landed_at) OVER quote AS valid_to,
        coalesce(lead(landing_no) OVER quote, all_landings + 1) - landing_no AS landings
    FROM starts
    WINDOW quote AS (PARTITION BY source_id, feed_date, char_code ORDER BY landed_at)"""

COMPACTION_ROW_COUNTS = """
    SELECT source_id, feed_date, latest AS landed_at, count(*) FILTER (stamp = latest) AS kept_rows,
        count(DISTINCT stamp) - 1 AS dropped_landings, count(*) FILTER (stamp < latest) AS dropped_rows
    FROM (
        SELECT source_id, feed_date, landed_at AS stamp,
            max(landed_at) OVER (PARTITION BY source_id, feed_date) AS latest
        FROM raw_quotes)
    GROUP BY source_id, feed_date, latest"""
