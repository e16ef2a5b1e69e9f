"""Reference SQL for the corpus queries that can be expressed in DuckDB. Assumes `source` is a plain site name."""

HOST_QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words),
repeated AS (SELECT * FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY doc_id),
signals AS (
    SELECT doc_id, host, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id)),
outcomes AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 4 * n_symbols > n_words OR 2 * n_dup_lines > n_lines AS failed
    FROM signals),
hosts AS (SELECT host, count(*) AS n, count_if(failed) AS failures FROM outcomes WHERE host IS NOT NULL GROUP BY host),
moments AS (
    SELECT *, avg(failures / n) OVER () AS mean, avg(1 / n) OVER () AS sampling,
           var_pop(failures / n) OVER () / nullif(mean * (1 - mean), 0) AS spread
    FROM hosts),
shrunk AS (
    SELECT host, if(spread > sampling, least(greatest((1 - spread) / (spread - sampling), 2), 1000), 1000) AS weight,
           (failures + mean * weight) / (n + weight) AS host_failure_rate
    FROM moments)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, failed, host, host_failure_rate,
       coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM outcomes LEFT JOIN shrunk USING (host)"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)),
judged AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content,
           content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS removed
    FROM lines)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
       count(*) AS n_lines, count(*) FILTER (removed) AS n_removed_lines
FROM judged GROUP BY doc_id
UNION ALL SELECT doc_id, text, 0, 0 FROM documents WHERE text IS NULL"""

BYTE_BALANCED_SHARDS = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents),
placed AS (
    SELECT *, CAST(sum(size) OVER (ORDER BY doc_id) - size AS BIGINT) AS byte_offset,
           CAST((2 * byte_offset + size) * 40 // (2 * sum(size) OVER ()) AS INTEGER) AS shard
    FROM sized)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, byte_offset
FROM placed"""
