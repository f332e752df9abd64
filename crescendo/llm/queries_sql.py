"""DuckDB reference queries that the tests use to verify the exact (non-approximate) outputs of the corpus jobs."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEAT_REMOVALS = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
repeats AS (
    SELECT doc_id, place, true AS opens FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
),
kept AS (
    SELECT doc_id, place, word FROM words LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(opens) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) = 0
),
remains AS (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN remains USING (doc_id)
"""
