"""Reference SQL implementations of some corpus queries, which the tests run in DuckDB.

They read a `documents` view with unique ids, favour clear correctness over performance, and
share no logic with the Spark code.
"""

_WORDED = r"""
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

_PLACED_WORDS = """
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
"""


def _word_windows_sql(width: int) -> str:
    return f"""
        SELECT doc_id, place, string_agg(word, ' ') OVER onward AS content
        FROM placed_words
        WINDOW onward AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
        )
        QUALIFY count(*) OVER onward = {width}
    """


HOST_QUALITY_RULES = rf"""
WITH worded AS ({_WORDED}), placed_words AS ({_PLACED_WORDS}), windows AS ({_word_windows_sql(5)}),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 5)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
),
judged AS (
    SELECT doc_id, source AS host, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * len(lines)
               OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS rule_failed
    FROM worded
    LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)
),
hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count_if(rule_failed)::DOUBLE AS failures
    FROM judged WHERE host IS NOT NULL GROUP BY host
),
moments AS (
    SELECT *, sum(failures) OVER () / sum(n) OVER () AS mean, count(*) OVER () - 1 AS freedom,
           sum(n) OVER () - sum(n * n) OVER () / sum(n) OVER () AS effective_size
    FROM hosts
),
spreads AS (
    SELECT *, mean * (1 - mean) * (effective_size - freedom) AS possible,
           sum(n * (failures / n - mean) ^ 2) OVER () - mean * (1 - mean) * freedom AS unexplained
    FROM moments
),
rates AS (
    SELECT host,
           if(least(possible, unexplained) <= 0, 1000,
              least(greatest(possible / unexplained - 1, 2), 1000)) AS weight,
           (failures + mean * weight) / (n + weight) AS host_failure_rate
    FROM spreads
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
       rule_failed, host, host_failure_rate
FROM judged LEFT JOIN rates USING (host)
"""

JACCARD_GROUPS = f"""
WITH RECURSIVE worded AS ({_WORDED}), placed_words AS ({_PLACED_WORDS}), windows AS ({_word_windows_sql(3)}),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, content FROM windows
        UNION ALL
        SELECT doc_id, array_to_string(words, ' ') FROM worded WHERE len(words) IN (1, 2)
    )
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM worded
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON reached = links.doc_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH worded AS ({_WORDED}), placed_words AS ({_PLACED_WORDS}), windows AS ({_word_windows_sql(35)}),
covered AS (
    SELECT doc_id, unnest(range(place, place + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed_words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""
